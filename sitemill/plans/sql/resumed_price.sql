-- Price rows beyond the id of the section's latest checkpoint, numbered from 0.
WITH c AS (
  SELECT max_by(last_id, saved_at) AS last_id FROM (SELECT DISTINCT * FROM section_checkpoints WHERE section = 'price')
),
p AS (SELECT id, lastmod FROM price_offers WHERE actual = 1 AND id > coalesce((SELECT last_id FROM c), -9223372036854775808))
SELECT id, CAST(row_number() OVER (ORDER BY id) - 1 AS BIGINT) AS pos,
       'http://www.example.com/price/' || CAST(id AS VARCHAR) || '.html' AS loc,
       strftime(coalesce(lastmod, TIMESTAMP '2024-02-01 12:00:00'), '%Y-%m-%dT%H:%M:%S') || '+00:00' AS lastmod
FROM p
