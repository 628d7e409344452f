-- Enabled SQL sections, the table after FROM in their query, their latest checkpoint and
-- the distinct changes to that table since then.
WITH s AS (
  SELECT section, regexp_extract(data_query, '(?i)FROM\s+(\w+)', 1) AS source_table
  FROM sitemap_sections WHERE source = 'sql' AND coalesce(enabled, 1) <> 0
),
c AS (SELECT section, max(saved_at) AS last_saved_at FROM section_checkpoints GROUP BY ALL),
d AS (SELECT DISTINCT change_id, source_table, changed_at FROM content_changes),
j AS (
  SELECT s.section, s.source_table, c.last_saved_at,
         (SELECT count(*) FROM d WHERE d.source_table = s.source_table
            AND (c.last_saved_at IS NULL OR d.changed_at > c.last_saved_at)) AS n
  FROM s LEFT JOIN c USING (section)
)
SELECT section, source_table, last_saved_at, CAST(n AS BIGINT) AS n_changes, (n > 0 OR last_saved_at IS NULL) AS rebuild FROM j
