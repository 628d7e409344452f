-- Articles with per-row changefreq (weekly within 30 days of the run time, else monthly),
-- ISO and day lastmod, and their entry sizes under both date forms.
WITH a AS (
  SELECT id, cdate, 'http://www.example.com/pub/' || CAST(id AS VARCHAR) || '.html' AS loc,
         coalesce(cdate, TIMESTAMP '2024-02-01 12:00:00') AS ts,
         CASE WHEN cdate >= TIMESTAMP '2024-02-01 12:00:00' - INTERVAL 30 DAY AND cdate <= TIMESTAMP '2024-02-01 12:00:00'
              THEN 'weekly' ELSE 'monthly' END AS cf
  FROM articles WHERE s_hidden = 0 AND s_draft = 0
)
SELECT id, strftime(ts, '%Y-%m-%dT%H:%M:%S') || '+00:00' AS iso, strftime(ts, '%Y-%m-%d') AS day, cf,
       CAST(51 + strlen(loc) + 25 + 28 + strlen(cf) + 24 + 3 AS BIGINT) AS bytes_row_cf,
       CAST(51 + strlen(loc) + 10 + 28 + 5 + 24 + 3 AS BIGINT) AS bytes_day
FROM a
