-- Changes that arrived more than an hour late, per UTC day of changed_at and table.
WITH d AS (SELECT DISTINCT * FROM content_changes),
l AS (
  SELECT CAST(timezone('UTC', changed_at) AS DATE) AS day, source_table,
         epoch_us(received_at) - epoch_us(changed_at) AS us
  FROM d
)
SELECT day, source_table, CAST(count(*) AS BIGINT) AS n_late, CAST(max(us) // 1000000 AS BIGINT) AS max_delay_s
FROM l WHERE us > 3600000000 GROUP BY ALL
