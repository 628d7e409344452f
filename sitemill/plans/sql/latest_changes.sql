-- The latest change of every changed row, each change_id once.
WITH d AS (SELECT DISTINCT * FROM content_changes),
r AS (
  SELECT *, row_number() OVER (PARTITION BY source_table, row_id ORDER BY changed_at DESC, change_id DESC) AS rn,
         count(*) OVER (PARTITION BY source_table, row_id) AS n,
         min(changed_at) OVER (PARTITION BY source_table, row_id) AS first_at
  FROM d
)
SELECT source_table, row_id, op, changed_at, new_lastmod, CAST(n AS BIGINT) AS n_changes, first_at AS first_changed_at
FROM r WHERE rn = 1
