-- News rows kept when an undercounting count query caps them at ceil(n / 100) * 100.
WITH n AS (SELECT COUNT(id) AS total FROM news_posts WHERE published = 1 AND lastmod_raw LIKE '2%'),
e AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS pos FROM news_posts WHERE published = 1)
SELECT id, pos FROM e WHERE pos < (SELECT CAST(ceil(total / 100.0) * 100 AS BIGINT) FROM n)
