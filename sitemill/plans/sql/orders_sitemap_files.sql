-- Files of one orders section: order/<key>.html, o_orderdate as UTC ISO (a missing date is
-- the run time), daily, 0.9,
-- 1,000 URLs per file, plain XML.
WITH e AS (
  SELECT row_number() OVER (ORDER BY o_orderkey) - 1 AS pos,
         'http://www.example.com/order/' || CAST(o_orderkey AS VARCHAR) || '.html' AS loc,
         strftime(coalesce(o_orderdate, TIMESTAMP '2024-02-01 12:00:00'), '%Y-%m-%dT%H:%M:%S') || '+00:00' AS lastmod
  FROM orders
),
b AS (SELECT pos, 51 + 28 + 24 + strlen(replace(loc, '&', '&amp;')) + strlen(lastmod) + 5 + 3 AS entry_bytes FROM e)
SELECT CAST(pos // 1000 + 1 AS INTEGER) AS file_no, 'orders-' || CAST(pos // 1000 + 1 AS VARCHAR) || '.xml' AS file_name,
       CAST(count(*) AS BIGINT) AS n_urls, CAST(100 + sum(entry_bytes) + 10 AS BIGINT) AS n_bytes
FROM b GROUP BY ALL
