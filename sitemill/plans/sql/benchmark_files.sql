-- Files of the four-section benchmark site: lineitem, orders, part and customer, default
-- limits (50,000 URLs; the byte limit is not reached), gzip, priority 0.5, never. Sorts put
-- nulls first in ascending order, and an id with a null part is empty.
WITH e AS (
  SELECT 'lineitem' AS section, 1 AS section_no,
         row_number() OVER (ORDER BY l_orderkey ASC NULLS FIRST, l_linenumber ASC NULLS FIRST, l_shipdate ASC NULLS FIRST) - 1 AS pos,
         'http://www.example.com/lineitem/'
           || coalesce(CAST(l_orderkey AS VARCHAR) || '-' || CAST(l_linenumber AS VARCHAR), '') || '.html' AS loc,
         strftime(coalesce(l_shipdate, TIMESTAMP '2024-02-01 12:00:00'), '%Y-%m-%dT%H:%M:%S') || '+00:00' AS lastmod
  FROM lineitem
  UNION ALL
  SELECT 'orders', 2, row_number() OVER (ORDER BY o_orderkey) - 1,
         'http://www.example.com/order/' || CAST(o_orderkey AS VARCHAR) || '.html',
         strftime(coalesce(o_orderdate, TIMESTAMP '2024-02-01 12:00:00'), '%Y-%m-%dT%H:%M:%S') || '+00:00'
  FROM orders
  UNION ALL
  SELECT 'part', 3, row_number() OVER (ORDER BY p_partkey) - 1,
         'http://www.example.com/part/' || CAST(p_partkey AS VARCHAR) || '.html', '2024-02-01T12:00:00+00:00'
  FROM part
  UNION ALL
  SELECT 'customer', 4, row_number() OVER (ORDER BY c_custkey) - 1,
         'http://www.example.com/customer/' || CAST(c_custkey AS VARCHAR) || '.html', '2024-02-01T12:00:00+00:00'
  FROM customer
),
b AS (SELECT section, section_no, pos, 51 + 28 + 24 + strlen(loc) + strlen(lastmod) + 5 + 3 AS entry_bytes FROM e)
SELECT section, CAST(section_no AS INTEGER) AS section_no, CAST(pos // 50000 + 1 AS INTEGER) AS file_no,
       section || '-' || CAST(pos // 50000 + 1 AS VARCHAR) || '.xml.gz' AS file_name,
       CAST(count(*) AS BIGINT) AS n_urls, CAST(100 + sum(entry_bytes) + 10 AS BIGINT) AS n_bytes
FROM b GROUP BY ALL
