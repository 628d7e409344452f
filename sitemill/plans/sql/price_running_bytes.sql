-- Price entries with the size of their file (1,000 URLs each) before them, header included.
WITH e AS (
  SELECT id, row_number() OVER (ORDER BY id) - 1 AS pos,
         51 + 28 + 24 + strlen('http://www.example.com/price/' || CAST(id AS VARCHAR) || '.html')
           + 25 + 5 + 3 AS entry_bytes
  FROM price_offers WHERE actual = 1
)
SELECT id, pos, CAST(pos // 1000 + 1 AS INTEGER) AS file_no, CAST(entry_bytes AS BIGINT) AS entry_bytes,
       CAST(100 + coalesce(sum(entry_bytes) OVER (PARTITION BY pos // 1000 ORDER BY pos
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS bytes_before
FROM e
