-- Live offers numbered by id from 0, with their file under {limit_urls} URLs per file.
SELECT id, row_number() OVER (ORDER BY id) - 1 AS pos,
       CAST((row_number() OVER (ORDER BY id) - 1) // {limit_urls} + 1 AS INTEGER) AS file_no
FROM price_offers WHERE actual = 1
