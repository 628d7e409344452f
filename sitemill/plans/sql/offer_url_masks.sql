-- Live offers through three URL masks: %s, %012d and a literal percent sign.
SELECT id, 'price/' || CAST(id AS VARCHAR) || '.html' AS path_s,
       'partner/offer/' || CASE WHEN id < 0 THEN '-' || lpad(CAST(-id AS VARCHAR), 11, '0') ELSE lpad(CAST(id AS VARCHAR), 12, '0') END || '.html' AS path_d,
       'a%20b/' || CAST(id AS VARCHAR) AS path_pct
FROM price_offers WHERE actual = 1
