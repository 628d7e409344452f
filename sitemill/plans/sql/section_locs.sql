-- Absolute URLs of the price and partner sections.
SELECT 'price' AS section, id, 'http://www.example.com/price/' || CAST(id AS VARCHAR) || '.html' AS loc
FROM price_offers WHERE actual = 1
UNION ALL
SELECT 'torvani', id, 'http://partner.example.net/partner/offer/' || lpad(CAST(id AS VARCHAR), 12, '0') || '.html'
FROM price_offers WHERE company_id = 7 AND actual = 1
