-- Partner offers in the section's order: lastmod newest first (nulls last), then id.
SELECT id, row_number() OVER (ORDER BY lastmod DESC NULLS LAST, id) - 1 AS pos,
       'http://partner.example.net/partner/offer/' || lpad(CAST(id AS VARCHAR), 12, '0') || '.html' AS loc
FROM price_offers WHERE company_id = 7 AND actual = 1
