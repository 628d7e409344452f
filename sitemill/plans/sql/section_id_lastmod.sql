-- The id and lastmod columns each enabled SQL section names, as text; NOW() gives null.
SELECT 'price' AS section, CAST(id AS VARCHAR) AS id, strftime(lastmod, '%Y-%m-%d %H:%M:%S') AS lastmod
FROM price_offers WHERE actual = 1
UNION ALL SELECT 'company', CAST(id AS VARCHAR), strftime(lastmod, '%Y-%m-%d %H:%M:%S') FROM companies WHERE s_hidden = 0
UNION ALL SELECT 'news', CAST(id AS VARCHAR), lastmod_raw FROM news_posts WHERE published = 1
UNION ALL SELECT 'articles', CAST(id AS VARCHAR), strftime(cdate, '%Y-%m-%d %H:%M:%S') FROM articles WHERE s_hidden = 0 AND s_draft = 0
UNION ALL SELECT 'torvani', CAST(id AS VARCHAR), strftime(lastmod, '%Y-%m-%d %H:%M:%S') FROM price_offers WHERE company_id = 7 AND actual = 1
UNION ALL SELECT 'promo', CAST(id AS VARCHAR), strftime(lastmod, '%Y-%m-%d %H:%M:%S') FROM price_offers WHERE amount < 0
UNION ALL SELECT 'company_pages', slug, CAST(NULL AS VARCHAR) FROM companies WHERE s_hidden = 0
