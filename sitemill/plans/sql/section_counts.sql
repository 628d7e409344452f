-- Each enabled SQL section's count query, and the chunks of 1,000 rows it implies.
WITH c(section, n) AS (
  SELECT 'price', (SELECT COUNT(id) FROM price_offers WHERE actual = 1)
  UNION ALL SELECT 'company', (SELECT COUNT(*) FROM companies WHERE s_hidden = 0)
  UNION ALL SELECT 'news', (SELECT COUNT(id) FROM news_posts WHERE published = 1)
  UNION ALL SELECT 'articles', (SELECT COUNT(id) FROM articles WHERE s_hidden = 0 AND s_draft = 0)
  UNION ALL SELECT 'torvani', (SELECT COUNT(id) FROM price_offers WHERE company_id = 7 AND actual = 1)
  UNION ALL SELECT 'promo', (SELECT COUNT(id) FROM price_offers WHERE amount < 0)
  UNION ALL SELECT 'company_pages', (SELECT COUNT(*) FROM companies)
)
SELECT section, CAST(n AS BIGINT) AS n, CAST(ceil(n / 1000.0) AS BIGINT) AS chunks FROM c
