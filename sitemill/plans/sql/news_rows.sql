-- The news section's query.
SELECT id, lastmod_raw FROM news_posts WHERE published = 1
