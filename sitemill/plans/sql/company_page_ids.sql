-- Visible companies: id-slug page ids, lastmod falling back to created, company URLs.
SELECT id AS company_id, CAST(id AS VARCHAR) || '-' || slug AS page_id,
       strftime(coalesce(lastmod, created), '%Y-%m-%dT%H:%M:%S') || '+00:00' AS lastmod,
       'http://www.example.com/company/' || CAST(id AS VARCHAR) || '-' || slug || '/' AS loc
FROM companies WHERE s_hidden = 0
