-- Printed changefreq and priority of every published section, and the root.
SELECT section,
       CASE WHEN url_changefreq IS NULL THEN 'never' WHEN url_changefreq = '' THEN NULL ELSE url_changefreq END AS changefreq,
       CASE WHEN url_priority IS NULL THEN '0.5' WHEN url_priority = '' THEN NULL
            WHEN CAST(url_priority AS DECIMAL(10, 4)) = 0 THEN NULL
            ELSE rtrim(rtrim(CAST(CAST(url_priority AS DECIMAL(10, 4)) AS VARCHAR), '0'), '.') END AS priority
FROM sitemap_sections WHERE coalesce(enabled, 1) <> 0 AND source IN ('sql', 'file')
UNION ALL SELECT 'root', 'always', '1'
