-- Every file of the example site written uncompressed with {limit_urls} URLs per file:
-- path under its section's folder, URL count, size on disk and SHA-256 of the bytes.
WITH r AS ({rendered_entries}),
sections(section, section_no, folder, radical) AS (VALUES
  ('price', 1, '', 'price'), ('company', 2, '', 'company'), ('news', 3, '', 'news'),
  ('articles', 4, '', 'articles'), ('countries', 5, '', 'countries'), ('static', 6, '', 'static'),
  ('landing', 7, '', 'landing'), ('torvani', 8, 'partner/', 'partner'), ('promo', 11, '', 'promo'),
  ('company_pages', 12, '', 'firms'), ('root', 13, '', 'root')),
files AS (
  SELECT section_no, CAST(pos // {limit_urls} + 1 AS INTEGER) AS file_no, count(*) AS n_urls,
         '<?xml version="1.0" encoding="UTF-8"?>' || chr(10)
         || '<urlset xmlns="http://www.sitemaps.org/schemas/sitemap/0.9">' || chr(10)
         || string_agg(xml, '' ORDER BY pos) || '</urlset>' || chr(10) AS body
  FROM r GROUP BY ALL
  UNION ALL
  SELECT section_no, 1, 0,
         '<?xml version="1.0" encoding="UTF-8"?>' || chr(10)
         || '<urlset xmlns="http://www.sitemaps.org/schemas/sitemap/0.9"></urlset>' || chr(10)
  FROM sections s WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.section_no = s.section_no)
)
SELECT s.folder || s.radical || '-' || CAST(f.file_no AS VARCHAR) || '.xml' AS file_path,
       CAST(f.n_urls AS BIGINT) AS n_urls, CAST(strlen(f.body) AS BIGINT) AS n_bytes, sha256(f.body) AS sha256
FROM files f JOIN sections s USING (section_no)
