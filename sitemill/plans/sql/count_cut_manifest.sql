-- Files of the example site cut by count alone ({limit_urls} URLs per file; the byte
-- limit is never reached at these sizes), with names and uncompressed sizes.
WITH r AS ({rendered_entries}),
sections(section, section_no, radical, gz) AS (VALUES
  ('price', 1, 'price', {gz}), ('company', 2, 'company', {gz}), ('news', 3, 'news', {gz}),
  ('articles', 4, 'articles', {gz}), ('countries', 5, 'countries', {gz}), ('static', 6, 'static', {gz}),
  ('landing', 7, 'landing', {landing_gz}), ('torvani', 8, 'partner', {gz}), ('promo', 11, 'promo', TRUE),
  ('company_pages', 12, 'firms', {firms_gz}), ('root', 13, 'root', {gz})),
files AS (
  SELECT section_no, CAST(pos // {limit_urls} + 1 AS INTEGER) AS file_no, count(*) AS n_urls, sum(entry_bytes) AS b
  FROM r GROUP BY ALL
  UNION ALL
  SELECT section_no, 1, 0, 0 FROM sections s WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.section_no = s.section_no)
)
SELECT s.section, CAST(s.section_no AS INTEGER) AS section_no, f.file_no,
       s.radical || '{sep}' || CAST(f.file_no AS VARCHAR) || CASE WHEN s.gz THEN '.xml.gz' ELSE '.xml' END AS file_name,
       CAST(f.n_urls AS BIGINT) AS n_urls,
       CAST(CASE WHEN f.n_urls = 0 THEN 109 ELSE 100 + f.b + 10 END AS BIGINT) AS n_bytes
FROM files f JOIN sections s USING (section_no)
