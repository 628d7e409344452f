-- Entries of every enabled section of the example site, in section order, with the
-- printed attributes of the section table:
-- (section, section_no, pos, loc, lastmod, changefreq, priority).
-- Run time 2024-02-01 12:00:00 UTC; dates printed as UTC ISO 8601.
WITH params AS (SELECT TIMESTAMP '2024-02-01 12:00:00' AS now_ts),
news_dates AS (
  SELECT id, lastmod_raw AS raw,
         regexp_replace(lastmod_raw, '^\s+|\s+$', '', 'g') AS t
  FROM news_posts WHERE published = 1
),
news_parsed AS (
  SELECT id, CASE
    WHEN raw IS NULL OR raw = '' OR raw = '0' THEN (SELECT now_ts FROM params)
    WHEN regexp_full_match(raw, '[0-9]+') THEN CASE
      WHEN length(ltrim(raw, '0')) <= 12
           AND CAST(raw AS HUGEINT) <= 253402300799
      THEN make_timestamp(CAST(raw AS BIGINT) * 1000000)
      ELSE TIMESTAMP '1970-01-01 00:00:00' END
    ELSE coalesce(CASE
      WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}') THEN try_strptime(t, '%Y-%m-%d')
      WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(t, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(t, '%Y-%m-%dT%H:%M:%S')
      WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(left(t, 19), '%Y-%m-%dT%H:%M:%S')
      WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}') THEN
        try_strptime(left(t, 19), '%Y-%m-%dT%H:%M:%S')
        - (CASE WHEN substr(t, 20, 1) = '-' THEN -1 ELSE 1 END)
          * (CAST(substr(t, 21, 2) AS INTEGER) * INTERVAL 1 HOUR + CAST(substr(t, 24, 2) AS INTEGER) * INTERVAL 1 MINUTE)
      END, TIMESTAMP '1970-01-01 00:00:00') END AS ts
  FROM news_dates
),
lines AS (
  SELECT list_name, line_no,
         regexp_replace(line, '^[ \t\n\r\x00\x0b]+|[ \t\n\r\x00\x0b]+$', '', 'g') AS t
  FROM list_lines
),
ids AS (SELECT list_name, line_no, CASE WHEN t = '/' THEN '' ELSE t END AS id FROM lines),
attrs AS (
  SELECT section,
         CASE WHEN url_changefreq IS NULL THEN 'never' WHEN url_changefreq = '' THEN NULL ELSE url_changefreq END AS cf,
         CASE WHEN url_priority IS NULL THEN '0.5' WHEN url_priority = '' THEN NULL
              WHEN CAST(url_priority AS DECIMAL(10, 4)) = 0 THEN NULL
              ELSE rtrim(rtrim(CAST(CAST(url_priority AS DECIMAL(10, 4)) AS VARCHAR), '0'), '.') END AS pr
  FROM sitemap_sections
  UNION ALL SELECT 'root', 'always', '1'
),
entries AS (
  SELECT 'price' AS section, 1 AS section_no, row_number() OVER (ORDER BY id) - 1 AS pos,
         'http://www.example.com/price/' || CAST(id AS VARCHAR) || '.html' AS loc,
         coalesce(lastmod, (SELECT now_ts FROM params)) AS ts, 'daily' AS changefreq, '0.9' AS priority
  FROM price_offers WHERE actual = 1
  UNION ALL
  SELECT 'company', 2, row_number() OVER (ORDER BY id) - 1,
         'http://www.example.com/company/' || CAST(id AS VARCHAR) || '.html',
         coalesce(lastmod, (SELECT now_ts FROM params)), 'daily', '0.6'
  FROM companies WHERE s_hidden = 0
  UNION ALL
  SELECT 'news', 3, row_number() OVER (ORDER BY id) - 1,
         'http://www.example.com/news/' || CAST(id AS VARCHAR) || '.html', ts, 'daily', '0.5'
  FROM news_parsed
  UNION ALL
  SELECT 'articles', 4, row_number() OVER (ORDER BY cdate DESC NULLS LAST, id) - 1,
         'http://www.example.com/pub/' || CAST(id AS VARCHAR) || '.html',
         coalesce(cdate, (SELECT now_ts FROM params)), 'daily', '0.5'
  FROM articles WHERE s_hidden = 0 AND s_draft = 0
  UNION ALL
  SELECT 'countries', 5, row_number() OVER (ORDER BY line_no) - 1,
         'http://www.example.com/country/' || id || '/', (SELECT now_ts FROM params), 'daily', '0.5'
  FROM ids WHERE list_name = 'countries'
  UNION ALL
  SELECT 'static', 6, row_number() OVER (ORDER BY line_no) - 1,
         'http://www.example.com/' || id, (SELECT now_ts FROM params), 'daily', '0.5'
  FROM ids WHERE list_name = 'static'
  UNION ALL
  SELECT 'landing', 7, row_number() OVER (ORDER BY line_no) - 1,
         'http://www.example.com/' || id, (SELECT now_ts FROM params), 'weekly', '0.4'
  FROM ids WHERE list_name = 'landing'
  UNION ALL
  SELECT 'torvani', 8, row_number() OVER (ORDER BY lastmod DESC NULLS LAST, id) - 1,
         'http://partner.example.net/partner/offer/' || lpad(CAST(id AS VARCHAR), 12, '0') || '.html',
         coalesce(lastmod, (SELECT now_ts FROM params)), NULL, NULL
  FROM price_offers WHERE company_id = 7 AND actual = 1
  UNION ALL
  SELECT 'promo', 11, row_number() OVER (ORDER BY id) - 1,
         'http://www.example.com/promo/' || CAST(id AS VARCHAR) || '.html',
         coalesce(lastmod, (SELECT now_ts FROM params)), 'always', '1'
  FROM price_offers WHERE amount < 0
  UNION ALL
  SELECT 'company_pages', 12, row_number() OVER (ORDER BY slug) - 1,
         'http://www.example.com/firm/' || coalesce(slug, '') || '/', (SELECT now_ts FROM params), 'monthly', '0.6'
  FROM companies WHERE s_hidden = 0
  UNION ALL
  SELECT 'root', 13, 0, 'http://www.example.com/', (SELECT now_ts FROM params), 'always', '1'
)
SELECT section, CAST(section_no AS INTEGER) AS section_no, CAST(pos AS BIGINT) AS pos, loc,
       strftime(ts, '%Y-%m-%dT%H:%M:%S') || '+00:00' AS lastmod, a.cf AS changefreq, a.pr AS priority
FROM entries JOIN attrs a USING (section)
