-- News dates read by the lastmod rules: digits are epoch seconds (up to the year 9999),
-- the accepted forms are parsed as UTC unless they carry an offset, anything else is the
-- epoch; null, '' and '0' are missing and become the run time in with_default.
WITH d AS (
  SELECT id, published, lastmod_raw AS raw, regexp_replace(lastmod_raw, '^\s+|\s+$', '', 'g') AS t FROM news_posts
),
p AS (
  SELECT id, published, raw, CASE
    WHEN raw IS NULL THEN NULL
    WHEN regexp_full_match(raw, '[0-9]+') THEN CASE
      WHEN length(ltrim(raw, '0')) <= 12 AND CAST(raw AS HUGEINT) <= 253402300799
      THEN make_timestamp(CAST(raw AS BIGINT) * 1000000) ELSE TIMESTAMP '1970-01-01 00:00:00' END
    ELSE coalesce(CASE
      WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}') THEN try_strptime(t, '%Y-%m-%d')
      WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(t, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z?') THEN try_strptime(left(t, 19), '%Y-%m-%dT%H:%M:%S')
      WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}') THEN
        try_strptime(left(t, 19), '%Y-%m-%dT%H:%M:%S')
        - (CASE WHEN substr(t, 20, 1) = '-' THEN -1 ELSE 1 END)
          * (CAST(substr(t, 21, 2) AS INTEGER) * INTERVAL 1 HOUR + CAST(substr(t, 24, 2) AS INTEGER) * INTERVAL 1 MINUTE)
      END, TIMESTAMP '1970-01-01 00:00:00') END AS parsed,
    regexp_full_match(raw, '[0-9]+') AS digits,
    CASE
      WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}') THEN try_strptime(t, '%Y-%m-%d')
      WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(t, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})?') THEN try_strptime(left(t, 19), '%Y-%m-%dT%H:%M:%S')
    END AS form
  FROM d
)
SELECT id, published, raw, parsed,
       CASE WHEN raw IS NULL OR raw = '' OR raw = '0' THEN TIMESTAMP '2024-02-01 12:00:00' ELSE parsed END AS with_default,
       (raw IS NOT NULL AND raw <> '' AND raw <> '0' AND NOT digits AND form IS NULL) AS unreadable
FROM p
