-- Every problem or fallback of every section of a section table.
WITH s AS (
  SELECT *, CASE WHEN radical IS NULL OR radical = '' THEN section ELSE radical END AS stem,
         CASE WHEN storage IS NULL OR storage = '' THEN '' ELSE trim(storage, '/') || '/' END AS folder,
         coalesce(enabled, 1) <> 0 AND source IN ('sql', 'file') AS runs
  FROM sitemap_sections
),
p AS (
  SELECT section, 'enabled_missing' AS problem FROM s WHERE enabled IS NULL
  UNION ALL SELECT section, 'disabled' FROM s WHERE enabled = 0
  UNION ALL SELECT section, 'unknown_source' FROM s WHERE source NOT IN ('sql', 'file')
  UNION ALL SELECT section, 'empty_radical' FROM s WHERE radical IS NULL OR radical = ''
  UNION ALL SELECT section, 'bad_priority' FROM s
    WHERE url_priority IS NOT NULL AND url_priority <> ''
      AND (TRY_CAST(trim(url_priority) AS DECIMAL(18, 6)) IS NULL OR TRY_CAST(trim(url_priority) AS DECIMAL(18, 6)) NOT BETWEEN 0 AND 1)
  UNION ALL SELECT section, 'bad_changefreq' FROM s
    WHERE url_changefreq IS NOT NULL AND url_changefreq <> ''
      AND url_changefreq NOT IN ('always', 'hourly', 'daily', 'weekly', 'monthly', 'yearly', 'never')
  UNION ALL SELECT section, 'bad_mask' FROM s
    WHERE source IN ('sql', 'file')
      AND (url_location IS NULL OR strpos(regexp_replace(url_location, '%(%|1\$s|s|d|0[0-9]+d)', '', 'g'), '%') > 0)
  UNION ALL SELECT section, 'missing_option' FROM s
    WHERE (source = 'sql' AND (data_query IS NULL OR data_query = '' OR id_column IS NULL OR id_column = ''))
       OR (source = 'file' AND (list_name IS NULL OR list_name = ''))
  UNION ALL SELECT a.section, 'name_clash' FROM s a JOIN s b
    ON a.runs AND b.runs AND a.section <> b.section AND a.folder = b.folder AND a.stem = b.stem
)
SELECT DISTINCT section, problem FROM p
