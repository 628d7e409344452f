-- One landing page per distinct normalised tag of visible articles.
WITH t AS (
  SELECT a.id, a.cdate, lower(regexp_replace(u.tag, '^[ \t]+|[ \t]+$', '', 'g')) AS tag
  FROM articles a, unnest(a.tags) AS u(tag) WHERE a.s_hidden = 0 AND a.s_draft = 0
),
g AS (SELECT tag, count(DISTINCT id) AS n, max(cdate) AS newest FROM t WHERE tag <> '' GROUP BY ALL)
SELECT tag, CAST(n AS BIGINT) AS n_articles, 'http://www.example.com/tag/' || tag || '/' AS loc,
       strftime(coalesce(newest, TIMESTAMP '2024-02-01 12:00:00'), '%Y-%m-%dT%H:%M:%S') || '+00:00' AS lastmod
FROM g
