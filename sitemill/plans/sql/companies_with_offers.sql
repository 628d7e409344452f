-- Visible companies with live offers, dated by the newest of their own and their offers' lastmod.
WITH o AS (
  SELECT company_id, count(*) AS n, max(lastmod) AS ol FROM price_offers
  WHERE actual = 1 AND company_id IS NOT NULL GROUP BY ALL
)
SELECT c.id, CAST(o.n AS BIGINT) AS n_offers,
       'http://www.example.com/company/' || CAST(c.id AS VARCHAR) || '.html' AS loc,
       strftime(CASE WHEN c.lastmod IS NULL THEN o.ol WHEN o.ol IS NULL THEN c.lastmod ELSE greatest(c.lastmod, o.ol) END,
                '%Y-%m-%dT%H:%M:%S') || '+00:00' AS lastmod
FROM companies c JOIN o ON o.company_id = c.id WHERE c.s_hidden = 0
