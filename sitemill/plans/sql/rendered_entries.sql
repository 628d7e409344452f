-- Each entry of the example site as its escaped <url> element and its size in UTF-8 bytes.
WITH e AS ({site_entries}),
x AS (
  SELECT section, section_no, pos, loc, lastmod, changefreq, priority,
    ' <url>' || chr(10)
    || '  <loc>' || replace(replace(replace(replace(replace(loc, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), chr(13), '&#13;') || '</loc>' || chr(10)
    || '  <lastmod>' || replace(replace(replace(replace(replace(lastmod, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), chr(13), '&#13;') || '</lastmod>' || chr(10)
    || coalesce('  <changefreq>' || changefreq || '</changefreq>' || chr(10), '')
    || coalesce('  <priority>' || priority || '</priority>' || chr(10), '')
    || ' </url>' || chr(10) AS xml
  FROM e
)
SELECT section, section_no, pos, loc, lastmod, changefreq, priority, xml, CAST(strlen(xml) AS BIGINT) AS entry_bytes FROM x
