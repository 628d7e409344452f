"""XML text of sitemap files, built from Spark column expressions.

Every string here is part of the output format, so byte counts derived from
these constants are exact: the urlset header is 100 bytes, the footer 10, and
a file without entries 109.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SITEMAP_NS = "http://www.sitemaps.org/schemas/sitemap/0.9"
XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8"?>\n'
URLSET_OPEN = f'<urlset xmlns="{SITEMAP_NS}">\n'
URLSET_CLOSE = "</urlset>\n"
INDEX_OPEN = f'<sitemapindex xmlns="{SITEMAP_NS}">\n'
INDEX_CLOSE = "</sitemapindex>\n"

URLSET_HEADER = XML_DECLARATION + URLSET_OPEN
# A file with no entries closes urlset on the line that opens it.
EMPTY_URLSET = XML_DECLARATION + URLSET_OPEN.rstrip("\n") + URLSET_CLOSE
INDEX_HEADER = XML_DECLARATION + INDEX_OPEN

HEADER_BYTES = len(URLSET_HEADER.encode("utf-8"))
FOOTER_BYTES = len(URLSET_CLOSE.encode("utf-8"))
EMPTY_FILE_BYTES = len(EMPTY_URLSET.encode("utf-8"))

# Replacements applied to element text, in this order: the ampersand first so
# that the entities added later are not escaped again.
XML_ESCAPES = (
    ("&", "&amp;"),
    ("<", "&lt;"),
    (">", "&gt;"),
    ('"', "&quot;"),
    ("\r", "&#13;"),
)


def xml_escape(value: Column) -> Column:
    """Escape element text; apostrophes, tabs and non-ASCII text stay."""
    for raw, entity in XML_ESCAPES:
        value = F.replace(value, F.lit(raw), F.lit(entity))
    return value


def _element(tag: str, value: Column) -> Column:
    # concat gives null for a null value, and concat_ws then drops the line.
    return F.concat(F.lit(f"  <{tag}>"), xml_escape(value), F.lit(f"</{tag}>\n"))


def url_xml(loc: Column, lastmod: Column, changefreq: Column, priority: Column) -> Column:
    """One <url> element; changefreq and priority lines only when not null."""
    return F.concat_ws(
        "",
        F.lit(" <url>\n"),
        _element("loc", loc),
        _element("lastmod", lastmod),
        _element("changefreq", changefreq),
        _element("priority", priority),
        F.lit(" </url>\n"),
    )


def sitemap_xml(loc: Column, lastmod: Column) -> Column:
    """One <sitemap> element of the sitemap index."""
    return F.concat_ws(
        "",
        F.lit(" <sitemap>\n"),
        _element("loc", loc),
        _element("lastmod", lastmod),
        F.lit(" </sitemap>\n"),
    )


# Fixed bytes of a <url> element, and of its optional lines, around the values.
URL_FIXED_BYTES = len(" <url>\n  <loc></loc>\n  <lastmod></lastmod>\n </url>\n")
CHANGEFREQ_FIXED_BYTES = len("  <changefreq></changefreq>\n")
PRIORITY_FIXED_BYTES = len("  <priority></priority>\n")


def url_xml_bytes(loc: Column, lastmod: Column, changefreq: Column, priority: Column) -> Column:
    """UTF-8 size of :func:`url_xml` without building the element."""

    def esc_len(c: Column) -> Column:
        return F.octet_length(xml_escape(c)).cast("bigint")

    return (
        F.lit(URL_FIXED_BYTES).cast("bigint")
        + esc_len(loc)
        + esc_len(lastmod)
        + F.coalesce(F.lit(CHANGEFREQ_FIXED_BYTES) + esc_len(changefreq), F.lit(0))
        + F.coalesce(F.lit(PRIORITY_FIXED_BYTES) + esc_len(priority), F.lit(0))
    )


def utf8_length(text: Column) -> Column:
    """Length in UTF-8 bytes, as a bigint."""
    return F.octet_length(text).cast("bigint")
