"""URL entries of sections: source rows to positioned, printable entries.

For each section the source rows are reduced to an id and a raw lastmod
(plus any columns a per-row attribute needs), numbered in the section's
order, and turned into ``loc``, ``lastmod``, ``changefreq`` and
``priority`` strings. Sections are numbered separately, because each has its
own order, and then combined with ``unionByName``. Where no position is
needed, rows are neither sorted nor stored.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.attributes import checked_changefreq, checked_priority
from ..functions.dates import format_lastmod, lastmod_with_default, to_utc_literal
from ..functions.urls import absolute_loc, normalize_line, url_from_template
from ..functions.xml import url_xml, url_xml_bytes
from ..options import Section, Site
from ..sources.lines import read_text_lines
from ..sources.sql import count_value
from .positions import count_cap, positions_of_sorted, sort_sql

ID = "_sm_id"
LASTMOD = "_sm_lastmod"

ENTRY_COLUMNS = ("section", "section_no", "pos", "loc", "lastmod", "changefreq", "priority")
ENTRIES_SCHEMA = T.StructType(
    [
        T.StructField("section", T.StringType(), False),
        T.StructField("section_no", T.IntegerType(), False),
        T.StructField("pos", T.LongType(), False),
        T.StructField("loc", T.StringType(), True),
        T.StructField("lastmod", T.StringType(), True),
        T.StructField("changefreq", T.StringType(), True),
        T.StructField("priority", T.StringType(), True),
    ]
)


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _extra_select(section: Section) -> str:
    extras = []
    if section.changefreq_expr:
        extras.append(f"({section.changefreq_expr}) AS _sm_changefreq")
    if section.priority_expr:
        extras.append(f"({section.priority_expr}) AS _sm_priority")
    return "".join(", " + e for e in extras)


def _rows_sql(spark: SparkSession, section: Section, src: DataFrame, in_order: bool) -> DataFrame:
    """Project id, lastmod and per-row attributes, sorted in section order if asked."""
    id_col = section.id_column
    lastmod = None if section.lastmod_is_now() else section.lastmod_column
    select = f"src.{_q(id_col)} AS {ID}"
    if lastmod:
        select += f", src.{_q(lastmod)} AS {LASTMOD}"
    select += _extra_select(section)
    select += "".join(f", src.{_q(c)} AS {_q(c)}" for c in section.carry)
    if not in_order:
        return spark.sql(f"SELECT {select} FROM {{src}} AS src", src=src)
    order = section.order_by or f"src.{_q(id_col)}"
    ties = f"src.{_q(id_col)}" + (f", src.{_q(lastmod)}" if lastmod else "")
    return spark.sql(
        f"SELECT {select} FROM {{src}} AS src ORDER BY {order}, {ties}, rand(20240201)",
        src=src,
    )


def section_source(
    spark: SparkSession, section: Section, lines: DataFrame | None = None, in_order: bool = True
) -> DataFrame:
    """Source rows of a section, sorted for numbering if asked."""
    if section.source == "sql":
        return _rows_sql(spark, section, spark.sql(section.data_query), in_order)
    if section.source == "frame":
        return _rows_sql(spark, section, section.frame, in_order)
    if section.source == "csv":
        # Standard CSV doubles a quote inside quotes; a backslash is plain text.
        reader = spark.read.option("header", True).option("escape", '"').option("multiLine", section.csv_multiline)
        if section.csv_schema:
            reader = reader.schema(section.csv_schema)
        return _rows_sql(spark, section, reader.csv(section.path), in_order)
    if section.source == "file" and section.path and not in_order:
        return spark.read.text(section.path, lineSep="\n").select(normalize_line(F.col("value")).alias(ID))
    if section.source == "file" and section.path:
        rows = read_text_lines(spark, section.path).select(normalize_line(F.col("value")).alias(ID), "file_path", "pos")
        return sort_sql(rows, "file_path, pos").drop("file_path", "pos")
    if section.source == "file":
        if lines is None:
            raise ValueError(f"file section {section.name} needs a lines table")
        rows = lines.where(F.col("list_name") == section.list_name).select(
            normalize_line(F.col("line")).alias(ID), F.col("line_no")
        )
        return (sort_sql(rows, "line_no") if in_order else rows).drop("line_no")
    raise ValueError(f"section {section.name}: unsupported source {section.source!r}")


def positioned_rows(
    spark: SparkSession,
    section: Section,
    site: Site,
    lines: DataFrame | None = None,
    apply_count_cap: bool = False,
) -> DataFrame:
    """Source rows of one section numbered from 0 in its order.

    With ``apply_count_cap`` and a count query, rows beyond
    ceil(n / limit_urls) whole chunks are dropped, as a paged reader would.
    It is off by default, as a stale count would then drop pages.
    """
    if section.source == "root":
        return spark.range(1).select(F.lit("").alias(ID), F.lit(0).cast("bigint").alias("pos"))
    numbered = positions_of_sorted(section_source(spark, section, lines))
    if apply_count_cap and section.source in ("sql", "frame") and section.count_query and section.count_field:
        n = count_value(spark, section.count_query, section.count_field)
        numbered = count_cap(numbered, n, site.limit_urls)
    return numbered


def entries_from_positioned(numbered: DataFrame, section: Section, site: Site) -> DataFrame:
    """Printable entries of one section from its rows, numbered or not."""
    id_col = F.col(ID)
    loc = absolute_loc(url_from_template(id_col, section.effective_mask()), section.effective_site_href(site))
    fmt = section.effective_date_format(site)
    if section.lastmod_is_now() or LASTMOD not in numbered.columns:
        lastmod = format_lastmod(to_utc_literal(site.now), fmt)
    else:
        dtype = numbered.schema[LASTMOD].dataType
        lastmod = format_lastmod(lastmod_with_default(F.col(LASTMOD), dtype, site.now), fmt)
    if section.changefreq_expr:
        changefreq = checked_changefreq(F.col("_sm_changefreq").cast("string"))
    else:
        changefreq = F.lit(section.printed_changefreq()).cast("string")
    if section.priority_expr:
        priority = checked_priority(F.col("_sm_priority"))
    else:
        priority = F.lit(section.printed_priority()).cast("string")
    return numbered.select(
        F.lit(section.name).alias("section"),
        F.lit(section.section_no).cast("int").alias("section_no"),
        *[F.col(c).cast("bigint").alias(c) for c in numbered.columns if c == "pos"],
        loc.alias("loc"),
        lastmod.alias("lastmod"),
        changefreq.alias("changefreq"),
        priority.alias("priority"),
        *[F.col(_q(c)) for c in section.carry],
    )


def section_entries(
    spark: SparkSession,
    section: Section,
    site: Site,
    lines: DataFrame | None = None,
    apply_count_cap: bool = False,
) -> DataFrame:
    """Entries of one section: section, section_no, pos, loc, lastmod,
    changefreq, priority."""
    numbered = positioned_rows(spark, section, site, lines, apply_count_cap)
    return entries_from_positioned(numbered, section, site)


def unordered_entries(spark: SparkSession, section: Section, site: Site, lines: DataFrame | None = None) -> DataFrame:
    """The same entries without ``pos``: one pass over the source, for jobs
    that need no order."""
    if section.source == "root":
        rows = spark.range(1).select(F.lit("").alias(ID))
    else:
        rows = section_source(spark, section, lines, in_order=False)
    return entries_from_positioned(rows, section, site)


def union_entries(parts: list[DataFrame]) -> DataFrame:
    """Combine section entries, keeping duplicates."""
    if not parts:
        raise ValueError("no sections to combine")
    return functools.reduce(lambda a, b: a.unionByName(b), parts)


def render_entries(entries: DataFrame) -> DataFrame:
    """Add ``xml``, the escaped <url> element, and ``entry_bytes``, its
    UTF-8 size (computed from the parts, so a job that needs only sizes
    never builds the element)."""
    parts = (F.col("loc"), F.col("lastmod"), F.col("changefreq"), F.col("priority"))
    return entries.withColumn("xml", url_xml(*parts)).withColumn("entry_bytes", url_xml_bytes(*parts))

