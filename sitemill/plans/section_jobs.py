"""Jobs on one section or one step of the pipeline, over a folder of tables.

They use the sections of the ``sitemap_sections`` table and show each step
on its own: reading a section's rows, numbering, cutting, dating, URL
masks and attributes.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.local import literal_frame
from ..functions.dates import (
    format_lastmod,
    lastmod_text_is_unreadable,
    lastmod_with_default,
    parse_lastmod_text,
    to_utc_literal,
)
from ..functions import urls as url_functions
from ..functions.urls import absolute_loc, normalize_line
from ..functions.xml import HEADER_BYTES
from ..operators.entries import ID, positioned_rows, render_entries, section_entries, unordered_entries
from ..operators.positions import freeze
from ..operators.positions import page_rows as slice_rows
from ..operators.split import running_bytes as add_running_bytes
from ..operators.split import split_by_count as cut_by_count
from ..options import Section, sections_from_table
from ..sources.sql import chunks_needed, count_value
from .site import build_site, plan_from_entries, section_table, write_site_files
from .tables import RUN_TIME, new_output_dir, open_tables, site_options


def _section(tables: dict[str, DataFrame], name: str) -> Section:
    for s in sections_from_table(tables["sitemap_sections"]):
        if s.name == name:
            return s
    raise KeyError(f"no section {name!r}")


def _enabled_sql_sections(tables) -> list[Section]:
    return [s for s in sections_from_table(tables["sitemap_sections"]) if s.enabled is not False and s.source == "sql"]


def source_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The news section's rows straight from its query on the Spark catalog."""
    t = open_tables(spark, tables_dir, names=("sitemap_sections", "news_posts"))
    return spark.sql(_section(t, "news").data_query)


def filter_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The articles section's publishable rows, through its query's WHERE."""
    t = open_tables(spark, tables_dir, names=("sitemap_sections", "articles"))
    return spark.sql(_section(t, "articles").data_query)


def select_id_lastmod(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the id and lastmod columns each SQL section names, as text."""
    t = open_tables(spark, tables_dir, names=("sitemap_sections", "price_offers", "companies", "news_posts", "articles"))
    parts = []
    for s in _enabled_sql_sections(t):
        rows = spark.sql(s.data_query)
        id_text = F.col(f"`{s.id_column}`").cast("string")
        if s.lastmod_is_now():
            lastmod = F.lit(None).cast("string")
        else:
            col = F.col(f"`{s.lastmod_column}`")
            dtype = rows.schema[s.lastmod_column].dataType.typeName()
            if dtype in ("timestamp", "timestamp_ntz", "date"):
                lastmod = F.date_format(col, "yyyy-MM-dd HH:mm:ss")
            else:
                lastmod = col.cast("string")
        parts.append(rows.select(F.lit(s.name).alias("section"), id_text.alias("id"), lastmod.alias("lastmod")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def computed_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A page id from several columns, a fallback date, and the company URL."""
    open_tables(spark, tables_dir, names=("companies",))
    rows = spark.sql(
        "SELECT id AS company_id, concat(CAST(id AS STRING), '-', slug) AS page_id, "
        "coalesce(lastmod, created) AS lastmod FROM companies WHERE s_hidden = 0"
    )
    return rows.select(
        "company_id",
        "page_id",
        format_lastmod(F.col("lastmod").cast("timestamp")).alias("lastmod"),
        absolute_loc(url_functions.url_from_template(F.col("page_id"), "company/%s/"), site_options().site_href).alias("loc"),
    )


def normalize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the path lists cleaned into ids."""
    t = open_tables(spark, tables_dir, names=("list_lines",))
    return t["list_lines"].select("list_name", "line_no", normalize_line(F.col("line")).alias("id"))


def url_from_template(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three masks filled with each live offer's id."""
    t = open_tables(spark, tables_dir, names=("price_offers",))
    fill = url_functions.url_from_template
    live = t["price_offers"].where(F.col("actual") == 1)
    return live.select(
        "id",
        fill(F.col("id"), "price/%s.html").alias("path_s"),
        fill(F.col("id"), "partner/offer/%012d.html").alias("path_d"),
        fill(F.col("id"), "a%%20b/%s").alias("path_pct"),
    )


def absolute_loc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absolute URLs of the price and partner sections, each with its own
    site address where set."""
    t = open_tables(spark, tables_dir, names=("sitemap_sections", "price_offers"))
    site = site_options()
    parts = []
    for name in ("price", "torvani"):
        s = _section(t, name)
        rows = spark.sql(s.data_query)
        path = url_functions.url_from_template(F.col(f"`{s.id_column}`"), s.effective_mask())
        loc = absolute_loc(path, s.effective_site_href(site))
        parts.append(rows.select(F.lit(name).alias("section"), F.col(f"`{s.id_column}`").alias("id"), loc.alias("loc")))
    return parts[0].unionByName(parts[1])


def lastmod_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mixed text dates of news posts as timestamps."""
    t = open_tables(spark, tables_dir, names=("news_posts",))
    return t["news_posts"].select("id", parse_lastmod_text(F.col("lastmod_raw")).alias("ts"))


def _news_rows(spark, tables_dir):
    t = open_tables(spark, tables_dir, names=("sitemap_sections", "news_posts"))
    s = _section(t, "news")
    return spark.sql(s.data_query), s


def lastmod_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """News lastmod with the run time where the text is missing."""
    rows, s = _news_rows(spark, tables_dir)
    col = F.col(s.lastmod_column)
    return rows.select("id", lastmod_with_default(col, rows.schema[s.lastmod_column].dataType, RUN_TIME).alias("lastmod"))


def lastmod_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """News lastmod printed as full ISO 8601 and as a day."""
    rows, s = _news_rows(spark, tables_dir)
    ts = lastmod_with_default(F.col(s.lastmod_column), rows.schema[s.lastmod_column].dataType, RUN_TIME)
    return rows.select("id", format_lastmod(ts, "iso8601").alias("iso"), format_lastmod(ts, "Y-m-d").alias("day"))


def unparseable_lastmod_quarantine(spark: SparkSession, tables_dir: str, side_table: str | None = None) -> DataFrame:
    """News posts whose date text cannot be read: written to a side table
    (they are still published, with the epoch date)."""
    rows, s = _news_rows(spark, tables_dir)
    bad = rows.where(lastmod_text_is_unreadable(F.col(s.lastmod_column))).select(
        "id", F.col(s.lastmod_column).alias("lastmod_raw")
    )
    side_table = side_table or new_output_dir(spark, "quarantine")
    bad.write.mode("overwrite").parquet(side_table)
    return spark.read.parquet(side_table)


def _price_positions(spark, tables_dir, with_cap=False):
    t = open_tables(spark, tables_dir, names=("sitemap_sections", "price_offers"))
    s = _section(t, "price")
    site = site_options()
    return positioned_rows(spark, s, site, apply_count_cap=with_cap), s, site


def row_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense 0-based positions of the price section in id order."""
    numbered, _, _ = _price_positions(spark, tables_dir)
    return numbered.select(F.col(ID).alias("id"), "pos")


def split_by_count(spark: SparkSession, tables_dir: str, limit_urls: int = 1_000) -> DataFrame:
    """Price rows with their file under a count-only cut."""
    numbered, _, _ = _price_positions(spark, tables_dir)
    return cut_by_count(numbered, limit_urls).select(F.col(ID).alias("id"), "pos", "file_no")


def page_rows(spark: SparkSession, tables_dir: str, offset: int = 100, limit: int = 300) -> DataFrame:
    """One LIMIT/OFFSET slice of the price section in its stable order."""
    numbered, _, _ = _price_positions(spark, tables_dir)
    return slice_rows(numbered, offset, limit).select(F.col(ID).alias("id"), "pos")


def running_bytes(spark: SparkSession, tables_dir: str, limit_urls: int = 1_000) -> DataFrame:
    """Price entries with the size of their file before them."""
    t = open_tables(spark, tables_dir, names=("sitemap_sections", "price_offers"))
    s = _section(t, "price").with_(carry=("id",))
    entries = render_entries(section_entries(spark, s, site_options(), apply_count_cap=False))
    placed = add_running_bytes(cut_by_count(entries, limit_urls), HEADER_BYTES)
    return placed.select("id", "pos", "file_no", "entry_bytes", "bytes_before")


def count_rows(spark: SparkSession, tables_dir: str, limit_urls: int = 1_000) -> DataFrame:
    """Each SQL section's count from its count query, and the chunks needed."""
    t = open_tables(spark, tables_dir, names=("sitemap_sections", "price_offers", "companies", "news_posts", "articles"))
    rows = []
    for s in _enabled_sql_sections(t):
        n = count_value(spark, s.count_query, s.count_field)
        rows.append((s.name, n, chunks_needed(n, limit_urls)))
    return literal_frame(spark, rows, "section string, n bigint, chunks bigint")


def count_cap(spark: SparkSession, tables_dir: str, limit_urls: int = 100) -> DataFrame:
    """News rows kept under an undercounting count query, in whole chunks."""
    t = open_tables(spark, tables_dir, names=("sitemap_sections", "news_posts"))
    s = _section(t, "news").with_(
        count_query="SELECT COUNT(id) AS total FROM news_posts WHERE published = 1 AND lastmod_raw LIKE '2%'",
        count_field="total",
    )
    numbered = positioned_rows(spark, s, site_options(limit_urls=limit_urls), apply_count_cap=True)
    return numbered.select(F.col(ID).alias("id"), "pos")


def order_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The partner section in its own order (newest first, then id)."""
    t = open_tables(spark, tables_dir, names=("sitemap_sections", "price_offers"))
    s = _section(t, "torvani").with_(carry=("id",))
    entries = section_entries(spark, s, site_options(), apply_count_cap=False)
    return entries.select("id", "pos", "loc")


def per_row_attributes(spark: SparkSession, tables_dir: str, now: dt.datetime = RUN_TIME) -> DataFrame:
    """Articles with changefreq from each row's date: weekly within the last
    30 days, else monthly."""
    t = open_tables(spark, tables_dir, names=("sitemap_sections", "articles"))
    stamp = now.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    recent = (
        f"CASE WHEN cdate >= TIMESTAMP_NTZ '{stamp}' - INTERVAL 30 DAYS AND cdate <= TIMESTAMP_NTZ '{stamp}' "
        "THEN 'weekly' ELSE 'monthly' END"
    )
    s = _section(t, "articles").with_(changefreq_expr=recent, order_by="id", carry=("id",))
    entries = render_entries(unordered_entries(spark, s, site_options(now=now)))
    return entries.select("id", "lastmod", "changefreq", "entry_bytes")


def per_section_date_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles printed with day dates while the site keeps ISO dates."""
    t = open_tables(spark, tables_dir, names=("sitemap_sections", "articles"))
    s = _section(t, "articles").with_(date_format="Y-m-d", carry=("id",))
    entries = render_entries(unordered_entries(spark, s, site_options()))
    return entries.select("id", "lastmod", "entry_bytes")


def news_date_path_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """News URLs from the creation year and month plus the id."""
    t = open_tables(spark, tables_dir, names=("sitemap_sections", "news_posts"))
    news = _section(t, "news")
    s = news.with_(
        data_query="SELECT id, concat(date_format(created, 'yyyy/MM'), '/', CAST(id AS STRING)) AS path_id, "
        "lastmod_raw FROM news_posts WHERE published = 1",
        id_column="path_id",
        order_by="id",
        carry=("id",),
        url_location="news/%s.html",
    )
    return unordered_entries(spark, s, site_options()).select("id", "loc", "lastmod")


def build_sql_section(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the price section alone: count query cap, numbered gzip
    files, no index."""
    t = open_tables(spark, tables_dir, names=("sitemap_sections", "price_offers"))
    site = site_options(limit_urls=1_000, include_root_page=False)
    out_dir = out_dir or new_output_dir(spark)
    manifest = build_site(
        spark, [_section(t, "price")], site, out_dir, write_the_index=False, apply_count_cap=True
    )
    return manifest.select("file_no", "file_name", "n_urls", "n_bytes")


def build_file_section(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the landing list alone, with its own gzip choice."""
    t = open_tables(spark, tables_dir, names=("sitemap_sections", "list_lines"))
    site = site_options(limit_urls=1_000, include_root_page=False)
    out_dir = out_dir or new_output_dir(spark)
    manifest = build_site(
        spark, [_section(t, "landing")], site, out_dir, lines=t["list_lines"], write_the_index=False
    )
    return manifest.select("file_no", "file_name", "n_urls", "n_bytes")


def latest_checkpoint(checkpoints: DataFrame, section: str) -> DataFrame:
    """The last_id of the section's latest saved checkpoint (one row; null
    when the section has none)."""
    rows = checkpoints.where(F.col("section") == section).dropDuplicates()
    return rows.agg(F.max_by("last_id", F.struct("saved_at", "last_id")).alias("last_id"))


def last_file_no(spark: SparkSession, section: Section, site, out_dir: str) -> int:
    """The greatest number among a section's files in a folder; 0 if none."""
    stem = section.effective_radical() + site.separator
    folder = posixpath.join(out_dir, section.effective_storage())
    try:
        files = spark.read.format("binaryFile").load(folder).select(F.element_at(F.split("path", "/"), -1).alias("name"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0
    number = F.regexp_extract("name", "^" + re.escape(stem) + "([0-9]+)[.]xml([.]gz)?$", 1)
    return files.agg(F.max(number.try_cast("int"))).first()[0] or 0


def append_section(
    spark: SparkSession,
    section: Section,
    checkpoints: DataFrame,
    checkpoint_table: str,
    out_dir: str,
    site=None,
) -> tuple[DataFrame, DataFrame | None]:
    """Publish a section's rows whose id lies beyond its latest checkpoint,
    then append a new checkpoint (greatest published id, run time) to
    ``checkpoint_table``. Returns the published entries (id, pos, loc,
    lastmod) and the manifest of the new files, None without any.

    New files are numbered after the section's last one in ``out_dir``, so
    published files stay as they are. Without new rows, nothing is written
    and no checkpoint is added."""
    site = site or site_options(include_root_page=False)
    last = latest_checkpoint(checkpoints, section.name).select("last_id").collect()
    last_id = last[0]["last_id"] if last else None
    q = section.data_query
    if last_id is not None:
        q = f"SELECT * FROM ({q}) AS q WHERE q.`{section.id_column}` > {int(last_id)}"
    resumed = section.with_(data_query=q, count_query=None, carry=(section.id_column,))
    entries = freeze(section_entries(spark, resumed, site, apply_count_cap=False))
    plan = plan_from_entries(
        spark, entries.drop(section.id_column), section_table(spark, [resumed], site), site
    )
    result = entries.select(F.col(section.id_column).alias("id"), "pos", "loc", "lastmod")
    if entries.isEmpty():
        return result, None
    written = write_site_files(plan.numbered_after(last_file_no(spark, resumed, site, out_dir)), out_dir)
    top = entries.agg(F.max(section.id_column).alias("last_id")).select(
        F.lit(section.name).alias("section"), F.col("last_id").cast("bigint"), to_utc_literal(site.now).alias("saved_at")
    )
    top.write.mode("append").parquet(checkpoint_table)
    return result, written


def resume_section(spark: SparkSession, section: Section, checkpoints: DataFrame, checkpoint_table: str, out_dir: str, site=None) -> DataFrame:
    """:func:`append_section`, returning only the published entries."""
    return append_section(spark, section, checkpoints, checkpoint_table, out_dir, site)[0]


def resume_from_checkpoint(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Continue the price section from its last saved checkpoint."""
    t = open_tables(spark, tables_dir, names=("sitemap_sections", "price_offers", "section_checkpoints"))
    state = new_output_dir(spark, "checkpoints")
    t["section_checkpoints"].write.parquet(state)
    out_dir = out_dir or new_output_dir(spark)
    return resume_section(spark, _section(t, "price"), spark.read.parquet(state), state, out_dir)

