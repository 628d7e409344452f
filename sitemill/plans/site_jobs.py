"""Site-wide jobs over a folder of source tables.

Each job reads the tables it needs from ``tables_dir``, runs the site job
described by the ``sitemap_sections`` table (or the section it names) and
returns a DataFrame. Jobs that publish write into ``out_dir``, a new folder
under the shared checkpoint folder unless one is given.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.local import literal_frame
from ..functions.xml import EMPTY_URLSET, URLSET_CLOSE, URLSET_HEADER, utf8_length
from ..operators.entries import render_entries, union_entries, unordered_entries
from ..operators.positions import freeze, row_position
from ..operators.split import running_bytes
from ..options import Section, Site, check_sections, runnable_sections, sections_from_table
from ..sinks.files import filesystem_of
from .site import build_site, index_entries, plan_site, site_entries, write_index, write_site_files
from .tables import new_output_dir, open_tables, site_options

MANIFEST_COLUMNS = ("section", "section_no", "file_no", "file_name", "n_urls", "n_bytes")


def _sections(tables: dict[str, DataFrame], site: Site) -> list[Section]:
    return runnable_sections(sections_from_table(tables["sitemap_sections"]), site)


def _section(tables: dict[str, DataFrame], name: str) -> Section:
    for s in sections_from_table(tables["sitemap_sections"]):
        if s.name == name:
            return s
    raise KeyError(f"no section {name!r}")


def union_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries of every enabled section, in section order, duplicates kept."""
    t = open_tables(spark, tables_dir)
    site = site_options()
    entries = site_entries(spark, _sections(t, site), site, lines=t["list_lines"])
    return entries.select("section", "section_no", "pos", "loc", "lastmod", "changefreq", "priority")


def render_url_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each entry's escaped <url> element and its size in UTF-8 bytes."""
    t = open_tables(spark, tables_dir)
    site = site_options()
    entries = render_entries(site_entries(spark, _sections(t, site), site, lines=t["list_lines"]))
    return entries.select("section", "pos", "xml", "entry_bytes")


def split_by_bytes(spark: SparkSession, tables_dir: str, limit_urls: int = 300, limit_bytes: int = 60_000) -> DataFrame:
    """Every entry's file under small limits, exactly as a serial writer
    would cut, with the size of its file before it."""
    t = open_tables(spark, tables_dir)
    site = site_options(limit_urls=limit_urls, limit_bytes=limit_bytes)
    plan = plan_site(spark, t["sitemap_sections"], site, lines=t["list_lines"])
    placed = running_bytes(plan.placed)
    return placed.select("section", "pos", "file_no", "bytes_before")


def file_manifest(spark: SparkSession, tables_dir: str, limit_urls: int = 1_000) -> DataFrame:
    """Every file the site needs, with URL count and size; nothing written."""
    t = open_tables(spark, tables_dir)
    site = site_options(limit_urls=limit_urls)
    plan = plan_site(spark, t["sitemap_sections"], site, lines=t["list_lines"])
    return plan.manifest().select(*MANIFEST_COLUMNS)


def file_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File names with separator '_' and gzip off unless a section asks."""
    t = open_tables(spark, tables_dir)
    site = site_options(limit_urls=1_000, separator="_", use_gzip=False)
    plan = plan_site(spark, t["sitemap_sections"], site, lines=t["list_lines"])
    return plan.manifest().select("section", "file_no", "file_name")


def byte_limited_site_build(
    spark: SparkSession, tables_dir: str, limit_bytes: int = 20_000, out_dir: str | None = None
) -> DataFrame:
    """Publish the site under a small byte limit: files cut by size, not count."""
    t = open_tables(spark, tables_dir)
    site = site_options(limit_bytes=limit_bytes)
    manifest = build_site(spark, t["sitemap_sections"], site, out_dir or new_output_dir(spark), lines=t["list_lines"])
    return manifest.select(*MANIFEST_COLUMNS)


def run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URLs per section and each file's offset and count, as a table."""
    t = open_tables(spark, tables_dir)
    site = site_options(limit_urls=1_000)
    manifest = plan_site(spark, t["sitemap_sections"], site, lines=t["list_lines"]).manifest()
    earlier = Window.partitionBy("section").orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("section")
    return manifest.select(
        "section",
        "file_no",
        F.coalesce(F.sum("n_urls").over(earlier), F.lit(0)).cast("bigint").alias("url_offset"),
        "n_urls",
        F.sum("n_urls").over(whole).cast("bigint").alias("section_urls"),
    )


def section_size_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URL and file counts per section under two count limits, from the
    entries themselves rather than count queries."""
    t = open_tables(spark, tables_dir)
    site = site_options()
    sections = _sections(t, site)
    entries = union_entries([unordered_entries(spark, s, site, t["list_lines"]) for s in sections])
    counts = entries.groupBy("section_no").agg(F.count(F.lit(1)).alias("n_rows"))
    names = literal_frame(spark, [(s.name, s.section_no) for s in sections], "section string, section_no int")
    n = F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint")
    return (
        F.broadcast(names)
        .join(counts, "section_no", "left")
        .select(
            "section",
            n.alias("n_rows"),
            F.greatest(F.ceil(n / 1000), F.lit(1)).cast("bigint").alias("files_1000"),
            F.greatest(F.ceil(n / 50000), F.lit(1)).cast("bigint").alias("files_50000"),
        )
    )


def file_lastmod_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest lastmod of every file of the default build (null for an
    empty file): a date an index can carry per file, so that crawlers
    fetch again only the files whose pages changed. ISO dates of one file
    share one offset, so the text maximum is the newest instant."""
    t = open_tables(spark, tables_dir)
    plan = plan_site(spark, t["sitemap_sections"], site_options(), lines=t["list_lines"])
    newest = plan.placed.groupBy("section_no", "file_no").agg(F.max("lastmod").alias("newest_lastmod"))
    return (
        plan.manifest()
        .join(newest, ["section_no", "file_no"], "left")
        .select("section", "file_no", "file_name", "n_urls", "newest_lastmod")
    )


def render_index_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One <sitemap> element per file of the default build."""
    t = open_tables(spark, tables_dir)
    site = site_options()
    manifest = plan_site(spark, t["sitemap_sections"], site, lines=t["list_lines"]).manifest()
    return index_entries(manifest, site).select("section", "file_no", "loc", "lastmod", "xml", "index_bytes")


def build_site_sitemaps(spark: SparkSession, tables_dir: str, out_dir: str | None = None, **site_changes) -> DataFrame:
    """Publish the whole site: files of every enabled section, then the
    index; returns the manifest of what was written."""
    t = open_tables(spark, tables_dir)
    site = site_options(**site_changes)
    out_dir = out_dir or new_output_dir(spark)
    manifest = build_site(spark, t["sitemap_sections"], site, out_dir, lines=t["list_lines"])
    return manifest.select(*MANIFEST_COLUMNS)


def write_xml(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All files uncompressed (gzip off for every section), limit 1,000."""
    t = open_tables(spark, tables_dir)
    site = site_options(limit_urls=1_000, use_gzip=False)
    sections = [s.with_(use_gzip=False) for s in sections_from_table(t["sitemap_sections"])]
    out_dir = out_dir or new_output_dir(spark)
    manifest = build_site(spark, sections, site, out_dir, lines=t["list_lines"])
    return manifest.select("file_path", "n_urls", "n_bytes", "sha256")


def write_gzip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Files gzipped where the site or section asks, limits before
    compression; sizes before and after."""
    t = open_tables(spark, tables_dir)
    site = site_options(limit_urls=1_000)
    out_dir = out_dir or new_output_dir(spark)
    manifest = build_site(spark, t["sitemap_sections"], site, out_dir, lines=t["list_lines"])
    return manifest.select("file_path", "n_urls", "n_bytes", "gz_bytes")


def write_index_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish with defaults and return the index's entries in order."""
    t = open_tables(spark, tables_dir)
    site = site_options()
    out_dir = out_dir or new_output_dir(spark)
    manifest = build_site(spark, t["sitemap_sections"], site, out_dir, lines=t["list_lines"])
    entries = index_entries(manifest, site)
    ranked = row_position(entries.select("section_no", "file_no", "loc", "lastmod"), "section_no, file_no", "ordinal")
    return ranked.select((F.col("ordinal") + 1).cast("int").alias("ordinal"), "loc", "lastmod")


def read_sitemaps(spark: SparkSession, folder: str) -> DataFrame:
    """Read written sitemap files, plain or gzipped, into one row per <url>:
    file_name, loc, lastmod, changefreq, priority, entities decoded."""
    schema = "loc string, lastmod string, changefreq string, priority string"
    df = (
        spark.read.format("xml")
        .option("rowTag", "url")
        .option("ignoreSurroundingSpaces", False)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.xml*")
        .schema(schema)
        .load(folder)
    )
    name = F.col("_metadata.file_name")
    return df.where(name != F.lit("sitemap.xml")).select(
        name.alias("file_name"), "loc", "lastmod", "changefreq", "priority"
    )


def read_back_sitemaps(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish (limit 1,000), then read every written file back."""
    out_dir = out_dir or new_output_dir(spark)
    build_site_sitemaps(spark, tables_dir, out_dir, limit_urls=1_000).count()
    return read_sitemaps(spark, out_dir)


def list_sitemap_files(spark: SparkSession, folder: str) -> DataFrame:
    """Relative paths of the sitemap files under a folder (index excluded)."""
    fs, root = filesystem_of(folder)
    from pyarrow import fs as pafs

    infos = fs.get_file_info(pafs.FileSelector(root, recursive=True))
    paths = sorted(
        posixpath.relpath(i.path, root)
        for i in infos
        if i.type == pafs.FileType.File and (i.path.endswith(".xml") or i.path.endswith(".xml.gz"))
    )
    return literal_frame(spark, [(p,) for p in paths], "file_path string")


def stale_sitemap_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build with limit 500, then with defaults into the same folder; list
    sitemap files on disk that the second manifest does not name."""
    out_dir = out_dir or new_output_dir(spark)
    t = open_tables(spark, tables_dir)
    build_site(spark, t["sitemap_sections"], site_options(limit_urls=500), out_dir, lines=t["list_lines"]).count()
    second = build_site(spark, t["sitemap_sections"], site_options(), out_dir, lines=t["list_lines"])
    on_disk = list_sitemap_files(spark, out_dir).where(F.col("file_path") != "sitemap.xml")
    return on_disk.join(second.select("file_path"), "file_path", "left_anti")


def rebuild_named_sections(
    spark: SparkSession, tables_dir: str, names=("news", "articles"), out_dir: str | None = None
) -> DataFrame:
    """Full build, then rebuild only the named sections with limit 1,000;
    the index is rewritten from the untouched sections' saved manifest and
    the rebuilt files."""
    out_dir = out_dir or new_output_dir(spark)
    t = open_tables(spark, tables_dir)
    first = build_site(spark, t["sitemap_sections"], site_options(), out_dir, lines=t["list_lines"])
    rebuilt = rebuild_sections(
        spark, t["sitemap_sections"], site_options(limit_urls=1_000), out_dir, first, names, lines=t["list_lines"]
    )
    return rebuilt.select("section", "file_no", "file_name", "rebuilt")


def rebuild_sections(spark, sections_table, site: Site, out_dir: str, saved_manifest: DataFrame, names, lines=None):
    """Rebuild only the named sections and rewrite the index so it lists the
    saved files of every other section and the new files of these."""
    names = set(names)
    all_sections = sections_from_table(sections_table)
    chosen = [s for s in all_sections if s.name in names]
    plan = plan_site(spark, chosen, site.with_(include_root_page=False), lines=lines)
    written = write_site_files(plan, out_dir)
    keep = saved_manifest.where(~F.col("section").isin(*names)).select(
        "section", "section_no", "file_no", "file_name", F.lit(False).alias("rebuilt")
    )
    new = written.select("section", "section_no", "file_no", "file_name", F.lit(True).alias("rebuilt"))
    index = freeze(keep.unionByName(new))
    write_index(spark, index, site, out_dir)
    return index


def validate_site_config(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every problem or fallback of every section, before a build."""
    t = open_tables(spark, tables_dir, names=("sitemap_sections",))
    problems = check_sections(sections_from_table(t["sitemap_sections"]))
    return literal_frame(spark, [(p.section, p.problem) for p in problems], "section string, problem string")


def section_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each published section's changefreq and priority as printed."""
    t = open_tables(spark, tables_dir, names=("sitemap_sections",))
    site = site_options()
    rows = [(s.name, s.printed_changefreq(), s.printed_priority()) for s in _sections(t, site)]
    return literal_frame(spark, rows, "section string, changefreq string, priority string")


def assemble_urlset(spark: SparkSession, tables_dir: str, limit_urls: int = 500) -> DataFrame:
    """Each price file's full text, its entries in order inside urlset."""
    t = open_tables(spark, tables_dir)
    price = _section(t, "price").with_(use_gzip=False)
    site = site_options(limit_urls=limit_urls, include_root_page=False)
    plan = plan_site(spark, [price], site)
    return assemble_bodies(plan.placed, plan.manifest())


def assemble_bodies(placed: DataFrame, manifest: DataFrame) -> DataFrame:
    """(file_name, body, n_bytes) per file from placed entries.

    Each file's text is one value, so this is for inspection and small
    files; the file writer streams instead.
    """
    bodies = placed.groupBy("section_no", "file_no").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("pos", "xml"))), lambda e: e["xml"]), ""
        ).alias("entries")
    )
    body = F.when(F.col("entries").isNull(), F.lit(EMPTY_URLSET)).otherwise(
        F.concat(F.lit(URLSET_HEADER), F.col("entries"), F.lit(URLSET_CLOSE))
    )
    return (
        manifest.join(bodies, ["section_no", "file_no"], "left")
        .select(F.col("file_name"), body.alias("body"))
        .withColumn("n_bytes", utf8_length(F.col("body")))
    )


def build_orders_sitemap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which sitemap files the orders table needs, and how large each is."""
    open_tables(spark, tables_dir, names=("orders",))
    orders = Section(
        name="orders",
        section_no=1,
        source="sql",
        enabled=True,
        data_query="SELECT o_orderkey, o_orderdate FROM orders",
        id_column="o_orderkey",
        lastmod_column="o_orderdate",
        url_location="order/%s.html",
        url_priority="0.9",
        url_changefreq="daily",
        use_gzip=False,
    )
    site = site_options(limit_urls=1_000, include_root_page=False)
    plan = plan_site(spark, [orders], site)
    return plan.manifest().select("file_no", "file_name", "n_urls", "n_bytes")


def _benchmark_sections() -> list[Section]:
    common = dict(source="sql", enabled=True, url_priority="0.5", url_changefreq="never")
    return [
        Section(
            name="lineitem",
            section_no=1,
            data_query="SELECT concat(l_orderkey, '-', l_linenumber) AS id, l_shipdate, l_orderkey, l_linenumber "
            "FROM lineitem",
            id_column="id",
            lastmod_column="l_shipdate",
            order_by="l_orderkey, l_linenumber",
            url_location="lineitem/%s.html",
            **common,
        ),
        Section(
            name="orders",
            section_no=2,
            data_query="SELECT o_orderkey, o_orderdate FROM orders",
            id_column="o_orderkey",
            lastmod_column="o_orderdate",
            url_location="order/%s.html",
            **common,
        ),
        Section(
            name="part",
            section_no=3,
            data_query="SELECT p_partkey FROM part",
            id_column="p_partkey",
            lastmod_column="NOW()",
            url_location="part/%s.html",
            **common,
        ),
        Section(
            name="customer",
            section_no=4,
            data_query="SELECT c_custkey FROM customer",
            id_column="c_custkey",
            lastmod_column="NOW()",
            url_location="customer/%s.html",
            **common,
        ),
    ]


def baseline_four_section_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Benchmark build: lineitem, orders, part and customer as four gzip
    sections with default limits, files and index written."""
    open_tables(spark, tables_dir, names=("lineitem", "orders", "part", "customer"))
    site = site_options(include_root_page=False)
    out_dir = out_dir or new_output_dir(spark)
    manifest = build_site(spark, _benchmark_sections(), site, out_dir)
    return manifest.select(*MANIFEST_COLUMNS)
