"""The whole site: sections to entries, files, manifest and index.

``plan_site`` builds everything that does not touch the output folder:
the rendered entries of every section, their file numbers and the file
manifest. ``build_site`` then writes every file from the executors, writes
the index last, and returns the manifest of what was written.

Jobs per build: per section a range shuffle and a checkpoint (sections run
concurrently from driver threads), one aggregation for the file statistics,
one shuffle that gathers each file's rows for the writers, and one task that
writes the index.
"""

from __future__ import annotations

import concurrent.futures as cf
import math
import posixpath
import uuid
import warnings
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import format_day
from ..functions.xml import EMPTY_FILE_BYTES, FOOTER_BYTES, HEADER_BYTES, sitemap_xml, url_xml, utf8_length
from ..operators.entries import render_entries, section_entries, union_entries
from ..operators.local import literal_frame
from ..operators.positions import checkpoint_dir, freeze, row_position
from ..operators.split import (
    byte_cut_labels,
    count_cut_stats,
    file_stats_from_labels,
    sections_needing_byte_cut,
    split_by_count,
)
from ..operators.stable_cut import with_range_start
from ..options import PROTOCOL_MAX_INDEX_ENTRIES, Section, Site, runnable_sections, sections_from_table
from ..sinks.files import write_files

# Manifests of up to this many files are broadcast to the rows they name.
BROADCAST_FILES = 200_000
# Uncompressed bytes a write task aims to handle.
TARGET_TASK_BYTES = 256 << 20
MAX_PARALLEL_SECTIONS = 8
ENTRY_PARTS = ("loc", "lastmod", "changefreq", "priority")


@dataclass
class SitePlan:
    """Entries and file layout of a site, before anything is written."""

    spark: SparkSession
    site: Site
    sections: DataFrame  # section, section_no, radical, storage, gzip, separator
    entries: DataFrame  # rendered: + xml, entry_bytes
    placed: DataFrame  # entries + file_no
    file_stats: DataFrame  # section_no, file_no, n_urls, entry_bytes (frozen)
    small_section_table: bool = True

    def manifest(self) -> DataFrame:
        """One row per file, including the single empty file of a section
        without rows: section, section_no, file_no, file_name, file_path,
        gzip, n_urls, n_bytes (uncompressed)."""
        return manifest_from_stats(self.file_stats, self.sections, self.small_section_table)

    def numbered_after(self, last: int) -> SitePlan:
        """The same plan with its files numbered from ``last`` + 1."""
        later = (F.col("file_no") + last).cast("int")
        return replace(
            self, placed=self.placed.withColumn("file_no", later), file_stats=self.file_stats.withColumn("file_no", later)
        )

    def fingerprints(self) -> DataFrame:
        """A 64-bit fingerprint of every file's content: the XOR of a hash
        of each entry with its position, so any change of an entry, its
        order or its file changes it (0 for an empty file)."""
        entry_hash = F.xxhash64("pos", "loc", "lastmod", "changefreq", "priority")
        per_file = self.placed.groupBy("section_no", "file_no").agg(F.bit_xor(entry_hash).alias("fingerprint"))
        return self.manifest().select("section_no", "file_no", "file_path").join(
            per_file, ["section_no", "file_no"], "left"
        ).select("section_no", "file_no", "file_path", F.coalesce("fingerprint", F.lit(0)).alias("fingerprint"))


def section_table(spark: SparkSession, sections: list[Section], site: Site) -> DataFrame:
    """A few rows, one per section: names and file naming options."""
    rows = [
        (s.name, s.section_no, s.effective_radical(), s.effective_storage(), s.effective_gzip(site), site.separator)
        for s in sections
    ]
    schema = "section string, section_no int, radical string, storage string, gzip boolean, separator string"
    return literal_frame(spark, rows, schema)


def file_name_col(radical, separator, file_no, gz) -> F.Column:
    return F.concat(
        radical, separator, file_no.cast("string"), F.when(gz, F.lit(".xml.gz")).otherwise(F.lit(".xml"))
    )


def manifest_from_stats(file_stats: DataFrame, sections: DataFrame, small_section_table: bool = True) -> DataFrame:
    """Attach names to per-file statistics and add the empty file of every
    section that has no entries. Files are named by their number, or by the
    column ``label`` where there is one."""
    label = "label" if "label" in file_stats.columns else "file_no"
    empty = (
        sections.select("section_no")
        .join(file_stats.select("section_no").distinct(), "section_no", "left_anti")
        .select(
            "section_no",
            F.lit(1).cast("int").alias("file_no"),
            F.lit(0).cast("bigint").alias("n_urls"),
            F.lit(0).cast("bigint").alias("entry_bytes"),
            F.lit(0 if label == "label" else 1).alias("_label"),
        )
    )
    stats = file_stats.select("section_no", "file_no", "n_urls", "entry_bytes", F.col(label).alias("_label")).unionByName(empty)
    named = stats.join(F.broadcast(sections) if small_section_table else sections, "section_no")
    file_name = file_name_col(F.col("radical"), F.col("separator"), F.col("_label"), F.col("gzip"))
    n_bytes = F.when(
        F.col("n_urls") > 0, F.lit(HEADER_BYTES) + F.col("entry_bytes") + F.lit(FOOTER_BYTES)
    ).otherwise(F.lit(EMPTY_FILE_BYTES))
    return named.select(
        "section",
        "section_no",
        F.col("file_no").cast("int").alias("file_no"),
        file_name.alias("file_name"),
        F.concat(F.col("storage"), file_name).alias("file_path"),
        "gzip",
        F.col("n_urls").cast("bigint").alias("n_urls"),
        n_bytes.cast("bigint").alias("n_bytes"),
    )


def _is_there(spark: SparkSession, section: Section) -> bool:
    """False, with a warning, for a file section whose file is missing."""
    if section.source != "file" or not section.path:
        return True
    try:
        spark.read.text(section.path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        warnings.warn(f"section {section.name} is skipped: {section.path} does not exist", stacklevel=2)
        return False
    return True


def _resolve_sections(spark: SparkSession, sections, site: Site) -> list[Section]:
    if isinstance(sections, DataFrame):
        sections = sections_from_table(sections)
    run = [s.with_(path=s.effective_path(site)) for s in runnable_sections(list(sections), site)]
    return [s for s in run if _is_there(spark, s)]


def site_entries(
    spark: SparkSession,
    sections: list[Section],
    site: Site,
    lines: DataFrame | None = None,
    apply_count_cap: bool = False,
) -> DataFrame:
    """Entries of all given sections, in section order, duplicates kept.

    Sections are numbered concurrently: each one's sort and checkpoint is a
    separate Spark job, and small sections would otherwise leave the
    cluster idle.
    """
    workers = max(1, min(MAX_PARALLEL_SECTIONS, len(sections)))
    with cf.ThreadPoolExecutor(max_workers=workers) as pool:
        parts = list(pool.map(lambda s: section_entries(spark, s, site, lines, apply_count_cap), sections))
    return union_entries(parts)


def plan_site(
    spark: SparkSession,
    sections,
    site: Site,
    lines: DataFrame | None = None,
    apply_count_cap: bool = False,
    block_rows: int | None = None,
) -> SitePlan:
    """Validate the sections, number and render their entries, and cut them
    into files exactly as a serial writer would."""
    run = _resolve_sections(spark, sections, site)
    entries = site_entries(spark, run, site, lines, apply_count_cap)
    return plan_from_entries(spark, entries, section_table(spark, run, site), site, block_rows=block_rows)


def plan_from_entries(
    spark: SparkSession,
    entries: DataFrame,
    sections: DataFrame,
    site: Site,
    block_rows: int | None = None,
    small_section_table: bool = True,
) -> SitePlan:
    """Cut positioned entries (section_no, pos, loc, lastmod, changefreq,
    priority) into files.

    ``sections`` names every section (section, section_no, radical,
    storage, gzip, separator), including those without entries. Sections
    derived from data (one per company, say) can be many; pass
    ``small_section_table=False`` so that they are joined, not broadcast.
    """
    entries = render_entries(entries)
    stats = freeze(count_cut_stats(entries, site.limit_urls))
    flagged = freeze(sections_needing_byte_cut(stats, site.limit_bytes))
    counted = stats.select("section_no", "file_no", "n_urls", "entry_bytes")
    if flagged.isEmpty():
        placed, file_stats = split_by_count(entries, site.limit_urls), counted
    else:
        by_bytes = entries.join(flagged, "section_no", "left_semi")
        labels = freeze(byte_cut_labels(by_bytes, site.limit_urls, site.limit_bytes, block_rows=block_rows))
        placed = split_by_count(entries.join(flagged, "section_no", "left_anti"), site.limit_urls).unionByName(
            by_bytes.join(labels.select("section_no", "pos", "file_no"), ["section_no", "pos"])
        )
        file_stats = counted.join(flagged, "section_no", "left_anti").unionByName(file_stats_from_labels(labels))
    return SitePlan(spark, site, sections, entries, placed, file_stats, small_section_table)


def plan_stable_files(spark: SparkSession, entries: DataFrame, sections: DataFrame, site: Site, limit: int) -> SitePlan:
    """Cut entries (section_no, place, loc, lastmod, changefreq, priority)
    into files that each cover an aligned range of places with at most
    ``limit`` pages, in order of place. Files are named by their range's start."""
    cut = freeze(with_range_start(entries.select("section_no", F.col("place").cast("bigint").alias("place"), *ENTRY_PARTS), limit))
    rendered = render_entries(cut)
    stats = rendered.groupBy("section_no", "range_start").agg(
        F.count(F.lit(1)).alias("n_urls"), F.sum("entry_bytes").cast("bigint").alias("entry_bytes")
    )
    numbered = row_position(stats, "range_start", group_cols=("section_no",))
    numbered = freeze(numbered.select("*", (F.col("pos") + 1).cast("int").alias("file_no")).drop("pos"))
    # Positions count from the range's start, so other files don't move them.
    placed = rendered.join(numbered.select("section_no", "range_start", "file_no"), ["section_no", "range_start"]).withColumn(
        "pos", F.col("place") - F.col("range_start")
    )
    return SitePlan(spark, site, sections, rendered, placed, numbered.withColumnRenamed("range_start", "label"))


def _run_dir(spark: SparkSession, staging_dir: str | None) -> str:
    base = staging_dir or checkpoint_dir(spark)
    return posixpath.join(base.rstrip("/"), f"sitemill-run-{uuid.uuid4().hex}")


def write_site_files(
    plan: SitePlan, out_dir: str, staging_dir: str | None = None, only_files: DataFrame | None = None
) -> DataFrame:
    """Write every file of the plan (or only the ``(section_no, file_no)``
    pairs of ``only_files``) and return what was written.

    The write runs as exactly one job; its per-file results are saved as a
    small table in the run's staging folder and read back, so using the
    returned DataFrame never writes again.
    """
    spark = plan.spark
    run_dir = _run_dir(spark, staging_dir)
    manifest = plan.manifest()
    if only_files is not None:
        manifest = manifest.join(only_files.select("section_no", "file_no"), ["section_no", "file_no"], "left_semi")
    manifest = freeze(manifest)
    # One marker row makes the empty file of a section without entries.
    parts = ("loc", "lastmod", "changefreq", "priority")
    markers = manifest.where(F.col("n_urls") == 0).select(
        "section_no", "file_no", F.lit(-1).cast("bigint").alias("pos"), *[F.lit(None).cast("string").alias(c) for c in parts]
    )
    placed = plan.placed.select("section_no", "file_no", "pos", *parts)
    if only_files is not None:
        placed = placed.join(manifest.select("section_no", "file_no"), ["section_no", "file_no"], "left_semi")
    rows = placed.unionByName(markers)
    # Names come from the manifest, keyed by file: no key holds more than
    # limit_urls rows, so even a section that holds most of the site is
    # spread evenly. The manifest has one small row per file.
    names = manifest.select("section_no", "file_no", "file_path", "gzip")
    totals = manifest.agg(F.count(F.lit(1)).alias("n"), F.sum("n_bytes").alias("b")).first()
    n_files, total_bytes = int(totals["n"]), int(totals["b"] or 0)
    rows = rows.join(F.broadcast(names) if n_files <= BROADCAST_FILES else names, ["section_no", "file_no"])
    parallelism = spark.sparkContext.defaultParallelism
    # Files are hashed to tasks; with few files, four times as many tasks as
    # files keeps two large files from often sharing one task.
    n_tasks = min(4 * max(n_files, 1), max(4 * parallelism, math.ceil(total_bytes / TARGET_TASK_BYTES)))
    # Elements are rendered after the shuffle, which moves only their parts.
    xml = F.when(F.col("pos") >= 0, url_xml(*map(F.col, parts)))
    written = write_files(rows, out_dir, posixpath.join(run_dir, "staging"), n_tasks, kind="urlset", xml=xml)
    table = posixpath.join(run_dir, "written")
    written.write.mode("errorifexists").parquet(table)
    done = spark.read.parquet(table).withColumnsRenamed({"n_urls": "_urls", "n_bytes": "_bytes"}).drop("file_path")
    result = manifest.join(done, ["section_no", "file_no"], "left")
    as_planned = F.col("n_urls").eqNullSafe(F.col("_urls")) & F.col("n_bytes").eqNullSafe(F.col("_bytes"))
    wrong = result.where(~as_planned).select("file_path").limit(5).collect()
    if wrong:
        raise RuntimeError(f"written files differ from the plan: {', '.join(r.file_path for r in wrong)}")
    return result.drop("_urls", "_bytes")


def index_entries(manifest: DataFrame, site: Site) -> DataFrame:
    """One <sitemap> element per file, in section then file order."""
    loc = F.concat(F.lit(site.sitemaps_href), F.col("file_name"))
    lastmod = F.lit(format_day(site.now))
    return manifest.select(
        "section",
        "section_no",
        "file_no",
        loc.alias("loc"),
        lastmod.alias("lastmod"),
        sitemap_xml(loc, lastmod).alias("xml"),
    ).withColumn("index_bytes", utf8_length(F.col("xml")))


def write_index(
    spark: SparkSession,
    manifest: DataFrame,
    site: Site,
    out_dir: str,
    staging_dir: str | None = None,
    n_files: int | None = None,
):
    """Write the sitemap index after all files exist; never gzipped.

    The index is one file, so one task writes it; it has one small row per
    sitemap file. Warns above the protocol's 50,000 entries.
    """
    entries = index_entries(manifest, site)
    n = entries.count() if n_files is None else n_files
    if n > PROTOCOL_MAX_INDEX_ENTRIES:
        warnings.warn(f"sitemap index lists {n} files, above the protocol's {PROTOCOL_MAX_INDEX_ENTRIES}")
    # The index orders its rows by section and file, so the ordinal is one
    # number: section_no * 2^31 + file_no.
    rows = entries.select(
        F.lit(0).cast("int").alias("section_no"),
        F.lit(1).cast("int").alias("file_no"),
        (F.col("section_no").cast("bigint") * F.lit(1 << 31) + F.col("file_no")).alias("pos"),
        "xml",
        F.lit(site.index_name).alias("file_path"),
        F.lit(False).alias("gzip"),
    )
    run_dir = _run_dir(spark, staging_dir)
    written = write_files(rows, out_dir, posixpath.join(run_dir, "staging"), 1, kind="index")
    return written.collect()


def write_indexes(
    spark: SparkSession, manifest: DataFrame, order_by: str, site: Site, out_dir: str, per_index: int = PROTOCOL_MAX_INDEX_ENTRIES
) -> DataFrame:
    """Write index files sitemap-1.xml, sitemap-2.xml and so on, which list
    the manifest's files in the given order, ``per_index`` in each.

    Returns one row per index file: file_no, file_path, n_urls (its entries),
    n_bytes and sha256. Each index is one task's work at most.
    """
    placed = row_position(manifest, order_by)
    number = (F.floor(F.col("pos") / per_index) + 1).cast("int")
    loc = F.concat(F.lit(site.sitemaps_href), F.col("file_name"))
    rows = placed.select(
        F.lit(0).alias("section_no"),
        number.alias("file_no"),
        "pos",
        sitemap_xml(loc, F.lit(format_day(site.now))).alias("xml"),
        F.concat(F.lit("sitemap-"), number.cast("string"), F.lit(".xml")).alias("file_path"),
        F.lit(False).alias("gzip"),
    )
    staging = posixpath.join(_run_dir(spark, None), "staging")
    return freeze(write_files(rows, out_dir, staging, spark.sparkContext.defaultParallelism, kind="index"))


def publish_changed(
    plan: SitePlan, out_dir: str, previous: DataFrame, staging_dir: str | None = None, write_the_index: bool = True
) -> DataFrame:
    """Write only the files whose content differs from ``previous`` (the
    manifest an earlier :func:`publish_changed` returned for this folder),
    then the index listing every file.

    Returns one row per file: the manifest columns, ``fingerprint`` (keep
    it for the next run) and ``rewritten``; the sizes and hash of a file
    left as it was come from ``previous``.
    """
    spark = plan.spark
    prints = freeze(plan.fingerprints())
    old = previous.select(
        "file_path",
        F.col("fingerprint").alias("_old_fp"),
        F.col("gz_bytes").alias("_old_gz"),
        F.col("sha256").alias("_old_sha"),
    )
    compared = prints.join(old, "file_path", "left")
    changed = compared.where(F.col("_old_fp").isNull() | (F.col("_old_fp") != F.col("fingerprint")))
    written = write_site_files(plan, out_dir, staging_dir, only_files=changed.select("section_no", "file_no"))
    done = written.select("section_no", "file_no", "gz_bytes", "sha256")
    manifest = (
        plan.manifest()
        .join(compared.select("section_no", "file_no", "fingerprint", "_old_gz", "_old_sha"), ["section_no", "file_no"])
        .join(done, ["section_no", "file_no"], "left")
        .select(
            *plan.manifest().columns,
            F.when(F.col("sha256").isNotNull(), F.col("gz_bytes")).otherwise(F.col("_old_gz")).alias("gz_bytes"),
            F.coalesce("sha256", "_old_sha").alias("sha256"),
            "fingerprint",
            F.col("sha256").isNotNull().alias("rewritten"),
        )
    )
    manifest = freeze(manifest)
    if write_the_index:
        write_index(spark, manifest, plan.site, out_dir, staging_dir)
    return manifest


def build_site(
    spark: SparkSession,
    sections,
    site: Site,
    out_dir: str,
    lines: DataFrame | None = None,
    staging_dir: str | None = None,
    write_the_index: bool = True,
    block_rows: int | None = None,
    previous: DataFrame | None = None,
    apply_count_cap: bool = False,
) -> DataFrame:
    """Publish a site: validate, number, cut, write every file, then the index.

    Returns the manifest of written files: section, section_no, file_no,
    file_name, file_path, gzip, n_urls, n_bytes (uncompressed), gz_bytes
    (on disk, null for plain files), sha256 (of the bytes on disk) and
    xml_sha256 (of the uncompressed ones). With
    ``previous`` (an earlier manifest of this folder with fingerprints),
    only files whose content changed are rewritten; see
    :func:`publish_changed`.
    """
    plan = plan_site(spark, sections, site, lines=lines, apply_count_cap=apply_count_cap, block_rows=block_rows)
    if previous is not None:
        return publish_changed(plan, out_dir, previous, staging_dir, write_the_index)
    # Both sides of the written manifest are stored tables already.
    written = write_site_files(plan, out_dir, staging_dir)
    if write_the_index:
        write_index(spark, written, site, out_dir, staging_dir)
    return written

