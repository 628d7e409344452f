"""Keeping a section's written sitemap files current while changes stream in.

After every micro-batch of the change stream is upserted, the section's
files are planned again from the current table and each file gets a
content fingerprint. Only files whose fingerprint differs from the one last
written are rewritten, then the index; files the section no longer needs are removed
when this run wrote them, and reported otherwise. The hashes of the files
in the folder are saved per batch next to the stored table, so a restarted
job compares against what is really on disk.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.local import literal_frame
from ..operators.positions import released_after
from ..options import Section, Site
from ..plans.site import plan_site, publish_changed
from ..sinks.files import filesystem_of, join_path
from .changes import current_table, stream_table_upserts


def _hashes_dir(table_dir: str) -> str:
    return posixpath.join(table_dir, "files")


def _saved_hashes(spark: SparkSession, table_dir: str) -> DataFrame | None:
    from pyarrow import fs as pafs

    fs, root = filesystem_of(_hashes_dir(table_dir))
    if fs.get_file_info(root).type == pafs.FileType.NotFound:
        return None
    saved = spark.read.parquet(_hashes_dir(table_dir))
    last = saved.agg(F.max("batch_id")).first()[0]
    return saved.where(F.col("batch_id") == last).drop("batch_id")


def refresh_section_files(
    spark: SparkSession,
    base: DataFrame,
    table_dir: str,
    section: Section,
    site: Site,
    out_dir: str,
    batch_id: int,
    written_this_run: set[str],
) -> DataFrame:
    """Bring a section's files in ``out_dir`` up to date with the stored
    table; returns the section's file list (file_name, file_path, n_urls,
    n_bytes, sha256, fingerprint)."""
    current = current_table(spark, base.select("id", "lastmod"), table_dir)
    live = current.join(base.select("id", "actual"), "id").where(F.col("actual") == 1)
    frame = section.with_(source="frame", frame=live.select("id", "lastmod"), count_query=None)
    plan = plan_site(spark, [frame], site)
    previous = _saved_hashes(spark, table_dir)
    if previous is None:
        previous = literal_frame(spark, [], "file_path string, fingerprint long, gz_bytes long, sha256 string")
    # Files whose fingerprint changed are rewritten, then the index.
    files = publish_changed(plan, out_dir, previous)
    # File lists are one row per file, small next to the entries.
    written_this_run.update(r.file_path for r in files.where("rewritten").select("file_path").collect())
    needed = {r.file_path for r in files.select("file_path").collect()}
    fs, root = filesystem_of(out_dir)
    for path in sorted(written_this_run - needed):
        fs.delete_file(join_path(root, path))
        written_this_run.discard(path)
    target = posixpath.join(_hashes_dir(table_dir), f"batch_id={batch_id}")
    files.select("file_name", "file_path", "n_urls", "n_bytes", "gz_bytes", "sha256", "fingerprint").withColumn(
        "batch_id", F.lit(batch_id)
    ).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).drop("batch_id")


def stream_section_refresh(
    spark: SparkSession,
    source_dir: str,
    base: DataFrame,
    table: str,
    table_dir: str,
    section: Section,
    site: Site,
    out_dir: str,
    checkpoint_location: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Run the change stream to the end, refreshing the section's files
    after every micro-batch; returns the final file list."""
    written: set[str] = set()
    last: dict[str, DataFrame] = {}

    def after_batch(batch_id: int) -> None:
        with released_after():  # the file list is read from its own table
            last["files"] = refresh_section_files(spark, base, table_dir, section, site, out_dir, batch_id, written)

    query = stream_table_upserts(
        spark, source_dir, table, table_dir, checkpoint_location, files_per_batch, on_batch=after_batch
    )
    query.awaitTermination()
    if "files" not in last:
        after_batch(-1)
    return last["files"]
