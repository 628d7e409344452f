"""Replacing a live site's sitemaps all at once.

Every build writes its files into a new folder of the live site, a release
that no crawler knows yet. Only when all of them are there, the index that
lists them is renamed into place. So crawlers find the old files or the new
ones, never a mixture: a build that fails half-way leaves an unlisted folder,
and its retry starts a new one. Earlier releases stay, since a crawler may
still be reading the index that lists them.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import posixpath
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.local import literal_frame
from ..operators.positions import row_position
from ..options import Section, Site
from .site import ENTRY_PARTS, SitePlan, plan_from_entries, section_table, write_index, write_site_files

_READ = pa.schema([("file_name", pa.string()), ("n_urls", pa.int64()), ("n_bytes", pa.int64()), ("sha256", pa.string())])


def plan_stored_entries(spark: SparkSession, entries: DataFrame, sections: list[Section], site: Site) -> SitePlan:
    """Cut a stored table (section, id, loc, lastmod) into files, in id order."""
    table = section_table(spark, sections, site)
    attributes = [(s.name, s.section_no, s.printed_changefreq(), s.printed_priority()) for s in sections]
    attributes = literal_frame(spark, attributes, "section string, section_no int, changefreq string, priority string")
    rows = entries.select("section", "id", "loc", "lastmod").join(F.broadcast(attributes), "section")
    placed = row_position(rows, "id, lastmod", group_cols=("section_no",))
    return plan_from_entries(spark, placed.select("section", "section_no", "pos", *ENTRY_PARTS), table, site)


def write_release(plan: SitePlan, live_dir: str, only_files: DataFrame | None = None) -> DataFrame:
    """Write the plan's files (or some of them) into a new release of the
    live site, still unlisted. Returns the manifest with its ``release``."""
    release = f"release-{uuid.uuid4().hex}"
    written = write_site_files(plan, posixpath.join(live_dir, release), only_files=only_files)
    return written.withColumn("release", F.lit(release))


def publish_release(plan: SitePlan, live_dir: str) -> DataFrame:
    """Write a whole release, then let the live site's index list it."""
    written = write_release(plan, live_dir)
    listed = written.withColumn("file_name", F.concat_ws("/", "release", "file_name"))
    write_index(plan.spark, listed, plan.site, live_dir)
    return written


def _measured(batches):
    for batch in batches:
        for name, content in zip(batch.column("file_name").to_pylist(), batch.column("content")):
            stream = io.BytesIO(content.as_py())
            stream = gzip.GzipFile(fileobj=stream) if name.endswith(".gz") else stream
            digest, n_bytes, n_urls, tail = hashlib.sha256(), 0, 0, b""
            while block := stream.read(1 << 20):
                digest.update(block)
                n_bytes += len(block)
                # A tag may lie across two blocks; the tail is too short to hold one.
                n_urls += (tail + block).count(b"<url>")
                tail = (tail + block)[-4:]
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip((name, n_urls, n_bytes, digest.hexdigest()), _READ)], schema=_READ)


def read_live_site(spark: SparkSession, live_dir: str, sections: list[Section], site: Site) -> DataFrame:
    """Read every file that the live index lists: section, file_no, file_name,
    n_urls, and n_bytes and sha256 of the uncompressed bytes. A listed file
    that is missing has no sizes."""
    index = spark.read.format("xml").option("rowTag", "sitemap").schema("loc string").load(posixpath.join(live_dir, site.index_name))
    parts = F.split("loc", "/")
    listed = index.select(F.element_at(parts, -2).alias("release"), F.element_at(parts, -1).alias("file_name"))
    release = listed.select("release").first()
    folder = posixpath.join(live_dir, release.release if release else "")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.xml*").load(folder)
    named = files.select(F.col("_metadata.file_name").alias("file_name"), "content")
    measured = named.mapInArrow(_measured, "file_name string, n_urls long, n_bytes long, sha256 string")
    table = section_table(spark, sections, site)
    stem = F.regexp_replace("file_name", r"[0-9]+\.xml(\.gz)?$", "")
    number = F.regexp_extract("file_name", r"([0-9]+)\.xml(\.gz)?$", 1).cast("int")
    by_stem = F.broadcast(table.select("section", F.concat("radical", "separator").alias("stem")))
    return (
        listed.join(measured, "file_name", "left")
        .select("*", stem.alias("stem"), number.alias("file_no"))
        .join(by_stem, "stem")
        .select("section", "file_no", "file_name", "n_urls", "n_bytes", "sha256")
    )
