"""Jobs over the content change log: merges, delays, rebuild decisions and
change frequencies."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.local import literal_frame
from ..functions.dates import format_lastmod, to_utc_literal
from ..functions.urls import absolute_loc, url_from_template
from ..operators.entries import union_entries, unordered_entries
from ..operators.changes import distinct_changes, latest_changes, merge_into, summarize_changes
from ..operators.as_of import latest_before
from ..operators.positions import freeze, row_position
from ..options import Section, sections_from_table
from .site import plan_site
from .tables import new_output_dir, open_tables, site_options

# Content tables and the sections that publish them.
TABLE_SECTIONS = {
    "price_offers": "price",
    "companies": "company",
    "news_posts": "news",
    "articles": "articles",
}


def latest_change_per_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest change of every changed row, repeated deliveries ignored."""
    t = open_tables(spark, tables_dir, names=("content_changes",))
    return latest_changes(t["content_changes"])


def merge_table_changes(stored: DataFrame, changes: DataFrame, table: str, key: str = "id") -> DataFrame:
    """A stored table (key, lastmod) after the change log's rows for it:
    (key, lastmod, last_change_at)."""
    mine = distinct_changes(changes.where(F.col("source_table") == table))
    summaries = summarize_changes(mine, ["row_id"])
    return merge_into(stored.select(key, "lastmod"), key, summaries, "row_id")


def merge_changes_into_offers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the change log into the stored offers table; the merged table
    is written as a new version and read back."""
    t = open_tables(spark, tables_dir, names=("price_offers", "content_changes"))
    merged = merge_table_changes(t["price_offers"], t["content_changes"], "price_offers")
    out_dir = out_dir or new_output_dir(spark, "offers")
    merged.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def _section_loc(sections: dict[str, Section], site) -> F.Column:
    """loc of a changed row from its table's section mask."""
    expr = None
    for table, name in TABLE_SECTIONS.items():
        s = sections[name]
        loc = absolute_loc(url_from_template(F.col("row_id"), s.effective_mask()), s.effective_site_href(site))
        expr = F.when(F.col("source_table") == table, loc) if expr is None else expr.when(F.col("source_table") == table, loc)
    return expr


def content_sections(sections: DataFrame) -> list[Section]:
    """The sections that publish the content tables."""
    by_name = {s.name: s for s in sections_from_table(sections)}
    return [by_name[n] for n in TABLE_SECTIONS.values()]


def stored_entries(spark: SparkSession, sections: list[Section], site) -> DataFrame:
    """(loc, section, id, lastmod) of every published row of the content tables."""
    parts = [unordered_entries(spark, s.with_(carry=("id",)), site) for s in sections]
    return union_entries(parts).select("loc", "section", "id", "lastmod")


def entry_changes(changes: DataFrame, sections: list[Section], site) -> DataFrame:
    """The change log with the loc, section and printed lastmod of each row's entry."""
    known = distinct_changes(changes.where(F.col("source_table").isin(*TABLE_SECTIONS)))
    section_of = F.create_map(*[x for kv in TABLE_SECTIONS.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    keyed = known.withColumn("loc", _section_loc({s.name: s for s in sections}, site)).withColumn("section", section_of[F.col("source_table")])
    # new_lastmod is printed as the entries print it; a null insert date is the run time.
    printed = format_lastmod(F.coalesce(F.col("new_lastmod").cast("timestamp"), to_utc_literal(site.now)))
    return keyed.withColumn("new_lastmod", F.when(F.col("new_lastmod").isNotNull() | (F.col("op") == "insert"), printed))


def merge_entries(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Stored entries after the changes of :func:`entry_changes`."""
    # A loc belongs to one row of one section (each has its own URL prefix).
    summaries = summarize_changes(changes.withColumnRenamed("row_id", "id"), ["loc", "section", "id"])
    return merge_into(stored, "loc", summaries, "loc", carry=("section", "id")).drop("last_change_at")


def upsert_published_entries(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep a stored entries table (loc, section, lastmod) current by
    merging the change log into it, keyed by loc."""
    t = open_tables(spark, tables_dir, names=("sitemap_sections", *TABLE_SECTIONS, "content_changes"))
    site = site_options(include_root_page=False)
    sections = content_sections(t["sitemap_sections"])
    base = out_dir or new_output_dir(spark, "entries")
    stored_entries(spark, sections, site).write.parquet(f"{base}/v1")
    merged = merge_entries(spark.read.parquet(f"{base}/v1"), entry_changes(t["content_changes"], sections, site))
    merged.select("loc", "section", "lastmod").write.parquet(f"{base}/v2")
    return spark.read.parquet(f"{base}/v2")


def published_files(spark: SparkSession, sections: DataFrame, site) -> DataFrame:
    """(source_table, row_id, file_name): the sitemap file that lists each
    published row of the content tables."""
    plan = plan_site(spark, [s.with_(carry=("id",)) for s in content_sections(sections)], site.with_(include_root_page=False))
    table_of = F.create_map(*[F.lit(x) for table, name in TABLE_SECTIONS.items() for x in (name, table)])
    names = plan.manifest().select("section_no", "file_no", "file_name")
    rows = plan.placed.select(table_of[F.col("section")].alias("source_table"), F.col("id").alias("row_id"), "section_no", "file_no")
    return rows.join(names, ["section_no", "file_no"]).groupBy("source_table", "row_id").agg(F.min("file_name").alias("file_name"))


def late_change_report(spark: SparkSession, tables_dir: str, late_after_s: int = 3600) -> DataFrame:
    """Per UTC day and table: changes that arrived more than an hour late,
    and the worst delay in whole seconds."""
    t = open_tables(spark, tables_dir, names=("content_changes",))
    changes = distinct_changes(t["content_changes"])
    delay_us = F.unix_micros("received_at") - F.unix_micros("changed_at")
    late = changes.where(delay_us > F.lit(late_after_s * 1_000_000))
    return late.groupBy(F.to_date("changed_at").alias("day"), "source_table").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_late"),
        F.max(F.floor(delay_us / F.lit(1_000_000))).cast("bigint").alias("max_delay_s"),
    )


_FROM_TABLE = re.compile(r"\bFROM\s+`?(\w+)`?", re.IGNORECASE)


def source_table_of(query: str | None) -> str | None:
    """The table named after the first FROM of a section's query."""
    m = _FROM_TABLE.search(query or "")
    return m.group(1) if m else None


def sections_to_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SQL sections whose source table changed since their last checkpoint."""
    t = open_tables(spark, tables_dir, names=("sitemap_sections", "section_checkpoints", "content_changes"))
    sections = [
        (s.name, source_table_of(s.data_query))
        for s in sections_from_table(t["sitemap_sections"])
        if s.enabled is not False and s.source == "sql"
    ]
    table = literal_frame(spark, sections, "section string, source_table string")
    saved = t["section_checkpoints"].groupBy("section").agg(F.max("saved_at").alias("last_saved_at"))
    wanted = freeze(table.join(saved, "section", "left"))
    changes = distinct_changes(t["content_changes"]).select("change_id", "source_table", "changed_at")
    matched = changes.join(F.broadcast(wanted), "source_table").where(
        F.col("last_saved_at").isNull() | (F.col("changed_at") > F.col("last_saved_at"))
    )
    counts = matched.groupBy("section").agg(F.count(F.lit(1)).cast("bigint").alias("n_changes"))
    n = F.coalesce(F.col("n_changes"), F.lit(0)).cast("bigint")
    return wanted.join(counts, "section", "left").select(
        "section",
        "source_table",
        "last_saved_at",
        n.alias("n_changes"),
        ((n > 0) | F.col("last_saved_at").isNull()).alias("rebuild"),
    )


def price_file_hashes(spark: SparkSession, offers: DataFrame, price: Section, site) -> DataFrame:
    """Content fingerprints of the price section's files over given offers
    (id, lastmod, actual): (file_name, fingerprint). Equal fingerprints mean
    equal entries in equal order, hence identical bytes; no file's text is
    ever held in one value."""
    section = price.with_(source="frame", frame=offers.where(F.col("actual") == 1), count_query=None, use_gzip=False)
    plan = plan_site(spark, [section], site)
    names = plan.manifest().select("section_no", "file_no", "file_name")
    return plan.fingerprints().join(names, ["section_no", "file_no"]).select("file_name", "fingerprint")


def changed_files_after_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which price files change when the change log is applied."""
    t = open_tables(spark, tables_dir, names=("sitemap_sections", "price_offers", "content_changes"))
    price = [s for s in sections_from_table(t["sitemap_sections"]) if s.name == "price"][0]
    site = site_options(limit_urls=1_000, include_root_page=False)
    offers = t["price_offers"].select("id", "lastmod", "actual")
    merged = merge_table_changes(offers, t["content_changes"], "price_offers")
    after = freeze(merged.join(offers.select("id", "actual"), "id").select("id", "lastmod", "actual"))
    before_h = price_file_hashes(spark, offers, price, site).withColumnRenamed("fingerprint", "h1")
    after_h = price_file_hashes(spark, after, price, site).withColumnRenamed("fingerprint", "h2")
    joined = before_h.join(after_h, "file_name", "full_outer")
    status = (
        F.when(F.col("h1").isNull(), F.lit("added"))
        .when(F.col("h2").isNull(), F.lit("removed"))
        .when(F.col("h1") == F.col("h2"), F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    return joined.select("file_name", status.alias("status"))


# Largest median gap (seconds) for each frequency, in order.
CHANGEFREQ_THRESHOLDS = (("hourly", 3600), ("daily", 86400), ("weekly", 7 * 86400), ("monthly", 31 * 86400))


def changefreq_from_history(spark: SparkSession, tables_dir: str, min_changes: int = 3) -> DataFrame:
    """A per-page changefreq from the median gap between its changes.

    Gaps come from one global sort, so a page that changed very often is
    spread over many tasks. Its gaps are then counted by length: they add up
    to the time the log spans, so there are few distinct ones.
    """
    t = open_tables(spark, tables_dir, names=("content_changes",))
    keys = ("source_table", "row_id")
    times = (
        distinct_changes(t["content_changes"])
        .where(F.col("op").isin("insert", "update"))
        .select(*keys, "changed_at")
        .distinct()
    )
    numbered = row_position(times, "changed_at", group_cols=keys)
    prev = numbered.select(*keys, (F.col("pos") + 1).alias("pos"), F.col("changed_at").alias("prev_at"))
    gap_us = F.unix_micros("changed_at") - F.unix_micros("prev_at")
    # Twice the whole seconds, and one more for a rest: this keeps the order and the limits.
    gap = (F.floor(gap_us / 1_000_000) * 2 + (gap_us % 1_000_000 > 0).cast("int")).alias("gap")
    median = (
        numbered.join(prev, [*keys, "pos"])
        .select(*keys, gap)
        .groupBy(*keys)
        .agg((F.count(F.lit(1)) + 1).alias("n_changes"), F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY gap)").alias("gap"))
        .where(F.col("n_changes") >= min_changes)
    )
    freq = F.lit("yearly")
    for name, limit in reversed(CHANGEFREQ_THRESHOLDS):
        freq = F.when(F.col("gap") <= 2 * limit, F.lit(name)).otherwise(freq)
    return median.select(*keys, "n_changes", F.floor(F.col("gap") / 2).cast("bigint").alias("median_gap_s"), freq.alias("changefreq"))


def changes_by_checkpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each change the checkpoint in force at its time, and whether the
    page lay within the published range (it needs a refresh) or still waited
    to be appended."""
    t = open_tables(spark, tables_dir, names=("content_changes", "section_checkpoints"))
    section_of = F.create_map(*[F.lit(x) for kv in TABLE_SECTIONS.items() for x in kv])
    changes = distinct_changes(t["content_changes"]).select(
        "change_id", section_of[F.col("source_table")].alias("section"), "row_id", "changed_at"
    )
    saved = t["section_checkpoints"].groupBy("section", "saved_at").agg(F.max("last_id").alias("last_id"))
    saves = saved.select("section", F.col("saved_at").alias("changed_at"), "last_id")
    return latest_before(changes, saves, "section", "changed_at").select(
        "change_id",
        "section",
        "row_id",
        "changed_at",
        F.col("state.changed_at").alias("saved_at"),
        F.col("state.last_id").alias("last_id"),
        F.coalesce(F.col("row_id") <= F.col("state.last_id"), F.lit(False)).alias("published"),
    )


def changed_pages_overlap(spark: SparkSession, tables_dir: str, log_entries: int = 16) -> DataFrame:
    """How many pages changed on either and on both of any two days, by table.

    One theta sketch for each table and day keeps a sample of 2 ** 16 pages;
    sketches can be joined and intersected, so no pair of days reads the log
    again. The standard error is 0.4% of the pages that changed on either day.
    """
    t = open_tables(spark, tables_dir, names=("content_changes",))
    page = F.concat_ws(" ", "source_table", "row_id")
    days = t["content_changes"].groupBy("source_table", F.to_date("changed_at").alias("day"))
    sketches = freeze(days.agg(F.theta_sketch_agg(page, log_entries).alias("pages")))
    a, b = (sketches.select("source_table", F.col("day").alias(f"day_{x}"), F.col("pages").alias(x)) for x in "ab")
    both = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    either = F.theta_sketch_estimate(F.theta_union("a", "b", log_entries))
    return a.join(b, "source_table").where("day_a < day_b").select(
        "source_table", "day_a", "day_b", either.cast("double").alias("n_either_est"), both.cast("double").alias("n_both_est")
    )
