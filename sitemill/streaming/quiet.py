"""Lowering the changefreq of pages that have gone quiet.

A page is changed daily until a week passes without a change; it is weekly
from then to its next change. Every micro-batch reduces its changes to those
that can begin or end a quiet spell and saves them under its batch id, so a
batch replayed after a failure replaces its own rows.

Time is cut into spans as long as the quiet time. No spell lies within one
span, so of a page's inserts, updates or deletes in a span, only the first and
the last can matter, whatever arrives later. However often a page changes, few
rows are kept of it, and neither the order of arrival nor a repeated delivery
makes a difference.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .changes import read_change_stream, saved_batches

PAGE = ("source_table", "row_id")
WEEK = 7 * 86_400_000_000
SCHEMA = "source_table string, row_id long, op string, at long, change_id long"


def telling_changes(changes: DataFrame, quiet_us: int) -> DataFrame:
    """The first and last change (at, change_id) of each page, op and span."""
    change = F.struct("at", "change_id")
    span = F.col("at") - F.pmod("at", F.lit(quiet_us))
    ends = changes.groupBy(*PAGE, "op", span.alias("span")).agg(
        F.min(change).alias("first"), F.max(change).alias("last")
    )
    return ends.select(*PAGE, "op", F.inline(F.array_distinct(F.array("first", "last"))))


def stream_quiet_spells(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_location: str,
    quiet_us: int = WEEK,
    files_per_batch: int = 1,
    trigger: dict | None = None,
):
    """Start a query that follows every page of the change stream. Changes
    may arrive at any time, in any order and more than once; those without a
    page, an id or a time are left out. :func:`quiet_spells` reads the result."""
    changes = read_change_stream(spark, source_dir, files_per_batch).dropna(subset=[*PAGE, "change_id", "changed_at"])
    timed = changes.select(*PAGE, "op", F.unix_micros("changed_at").alias("at"), "change_id")

    def save(batch: DataFrame, batch_id: int) -> None:
        telling_changes(batch, quiet_us).write.mode("overwrite").parquet(posixpath.join(out_dir, f"batch_id={batch_id}"))

    return (
        timed.writeStream.foreachBatch(save)
        .option("checkpointLocation", checkpoint_location)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def quiet_spells(spark: SparkSession, out_dir: str, now: dt.datetime, quiet_us: int = WEEK) -> DataFrame:
    """(source_table, row_id, lowered_at, ended_at): when each page's
    changefreq was lowered, up to ``now``, and the change that ended it.
    ``quiet_us`` is that of the stream, or longer."""
    in_order = Window.partitionBy(*PAGE).orderBy("at", "change_id")
    # A page is gone from a delete to its next insert; what else comes then is ignored.
    came_or_went = F.when(F.col("op").isin("insert", "delete"), F.col("op"))
    before = F.last(came_or_went, ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    saved = saved_batches(spark, out_dir, SCHEMA).withColumn("gone", before.eqNullSafe("delete"))
    counted = saved.where(~F.col("gone") | (F.col("op") == "insert")).withColumn("until", F.lead("at").over(in_order))
    quiet = F.col("until").isNull() | (F.col("until") - F.col("at") > quiet_us)
    spells = counted.where(~F.col("op").eqNullSafe("delete") & quiet)
    lowered, end = F.timestamp_micros(F.col("at") + quiet_us), F.timestamp_micros("until")
    return spells.where(lowered <= F.lit(now)).select(*PAGE, lowered.alias("lowered_at"), F.when(end <= F.lit(now), end).alias("ended_at"))
