"""Load-test tables of page records, generated by Spark.

Rows ``(id, subject, lastmod)`` for ids 1..n: ``subject`` is a number from
0 to 100 with two decimals (as text) and ``lastmod`` a time within the 365
days from 2014-01-01 01:00:00. Values come from an MD5 of the table name,
the seed and the id, never from a random generator, so a table is the same
however it is partitioned and however often it is made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Start of the lastmod range and its length in seconds (365 days).
LASTMOD_START = "2014-01-01 01:00:00"
LASTMOD_SPAN_SECONDS = 31_536_000


def _hash32(table: str, seed: int | None, part: int) -> F.Column:
    parts = [F.lit(table)] + ([F.lit(str(seed))] if seed is not None else []) + [F.col("id").cast("string")]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1 + 8 * part, 8), 16, 10).cast("bigint")


def synthetic_rows(spark: SparkSession, table: str, n: int, seed: int | None = None, partitions: int | None = None) -> DataFrame:
    """``n`` rows of a load-test table named ``table``."""
    ids = spark.range(1, n + 1, 1, partitions) if partitions else spark.range(1, n + 1)
    subject = F.format_number(F.pmod(_hash32(table, seed, 1), F.lit(10_001)) / F.lit(100.0), 2)
    seconds = F.pmod(_hash32(table, seed, 0), F.lit(LASTMOD_SPAN_SECONDS))
    start = F.lit(LASTMOD_START).cast("timestamp_ntz")
    lastmod = start + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds.cast("decimal(18,6)"))
    return ids.select(
        F.col("id").cast("bigint").alias("id"),
        F.regexp_replace(subject, ",", "").alias("subject"),
        lastmod.alias("lastmod"),
    )


def write_synthetic_table(spark: SparkSession, table: str, n: int, path: str, seed: int | None = None) -> None:
    """Write a load-test table as Parquet, replacing what was there."""
    synthetic_rows(spark, table, n, seed).write.mode("overwrite").parquet(path)
