"""As-of joins: for each row, the latest state saved by then.

A join on a range of times would compare every row with every state of its
key. Here rows and states are sorted together by key and time. A row takes the
last state before it in its sort partition, or else the last one of an
earlier partition. A key that holds most of the rows is so spread like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .positions import freeze


def latest_before(rows: DataFrame, states: DataFrame, key: str, time: str) -> DataFrame:
    """Add ``state``, a struct of the columns of ``states`` but the key: the
    latest state of the row's key at or before its time, null if there is none.

    Both tables have the columns ``key`` and ``time``; ``states`` holds one row
    for each pair of them. Rows without a key or time have no state.
    """
    fields = [c for c in states.columns if c != key]
    seen = states.select(key, time, F.struct(*fields).alias("state"), F.lit(0).alias("_row"))
    both = rows.withColumn("_row", F.lit(1)).unionByName(seen, allowMissingColumns=True)
    placed = freeze(both.repartitionByRange(key, time, "_row").withColumn("_part", F.spark_partition_id()))
    inside = Window.partitionBy("_part", key).orderBy(time, "_row")
    # One row for each key and partition, whatever the number of rows.
    last = placed.groupBy("_part", key).agg(F.max_by("state", F.when(F.col("_row") == 0, F.col(time))).alias("_last"))
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = last.select("_part", key, F.last("_last", ignorenulls=True).over(earlier).alias("_before"))
    found = placed.withColumn("state", F.last("state", ignorenulls=True).over(inside)).where("_row = 1")
    return found.join(before, ["_part", key], "left").select(
        *rows.columns, F.when(F.col(time).isNotNull(), F.coalesce("state", "_before")).alias("state")
    )
