"""Running totals over a whole table in a given order.

A window over all rows would send them through one task. Here the rows are
range-partitioned by the order, each partition sums its own rows, and one
total per partition gives what lies before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.positions import freeze

_PART, _SUM, _ROWS = "_rt_part", "_rt_sum", "_rt_rows"


def with_totals_before(df: DataFrame, order: list[Column], value: str, group: str | None = None) -> DataFrame:
    """Add ``total_before`` (sum of ``value``) and ``rows_before``: what the
    rows ahead of each row hold, in all or in its ``group`` (null is one).

    ``order`` must order rows totally, but for rows that are equal anyway.
    The sorted rows are frozen, as Spark samples the bounds of its ranges.
    """
    keys = [F.col(group).asc_nulls_first()] if group else []
    parts = freeze(df.repartitionByRange(*keys, *order).withColumn(_PART, F.spark_partition_id()))
    groups = [group] if group else []
    totals = parts.groupBy(_PART, *groups).agg(F.sum(value).alias(_SUM), F.count(F.lit(1)).alias(_ROWS))
    earlier = Window.partitionBy(*groups).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col(_PART).alias("_rt_p"),
        *[F.col(g).alias("_rt_g") for g in groups],
        F.coalesce(F.sum(_SUM).over(earlier), F.lit(0)).alias(_SUM),
        F.coalesce(F.sum(_ROWS).over(earlier), F.lit(0)).alias(_ROWS),
    )
    inside = Window.partitionBy(_PART, *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = parts.withColumn("total_before", F.coalesce(F.sum(value).over(inside), F.lit(0))).withColumn(
        "rows_before", F.count(F.lit(1)).over(inside)
    )
    same = F.col(_PART) == F.col("_rt_p")
    if group:
        same &= F.col(group).eqNullSafe(F.col("_rt_g"))
    return (
        local.join(offsets, same)
        .withColumn("total_before", F.col("total_before") + F.col(_SUM))
        .withColumn("rows_before", F.col("rows_before") + F.col(_ROWS))
        .drop(_PART, _SUM, _ROWS, "_rt_p", "_rt_g")
    )
