"""Joins in which one key may hold much of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .positions import freeze

# A key is hot when it holds more than this share of all rows, so there are
# fewer hot keys than its inverse, whatever the size of the table.
HOT_SHARE = 1e-3


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """``rows`` joined (``inner`` or ``left``) with ``groups``, which holds
    one row for each key.

    The groups of hot keys, fewer than 1,000, are broadcast, so their rows
    stay where they are; all other keys are small and meet in a shuffle. Both
    tables are read several times and should be stored ones.
    """
    limit = rows.count() * HOT_SHARE
    many = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > limit).select(*keys)
    hot = freeze(groups.join(F.broadcast(many), keys, "left_semi"))
    spread = rows.join(F.broadcast(hot), keys)
    rest = rows.join(F.broadcast(hot.select(*keys)), keys, "left_anti")
    return spread.unionByName(rest.join(groups, keys, how))
