"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.hot_keys import join_groups
from ..operators.positions import freeze


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node whose component holds a smaller one, its
    smallest node being the root. ``edges`` has the long columns a and b.

    Large-star and small-star steps take turns until nothing changes: every
    node's neighbours move to the smallest of them, which takes a number of
    turns that grows with the logarithm of the longest chain.
    """
    larger, smaller = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    now = freeze(edges.where("a != b").select(larger, smaller).distinct())
    seen = _state(now)
    while seen[0]:
        both = now.select("node", F.col("root").alias("other")).union(now.select("root", "node"))
        least = freeze(both.groupBy("node").agg(F.least("node", F.min("other")).alias("root")))
        large = join_groups(both, least, ["node"]).where("other > node").select(F.col("other").alias("node"), "root").distinct()
        large = freeze(large)
        least = freeze(large.groupBy("node").agg(F.min("root").alias("least")))
        moved = join_groups(large, least, ["node"]).where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        now = freeze(moved.union(least).distinct())
        before, seen = seen, _state(now)
        if before == seen:
            break
    return now
