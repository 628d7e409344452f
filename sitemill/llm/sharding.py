"""Contiguous shards of nearly equal size in bytes.

Documents stand in id order. Each partition's total gives what lies before
it, so every document knows the bytes ahead of it in the whole table, and
equal cuts of the whole put it into its shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.positions import freeze
from .running_totals import with_totals_before


def assign_shards(sizes: DataFrame, n_shards: int, id_col: str = "doc_id", size_col: str = "size") -> DataFrame:
    """Add ``shard`` (0 to n_shards - 1) and ``slot`` (gapless from 0 in each
    shard) to rows that hold an id and a size above 0.

    A row goes where its middle byte falls, so a shard's size differs from
    the equal share by less than the largest row. A shard stays empty when
    one row spans it whole. Rows without an id come first; rows that are
    equal in id and size may swap their slots.
    """
    sizes = freeze(sizes)  # the texts behind the sizes are read once
    order = [F.col(id_col).asc_nulls_first(), F.col(size_col).asc(), F.hash(*sizes.columns).asc()]
    placed = with_totals_before(sizes, order, size_col)
    total = sizes.agg(F.coalesce(F.sum(size_col), F.lit(0))).first()[0]
    middle = (F.col("total_before") + F.col(size_col) / 2) * n_shards / F.lit(float(max(total, 1)))
    placed = placed.withColumn("shard", F.least(F.floor(middle), F.lit(n_shards - 1)).cast("int")).drop("total_before")
    first = placed.groupBy("shard").agg(F.min("rows_before").alias("first_row"))
    return (
        placed.join(F.broadcast(first), "shard")  # one row for each shard
        .withColumn("slot", F.col("rows_before") - F.col("first_row"))
        .select(*sizes.columns, "shard", "slot")
    )


def shard_documents(docs: DataFrame, n_shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with an added column ``shard``, replacing one of that name.

    Only ids and sizes are sorted; the texts move once. Rows that repeat an
    id go to one shard together, rows without an id to shard 0.
    """
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 8
    docs = docs.drop("shard")
    sizes = docs.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("_id")).agg(F.sum(size).alias("size"))
    shards = assign_shards(sizes, n_shards, "_id").select("_id", "shard")
    # Hashing the shards spares a sort of the texts.
    return docs.join(shards.hint("shuffle_hash"), docs[id_col] == shards["_id"], "left").select(
        *[docs[c] for c in docs.columns], F.coalesce(shards["shard"], F.lit(0)).alias("shard")
    )
