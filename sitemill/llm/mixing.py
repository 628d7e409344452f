"""Mixing sources of text to target weights.

Each source gets a target in words. Whole passes over a source come first;
what then remains of its target is filled with a weighted sample without
replacement (Efraimidis and Spirakis): every document draws an exponential
key divided by its quality weight, and the documents with the smallest keys
are taken until their sizes reach the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.positions import freeze
from .running_totals import with_totals_before


def source_targets(sources: DataFrame, max_epochs: int) -> DataFrame:
    """Add ``target`` to rows of (source, source_size, weight).

    The targets share the total of all sizes by weight. None exceeds
    ``max_epochs`` times its source's size; what lies above is shared again
    by weight among the others until none is above.
    """
    sources = freeze(sources)
    limit = F.col("source_size") * max_epochs
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    share, full = 0.0, -1
    while True:
        # Sources whose limit lies below their share are full and stay so.
        is_full = limit <= F.lit(share) * F.col("weight")
        n, held, weight = sources.agg(
            F.count_if(is_full), F.sum(F.when(is_full, limit)), F.sum(F.when(~is_full, F.col("weight")))
        ).first()
        if n == full or not weight:
            break
        full, share = n, (total - (held or 0)) / weight
    return sources.withColumn("target", F.least(limit.cast("double"), F.lit(share) * F.col("weight")))


def exponential_key(id_col: str, weight: Column, seed: int) -> Column:
    """An exponential draw with rate ``weight``, fixed by the id and seed."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 11) + F.lit(0.5)) / F.lit(float(2**53))
    return -F.log(uniform) / F.greatest(weight, F.lit(1e-6))


def mix_sources(sizes: DataFrame, weights: DataFrame, max_epochs: int = 3, seed: int = 17) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to documents.

    ``sizes`` has the columns doc_id, source, size and quality (a positive
    weight; null counts as the least), ``weights`` one row (source, weight)
    for each source, null being one. ``copies`` says how often the mix takes
    the document: every whole pass, and once more if it is in the sample. The
    last document of a sample is taken when more than half of it fits, so a
    source misses its target by at most half a document.
    """
    sizes = freeze(sizes)  # the texts behind the sizes are read once
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    known = totals.join(weights.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    targets = source_targets(known.select("source", "source_size", "weight"), max_epochs)
    keyed = sizes.withColumn("draw", exponential_key("doc_id", F.coalesce("quality", F.lit(0.0)), seed))
    order = [F.col("draw").asc(), F.col("doc_id").asc_nulls_first(), F.hash(*sizes.columns).asc()]
    placed = with_totals_before(keyed, order, "size", "source").drop("draw", "rows_before")
    targets = targets.select(F.col("source").alias("_source"), "source_size", "target")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - passes * F.col("source_size")
    sampled = (F.col("total_before") + F.col("size") / 2 < rest).cast("int")
    return placed.join(targets, F.col("source").eqNullSafe(F.col("_source"))).select(
        *sizes.columns, "source_size", "target", (passes + sampled).cast("int").alias("copies")
    )


def mix_documents(docs: DataFrame, weights: DataFrame, quality: Column, size: Column, max_epochs: int = 3) -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it.

    Rows that repeat an id are one document with the sum of their sizes. Rows
    without an id are outside the mix and stay once.
    """
    sizes = (
        docs.where("doc_id is not null")
        .select("doc_id", "source", size.cast("long").alias("size"), quality.alias("quality"))
        .groupBy("doc_id", "source")
        .agg(F.sum("size").alias("size"), F.max("quality").alias("quality"))
    )
    taken = mix_sources(sizes, weights, max_epochs).select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("copies").alias("_copies")
    )
    # Columns are named by their table, as ``docs`` may have some of the same name.
    same = (docs["doc_id"] == taken["_id"]) & docs["source"].eqNullSafe(taken["_source"])
    copies = taken["_copies"]
    times = F.explode(F.sequence(F.lit(1), F.coalesce(copies, F.lit(1))))
    return (
        docs.join(taken.hint("shuffle_hash"), same, "left")  # spares a sort of the texts
        .where(copies.isNull() | (copies > 0))
        .select(*[docs[c] for c in docs.columns], times.alias("_sm_time"))
        .drop("_sm_time")
    )


def weights_by_order(docs: DataFrame, cycle: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """(source, weight) for every source: sources in code point order, null
    last, weigh ``cycle`` over and over."""
    sources = docs.select("source").distinct().withColumn("one", F.lit(1))
    numbered = with_totals_before(sources, [F.col("source").asc_nulls_last()], "one")
    weight = F.element_at(F.array(*map(F.lit, cycle)), (F.col("rows_before") % len(cycle) + 1).cast("int"))
    return numbered.select("source", weight.alias("weight"))
