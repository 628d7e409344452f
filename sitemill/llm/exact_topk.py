"""Exact nearest vectors by integer inner product.

Every query is scored against every vector, but scores are never stored or
sorted. A pass scores everything and adds up one histogram per query over a
range of scores; the bin that holds the k-th best score is the next pass's
range, until it is a single score. A last pass returns the rows above that
score and, of the rows equal to it, those with the smallest ids.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Queries of one block, whose vectors are broadcast, and bins of a histogram.
QUERY_BLOCK = 1024
BINS = 512
_ROWS = 2048
FOUND = "query_id long, vec_id long, score long"


def _scored(batches, queries):
    """(vec_ids, scores of every query) for blocks of vectors. A vector of
    another length than the queries has no score."""
    ids, matrix = queries
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS):
            part = batch.slice(start, _ROWS)
            flat = part.column("vector").flatten().to_numpy()
            # Sums of products are exact as doubles up to 2 ** 53.
            yield part.column("vec_id").to_numpy(), matrix @ flat.reshape(part.num_rows, -1).T.astype(np.float64)


def _histograms(sent):
    schema = pa.schema([("query", pa.int32()), ("bin", pa.int32()), ("n", pa.int64())])

    def run(batches):
        queries, low, width = sent.value
        counts = np.zeros(len(low) * (BINS + 1), np.int64)
        rows = np.arange(len(low))[:, None] * (BINS + 1)
        for ids, scores in _scored(batches, queries):
            place = np.floor((scores - low[:, None]) / width[:, None])
            # The last bin takes all above the range; nothing below counts.
            keep = (place >= 0) & (ids[None, :] != queries[0][:, None])
            counts += np.bincount((rows + np.minimum(place, BINS)).astype(np.int64)[keep], minlength=len(counts))
        full = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(full // (BINS + 1), pa.int32()), pa.array(full % (BINS + 1), pa.int32()), pa.array(counts[full])],
            schema=schema,
        )

    return run


def _best(sent, k: int):
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def run(batches):
        queries, kth = sent.value
        ties: list[list[int]] = [[] for _ in kth]
        for ids, scores in _scored(batches, queries):
            other = ids[None, :] != queries[0][:, None]
            q, v = np.nonzero((scores > kth[:, None]) & other)
            if len(q):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(queries[0][q]), pa.array(ids[v]), pa.array(scores[q, v].astype(np.int64))], schema=schema
                )
            q, v = np.nonzero((scores == kth[:, None]) & other)
            cuts = np.searchsorted(q, np.arange(len(kth) + 1))
            for i in np.unique(q):
                ties[i] = sorted(ties[i] + ids[v[cuts[i] : cuts[i + 1]]].tolist())[:k]
        rows = [(int(queries[0][i]), t, int(kth[i])) for i, found in enumerate(ties) for t in found]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], schema=schema)

    return run


def _search_block(vectors: DataFrame, block: list, reach: float, k: int) -> DataFrame:
    send = vectors.sparkSession.sparkContext.broadcast
    queries = (np.array([r.vec_id for r in block]), np.array([r.vector for r in block], np.float64))
    n = len(block)
    # Cauchy-Schwarz bounds all scores.
    bound = np.floor(np.sqrt((queries[1] ** 2).sum(1)) * reach) + 1
    low, width = -bound, np.ceil((2 * bound + 1) / BINS)
    open_ = np.ones(n, bool)
    while open_.any():
        found = vectors.mapInArrow(_histograms(send((queries, low, width))), "query int, bin int, n long")
        counts = np.zeros((n, BINS + 1), np.int64)
        for r in found.groupBy("query", "bin").agg(F.sum("n").alias("n")).collect():
            counts[r.query, r.bin] = r.n
        above = counts[:, ::-1].cumsum(1)[:, ::-1]  # rows in a bin or higher
        reached = above >= k
        place = np.where(reached.any(1), BINS - reached[:, ::-1].argmax(1), 0)
        # Fewer than k rows in all: everything from the lowest score on.
        short = open_ & ~reached.any(1)
        low = np.where(open_ & ~short, low + place * width, low)
        open_ &= ~short & (width > 1)
        width = np.where(open_, np.ceil(width / BINS), width)
        if not open_.any():
            break
    return vectors.mapInArrow(_best(send((queries, low)), k), FOUND)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best rows of ``vectors`` for
    each row of ``queries``, other than the query itself; all if there are
    fewer. Ties go to the smaller vec_id.

    Both tables hold vec_id and vector, an array of whole numbers as doubles.
    Rows with a null id, null or empty vector or null component take no part,
    and vectors of different lengths have no score. Products must sum to less
    than 2 ** 53, so that doubles hold them exactly. Queries are taken
    in blocks, each of which is a bounded broadcast.
    """
    whole = F.col("vec_id").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", lambda x: x.isNull())
    vectors, queries = vectors.where(whole), queries.where(whole).dropDuplicates(["vec_id"])
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    spark = vectors.sparkSession
    found = spark.createDataFrame([], FOUND)
    for (length,) in queries.select(F.size("vector")).distinct().collect():
        alike = vectors.where(F.size("vector") == length)
        reach = alike.agg(F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)))).first()[0] or 0.0
        block = []
        for row in queries.where(F.size("vector") == length).toLocalIterator():
            block.append(row)
            if len(block) == QUERY_BLOCK:
                found, block = found.union(_search_block(alike, block, reach, k)), []
        if block:
            found = found.union(_search_block(alike, block, reach, k))
    best = found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
    return best.select("query_id", "rank", "vec_id", "score")


def quantised(embedding: str, scale: int = 256):
    """Whole-number components floor(scale * x) as doubles; null when a
    component is null or not finite."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale).cast("double")))
