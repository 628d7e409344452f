"""Near-duplicate groups of documents, found with HyperMinHash sketches.

A document's set holds its distinct shingles of consecutive words, lower-cased
in A-Z; a document with fewer words is one shingle. Two documents are linked
when their sets' Jaccard similarity reaches the threshold, and groups are the
connected components of these links.

1. Every document gets a sketch of 128 registers of two bytes: the smallest
   hash of each bucket, kept as its count of leading zeros and 10 bits more.
2. Documents with equal sets become one class, so copies cost nothing below.
3. Bands of 4 registers bring classes together. Each band's smallest class is
   the pivot of the others, and all classes with a common pivot are compared.
4. Sketches decide first: pairs whose estimated similarity, less the matches
   expected by chance, lies 5 deviations below the threshold are dropped.
5. The rest is decided on the full sets, so a link is never an estimate.

Two documents at similarity 0.8 share no band with a probability of about
5e-8. Only a spanning set of links leaves a task.

Many classes may have a common pivot: copies of one text, or texts that share
a common line. They are cut into blocks of bounded size in two ways, so that
blocks overlap, and compared within blocks. This joins the copies of one text.
Links between blocks are then sought only where one is possible and of use: not
for classes with too many shingles found nowhere else, and not within a pivot's
largest group. What is left is compared in pairs of blocks, so no link is lost.

Documents without words, without text or without an id link with nothing.
Rows that repeat an id are grouped by their own texts. Columns other than id and text are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.hot_keys import join_groups
from ..operators.positions import freeze
from .components import connected_components
from .word_arrays import LOWER, Words, groups_of, window_hashes

REGISTERS, BAND, MANTISSA = 128, 4, 10
BLOCK = 256
_BUCKETS = np.arange(REGISTERS, dtype=np.uint64) << np.uint64(57)
# Share of registers of equally large sets that match by chance, in units of
# 2 ** -MANTISSA (HyperMinHash's approximation of expected collisions).
_CHANCE = 0.169919487159739


def shingle_sets(texts: list[bytes | None], length: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct 64-bit hashes of its shingles."""
    words = Words.of(texts, LOWER)
    # Shingles that run from one text into the next are skipped below.
    shingles = window_hashes(words.hashes, length) if len(words.hashes) >= length else words.hashes[:0]
    for a, b in zip(words.first.tolist(), words.first[1:].tolist()):
        if b - a >= length:
            yield np.unique(shingles[a : b - length + 1])
        else:
            yield window_hashes(words.hashes[a:b], b - a) if b > a else words.hashes[:0]


def registers_of(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a sorted set of hashes; 0 marks an empty bucket."""
    first = np.searchsorted(shingles, _BUCKETS)
    least = shingles[np.minimum(first, len(shingles) - 1)]
    filled = (first < len(shingles)) & (least >> np.uint64(57) == _BUCKETS >> np.uint64(57))
    rest = least << np.uint64(7)
    # 53 bits are exact as a double, whose exponent counts the leading zeros.
    zeros = 53 - np.frexp((rest >> np.uint64(11)).astype(np.float64))[1].astype(np.uint64)
    mantissa = (rest << (zeros + np.uint64(1))) >> np.uint64(64 - MANTISSA)
    return np.where(filled, (zeros + np.uint64(1)) << np.uint64(MANTISSA) | mantissa, 0).astype(np.uint16)


def _by_parts(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    for i in range(0, len(texts), 200):
        yield from shingle_sets(texts.slice(i, 200).to_pylist(), length)


def _sketches(length: int):
    schema = pa.schema(
        [("doc_id", pa.int64()), ("mark", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary()), ("registers", pa.binary())]
    )

    def run(batches):
        for batch in batches:
            rows = []
            for doc, mark, s in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), _by_parts(batch.column(1), length)):
                some = len(s) > 0
                rows.append(
                    (doc, mark, len(s), xxhash.xxh3_128_digest(s.tobytes()) if some else None, registers_of(s).tobytes() if some else None)
                )
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return run


def _sets(length: int):
    schema = pa.schema([("rep", pa.int64()), ("digest", pa.binary()), ("shingles", pa.binary())])

    def run(batches):
        for batch in batches:
            for doc, shingles in zip(batch.column(0).to_pylist(), _by_parts(batch.column(1), length)):
                s = shingles.tobytes()
                yield pa.RecordBatch.from_pylist([{"rep": doc, "digest": xxhash.xxh3_128_digest(s), "shingles": s}], schema)

    return run


def _single_shingles(batches):
    """One row for each shingle of each class."""
    for batch in batches:
        for node, s in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            shingles = np.frombuffer(s, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(shingles), node)), pa.array(shingles)], ["node", "shingle"])


def slacks(sets: DataFrame, percent: int) -> DataFrame:
    """(node, slack): only two of ``sets`` whose slacks add up to 0 or more may
    reach the similarity. Shingles that no other set holds lower the slack."""
    shingles = sets.select("node", "shingles").mapInArrow(_single_shingles, "node long, shingle long")
    alone = shingles.groupBy("shingle").agg(F.min("node").alias("node"), F.count(F.lit(1)).alias("n")).where("n = 1")
    own = alone.groupBy("node").agg(F.count(F.lit(1)).alias("own"))
    # Sets of n and m shingles share at most half of n + m less both's own.
    size, own_size = (F.length("shingles") / 8).cast("long"), F.coalesce("own", F.lit(0))
    return sets.join(own, "node", "left").select("node", ((100 - percent) * size - (100 + percent) * own_size).alias("slack"))


def crossed(left: DataFrame, right: DataFrame, part: int) -> DataFrame:
    """(pivot, a, b, node): blocks that bring each class of ``left`` together
    with each of ``right`` that has the same pivot. ``part`` keeps the blocks of
    several calls apart."""
    k = F.ceil(F.count(F.lit(1)) / BLOCK).cast("int")
    # One row for each large group, as in near_duplicates.
    sizes = F.broadcast(left.groupBy("pivot").agg(k.alias("ka")).join(right.groupBy("pivot").agg(k.alias("kb")), "pivot"))
    a, b = (F.pmod(F.xxhash64("node"), F.col(c)).cast("int") for c in ("ka", "kb"))
    each_a, each_b = (F.explode(F.sequence(F.lit(0), F.col(c) - 1)) for c in ("ka", "kb"))
    rows = left.join(sizes, "pivot").select("pivot", a.alias("a"), each_b.alias("b"), "node")
    rows = rows.union(right.join(sizes, "pivot").select("pivot", each_a.alias("a"), b.alias("b"), "node"))
    return rows.distinct().withColumn("a", F.col("a") * 2 + part)


def between_groups(members: DataFrame) -> DataFrame:
    """(pivot, a, b, node): blocks that bring together all classes of a pivot
    that are in different groups and may be linked. ``members`` has the columns
    pivot, node, root (the group) and slack. The classes of each pivot's largest
    group are not compared with each other for their own sake."""
    groups = members.groupBy("pivot", "root").agg(F.count(F.lit(1)).alias("n"), F.max("slack").alias("most"))
    pivots = groups.groupBy("pivot").agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.max("most").alias("most"))
    able = freeze(members.join(F.broadcast(pivots), "pivot").where("slack + most >= 0").select("pivot", "node", "slack", (F.col("root") != F.col("main")).alias("other")))
    short, ample = able.where("slack < 0 and other"), able.where("slack >= 0")
    columns = ["pivot", "node"]
    return crossed(short.select(columns), ample.select(columns), 0).union(crossed(ample.where("other").select(columns), able.select(columns), 1))


def _likely(registers: np.ndarray, sizes: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs of rows may reach the threshold, by sizes and sketches."""
    n = len(sizes)
    small, large = np.minimum.outer(sizes, sizes), np.maximum.outer(sizes, sizes)
    same, either = np.empty((n, n), np.int32), np.empty((n, n), np.int32)
    filled = registers > 0
    for i in range(n):
        same[i] = ((registers == registers[i]) & filled).sum(1)
        either[i] = (filled | filled[i]).sum(1)
    chance = REGISTERS * _CHANCE * 2.0**-MANTISSA * 4 * small * large / (small + large).astype(float) ** 2
    margin = 5 * np.sqrt(threshold * (1 - threshold) * either) + 1
    return (small >= threshold * large * (1 - 1e-9)) & (same - chance >= threshold * either - margin)


def _candidates(threshold: float):
    """Keep the classes of a block pair that have a likely partner there."""

    def run(batches):
        for group in groups_of(batches, "pivot", "a", "b"):
            if group.num_rows < 2:
                continue
            registers = np.frombuffer(b"".join(group.column("registers").to_pylist()), np.uint16).reshape(-1, REGISTERS)
            likely = _likely(registers, group.column("n_shingles").to_numpy(), threshold)
            np.fill_diagonal(likely, False)
            yield from group.filter(pa.array(likely.any(1))).select(["pivot", "a", "b", "node", "rep", "digest"]).to_batches()

    return run


def intersections(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections of a block of sets."""
    n = len(sets)
    values, rows = np.concatenate(sets), np.repeat(np.arange(n), [len(s) for s in sets])
    order = np.argsort(values)
    values, rows = values[order], rows[order]
    new = np.concatenate(([True], values[1:] != values[:-1]))
    shared = ~(new & np.concatenate((new[1:], [True])))
    column = np.cumsum(new[shared]) - 1
    rows = rows[shared]
    total = np.zeros((n, n), np.int64)
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        i, j = np.searchsorted(column, (start, start + width))
        block = np.zeros((n, width), np.float32)
        block[rows[i:j], column[i:j] - start] = 1
        total += (block @ block.T).astype(np.int64)
    np.fill_diagonal(total, [len(s) for s in sets])
    return total


def _links(percent: int):
    """Compare the full sets of a block pair; return for each class linked to
    a smaller one the smallest it reaches."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(batches):
        for group in groups_of(batches, "pivot", "a", "b"):
            group = group.sort_by("node")
            reps = group.column("node").to_numpy()
            sets = [np.frombuffer(s, np.uint64) for s in group.column("shingles").to_pylist()]
            if len(sets) < 2:
                continue
            both = intersections(sets)
            sizes = np.diag(both)
            linked = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
            root = np.arange(len(sets))
            while True:
                least = np.where(linked, root[None, :], len(sets)).min(1)
                if (least == root).all():
                    break
                root = least
            moved = root != np.arange(len(sets))
            if moved.any():
                yield pa.RecordBatch.from_arrays([pa.array(reps[root[moved]]), pa.array(reps[moved])], schema=schema)

    return run


def near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept, mark) for every row of ``docs``.

    ``component_id`` is the smallest id in the document's group, ``kept``
    marks that document. ``mark`` is a hash of the text, which tells rows apart
    that repeat an id. ``words`` is the shingle length and ``percent`` the
    least similarity of a link, in hundredths.
    """
    threshold = percent / 100
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    sketches = freeze(
        texts.withColumn("mark", F.xxhash64("text")).mapInArrow(_sketches(words), "doc_id long, mark long, n_shingles long, digest binary, registers binary")
    )
    # A null digest stands for nothing to compare; rows without an id stay out.
    classes = freeze(
        sketches.where("digest is not null and doc_id is not null")
        .groupBy("digest", "n_shingles", "registers")
        .agg(F.min("doc_id").alias("rep"))
        .withColumn("node", F.monotonically_increasing_id())  # classes of one id stay apart
    )
    size = 2 * BAND
    keys = [F.substring("registers", i * size + 1, size) for i in range(REGISTERS // BAND)]
    empty = F.lit(bytes(size))
    hashed = F.array(*[F.when(k != empty, F.xxhash64(F.lit(i), k)) for i, k in enumerate(keys)])
    bands = classes.select("node", F.explode(F.array_compact(hashed)).alias("band"))
    pivots = bands.groupBy("band").agg(F.min("node").alias("pivot"), F.count(F.lit(1)).alias("n")).where("n > 1")
    met = freeze(bands.join(pivots.drop("n"), "band").select("pivot", "node").distinct())
    # Fewer rows than one for each BLOCK rows of ``met``.
    large = met.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("k")).where("k > 1")
    large = freeze(large)
    crowded = freeze(met.join(F.broadcast(large), "pivot"))
    block = ["pivot", "a", "b"]

    def likely_among(blocks: DataFrame) -> DataFrame:
        return freeze(
            blocks.join(classes, "node")
            .select(*block, "node", "rep", "n_shingles", "digest", "registers")
            .repartition(*block)
            .sortWithinPartitions(*block)
            .mapInArrow(_candidates(threshold), "pivot long, a int, b int, node long, rep long, digest binary")
        )

    def links_among(likely: DataFrame, sets: DataFrame) -> DataFrame:
        return (
            likely.join(sets, ["rep", "digest"])
            .select(*block, "node", "shingles")
            .repartition(*block)
            .sortWithinPartitions(*block)
            .mapInArrow(_links(percent), "a long, b long")
        )

    small = met.join(F.broadcast(large), "pivot", "left_anti").select("pivot", F.lit(0).alias("a"), F.lit(0).alias("b"), "node")
    cuts = crowded.withColumn("a", F.explode(F.array(F.lit(0), F.lit(1))))
    cuts = cuts.select("pivot", "a", F.pmod(F.xxhash64("node", "a"), "k").cast("int").alias("b"), "node")
    likely = likely_among(small.union(cuts))
    crowd = classes.join(crowded.select("node").distinct(), "node", "left_semi").select("node", "rep", "digest")
    # Hashing the wanted ids spares a sort of all texts.
    wanted = likely.select("rep").union(crowd.select("rep")).distinct().hint("shuffle_hash")
    sets = texts.join(wanted, texts.doc_id == wanted.rep, "left_semi").mapInArrow(
        _sets(words), "rep long, digest binary, shingles binary"
    )
    sets = sets.dropDuplicates(["rep", "digest"])
    if large.isEmpty():
        roots = connected_components(links_among(likely, sets))
    else:
        sets = freeze(sets)
        roots = connected_components(links_among(likely, sets))
        slack = slacks(crowd.join(sets, ["rep", "digest"]), percent)
        slack = freeze(slack.join(roots, "node", "left").select("node", "slack", F.coalesce("root", "node").alias("root")))
        pairs = freeze(between_groups(freeze(crowded.select("pivot", "node").join(slack, "node"))))
        if not pairs.isEmpty():
            more = links_among(likely_among(pairs), sets)
            roots = connected_components(more.union(roots.select("root", "node")))
    grouped = freeze(classes.join(roots, "node", "left").select("digest", "rep", F.coalesce("root", "node").alias("root")))
    first = freeze(grouped.groupBy("root").agg(F.min("rep").alias("component_id")))
    grouped = freeze(join_groups(grouped, first, ["root"]).select("digest", "component_id"))
    # One text, or one group of near copies, may be much of the corpus.
    alone = sketches.where("digest is null").withColumn("component_id", F.lit(None).cast("long"))
    found = join_groups(sketches.where("digest is not null"), grouped, ["digest"], "left").unionByName(alone)
    return found.select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNull(), None).otherwise(F.coalesce("component_id", "doc_id")).alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
        "mark",
    )


def keep_first(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near copies: the one with the
    smallest doc_id. Rows are judged by their own text, so a text that shares
    its id with a copy stays; of rows equal in id and text, one does. Rows
    without an id, and texts without words, all stay."""
    found = near_duplicates(docs, words, percent).where("doc_id is not null")
    groups = found.groupBy("doc_id", "mark").agg(F.every("kept").alias("kept"), F.count(F.lit(1)).alias("n"), F.max("n_shingles").alias("size"))
    groups = freeze(groups.where("size > 0 and (n > 1 or not kept)"))
    mark = F.xxhash64(docs["text"].cast("binary"))

    def among(rows: DataFrame, how: str) -> DataFrame:
        # Hashing the groups spares a sort of the texts.
        return docs.join(rows.hint("shuffle_hash"), (docs["doc_id"] == rows["doc_id"]) & (mark == rows["mark"]), how)

    kept, repeated = among(groups, "left_anti"), groups.where("kept")
    if repeated.isEmpty():
        return kept
    once = among(repeated, "left_semi").withColumn("_mark", F.xxhash64("text")).dropDuplicates(["doc_id", "_mark"])
    return kept.unionByName(once.select(*docs.columns))
