"""How far the sources of a language lie apart in the terms they use.

Terms are runs of letters (A-Z lower-cased) and of characters beyond ASCII. A
language keeps the terms that enough of its documents hold and numbers them.
Each source's counts are then the leaves of a segment tree over these numbers.

Trees are cut into blocks of neighbouring terms, one task each. A block's
trees are hash-consed: equal subtrees, of one source or of several, are one
node. Two trees are compared by walking down both at once. Equal pairs of
nodes met on the way are one pair with a count, so each is priced once. As
terms are numbered by frequency, rare ones lie side by side and share most of
their nodes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.positions import freeze, row_position
from .word_arrays import Words, gathered, groups_of, mix

# Terms of a block: a power of 2.
BLOCK = 1 << 14
# Shares are counted in billionths.
SCALE = 10**9
_TOGETHER = 16 << 20
_LETTERS = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_FOUND = "lang string, source string, term string, item string, value long"


def _tallied(batches):
    """Occurrences of every term in each group of a run of documents, and the
    documents that hold it. A group's empty term shows that it occurs."""
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.binary()), ("n", pa.int64()), ("docs", pa.int64())])
    for table in gathered(batches, "text", _TOGETHER):
        names: dict[tuple, int] = {}
        pairs = zip(table.column("lang").to_pylist(), table.column("source").to_pylist())
        group = np.array([names.setdefault(p, len(names)) for p in pairs], np.int64)
        langs, sources = (pa.array(c, pa.string()) for c in zip(*names))
        words = Words.of(table.column("text").to_pylist(), _LETTERS)
        none = pa.array(np.zeros(len(names), np.int64))
        yield pa.RecordBatch.from_arrays([langs, sources, pa.array([b""] * len(names), pa.binary()), none, none], schema=schema)
        if not len(words.hashes):
            continue
        doc = np.repeat(np.arange(len(group)), np.diff(words.first))
        key = mix(words.hashes, group[doc].astype(np.uint64))
        order = np.argsort(key, kind="stable")  # leaves each term's documents in order
        key, doc = key[order], doc[order]
        new = np.concatenate(([True], key[1:] != key[:-1]))
        cuts = np.flatnonzero(new)
        docs = np.add.reduceat((new | (np.diff(doc, prepend=-1) != 0)).astype(np.int64), cuts)
        at = order[cuts]
        terms = [words.text[a:b] for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())]
        own = pa.array(group[doc[cuts]])
        yield pa.RecordBatch.from_arrays(
            [langs.take(own), sources.take(own), pa.array(terms, pa.binary()), pa.array(np.diff(cuts, append=len(key))), pa.array(docs)],
            schema=schema,
        )


class SegmentTrees:
    """Trees over rows of counts; equal subtrees are one node."""

    def __init__(self, counts: np.ndarray):
        """``counts`` has one row for each tree and a power of 2 of columns."""
        self.counts, nodes = np.unique(counts, return_inverse=True)
        self.leaves = nodes = nodes.reshape(counts.shape)
        self.children = []  # of the nodes of each level, from the root down
        while nodes.shape[1] > 1:
            width = int(nodes.max()) + 1
            pairs, found = np.unique(nodes[:, ::2] * width + nodes[:, 1::2], return_inverse=True)
            nodes = found.reshape(len(counts), -1)
            self.children.insert(0, np.divmod(pairs, width))
        self.roots = nodes[:, 0]

    def compared(self, a: int, b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct pairs of leaves of trees ``a`` and ``b`` in the same
        place, as numbers of ``counts``, and how often each occurs."""
        one, other, times = self.roots[[a]], self.roots[[b]], np.ones(1, np.int64)
        for left, right in self.children:
            one, other = np.concatenate((left[one], right[one])), np.concatenate((left[other], right[other]))
            width = int(other.max()) + 1
            pairs, found = np.unique(one * width + other, return_inverse=True)
            times = np.bincount(found, np.concatenate((times, times)), len(pairs)).astype(np.int64)
            one, other = np.divmod(pairs, width)
        return one, other, times


def _shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """Smoothed shares of the given counts, as whole billionths above 0."""
    # Python's integers, as the products may pass 64 bits.
    return (SCALE * (counts.astype(object) + 1) // max(total + terms, 1) + 1).astype(np.int64)


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _priced(size: int, top: int):
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("item", pa.string()), ("value", pa.int64())])

    def run(batches):
        for block in groups_of(batches, "lang", "block"):
            lang, number = block.column("lang")[0].as_py(), block.column("block")[0].as_py()
            leaf, n, source = (block.column(c).to_numpy() for c in ("leaf", "n", "source"))
            heads = np.flatnonzero(leaf < 0)
            names = source[heads].tolist()  # None is the language itself
            tree = {name: i for i, name in enumerate(names)}
            terms_in_all = int(block.column("terms")[int(heads[0])].as_py())
            used = min(size, terms_in_all - number * size)
            if used > 0:
                counts = np.zeros((len(names), size), np.int64)
                counts[:, used:] = -1  # places without a term cost nothing
                rows = np.flatnonzero(leaf >= 0)
                owner = np.array([tree[s] for s in source[rows].tolist()], np.int64)
                counts[owner, leaf[rows]] = n[rows]
                trees = SegmentTrees(counts)
                shares = [_shares(trees.counts, int(n[h]), terms_in_all) for h in heads.tolist()]
                priced = trees.counts >= 0
                whole = tree[None]
                text = np.full(size, None, object)
                own = rows[owner == whole]
                text[leaf[own]] = block.column("term").to_numpy()[own]
            found: list[tuple] = []
            for a, name in enumerate(names):
                if name is None:
                    continue
                for b in range(a + 1, len(names)):
                    if names[b] is None:
                        continue
                    there = back = 0
                    if used > 0:
                        x, y, times = trees.compared(a, b)
                        times = times * priced[x]
                        there = int((times * _distance(shares[a][x], shares[b][y])).sum())
                        back = int((times * _distance(shares[b][y], shares[a][x])).sum())
                    found += [(lang, name, None, names[b], there), (lang, names[b], None, name, back)]
                if used > 0:
                    leaves, all_leaves = trees.leaves[a], trees.leaves[whole]
                    p, q = shares[a][leaves], shares[whole][all_leaves]
                    more = np.flatnonzero((counts[a] > 0) & (p > q))
                    value = _distance(p[more], q[more])
                    if len(more) > top:  # ties with the last one stay
                        keep = value >= np.partition(value, -top)[-top]
                        more, value = more[keep], value[keep]
                    found += [(lang, name, t, None, v) for t, v in zip(text[more].tolist(), value.tolist())]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)

    return run


def source_divergence(docs: DataFrame, min_docs: int = 3, top: int = 200, block: int = BLOCK) -> DataFrame:
    """(lang, source, part, item, value, rank): how each source differs.

    A term's share in a source is 1 + floor(10**9 * (count + 1) / (N + V)), N
    being the source's occurrences of all V terms that at least ``min_docs``
    documents of its language hold. Shares p and q lie
    floor((p - q) ** 2 / q) apart. Part ``pair`` has one row for each other
    source of the language, with the sum over all V terms; part ``term`` the
    ``top`` terms that the source has more of than its language as a whole.
    Ranks count from the largest value, ties by item. All sums are exact.

    ``docs`` has the columns text, lang and source, whose nulls count as empty;
    others are not read. A source without terms is compared like any other.
    """
    names = ["lang", "source"]
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in names], F.col("text").cast("binary").alias("text"))
    tallied = texts.mapInArrow(_tallied, "lang string, source string, term binary, n long, docs long")
    counts = freeze(
        tallied.groupBy(*names, F.col("term").cast("string").alias("term")).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    )
    known = counts.groupBy("lang", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")).where((F.col("docs") >= min_docs) & (F.col("term") != ""))
    numbered = freeze(row_position(known.select("lang", "term", "n"), "n DESC, term", group_cols=("lang",)))
    place = [F.floor(F.col("pos") / block).alias("block"), (F.col("pos") % block).cast("int").alias("leaf")]
    used = freeze(counts.drop("docs").join(numbered.drop("n"), ["lang", "term"]).select(*names, *place, "n"))
    whole = numbered.select("lang", F.lit(None).cast("string").alias("source"), *place, "n", "term")
    # One row heads each tree in every block: N of the source, and V.
    sizes = counts.where("term = ''").select(*names).join(used.groupBy(*names).agg(F.sum("n").alias("n")), names, "left")
    vocabulary = numbered.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("n").alias("n"))
    langs = sizes.select("lang").distinct().join(vocabulary, "lang", "left").select("lang", F.lit(None).cast("string").alias("source"), "n")
    blocks = F.sequence(F.lit(0), F.greatest(F.ceil(F.col("terms") / block) - 1, F.lit(0)))
    heads = (
        sizes.unionByName(langs)
        .join(vocabulary.select("lang", "terms"), "lang", "left")
        .select(*names, F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("terms", F.lit(0)).alias("terms"))
        .select("*", F.explode(blocks).alias("block"), F.lit(-1).alias("leaf"))
    )
    trees = used.unionByName(whole, allowMissingColumns=True).unionByName(heads, allowMissingColumns=True)
    columns = ["lang", "block", "source", "leaf", "n", "terms", "term"]
    priced = freeze(
        trees.select(*columns).repartition("lang", "block").sortWithinPartitions("lang", "block").mapInArrow(_priced(block, top), _FOUND)
    )
    pairs = priced.where("term is null").groupBy(*names, "item").agg(F.sum("value").alias("value"))
    terms = priced.where("term is not null").select(*names, F.col("term").alias("item"), "value")
    order = Window.partitionBy(*names).orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order).alias("rank")
    return (
        pairs.select(*names, F.lit("pair").alias("part"), "item", "value", rank)
        .unionByName(terms.select(*names, F.lit("term").alias("part"), "item", "value", rank).where(F.col("rank") <= top))
    )
