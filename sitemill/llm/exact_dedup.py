"""Groups of equal texts, found by fingerprints that can be put together.

A text's fingerprint is a polynomial in its bytes, modulo two primes. The
fingerprint of a long text is the sum of its pieces' fingerprints, each
shifted by the length of what lies before it, so the pieces are hashed apart,
by many tasks, in any order. Texts of equal length and fingerprint are then
compared piece by piece: the smallest and the largest bytes of each piece
must be the same in the whole group. That comparison is an aggregation, so
tasks send one piece for each text they hold, however many copies there are.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.hot_keys import join_groups
from ..operators.positions import freeze

# Bytes of a piece; sums of a piece's terms then stay below 2 ** 64.
PIECE = 1 << 20
# Primes below 2 ** 31, each with a base drawn at random once.
PRIMES = ((2147483647, 1204398571), (2147483629, 791836417))
_KEY = ["n_bytes", "first", "second"]


@functools.cache
def _powers(prime: int, base: int, n: int) -> np.ndarray:
    """base ** 0, base ** 1, ... modulo the prime, by doubling."""
    found = np.ones(1, np.uint64)
    while len(found) < n:
        found = np.concatenate((found, found * np.uint64(pow(base, len(found), prime)) % np.uint64(prime)))
    return found[:n]


def fingerprints(pieces: list[bytes], offsets: list[int], prime: int, base: int) -> np.ndarray:
    """What each piece adds to the fingerprint of its text, in which
    ``offsets`` tells where it starts."""
    lengths = np.array([len(p) for p in pieces], np.int64)
    found = np.zeros(len(pieces), np.int64)
    some = np.flatnonzero(lengths)
    if len(some):
        starts = (np.cumsum(lengths) - lengths)[some]
        data = np.frombuffer(b"".join(pieces), np.uint8)
        place = np.arange(len(data)) - np.repeat(starts, lengths[some])
        # One more than each byte, so that zero bytes count.
        terms = (data.astype(np.uint64) + np.uint64(1)) * _powers(prime, base, int(lengths.max()))[place]
        found[some] = np.add.reduceat(terms, starts) % np.uint64(prime)
    for i in np.flatnonzero(offsets).tolist():
        found[i] = int(found[i]) * pow(base, offsets[i], prime) % prime
    return found


def _hashed(primes):
    @F.arrow_udf("struct<first: long, second: long>")
    def run(piece: pa.Array, offset: pa.Array) -> pa.Array:
        parts = []
        for i in range(0, max(1, len(piece)), 500):  # bounds the memory of a task
            pieces, offsets = piece.slice(i, 500).to_pylist(), offset.slice(i, 500).to_pylist()
            parts.append([fingerprints(pieces, offsets, *p) for p in primes])
        return pa.StructArray.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*parts)], ["first", "second"])

    return run


def _pieces(text: Column, size: int) -> Column:
    """(offset, piece) of each piece of a text; one empty piece if it is empty."""
    offsets = F.sequence(F.lit(0), F.greatest(F.octet_length(text) - 1, F.lit(0)), F.lit(size))
    return F.transform(offsets, lambda o: F.struct(o.cast("long").alias("offset"), F.substring(text, o + 1, F.lit(size)).alias("piece")))


def _fingerprinted(texts: DataFrame, extra: list[str], piece: int, primes) -> DataFrame:
    """(doc_id, mark, n_bytes, first, second, *extra) for every row of
    ``texts``. ``mark`` tells rows apart that share an id."""
    row = ["doc_id", F.xxhash64("text").alias("mark"), F.octet_length("text").cast("long").alias("n_bytes"), *extra]
    udf = _hashed(primes)
    short = texts.where(F.octet_length("text") <= piece).select(*row, udf("text", F.lit(0).cast("long")).alias("sums"))
    # Pieces of long texts spread over all tasks. Equal rows with one id count once here.
    long = texts.where(F.octet_length("text") > piece).select(*row, F.explode(_pieces(F.col("text"), piece)).alias("part")).select("*", "part.*")
    spread = long.drop("part").repartition("doc_id", "mark", "offset").withColumn("sums", udf("piece", "offset"))
    key = ["doc_id", "mark", "n_bytes"]
    once = spread.groupBy(*key, "offset").agg(
        F.any_value("sums").alias("sums"), F.count(F.lit(1)).alias("copies"), *[F.any_value(c).alias(c) for c in extra]
    )
    whole = once.groupBy(*key).agg(
        F.struct(*[(F.sum(f"sums.{name}") % p).alias(name) for name, (p, _) in zip(("first", "second"), primes)]).alias("sums"),
        F.max("copies").alias("copies"),
        *[F.any_value(c).alias(c) for c in extra],
    )
    repeated = whole.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).drop("copy", "copies")
    return short.unionByName(repeated).select("*", "sums.first", "sums.second").drop("sums")


def equal_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest: bool = False, piece: int = PIECE, primes=PRIMES
) -> DataFrame:
    """(doc_id, keep_id, group_size, kept) for every row of ``docs``.

    Rows are in one group when their texts are the same bytes; a null text is
    empty. ``keep_id`` is the largest id of the group, ``kept`` marks the rows
    that have it. Rows without an id are never the one to stay, unless no row
    of their group has an id: then all of them are kept and ``keep_id`` is
    null. ``digest`` adds ``text_sha256``, the text's digest in lower-case hex.
    Other columns are not read.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"))
    extra = ["text_sha256"] if digest else []
    with_digest = texts.withColumn("text_sha256", F.sha2("text", 256)) if digest else texts
    rows = freeze(_fingerprinted(with_digest, extra, piece, primes))
    # Compare the texts of each group that holds several rows.
    several = rows.groupBy(*_KEY).agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    marks = join_groups(rows.select("doc_id", "mark", *_KEY), freeze(several), _KEY).distinct()
    marks = freeze(marks.withColumnsRenamed({"doc_id": "_id", "mark": "_mark"}))
    same_row = texts.doc_id.eqNullSafe(marks._id) & (F.xxhash64(texts.text) == marks._mark)
    copies = texts.join(marks.hint("shuffle_hash"), same_row)  # hashing the marks spares a sort of the texts
    parts = copies.select(*_KEY, F.explode(_pieces(F.col("text"), piece)).alias("part")).select(*_KEY, "part.*")
    compared = parts.groupBy(*_KEY, "offset").agg(F.min("piece").alias("least"), F.max("piece").alias("most"))
    differ = freeze(compared.where("least != most").select(*_KEY).distinct())
    key = list(_KEY)
    if not differ.isEmpty():
        # Different texts with one fingerprint: their digests tell them apart.
        told = copies.join(differ, _KEY, "left_semi").select("_id", "_mark", F.sha2("text", 256).alias("twin")).distinct()
        same_row = rows.doc_id.eqNullSafe(F.col("_id")) & (rows.mark == F.col("_mark"))
        rows = freeze(rows.join(told, same_row, "left").drop("_id", "_mark").withColumn("twin", F.coalesce("twin", F.lit(""))))
        key.append("twin")
    groups = freeze(rows.groupBy(*key).agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    return join_groups(rows, groups, key).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), *extra
    )
