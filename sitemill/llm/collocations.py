"""Phrases whose words belong together, from sorted streams of counts.

Texts are cut into pieces at punctuation and line ends. Every place of a text
starts one run of up to five words; these runs are counted, once for all
their beginnings. They travel in packed blocks to the bucket of their first
words. There, in prefix order (sorted by first word, then second, and so on)
all occurrences of a phrase are neighbours, and one pass adds them up. The
frequent phrases are then cut into two parts in every way. Sorted by first
part, the cuts are merged in lockstep with the counts in prefix order; sorted
by the rest, once more. That gives each cut's left and right counts, and by
the cuts of a single word also the counts of each phrase's extensions.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.hot_keys import HOT_SHARE, join_groups
from ..operators.positions import freeze
from .word_arrays import Words, gathered, groups_of, mix

LONGEST = 5
_TOGETHER = 4 << 20
# Words of text for each bucket of runs.
BUCKET_WORDS = 1 << 19
# Frequent words are marked in a table of this many bits (8 MB), whatever
# their number. Words that share a bit only make more runs to be counted.
_BITS = 26
# A-Z are lower-cased, tabs become spaces, and what ends a piece a line feed.
# Bytes 0 to 8 move up by one, so that 0 can stand between the words of a run:
# sorted as bytes, runs then keep all beginnings together.
_FOLD = bytes(
    10 if chr(b) in ".,;:!?\n\v\f\r" else 32 if b == 9 else b + 1 if b < 9 else b | 32 if 65 <= b <= 90 else b for b in range(256)
)
_AS_IS = bytes(range(256))
_RUN = bytes(32 if b in (0, 10) else b for b in range(256))
_UNFOLD = bytes(b - 1 if 0 < b < 10 else b for b in range(256))
# A chunk holds a bucket's runs of one language and depth; a row, the chunks of
# one bucket. A task gathers this many bytes of them before it sends any.
_HELD = 32 << 20
_CHUNK = [("lang", pa.string()), ("depth", pa.int32()), ("rows", pa.int64()), ("size", pa.int64()), ("runs", pa.binary()), ("n", pa.binary())]
_PACKED = pa.schema([("bucket", pa.int64()), *((name, pa.list_(kind)) for name, kind in _CHUNK)])
_END = Words.of([b"\n"], _AS_IS).hashes[0]


def _words(table: pa.Table) -> tuple[Words, list, np.ndarray, np.ndarray]:
    """The words of a table's texts, with a line feed as a word wherever a
    piece ends; its languages; each word's language and its bit."""
    texts = [(t or b"").translate(_FOLD).replace(b"\n", b" \n ") + b" \n" for t in table.column("text").to_pylist()]
    words = Words.of(texts, _AS_IS)
    names: dict[str, int] = {}
    lang = np.array([names.setdefault(n, len(names)) for n in table.column("lang").to_pylist()], np.int64)
    lang = np.repeat(lang, np.diff(words.first))
    hashed = np.array([int.from_bytes(blake2b(n.encode(), digest_size=8).digest()) for n in names], np.uint64)
    return words, list(names), lang, mix(words.hashes, hashed[lang])


def _counted_words(batches):
    schema = pa.schema([("lang", pa.string()), ("phrase", pa.binary()), ("key", pa.int64()), ("n", pa.int64())])
    for table in gathered(batches, "text", _TOGETHER):
        words, names, lang, keys = _words(table)
        real = np.flatnonzero(words.hashes != _END)
        keys, at, n = np.unique(keys[real], return_index=True, return_counts=True)
        at = real[at]
        text = [words.text[a:b].translate(_UNFOLD) for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())]
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()).take(pa.array(lang[at])), pa.array(text, pa.binary()), pa.array(keys.view(np.int64)), pa.array(n)], schema=schema
        )


def _packed(text: bytes, n: bytes) -> tuple:
    """A chunk from its runs, one to a line, and their 32-bit counts."""
    return len(n) // 4, len(text), pa.compress(text, "zstd", asbytes=True), pa.compress(n, "zstd", asbytes=True)


def _unpacked(chunks: list[tuple]) -> tuple[bytes, bytes]:
    """The runs and counts of several chunks together."""
    codec = pa.Codec("zstd")
    text = b"\n".join([codec.decompress(runs, size, asbytes=True) for _, size, runs, _ in chunks])
    return text, b"".join([codec.decompress(n, 4 * rows, asbytes=True) for rows, _, _, n in chunks])


def _sent(held: dict[int, dict[tuple, list]]):
    """One row for each bucket; empties ``held`` on the way."""
    while held:
        bucket, chunks = held.popitem()
        rows = [(*key, *(parts[0] if len(parts) == 1 else _packed(*_unpacked(parts)))) for key, parts in chunks.items()]
        yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip((bucket, *map(list, zip(*rows))), _PACKED)], schema=_PACKED)


def _counted_runs(sent, buckets: int):
    """Runs of 2 to 5 frequent words, as long as their piece allows.

    A run's bucket depends on its words up to the first one, after the start,
    that is not very common: ``depth`` words. So no bucket fills with a common
    pair. Beginnings of that length or more are whole in their bucket.
    """

    def run(batches):
        frequent, common = sent.value
        held, size = {}, 0
        for table in gathered(batches, "text", _TOGETHER):
            words, names, lang, keys = _words(table)
            bits = keys >> np.uint64(64 - _BITS)
            known = (frequent[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1).astype(bool) & (words.hashes != _END)
            ends = np.flatnonzero(~known)  # the last word ends a piece
            places = np.flatnonzero(known)
            room = np.minimum(ends[np.searchsorted(ends, places)] - places, LONGEST) if len(places) else places
            places, room = places[room > 1], room[room > 1]
            if not len(places):
                continue
            rare = ~np.isin(keys, common)
            key, depth = keys[places], np.full(len(places), LONGEST + 1)
            route = key.copy()
            for i in range(1, LONGEST):
                longer = np.flatnonzero(room > i)
                key[longer] = mix(key[longer], words.hashes[places[longer] + i])
                open_ = longer[depth[longer] > LONGEST]
                route[open_] = key[open_]
                depth[open_[rare[places[open_] + i]]] = i + 1
            _, at, n = np.unique(mix(key, room.astype(np.uint64)), return_index=True, return_counts=True)
            group = ((route[at] % np.uint64(buckets)).astype(np.int64) * len(names) + lang[places[at]]) * 8 + depth[at]
            # Neighbours with much in common compress well.
            order = np.lexsort((route[at], group))
            at, n, group = at[order], n[order], group[order]
            first, last = places[at], places[at] + room[at] - 1
            runs = []
            for a, b in zip(words.starts[first].tolist(), words.ends[last].tolist()):
                text = words.text[a:b]
                runs.append((b" ".join(filter(None, text.split(b" "))) if b"  " in text else text).replace(b" ", b"\0"))
            cuts = np.flatnonzero(np.diff(group, prepend=-1)).tolist()
            for i, j in zip(cuts, [*cuts[1:], len(group)]):
                place, deep = divmod(int(group[i]), 8)
                chunk = _packed(b"\n".join(runs[i:j]), n[i:j].astype(np.int32).tobytes())
                held.setdefault(place // len(names), {}).setdefault((names[place % len(names)], deep), []).append(chunk)
                size += len(chunk[2]) + len(chunk[3]) + 256  # and what Python adds
            if size > _HELD:
                yield from _sent(held)
                size = 0
        yield from _sent(held)

    return run


def _chunks(bucket: pa.Table) -> dict[tuple, list]:
    """The chunks of a bucket's rows by language and depth."""
    found: dict[tuple, list] = {}
    for row in zip(*(bucket.column(name).to_pylist() for name, _ in _CHUNK)):
        for lang, depth, *chunk in zip(*row):
            found.setdefault((lang, depth), []).append(chunk)
    return found


def _beginnings(least: int):
    """Add up each beginning of two words or more of a bucket's runs. Those
    shorter than the bucket's depth go on in other buckets and are all
    returned, of the others only the frequent ones."""
    schema = pa.schema([("lang", pa.string()), ("phrase", pa.binary()), ("n", pa.int64())])

    def run(batches):
        for (name, depth), chunks in (c for group in groups_of(batches, "bucket") for c in _chunks(group).items()):
            text, n = _unpacked(chunks)
            text += b"\n"
            n = np.frombuffer(n, np.int32).astype(np.int64)
            ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10)
            words = Words.of([text], _RUN)
            first = np.concatenate(([0], np.searchsorted(words.starts, ends)))
            length = np.diff(first)
            table = np.zeros((len(n), LONGEST), np.uint64)
            row = np.repeat(np.arange(len(n)), length)
            table[row, np.arange(len(row)) - first[row]] = words.hashes
            order = np.lexsort(table.T[::-1])
            table, n, length, first = table[order], n[order], length[order], first[:-1][order]
            same = np.logical_and.accumulate(table[1:] == table[:-1], 1)
            for k in range(2, LONGEST + 1):
                starts = np.flatnonzero(np.concatenate(([True], ~same[:, k - 1])))
                sums = np.add.reduceat(n, starts)
                wanted = (length[starts] >= k) & ((sums >= least) | (k < depth))
                a, b = words.starts[first[starts[wanted]]], words.ends[first[starts[wanted]] + k - 1]
                found = [words.text[x:y].translate(_UNFOLD) for x, y in zip(a.tolist(), b.tolist())]
                lang = pa.array([name] * len(found), pa.string())
                yield pa.RecordBatch.from_arrays([lang, pa.array(found, pa.binary()), pa.array(sums[wanted])], schema=schema)

    return run


def _frequent_bits(words: DataFrame, least: int) -> np.ndarray:
    """The bits of all words that occur ``least`` times in a language. At most
    2 ** 20 numbers reach the driver."""
    bit = F.shiftrightunsigned("key", 64 - _BITS)
    mask = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - _BITS}) % 64 as int))")
    packed = words.where(F.col("n") >= least).groupBy(F.shiftright(bit, 6).alias("at")).agg(F.bit_or(mask).alias("bits")).toPandas()
    table = np.zeros(1 << (_BITS - 6), np.int64)
    table[packed["at"].to_numpy(np.int64)] = packed["bits"].to_numpy(np.int64)
    return table.view(np.uint8)


def phrase_counts(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, n) of all phrases of 1 to 5 words that occur ``least``
    times in a language, and (lang, total) with all its words."""
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    single = texts.mapInArrow(_counted_words, "lang string, phrase binary, key long, n long")
    words = freeze(single.groupBy("lang", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("n").alias("n"), F.any_value("key").alias("key")))
    total = words.agg(F.sum("n")).first()[0] or 0
    common = words.where(F.col("n") > total * HOT_SHARE).select("key").collect()  # fewer than 1,000
    common = np.array([r.key for r in common], np.int64).view(np.uint64)
    sent = docs.sparkSession.sparkContext.broadcast((_frequent_bits(words, least), common))
    packed = "bucket long, lang array<string>, depth array<int>, rows array<long>, size array<long>, runs array<binary>, n array<binary>"
    runs = texts.mapInArrow(_counted_runs(sent, -(-total // BUCKET_WORDS) or 1), packed)
    parts = runs.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_beginnings(least), "lang string, phrase binary, n long")
    longer = parts.groupBy("lang", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("n").alias("n"))
    counts = words.select("lang", "phrase", "n").unionByName(longer).where(F.col("n") >= least)
    return freeze(counts), words.groupBy("lang").agg(F.sum("n").alias("total"))


def collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's best phrases.

    A phrase has 2 to 5 words and occurs ``a`` times, at least ``least``. Its
    weakest cut has the lowest floor(1000 * a * n / (l * r)), l and r being
    the counts of both parts and n that of all words; the shortest first part
    wins ties. Phrases that only occur inside one longer phrase are left out.
    Ranks follow score, then a, then the phrase.

    ``docs`` has the columns text (null: empty) and lang (null: ``und``);
    others are not read.
    """
    counts, totals = phrase_counts(docs, least)
    words = F.split("phrase", " ")
    cut = F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")
    phrases = counts.select("lang", "phrase", F.col("n").alias("a"), words.alias("words")).where(F.size("words") > 1)
    cuts = phrases.select("*", cut).select(
        "lang", "phrase", "a", "k", F.size("words").alias("size"),
        F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("start"),
        F.array_join(F.slice("words", F.col("k") + 1, F.lit(LONGEST)), " ").alias("rest"),
    )
    by_start = counts.select("lang", F.col("phrase").alias("start"), F.col("n").alias("l")).hint("merge")
    by_rest = counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")).hint("merge")
    left = freeze(join_groups(freeze(cuts), by_start, ["lang", "start"]))
    both = freeze(join_groups(left, by_rest, ["lang", "rest"]))
    # A phrase that occurs as often with one more word before or after it.
    inside = both.where("k = size - 1 and a >= l").select("lang", F.col("start").alias("phrase")).union(
        both.where("k = 1 and a >= r").select("lang", F.col("rest").alias("phrase"))
    )
    exact = {c: F.col(c).cast("decimal(17,0)") for c in ("a", "l", "r", "total")}
    score = F.call_function("div", 1000 * exact["a"] * exact["total"], exact["l"] * exact["r"])
    scored = join_groups(both, totals, ["lang"]).select("lang", "phrase", "a", F.col("total").alias("n"), F.struct(score.alias("score"), "k", "l", "r").alias("cut"))
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min("cut").alias("cut")).join(inside.distinct(), ["lang", "phrase"], "left_anti")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (
        weakest.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )
