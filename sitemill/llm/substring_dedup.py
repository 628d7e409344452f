"""Removing passages that an earlier document already holds.

A window is a run of consecutive words. A word goes when a window covers it
that also starts in a document with a smaller id.

1. Each task settles the windows of its own documents first: only the first
   document that holds a window there still has to ask the others.
2. Consecutive windows of such documents that share a minimiser (the smallest
   hash of the word runs of a fixed length inside them) travel as one packed
   string to the minimiser's bucket. Equal windows have equal minimisers, so
   they meet there. A passage that fills half of the corpus reaches its bucket
   once for each task, not once for each copy.
3. Some word runs are so common that their bucket would hold much of the
   corpus. A pass before the second step measures all buckets; the windows of
   heavy ones travel alone, each to a bucket chosen by all of its words.
4. A bucket sorts its windows, finds the smallest document of each and sends
   back the spans of the others. Windows with equal hashes are compared byte
   by byte.

Documents without words lose nothing. Rows without an id neither lose words
nor cause others to. Rows that repeat an id lose each other's spans, too, so
ids should be unique.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.positions import freeze
from .word_arrays import PLAIN, Words, groups_of, ranges, window_hashes, window_minima

WINDOW, RUN = 13, 4
# Words settled together in a task, and bytes of text for each bucket.
TOGETHER = 1 << 20
BUCKET_BYTES = 2 << 20
# A bucket is heavy beyond this many times the mean, and beyond this share of
# all; so there are fewer heavy ones than a million numbers of 8 bytes.
HEAVY, HEAVY_SHARE = 4, 1e-6
_SPANS = pa.schema([("doc_id", pa.int64()), ("first", pa.int32()), ("last", pa.int32())])


def _text_of(words: Words, first: int, n: int) -> bytes:
    return b" ".join(words.text[words.starts[first] : words.ends[first + n - 1]].split())


def repeated(words: Words, windows: np.ndarray, hashes: np.ndarray, docs: np.ndarray, length: int) -> np.ndarray:
    """Which windows also start in a smaller document of the same block.

    ``windows`` holds each window's first word, ``docs`` its document.
    """
    if not len(windows):
        return np.zeros(0, bool)
    order = np.argsort(hashes)
    ordered = hashes[order]
    cuts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    sizes = np.diff(cuts, append=len(order))
    least = np.repeat(np.minimum.reduceat(docs[order], cuts), sizes)
    later = docs[order] > least
    if not later.any():
        return np.zeros(len(windows), bool)
    # A window of the smallest document stands for each group.
    owners = np.flatnonzero(~later)
    owner = windows[order[owners[np.searchsorted(owners, np.repeat(cuts, sizes)[later])]]]
    mine = windows[order[later]]
    found = np.zeros(len(windows), bool)
    found[order[later]] = True
    # Runs of windows that follow each other in both places are compared at once.
    by = np.argsort(mine)
    mine, owner = mine[by], owner[by]
    new = np.flatnonzero(np.concatenate(([True], (np.diff(mine) != 1) | (np.diff(owner) != 1))))
    for a, b, n in zip(mine[new].tolist(), owner[new].tolist(), np.diff(new, append=len(mine)).tolist()):
        if _text_of(words, a, n + length - 1) != _text_of(words, b, n + length - 1):
            return _repeated_by_text(words, windows, docs, length)
    return found


def _repeated_by_text(words: Words, windows: np.ndarray, docs: np.ndarray, length: int) -> np.ndarray:
    """The same without hashes, for the rare block in which two collide."""
    texts = [_text_of(words, w, length) for w in windows.tolist()]
    least: dict[bytes, int] = {}
    for text, doc in zip(texts, docs.tolist()):
        least[text] = min(doc, least.get(text, doc))
    return np.array([least[t] < d for t, d in zip(texts, docs.tolist())], bool)


def _runs(first: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the runs of consecutive numbers in ``first`` along
    which the other arrays don't change."""
    new = np.diff(first, prepend=-2) != 1
    for values in same:
        new[1:] |= values[1:] != values[:-1]
    starts = np.flatnonzero(new)
    return starts, np.diff(starts, append=len(first))


def _settle(ids: np.ndarray, texts: list, buckets: int, length: int, heavy: np.ndarray):
    """(bucket, spans, packed words) for the documents of one block. Windows
    of the buckets in ``heavy``, which is sorted, are spread over all."""
    words = Words.of(texts, PLAIN)
    counts = np.diff(words.first)
    windows = ranges(words.first[:-1], np.maximum(counts - length + 1, 0))
    if not len(windows):
        return
    row = np.repeat(np.arange(len(ids)), np.maximum(counts - length + 1, 0))
    docs = ids[row]
    whole = window_hashes(words.hashes, length)[windows]
    here = repeated(words, windows, whole, docs, length)
    least = window_minima(window_hashes(words.hashes, RUN), length - RUN + 1)[windows]
    # Spans found here travel with a bucket of their own choice.
    start, n = _runs(windows[here], row[here])
    own = row[here][start]
    place = windows[here][start] - words.first[own]
    yield int(ids[0]) % buckets, pa.table([ids[own], place.astype(np.int32), (place + n + length - 1).astype(np.int32)], schema=_SPANS), b""
    open_ = ~here
    windows, least, row = windows[open_], least[open_], row[open_]
    if len(heavy):
        home = (least % np.uint64(buckets)).astype(np.int64)
        spread = heavy[np.minimum(np.searchsorted(heavy, home), len(heavy) - 1)] == home
        least = np.where(spread, whole[open_], least)
    start, n = _runs(windows, least, row)
    bucket = (least[start] % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    start, n, bucket = start[order], n[order], bucket[order]
    a, b = words.starts[windows[start]].tolist(), words.ends[windows[start] + n + length - 2].tolist()
    own = row[start]
    place = (windows[start] - words.first[own]).astype(np.int32)
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
    for i, j in zip(cuts.tolist(), np.append(cuts[1:], len(bucket)).tolist()):
        table = pa.table([ids[own[i:j]], place[i:j], n[i:j].astype(np.int32)], schema=_SPANS)
        # A packed string holds its words as they stand; 0x20 ends it.
        yield int(bucket[i]), table, b" ".join([words.text[x:y] for x, y in zip(a[i:j], b[i:j])])


def _blocks(batches):
    """(ids, texts) of documents that are settled together."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            text = text.as_py() or b""
            ids.append(doc)
            texts.append(text)
            size += len(text)
            if size >= TOGETHER * 6:
                yield np.array(ids, np.int64), texts
                ids, texts, size = [], [], 0
    if ids:
        yield np.array(ids, np.int64), texts


def _sizes(buckets: int, length: int):
    def run(batches):
        for ids, texts in _blocks(batches):
            sizes = [(bucket, len(text)) for bucket, _, text in _settle(ids, texts, buckets, length, np.empty(0, np.int64)) if text]
            if sizes:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*sizes)], ["bucket", "size"])

    return run


def heavy_buckets(texts: DataFrame, buckets: int, length: int) -> np.ndarray:
    """Sorted numbers of the buckets that hold far more than the others."""
    if buckets == 1:
        return np.empty(0, np.int64)
    sizes = texts.mapInArrow(_sizes(buckets, length), "bucket long, size long").groupBy("bucket").agg(F.sum("size").alias("size"))
    sizes = freeze(sizes)
    total = sizes.agg(F.sum("size")).first()[0] or 0
    found = sizes.where(F.col("size") > total * max(HEAVY / buckets, HEAVY_SHARE)).select("bucket").toPandas()
    return np.sort(found["bucket"].to_numpy(np.int64))


def _packed(buckets: int, length: int, heavy: np.ndarray):
    schema = pa.schema([("bucket", pa.int64()), ("settled", pa.bool_()), ("n", pa.int64()), ("spans", pa.binary()), ("size", pa.int64()), ("words", pa.binary())])

    def run(batches):
        for ids, texts in _blocks(batches):
            for bucket, table, text in _settle(ids, texts, buckets, length, heavy):
                if not table.num_rows:
                    continue
                columns = b"".join(table.column(i).to_numpy().tobytes() for i in range(3))
                packed = [pa.compress(x, "zstd", asbytes=True) if x else b"" for x in (columns, text)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([v], f.type) for v, f in zip((bucket, not text, table.num_rows, packed[0], len(text), packed[1]), schema)], schema=schema
                )

    return run


def _unpacked(group: pa.Table):
    """(settled, doc ids, first numbers, second numbers, text) of each row."""
    codec = pa.Codec("zstd")
    for settled, n, spans, size, text in zip(*(group.column(c).to_pylist() for c in ("settled", "n", "spans", "size", "words"))):
        raw = codec.decompress(spans, 16 * n, asbytes=True)
        yield (
            settled,
            np.frombuffer(raw, np.int64, n),
            np.frombuffer(raw, np.int32, n, 8 * n),
            np.frombuffer(raw, np.int32, n, 12 * n),
            codec.decompress(text, size, asbytes=True) if text else b"",
        )


def _compared(length: int):
    def run(batches):
        for group in groups_of(batches, "bucket"):
            parts = list(_unpacked(group))
            for settled, docs, first, last, _ in parts:
                if settled:
                    yield pa.RecordBatch.from_arrays([pa.array(docs), pa.array(first), pa.array(last)], schema=_SPANS)
            parts = [p for p in parts if not p[0]]
            if not parts:
                continue
            docs, place, n = (np.concatenate([p[i] for p in parts]) for i in (1, 2, 3))
            words = Words.of([p[4] for p in parts], PLAIN)
            taken = n.astype(np.int64) + length - 1
            begins = np.cumsum(taken) - taken
            windows = ranges(begins, n)
            row = np.repeat(np.arange(len(n)), n)
            found = repeated(words, windows, window_hashes(words.hashes, length)[windows], docs[row], length)
            start, run_n = _runs(windows[found], row[found])
            if len(start):
                own = row[found][start]
                first = place[own] + (windows[found][start] - begins[own])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs[own]), pa.array(first, pa.int32()), pa.array(first + run_n + length - 1, pa.int32())], schema=_SPANS
                )

    return run


def repeated_spans(docs: DataFrame, length: int = WINDOW) -> DataFrame:
    """(doc_id, first, last): spans of words, ``last`` excluded, that earlier
    documents already hold. Spans of one document may overlap."""
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", F.col("text").cast("binary").alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, -(-total // BUCKET_BYTES))
    packed = texts.mapInArrow(_packed(buckets, length, heavy_buckets(texts, buckets, length)), "bucket long, settled boolean, n long, spans binary, size long, words binary")
    return packed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_compared(length), "doc_id long, first int, last int")


def _kept(with_text: bool):
    fields = [("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_sha256", pa.string())]
    schema = pa.schema(fields + [("kept_text", pa.binary())] * with_text)

    def run(batches):
        for batch in batches:
            rows = []
            for doc, text, spans in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("spans")):
                words = (text.as_py() or b"").split()
                kept, at = [], 0
                flat = spans.values
                if flat is not None and len(flat):
                    for a, b in sorted(zip(flat.field(0).to_pylist(), flat.field(1).to_pylist())):
                        kept += words[at:a]
                        at = max(at, b)
                kept += words[at:]
                left = b" ".join(kept)
                rows.append((doc, len(words), len(words) - len(kept), hashlib.sha256(left).hexdigest(), *[left] * with_text))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return run


def remove_repeats(docs: DataFrame, length: int = WINDOW, with_text: bool = False) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256) for every row of ``docs``,
    and ``kept_text`` if asked for: the words left, joined by one space, and
    the SHA-256 digest of that text. Null texts have no words."""
    spans = repeated_spans(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    joined = texts.join(spans.withColumnRenamed("doc_id", "_id").hint("shuffle_hash"), F.col("doc_id") == F.col("_id"), "left")
    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string" + ", kept_text binary" * with_text
    result = joined.select("doc_id", "text", "spans").mapInArrow(_kept(with_text), schema)
    return result.withColumn("kept_text", F.col("kept_text").cast("string")) if with_text else result
