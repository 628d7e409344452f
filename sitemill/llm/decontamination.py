"""Finding and cutting benchmark text in training documents.

Words are runs of ASCII letters and digits, lower-cased, and of characters
beyond ASCII. Every shard of documents gets an FM-index; each window of
consecutive benchmark words is searched in all of them, and the occurrences
merge into the spans to remove.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.positions import freeze
from .fm_index import FMIndex
from .word_arrays import ALPHANUMERIC, Words, ranges

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
# Words of a shard (100 longer documents are one of their own), and bytes of
# benchmark windows that are broadcast at once.
SHARD_WORDS = 1 << 20
BLOCK_BYTES = 32 << 20


def _shards(batches):
    schema = pa.schema([("documents", pa.binary()), ("index", pa.binary())])
    ids, hashes, lengths, size = [], [], [], 0

    def shard():
        index = FMIndex.of(np.concatenate(hashes), np.concatenate(lengths))
        return pa.RecordBatch.from_arrays([pa.array([np.concatenate(ids).tobytes()]), pa.array([index.to_bytes()])], schema=schema)

    for batch in batches:
        for i in range(0, batch.num_rows, 100):
            part = batch.slice(i, 100)
            words = Words.of(part.column("text").to_pylist(), ALPHANUMERIC)
            if size and size + len(words.hashes) > SHARD_WORDS:
                yield shard()
                ids, hashes, lengths, size = [], [], [], 0
            ids.append(part.column("doc_id").to_numpy())
            hashes.append(words.hashes)
            lengths.append(np.diff(words.first))
            size += len(words.hashes) + part.num_rows
    if ids:
        yield shard()


def build_indexes(docs: DataFrame) -> DataFrame:
    """(documents, index): one row for each shard, with the ids of its
    documents and its FM-index. Every document with an id is in one shard."""
    texts = docs.where("doc_id is not null").select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(_shards, "documents binary, index binary")


def _windows(length: int):
    schema = pa.schema([("window", pa.binary()), ("item_id", pa.string())])

    def run(batches):
        for batch in batches:
            for item, text in zip(batch.column("item_id").to_pylist(), batch.column("text")):
                words = (text.as_py() or b"").translate(ALPHANUMERIC).split()
                found = {b" ".join(words[i : i + length]) for i in range(max(1, len(words) - length + 1))} - {b""}
                yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array([item] * len(found), pa.string())], schema=schema)

    return run


def _hits(sent):
    schema = pa.schema(
        [("shard", pa.int64()), ("place", pa.int64()), ("doc_id", pa.int64()), ("n_words", pa.int64()), ("spans", pa.list_(pa.int64())), ("items", pa.list_(pa.string()))]
    )

    def run(batches):
        phrases, items = sent.value
        words = Words.of(phrases, ALPHANUMERIC)
        lengths = np.diff(words.first)
        for batch in batches:
            for shard, ids, data in zip(batch.column("shard").to_pylist(), batch.column("documents"), batch.column("index")):
                ids, index = np.frombuffer(ids.as_py(), np.int64), FMIndex.from_bytes(data.as_py())
                low, high = index.search(words.hashes, lengths)
                phrase = np.repeat(np.arange(len(phrases)), high - low)
                place = index.locate(ranges(low, high - low))
                # Words covered by any occurrence, as runs of a difference array.
                size = index.before.length
                cover = np.cumsum(np.bincount(place, minlength=size + 1) - np.bincount(place + lengths[phrase], minlength=size + 1)) > 0
                edges = np.flatnonzero(np.diff(np.concatenate(([False], cover))))
                document = np.searchsorted(index.starts, place, "right") - 1
                pairs = np.unique(document * len(phrases) + phrase)
                found: dict[int, set] = {}
                for d, p in zip((pairs // len(phrases)).tolist(), (pairs % len(phrases)).tolist()):
                    found.setdefault(d, set()).update(items[p])
                spans: dict[int, list] = {}
                for a, b in edges.reshape(-1, 2).tolist():
                    d = int(np.searchsorted(index.starts, a, "right")) - 1
                    spans.setdefault(d, []).extend((a - int(index.starts[d]), b - int(index.starts[d])))
                n_words = np.diff(np.append(index.starts, size)) - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(ids), shard, np.int64)),
                        pa.array(np.arange(len(ids))),
                        pa.array(ids),
                        pa.array(n_words),
                        pa.array([spans.get(d, []) for d in range(len(ids))], schema.field("spans").type),
                        pa.array([sorted(found.get(d, set()) - {None}) for d in range(len(ids))], schema.field("items").type),
                    ],
                    schema=schema,
                )

    return run


def _merged(batches):
    """Join the spans that several blocks of windows found in a document."""
    for batch in batches:
        merged = []
        for flat in batch.column("spans").to_pylist():
            out: list[int] = []
            for a, b in sorted(zip(flat[::2], flat[1::2])):
                if out and a <= out[-1]:
                    out[-1] = max(out[-1], b)
                else:
                    out += [a, b]
            merged.append(out)
        at = batch.schema.get_field_index("spans")
        yield batch.set_column(at, "spans", pa.array(merged, pa.list_(pa.int64())))


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """(doc_id, n_words, spans, items) for every document with an id.

    A benchmark item's windows are its runs of ``window`` words, or the whole
    item if it has fewer. ``spans`` lists start and end of each merged run of
    covered words, one after the other, counted from 0; ``items`` the distinct
    ids, as text, of the items whose windows occur; an item without an id has
    windows like any other but isn't listed. Rows may repeat an id. Null texts and texts
    without words have no windows and no hits. Windows are broadcast in blocks
    of bounded size, each searched in the same stored indexes.
    """
    spark = docs.sparkSession
    texts = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("text"))
    windows = freeze(texts.mapInArrow(_windows(window), "window binary, item_id string"))
    total = windows.agg(F.sum(F.octet_length("window") + F.coalesce(F.octet_length("item_id"), F.lit(0)))).first()[0] or 0
    blocks = max(1, -(-total // BLOCK_BYTES))
    # Windows of one text meet in one block, with all their items.
    block = F.pmod(F.xxhash64("window"), F.lit(blocks))
    schema = "doc_id long, n_words long, spans array<long>, items array<string>"
    # Rows of a stored table keep their numbers.
    indexes = freeze(build_indexes(docs).withColumn("shard", F.monotonically_increasing_id()))
    found = None
    for number in range(blocks):
        items: dict[bytes, list] = {}
        for row in windows.where(block == number).toLocalIterator():
            items.setdefault(bytes(row.window), []).append(row.item_id)
        sent = spark.sparkContext.broadcast((list(items), list(items.values())))
        part = indexes.mapInArrow(_hits(sent), f"shard long, place long, {schema}")
        found = part if found is None else found.union(part)
    if blocks == 1:
        return found.drop("shard", "place")
    gathered = found.groupBy("shard", "place", "doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.flatten(F.collect_list("spans")).alias("spans"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
    )
    return gathered.drop("shard", "place").mapInArrow(_merged, schema)


def _cut(text: pa.Array, spans: pa.Array) -> pa.Array:
    """Texts without the given spans of words; null where the text is."""
    texts = []
    for data, flat in zip(text.to_pylist(), spans.to_pylist()):
        if data is None:
            texts.append(None)
            continue
        words = [m.span() for m in _WORD.finditer(data)]
        kept, at = [], 0
        for a, b in zip(flat[::2], flat[1::2]):
            kept.append(data[at : words[a][0]])
            at = words[b - 1][1]
        texts.append(b"\n".join([*kept, data[at:]]).strip())
    return pa.array(texts, pa.binary())


def remove_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without the spans that benchmark windows cover. A document
    without hits stays as it is; one that is left without text goes.
    ``n_chars``, where there is such a column, follows the text. Rows may
    repeat an id or lack one: each is cut by its own text."""
    # Equal ids may have different texts, and copies of a text may be many.
    key = F.xxhash64(docs["doc_id"], docs["text"])
    hits = find_contamination(docs.select(key.alias("doc_id"), "text"), benchmark, window).where(F.size("spans") > 0)
    hits = freeze(hits.select(F.col("doc_id").alias("_doc"), F.col("spans").alias("_spans")).dropDuplicates(["_doc"]))
    found = F.col("_doc").isNotNull()
    # Only texts with hits go through Python; hashing the hits spares a sort of all texts.
    joined = docs.join(hits.hint("shuffle_hash"), key == hits._doc, "left").withColumn(
        "_text", F.arrow_udf(_cut, "binary")(F.when(found, docs["text"].cast("binary")), F.col("_spans")).cast("string")
    )
    changed = {"text": F.when(found, F.col("_text")).otherwise(docs["text"])}
    if "n_chars" in docs.columns:
        length = F.when(found, F.length("_text")).otherwise(docs["n_chars"])
        changed["n_chars"] = length.cast(docs.schema["n_chars"].dataType)
    return joined.where(~found | (F.length("_text") > 0)).select(*[changed.get(c, docs[c]).alias(c) for c in docs.columns])
