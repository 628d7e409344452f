"""Token ids in searchable compressed files.

Every file holds a run of documents in id order: their ids, their lengths and
their tokens as a wavelet matrix, whose bit planes are compressed one by one.
One file can so be read back whole, give single tokens, count a token up to
any place and list where it occurs, without a second index.

File layout: the 8 bytes ``TOKWAVE1``, the header's length as 4 bytes (little
endian), the header as JSON (number of tokens, codec, each part's compressed
and full size), then the parts: document ids (64 bits), lengths (64 bits) and
the planes from the highest bit down.
"""

from __future__ import annotations

import json
import posixpath
import struct
import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sinks.files import filesystem_of
from .token_ids import encoder
from .wavelet import WaveletMatrix

MAGIC = b"TOKWAVE1"
_TOGETHER = 500


class TokenFile:
    """The contents of one file. Places count its tokens from 0."""

    def __init__(self, doc_ids: np.ndarray, lengths: np.ndarray, matrix: WaveletMatrix):
        self.doc_ids, self.lengths, self.matrix = doc_ids, lengths, matrix

    @classmethod
    def of(cls, doc_ids, lengths, tokens: np.ndarray) -> TokenFile:
        return cls(np.asarray(doc_ids, np.int64), np.asarray(lengths, np.int64), WaveletMatrix.of(tokens))

    def to_bytes(self) -> bytes:
        raw = [self.doc_ids.tobytes(), self.lengths.tobytes(), *(p.tobytes() for p in self.matrix.planes)]
        parts = [pa.compress(r, "zstd", asbytes=True) for r in raw]
        sizes = [[len(p), len(r)] for p, r in zip(parts, raw)]
        header = json.dumps({"tokens": self.matrix.length, "codec": "zstd", "parts": sizes}).encode()
        return b"".join([MAGIC, struct.pack("<I", len(header)), header, *parts])

    @classmethod
    def from_bytes(cls, data: bytes) -> TokenFile:
        if data[:8] != MAGIC:
            raise ValueError("not a token file")
        start = 12 + struct.unpack("<I", data[8:12])[0]
        header = json.loads(data[12:start])
        parts = []
        for size, full in header["parts"]:
            parts.append(pa.decompress(data[start : start + size], full, header["codec"], asbytes=True))
            start += size
        planes = np.frombuffer(b"".join(parts[2:]), np.uint64).reshape(len(parts) - 2, -1)
        return cls(np.frombuffer(parts[0], np.int64), np.frombuffer(parts[1], np.int64), WaveletMatrix(planes, header["tokens"]))

    def tokens(self) -> np.ndarray:
        return self.matrix.values()

    def count(self, token: int) -> int:
        return int(self.matrix.rank(np.array([token]), np.array([self.matrix.length]))[0])

    def occurrences(self, token: int) -> np.ndarray:
        """All places of a token, in order of the file."""
        return self.matrix.select(token, np.arange(self.count(token)))


def _writer(vocabulary, by_word: bool, end_id: int, folder: str):
    schema = pa.schema([("file_no", pa.int32()), ("n_documents", pa.int64()), ("n_tokens", pa.int64())])

    def run(batches):
        from pyspark import TaskContext

        encode = encoder(vocabulary.value, by_word).encode
        ids, lengths, tokens = [], [], []
        for batch in batches:
            for i in range(0, batch.num_rows, _TOGETHER):
                part = batch.slice(i, _TOGETHER)
                found, counts = encode(part.column("text").to_pylist())
                tokens.append(np.insert(found, np.cumsum(counts), end_id))
                lengths.append(counts + 1)
                ids.append(part.column("doc_id").to_numpy())
        if not ids:
            return
        ids, lengths, tokens = map(np.concatenate, (ids, lengths, tokens))
        number = TaskContext.get().partitionId()
        fs, root = filesystem_of(folder)
        fs.create_dir(root, recursive=True)
        name = posixpath.join(root, f"tokens-{number:06d}.wave")
        # A retried or speculative task replaces the file as a whole.
        attempt = posixpath.join(root, f".{uuid.uuid4().hex}.tmp")
        with fs.open_output_stream(attempt) as out:
            out.write(TokenFile.of(ids, lengths, tokens).to_bytes())
        fs.move(attempt, name)
        yield pa.RecordBatch.from_pylist([{"file_no": number, "n_documents": len(ids), "n_tokens": len(tokens)}], schema)

    return run


def write_token_files(
    docs: DataFrame, tokenizer_path: str, folder: str, end_id: int, by_word: bool = False, file_bytes: int = 16 << 20
) -> DataFrame:
    """Encode every whole text (null: empty) without added special tokens,
    append ``end_id`` and write the ids in doc_id order to ``folder``, which
    must be new and on storage that all executors share.

    Returns (file_no, n_documents, n_tokens) for each file. ``file_bytes`` is
    the aimed size of a file's texts. Rows without an id are left out, as no
    reader could name them.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as f:
        vocabulary = spark.sparkContext.broadcast(f.read())
    texts = docs.where("doc_id is not null").select("doc_id", F.col("text").cast("binary").alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    fs, root = filesystem_of(folder)
    fs.create_dir(root, recursive=True)  # readable without any document, too
    ordered = texts.repartitionByRange(max(1, -(-total // file_bytes)), "doc_id").sortWithinPartitions("doc_id")
    written = ordered.mapInArrow(
        _writer(vocabulary, by_word, end_id, folder), "file_no int, n_documents long, n_tokens long"
    )
    # One small row for each file comes back, once all of them are written.
    return spark.createDataFrame(written.collect(), written.schema)


def _reader(batches):
    schema = pa.schema(
        [("file_no", pa.int32()), ("doc_id", pa.int64()), ("place", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())]
    )
    for batch in batches:
        for path, data in zip(batch.column("path").to_pylist(), batch.column("content")):
            file = TokenFile.from_bytes(data.as_py())
            raw = memoryview(file.tokens().astype("<u4", copy=False)).cast("B")
            ends = np.cumsum(file.lengths)
            sums = [zlib.crc32(raw[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), file.lengths.tolist())]
            number = int(posixpath.basename(path).removeprefix("tokens-").removesuffix(".wave"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(sums), number, np.int32)), *map(pa.array, (file.doc_ids, ends - file.lengths, file.lengths)), pa.array(sums, pa.int64())],
                schema=schema,
            )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) for every document in a folder of
    token files: where its ids start among those of all documents, how many
    it has, and the CRC-32 of them as little-endian 32-bit numbers."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.wave").load(folder).select("path", "content")
    found = files.mapInArrow(_reader, "file_no int, doc_id long, place long, n_tokens long, ids_crc32 long")
    sizes = found.groupBy("file_no").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    offsets = sizes.select("file_no", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    return found.join(offsets, "file_no").select(
        "doc_id", (F.col("offset") + F.col("place")).alias("start"), "n_tokens", "ids_crc32"
    )
