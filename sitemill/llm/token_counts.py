"""Token counts of documents, kept in a cache that outlives the run.

The cache is a Parquet folder of (key, n_tokens). A key is the SHA-256 digest
of the tokenizer's own digest and a text's normalised content, so a text is
encoded once for each tokenizer version, however often it occurs and however
many runs ask for it.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.hot_keys import join_groups
from ..operators.positions import freeze
from .token_ids import encoder

CACHE_SCHEMA = "key binary, n_tokens long"
# Texts encoded together; bounds a task's memory, not the result.
_TOGETHER = 500


def _counts(vocabulary, by_word: bool):
    schema = pa.schema([("key", pa.binary()), ("n_tokens", pa.int64())])

    def run(batches):
        encode = encoder(vocabulary.value, by_word).encode
        for batch in batches:
            for i in range(0, batch.num_rows, _TOGETHER):
                part = batch.slice(i, _TOGETHER)
                counts = encode(part.column("text").to_pylist())[1]
                yield pa.RecordBatch.from_arrays([part.column("key").cast(pa.binary()), pa.array(counts)], schema=schema)

    return run


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str, by_word: bool = False) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every row of ``docs``.

    Counts are those of whole texts without added special tokens; a null text
    is empty. ``by_word`` states that the vocabulary drops white space, so
    that runs of it are alike (see ``token_ids``). ``cache_path`` is created
    when missing; only texts it doesn't hold are encoded, and their counts are
    appended. The tokenizer file is read here and sent to the executors.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as f:
        vocabulary = f.read()
    version = hashlib.sha256(vocabulary.encode() + bytes([by_word])).hexdigest()
    text = F.coalesce(F.col("text"), F.lit(""))
    normal = F.regexp_replace(text, "[ \t\n\r]+", " ") if by_word else text
    key = F.unhex(F.sha2(F.concat(F.lit(version), normal).cast("binary"), 256))
    keyed = freeze(docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), key.alias("key")))
    # An empty append makes a missing cache readable.
    spark.range(0).select(F.lit(b"").alias("key"), F.lit(0).cast("long").alias("n_tokens")).write.mode("append").parquet(cache_path)

    def cache() -> DataFrame:
        return spark.read.schema(CACHE_SCHEMA).parquet(cache_path).dropDuplicates(["key"])

    # One document stands for each text that the cache lacks.
    missing = keyed.groupBy("key").agg(F.min("doc_id").alias("_id")).join(cache(), "key", "left_anti")
    texts = docs.select("doc_id", text.cast("binary").alias("text"), key.alias("text_key"))
    chosen = texts.join(
        missing.hint("shuffle_hash"), texts.doc_id.eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("key"))
    ).select("key", "text")
    chosen.mapInArrow(_counts(spark.sparkContext.broadcast(vocabulary), by_word), CACHE_SCHEMA).write.mode(
        "append"
    ).parquet(cache_path)
    return join_groups(keyed, cache(), ["key"]).select("doc_id", "n_bytes", "n_tokens")
