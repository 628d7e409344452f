"""Jobs over a folder of corpus tables (``<folder>/<table>.parquet``).

Each is a function of (spark, tables_dir) that applies one operator to its
whole table and returns one row for each document or answer.
"""

from __future__ import annotations

import os
import posixpath
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.positions import checkpoint_dir
from . import decontamination, exact_topk, mixing, near_dedup, quality, sharding, substring_dedup, token_counts, token_files, toxicity
from .collocations import collocations
from .exact_dedup import equal_texts
from .labelled_sample import held_out
from .source_divergence import source_divergence

# The vocabulary of the token jobs: it drops white space, and id 1 ends a text.
VOCABULARY, END_ID = "word_bpe_49k.json", 1
WORD = "[^\\x20\\x09-\\x0D]+"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(tables_dir, f"{name}.parquet"))


def _new_folder(spark: SparkSession, name: str) -> str:
    return posixpath.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


def _vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles are 80% alike."""
    return near_dedup.near_duplicates(_table(spark, tables_dir, "documents"), words=4, percent=80)


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 contiguous shards of nearly equal bytes. A text's
    size is its UTF-8 bytes and 8 more for its id."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return sharding.assign_shards(docs, 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_token_counts(spark: SparkSession, tables_dir: str, cache: str | None = None) -> DataFrame:
    """Tokens of every document, and which exceed a context of 2,048.

    Texts counted before are not encoded again when ``cache`` names the
    folder that keeps their counts; without it, the run starts a new one."""
    docs = _table(spark, tables_dir, "documents")
    counts = token_counts.count_tokens(docs, _vocabulary(), cache or _new_folder(spark, "token-counts"), by_word=True)
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest vectors of every fiftieth one, by exact inner product of
    components in steps of 1/256."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", exact_topk.quantised("embedding").alias("vector"))
    return exact_topk.top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)


def token_file_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and give each
    document's place, length and checksum."""
    folder = _new_folder(spark, "token-files")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), _vocabulary(), folder, END_ID, by_word=True)
    return token_files.read_token_files(spark, folder)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in windows of ten benchmark words,
    and which benchmark items they come from."""
    found = decontamination.find_contamination(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), window=10
    )
    # Spans alternate between a start and an end.
    n_hit = F.aggregate(F.transform("spans", lambda x, i: F.when(i % 2 == 1, x).otherwise(-x)), F.lit(0).cast("long"), lambda s, x: s + x)
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    model = quality.train_quality(docs, _table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality.quality_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the 13-word passages of earlier documents."""
    return substring_dedup.remove_repeats(_table(spark, tables_dir, "documents"), length=13)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, _table(spark, tables_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def letter_share() -> Column:
    """A plain quality weight: the share of a text that is letters."""
    text = F.coalesce("text", F.lit(""))
    return F.length(F.regexp_replace(text, "[^\\p{L}]+", "")) / F.greatest(F.length(text), F.lit(1))


def word_count() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents mixed so that sources weigh 1, 2, 3, 1, 2, 3 and so on;
    no source is taken more than three times."""
    docs = _table(spark, tables_dir, "documents")
    sizes = docs.select("doc_id", "source", word_count().alias("size"), letter_share().alias("quality"))
    return mixing.mix_sources(sizes, mixing.weights_by_order(docs)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents have equal texts; the one with the largest id stays."""
    return equal_texts(_table(spark, tables_dir, "documents"), digest=True)


def source_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language lie apart, and by which terms."""
    return source_divergence(_table(spark, tables_dir, "documents"), min_docs=3, top=200)


def language_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return collocations(_table(spark, tables_dir, "documents"), least=100, top=2000)
