"""From raw documents to shards of training text, in five stages.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps;
its result is stored before the next one reads it. ``docs`` has the columns
doc_id, text, lang, source and n_chars; the last stage adds ``shard``.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from sitemill.llm import decontamination, mixing, near_dedup, quality, queries, sharding
from sitemill.operators.positions import freeze

SHARDS = 24


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(posixpath.join(tables_dir, "labels.parquet"))
    model = quality.train_quality(docs, labels)
    return docs.where(quality.quality_score(docs, model) >= 0.5)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies. Documents
    without words are not copies of each other."""
    return near_dedup.keep_first(docs)


def cut_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts."""
    benchmark = spark.read.parquet(posixpath.join(tables_dir, "benchmark.parquet"))
    return decontamination.remove_contamination(docs, benchmark)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or sample documents until sources weigh 1, 2, 3 in turn."""
    return mixing.mix_documents(docs, mixing.weights_by_order(docs), queries.letter_share(), queries.word_count())


def put_into_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Number the shard of every document; shards are nearly equal in bytes."""
    return sharding.shard_documents(docs, SHARDS)


STAGES = [
    ("quality", keep_good_quality),
    ("near copies", keep_one_of_near_copies),
    ("benchmark text", cut_benchmark_text),
    ("mix", mix_to_weights),
    ("shards", put_into_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(posixpath.join(tables_dir, "documents.parquet"))
    for _, stage in STAGES:
        docs = freeze(stage(spark, docs, tables_dir))
    return docs
