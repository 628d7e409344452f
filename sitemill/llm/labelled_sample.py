"""A bounded, repeatable sample of documents to train a model on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str = "doc_id") -> Column:
    """True for the fifth of all documents that no model may learn from."""
    text = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % 5 == 0


def sample_rows(ids: DataFrame, limit: int) -> DataFrame:
    """At most ``limit`` rows with a doc_id, the same in every run: those
    whose hashed ids are smallest."""
    return ids.where("doc_id is not null").orderBy(F.xxhash64("doc_id"), *ids.columns).limit(limit)
