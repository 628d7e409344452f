"""Scoring documents for toxicity.

A document's features are its hashed words, pairs of neighbouring words and
pairs with one word between them. A logistic regression is trained on them by
FTRL-proximal; its weights are sparse, and every executor scores whole texts
with a copy of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .labelled_sample import held_out, sample_rows
from .linear_model import FtrlModel, calibrate, margins, sigmoid
from .word_arrays import ALPHANUMERIC, Words, mix

BITS = 20
_TOGETHER = 300


def features_of(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts, and the text each belongs to."""
    words = Words.of(texts, ALPHANUMERIC)
    h = words.hashes
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    found, owner = [h], [text]
    for gap in (1, 2):
        if len(h) > gap:
            inside = text[gap:] == text[:-gap]
            found.append(mix(h[:-gap] + np.uint64(gap), h[gap:])[inside])
            owner.append(text[gap:][inside])
    return (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate(owner)


def _featurised(batches):
    schema = pa.schema([("place", pa.int64()), ("label", pa.int32()), ("features", pa.binary())])
    for batch in batches:
        for i in range(0, batch.num_rows, _TOGETHER):
            part = batch.slice(i, _TOGETHER)
            features, owner = features_of(part.column("text").to_pylist())
            pairs = np.unique(owner << BITS | features)
            cuts = np.searchsorted(pairs, np.arange(part.num_rows + 1) << BITS)
            sets = [(pairs[a:b] & ((1 << BITS) - 1)).astype(np.uint32).tobytes() for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([part.column("place"), part.column("label"), pa.array(sets)], schema=schema)


def _trained(epochs: int):
    schema = pa.schema([("feature", pa.int32()), ("weight", pa.float32())])

    def run(batches):
        documents, labels = [], []
        for batch in batches:
            documents += [np.frombuffer(f, np.uint32) for f in batch.column("features").to_pylist()]
            labels.append(batch.column("label").to_numpy())
        if not documents:
            return
        labels = np.concatenate(labels)
        kept = np.arange(len(labels)) % 5 == 0  # for calibration, not for learning
        weights = FtrlModel(BITS).fit([d for d, k in zip(documents, kept) if not k], labels[~kept], epochs).weights()
        odds = np.array([weights[d].sum() for d, k in zip(documents, kept) if k]) + weights[-1]
        factor, constant = calibrate(odds[:, None], labels[kept])
        weights *= factor
        weights[-1] += constant
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(weights[used])], schema=schema)

    return run


def train_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 16_000, epochs: int = 8) -> np.ndarray:
    """Weights learned from labelled documents (columns doc_id and toxic).

    At most ``max_rows`` labelled documents are used, so that one task can
    train on them; null labels and the held-out fifth of all ids never are.
    Without any labels, every weight is 0.
    """
    usable = labels.where(F.col("toxic").isNotNull() & ~held_out()).select("doc_id", F.col("toxic").cast("int").alias("label"))
    sample = sample_rows(usable, max_rows).withColumnRenamed("doc_id", "_id")
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("_id"))  # max_rows small rows
    chosen = texts.select(F.xxhash64("doc_id").alias("place"), "label", F.col("text").cast("binary").alias("text"))
    features = chosen.mapInArrow(_featurised, "place long, label int, features binary")
    trained = features.repartition(1).sortWithinPartitions("place", "features").mapInArrow(_trained(epochs), "feature int, weight float")
    weights = np.zeros((1 << BITS) + 1, np.float32)
    found = trained.toPandas()
    weights[found.feature.to_numpy()] = found.weight.to_numpy()
    return weights


def _scored(sent):
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])

    def run(batches):
        for batch in batches:
            for i in range(0, batch.num_rows, _TOGETHER):
                part = batch.slice(i, _TOGETHER)
                score = sigmoid(margins(sent.value, *features_of(part.column("text").to_pylist()), part.num_rows))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(score, pa.float64())], schema=schema)

    return run


def score_toxicity(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """(doc_id, score) for every row of ``docs``: the probability that a
    reader would label it toxic. Texts that are null or have no words get the
    score of the bias alone. Only doc_id and text are read."""
    sent = docs.sparkSession.sparkContext.broadcast(weights)
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(_scored(sent), "doc_id long, score double")
