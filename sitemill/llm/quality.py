"""Scoring documents for quality by co-training two views.

One classifier sees a text's content (its runs of three bytes), the other the
page's metadata: source, language and layout (length, lines, share of symbols,
digits and capitals, repeated lines). Few documents carry labels. In each
round, either classifier labels the documents of the whole corpus that it is
sure of, and the other one learns from them, in all tasks at once. Labelled documents kept back then calibrate
the two views together into one probability.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.positions import freeze
from .labelled_sample import held_out, sample_rows
from .linear_model import FtrlModel, calibrate, margins, sigmoid
from .word_arrays import groups_of

BITS = TEXT_BITS, PAGE_BITS = 18, 14
_SLICE = 1 << 14
_TOGETHER = 200
_COLUMNS = ("text", "source", "lang")


class QualityModel(NamedTuple):
    text: np.ndarray
    page: np.ndarray
    blend: np.ndarray  # factors of both views' log-odds, and a constant


def text_features(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed runs of three bytes of all texts, and the text of each."""
    texts = [t or b"" for t in texts]
    data = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint32)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    if len(data) < 3:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    run = data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]
    inside = owner[2:] == owner[:-2]
    hashed = run * np.uint32(0x9E3779B1) >> np.uint32(32 - TEXT_BITS)
    return hashed[inside].astype(np.int64), owner[2:][inside]


def page_features(texts: list[bytes | None], sources: list, langs: list) -> tuple[np.ndarray, np.ndarray]:
    """Hashed metadata of every page, figures by coarse steps."""
    names = []
    for text, source, lang in zip(texts, sources, langs):
        text = text or b""
        n = max(1, len(text))
        count = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        letters = count[65:91].sum() + count[97:123].sum() + count[128:].sum()
        lines = text.split(b"\n")
        symbols = n - letters - count[48:58].sum() - count[[9, 10, 13, 32]].sum()
        shares = (symbols / n, count[48:58].sum() / n, count[65:91].sum() / n, 1 - len(set(lines)) / len(lines))
        names.append((
            f"source {source}", f"lang {lang}", f"length {n.bit_length()}", f"line {(n // len(lines)).bit_length()}",
            *(f"{i} {min(20, int(share * 50))}" for i, share in enumerate(shares)),
        ))
    width = len(names[0]) if names else 0
    hashed = [int.from_bytes(_digest(name), "little") for row in names for name in row]
    return np.array(hashed, np.int64) & ((1 << PAGE_BITS) - 1), np.repeat(np.arange(len(names)), width)


def _digest(name: str) -> bytes:
    return hashlib.blake2b(name.encode(), digest_size=4).digest()


def _views(part: pa.RecordBatch):
    texts, sources, langs = (part.column(c).to_pylist() for c in _COLUMNS)
    return text_features(texts), page_features(texts, sources, langs)


def _sets(features: np.ndarray, owner: np.ndarray, n: int, bits: int) -> list[bytes]:
    pairs = np.unique(owner << bits | features)
    cuts = np.searchsorted(pairs, np.arange(n + 1) << bits)
    return [(pairs[a:b] & ((1 << bits) - 1)).astype(np.uint32).tobytes() for a, b in zip(cuts, cuts[1:])]


def _featurised(batches):
    schema = pa.schema([("place", pa.int64()), ("label", pa.int32()), ("text", pa.binary()), ("page", pa.binary())])
    for batch in batches:
        for i in range(0, batch.num_rows, _TOGETHER):
            part = batch.slice(i, _TOGETHER)
            sets = [_sets(*view, part.num_rows, bits) for view, bits in zip(_views(part), BITS)]
            yield pa.RecordBatch.from_arrays([part.column("place"), part.column("label"), *map(pa.array, sets)], schema=schema)


def _log_odds(weights: np.ndarray, documents: list[np.ndarray]) -> np.ndarray:
    return np.array([weights[d].sum() for d in documents]) + weights[-1]


def _labelled(batches) -> tuple[list, np.ndarray]:
    """Both views' feature sets, and the labels."""
    views: list[list] = [[], []]
    labels = [np.empty(0, np.int32)]
    for batch in batches:
        for view, name in zip(views, ("text", "page")):
            view += [np.frombuffer(f, np.uint32) for f in batch.column(name).to_pylist()]
        labels.append(batch.column("label").to_numpy())
    return views, np.concatenate(labels)


_STATES = pa.schema([("view", pa.int32()), ("slice", pa.int32()), ("taught", pa.int64()), ("state", pa.binary())])


def _slices(view: int, taught: int, state: np.ndarray):
    """Rows of a classifier's state, cut into slices of coordinates."""
    for i in range(0, state.shape[1], _SLICE):
        part = np.ascontiguousarray(state[:, i : i + _SLICE])
        if part.any():
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip((view, i // _SLICE, taught, part.tobytes()), _STATES)], schema=_STATES)


def _first_models(batches):
    """Train both classifiers on labelled documents; every fifth stays out."""
    views, labels = _labelled(batches)
    learn = np.arange(len(labels)) % 5 > 0
    for number, (view, bits) in enumerate(zip(views, BITS)):
        if learn.any():
            model = FtrlModel(bits).fit([d for d, l in zip(view, learn) if l], labels[learn])
            yield from _slices(number, 1, np.stack((model.z, model.n)))


def _exchange(sent, sure: float):
    """Let each classifier teach the other one what it is sure of. A task
    returns how its documents changed the two states, and how many did."""

    def run(batches):
        states = sent.value
        weights = [FtrlModel(bits).resume(s).weights() for bits, s in zip(BITS, states)]
        pupils, taught = [FtrlModel(bits).resume(s) for bits, s in zip(BITS, states)], [0, 0]
        for batch in _featurised(batches):
            views, _ = _labelled([batch])
            odds = [_log_odds(w, view) for w, view in zip(weights, views)]
            for teacher, pupil in ((0, 1), (1, 0)):
                p = sigmoid(odds[teacher])
                certain = np.flatnonzero(np.abs(p - 0.5) > sure - 0.5)
                pupils[pupil].fit([views[pupil][i] for i in certain], (p[certain] > 0.5).astype(int), epochs=1)
                taught[pupil] += len(certain)
        for number, (pupil, state, n) in enumerate(zip(pupils, states, taught)):
            if n:
                yield from _slices(number, n, np.stack((pupil.z, pupil.n)) - state)

    return run


def _averaged(batches):
    """The mean of all changes to a slice, weighted by the documents behind them."""
    for group in groups_of(batches, "view", "slice"):
        taught = group.column("taught").to_numpy()
        total = sum(n * np.frombuffer(s, np.float64) for n, s in zip(taught.tolist(), group.column("state").to_pylist()))
        row = (group.column("view")[0].as_py(), group.column("slice")[0].as_py(), int(taught.sum()), (total / taught.sum()).tobytes())
        yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _STATES)], schema=_STATES)


def _blended(sent):
    """Calibrate both views together on the labelled documents kept back."""
    schema = pa.schema([("blend", pa.list_(pa.float64()))])

    def run(batches):
        views, labels = _labelled(batches)
        kept = np.flatnonzero(np.arange(len(labels)) % 5 == 0)
        if len(kept):
            odds = np.column_stack([_log_odds(w, [view[i] for i in kept]) for w, view in zip(sent.value, views)])
            yield pa.RecordBatch.from_arrays([pa.array([calibrate(odds, labels[kept])], schema[0].type)], schema=schema)

    return run


def train_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = 12_000, rounds: int = 2, sure: float = 0.98) -> QualityModel:
    """A model from ``docs`` (doc_id, text, source, lang) and ``labels``
    (doc_id, quality: 1 for good).

    One task starts the classifiers on at most ``max_labelled`` labelled
    documents. In every round all other documents take part: each task
    continues from the same two states with its own documents, and the mean of
    the changes gives the next states. Null labels and the held-out fifth of
    all ids are never used. Without labels, the model finds every document good.
    """
    spark = docs.sparkSession
    schema = "view int, slice int, taught long, state binary"
    known = labels.where(F.col("quality").isNotNull()).select("doc_id", F.col("quality").cast("int").alias("label"))
    chosen = sample_rows(known.where(~held_out()), max_labelled).withColumnRenamed("doc_id", "_id")
    used = docs.select("doc_id", F.xxhash64("doc_id").alias("place"), F.col("text").cast("binary").alias("text"), "source", "lang")
    rows = used.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).drop("doc_id", "_id")  # a bounded sample of small rows
    features = freeze(rows.mapInArrow(_featurised, "place long, label int, text binary, page binary"))
    in_order = features.repartition(1).sortWithinPartitions("place", "text")
    states = [np.zeros((2, (1 << bits) + 1)) for bits in BITS]

    def change(rows: DataFrame) -> bool:
        """Add the given changes to the states, a few MB whatever the corpus."""
        found = rows.collect()
        for r in found:
            part = states[r.view][:, r.slice * _SLICE : (r.slice + 1) * _SLICE]
            part += np.frombuffer(r.state, np.float64).reshape(part.shape)
        return bool(found)

    if not change(in_order.mapInArrow(_first_models, schema)):
        return QualityModel(*(np.zeros((1 << bits) + 1, np.float32) for bits in BITS), np.array([0, 0, 1.0]))
    others = used.where(~held_out()).withColumn("label", F.lit(-1)).drop("doc_id")
    for _ in range(rounds):
        changes = others.mapInArrow(_exchange(spark.sparkContext.broadcast(states), sure), schema)
        slices = changes.repartition("view", "slice").sortWithinPartitions("view", "slice", "taught", "state")
        change(slices.mapInArrow(_averaged, schema))
    weights = [FtrlModel(bits).resume(s).weights() for bits, s in zip(BITS, states)]
    blend = in_order.mapInArrow(_blended(spark.sparkContext.broadcast(weights)), "blend array<double>").first()
    return QualityModel(*weights, np.array(blend.blend))


def quality_score(docs: DataFrame, model: QualityModel) -> Column:
    """A column for ``docs``: the probability that a row's quality is good,
    from its whole text. A null text counts as empty, a null source or
    language as a value of its own."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(text: pa.Array, source: pa.Array, lang: pa.Array) -> pa.Array:
        model, rows = sent.value, pa.RecordBatch.from_arrays([text, source, lang], list(_COLUMNS))
        found = [np.empty(0)]
        for i in range(0, rows.num_rows, _TOGETHER):
            part = rows.slice(i, _TOGETHER)
            by_text, by_page = _views(part)
            odds = [margins(w, *view, part.num_rows) for w, view in ((model.text, by_text), (model.page, by_page))]
            found.append(sigmoid(model.blend[0] * odds[0] + model.blend[1] * odds[1] + model.blend[2]))
        return pa.array(np.concatenate(found), pa.float64())

    return score(docs["text"].cast("binary"), docs["source"], docs["lang"])
