"""The corpus jobs as they are called, over a small folder of tables made up
here: their columns against plain Python, and the pipeline stage by stage."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tempfile
import zlib

import pytest

import corpus_pipeline
from sitemill.llm import queries

ITEM = " ".join(f"question{i}x" for i in range(14))


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    texts = {0: None, 1: "", 2: "one two"}
    for i in range(3, 240):
        words = [f"word{draw.randrange(500)}" for _ in range(draw.randrange(30, 60))]
        # Documents of bad quality are full of signs.
        texts[i] = (" " if i % 4 else " $$$ ").join(words)
    texts[50] = texts[49] + " again"
    texts[61] = f"{texts[61]} {ITEM} {texts[62]}"
    texts[90] = " ".join(["long"] * 3000)
    return texts


@pytest.fixture(scope="module")
def tables(spark, texts):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = {
        "documents": ([(i, t, "en", [None, "a", "b"][i % 3], len(t or "")) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars int"),
        "labels": ([(i, int(i % 4 != 0), 0) for i in texts if i > 2], "doc_id long, quality int, toxic int"),
        "benchmark": ([(7, ITEM), (8, "nowhere to be found")], "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(2).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def size(text):
    return len((text or "").encode())


def test_shards_name_their_law(spark, tables, texts):
    got = by_id(queries.balanced_shards(spark, tables))
    assert {i: (r["size"], r.text_crc32, r.law, r.grown_shard) for i, r in got.items()} == {
        i: (size(t) + 8, zlib.crc32((t or "").encode()), "bytes", None) for i, t in texts.items()
    }


def test_token_counts_use_a_lasting_cache(spark, tables, texts, workdir):
    cache = os.path.join(workdir, "cache")
    first = by_id(queries.document_token_counts(spark, tables, cache))
    held = spark.read.parquet(cache).count()
    assert by_id(queries.document_token_counts(spark, tables, cache)) == first
    assert spark.read.parquet(cache).count() == held
    assert {i: r.n_bytes for i, r in first.items()} == {i: size(t) for i, t in texts.items()}
    assert [i for i, r in first.items() if r.over_limit] == [90] and first[90].n_tokens >= 3000


def test_contamination_lists_items(spark, tables, texts):
    got = by_id(queries.benchmark_contamination(spark, tables))
    words = re.compile("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+").findall
    for i, text in texts.items():
        items = ["7"] * (i == 61)
        want = (len(words((text or "").lower())), 14 * len(items), len(items), hashlib.sha256(",".join(items).encode()).hexdigest(), i == 61)
        assert tuple(got[i])[1:] == want


def test_mix_counts_the_words_it_takes(spark, tables, texts):
    got = by_id(queries.source_mix(spark, tables))
    n = {i: len((t or "").split()) for i, t in texts.items()}
    assert {i: r["size"] for i, r in got.items()} == n
    for k, weight in enumerate([1, 2, 3]):  # a, b and null, which comes last
        part = [r for i, r in got.items() if i % 3 == (k + 1) % 3]
        assert {r.source_size for r in part} == {sum(r["size"] for r in part)}
        assert {round(r.target) for r in part} == {round(sum(n.values()) * weight / 6)}
        assert abs(sum(r.taken for r in part) - part[0].target) <= 3000


def test_pipeline_stages(spark, tables, texts):
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.freeze(stage(spark, docs, tables))
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
        assert docs.columns == columns + ["shard"] * (name == "shards")
    good = {i for i in texts if i > 2 and i % 4}
    assert len(good - set(kept["quality"])) < 5 and len({i for i in kept["quality"] if i > 2} - good) < 5
    assert 49 in kept["near copies"] and 50 not in kept["near copies"]
    assert set(kept["benchmark text"]) == set(kept["near copies"])
    changed = {i for i, t in kept["benchmark text"].items() if t != texts[i]}
    assert changed == {61} and "question" not in kept["benchmark text"][61]
    assert set(kept["mix"]) <= set(kept["benchmark text"]) and set(kept["shards"]) == set(kept["mix"])
