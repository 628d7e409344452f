"""Document operators against brute force, on small rows made up here: nulls,
empty and long texts, repeated texts, ties, extra columns and empty tables."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitemill.llm import decontamination, exact_topk, mixing, near_dedup, quality, sharding, substring_dedup, token_counts, token_files, toxicity
from sitemill.llm.components import connected_components
from sitemill.llm.labelled_sample import held_out
from sitemill.llm.word_arrays import PLAIN, Words, window_hashes

SCHEMA = "doc_id long, text string, source string, lang string, score double, rep long, label int, copies int, _id long, _copies string"


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    base = [draw.choice(words) for _ in range(120)]
    texts = [None, "", " \n\t ", "One", "one", "two words", " ".join(base), " ".join(base).upper(), "x" * 5000]
    for i in range(30):  # near copies of one text, some less alike than others
        copy = list(base)
        for _ in range(i % 10):
            copy[draw.randrange(len(copy))] = draw.choice(words)
        texts.append("  ".join(copy))
    texts += [" ".join(draw.choice(words) for _ in range(60)) + " " + " ".join(base[20:50]) for _ in range(20)]
    texts.append(" ".join(draw.choice(words) for _ in range(20_000)))
    order = list(range(len(texts)))
    draw.shuffle(order)
    return [(3 * i, texts[j], [None, "a", "b", "c"][j % 4], "en", 0.5, 1, 2, 3, 4, "") for i, j in enumerate(order)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture()
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_near_duplicates(docs, rows, none):
    sets = {}
    for doc, text, *_ in rows:
        words = (text or "").lower().split()
        sets[doc] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} - {()}
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    want = {d: (len(s), find(d), find(d) == d) for d, s in sets.items()}
    assert by_id(near_dedup.near_duplicates(docs, 4).drop("mark")) == want
    assert near_dedup.near_duplicates(none).count() == 0


def test_near_copies_go_by_row(spark, docs, none):
    """Ids may repeat: with other texts, which stay, or with the same one."""
    a, b, c = (" ".join(f"{x}{i}" for i in range(30)) for x in "abc")
    rows = [(1, a), (5, a), (5, b), (5, c), (7, c + " more"), (8, b), (9, "own"), (9, "own"), (None, a), (10, None), (10, None), (11, "?")]
    kept = near_dedup.keep_first(spark.createDataFrame(rows, "doc_id long, text string"))
    want = [(1, a), (5, b), (5, c), (9, "own"), (None, a), (10, None), (10, None), (11, "?")]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(want, key=str)
    once = near_dedup.keep_first(docs, 4)
    assert once.columns == docs.columns and near_dedup.keep_first(none).count() == 0
    assert {r.doc_id for r in once.collect()} >= {r.doc_id for r in near_dedup.near_duplicates(docs, 4).where("kept").collect()}


def test_large_groups_cost_rows_in_proportion(spark, monkeypatch):
    """Texts with a common line and near copies of one text, cut into many
    blocks: four times the texts are compared in about four times the rows."""
    monkeypatch.setattr(near_dedup, "BLOCK", 16)
    compared, candidates = [], near_dedup._candidates

    def counted(threshold):
        run, rows = candidates(threshold), spark.sparkContext.accumulator(0)
        compared.append(rows)

        def count(batches):
            def seen():
                for batch in batches:
                    rows.add(batch.num_rows)
                    yield batch

            return run(seen())

        return count

    monkeypatch.setattr(near_dedup, "_candidates", counted)
    line, base = ([f"{x}{i}" for i in range(n)] for x, n in (("line", 40), ("base", 150)))

    def rows_for(n):
        compared.clear()
        texts = [line + [f"t{i}w{j}" for j in range(40)] for i in range(n)]
        texts += [base[: i % 140] + [f"new{i}"] + base[i % 140 + 1 :] for i in range(n)]
        docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
        found = by_id(near_dedup.near_duplicates(docs, 4).select("doc_id", "component_id"))
        assert found == {i: (min(i, n),) for i in range(2 * n)}
        return sum(rows.value for rows in compared)

    assert rows_for(800) < 6 * rows_for(200)


def test_near_duplicates_across_blocks(docs, monkeypatch):
    want = by_id(near_dedup.near_duplicates(docs, 4))
    monkeypatch.setattr(near_dedup, "BLOCK", 5)
    assert by_id(near_dedup.near_duplicates(docs, 4)) == want


def test_components_of_long_chains(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(5, 60)] + [(1, 1), (2, 3), (3, 2)], "a long, b long")
    assert by_id(connected_components(edges)) == {**{i: (5,) for i in range(6, 61)}, 3: (2,)}


@pytest.mark.parametrize("bucket_bytes", [2 << 20, 3000])
def test_repeated_passages(docs, rows, none, monkeypatch, bucket_bytes):
    monkeypatch.setattr(substring_dedup, "BUCKET_BYTES", bucket_bytes)  # one or many buckets
    texts = {r[0]: (r[1] or "").encode().split() for r in rows}
    first = {}
    for doc in sorted(texts):
        for i in range(len(texts[doc]) - 12):
            first.setdefault(tuple(texts[doc][i : i + 13]), doc)
    want = {}
    for doc, words in texts.items():
        gone = set()
        for i in range(len(words) - 12):
            if first[tuple(words[i : i + 13])] < doc:
                gone |= set(range(i, i + 13))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        want[doc] = (len(words), len(gone), hashlib.sha256(kept).hexdigest())
    assert by_id(substring_dedup.remove_repeats(docs)) == want
    assert any(n for _, n, _ in want.values())
    assert substring_dedup.remove_repeats(none).count() == 0


def test_a_common_phrase_does_not_fill_a_bucket(spark, monkeypatch):
    """Four words stand in every document, amid words that differ."""
    monkeypatch.setattr(substring_dedup, "BUCKET_BYTES", 20_000)
    draw = random.Random(2)
    words = [[f"w{draw.randrange(10**6)}" for _ in range(24)] for _ in range(4000)]
    # Of some phrases, the one that most windows would choose.
    phrases = [f"all rights are reserved{i}" for i in range(50)]
    hashes = [window_hashes(Words.of([p.encode()], PLAIN).hashes, 4)[0] for p in phrases]
    phrase = phrases[int(np.argmin(hashes))]
    docs = [(i, " ".join([*w[:12], phrase, *w[12:]])) for i, w in enumerate(words)]
    docs += [(5000 + i, f"{docs[i][1]} more") for i in range(0, 4000, 400)]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("text", F.col("text").cast("binary"))
    buckets = sum(len(t) for _, t in docs) // 20_000
    heavy = substring_dedup.heavy_buckets(table, buckets, 13)
    assert 0 < len(heavy) < buckets / 4

    def largest(heavy):
        packed = table.mapInArrow(substring_dedup._packed(buckets, 13, heavy), "bucket long, settled boolean, n long, spans binary, size long, words binary")
        sizes = sorted(r[1] for r in packed.groupBy("bucket").agg(F.sum("size")).collect())
        return sizes[-1] / sizes[len(sizes) // 2]

    assert largest(heavy[:0]) > 8 and largest(heavy) < 3
    removed = {r.doc_id: r.n_removed for r in substring_dedup.remove_repeats(table).where("n_removed > 0").collect()}
    assert removed == {5000 + i: 28 for i in range(0, 4000, 400)}


@pytest.mark.parametrize("block_bytes", [1 << 25, 500])
def test_contamination(spark, docs, rows, none, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)  # one or many blocks of windows
    base = next(r[1] for r in rows if r[1] and r[1].startswith("W")).split()
    # The last item is not in any document.
    items = [(1, " ".join(base[20:45])), (20, " ".join(base[40:52])), (3, "Two, words!"), (4, None), (5, "?!"), (None, "nowhere")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    find = re.compile(r"[0-9a-z]+").findall
    windows = [(str(i), w[j : j + 10]) for i, t in items if i for w in [find((t or "").lower())] if w for j in range(max(1, len(w) - 9))]
    want = {}
    for doc, text, *_ in rows:
        words, hit, found = find((text or "").lower()), set(), set()
        for item, window in windows:
            for i in range(len(words) - len(window) + 1):
                if words[i : i + len(window)] == window:
                    hit |= set(range(i, i + len(window)))
                    found.add(item)
        want[doc] = (len(words), len(hit), sorted(found))
    got = by_id(decontamination.find_contamination(docs, benchmark))
    assert {d: (n, sum(s[1::2]) - sum(s[::2]), sorted(i)) for d, (n, s, i) in got.items()} == want
    cut = decontamination.remove_contamination(docs, benchmark)
    assert cut.columns == docs.columns
    assert {r.doc_id for r in cut.collect()} >= {d for d, w in want.items() if not w[1]}
    assert decontamination.find_contamination(cut, benchmark).where("size(spans) > 0").count() == 0
    assert decontamination.find_contamination(none, benchmark).count() == 0


@pytest.mark.parametrize("block_bytes", [1 << 25, 60])
def test_contaminated_rows_that_repeat_an_id(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    item = " ".join(f"b{i}" for i in range(12))
    rows = [(1, f"start {item} end"), (1, f"start {item} end"), (1, f"{item} short"), (1, "clean"), (None, f"no id {item}"), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontamination.find_contamination(docs, spark.createDataFrame([(7, item), (None, "clean")], "item_id long, text string")).collect()
    # An item without an id covers words but is not listed.
    assert sorted((r.doc_id, r.spans, r["items"]) for r in found) == [
        (1, [0, 1], []), (1, [0, 12], ["7"]), (1, [1, 13], ["7"]), (1, [1, 13], ["7"]), (2, [], [])
    ]
    cut = decontamination.remove_contamination(docs, spark.createDataFrame([(7, item)], "item_id long, text string"))
    want = [(1, "clean"), (1, "short"), (1, "start \n end"), (1, "start \n end"), (2, None), (None, "no id")]
    assert sorted(map(tuple, cut.collect()), key=str) == sorted(want, key=str)


def test_shards(docs, rows, none):
    sizes = docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"))
    got = sorted(sharding.assign_shards(sizes, 5).collect())
    assert [r.doc_id for r in got] == sorted(r[0] for r in rows)
    shards = [r.shard for r in got]
    assert shards == sorted(shards)
    largest, share = max(r["size"] for r in got), sum(r["size"] for r in got) / 5
    for shard in set(shards):
        part = [r for r in got if r.shard == shard]
        assert [r.slot for r in part] == list(range(len(part)))
        assert abs(sum(r["size"] for r in part) - share) <= largest
    assert sharding.shard_documents(docs.union(docs), 5).count() == 2 * len(rows)
    assert sharding.shard_documents(none, 5).count() == 0


def test_mix(docs, rows, none):
    sizes = docs.select("doc_id", "source", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("size"), F.lit(None).cast("double").alias("quality"))
    weights = mixing.weights_by_order(docs)
    assert {r.source: r.weight for r in weights.collect()} == {"a": 1, "b": 2, "c": 3, None: 1}
    got = mixing.mix_sources(sizes, weights).collect()
    assert len(got) == len(rows) and max(r.copies for r in got) <= 3
    targets = {r.source: r.target for r in got}
    assert sum(targets.values()) == pytest.approx(sum(r["size"] for r in got))
    for source, target in targets.items():
        part = [r for r in got if r.source == source]
        assert abs(sum(r["size"] * r.copies for r in part) - target) <= max(r["size"] for r in part) / 2 + 1
    assert sorted(got) == sorted(mixing.mix_sources(sizes.repartition(5), weights).collect())
    assert sharding.shard_documents(docs, 5).columns == [*docs.columns, "shard"]
    mixed = mixing.mix_documents(docs, weights, F.lit(1.0), F.lit(1))
    assert mixed.columns == docs.columns and mixed.count() > 0
    assert mixing.mix_documents(none, mixing.weights_by_order(none), F.lit(1.0), F.lit(1)).count() == 0


# Made-up texts that a word-wise encoding could get wrong.
ODD = ["<|endoftext|> it's<|startoftext|>x", "café café ́x", "a b c  d", "你好 123 a1b2", "don't\tSTOP\n\n...!?"]


@pytest.mark.parametrize("vocabulary,by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_token_counts_and_files(spark, docs, rows, none, workdir, vocabulary, by_word):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    tokenizer = Tokenizer.from_file(path)
    more = [(1000 + i, t) for i, t in enumerate(ODD)]
    docs = docs.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))
    ids = {d: tokenizer.encode(t or "", add_special_tokens=False).ids for d, t, *_ in [*rows, *more]}
    cache = os.path.join(workdir, "cache")
    for _ in range(2):
        got = by_id(token_counts.count_tokens(docs, path, cache, by_word))
        assert {d: n for d, (_, n) in got.items()} == {d: len(i) for d, i in ids.items()}
        held = spark.read.parquet(cache).count()
        assert held == spark.read.parquet(cache).distinct().count() < len(ids)  # copies once, nothing again
    folder = os.path.join(workdir, "files")
    token_files.write_token_files(docs, path, folder, 1, by_word, file_bytes=20_000)
    start, want = 0, {}
    for doc in sorted(ids):
        tokens = np.array([*ids[doc], 1], "<u4")
        want[doc] = (start, len(tokens), zlib.crc32(tokens.tobytes()))
        start += len(tokens)
    assert by_id(token_files.read_token_files(spark, folder)) == want
    assert token_counts.count_tokens(none, path, cache, by_word).count() == 0
    empty = os.path.join(workdir, "empty")
    token_files.write_token_files(none, path, empty, 1, by_word)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_top_k_with_ties(spark):
    draw = random.Random(3)
    vectors = [(i, [float(draw.randrange(-2, 3)) for _ in range(4)]) for i in range(300)]
    vectors += [(300, None), (301, [1.0, None, 0.0, 0.0]), (302, [1.0]), (303, [])]
    table = spark.createDataFrame(vectors, "vec_id long, vector array<double>").repartition(4)
    got = {}
    for r in exact_topk.top_k(table, table.where("vec_id % 50 = 0 or vec_id > 299"), 7).collect():
        got.setdefault(r.query_id, []).append((r.rank, -r.score, r.vec_id))
    good = {i: v for i, v in vectors[:300]}
    want = {q: sorted((-sum(a * b for a, b in zip(good[q], v)), i) for i, v in good.items() if i != q)[:7] for q in range(0, 300, 50)}
    assert {q: [x[1:] for x in sorted(f)] for q, f in got.items()} == want
    few = table.where("vec_id < 3")
    assert exact_topk.top_k(few, few, 7).count() == 6


def test_classifiers_on_held_out_documents(spark, none):
    """Documents made up of random words; bad ones hold symbols or insults."""
    draw = random.Random(8)
    docs, labels = [(9_999_999, None, None, None, 0.0, 0, 2, 3, 4, "")], []
    for i in range(1500):
        words = [f"w{draw.randrange(300)}" for _ in range(draw.randrange(20, 60))]
        toxic, good = i % 3 == 0, i % 4 != 0
        if toxic:
            words[5:5] = ["Horrid!"] * 2
        docs.append((i, ("$$$ " if not good else " ").join(words), "s", "en", 0.0, 0, 2, 3, 4, ""))
        labels.append((i, int(good), int(toxic)))
    docs = spark.createDataFrame(docs, SCHEMA)
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    model = quality.train_quality(docs, labels)
    weights = toxicity.train_toxicity(docs, labels)
    scored = docs.select("doc_id", held_out().alias("out"), quality.quality_score(docs, model).alias("good"))
    scored = scored.join(toxicity.score_toxicity(docs, weights), "doc_id")
    assert scored.where("good between 0 and 1 and score between 0 and 1").count() == 1501
    right = scored.where("out").join(labels, "doc_id").agg(
        F.avg(((F.col("good") >= 0.5) == (F.col("quality") == 1)).cast("int")), F.avg(((F.col("score") >= 0.5) == (F.col("toxic") == 1)).cast("int"))
    ).first()
    assert min(right) > 0.95
    empty = labels.limit(0)
    assert none.select(quality.quality_score(none, quality.train_quality(none, empty))).count() == 0
    assert toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, empty)).where("score = 0.5").count() == 1501
