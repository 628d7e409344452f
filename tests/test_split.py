"""File cuts: the count cut, its exactness check, and the exact byte cut
against a serial writer loop, whatever the blocks and partitions."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sitemill.operators.split import (
    byte_cut_labels,
    count_cut_stats,
    prefix_sums,
    sections_needing_byte_cut,
    serial_cut,
    split_by_count,
)


def _entries(spark, sizes_by_section, partitions=3):
    rows = [(sec, pos, size) for sec, sizes in sizes_by_section.items() for pos, size in enumerate(sizes)]
    df = spark.createDataFrame(rows, "section_no int, pos long, entry_bytes long")
    return df.repartition(partitions)


def _labels(spark, sizes_by_section, limit_urls, limit_bytes, block_rows=None, partitions=3):
    df = _entries(spark, sizes_by_section, partitions)
    out = byte_cut_labels(df, limit_urls, limit_bytes, block_rows=block_rows).collect()
    got = {}
    for r in out:
        got.setdefault(r.section_no, {})[r.pos] = (r.file_no, r.bytes_before)
    return {s: [got[s][p] for p in sorted(got[s])] for s in got}


# Every entry 182 bytes, header 100: the cases of the serial rule.
CASES = [
    (5, 2, 1_000_000, [1, 1, 2, 2, 3]),
    (4, 2, 1_000_000, [1, 1, 2, 2]),
    (5, 50, 464, [1, 1, 2, 2, 3]),
    (5, 50, 465, [1, 1, 1, 2, 2]),
    (5, 50, 101, [1, 2, 3, 4, 5]),
]


@pytest.mark.parametrize("n, limit_urls, limit_bytes, files", CASES)
def test_serial_rule(n, limit_urls, limit_bytes, files):
    assert serial_cut([182] * n, limit_urls, limit_bytes) == files


@pytest.mark.parametrize("n, limit_urls, limit_bytes, files", CASES)
def test_byte_cut_cases(spark, n, limit_urls, limit_bytes, files):
    got = _labels(spark, {1: [182] * n}, limit_urls, limit_bytes)
    assert [f for f, _ in got[1]] == files
    # bytes_before: header plus the earlier entries of the same file
    for k, (f, before) in enumerate(got[1]):
        same = sum(1 for j in range(k) if files[j] == f)
        assert before == 100 + 182 * same


def test_count_cut_check(spark):
    df = _entries(spark, {1: [182] * 5, 2: [182] * 5})
    stats = count_cut_stats(df, 50)
    assert sorted(r.section_no for r in sections_needing_byte_cut(stats, 465).collect()) == [1, 2]
    assert sections_needing_byte_cut(stats, 1_000_000).isEmpty()
    placed = split_by_count(df, 2).orderBy("section_no", "pos").collect()
    assert [r.file_no for r in placed if r.section_no == 1] == [1, 1, 2, 2, 3]


def test_summaries_combine_over_several_levels(spark):
    sizes = {1: [100 + i * 37 % 900 for i in range(1_000)], 2: [500] * 20}
    got = _labels(spark, sizes, 7, 2_500, block_rows=7)  # 143 blocks and 3
    for section, of in sizes.items():
        assert [file_no for file_no, _ in got[section]] == serial_cut(of, 7, 2_500)


def test_byte_cut_hands_python_small_blocks(spark, monkeypatch):
    rows_at_once = []
    grouped = type(spark.range(1).groupBy())
    cut = grouped.applyInPandas

    def measured(self, func, schema):
        if func.__name__ in ("summarize", "label"):
            counts = cut(self, lambda rows: pd.DataFrame({"n": [len(rows)]}), "n long")
            rows_at_once.append(counts.agg(F.max("n")).first()[0])
        return cut(self, func, schema)

    monkeypatch.setattr(grouped, "applyInPandas", measured)
    entries = spark.range(250_000).select(F.lit(1).alias("section_no"), F.col("id").alias("pos"), (100 + F.col("id") % 90).alias("entry_bytes"))
    got = [r.file_no for r in byte_cut_labels(entries, 50_000, 20_000).orderBy("pos").select("file_no").collect()]
    assert len(rows_at_once) == 2 and max(rows_at_once) < 101_000
    assert got == serial_cut([100 + i % 90 for i in range(250_000)], 50_000, 20_000)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    sizes=st.lists(st.integers(min_value=1, max_value=400), min_size=1, max_size=120),
    limit_urls=st.integers(min_value=1, max_value=9),
    limit_bytes=st.integers(min_value=101, max_value=2_000),
    blocks=st.integers(min_value=1, max_value=4),
    partitions=st.integers(min_value=1, max_value=5),
)
def test_byte_cut_matches_serial_loop(spark, sizes, limit_urls, limit_bytes, blocks, partitions):
    expected = serial_cut(sizes, limit_urls, limit_bytes)
    got = _labels(spark, {3: sizes}, limit_urls, limit_bytes, block_rows=limit_urls * blocks, partitions=partitions)
    assert [f for f, _ in got[3]] == expected


def test_byte_cut_many_sections_and_blocks(spark):
    rnd = random.Random(7)
    data = {s: [rnd.choice([120, 130, 180, 900, 3000]) for _ in range(rnd.randint(0, 400))] for s in range(1, 6)}
    data = {s: v for s, v in data.items() if v}
    got = _labels(spark, data, 7, 2_500, block_rows=21, partitions=4)
    for s, sizes in data.items():
        assert [f for f, _ in got[s]] == serial_cut(sizes, 7, 2_500)


def test_prefix_sums(spark):
    rows = [(1, p, p + 1) for p in range(50)] + [(2, p, 10) for p in range(7)]
    df = spark.createDataFrame(rows, "k int, pos long, v long").repartition(3)
    got = {(r.k, r.pos): r.before for r in prefix_sums(df, "k", "pos", "v", block_rows=8).collect()}
    assert got[(1, 0)] == 0 and got[(1, 49)] == sum(range(1, 50))
    assert got[(2, 6)] == 60


def test_empty_input_gives_no_labels(spark):
    df = spark.createDataFrame([], "section_no int, pos long, entry_bytes long")
    assert byte_cut_labels(df, 5, 1_000).count() == 0
    assert count_cut_stats(df, 5).where(F.lit(True)).count() == 0
