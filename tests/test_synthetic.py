"""Generated load-test tables: value ranges and independence from partitioning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sitemill.sources.synthetic import synthetic_rows


def test_values_and_ranges(spark):
    rows = synthetic_rows(spark, "price", 2000).collect()
    assert [r.id for r in sorted(rows, key=lambda r: r.id)] == list(range(1, 2001))
    start = dt.datetime(2014, 1, 1, 1, 0, 0)
    for r in rows:
        assert 0 <= float(r.subject) <= 100 and len(r.subject.split(".")[1]) == 2
        assert start <= r.lastmod < start + dt.timedelta(days=365)


def test_same_rows_whatever_the_partitioning(spark):
    a = sorted(tuple(r) for r in synthetic_rows(spark, "news", 500, partitions=1).collect())
    b = sorted(tuple(r) for r in synthetic_rows(spark, "news", 500, partitions=7).collect())
    assert a == b
    c = synthetic_rows(spark, "company", 500).agg(F.count_distinct("lastmod")).first()[0]
    assert c > 450
