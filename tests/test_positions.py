"""Dense positions at any partitioning, with hot keys and groups."""

from __future__ import annotations

from pyspark.sql import functions as F

from sitemill.operators.positions import count_cap, page_rows, row_position


def test_dense_positions_any_partitioning(spark):
    base = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"))
    for parts in (1, 3, 17):
        got = row_position(base.repartition(parts), "k").collect()
        assert sorted(r.pos for r in got) == list(range(5000))
        assert all(r.pos == r.k for r in got)


def test_hot_key_is_spread_and_numbered(spark):
    # A third of the rows share one sort key; they get consecutive positions.
    rows = spark.range(0, 3000).select(F.when(F.col("id") % 3 == 0, F.lit(5)).otherwise(F.col("id")).alias("k"))
    got = row_position(rows.repartition(6), "k").orderBy("pos").collect()
    assert [r.pos for r in got] == list(range(3000))
    keys = [r.k for r in got]
    assert keys == sorted(keys)


def test_descending_order_with_nulls_last(spark):
    df = spark.createDataFrame([(1, None), (2, 5), (3, 9), (4, 5)], "id long, v long")
    got = row_position(df, "v DESC, id").orderBy("pos").collect()
    assert [r.id for r in got] == [3, 2, 4, 1]


def test_group_positions_restart(spark):
    df = spark.range(0, 900).select((F.col("id") % 3).alias("g"), F.col("id").alias("v"))
    got = row_position(df.repartition(5), "v", group_cols=("g",)).collect()
    for g in range(3):
        mine = sorted((r.v, r.pos) for r in got if r.g == g)
        assert [p for _, p in mine] == list(range(300))


def test_page_and_cap(spark):
    df = row_position(spark.range(0, 250).withColumnRenamed("id", "k"), "k")
    assert sorted(r.pos for r in page_rows(df, 100, 300).collect()) == list(range(100, 250))
    assert count_cap(df, 101, 100).count() == 200
    assert count_cap(df, 0, 100).count() == 0


def test_release_frozen_removes_only_its_folders(spark, workdir):
    import os

    from sitemill.operators.positions import freeze, release_frozen

    release_frozen()
    kept = os.path.join(workdir, "keep.txt")
    with open(kept, "w") as f:
        f.write("not made by freeze")
    frozen = freeze(spark.range(10))
    assert frozen.count() == 10
    assert release_frozen() == 1
    assert os.path.exists(kept)


def test_hot_group_spreads_over_partitions(spark):
    from sitemill.operators.positions import sort_sql

    # One group holds a third of the rows; the sort must not gather it into one task.
    df = spark.range(0, 30000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 1000 + 1000).alias("g"), F.col("id").alias("v")
    )
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sorted_df = sort_sql(df.repartition(8), "`g`, v")
        per_part = sorted_df.where(F.col("g") == 7).groupBy(F.spark_partition_id().alias("p")).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(per_part) > 1
    assert max(r["count"] for r in per_part) < 10000
    numbered = row_position(df.repartition(8), "v", group_cols=("g",)).where(F.col("g") == 7)
    assert sorted(r.pos for r in numbered.collect()) == list(range(10000))


def test_many_empty_partitions(spark):
    # More sort partitions than rows: most are empty and all offsets still line up.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        got = row_position(spark.range(0, 40).withColumnRenamed("id", "k"), "k DESC").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert sorted((r.pos, r.k) for r in got) == [(i, 39 - i) for i in range(40)]
