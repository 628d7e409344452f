"""Change log merges against a serial application of every change."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from sitemill.plans.change_jobs import merge_table_changes

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def serial_merge(stored, changes):
    """Apply changes one by one in (changed_at, change_id) order."""
    rows = {k: (v, None) for k, v in stored.items()}
    seen = {}
    for c in changes:
        seen[c[0]] = c
    for cid, _, rid, op, at, nl in sorted(seen.values(), key=lambda c: (c[4], c[0])):
        if op == "insert":
            rows[rid] = (nl, at)
        elif op == "update":
            if rid in rows and nl is not None:
                rows[rid] = (nl, at)
        elif op == "delete":
            rows.pop(rid, None)
    return rows


def _check(spark, stored, changes):
    st_df = spark.createDataFrame(sorted(stored.items()), "id long, lastmod timestamp_ntz")
    ch_df = spark.createDataFrame(
        changes, "change_id long, source_table string, row_id long, op string, changed_at timestamp, new_lastmod timestamp_ntz"
    )
    got = {r.id: (r.lastmod, r.last_change_at) for r in merge_table_changes(st_df, ch_df, "price_offers").collect()}
    want = serial_merge(stored, [c for c in changes if c[1] == "price_offers"])
    naive = {k: (v, t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t else None) for k, (v, t) in want.items()}
    assert got == naive


def _random_changes(rnd, n, ids):
    out = []
    for cid in range(n):
        at = T0 + dt.timedelta(minutes=rnd.randint(0, 50))
        nl = None if rnd.random() < 0.2 else dt.datetime(2024, 1, 1) + dt.timedelta(hours=rnd.randint(0, 99))
        table = "price_offers" if rnd.random() < 0.9 else "companies"
        out.append((cid, table, rnd.choice(ids), rnd.choice(["insert", "update", "delete"]), at, nl))
        if rnd.random() < 0.1:
            out.append(out[-1])  # a repeated delivery
    rnd.shuffle(out)  # arrival order never matters
    return out


def test_merge_matches_serial_application(spark):
    rnd = random.Random(3)
    stored = {i: dt.datetime(2020, 1, 1) + dt.timedelta(days=i) for i in range(0, 30, 2)}
    _check(spark, stored, _random_changes(rnd, 300, list(range(40))))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seed=st.integers(min_value=0, max_value=10_000), n=st.integers(min_value=0, max_value=60))
def test_merge_property(spark, seed, n):
    rnd = random.Random(seed)
    stored = {i: dt.datetime(2021, 1, 1) for i in range(0, 8, 3)}
    _check(spark, stored, _random_changes(rnd, n, list(range(10))))


def test_merge_on_odd_tables(spark, data_dir):
    import os

    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        return
    offers = spark.read.parquet(os.path.join(folder, "price_offers.parquet")).select("id", "lastmod")
    changes = spark.read.parquet(os.path.join(folder, "content_changes.parquet"))
    got = {r.id: (r.lastmod, r.last_change_at) for r in merge_table_changes(offers, changes, "price_offers").collect()}
    stored = {r.id: r.lastmod for r in offers.collect()}
    rows = [
        (r.change_id, r.source_table, r.row_id, r.op, r.changed_at, r.new_lastmod)
        for r in changes.where("source_table = 'price_offers'").collect()
    ]
    want = serial_merge(stored, rows)
    assert got == {k: (v, t.replace(tzinfo=None) if t else None) for k, (v, t) in want.items()}
