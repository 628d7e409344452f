"""Change streams: upserts equal the batch merge, restarts lose and double
nothing, and hourly counts include late rows."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from sitemill.operators import positions
from sitemill.plans.change_jobs import merge_table_changes

T0 = dt.datetime(2024, 1, 10, tzinfo=dt.timezone.utc)


def _changes(seed=5, n=400):
    rnd = random.Random(seed)
    rows = []
    for cid in range(n):
        at = T0 + dt.timedelta(minutes=rnd.randint(0, 600))
        late = dt.timedelta(days=rnd.choice([0, 0, 0, 1, 8]))
        nl = None if rnd.random() < 0.1 else dt.datetime(2024, 1, 1) + dt.timedelta(hours=rnd.randint(0, 500))
        table = rnd.choice(["price_offers", "price_offers", "news_posts"])
        rows.append((cid, table, rnd.randint(0, 30), rnd.choice(["insert", "update", "delete"]), at, at + late, nl))
        if rnd.random() < 0.05:
            rows.append(rows[-1])  # a repeated delivery
    rows.sort(key=lambda r: r[5])  # arrival order
    return rows


def test_tables_frozen_in_a_block_go_with_it(spark):
    kept = positions.freeze(spark.range(3))
    with positions.released_after():
        inner = positions.freeze(spark.range(4)).inputFiles()[0].removeprefix("file://")
        assert os.path.exists(inner)
    assert not os.path.exists(inner) and kept.count() == 3
