"""Link ranks, checkpoints in force, URL branches, subtotals, overlaps and
edit bursts against brute force."""

from __future__ import annotations

import collections
import datetime as dt
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from sitemill.operators.as_of import latest_before
from sitemill.operators.link_ranks import link_ranks
from sitemill.plans import change_jobs, link_jobs, report_jobs, site_jobs


def test_ranks_equal_a_serial_version(spark):
    draw = random.Random(4)
    # One tag page holds most of the links; some articles have none.
    pairs = {(f"a{i}", "t0") for i in range(0, 60, 2)} | {(f"a{draw.randrange(60)}", f"t{draw.randrange(9)}") for _ in range(40)}
    links = sorted(pairs | {(b, a) for a, b in pairs})
    pages = sorted({f"a{i}" for i in range(70)} | {b for _, b in pairs})
    out = collections.Counter(a for a, _ in links)
    rank = dict.fromkeys(pages, 1.0)
    for _ in range(20):
        lost = sum(r for p, r in rank.items() if not out[p])
        new = dict.fromkeys(pages, 0.15 + 0.85 * lost / len(pages))
        for a, b in links:
            new[b] += 0.85 * rank[a] / out[a]
        rank = new
    got = link_ranks(spark.createDataFrame([(p,) for p in pages], "page string"), spark.createDataFrame(links, "page string, other string"))
    got = {r.page: (r.n_links, r["rank"]) for r in got.collect()}
    assert {p: n for p, (n, _) in got.items()} == {p: out[p] for p in pages}
    assert all(got[p][1] == pytest.approx(r) for p, r in rank.items())
    assert sum(r for _, r in got.values()) == pytest.approx(len(pages))


def test_priorities_are_published(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    got = {r.loc: r for r in link_jobs.priority_from_links(spark, folder, str(tmp_path)).collect()}
    written = {r.loc: r.priority for r in site_jobs.read_sitemaps(spark, str(tmp_path)).collect()}
    assert {loc: float(r.priority) for loc, r in got.items()} == {loc: float(p) for loc, p in written.items()}
    assert sum(r["rank"] for r in got.values()) == pytest.approx(len(got))
    assert {r.kind for r in got.values() if r.priority == "1"} == {"article", "tag"}
    tags = {r.loc: r.n_articles for r in report_jobs.tag_landing_entries(spark, folder).collect()}
    assert {loc: r.n_links for loc, r in got.items() if r.kind == "tag"} == tags


def test_latest_state_before_each_row(spark):
    draw = random.Random(2)
    start = dt.datetime(2024, 1, 1)
    states = {(k, start + dt.timedelta(hours=h)): draw.choice([None, h]) for k in "ab" for h in draw.sample(range(50), 8)}
    rows = [(i, "a" if i % 10 else draw.choice(["b", "c", None]), start + dt.timedelta(hours=draw.randrange(-2, 60))) for i in range(400)]
    rows.append((400, "a", None))
    table = spark.createDataFrame(rows, "id int, key string, at timestamp_ntz").repartition(5)
    saved = spark.createDataFrame([(*k, v) for k, v in states.items()], "key string, at timestamp_ntz, value int")
    got = {r.id: r.state and tuple(r.state) for r in latest_before(table, saved, "key", "at").collect()}
    want = {i: max(((t, v) for (of, t), v in states.items() if of == k and at and t <= at), key=lambda s: s[0], default=None) for i, k, at in rows}
    assert got == want


def test_checkpoint_in_force(spark, data_dir):
    for scale in ("sf0.001", "odd"):
        folder = os.path.join(data_dir, scale)
        changes = {r.change_id: r for r in spark.read.parquet(f"{folder}/content_changes.parquet").collect()}
        saves = spark.read.parquet(f"{folder}/section_checkpoints.parquet").collect()
        got = change_jobs.changes_by_checkpoint(spark, folder).collect()
        assert sorted(r.change_id for r in got) == sorted(changes)
        for r in got:
            c = changes[r.change_id]
            past = [s for s in saves if s.section == change_jobs.TABLE_SECTIONS[c.source_table] and s.saved_at <= c.changed_at]
            last = max(past, key=lambda s: (s.saved_at, -1 if s.last_id is None else s.last_id), default=None)
            last_id = last and last.last_id
            assert (r.saved_at, r.last_id) == (last and last.saved_at, last_id)
            assert r.published == (last_id is not None and c.row_id <= last_id)


def test_url_branches(spark):
    draw = random.Random(6)
    urls = [None, "", "x", "http://A.com", "a.com/?q=/x/", "HTTP://a.COM/Dir/#/y/", "a.com//b/c", "s://a.com/p://q/"]
    urls += [f"http://h{draw.randrange(3)}.org/" + "".join(f"d{draw.randrange(2)}/" for _ in range(draw.randrange(6))) + "p" for _ in range(300)]
    held = []
    for url in urls[1:]:
        path = re.split(r"[?#]", url)[0].split("://", 1)[-1]
        path = path if "/" in path else path + "/"
        host, rest = path.split("/", 1)
        path = f"{host.lower()}/{rest}"
        held.append({path[: i + 1] for i, c in enumerate(path) if c == "/"})
    count, heavy = collections.Counter(b for of in held for b in of), {}
    for branch in sorted(count, key=lambda b: -b.count("/")):
        own = sum(branch in of and not any(b in heavy and b != branch and b.startswith(branch) for b in of) for of in held)
        if own * 20 >= len(held):
            heavy[branch] = (own, count[branch])
    assert len(heavy) > 5
    table = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r.branch: (r.n_own, r.n_urls) for r in link_jobs.url_branches(table, 20).collect()} == heavy
    assert link_jobs.url_branches(table.limit(0)).count() == 0


def test_subtotals_add_up(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    want = collections.Counter()
    for r in site_jobs.union_sections(spark, folder).collect():
        month = r.lastmod and r.lastmod[:7]
        for key in (("site", None, None, None), ("section", r.section, None, None), ("month", None, month, None),
                    ("changefreq", None, None, r.changefreq), ("section_month", r.section, month, None)):
            want[key] += 1
    got = report_jobs.site_size_subtotals(spark, folder).collect()
    assert {tuple(r)[:4]: r.n_urls for r in got} == want and len(got) == len(want)
    total = {level: sum(r.n_bytes for r in got if r.level == level) for level in {r.level for r in got}}
    assert len(set(total.values())) == 1


def test_overlap_estimates(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    days = collections.defaultdict(set)
    for r in spark.read.parquet(f"{folder}/content_changes.parquet").withColumn("day", F.to_date("changed_at")).collect():
        days[r.source_table, r.day].add(r.row_id)
    got = change_jobs.changed_pages_overlap(spark, folder).collect()
    assert len(got) == sum(a[0] == b[0] and a[1] < b[1] for a in days for b in days)
    for r in got:
        a, b = days[r.source_table, r.day_a], days[r.source_table, r.day_b]
        bound = max(1, 0.02 * len(a | b))
        assert abs(r.n_either_est - len(a | b)) <= bound and abs(r.n_both_est - len(a & b)) <= bound
