"""Jobs without reference SQL, checked by brute force on the smallest tables."""

from __future__ import annotations

import hashlib
import math
import os
import re

import pytest

from sitemill.plans import change_jobs, report_jobs, section_jobs, site_jobs


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def entries(spark, small):
    return site_jobs.render_url_entries(spark, small).join(
        site_jobs.union_sections(spark, small), ["section", "pos"]
    ).toPandas()


def test_distinct_estimate_within_bound(spark, small, entries):
    exact = entries.groupby("section")["loc"].nunique().to_dict()
    got = {r.section: r.n_distinct_est for r in report_jobs.approx_distinct_locs(spark, small).collect()}
    assert set(got) == set(exact)
    for s, n in exact.items():
        assert abs(got[s] - n) <= max(0.02 * n, 1)


def test_quantiles_are_entry_sizes_within_rank_error(spark, small, entries):
    for r in report_jobs.approx_entry_bytes_quantiles(spark, small).collect():
        sizes = sorted(entries.loc[entries.section == r.section, "entry_bytes"])
        n = len(sizes)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in sizes
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(sizes) if x == v]
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_sample_is_reproducible_and_sized(spark, small, entries):
    a = sorted(tuple(r) for r in report_jobs.audit_sample_urls(spark, small).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    try:
        b = sorted(tuple(r) for r in report_jobs.audit_sample_urls(spark, small).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert a == b
    real = {(s, p, loc) for s, p, loc in entries[["section", "pos", "loc"]].itertuples(index=False)}
    assert set(a) <= real
    for s, n in entries.groupby("section").size().items():
        kept = sum(1 for r in a if r[0] == s)
        assert abs(kept - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def test_safe_limit_urls_brute_force(spark, small, entries):
    got = {r.section: r.safe_limit_urls for r in report_jobs.safe_limit_urls(spark, small).collect()}
    for s, part in entries.groupby("section"):
        sizes = list(part.sort_values("pos").entry_bytes)
        best = None
        for limit in range(min(50_000, len(sizes)), 0, -1):
            files = [sizes[i : i + limit] for i in range(0, len(sizes), limit)]
            if all(110 + sum(f) <= 100_000 for f in files):
                best = limit
                break
        if best == len(sizes):
            best = 50_000
        assert got[s] == best, s


def test_protocol_check_brute_force(spark, small, entries):
    got = {tuple(r) for r in report_jobs.protocol_limits_check(spark, small).collect()}
    want = set()
    for s, p, loc in entries[["section", "pos", "loc"]].itertuples(index=False):
        if len(loc) > 2048:
            want.add(("loc_length", s, None, p, len(loc)))
        if not (loc.startswith("http://") or loc.startswith("https://")):
            want.add(("loc_scheme", s, None, p, len(loc)))
    assert got == want


def test_per_company_files_brute_force(spark, small):
    offers = spark.read.parquet(os.path.join(small, "price_offers.parquet")).toPandas()
    live = offers[(offers.actual == 1) & offers.company_id.notna()]
    got = {(r.company_id, r.file_no): (r.file_name, r.n_urls) for r in report_jobs.per_company_offer_sitemaps(spark, small).collect()}
    want = {}
    for cid, part in live.groupby("company_id"):
        n = len(part)
        for k in range(math.ceil(n / 1000)):
            want[(int(cid), k + 1)] = (f"offers-{int(cid)}-{k + 1}.xml.gz", min(1000, n - 1000 * k))
    assert got == want


def test_company_indexes_list_every_file_once(spark, small, workdir):
    got = sorted(tuple(r) for r in report_jobs.index_company_sitemaps(spark, small, per_index=20, out_dir=workdir).collect())
    files = sorted((r.company_id, r.file_no, r.file_name) for r in report_jobs.per_company_offer_sitemaps(spark, small).collect())
    assert len(got) == math.ceil(len(files) / 20) > 1
    for number, name, n, n_bytes, sha in got:
        data = open(os.path.join(workdir, name), "rb").read()
        assert (name, n_bytes, sha) == (f"sitemap-{number}.xml", len(data), hashlib.sha256(data).hexdigest())
        listed = re.findall(r"<loc>http://www.example.com/sitemaps/(.*?)</loc>", data.decode())
        assert n == len(listed) and listed == [f for _, _, f in files[20 * number - 20 : 20 * number]]
        assert all(os.path.exists(os.path.join(workdir, f)) for f in listed)


def test_rubric_files_brute_force(spark, small):
    news = spark.read.parquet(os.path.join(small, "news_posts.parquet")).toPandas()
    live = news[news.published == 1].copy()
    live["r"] = live.rubric.map(lambda x: None if x is None else x.strip(" \t").lower())
    live = live[live.r.notna() & (live.r != "")]
    got = {(r.rubric, r.file_no): r.n_urls for r in report_jobs.rubric_sitemaps(spark, small).collect()}
    want = {(r, 1): len(p) for r, p in live.groupby("r")}
    assert got == want


def test_changefreq_history_brute_force(spark, small):
    ch = spark.read.parquet(os.path.join(small, "content_changes.parquet")).toPandas()
    ch = ch.drop_duplicates("change_id")
    ch = ch[ch.op.isin(["insert", "update"])]
    want = {}
    for (t, rid), part in ch.groupby(["source_table", "row_id"]):
        times = sorted(set(part.changed_at))
        if len(times) < 3:
            continue
        gaps = sorted((b - a).total_seconds() for a, b in zip(times, times[1:]))
        med = gaps[(len(gaps) - 1) // 2]
        freq = "yearly"
        for name, limit in (("monthly", 31 * 86400), ("weekly", 7 * 86400), ("daily", 86400), ("hourly", 3600)):
            if med <= limit:
                freq = name
        want[(t, int(rid))] = (len(times), int(med), freq)
    got = {(r.source_table, r.row_id): (r.n_changes, r.median_gap_s, r.changefreq)
           for r in change_jobs.changefreq_from_history(spark, small).collect()}
    assert got == want


def test_news_date_paths(spark, small):
    rows = section_jobs.news_date_path_urls(spark, small).collect()
    news = {r.id: r for r in spark.read.parquet(os.path.join(small, "news_posts.parquet")).collect()}
    for r in rows:
        c = news[r.id].created
        assert r.loc == f"http://www.example.com/news/{c.year:04d}/{c.month:02d}/{r.id}.html"


def test_assembled_bodies_match_written_files(spark, small, workdir):
    bodies = {r.file_name: r.body for r in site_jobs.assemble_urlset(spark, small).collect()}
    assert bodies and all(len(b.encode()) > 100 for b in bodies.values())
    price = sum(b.count("<url>") for b in bodies.values())
    assert price == spark.read.parquet(os.path.join(small, "price_offers.parquet")).where("actual = 1").count()


def test_read_back_equals_entries(spark, small, entries):
    back = site_jobs.read_back_sitemaps(spark, small).collect()
    got = sorted((r.loc, r.lastmod, r.changefreq, r.priority) for r in back)
    want = sorted(entries[["loc", "lastmod", "changefreq", "priority"]].itertuples(index=False, name=None),
                  key=lambda t: tuple(str(x) for x in t))
    assert sorted(got, key=lambda t: tuple(str(x) for x in t)) == [tuple(None if x != x else x for x in t) for t in want]


def test_upsert_published_entries_brute_force(spark, small, entries):
    got = {r.loc: (r.section, r.lastmod) for r in change_jobs.upsert_published_entries(spark, small).collect()}
    masks = {
        "price_offers": ("price", "http://www.example.com/price/{}.html"),
        "companies": ("company", "http://www.example.com/company/{}.html"),
        "news_posts": ("news", "http://www.example.com/news/{}.html"),
        "articles": ("articles", "http://www.example.com/pub/{}.html"),
    }
    stored = {
        loc: (section, lastmod)
        for section, loc, lastmod in entries[["section", "loc", "lastmod"]].itertuples(index=False)
        if section in {m[0] for m in masks.values()}
    }
    changes = spark.read.parquet(os.path.join(small, "content_changes.parquet")).dropDuplicates(["change_id"]).collect()
    for c in sorted(changes, key=lambda c: (c.changed_at, c.change_id)):
        section, mask = masks[c.source_table]
        loc = mask.format(c.row_id)
        printed = c.new_lastmod.strftime("%Y-%m-%dT%H:%M:%S+00:00") if c.new_lastmod else None
        if c.op == "insert":
            stored[loc] = (section, printed or "2024-02-01T12:00:00+00:00")
        elif c.op == "update" and loc in stored and printed:
            stored[loc] = (section, printed)
        elif c.op == "delete":
            stored.pop(loc, None)
    assert got == stored


def test_changed_files_brute_force(spark, small):
    offers = spark.read.parquet(os.path.join(small, "price_offers.parquet")).select("id", "lastmod", "actual")
    changes = spark.read.parquet(os.path.join(small, "content_changes.parquet"))
    merged = change_jobs.merge_table_changes(offers, changes, "price_offers")
    live_ids = {r.id for r in offers.where("actual = 1").collect()}

    def files(rows):
        rows = sorted((i, m) for i, m in rows if i in live_ids)
        printed = [(i, m.strftime("%Y-%m-%dT%H:%M:%S") if m else "2024-02-01T12:00:00") for i, m in rows]
        return {f"price-{k // 1000 + 1}.xml": printed[k : k + 1000] for k in range(0, len(printed), 1000)} or {
            "price-1.xml": []
        }

    before = files((r.id, r.lastmod) for r in offers.collect())
    after = files((r.id, r.lastmod) for r in merged.collect())
    want = {}
    for name in set(before) | set(after):
        if name not in before:
            want[name] = "added"
        elif name not in after:
            want[name] = "removed"
        else:
            want[name] = "unchanged" if before[name] == after[name] else "changed"
    got = {r.file_name: r.status for r in change_jobs.changed_files_after_changes(spark, small).collect()}
    assert got == want
