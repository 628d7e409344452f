"""A live site shows whole releases only."""

from __future__ import annotations

import gzip
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from sitemill.options import Section
from sitemill.plans.releases import plan_stored_entries, publish_release, read_live_site, write_release
from sitemill.plans.tables import site_options


@pytest.mark.parametrize("use_gzip", [True, False])
def test_a_failed_build_leaves_the_old_site(spark, workdir, use_gzip):
    site = site_options(limit_urls=7, include_root_page=False)
    sections = [Section(name=n, section_no=i, radical=r, use_gzip=use_gzip) for i, (n, r) in enumerate([("news", "n-1"), ("tags", None), ("none", None)], 1)]

    def plan(day, n):
        rows = [(s, i, f"http://www.example.com/{s}/{i}", f"2024-01-{day:02}") for s in ("news", "tags") for i in range(n)]
        return plan_stored_entries(spark, spark.createDataFrame(rows, "section string, id long, loc string, lastmod string").repartition(3), sections, site)

    def live():
        return sorted(tuple(r) for r in read_live_site(spark, workdir, sections, site).collect())

    publish_release(plan(1, 20), workdir)
    old = live()
    assert [r[:2] + r[3:4] for r in old] == [("news", 1, 7), ("news", 2, 7), ("news", 3, 6), ("none", 1, 0), ("tags", 1, 7), ("tags", 2, 7), ("tags", 3, 6)]
    new = plan(2, 9)
    write_release(new, workdir, only_files=new.manifest().where(F.col("file_no") == 1))  # and no more: it failed
    assert live() == old
    written = publish_release(new, workdir).collect()
    assert live() == sorted((r.section, r.file_no, r.file_name, r.n_urls, r.n_bytes, r.xml_sha256) for r in written)
    first = next(r for r in written if r.section == "tags" and r.file_no == 1)
    data = open(os.path.join(workdir, first.release, first.file_path), "rb").read()
    data = gzip.decompress(data) if use_gzip else data
    assert hashlib.sha256(data).hexdigest() == first.xml_sha256
    assert [data.count(f"/tags/{i}<".encode()) for i in range(9)] == [1] * 7 + [0] * 2
