"""Writing files: exact bytes, gzip, the empty file, reruns, clashes."""

from __future__ import annotations

import gzip
import hashlib
import os

import pytest

from sitemill.functions.attributes import OptionError
from sitemill.options import Section, Site
from sitemill.plans.site import build_site
from sitemill.plans.site_jobs import read_sitemaps

from .conftest import RUN_TIME


def _frame_section(spark, name, no, rows, **kw):
    df = spark.createDataFrame(rows, "id string, lastmod string")
    return Section(name=name, section_no=no, source="frame", enabled=True, frame=df, id_column="id",
                   lastmod_column="lastmod", url_location="p/%s", url_priority="0.9", url_changefreq="daily", **kw)


def _files(folder):
    out = {}
    for root, _, files in os.walk(folder):
        for f in files:
            out[os.path.relpath(os.path.join(root, f), folder)] = open(os.path.join(root, f), "rb").read()
    return out


def test_round_trip_exact_bytes(spark, workdir):
    # Made-up page ids, including characters that need escaping and a CR.
    rows = [("a&b", "2014-01-01 01:00:00"), ("q?x=\"1\"", None), ("c\rd", "junk"), ("ü", "1388538000")]
    site = Site(now=RUN_TIME, limit_urls=3, use_gzip=False, include_root_page=False)
    s = _frame_section(spark, "pages", 1, rows)
    manifest = build_site(spark, [s], site, workdir).orderBy("file_no").collect()
    files = _files(workdir)
    assert sorted(files) == ["pages-1.xml", "pages-2.xml", "sitemap.xml"]
    body = files["pages-1.xml"].decode()
    assert body.startswith('<?xml version="1.0" encoding="UTF-8"?>\n<urlset xmlns="http://www.sitemaps.org/schemas/sitemap/0.9">\n <url>\n')
    assert body.endswith(" </url>\n</urlset>\n")
    assert "<loc>http://www.example.com/p/a&amp;b</loc>" in body
    assert "<loc>http://www.example.com/p/c&#13;d</loc>" in body
    assert "<lastmod>2024-02-01T12:00:00+00:00</lastmod>" in body
    for r in manifest:
        data = files[r.file_path]
        assert r.n_bytes == len(data)
        assert r.sha256 == hashlib.sha256(data).hexdigest()
    back = read_sitemaps(spark, workdir).orderBy("loc").collect()
    assert sorted(r.loc for r in back) == sorted(
        ["http://www.example.com/p/a&b", 'http://www.example.com/p/q?x="1"', "http://www.example.com/p/c\rd",
         "http://www.example.com/p/ü"]
    )
    index = files["sitemap.xml"].decode()
    assert index.count("<sitemap>") == 2 and "<loc>http://www.example.com/sitemaps/pages-2.xml</loc>" in index


def test_gzip_empty_section_and_rerun(spark, workdir):
    site = Site(now=RUN_TIME, include_root_page=False)
    full = _frame_section(spark, "full", 1, [("x", None)] * 3)
    empty = _frame_section(spark, "empty", 2, [], storage="sub/")
    m1 = {r.file_path: r for r in build_site(spark, [full, empty], site, workdir).collect()}
    first = _files(workdir)
    assert set(first) == {"full-1.xml.gz", "sub/empty-1.xml.gz", "sitemap.xml"}
    plain = gzip.decompress(first["sub/empty-1.xml.gz"])
    assert len(plain) == 109 and plain.endswith(b'0.9"></urlset>\n')
    assert m1["sub/empty-1.xml.gz"].n_urls == 0 and m1["sub/empty-1.xml.gz"].n_bytes == 109
    assert first["full-1.xml.gz"][4:8] == b"\x00\x00\x00\x00"  # no time in the gzip header
    assert m1["full-1.xml.gz"].gz_bytes == len(first["full-1.xml.gz"])
    build_site(spark, [full, empty], site, workdir).collect()
    assert _files(workdir) == first


def test_name_clash_rejected(spark, workdir):
    site = Site(now=RUN_TIME, include_root_page=False)
    a = _frame_section(spark, "a", 1, [("x", None)], radical="same")
    b = _frame_section(spark, "b", 2, [("y", None)], radical="same")
    with pytest.raises(OptionError):
        build_site(spark, [a, b], site, workdir)
    assert not os.path.exists(workdir) or os.listdir(workdir) == []


def test_section_gzip_overrides_site(spark, workdir):
    site = Site(now=RUN_TIME, use_gzip=False, include_root_page=False)
    s = _frame_section(spark, "z", 1, [("x", None)], use_gzip=True)
    names = [r.file_name for r in build_site(spark, [s], site, workdir).collect()]
    assert names == ["z-1.xml.gz"]


def test_empty_radical_falls_back(spark, workdir):
    site = Site(now=RUN_TIME, use_gzip=False, include_root_page=False, separator="_")
    s = _frame_section(spark, "named", 1, [("x", None)], radical="")
    names = [r.file_name for r in build_site(spark, [s], site, workdir).collect()]
    assert names == ["named_1.xml"]


def test_index_date_is_the_run_day_in_any_format(spark, workdir):
    site = Site(now=RUN_TIME, date_format="iso8601", include_root_page=False, use_gzip=False)
    s = _frame_section(spark, "d", 1, [("x", "2020-01-01 10:00:00")], date_format="Y-m-d")
    build_site(spark, [s], site, workdir).collect()
    files = _files(workdir)
    assert "<lastmod>2024-02-01</lastmod>" in files["sitemap.xml"].decode()
    assert "<lastmod>2020-01-01</lastmod>" in files["d-1.xml"].decode()


def test_write_error_fails_the_job(spark, workdir):
    blocker = os.path.join(workdir, "not-a-folder")
    with open(blocker, "w") as f:
        f.write("x")
    site = Site(now=RUN_TIME, include_root_page=False)
    s = _frame_section(spark, "w", 1, [("x", None)])
    with pytest.raises(Exception):
        build_site(spark, [s], site, os.path.join(blocker, "out")).collect()


def test_index_above_protocol_limit_warns(spark, workdir, monkeypatch):
    import sitemill.plans.site as site_module

    monkeypatch.setattr(site_module, "PROTOCOL_MAX_INDEX_ENTRIES", 1)
    site = Site(now=RUN_TIME, include_root_page=False, limit_urls=1)
    s = _frame_section(spark, "many", 1, [("a", None), ("b", None)])
    with pytest.warns(UserWarning):
        build_site(spark, [s], site, workdir).collect()
    assert "sitemap.xml" in _files(workdir)


def test_publish_only_changed_files(spark, workdir):
    from sitemill.plans.site import plan_site, publish_changed

    site = Site(now=RUN_TIME, include_root_page=False, use_gzip=False, limit_urls=2)
    rows = [(str(i), "2020-01-01 00:00:00") for i in range(6)]
    first_plan = plan_site(spark, [_frame_section(spark, "p", 1, rows)], site)
    empty_prev = spark.createDataFrame([], "file_path string, fingerprint long, gz_bytes long, sha256 string")
    first = publish_changed(first_plan, workdir, empty_prev)
    assert all(r.rewritten for r in first.collect())
    before = {k: os.stat(os.path.join(workdir, k)).st_mtime_ns for k in ("p-1.xml", "p-2.xml", "p-3.xml")}
    rows2 = list(rows)
    rows2[3] = ("3", "2021-01-01 00:00:00")  # one entry of the second file changes
    second_plan = plan_site(spark, [_frame_section(spark, "p", 1, rows2)], site)
    second = {r.file_path: r for r in publish_changed(second_plan, workdir, first).collect()}
    assert {k for k, r in second.items() if r.rewritten} == {"p-2.xml"}
    assert os.stat(os.path.join(workdir, "p-1.xml")).st_mtime_ns == before["p-1.xml"]
    data = open(os.path.join(workdir, "p-2.xml"), "rb").read()
    assert second["p-2.xml"].sha256 == hashlib.sha256(data).hexdigest()
    assert b"2021-01-01" in data
    assert second["p-1.xml"].sha256 == first.where("file_path = 'p-1.xml'").first().sha256


def test_publish_without_changes_writes_nothing(spark, workdir):
    from sitemill.plans.site import plan_site, publish_changed

    site = Site(now=RUN_TIME, include_root_page=False, use_gzip=True, limit_urls=3)
    rows = [(str(i), None) for i in range(7)]
    plan = plan_site(spark, [_frame_section(spark, "q", 1, rows)], site)
    empty_prev = spark.createDataFrame([], "file_path string, fingerprint long, gz_bytes long, sha256 string")
    first = publish_changed(plan, workdir, empty_prev)
    again = {r.file_path: r for r in publish_changed(plan, workdir, first).collect()}
    assert len(again) == 3 and not any(r.rewritten for r in again.values())
    for r in first.collect():
        assert again[r.file_path].sha256 == r.sha256 and again[r.file_path].gz_bytes == r.gz_bytes
    assert "sitemap.xml" in _files(workdir)
