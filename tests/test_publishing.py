"""Sections of every kind are published whole, and resumed runs only add."""

from __future__ import annotations

import os

import pytest

from sitemill.options import Section, Site
from sitemill.plans.section_jobs import resume_section
from sitemill.plans.site import build_site, site_entries


def _section(name: str, number: int, **options) -> Section:
    return Section(name=name, section_no=number, url_location="/%s", **{"id_column": "id", **options})


def test_a_low_count_query_drops_nothing(spark):
    section = _section(
        "p", 1, source="sql", data_query="SELECT id FROM range(250)", count_query="SELECT 1 AS n", count_field="n"
    )
    site = Site(limit_urls=100)
    assert site_entries(spark, [section], site).count() == 250
    assert site_entries(spark, [section], site, apply_count_cap=True).count() == 100


def test_every_kind_of_section_is_published(spark, workdir):
    csv, lines = os.path.join(workdir, "pages.csv"), os.path.join(workdir, "pages.txt")
    with open(csv, "w", encoding="utf-8") as f:  # text made up to hold quotes, commas and a backslash
        f.write('title,id\n"a ""quoted"", title",1\n"ends in a backslash\\",2\nplain,3\n')
    with open(lines, "w", encoding="utf-8") as f:
        f.write("one\ntwo\n")
    sections = [
        _section("query", 1, source="sql", data_query="SELECT id FROM range(4)"),
        _section("table", 2, source="frame", frame=spark.range(5)),
        _section("sheet", 3, source="csv", path=csv),
        _section("list", 4, source="file", path=lines),
        _section("gone", 5, source="file", path=os.path.join(workdir, "missing.txt")),
    ]
    with pytest.warns(UserWarning, match="gone is skipped"):
        manifest = build_site(spark, sections, Site(include_root_page=False), os.path.join(workdir, "out"))
    assert {r.section: r.n_urls for r in manifest.collect()} == {"query": 4, "table": 5, "sheet": 3, "list": 2}


def test_resumed_runs_add_files_and_keep_the_checkpoint(spark, workdir):
    out, state = os.path.join(workdir, "out"), os.path.join(workdir, "state")
    spark.createDataFrame([], "section string, last_id long, saved_at timestamp").write.parquet(state)
    site = Site(limit_urls=10, use_gzip=False, include_root_page=False)
    published = []
    for rows in (15, 15, 22):
        section = _section("p", 1, source="sql", data_query=f"SELECT id FROM range({rows})")
        new = resume_section(spark, section, spark.read.parquet(state), state, out, site)
        published.append(sorted(r.id for r in new.collect()))
    assert published == [list(range(15)), [], list(range(15, 22))]
    assert sorted(f for f in os.listdir(out) if f.endswith(".xml")) == ["p-1.xml", "p-2.xml", "p-3.xml"]
    assert sorted(r.last_id for r in spark.read.parquet(state).collect()) == [14, 21]
