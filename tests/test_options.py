"""Section options: validation, fallbacks and the sections that run."""

from __future__ import annotations

import pytest

from sitemill.functions.attributes import OptionError
from sitemill.options import Section, Site, check_sections, runnable_sections, sections_from_table

from .conftest import RUN_TIME


def test_example_table_problems(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.001/sitemap_sections.parquet")
    problems = {(p.section, p.problem) for p in check_sections(sections_from_table(table))}
    assert problems == {
        ("countries", "enabled_missing"),
        ("static", "enabled_missing"),
        ("archive", "disabled"),
        ("feeds", "unknown_source"),
        ("landing", "empty_radical"),
    }


def test_runnable_sections_and_root(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.001/sitemap_sections.parquet")
    run = runnable_sections(sections_from_table(table), Site(now=RUN_TIME))
    names = [s.name for s in run]
    assert "archive" not in names and "feeds" not in names
    assert names[:2] == ["price", "company"] and names[-1] == "root"
    assert run[-1].section_no == 13
    assert run[-1].printed_priority() == "1" and run[-1].printed_changefreq() == "always"


@pytest.mark.parametrize(
    "change, problem",
    [
        ({"url_priority": "1.5"}, "bad_priority"),
        ({"url_changefreq": "often"}, "bad_changefreq"),
        ({"url_location": "p/%x"}, "bad_mask"),
        ({"data_query": None}, "missing_option"),
    ],
)
def test_fatal_problems_stop_a_build(change, problem):
    s = Section(name="s", section_no=1, source="sql", enabled=True, data_query="SELECT 1 AS id", id_column="id",
                url_location="%s", **{k: v for k, v in {"url_priority": "0.5"}.items() if k not in change})
    s = s.with_(**change)
    assert problem in {p.problem for p in check_sections([s])}
    with pytest.raises(OptionError):
        runnable_sections([s], Site(now=RUN_TIME))


def test_limits_checked():
    with pytest.raises(OptionError):
        Site(limit_urls=0)
    with pytest.raises(OptionError):
        Site(limit_bytes=100)
