"""Physical plans: filters reach the scan, no row-at-a-time Python UDF, and
no exchange gathers all entries into one partition."""

from __future__ import annotations

import os

from sitemill.plans import report_jobs, section_jobs, site_jobs
from sitemill.plans.site import plan_site
from sitemill.plans.tables import open_tables, site_options


def _plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_site_plan_shape(spark, data_dir):
    t = open_tables(spark, f"{data_dir}/sf0.001")
    plan = plan_site(spark, t["sitemap_sections"], site_options(), lines=t["list_lines"])
    text = _plan_text(plan.placed)
    assert "BatchEvalPython" not in text
    assert "SinglePartition" not in text


def test_section_query_prunes_and_pushes_filters(spark, data_dir):
    open_tables(spark, f"{data_dir}/sf0.001", names=("price_offers",))
    df = spark.sql("SELECT id, lastmod FROM price_offers WHERE actual = 1")
    text = _plan_text(df)
    assert "PushedFilters: [IsNotNull(actual), EqualTo(actual,1)]" in text
    assert "ReadSchema: struct<id:bigint,actual:int,lastmod:timestamp_ntz>" in text


def test_jobs_that_need_no_order_do_not_sort(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    jobs = (
        site_jobs.section_size_forecast,
        report_jobs.approx_distinct_locs,
        report_jobs.approx_entry_bytes_quantiles,
        report_jobs.lastmod_freshness_histogram,
        section_jobs.news_date_path_urls,
        section_jobs.per_row_attributes,
        section_jobs.per_section_date_format,
    )
    for job in jobs:
        plan = _plan_text(job(spark, folder))
        assert "rangepartitioning" not in plan and "sitemill-frozen" not in plan, job.__name__
