"""Jobs against reference SQL run by DuckDB over the same tables: the
smallest scale and the odd tables (nulls, repeated rows and keys)."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from sitemill.plans import change_jobs, reference_sql, report_jobs, section_jobs, site_jobs

JOBS = {
    "union_sections": site_jobs.union_sections,
    "render_url_entries": site_jobs.render_url_entries,
    "file_manifest": site_jobs.file_manifest,
    "build_site_sitemaps": site_jobs.build_site_sitemaps,
    "file_names": site_jobs.file_names,
    "run_report": site_jobs.run_report,
    "render_index_entries": site_jobs.render_index_entries,
    "file_lastmod_index": site_jobs.file_lastmod_index,
    "write_index": site_jobs.write_index_job,
    "section_size_forecast": site_jobs.section_size_forecast,
    "split_by_bytes": site_jobs.split_by_bytes,
    "byte_limited_site_build": site_jobs.byte_limited_site_build,
    "build_orders_sitemap": site_jobs.build_orders_sitemap,
    "baseline_four_section_build": site_jobs.baseline_four_section_build,
    "largest_entries_topk": report_jobs.largest_entries_topk,
    "lastmod_freshness_histogram": report_jobs.lastmod_freshness_histogram,
    "duplicate_loc_report": report_jobs.duplicate_loc_report,
    "dedupe_locs_across_sections": report_jobs.dedupe_locs_across_sections,
    "company_pages_with_offers": report_jobs.company_pages_with_offers,
    "tag_landing_entries": report_jobs.tag_landing_entries,
    "row_position": section_jobs.row_position,
    "split_by_count": section_jobs.split_by_count,
    "page_rows": section_jobs.page_rows,
    "running_bytes": section_jobs.running_bytes,
    "count_cap": section_jobs.count_cap,
    "order_rows": section_jobs.order_rows,
    "normalize_lines": section_jobs.normalize_lines,
    "url_from_template": section_jobs.url_from_template,
    "absolute_loc": section_jobs.absolute_loc_job,
    "computed_columns": section_jobs.computed_columns,
    "source_sql": section_jobs.source_sql,
    "filter_rows": section_jobs.filter_rows,
    "lastmod_parse": section_jobs.lastmod_parse,
    "lastmod_default": section_jobs.lastmod_default,
    "lastmod_format": section_jobs.lastmod_format,
    "unparseable_lastmod_quarantine": section_jobs.unparseable_lastmod_quarantine,
    "latest_change_per_row": change_jobs.latest_change_per_row,
    "late_change_report": change_jobs.late_change_report,
    "sections_to_rebuild": change_jobs.sections_to_rebuild,
    "write_xml": site_jobs.write_xml,
    "select_id_lastmod": section_jobs.select_id_lastmod,
    "count_rows": section_jobs.count_rows,
    "section_attributes": site_jobs.section_attributes,
    "validate_site_config": site_jobs.validate_site_config,
    "per_row_attributes": section_jobs.per_row_attributes,
    "per_section_date_format": section_jobs.per_section_date_format,
    "resume_from_checkpoint": section_jobs.resume_from_checkpoint,
    "build_sql_section": section_jobs.build_sql_section,
    "build_file_section": section_jobs.build_file_section,
    "stale_sitemap_files": site_jobs.stale_sitemap_files,
    "rebuild_named_sections": site_jobs.rebuild_named_sections,
}

# Jobs whose reference SQL transcribes the example sections, run on the odd
# tables too (their section table has the same sections).
ODD = ("union_sections", "file_manifest", "split_by_bytes", "lastmod_default", "latest_change_per_row",
       "duplicate_loc_report", "company_pages_with_offers", "tag_landing_entries", "sections_to_rebuild",
       "order_rows", "normalize_lines", "build_orders_sitemap", "baseline_four_section_build", "write_xml",
       "byte_limited_site_build", "dedupe_locs_across_sections", "lastmod_format", "resume_from_checkpoint")


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con


@pytest.fixture(scope="module")
def sql():
    return reference_sql.job_sql()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_smallest_scale(spark, data_dir, sql, name):
    folder = os.path.join(data_dir, "sf0.001")
    want = _duck(folder).execute(sql[name]).fetchall()
    got = JOBS[name](spark, folder).collect()
    assert _rows(got) == _rows(want)


@pytest.mark.parametrize("name", ODD)
def test_odd_tables(spark, data_dir, sql, name):
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scales")
    want = _duck(folder).execute(sql[name]).fetchall()
    got = JOBS[name](spark, folder).collect()
    assert _rows(got) == _rows(want)
