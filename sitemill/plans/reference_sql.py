"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file in ``sql/`` computes one result over the example site's tables,
registered as views under their names. They are written independently of
the Spark code, as plain SQL a reader can check against the job's
description, and the tests compare the jobs with them.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def render(name: str, **params: str) -> str:
    """A SQL file with ``{key}`` placeholders replaced by ``params``."""
    sql = load(name)
    for key, value in params.items():
        sql = sql.replace("{" + key + "}", str(value))
    return sql


def site_entries() -> str:
    return load("site_entries")


def rendered_entries() -> str:
    return render("rendered_entries", site_entries=site_entries())


def count_cut_manifest(limit_urls: int, gzip: bool = True, separator: str = "-") -> str:
    gz = "TRUE" if gzip else "FALSE"
    return render(
        "count_cut_manifest",
        rendered_entries=rendered_entries(),
        limit_urls=str(limit_urls),
        gz=gz,
        landing_gz="FALSE",
        firms_gz="FALSE",
        sep=separator,
    )


def byte_cut(limit_urls: int, limit_bytes: int) -> str:
    return render("byte_cut", rendered_entries=rendered_entries(), limit_urls=str(limit_urls), limit_bytes=str(limit_bytes))


def _wrap(inner: str, outer: str) -> str:
    return outer.replace("{q}", "(" + inner + "\n)")


def byte_limited_manifest(limit_bytes: int) -> str:
    """Files of the site cut by bytes with the default count limit."""
    placed = byte_cut(50_000, limit_bytes)
    files = _wrap(
        placed,
        "SELECT section, section_no, file_no, count(*) AS n_urls, sum(entry_bytes) AS b FROM {q} p GROUP BY ALL",
    )
    names = (
        "('price', 1, 'price', TRUE), ('company', 2, 'company', TRUE), ('news', 3, 'news', TRUE), "
        "('articles', 4, 'articles', TRUE), ('countries', 5, 'countries', TRUE), ('static', 6, 'static', TRUE), "
        "('landing', 7, 'landing', FALSE), ('torvani', 8, 'partner', TRUE), ('promo', 11, 'promo', TRUE), "
        "('company_pages', 12, 'firms', FALSE), ('root', 13, 'root', TRUE)"
    )
    return (
        f"WITH f AS ({files}), s(section, section_no, radical, gz) AS (VALUES {names}),\n"
        "a AS (SELECT section_no, CAST(file_no AS INTEGER) AS file_no, n_urls, b FROM f\n"
        "      UNION ALL SELECT section_no, 1, 0, 0 FROM s WHERE section_no NOT IN (SELECT section_no FROM f))\n"
        "SELECT s.section, CAST(s.section_no AS INTEGER) AS section_no, a.file_no,\n"
        "       s.radical || '-' || CAST(a.file_no AS VARCHAR) || CASE WHEN s.gz THEN '.xml.gz' ELSE '.xml' END AS file_name,\n"
        "       CAST(a.n_urls AS BIGINT) AS n_urls,\n"
        "       CAST(CASE WHEN a.n_urls = 0 THEN 109 ELSE 100 + a.b + 10 END AS BIGINT) AS n_bytes\n"
        "FROM a JOIN s USING (section_no)"
    )


def job_sql() -> dict[str, str]:
    """Reference SQL per job name."""
    entries = site_entries()
    rendered = rendered_entries()
    manifest_1000 = count_cut_manifest(1_000)
    manifest_default = count_cut_manifest(50_000)
    news = load("news_lastmod")
    sections = (
        "SELECT * FROM (VALUES ('price'), ('company'), ('news'), ('articles'), ('countries'), ('static'), "
        "('landing'), ('torvani'), ('promo'), ('company_pages'), ('root')) AS s(section)"
    )
    return {
        "union_sections": entries,
        "render_url_entries": _wrap(rendered, "SELECT section, pos, xml, entry_bytes FROM {q} r"),
        "file_manifest": manifest_1000,
        "build_site_sitemaps": manifest_default,
        "restart_interrupted_build": manifest_1000,
        "file_names": _wrap(count_cut_manifest(1_000, gzip=False, separator="_"), "SELECT section, file_no, file_name FROM {q} m"),
        "run_report": _wrap(
            manifest_1000,
            "SELECT section, file_no, CAST(coalesce(sum(n_urls) OVER (PARTITION BY section ORDER BY file_no "
            "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS url_offset, n_urls, "
            "CAST(sum(n_urls) OVER (PARTITION BY section) AS BIGINT) AS section_urls FROM {q} m",
        ),
        "render_index_entries": _wrap(
            manifest_default,
            "SELECT section, file_no, 'http://www.example.com/sitemaps/' || file_name AS loc, '2024-02-01' AS lastmod, "
            "' <sitemap>' || chr(10) || '  <loc>http://www.example.com/sitemaps/' || file_name || '</loc>' || chr(10) "
            "|| '  <lastmod>2024-02-01</lastmod>' || chr(10) || ' </sitemap>' || chr(10) AS xml, "
            "CAST(strlen(' <sitemap>' || chr(10) || '  <loc>http://www.example.com/sitemaps/' || file_name || '</loc>' "
            "|| chr(10) || '  <lastmod>2024-02-01</lastmod>' || chr(10) || ' </sitemap>' || chr(10)) AS BIGINT) "
            "AS index_bytes FROM {q} m",
        ),
        "file_lastmod_index": (
            f"WITH m AS ({manifest_default}\n), e AS ({rendered}\n),\n"
            "n AS (SELECT section_no, CAST(pos // 50000 + 1 AS INTEGER) AS file_no, max(lastmod) AS newest FROM e GROUP BY ALL)\n"
            "SELECT m.section, m.file_no, m.file_name, m.n_urls, n.newest AS newest_lastmod FROM m LEFT JOIN n USING (section_no, file_no)"
        ),
        "write_index": _wrap(
            manifest_default,
            "SELECT CAST(row_number() OVER (ORDER BY section_no, file_no) AS INTEGER) AS ordinal, "
            "'http://www.example.com/sitemaps/' || file_name AS loc, '2024-02-01' AS lastmod FROM {q} m",
        ),
        "section_size_forecast": (
            f"WITH e AS ({entries}\n), c AS (SELECT section, count(*) AS n FROM e GROUP BY ALL), s AS ({sections})\n"
            "SELECT s.section, CAST(coalesce(c.n, 0) AS BIGINT) AS n_rows, "
            "CAST(greatest(ceil(coalesce(c.n, 0) / 1000.0), 1) AS BIGINT) AS files_1000, "
            "CAST(greatest(ceil(coalesce(c.n, 0) / 50000.0), 1) AS BIGINT) AS files_50000 FROM s LEFT JOIN c USING (section)"
        ),
        "split_by_bytes": _wrap(byte_cut(300, 60_000), "SELECT section, pos, file_no, CAST(bytes_before AS BIGINT) AS bytes_before FROM {q} p"),
        "byte_limited_site_build": byte_limited_manifest(20_000),
        "largest_entries_topk": _wrap(
            rendered,
            "SELECT CAST(row_number() OVER (ORDER BY entry_bytes DESC, section_no, pos) AS INTEGER) AS rank, "
            "section, pos, loc, entry_bytes FROM {q} r QUALIFY rank <= 20",
        ),
        "lastmod_freshness_histogram": _wrap(
            entries,
            "SELECT section, CASE WHEN age < 0 THEN 'future' WHEN age < 86400 THEN 'day' WHEN age < 7 * 86400 THEN 'week' "
            "WHEN age < 30 * 86400 THEN 'month' WHEN age < 365 * 86400 THEN 'year' ELSE 'older' END AS bucket, "
            "CAST(count(*) AS BIGINT) AS n_urls FROM (SELECT section, epoch(TIMESTAMP '2024-02-01 12:00:00') - "
            "epoch(strptime(left(lastmod, 19), '%Y-%m-%dT%H:%M:%S')) AS age FROM {q} e) GROUP BY ALL",
        ),
        "duplicate_loc_report": _wrap(
            entries,
            "SELECT loc, CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT section) AS BIGINT) AS n_sections, "
            "(list(section ORDER BY section_no, pos))[1] AS first_section FROM {q} e GROUP BY loc HAVING count(*) > 1",
        ),
        "dedupe_locs_across_sections": _wrap(
            entries,
            "SELECT section, CAST(row_number() OVER (PARTITION BY section_no ORDER BY pos) - 1 AS BIGINT) AS pos, loc, lastmod "
            "FROM (SELECT *, row_number() OVER (PARTITION BY loc ORDER BY section_no, pos) AS rn FROM {q} e) WHERE rn = 1",
        ),
        "build_orders_sitemap": load("orders_sitemap_files"),
        "baseline_four_section_build": load("benchmark_files"),
        "row_position": _wrap(render("price_positions", limit_urls="1000"), "SELECT id, pos FROM {q} p"),
        "split_by_count": render("price_positions", limit_urls="1000"),
        "page_rows": _wrap(render("price_positions", limit_urls="1000"), "SELECT id, pos FROM {q} p WHERE pos >= 100 AND pos < 400"),
        "running_bytes": load("price_running_bytes"),
        "count_cap": load("news_count_cap"),
        "order_rows": load("partner_order"),
        "normalize_lines": load("line_ids"),
        "url_from_template": load("offer_url_masks"),
        "absolute_loc": load("section_locs"),
        "computed_columns": load("company_page_ids"),
        "source_sql": load("news_rows"),
        "filter_rows": load("article_rows"),
        "lastmod_parse": _wrap(news, "SELECT id, parsed AS ts FROM {q} n"),
        "lastmod_default": _wrap(news, "SELECT id, with_default AS lastmod FROM {q} n WHERE published = 1"),
        "lastmod_format": _wrap(
            news,
            "SELECT id, strftime(with_default, '%Y-%m-%dT%H:%M:%S') || '+00:00' AS iso, "
            "strftime(with_default, '%Y-%m-%d') AS day FROM {q} n WHERE published = 1",
        ),
        "unparseable_lastmod_quarantine": _wrap(news, "SELECT id, raw AS lastmod_raw FROM {q} n WHERE published = 1 AND unreadable"),
        "latest_change_per_row": load("latest_changes"),
        "write_xml": render("written_files", rendered_entries=rendered, limit_urls="1000"),
        "select_id_lastmod": load("section_id_lastmod"),
        "count_rows": load("section_counts"),
        "section_attributes": load("printed_attributes"),
        "validate_site_config": load("section_problems"),
        "per_row_attributes": _wrap(
            load("article_attributes"), "SELECT id, iso AS lastmod, cf AS changefreq, bytes_row_cf AS entry_bytes FROM {q} a"
        ),
        "per_section_date_format": _wrap(
            load("article_attributes"), "SELECT id, day AS lastmod, bytes_day AS entry_bytes FROM {q} a"
        ),
        "resume_from_checkpoint": load("resumed_price"),
        "build_sql_section": _wrap(manifest_1000, "SELECT file_no, file_name, n_urls, n_bytes FROM {q} m WHERE section = 'price'"),
        "build_file_section": _wrap(manifest_1000, "SELECT file_no, file_name, n_urls, n_bytes FROM {q} m WHERE section = 'landing'"),
        "stale_sitemap_files": (
            f"WITH a AS ({count_cut_manifest(500)}\n), b AS ({manifest_default}\n),\n"
            "pa AS (SELECT CASE WHEN section = 'torvani' THEN 'partner/' ELSE '' END || file_name AS file_path FROM a),\n"
            "pb AS (SELECT CASE WHEN section = 'torvani' THEN 'partner/' ELSE '' END || file_name AS file_path FROM b)\n"
            "SELECT DISTINCT file_path FROM pa WHERE file_path NOT IN (SELECT file_path FROM pb)"
        ),
        "rebuild_named_sections": (
            f"WITH a AS ({manifest_default}\n), b AS ({manifest_1000}\n)\n"
            "SELECT section, file_no, file_name, FALSE AS rebuilt FROM a WHERE section NOT IN ('news', 'articles')\n"
            "UNION ALL SELECT section, file_no, file_name, TRUE FROM b WHERE section IN ('news', 'articles')"
        ),
        "late_change_report": load("late_changes"),
        "sections_to_rebuild": load("rebuild_decisions"),
        "company_pages_with_offers": load("companies_with_offers"),
        "tag_landing_entries": load("tag_pages"),
    }
