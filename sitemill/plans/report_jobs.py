"""Reports and derived sections over a site's entries.

Duplicates, size statistics, samples, protocol checks and sections derived
from data (per rubric, per company, per tag). Every aggregation is keyed so
that partial aggregation runs before the shuffle; a URL or a company that
holds a third of all rows is combined map-side, never gathered into one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import format_lastmod, to_utc_literal
from ..functions.urls import absolute_loc, url_from_template
from ..functions.xml import FOOTER_BYTES, HEADER_BYTES
from ..operators.entries import render_entries, union_entries, unordered_entries
from ..operators.positions import freeze, row_position
from ..operators.split import prefix_sums
from ..options import (
    PROTOCOL_MAX_FILE_BYTES,
    PROTOCOL_MAX_FILE_URLS,
    PROTOCOL_MAX_INDEX_ENTRIES,
    PROTOCOL_MAX_LOC_LENGTH,
    Section,
    sections_from_table,
    runnable_sections,
)
from .grouped import grouped_plan
from .site import plan_site, site_entries, write_indexes, write_site_files
from .tables import RUN_TIME, new_output_dir, open_tables, site_options


def _site_entries(spark, tables_dir, in_order: bool = True) -> DataFrame:
    t = open_tables(spark, tables_dir)
    site = site_options()
    sections = runnable_sections(sections_from_table(t["sitemap_sections"]), site)
    if in_order:
        return site_entries(spark, sections, site, lines=t["list_lines"])
    return union_entries([unordered_entries(spark, s, site, t["list_lines"]) for s in sections])


def dedupe_locs(entries: DataFrame) -> DataFrame:
    """Keep the first entry of every loc (by section_no, then pos) and
    renumber pos from 0 within each section in the old order."""
    first = entries.groupBy("loc").agg(F.min(F.struct("section_no", "pos")).alias("first"))
    keep = first.select(F.col("first.section_no").alias("section_no"), F.col("first.pos").alias("pos"))
    kept = entries.join(keep, ["section_no", "pos"], "left_semi")
    renumbered = row_position(kept.withColumnRenamed("pos", "old_pos"), "old_pos", group_cols=("section_no",))
    return renumbered.drop("old_pos")


def dedupe_locs_across_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each URL published once: later repeats of a loc are dropped before
    files are cut."""
    entries = _site_entries(spark, tables_dir)
    return dedupe_locs(entries).select("section", "pos", "loc", "lastmod")


def duplicate_loc_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URLs the site would publish more than once, and where they first appear."""
    entries = _site_entries(spark, tables_dir)
    per_loc = entries.groupBy("loc").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("section").alias("n_sections"),
        F.min(F.struct("section_no", "pos", "section")).alias("first"),
    )
    return per_loc.where(F.col("n") > 1).select(
        "loc", F.col("n").cast("bigint"), F.col("n_sections").cast("bigint"), F.col("first.section").alias("first_section")
    )


def largest_entries_topk(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k largest rendered entries of the site (each task keeps its own
    top k; only those are merged)."""
    entries = render_entries(_site_entries(spark, tables_dir))
    top = entries.orderBy(F.col("entry_bytes").desc(), "section_no", "pos").limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("entry_bytes").desc(), "section_no", "pos")).cast("int")
    )
    return ranked.select("rank", "section", "pos", "loc", "entry_bytes")


FRESHNESS_BUCKETS = (("day", 1), ("week", 7), ("month", 30), ("year", 365))


def lastmod_freshness_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URLs per section by the age of their lastmod at the run time."""
    entries = _site_entries(spark, tables_dir, in_order=False)
    # Either printed form: full ISO 8601 with offset, or a day (read as UTC midnight).
    ts = F.coalesce(
        F.try_to_timestamp(F.col("lastmod"), F.lit("yyyy-MM-dd'T'HH:mm:ssxxx")),
        F.try_to_timestamp(F.concat(F.col("lastmod"), F.lit("T00:00:00+00:00")), F.lit("yyyy-MM-dd'T'HH:mm:ssxxx")),
    )
    age = F.unix_timestamp(to_utc_literal(RUN_TIME)) - F.unix_timestamp(ts)
    bucket = F.when(age < 0, F.lit("future"))
    for name, days in FRESHNESS_BUCKETS:
        bucket = bucket.when(age < days * 86400, F.lit(name))
    bucket = bucket.otherwise(F.lit("older"))
    return entries.groupBy("section", bucket.alias("bucket")).agg(F.count(F.lit(1)).cast("bigint").alias("n_urls"))


def approx_distinct_locs(spark: SparkSession, tables_dir: str, lg_config_k: int = 16) -> DataFrame:
    """Distinct URLs per section, estimated with an HLL sketch per section.

    The DataSketches HLL sketch with 2^16 buckets has a relative standard
    error near 0.4% (well inside a 2% bound), counts small sections exactly,
    and merges map-side, so each task ships one sketch per section.
    """
    entries = _site_entries(spark, tables_dir, in_order=False)
    sketch = F.hll_sketch_agg("loc", lg_config_k)
    return entries.groupBy("section").agg(F.hll_sketch_estimate(sketch).cast("double").alias("n_distinct_est"))


def approx_entry_bytes_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of entry size per section, each an
    actual entry size within a rank error of n / accuracy."""
    entries = render_entries(_site_entries(spark, tables_dir, in_order=False))
    q = F.percentile_approx("entry_bytes", [0.5, 0.9, 0.99], accuracy)
    agg = entries.groupBy("section").agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("q"))
    return agg.select(
        "section",
        "n",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def sample_entries(entries: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each entry independently with probability ``fraction``: a hash
    of the seed and the entry's place, so the sample does not depend on
    partitioning."""
    scale = 1 << 30
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("section"), F.col("pos")), F.lit(scale))
    return entries.where(draw < F.lit(int(fraction * scale)))


def audit_sample_urls(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible one-percent sample of the site's URLs."""
    entries = _site_entries(spark, tables_dir)
    return sample_entries(entries, fraction, seed).select("section", "pos", "loc")


def protocol_violations(entries: DataFrame, manifest: DataFrame) -> DataFrame:
    """Every breach of the sitemap protocol's limits by a site build."""
    null_int = F.lit(None).cast("int")
    null_long = F.lit(None).cast("bigint")
    files = manifest.select("section", "file_no", "n_urls", "n_bytes")
    too_many = files.where(F.col("n_urls") > PROTOCOL_MAX_FILE_URLS).select(
        F.lit("file_urls").alias("rule"), "section", "file_no", null_long.alias("pos"), F.col("n_urls").alias("value")
    )
    too_big = files.where(F.col("n_bytes") > PROTOCOL_MAX_FILE_BYTES).select(
        F.lit("file_bytes").alias("rule"), "section", "file_no", null_long.alias("pos"), F.col("n_bytes").alias("value")
    )
    length = F.char_length("loc").cast("bigint")
    too_long = entries.where(length > PROTOCOL_MAX_LOC_LENGTH).select(
        F.lit("loc_length").alias("rule"), "section", null_int.alias("file_no"), "pos", length.alias("value")
    )
    scheme = ~(F.col("loc").startswith("http://") | F.col("loc").startswith("https://"))
    bad_scheme = entries.where(scheme).select(
        F.lit("loc_scheme").alias("rule"), "section", null_int.alias("file_no"), "pos", length.alias("value")
    )
    n_files = manifest.agg(F.count(F.lit(1)).cast("bigint").alias("value"))
    index = n_files.where(F.col("value") > PROTOCOL_MAX_INDEX_ENTRIES).select(
        F.lit("index_entries").alias("rule"),
        F.lit(None).cast("string").alias("section"),
        null_int.alias("file_no"),
        null_long.alias("pos"),
        "value",
    )
    return too_many.unionByName(too_big).unionByName(too_long).unionByName(bad_scheme).unionByName(index)


def protocol_limits_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of the sitemap protocol's limits by the default build."""
    t = open_tables(spark, tables_dir)
    plan = plan_site(spark, t["sitemap_sections"], site_options(), lines=t["list_lines"])
    return protocol_violations(plan.entries, plan.manifest())


FILE_RUN = 65_536


def safe_limits(entries: DataFrame, limit_bytes: int, max_limit: int = 50_000) -> DataFrame:
    """Per section, the largest count limit L (1..max_limit) whose count-only
    cut keeps every file within ``limit_bytes``; null when no L does.

    L is safe below (limit - 110) / largest entry and unsafe above
    (limit - 110) / smallest entry (once a full file exists), so only the
    limits between are tried: all at once, each file of each candidate cut
    measured by two lookups of the running byte total.
    """
    room = limit_bytes - HEADER_BYTES - FOOTER_BYTES
    sized = freeze(entries.select("section_no", "pos", F.col("entry_bytes").cast("bigint").alias("b")))
    stats = sized.groupBy("section_no").agg(
        F.count(F.lit(1)).alias("n"), F.sum("b").alias("total"), F.max("b").alias("big"), F.min("b").alias("small")
    )
    lo = F.least(F.floor(F.lit(room) / F.col("big")), F.lit(max_limit)).cast("bigint")
    hi = F.least(F.floor(F.lit(room) / F.col("small")), F.col("n") - 1, F.lit(max_limit)).cast("bigint")
    bounds = freeze(stats.select("section_no", "n", "total", "big", lo.alias("lo"), hi.alias("hi")))
    candidates = (
        bounds.where((F.col("total") > room) & (F.col("big") <= room) & (F.col("hi") > F.col("lo")))
        .select("section_no", "n", F.explode(F.sequence(F.col("lo") + 1, F.col("hi"))).alias("L"))
    )
    # Files are listed in runs of FILE_RUN, so that no array holds a whole section's.
    last = F.ceil(F.col("n") / F.col("L")) - 1
    runs = candidates.withColumn("last", last).select(
        "*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("last"), F.lit(FILE_RUN).cast("bigint"))).alias("run")
    )
    files = F.sequence(F.col("run"), F.least(F.col("run") + FILE_RUN - 1, F.col("last")))
    windows = runs.select("section_no", "L", "n", F.explode(files).alias("k")).select(
        "section_no",
        "L",
        (F.col("k") * F.col("L")).alias("start"),
        F.least((F.col("k") + 1) * F.col("L"), F.col("n")).alias("end"),
    )
    before = prefix_sums(sized, "section_no", "pos", "b").select("section_no", F.col("pos").alias("x"), "before")
    ends = bounds.select("section_no", F.col("n").alias("x"), F.col("total").alias("before"))
    prefix = before.unionByName(ends)
    p_start = prefix.select("section_no", F.col("x").alias("start"), F.col("before").alias("p_start"))
    p_end = prefix.select("section_no", F.col("x").alias("end"), F.col("before").alias("p_end"))
    sizes = windows.join(p_start, ["section_no", "start"]).join(p_end, ["section_no", "end"])
    worst = sizes.groupBy("section_no", "L").agg(F.max(F.col("p_end") - F.col("p_start")).alias("worst"))
    best = worst.where(F.col("worst") <= room).groupBy("section_no").agg(F.max("L").alias("best"))
    answer = (
        F.when(F.col("big") > room, F.lit(None))
        .when(F.col("total") <= room, F.lit(max_limit))
        .otherwise(F.greatest(F.col("lo"), F.coalesce(F.col("best"), F.col("lo"))))
    )
    return bounds.join(best, "section_no", "left").select("section_no", answer.cast("int").alias("safe_limit_urls"))


def safe_limit_urls(spark: SparkSession, tables_dir: str, limit_bytes: int = 100_000) -> DataFrame:
    """Per section, the largest URL count limit under which no file would
    exceed the byte limit."""
    entries = render_entries(_site_entries(spark, tables_dir))
    names = entries.select("section_no", "section").distinct()
    return safe_limits(entries, limit_bytes).join(names, "section_no").select("section", "safe_limit_urls")


def company_pages_with_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible companies with live offers, dated by their newest offer or
    company change. Offers are reduced per company before the join."""
    t = open_tables(spark, tables_dir, names=("companies", "price_offers"))
    offers = (
        t["price_offers"]
        .where((F.col("actual") == 1) & F.col("company_id").isNotNull())
        .groupBy("company_id")
        .agg(F.count(F.lit(1)).alias("n_offers"), F.max("lastmod").alias("offer_lastmod"))
    )
    companies = t["companies"].where(F.col("s_hidden") == 0).select("id", "lastmod")
    joined = companies.join(offers, companies["id"] == offers["company_id"])
    newest = F.greatest(F.col("lastmod"), F.col("offer_lastmod"))
    site = site_options()
    return joined.select(
        "id",
        F.col("n_offers").cast("bigint"),
        absolute_loc(url_from_template(F.col("id"), "company/%s.html"), site.site_href).alias("loc"),
        format_lastmod(newest.cast("timestamp")).alias("lastmod"),
    )


def tag_landing_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One landing page per distinct article tag, dated by its newest
    visible article."""
    t = open_tables(spark, tables_dir, names=("articles",))
    visible = t["articles"].where((F.col("s_hidden") == 0) & (F.col("s_draft") == 0))
    tags = visible.select("id", "cdate", F.explode("tags").alias("raw"))
    tag = F.lower(F.btrim(F.col("raw"), F.lit(" \t")))
    pairs = tags.select("id", "cdate", tag.alias("tag")).where(F.col("tag") != "").dropDuplicates(["tag", "id"])
    per_tag = pairs.groupBy("tag").agg(F.count(F.lit(1)).cast("bigint").alias("n_articles"), F.max("cdate").alias("newest"))
    site = site_options()
    lastmod = F.coalesce(F.col("newest").cast("timestamp"), to_utc_literal(site.now))
    return per_tag.select(
        "tag",
        "n_articles",
        absolute_loc(url_from_template(F.col("tag"), "tag/%s/"), site.site_href).alias("loc"),
        format_lastmod(lastmod).alias("lastmod"),
    )


def rubric_sitemaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The news section split into one sitemap section per rubric."""
    t = open_tables(spark, tables_dir, names=("sitemap_sections", "news_posts"))
    news = [s for s in sections_from_table(t["sitemap_sections"]) if s.name == "news"][0]
    rows = t["news_posts"].where(F.col("published") == 1).select("id", news.lastmod_column, "rubric")
    rubric = F.lower(F.btrim(F.col("rubric"), F.lit(" \t")))
    rows = rows.withColumn("rubric", rubric).where(F.col("rubric").isNotNull() & (F.col("rubric") != ""))
    site = site_options(limit_urls=1_000, include_root_page=False)
    plan, _ = grouped_plan(spark, rows, "rubric", news.with_(order_by="id"), site, F.concat(F.lit("news-"), F.col("rubric")))
    manifest = plan.manifest()
    return manifest.select(
        F.regexp_replace(F.col("section"), "^news-", "").alias("rubric"), "file_no", "file_name", "n_urls", "n_bytes"
    )


def _company_site(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write every company's offer sitemaps; one row per written file."""
    t = open_tables(spark, tables_dir, names=("price_offers",))
    rows = t["price_offers"].where((F.col("actual") == 1) & F.col("company_id").isNotNull()).select(
        "id", "lastmod", "company_id"
    )
    template = Section(
        name="offers",
        section_no=0,
        source="frame",
        id_column="id",
        lastmod_column="lastmod",
        order_by="id",
        url_location="offer/%s.html",
        url_priority="0.9",
        url_changefreq="daily",
    )
    site = site_options(limit_urls=1_000, include_root_page=False)
    radical = F.concat(F.lit("offers-"), F.col("company_id").cast("string"))
    plan, groups = grouped_plan(spark, rows, "company_id", template, site, radical)
    return write_site_files(plan, out_dir).join(groups, "section_no")


def per_company_offer_sitemaps(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every company's own offer sitemap files, written; one company holds a
    tenth of all rows and is spread over many tasks by the range sort."""
    written = _company_site(spark, tables_dir, out_dir or new_output_dir(spark))
    return written.select("company_id", "file_no", "file_name", "n_urls", "n_bytes")


def index_company_sitemaps(
    spark: SparkSession, tables_dir: str, per_index: int = 500, out_dir: str | None = None
) -> DataFrame:
    """Publish every company's offer sitemaps and as many index files as
    their number needs, since one index may name only 50,000 files."""
    out_dir = out_dir or new_output_dir(spark)
    files = freeze(_company_site(spark, tables_dir, out_dir))
    return write_indexes(spark, files, "company_id, file_no", site_options(), out_dir, per_index).select(
        F.col("file_no").alias("index_no"), F.col("file_path").alias("file_name"), F.col("n_urls").alias("n_sitemaps"), "n_bytes", "sha256"
    )


def site_size_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URLs and bytes of the site as a whole, by section, month of last change
    and changefreq, and by section and month, in one pass over the entries."""
    entries = render_entries(_site_entries(spark, tables_dir, in_order=False))
    sized = entries.select("section", F.substring("lastmod", 1, 7).alias("month"), "changefreq", "entry_bytes")
    keys = [F.col(c) for c in ("section", "month", "changefreq")]
    sets = [[], keys[:1], keys[1:2], keys[2:], keys[:2]]
    # Bits of the columns that a row does not group by, section's being 4; a
    # group of entries without a changefreq so differs from a subtotal.
    levels = {7: "site", 3: "section", 5: "month", 6: "changefreq", 1: "section_month"}
    level = F.create_map(*[F.lit(x) for kv in levels.items() for x in kv])[F.grouping_id().cast("int")]
    return (
        sized.groupingSets(sets, *keys)
        .agg(level.alias("level"), F.count(F.lit(1)).alias("n_urls"), F.sum("entry_bytes").cast("bigint").alias("n_bytes"))
        .where("n_urls > 0")
        .select("level", "section", "month", "changefreq", "n_urls", "n_bytes")
    )
