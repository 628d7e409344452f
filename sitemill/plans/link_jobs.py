"""Jobs that learn from how a site's pages link and how its URLs branch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.urls import absolute_loc, url_from_template
from ..operators.link_ranks import link_ranks
from ..operators.local import literal_frame
from ..operators.positions import freeze
from ..options import Section, sections_from_table
from .site import build_site
from .tables import new_output_dir, open_tables, site_options


def priority_from_links(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish articles and tag pages with priorities drawn from their links:
    an article and the page of each of its tags link to each other."""
    t = open_tables(spark, tables_dir, ("articles",))
    site = site_options(include_root_page=False)
    visible = t["articles"].where("s_hidden = 0 and s_draft = 0")
    tag = F.lower(F.btrim("raw", F.lit(" \t")))
    tagged = visible.select("id", "cdate", F.explode("tags").alias("raw")).select("id", "cdate", tag.alias("tag")).where("tag != ''")
    articles = visible.select(F.col("id").cast("string").alias("key"), F.col("cdate").alias("lastmod")).withColumn("kind", F.lit("article"))
    tags = tagged.groupBy(F.col("tag").alias("key")).agg(F.max("cdate").alias("lastmod")).withColumn("kind", F.lit("tag"))
    page = F.concat(F.substring("kind", 1, 1), "key").alias("page")
    pages = freeze(articles.unionByName(tags).select("*", page))
    pairs = tagged.select(F.concat(F.lit("a"), "id").alias("page"), F.concat(F.lit("t"), "tag").alias("other")).distinct()
    ranks = link_ranks(pages.select("page"), pairs.union(pairs.select("other", "page")))
    greatest = ranks.groupBy(F.substring("page", 1, 1).alias("_kind")).agg(F.max("rank").alias("greatest"))
    tenths = F.ceil(10 * F.col("rank") / F.col("greatest"))
    ranked = freeze(
        pages.join(ranks, "page")
        .join(F.broadcast(greatest), F.substring("page", 1, 1) == F.col("_kind"))  # one row for each kind
        .select("kind", "key", "lastmod", "n_links", "rank", F.when(tenths >= 10, "1").otherwise(F.concat(F.lit("0."), tenths)).alias("priority"))
    )
    masks = {"article": "pub/%s.html", "tag": "tag/%s/"}
    sections = [
        Section(
            name=f"{kind}s", section_no=i, source="frame", frame=ranked.where(F.col("kind") == kind), id_column="key", lastmod_column="lastmod",
            url_location=mask, url_changefreq="weekly", priority_expr="priority",
        )
        for i, (kind, mask) in enumerate(masks.items(), 1)
    ]
    build_site(spark, sections, site, out_dir or new_output_dir(spark))
    path = F.when(F.col("kind") == "tag", url_from_template(F.col("key"), masks["tag"])).otherwise(url_from_template(F.col("key"), masks["article"]))
    return ranked.select(absolute_loc(path, site.site_href).alias("loc"), "kind", "n_links", "rank", "priority")


def url_branches(urls: DataFrame, one_in: int = 100) -> DataFrame:
    """(branch, n_own, n_urls): the branches that make up a site.

    Branches are the beginnings of a ``url`` that end in ``/``, without scheme,
    query and fragment, the host in lower case. From the deepest upwards, a
    branch is heavy if it holds one in ``one_in`` of all URLs, those in heavy
    branches below it not counted.
    """
    path = F.regexp_replace(F.regexp_replace("url", r"(?s)[?#].*", ""), r"(?s)\A.*?://", "")
    path = F.when(F.contains(path, F.lit("/")), path).otherwise(F.concat(path, F.lit("/")))
    host, page = F.substring_index(path, "/", 1), F.substring_index(path, "/", -1)
    folder = F.substring(path, F.length(host) + 1, F.length(path) - F.length(host) - F.length(page))
    # URLs of one folder count once, then for all branches above it.
    folders = freeze(urls.where("url is not null").groupBy(F.concat(F.lower(host), folder).alias("folder")).agg(F.count(F.lit(1)).alias("n")))
    total = folders.agg(F.sum("n")).first()[0] or 0
    depths = F.sequence(F.lit(1), F.regexp_count("folder", F.lit("/")))
    branch = F.expr("concat(substring_index(folder, '/', depth), '/')").alias("branch")
    counted = folders.select("folder", "n", F.explode(depths).alias("depth")).groupBy(branch).agg(F.sum("n").alias("n"))
    # A heavy branch and all above it hold one in one_in of the URLs at least,
    # so there are no more than one_in of them at each depth.
    known = {r.branch: r.n for r in counted.where(F.col("n") * one_in >= total).collect()}
    own = dict(known)
    for name in sorted(known, key=lambda b: -b.count("/")):
        above = name[: name[:-1].rfind("/") + 1]
        if above:
            own[above] -= known[name] if own[name] * one_in >= total else known[name] - own[name]
    heavy = [(b, own[b], known[b]) for b in known if own[b] * one_in >= total]
    return literal_frame(urls.sparkSession, heavy, "branch string, n_own long, n_urls long")


def heavy_url_branches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The URL branches that make up the crawled site, each worth a section."""
    return url_branches(open_tables(spark, tables_dir, ("pages",))["pages"].select("url"))
