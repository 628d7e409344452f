"""Ranks of pages from the links between them (PageRank).

Links go both ways here, as between an article and the pages of its tags. A
page without links therefore gets none, and all such pages share one rank: a
number that the plan takes as a literal. Every round is one join of the
links with the ranks and one aggregation, which combines before the shuffle.
Pages that hold more than a thousandth of all links are fewer than 1,000:
their ranks are broadcast, so that their links stay spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .hot_keys import HOT_SHARE
from .positions import freeze

# Rounds whose plans are run together.
_TOGETHER = 5


def link_ranks(pages: DataFrame, links: DataFrame, rounds: int = 20, damping: float = 0.85) -> DataFrame:
    """(page, n_links, rank) for every row of ``pages`` (page).

    ``links`` has the columns page and other, each link once in either
    direction. Ranks start at 1 and add up to the number of pages.
    """
    links = freeze(links.select("page", "other"))
    degree = freeze(links.groupBy("page").agg(F.count(F.lit(1)).alias("n_links")))
    n_pages, linked = pages.count(), degree.count()
    hot = F.col("n_links") > HOT_SHARE * links.count()
    many = F.broadcast(degree.where(hot).select("page"))
    of_hot, others = freeze(links.join(many, "page", "left_semi")), freeze(links.join(many, "page", "left_anti"))
    ranks, alone = degree.withColumn("rank", F.lit(1.0)), 1.0
    for i in range(rounds):
        share = (F.col("rank") / F.col("n_links")).alias("share")
        sent = of_hot.join(F.broadcast(ranks.where(hot).select("page", share)), "page").unionByName(
            others.join(ranks.where(~hot).select("page", share), "page")
        )
        received = sent.groupBy(F.col("other").alias("page")).agg(F.sum("share").alias("received"))
        alone = 1 - damping + damping * (n_pages - linked) * alone / max(n_pages, 1)
        ranks = degree.join(received, "page").select("page", "n_links", (F.lit(alone) + damping * F.col("received")).alias("rank"))
        if i % _TOGETHER == _TOGETHER - 1:
            ranks = freeze(ranks)
    return pages.join(ranks, "page", "left").select(
        "page", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("rank", F.lit(alone)).alias("rank")
    )
