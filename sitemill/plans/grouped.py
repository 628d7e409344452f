"""Sections derived from data: one sitemap section per value of a column.

A news site may want one sitemap per rubric, a marketplace one per seller.
The number of such sections grows with the data, so they are handled as one
DataFrame: each group gets a dense section number, rows are numbered within
their group by one global sort (a hot group spreads over many range
partitions), and the file cut and manifest work on all groups at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.entries import ID, LASTMOD, entries_from_positioned
from ..operators.positions import freeze, positions_of_sorted, row_position, sort_sql
from ..options import Section, Site
from .site import SitePlan, plan_from_entries

GROUP, NUMBER = "_sm_group", "_sm_number"
# Section tables up to this many rows are broadcast to the files they name.
BROADCAST_GROUPS = 500_000


def number_groups(rows: DataFrame, group_col: str) -> tuple[DataFrame, int]:
    """Distinct group values with a dense section number from 1, in value
    order; returns the frozen table and its size."""
    groups = rows.select(group_col).where(F.col(group_col).isNotNull()).distinct()
    numbered = row_position(groups, f"`{group_col}`", pos_col="_sm_gpos")
    numbered = freeze(numbered.select(group_col, (F.col("_sm_gpos") + 1).cast("int").alias("section_no")))
    return numbered, numbered.count()


def grouped_plan(
    spark: SparkSession,
    rows: DataFrame,
    group_col: str,
    template: Section,
    site: Site,
    radical: Column,
) -> tuple[SitePlan, DataFrame]:
    """Cut ``rows`` into one section per ``group_col`` value.

    ``template`` gives the id and lastmod columns, the order, the URL mask
    and the attributes shared by every group; ``radical`` is an expression
    over ``group_col`` giving each group's file stem. Returns the plan and
    the group table (group value, section_no).
    """
    groups, n_groups = number_groups(rows, group_col)
    small = n_groups <= BROADCAST_GROUPS
    lastmod = None if template.lastmod_is_now() else template.lastmod_column
    cols = [F.col(f"`{group_col}`").alias(GROUP), F.col(f"`{template.id_column}`").alias(ID)]
    if lastmod:
        cols.append(F.col(f"`{lastmod}`").alias(LASTMOD))
    # The caller's columns stay, so that the order may name any of them.
    cols += [F.col(f"`{c}`") for c in rows.columns]
    order = template.order_by or f"`{template.id_column}`"
    ordered = sort_sql(rows.where(F.col(f"`{group_col}`").isNotNull()).select(*cols), f"{GROUP}, {order}, {ID}" + (f", {LASTMOD}" if lastmod else ""))
    numbers = groups.select(F.col(group_col).alias(GROUP), F.col("section_no").alias(NUMBER))
    numbered = positions_of_sorted(ordered, group_cols=(GROUP,), group_table=numbers)
    entries = entries_from_positioned(numbered, template.with_(carry=(NUMBER, group_col)), site)
    # The section name is computed from the carried group value, so no
    # entry is joined by group (a hot group would meet in one task).
    entries = entries.withColumn("section_no", F.col(NUMBER)).withColumn("section", radical).drop(NUMBER, group_col)
    sections = groups.select(
        radical.alias("section"),
        "section_no",
        radical.alias("radical"),
        F.lit("").alias("storage"),
        F.lit(template.effective_gzip(site)).alias("gzip"),
        F.lit(site.separator).alias("separator"),
    )
    plan = plan_from_entries(spark, entries, sections, site, small_section_table=small)
    return plan, groups

