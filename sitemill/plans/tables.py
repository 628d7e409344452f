"""Loading a site's source tables and the settings of its site job.

Jobs read Parquet tables from one folder, ``<tables_dir>/<name>.parquet``,
and register each as a temporary view under its name, so that the SQL of a
section table runs on Spark unchanged.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

from ..operators.positions import checkpoint_dir
from ..options import Site

# The run time of the site job over these tables: every missing date, NOW()
# column, file and root section, and the index date use it.
RUN_TIME = dt.datetime(2024, 2, 1, 12, 0, 0, tzinfo=dt.timezone.utc)

SITE_TABLES = ("sitemap_sections", "price_offers", "companies", "news_posts", "articles", "list_lines")


def open_tables(spark: SparkSession, tables_dir: str, names=SITE_TABLES) -> dict[str, DataFrame]:
    """Read and register the named tables; dates are handled in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    out = {}
    for name in names:
        df = spark.read.parquet(posixpath.join(tables_dir, f"{name}.parquet"))
        df.createOrReplaceTempView(name)
        out[name] = df
    return out


def site_options(**changes) -> Site:
    """The site job's options: defaults, the fixed run time, and changes."""
    changes.setdefault("now", RUN_TIME)
    return Site(**changes)


def new_output_dir(spark: SparkSession, label: str = "sitemaps") -> str:
    """A new, empty folder under the shared checkpoint folder."""
    return posixpath.join(checkpoint_dir(spark).rstrip("/"), f"{label}-{uuid.uuid4().hex}")
