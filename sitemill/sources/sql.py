"""SQL sections: rows of a query over the Spark catalog.

Without a database connection, a section's data and count queries run on
Spark itself over tables and views registered under their names.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession


def source_sql(spark: SparkSession, query: str) -> DataFrame:
    """The rows of a SELECT over registered tables, unchanged."""
    return spark.sql(query)


def count_value(spark: SparkSession, count_query: str, count_field: str) -> int:
    """The named field of the count query's first row (0 when it has none)."""
    rows = spark.sql(count_query).limit(1).collect()
    if not rows:
        return 0
    value = rows[0][count_field]
    return int(value or 0)


def chunks_needed(n: int, limit_urls: int) -> int:
    """Chunks of limit_urls rows needed for n rows."""
    return math.ceil(n / limit_urls) if n > 0 else 0
