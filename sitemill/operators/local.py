"""Small tables built from literals in the query plan.

Configuration rows, per-partition offsets and similar few-row tables are
written into the plan as literals, so using them runs no Python job and
they broadcast for free.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Beyond this many rows a table is built from the rows as data instead.
MAX_LITERAL_ROWS = 2_000


def literal_frame(spark: SparkSession, rows: Sequence[Sequence], schema: T.StructType | str) -> DataFrame:
    """A DataFrame of a few rows given as Python values."""
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    if len(rows) > MAX_LITERAL_ROWS:
        return spark.createDataFrame(list(rows), schema)
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    structs = [
        F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema.fields)]) for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))
