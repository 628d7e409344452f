"""A file layout that holds still when pages come and go.

Files cut after a fixed number of entries all shift when one page is added
near the start. Here a file covers a range of places (ids or line numbers)
instead: the largest aligned range around a page that holds at most ``limit``
pages. An aligned range starts at a multiple of its length, a power of 2. One
page added or removed so affects a single file, splits one or joins two.

A range holds too many pages exactly if two pages lie in it that are ``limit``
places apart in sorted order. The leading bits that such a pair shares name
the smallest range around both, so a page's file follows from its next
``limit`` neighbours on both sides, and blocks of sorted pages are cut in
parallel, each with a margin.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .positions import row_position

BLOCK_ROWS = 1 << 18
LARGEST = 62


def _bit_length(x: np.ndarray) -> np.ndarray:
    """Bits of each number; 63 for negative ones."""
    high, low = x >> 32, x & 0xFFFFFFFF
    bits = np.where(high > 0, 32 + np.frexp(high.astype(float))[1], np.frexp(low.astype(float))[1])
    return np.where(x < 0, 63, bits).astype(np.int64)


def range_starts(places: np.ndarray, limit: int) -> np.ndarray:
    """Where the file range of each of the sorted ``places`` starts. Copies of
    one place that are more than ``limit`` share a range of length 1."""
    crowded = np.full(len(places) + limit, LARGEST + 1)
    if len(places) > limit:
        crowded[limit : len(places)] = _bit_length(places[:-limit] ^ places[limit:])
    # A pair matters to the pages from its first to its last one.
    least = np.lib.stride_tricks.sliding_window_view(crowded, limit + 1).min(1) if len(places) else crowded[:0]
    level = np.maximum(least - 1, 0)
    return places >> level << level


def with_range_start(entries: DataFrame, limit: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``range_start`` to entries with the columns section_no and
    ``place``, a whole number that is not null."""
    placed = row_position(entries, "place", "_pos", ("section_no",))
    block = F.floor(F.col("_pos") / block_rows)
    near = [F.floor((F.col("_pos") + d) / block_rows) for d in (-limit, limit)]
    spread = placed.withColumn("_own", block).withColumn(
        "_block", F.explode(F.array_distinct(F.array(block, F.greatest(near[0], F.lit(0)), near[1])))
    )
    columns = entries.columns
    schema = T.StructType([*entries.schema.fields, T.StructField("range_start", T.LongType())])

    def cut(table: pa.Table) -> pa.Table:
        table = table.sort_by("_pos")
        starts = range_starts(table.column("place").to_numpy().astype(np.int64), limit)
        own = table.column("_own").to_numpy() == table.column("_block")[0].as_py()
        return table.select(columns).append_column("range_start", pa.array(starts)).filter(pa.array(own))

    return spread.groupBy("section_no", "_block").applyInArrow(cut, schema)
