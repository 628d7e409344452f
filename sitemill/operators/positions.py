"""Dense positions in a total order, for tables of any size.

A window ``row_number() OVER (ORDER BY ...)`` without a partition would send
every row through one task. Instead the rows are sorted globally (a range
shuffle that splits even a hot key, because a random value breaks ties
between rows that are equal in every sort column), tagged with
``monotonically_increasing_id`` (partition index and row index within the
sorted partition), and written once to the checkpoint folder so that the
sampled range bounds cannot change between evaluations. Per partition and
group counts, a few rows per partition, give each partition's offset; they
go into the plan as literals (bounded by the partition count) or, with
groups, are broadcast once their size is checked, and are added to the row
index.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_ROW = "_sm_row"
_PART = "_sm_part"
_LOCAL = "_sm_local"
_N = "_sm_n"
_FIRST = "_sm_first"
_OFFSET = "_sm_offset"
_LOCAL_MASK = (1 << 33) - 1

# Offsets tables up to this many rows are broadcast; larger ones are joined
# with a shuffle.
BROADCAST_OFFSET_ROWS = 500_000
# Sorted data with up to this many partitions keeps its offsets in the plan.
MAX_LITERAL_OFFSETS = 20_000

# Seed of the tie-breaking random sort column.
TIE_SEED = 20_240_201


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by spark.checkpoint.dir."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        # A single-machine session has no shared storage to name; a folder
        # of its own is as durable as its executors.
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sitemill-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder on shared storage: ordered positions and "
        "the file manifest are frozen there so that lost executors cannot change them"
    )


# Folders this process froze, so that they can be released once used.
_FROZEN: ContextVar[list[str]] = ContextVar("frozen", default=[])


def freeze(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame as a Parquet table in the checkpoint folder,
    cutting its lineage.

    Parquet is compressed and columnar, so later jobs read only the columns
    they use; nothing here depends on the order the files are read back in
    (rows carry their own partition and row index where that matters).
    """
    spark = df.sparkSession
    path = posixpath.join(checkpoint_dir(spark).rstrip("/"), "sitemill-frozen", uuid.uuid4().hex)
    df.write.parquet(path)
    _FROZEN.get().append(path)
    return spark.read.schema(df.schema).parquet(path)


def release_frozen() -> int:
    """Delete the folders :func:`freeze` wrote in this process; DataFrames
    read from them must not be used afterwards. Returns how many were
    removed."""
    from pyarrow import fs as pafs

    removed, frozen = 0, _FROZEN.get()
    while frozen:
        path = frozen.pop()
        fs, root = pafs.FileSystem.from_uri(path)
        if fs.get_file_info(root).type == pafs.FileType.Directory:
            fs.delete_dir(root)
            removed += 1
    return removed


@contextmanager
def released_after() -> Iterator[None]:
    """Delete what is frozen within the block when it ends, and nothing that
    was frozen before it or by other threads."""
    outer = _FROZEN.set([])
    try:
        yield
    finally:
        release_frozen()
        _FROZEN.reset(outer)


def sort_sql(df: DataFrame, order_by: str) -> DataFrame:
    """Globally sort by a Spark SQL ORDER BY list, ties broken at random."""
    spark = df.sparkSession
    return spark.sql(f"SELECT * FROM {{src}} ORDER BY {order_by}, rand({TIE_SEED})", src=df)


def positions_of_sorted(
    sorted_df: DataFrame,
    pos_col: str = "pos",
    group_cols: tuple[str, ...] = (),
    group_table: DataFrame | None = None,
) -> DataFrame:
    """Number the rows of a globally sorted DataFrame densely from 0.

    With ``group_cols`` (which must be the leading sort keys) numbering
    restarts in every group. The other columns of ``group_table``, one row
    per group, are added along with the positions: rows meet them by group
    and sort partition, so no group is gathered in one task.
    """
    tagged = sorted_df.withColumn(_ROW, F.monotonically_increasing_id())
    frozen = freeze(tagged)
    frozen = frozen.withColumn(_PART, F.shiftright(F.col(_ROW), 33).cast("int")).withColumn(
        _LOCAL, F.col(_ROW).bitwiseAND(F.lit(_LOCAL_MASK))
    )
    groups = list(group_cols)
    if not groups:
        # One count per partition of the sorted data, read once: each
        # partition's offset goes into the plan as a literal array indexed
        # by partition, so no join and no later recount.
        counts = frozen.groupBy(_PART).agg(F.count(F.lit(1)).alias(_N)).collect()
        if len(counts) <= MAX_LITERAL_OFFSETS:
            size = max((r[_PART] for r in counts), default=-1) + 1
            per_part = [0] * size
            for r in counts:
                per_part[r[_PART]] = r[_N]
            offsets, running = [], 0
            for n in per_part:
                offsets.append(running)
                running += n
            if not offsets:
                return frozen.withColumn(pos_col, F.col(_LOCAL).cast("bigint")).drop(_ROW, _PART, _LOCAL)
            # One SQL array literal, parsed once and folded to a constant.
            table = F.expr("array(" + ", ".join(f"{o}L" for o in offsets) + ")")
            pos = F.element_at(table, F.col(_PART) + 1) + F.col(_LOCAL)
            return frozen.withColumn(pos_col, pos.cast("bigint")).drop(_ROW, _PART, _LOCAL)
    counts = frozen.groupBy(_PART, *groups).agg(F.count(F.lit(1)).alias(_N), F.min(_LOCAL).alias(_FIRST))
    before = Window.partitionBy(*groups).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _PART, *groups, (F.coalesce(F.sum(_N).over(before), F.lit(0)) - F.col(_FIRST)).alias(_OFFSET)
    )
    if group_table is not None:
        offsets = offsets.join(group_table, groups)
    # One row per group and partition holding it (or per partition): bounded
    # by groups plus partitions, so its size is measured before broadcasting.
    offsets = freeze(offsets)
    if offsets.count() <= BROADCAST_OFFSET_ROWS:
        offsets = F.broadcast(offsets)
    joined = frozen.join(offsets, on=[_PART, *groups], how="inner")
    return joined.withColumn(pos_col, (F.col(_OFFSET) + F.col(_LOCAL)).cast("bigint")).drop(
        _ROW, _PART, _LOCAL, _OFFSET
    )


def row_position(df: DataFrame, order_by: str, pos_col: str = "pos", group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Add ``pos``, the 0-based rank of each row in ``order_by`` order.

    ``order_by`` is a Spark SQL ORDER BY list over the columns of ``df``.
    Rows equal in every sort column get consecutive positions in an
    unspecified order.
    """
    keys = ", ".join([*(f"`{g}`" for g in group_cols), order_by])
    return positions_of_sorted(sort_sql(df, keys), pos_col=pos_col, group_cols=group_cols)


def page_rows(positioned: DataFrame, offset: int, limit: int, pos_col: str = "pos") -> DataFrame:
    """One LIMIT/OFFSET slice of positioned rows."""
    return positioned.where((F.col(pos_col) >= offset) & (F.col(pos_col) < offset + limit))


def count_cap(positioned: DataFrame, n: int, limit_urls: int, pos_col: str = "pos") -> DataFrame:
    """Keep at most ceil(n / limit_urls) whole chunks of rows."""
    cap = -(-n // limit_urls) * limit_urls
    return positioned.where(F.col(pos_col) < cap)
