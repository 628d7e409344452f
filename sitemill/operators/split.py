"""Cutting ordered entries into sitemap files.

A serial writer starts a new file before an entry when the current file
already holds ``limit_urls`` entries, or when the header plus the entries
already in it reach ``limit_bytes``. Both counters reset at every cut, so a
running byte total divided by the limit is not the answer.

Two paths give exactly the serial result:

1. **By count.** ``file_no = pos div limit_urls + 1``. This is exact when no
   file of that cut would have been closed early by bytes, which one
   aggregation per file checks (the size before a file's last entry). With
   default limits this holds until entries average about 1,000 bytes.
2. **By bytes.** For the sections that fail the check, positions are grouped
   into blocks of ``block_rows`` (a multiple of ``limit_urls``). No file holds
   more than ``reach`` entries: ``limit_urls``, or as many of the smallest
   entry as ``limit_bytes`` allows. The first file start of a block so lies
   among its first ``reach`` rows, whose sizes the block before it sees as
   well. In parallel, every block computes for each of those candidate
   starts where the chain of files leaves the block, how many files it
   starts, and the size of its last file so far. Those summaries combine in
   groups of neighbours, level by level, and give each block its true entry
   point and first file number, with which it labels its rows in parallel.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.xml import HEADER_BYTES
from .positions import BROADCAST_OFFSET_ROWS, freeze

DEFAULT_BLOCK_TARGET = 1 << 20
# Rows that a task of the byte cut holds in Python at once.
CUT_BLOCK_TARGET = 100_000
# Blocks whose summaries one task combines.
FAN_IN = 64


def split_by_count(entries: DataFrame, limit_urls: int, pos_col: str = "pos") -> DataFrame:
    """``file_no = pos div limit_urls + 1``."""
    return entries.withColumn("file_no", (F.floor(F.col(pos_col) / F.lit(limit_urls)) + 1).cast("int"))


def running_bytes(placed: DataFrame, header_bytes: int = HEADER_BYTES) -> DataFrame:
    """``bytes_before``: header plus the entry bytes of the earlier entries of
    the same file. The window is partitioned by file, so no file is larger
    than a task can hold."""
    w = Window.partitionBy("section_no", "file_no").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn(
        "bytes_before", (F.lit(header_bytes) + F.coalesce(F.sum("entry_bytes").over(w), F.lit(0))).cast("bigint")
    )


def prefix_sums(
    df: DataFrame, key: str, pos: str, value: str, block_rows: int = DEFAULT_BLOCK_TARGET
) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the rows of the same key with
    a smaller ``pos`` (positions dense from 0).

    Rows are summed within blocks of ``block_rows`` positions (a window per
    block, so no task holds more than a block), and block totals, one row
    per block, give each block's offset.
    """
    block = F.floor(F.col(pos) / F.lit(block_rows)).cast("bigint").alias("_sm_block")
    blocked = df.withColumn("_sm_block", block)
    local = Window.partitionBy(key, "_sm_block").orderBy(pos).rowsBetween(Window.unboundedPreceding, -1)
    totals = blocked.groupBy(key, "_sm_block").agg(F.sum(value).alias("_sm_total"))
    earlier = Window.partitionBy(key).orderBy("_sm_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = freeze(
        totals.select(key, "_sm_block", F.coalesce(F.sum("_sm_total").over(earlier), F.lit(0)).alias("_sm_offset"))
    )
    if offsets.count() <= BROADCAST_OFFSET_ROWS:
        offsets = F.broadcast(offsets)
    out = blocked.join(offsets, [key, "_sm_block"]).withColumn(
        "before", (F.col("_sm_offset") + F.coalesce(F.sum(value).over(local), F.lit(0))).cast("bigint")
    )
    return out.drop("_sm_block", "_sm_offset")


def count_cut_stats(entries: DataFrame, limit_urls: int) -> DataFrame:
    """Per file of the count cut: n_urls, entry bytes, and the size before
    its last entry (the largest ``bytes_before`` of the file)."""
    placed = split_by_count(entries, limit_urls)
    return placed.groupBy("section_no", "file_no").agg(
        F.count(F.lit(1)).alias("n_urls"),
        F.sum("entry_bytes").cast("bigint").alias("entry_bytes"),
        F.max_by("entry_bytes", "pos").alias("last_bytes"),
    )


def sections_needing_byte_cut(stats: DataFrame, limit_bytes: int) -> DataFrame:
    """(section_no) where some file of the count cut would be closed by bytes."""
    over = stats.where(F.lit(HEADER_BYTES) + F.col("entry_bytes") - F.col("last_bytes") >= F.lit(limit_bytes))
    return over.select("section_no").distinct()


# ---------------------------------------------------------------------------
# Exact cut by bytes.


def _block_rows(limit_urls: int, block_rows: int | None) -> int:
    if block_rows is None:
        block_rows = max(limit_urls, (CUT_BLOCK_TARGET // limit_urls) * limit_urls)
    if block_rows < limit_urls or block_rows % limit_urls:
        raise ValueError("block_rows must be a positive multiple of limit_urls")
    return block_rows


def _reach(sizes: DataFrame, limit_urls: int, limit_bytes: int) -> int:
    """The most entries that any file can hold."""
    smallest = max(sizes.agg(F.min("entry_bytes")).first()[0] or 0, 1)
    return max(1, min(limit_urls, -(-(limit_bytes - HEADER_BYTES) // smallest)))


def _next_starts(sizes: np.ndarray, n_own: int, limit_urls: int, limit_bytes: int) -> np.ndarray:
    """For each local start i < n_own, where the next file starts.

    ``sizes`` holds the block's own entries followed by the look-ahead.
    """
    pre = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
    i = np.arange(n_own, dtype=np.int64)
    by_bytes = np.searchsorted(pre, pre[i] + (limit_bytes - HEADER_BYTES), side="left")
    by_bytes = np.maximum(by_bytes, i + 1)
    return np.minimum(np.minimum(i + limit_urls, by_bytes), len(sizes))


def _chains(nxt: np.ndarray, n_own: int):
    """Follow every start to the first start at or beyond n_own.

    Returns (exit, n_starts, last_start) per local start, by pointer doubling.
    """
    to = nxt.copy()
    steps = np.ones(n_own, dtype=np.int64)
    last = np.arange(n_own, dtype=np.int64)
    inside = to < n_own
    while inside.any():
        idx = np.nonzero(inside)[0]
        j = to[idx]
        steps_new = steps.copy()
        last_new = last.copy()
        to_new = to.copy()
        steps_new[idx] = steps[idx] + steps[j]
        last_new[idx] = last[j]
        to_new[idx] = to[j]
        to, steps, last = to_new, steps_new, last_new
        inside = to < n_own
    return to, steps, last


def _pack(a: np.ndarray) -> bytes:
    return zlib.compress(np.diff(a, prepend=0).astype(np.int64).tobytes(), 6)


def _unpack(b: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zlib.decompress(b), dtype=np.int64))


_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("section_no", T.IntegerType()),
        T.StructField("block", T.LongType()),
        T.StructField("n_own", T.LongType()),
        T.StructField("exits", T.BinaryType()),
        T.StructField("starts", T.BinaryType()),
        T.StructField("tails", T.BinaryType()),
    ]
)

_LABEL_SCHEMA = T.StructType(
    [
        T.StructField("section_no", T.IntegerType()),
        T.StructField("pos", T.LongType()),
        T.StructField("file_no", T.IntegerType()),
        T.StructField("bytes_before", T.LongType()),
        T.StructField("entry_bytes", T.LongType()),
    ]
)


def _with_lookahead(sizes: DataFrame, reach: int, k: int) -> DataFrame:
    """Rows tagged with their block; the first ``reach`` rows of a block are
    also sent to the block before it as look-ahead."""
    block = F.floor(F.col("pos") / F.lit(k)).cast("bigint")
    in_head = (F.col("pos") % F.lit(k)) < F.lit(reach)
    blocks = F.when(in_head & (block > 0), F.array(block, block - 1)).otherwise(F.array(block))
    return sizes.select("section_no", "pos", "entry_bytes", F.explode(blocks).alias("block"))


def _combined(pdf: pd.DataFrame) -> pd.DataFrame:
    """One summary for neighbouring blocks, followed for all starts at once."""
    parts = list(pdf.sort_values("block").itertuples())
    entry = np.arange(len(_unpack(parts[0].exits)))
    n_files, tail = np.zeros(len(entry), np.int64), np.zeros(len(entry), np.int64)
    for r in parts:
        exits, starts, tails = map(_unpack, (r.exits, r.starts, r.tails))
        # A section's last block may be shorter than the file that reaches into it.
        inside = entry < len(exits)
        at = entry[inside]
        n_files[inside] += starts[at]
        tail[inside] = tails[at]
        entry[inside] = exits[at] - r.n_own
    n_own = int(pdf["n_own"].sum())
    row = (int(parts[0].section_no), int(parts[0].block) // FAN_IN, n_own, _pack(entry + n_own), _pack(n_files), _pack(tail))
    return pd.DataFrame([row], columns=_SUMMARY_SCHEMA.names)


_ENTRY_SCHEMA = "section_no int, block long, entry long, first_file long, carry long"


def _entered(pdf: pd.DataFrame) -> pd.DataFrame:
    """Where files enter each of some neighbouring blocks, given the first."""
    pdf = pdf.sort_values("block")
    entry, first_file, carry = (int(pdf[c].iloc[0]) for c in ("entry", "first_file", "carry"))
    rows = []
    for r in pdf.itertuples():
        rows.append((r.section_no, r.block, entry, first_file, carry))
        exits = _unpack(r.exits)
        if entry < len(exits):
            carry = int(_unpack(r.tails)[entry])
            first_file += int(_unpack(r.starts)[entry])
            entry = int(exits[entry]) - r.n_own
        # Otherwise the block is the section's last and all its rows belong
        # to the file begun in the block before it.
    return pd.DataFrame(rows, columns=["section_no", "block", "entry", "first_file", "carry"])


def _block_entries(summaries: DataFrame) -> DataFrame:
    """Each block's first file start, its number, and the size of the file
    that reaches into the block.

    Summaries of FAN_IN neighbouring blocks combine into one, level by level,
    until each section has a single one. Going back down, every level gives
    the one below it its entries. All groups of a level run in parallel.
    """
    levels = [summaries]
    above = F.floor(F.col("block") / FAN_IN).cast("long").alias("above")
    while not levels[-1].where("block > 0").isEmpty():
        levels.append(freeze(levels[-1].groupBy("section_no", above).applyInPandas(_combined, _SUMMARY_SCHEMA)))
    start = {"entry": 0, "first_file": 1, "carry": 0}
    entries = levels.pop().select("section_no", "block", *[F.lit(v).cast("long").alias(c) for c, v in start.items()])
    for level in reversed(levels):
        parents = entries.withColumnRenamed("block", "above")
        children = level.select("*", above).join(parents, ["section_no", "above"])
        entries = freeze(children.groupBy("section_no", "above").applyInPandas(_entered, _ENTRY_SCHEMA))
    return entries


def byte_cut_labels(
    entries: DataFrame,
    limit_urls: int,
    limit_bytes: int,
    block_rows: int | None = None,
) -> DataFrame:
    """Exact serial cut of ``(section_no, pos, entry_bytes)`` rows.

    Returns ``(section_no, pos, file_no, bytes_before, entry_bytes)``.
    Positions must be dense from 0 within each section.
    """
    k = _block_rows(limit_urls, block_rows)
    spark = entries.sparkSession
    # Entries derive from frozen positions by fixed expressions, so reading
    # them twice (summaries, then labels) gives the same sizes.
    sizes = entries.select("section_no", "pos", F.col("entry_bytes").cast("bigint").alias("entry_bytes"))
    reach = _reach(sizes, limit_urls, limit_bytes)
    tagged = _with_lookahead(sizes, reach, k)

    def summarize(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pos", kind="stable")
        section_no = int(pdf["section_no"].iloc[0])
        block = int(pdf["block"].iloc[0])
        pos = pdf["pos"].to_numpy(np.int64)
        sizes_ = pdf["entry_bytes"].to_numpy(np.int64)
        n_own = int(np.count_nonzero(pos < (block + 1) * k))
        nxt = _next_starts(sizes_, n_own, limit_urls, limit_bytes)
        exits, starts, last = _chains(nxt, n_own)
        pre = np.concatenate(([0], np.cumsum(sizes_[:n_own], dtype=np.int64)))
        cand = min(reach, n_own)
        tails = pre[n_own] - pre[last[:cand]]
        return pd.DataFrame(
            {
                "section_no": [section_no],
                "block": [block],
                "n_own": [n_own],
                "exits": [_pack(exits[:cand])],
                "starts": [_pack(starts[:cand])],
                "tails": [_pack(tails)],
            }
        )

    summaries = freeze(tagged.groupBy("section_no", "block").applyInPandas(summarize, _SUMMARY_SCHEMA))

    entries_of = _block_entries(summaries)

    def label(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pos", kind="stable")
        section_no = int(pdf["section_no"].iloc[0])
        block = int(pdf["block"].iloc[0])
        pos = pdf["pos"].to_numpy(np.int64)
        sizes_ = pdf["entry_bytes"].to_numpy(np.int64)
        entry = int(pdf["entry"].iloc[0])
        first_file = int(pdf["first_file"].iloc[0])
        carry = int(pdf["carry"].iloc[0])
        own = pos < (block + 1) * k
        n_own = int(np.count_nonzero(own))
        nxt = _next_starts(sizes_, n_own, limit_urls, limit_bytes)
        starts = []
        s = entry
        while s < n_own:
            starts.append(s)
            s = int(nxt[s])
        pre = np.concatenate(([0], np.cumsum(sizes_[:n_own], dtype=np.int64)))
        local = np.arange(n_own, dtype=np.int64)
        file_no = np.empty(n_own, dtype=np.int64)
        before = np.empty(n_own, dtype=np.int64)
        head = local < entry
        file_no[head] = first_file - 1
        before[head] = HEADER_BYTES + carry + pre[local[head]]
        if starts:
            st = np.asarray(starts, dtype=np.int64)
            rest = ~head
            idx = np.searchsorted(st, local[rest], side="right") - 1
            file_no[rest] = first_file + idx
            before[rest] = HEADER_BYTES + pre[local[rest]] - pre[st[idx]]
        return pd.DataFrame(
            {
                "section_no": section_no,
                "pos": pos[:n_own],
                "file_no": file_no.astype(np.int32),
                "bytes_before": before,
                "entry_bytes": sizes_[:n_own],
            }
        )

    with_entry = tagged.join(entries_of, on=["section_no", "block"], how="inner")
    return with_entry.groupBy("section_no", "block").applyInPandas(label, _LABEL_SCHEMA)


def file_stats_from_labels(labels: DataFrame) -> DataFrame:
    """Per file: n_urls and entry bytes, from per-entry file labels."""
    return labels.groupBy("section_no", "file_no").agg(
        F.count(F.lit(1)).alias("n_urls"), F.sum("entry_bytes").cast("bigint").alias("entry_bytes")
    )


def serial_cut(sizes, limit_urls: int, limit_bytes: int) -> list[int]:
    """Reference serial loop: the file number of each entry, in order."""
    files = []
    file_no, count, used = 0, 0, 0
    for b in sizes:
        if file_no == 0 or count >= limit_urls or HEADER_BYTES + used >= limit_bytes:
            file_no += 1
            count, used = 0, 0
        count += 1
        used += b
        files.append(file_no)
    return files
