"""File sections: lists of page paths, one per line.

A list can come from text files (one path per line, LF line ends, CR kept
inside a line) or from a table of ``(list_name, line_no, line)`` rows. Either
way each line keeps its place in the list, which later decides its file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.positions import positions_of_sorted, sort_sql


def read_text_lines(spark: SparkSession, path: str, pos_col: str = "pos") -> DataFrame:
    """Read text files as ``(file_path, pos, value)``, one row per line.

    Lines end at LF only, so a lone CR stays inside its line, and blank lines
    are rows. ``pos`` counts lines from 0 within each file, in file order,
    however the files are split for reading: every row carries its split's
    start offset and its place within the split, taken at the scan.
    """
    raw = (
        spark.read.option("lineSep", "\n")
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("_sm_block"),
            F.monotonically_increasing_id().alias("_sm_seq"),
            "value",
        )
    )
    ordered = sort_sql(raw, "file_path, _sm_block, _sm_seq")
    return positions_of_sorted(ordered, pos_col=pos_col, group_cols=("file_path",)).drop("_sm_block", "_sm_seq")


def read_list_folders(spark: SparkSession, path: str, list_col: str = "list_name", pos_col: str = "pos") -> DataFrame:
    """Read lists stored as ``<path>/<list_col>=<name>/`` folders of ordered
    part files into ``(list_name, pos, value)``; parts are read in name
    order and lines in file order."""
    raw = (
        spark.read.option("lineSep", "\n")
        .option("basePath", path)
        .text(path)
        .select(
            F.col(list_col).cast("string").alias(list_col),
            F.col("_metadata.file_name").alias("_sm_file"),
            F.col("_metadata.file_block_start").alias("_sm_block"),
            F.monotonically_increasing_id().alias("_sm_seq"),
            "value",
        )
    )
    ordered = sort_sql(raw, f"`{list_col}`, _sm_file, _sm_block, _sm_seq")
    return positions_of_sorted(ordered, pos_col=pos_col, group_cols=(list_col,)).drop(
        "_sm_file", "_sm_block", "_sm_seq"
    )
