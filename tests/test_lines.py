"""Path lists read from text files in file order, however they are split."""

from __future__ import annotations

import os

from sitemill.sources.lines import read_text_lines


def test_text_lines_keep_order_blank_lines_and_cr(spark, workdir):
    lines = [f"page-{i}/" for i in range(3000)]
    lines[5] = ""
    lines[7] = "with-cr\r"
    lines[9] = "lone\rcr-inside"
    lines[11] = "  /  "
    path = os.path.join(workdir, "list.txt")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("".join(line + "\n" for line in lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_text_lines(spark, path).orderBy("pos").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r.pos for r in got] == list(range(3000))
    assert [r.value for r in got] == lines


def test_list_folders_keep_order_across_part_files(spark, workdir):
    from sitemill.sources.lines import read_list_folders

    # Made-up paths in two lists, written as several ordered part files each.
    rows = [("alpha", i, f"a/{i}/" if i % 50 else "") for i in range(1, 1201)]
    rows += [("beta", i, f" b{i}\r") for i in range(1, 301)]
    df = spark.createDataFrame(rows, "list_name string, line_no long, line string")
    folder = os.path.join(workdir, "lists")
    ordered = df.repartitionByRange(5, "list_name", "line_no").sortWithinPartitions("list_name", "line_no")
    ordered.select("list_name", "line").write.partitionBy("list_name").option("lineSep", "\n").text(folder)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        got = read_list_folders(spark, folder).orderBy("list_name", "pos").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    for name in ("alpha", "beta"):
        mine = [r for r in got if r.list_name == name]
        assert [r.pos for r in mine] == list(range(len(mine)))
        assert [r.value for r in mine] == [line for n, _, line in rows if n == name]
