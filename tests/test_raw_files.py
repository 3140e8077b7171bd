"""Both reports from raw files. All lines are made up for the test."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest
from tarmac.sources.text import numbered


def flight_line(tail, arr, origin, flight_num="1"):
    fields = ["2008", "1", "1", "2", *["900"] * 4, "ZZ", flight_num, tail, *["60"] * 3, arr, "0", origin, "AAA", *["5"] * 3, "0", "", "0", *["NA"] * 5]
    return ",".join(fields)


def test_lines_are_numbered_across_blocks(spark):
    folder = Path(tempfile.mkdtemp(prefix="run-"))
    for name, n in (("a.txt", 3000), ("b.txt", 10)):
        (folder / name).write_text("".join(f"{i}\n" for i in range(1, n + 1)))
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "1000")
    try:
        rows = numbered(spark.read.text(str(folder)))
        assert rows.count() == 3010
        assert rows.where("line_no != cast(value AS long)").count() == 0
    finally:
        spark.conf.set(key, before)


def test_numbering_moves_no_rows(spark):
    folder = Path(tempfile.mkdtemp(prefix="run-"))
    (folder / "a.txt").write_text("one\ntwo\n")
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")  # as for files too large to send to all tasks
    try:
        rows = numbered(spark.read.text(str(folder)))
        assert "SortMergeJoin" not in rows._jdf.queryExecution().executedPlan().toString()
        assert sorted((r.line_no, r.value) for r in rows.collect()) == [(1, "one"), (2, "two")]
    finally:
        spark.conf.set(key, before)
