"""Streaming jobs on small landed deliveries: resume, dedupe and watermark behaviour."""

from __future__ import annotations

import datetime as dt
import re
import tempfile
from pathlib import Path

from tarmac import streaming
from tarmac.operators.quality import each_line_once


def test_only_files_with_repeats_are_grouped(spark):
    early, late = dt.datetime(2008, 2, 1), dt.datetime(2008, 3, 1)
    rows = [("a.csv", 1, early, "x"), ("a.csv", 2, early, None), ("b.csv", 1, late, "new"), ("b.csv", 1, early, "old"), ("b.csv", 2, late, "y")]
    lines = spark.createDataFrame(rows, "src_file string, line_no long, received_at timestamp, origin string")
    once = each_line_once(lines)
    assert once.columns == lines.columns
    assert sorted((r.src_file, r.line_no, r.origin) for r in once.collect()) == [
        ("a.csv", 1, "x"), ("a.csv", 2, None), ("b.csv", 1, "old"), ("b.csv", 2, "y")
    ]


def test_repeats_are_found_without_moving_each_line(spark):
    at = dt.datetime(2008, 2, 1)
    # Made-up lines: one repeated far into its file, one without a file, some without a number.
    numbers = {"a.csv": [1, 40_000, 40_001, 40_000], "b.csv": [32_768, 32_769, 65_536], "c.csv": [None, None, 5], "d.csv": [0, -1, 1], None: [7, 7, 8]}
    rows = [(name, n, at, "x") for name, lines in numbers.items() for n in lines]
    once = each_line_once(spark.createDataFrame(rows, "src_file string, line_no long, received_at timestamp, origin string"))
    plan = once._jdf.queryExecution().executedPlan().toString()
    assert {(r.src_file, r.line_no) for r in once.collect()} == {r[:2] for r in rows}
    assert once.count() == len({r[:2] for r in rows})
    assert len(re.findall(r"Exchange hashpartitioning\(src_file#\d+, line_no#\d+L", plan)) == 1
