"""Properties: CSV round trips, the strict number rule, totals and algebraic identities."""

from __future__ import annotations

import random
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarmac.functions import csv_fields, strict_int
from tarmac.operators import linalg
from tarmac.plans import delay_reports

FIELD = st.text(alphabet=st.sampled_from(list('ab ,"\t1-é')), max_size=6)


def encode(fields):
    def one(f):
        if "," in f or '"' in f:
            return '"' + f.replace('"', '""') + '"'
        return f
    return ",".join(one(f) for f in fields)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(FIELD, min_size=1, max_size=5), min_size=50, max_size=50))
def test_csv_fields_round_trip(spark, rows):
    lines = [encode(r) for r in rows]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r.i: r.f for r in df.select("i", csv_fields("line").alias("f")).collect()}
    for i, r in enumerate(rows):
        assert got[i] == r, (lines[i], got[i], r)


def python_strict_int(s):
    if s is None:
        return None
    t = s.strip(" ")
    if not re.fullmatch(r"-?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2**31) <= v < 2**31 else None


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(st.none(), st.text(alphabet=st.sampled_from(list(" -+0123456789.aNA\t")), max_size=12)),
                min_size=200, max_size=200))
def test_strict_int_matches_the_rule(spark, values):
    values = values + ["2147483647", "2147483648", "-2147483648", "-2147483649", " 007 "]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.d for r in df.select("i", strict_int("v").alias("d")).collect()}
    assert got == {i: python_strict_int(v) for i, v in enumerate(values)}


def test_late_arrival_totals_agree_by_origin_and_destination(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    by_origin = delay_reports.arr_delay_sum_by_origin(spark, data_dir).agg(F.sum("total_delay")).first()[0]
    by_dest = delay_reports.arr_delay_sum_by_dest(spark, data_dir).agg(F.sum("total_delay")).first()[0]
    assert by_origin == by_dest > 0


def test_matrix_times_identity_is_the_matrix(spark):
    rnd = random.Random(3)
    rows, want = [], {}
    for pair in range(6):
        k = rnd.randint(1, 5)
        left_rows = rnd.sample(range(50), rnd.randint(1, 8))
        for i in left_rows:
            vals = [rnd.randint(-(2**31), 2**31 - 1) for _ in range(k)]
            rows.append((pair, "L", i, vals))
            want[(pair, i)] = vals
        for t in range(k):
            rows.append((pair, "R", t, [1 if j == t else 0 for j in range(k)]))
    df = spark.createDataFrame(rows, "pair_id long, side string, row_idx long, vals array<int>")
    got = {(r.pair_id, r.row_idx): list(r.vals) for r in linalg.matrix_products(df).collect() if r.ok}
    assert got == want
