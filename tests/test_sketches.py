"""Approximate sketches stay within their stated error against exact answers."""

from __future__ import annotations

import math

import duckdb
import pytest

from tarmac.plans import data_quality

KNOWN_DELAYS = """
SELECT origin, TRY_CAST(trim(arr_delay, ' ') AS INTEGER) AS d FROM read_parquet('{p}')
WHERE regexp_full_match(trim(arr_delay, ' '), '-?[0-9]+')
"""


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_quantiles_within_one_percent_of_rank(spark, data_root, dataset):
    data_dir = str(data_root / dataset)
    rows = duckdb.sql(KNOWN_DELAYS.format(p=f"{data_dir}/ontime_rows.parquet")).fetchall()
    by_origin = {}
    for o, d in rows:
        by_origin.setdefault(o, []).append(d)
    got = data_quality.approx_delay_quantiles_by_origin(spark, data_dir).collect()
    assert {r.origin for r in got} == set(by_origin)
    for r in got:
        vals = sorted(by_origin[r.origin])
        n = len(vals)
        assert r.n_flights == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (r.origin, q, v)
            assert min(abs(k - exact_rank) for k in ranks) <= 0.01 * n, (r.origin, q)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_distinct_tails_within_five_percent(spark, data_root, dataset):
    data_dir = str(data_root / dataset)
    exact = dict(
        duckdb.sql(
            f"""SELECT origin, count(DISTINCT tail_num) FROM read_parquet('{data_dir}/ontime_rows.parquet')
                WHERE regexp_full_match(trim(year, ' '), '[0-9]+') AND tail_num IS NOT NULL
                GROUP BY origin"""
        ).fetchall()
    )
    got = data_quality.approx_distinct_tails_by_origin(spark, data_dir).collect()
    assert {r.origin for r in got} == set(exact)
    for r in got:
        assert abs(r.approx_tails - exact[r.origin]) <= 0.05 * exact[r.origin], r
