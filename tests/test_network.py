"""Airport importance against the exact solution, and the forecast's error on later months."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.operators.importance import importance
from tarmac.operators.turnarounds import delay_carryover
from tarmac.plans.forecast import arrival_delay_forecast


def test_importance_equals_the_exact_solution(spark):
    # Made-up legs: a loop, a hub, an airport that no flight leaves and one that none reaches.
    legs = [("A", "B", 3), ("B", "A", 1), ("A", "C", 1), ("B", "C", 2), ("D", "A", 5), ("C", "E", 1), ("C", "C", 1)]
    names = sorted({x for a, b, _ in legs for x in (a, b)})
    moves = np.zeros((len(names), len(names)))
    for a, b, n in legs:
        moves[names.index(b), names.index(a)] = n
    total = moves.sum(0)
    moves = np.where(total > 0, 0.85 * moves / np.maximum(total, 1) + 0.15 / len(names), 1 / len(names))
    exact = np.linalg.matrix_power(moves, 500)[:, 0]
    got = {r.airport: r.importance for r in importance(spark.createDataFrame(legs, "src string, dst string, n long")).collect()}
    assert [got[n] for n in names] == pytest.approx(exact, rel=1e-3)
    assert sum(got.values()) == pytest.approx(1)
    assert importance(spark.createDataFrame([], "src string, dst string, n long")).count() == 0


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_forecast_beats_the_mean(spark, data_root, dataset):
    data_dir = str(data_root / dataset)
    rows = arrival_delay_forecast(spark, data_dir)
    assert rows.where(F.col("forecast").isNull() | F.isnan("forecast")).isEmpty()
    error = rows.agg(F.avg((F.col("arr_delay") - F.col("forecast")) ** 2), F.var_pop("arr_delay")).first()
    assert error[0] ** 0.5 <= 0.6 * error[1] ** 0.5


def test_turnarounds_equal_a_count_of_all_pairs(spark):
    # Made-up flights: days without flights, shared departures, copies, missing airports and unknown delays.
    rng = random.Random(5)
    start = dt.datetime(1969, 12, 28, tzinfo=dt.timezone.utc)
    delays, airports = [None, "NA", "x", "-3", "0", "7", " 12 "], ["A", "B", "B", "", None]
    flights = [
        (rng.choice("TTTUV"), start + dt.timedelta(days=rng.choice([0, 1, 2, 5, 9]), hours=rng.choice([0, 6, 7, 23])),
         rng.choice(airports), rng.choice(airports), rng.choice(delays), rng.choice(delays), k, -k)
        for k in range(150)
    ]
    expected = {}
    late = lambda text: int(text) > 0 if text and text.strip().lstrip("-").isdigit() else None
    for tail, at, origin, _, _, dep_delay, *_ in flights:
        before = max((f[1] for f in flights if f[0] == tail and f[1] < at), default=None)
        for inbound in flights:
            came, left = late(inbound[4]), late(dep_delay)
            if inbound[:2] == (tail, before) and inbound[3] == origin is not None and None not in (came, left):
                expected.setdefault(origin, Counter()).update(n=1, came=came, left=left, both=came and left)
    columns = "tail_num string, departs_at timestamp, origin string, dest string, arr_delay string, dep_delay string, _key long, _key_2 long"
    got = delay_carryover(spark.createDataFrame(flights + flights[::3], columns)).collect()
    assert {tuple(r) for r in got} == {(a, c["n"], c["came"], c["left"], c["both"]) for a, c in expected.items()}
    assert delay_carryover(spark.createDataFrame([], columns)).isEmpty()
