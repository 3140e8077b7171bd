"""Word, vector and matrix jobs checked against plain-Python computations."""

from __future__ import annotations

import duckdb
import pytest

from tarmac.operators import linalg
from tarmac.plans import side_tables

DATASETS = ["sf0.01", "odd"]


def python_upper_or_null(word):
    if word is None or all(ord(c) <= 0x20 for c in word):
        return None
    return word.upper()


def read(data_dir, table):
    return duckdb.sql(f"SELECT * FROM read_parquet('{data_dir}/{table}.parquet')").fetchall()


@pytest.mark.parametrize("dataset", DATASETS)
def test_upper_or_null_matches_full_case_mapping(spark, data_root, dataset):
    data_dir = str(data_root / dataset)
    want = {wid: python_upper_or_null(w) for wid, _, w in read(data_dir, "word_lists")}
    got = {r.word_id: r.upper_text for r in side_tables.upper_or_null(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("dataset", DATASETS)
def test_null_flags_and_default(spark, data_root, dataset):
    data_dir = str(data_root / dataset)
    got = {r.word_id: r for r in side_tables.null_flags_and_default(spark, data_dir).collect()}
    for wid, _, w in read(data_dir, "word_lists"):
        up = python_upper_or_null(w)
        r = got[wid]
        assert (r.is_empty, r.is_defined, r.filled) == (up is None, up is not None, up or "default")


def python_products(rows):
    """Reference product per pair, following the validity rules literally."""
    pairs = {p: [] for p, _, _, _ in rows}
    for pair_id, side, idx, vals in set((p, s, i, tuple(v) if v is not None else None) for p, s, i, v in rows):
        if side in ("L", "R"):
            pairs[pair_id].append((side, idx, vals))
    out = {}
    for pid, items in pairs.items():
        versions = {}
        for side, idx, vals in items:
            versions.setdefault((side, idx), []).append(vals)
        ok = all(len(v) == 1 for v in versions.values())
        ok = ok and all(v[0] is not None and None not in v[0] for v in versions.values())
        left = {i: v[0] for (s, i), v in versions.items() if s == "L"}
        right = {i: v[0] for (s, i), v in versions.items() if s == "R"}
        ok = ok and len(left) >= 1
        if ok:
            ks = {len(v) for v in left.values()}
            ok = len(ks) == 1
        if ok:
            k = ks.pop()
            ok = sorted(right) == list(range(k)) and len({len(v) for v in right.values()}) <= 1
        if ok:
            n = len(right[0]) if k else 0
            res = {i: [sum(row[t] * right[t][j] for t in range(k)) for j in range(n)] for i, row in left.items()}
            ok = all(-(2**63) <= x < 2**63 for r in res.values() for x in r)
        out[pid] = res if ok else None
    return out


@pytest.mark.parametrize("dataset", DATASETS)
def test_matrix_multiply_matches_python(spark, data_root, dataset):
    data_dir = str(data_root / dataset)
    want = python_products(read(data_dir, "matrix_rows"))
    got = {}
    for r in side_tables.matrix_multiply(spark, data_dir).collect():
        if r.ok:
            got.setdefault(r.pair_id, {})[r.row_idx] = list(r.vals)
        else:
            assert r.row_idx is None and r.vals is None
            assert r.pair_id not in got
            got[r.pair_id] = None
    assert got == want


def test_matrix_multiply_small_cases(spark):
    rows = [
        (1, "L", 0, [1, 2]), (1, "L", 1, [1, 2]), (1, "R", 0, [1, 1]), (1, "R", 1, [1, 1]),
        (2, "L", 0, [1, 2, 3]), (2, "L", 5, [4, 5, 6]),
        (2, "R", 0, [7, 8]), (2, "R", 1, [9, 10]), (2, "R", 2, [11, 12]),
        (3, "L", 0, [1, 2]), (3, "R", 0, [1]),
        (4, "L", 0, [1]), (4, "L", 0, [2]), (4, "R", 0, [1]),
        (5, "L", 0, [1]), (5, "L", 0, [1]), (5, "R", 0, [3]),
        (6, "R", 0, [1]),
        (7, "L", 0, [1, None]), (7, "R", 0, [1]), (7, "R", 1, [1]),
        (8, "L", 0, [2]), (8, "R", 0, [5]), (8, "X", 0, [9, 9]),
        (9, "X", 0, [1]),
    ]
    df = spark.createDataFrame(rows, "pair_id long, side string, row_idx long, vals array<int>")
    got = {(r.pair_id, r.row_idx): (r.vals, r.ok) for r in linalg.matrix_products(df).collect()}
    assert got == {
        (1, 0): ([3, 3], True), (1, 1): ([3, 3], True),
        (2, 0): ([58, 64], True), (2, 5): ([139, 154], True),
        (3, None): (None, False),
        (4, None): (None, False),
        (5, 0): ([3], True),
        (6, None): (None, False),
        (7, None): (None, False),
        (8, 0): ([10], True),
        (9, None): (None, False),
    }


def test_matrix_product_same_with_and_without_broadcast(spark, data_root):
    data_dir = str(data_root / "odd")
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "-1")
        shuffled = sorted(map(tuple, side_tables.matrix_multiply(spark, data_dir).collect()), key=repr)
    finally:
        spark.conf.set(key, before)
    broadcast = sorted(map(tuple, side_tables.matrix_multiply(spark, data_dir).collect()), key=repr)
    assert shuffled == broadcast and len(broadcast) > 0


def test_left_rows_of_one_pair_are_spread_over_slices(spark):
    left = spark.range(5000).selectExpr("0L AS pair_id", "'L' AS side", "id * 7 AS row_idx", "array(int(id), 1) AS vals")
    right = spark.createDataFrame([(0, "R", 0, [1, 2]), (0, "R", 1, [3, 4])], left.schema)
    got = {r.row_idx: r.vals for r in linalg.matrix_products(left.unionByName(right)).collect()}
    assert got == {i * 7: [i + 3, 2 * i + 4] for i in range(5000)}
