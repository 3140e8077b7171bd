"""Row-set comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

TABLES = (
    "ontime_rows", "airport_lines", "plane_lines", "employee_stage",
    "word_lists", "matrix_rows", "vector_pairs",
)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if isinstance(v, decimal.Decimal):
        return ("num", float(v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", v)
    if isinstance(v, int):
        return ("num", float(v)) if abs(v) < 2**53 else ("int", v)
    if v is None:
        return ("null",)
    return ("str", str(v))


def _close(a, b) -> bool:
    if a[0] == "num" and b[0] == "num":
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    if a[0] == "list" and b[0] == "list":
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def _key(row):
    return tuple(repr(x) for x in row)


def assert_same_rows(spark_df, data_dir: str, sql: str) -> None:
    """Spark rows equal the DuckDB rows as multisets; columns by name, floats within 1e-9."""
    names, ref = duckdb_rows(data_dir, sql)
    got_names = spark_df.columns
    assert got_names == names, f"columns {got_names} != {names}"
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in ref), key=_key)
    assert len(got) == len(want), f"{len(got)} rows != {len(want)} reference rows"
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), f"row {g} != {w}"
