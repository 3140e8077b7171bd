"""Every job that has reference SQL returns the rows the SQL returns.

Runs on the regular tables and on the odd copy (nulls, repeats, repeated keys).
"""

from __future__ import annotations

import pytest

from tarmac.plans import aircraft, data_quality, delay_reports, line_ops, loads, network, operations, side_tables
from tarmac.plans.reference_sql import reference_queries
from tests.compare import assert_same_rows

MODULES = (aircraft, data_quality, delay_reports, line_ops, loads, network, operations, side_tables)
SQL = reference_queries()


def job(name: str):
    """The plan function named ``name`` (defined in a plan module, not imported into it)."""
    for m in MODULES:
        fn = getattr(m, name, None)
        if callable(fn) and fn.__module__ == m.__name__:
            return fn
    raise KeyError(name)


def test_every_reference_sql_has_a_job():
    for name in SQL:
        assert callable(job(name))


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_root, dataset, name):
    data_dir = str(data_root / dataset)
    assert_same_rows(job(name)(spark, data_dir), data_dir, SQL[name])
