"""The command line finds every job and runs one."""

from __future__ import annotations

from tarmac.__main__ import jobs, main
from tarmac.plans.reference_sql import reference_queries


def test_every_job_with_reference_sql_is_listed():
    assert set(reference_queries()) <= set(jobs())


def test_run_prints_rows(spark, data_root, capsys):
    main(["row_count", str(data_root / "sf0.001"), "--show", "1"])
    assert "n_rows" in capsys.readouterr().out
