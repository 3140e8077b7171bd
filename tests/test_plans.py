"""Physical plans: built-in expressions only, no pairwise joins, pruned scans, one shuffle per mean."""

from __future__ import annotations

import re

import pytest

from tarmac.plans import aircraft, data_quality, delay_reports, line_ops, operations, side_tables

# Jobs that only build a plan (no writes, checkpoints or iterations before returning).
LAZY_JOBS = [
    getattr(m, name)
    for m, names in (
        (delay_reports, [
            "row_count", "arr_delay_sum_by_origin", "dep_delay_sum_by_dest", "arr_delay_sum_by_dest",
            "flight_count_by_origin", "avg_delay_by_origin", "delay_sum_by_tail",
            "flight_count_by_tail", "avg_delay_by_tail", "join_sum_and_count",
            "carrier_delay_summary", "route_delay_summary", "monthly_origin_delay",
            "daily_delay_trend", "delay_by_departure_hour", "arr_delay_histogram",
            "worst_airports_top_k", "dest_delay_report",
        ]),
        (aircraft, [
            "plane_age", "plane_delay_with_age", "delay_age_correlation",
            "delay_age_correlation_by_carrier", "delay_age_linear_fit", "delay_by_plane_age",
        ]),
        (data_quality, [
            "flight_reject_counts", "duplicate_flight_records", "flight_dedup",
            "unknown_airport_codes", "unregistered_tail_numbers", "plane_registry_conflicts",
            "late_row_profile", "approx_delay_quantiles_by_origin", "approx_distinct_tails_by_origin",
        ]),
        (line_ops, [
            "filter_delayed", "drop_sentinel", "numeric_casts", "clamp_non_negative",
            "integer_divide", "preview_rows", "positional_project", "rename_columns",
            "text_line_scan", "split_fields", "strip_outer_quotes", "drop_short_records",
        ]),
        (operations, ["delay_cause_breakdown", "cancellation_rates", "taxi_time_by_airport"]),
        (side_tables, ["string_count_and_length", "upper_or_null", "null_flags_and_default", "vector_dot"]),
    )
    for name in names
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda j: j.__name__)
def test_no_python_or_pairwise_operators(spark, data_root, capsys, job):
    text = plan_text(job(spark, str(data_root / "sf0.01")), capsys)
    for op in FORBIDDEN:
        assert op not in text, f"{job.__name__} plans {op}"


@pytest.mark.parametrize("job", [delay_reports.avg_delay_by_origin, delay_reports.avg_delay_by_tail])
def test_mean_is_one_scan_and_one_shuffle(spark, data_root, capsys, job):
    text = plan_text(job(spark, str(data_root / "sf0.01")), capsys)
    assert len(re.findall(r"Scan parquet ", text)) == 2  # listed once in the tree, once in details
    assert text.count("Exchange (") == 1
    assert "partial_sum" in text and "partial_count" in text


def test_scan_reads_only_the_columns_used(spark, data_root, capsys):
    text = plan_text(delay_reports.avg_delay_by_origin(spark, str(data_root / "sf0.01")), capsys)
    assert "ReadSchema: struct<arr_delay:string,origin:string>" in text


def test_correlation_aggregates_before_the_registry_join(spark, data_root, capsys):
    text = plan_text(aircraft.delay_age_correlation(spark, str(data_root / "sf0.01")), capsys)
    tree = text.split("== Physical Plan ==")[1].strip().split("\n\n")[0].splitlines()
    join = next(i for i, line in enumerate(tree) if "Join Inner" in line)
    child = next(line for line in tree[join + 1 :] if not re.search(r"(Project|Filter) \(", line))
    assert "HashAggregate" in child, "the flight side of the join is the per-aircraft aggregate"
    assert "ReadSchema: struct<tail_num:string,arr_delay:string>" in text


def test_filters_reach_the_parquet_scan(spark, data_root, capsys):
    text = plan_text(data_quality.unregistered_tail_numbers(spark, str(data_root / "sf0.01")), capsys)
    assert re.search(r"PushedFilters: \[[^\]]*IsNotNull\(tail_num\)", text)
