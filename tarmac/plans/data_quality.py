"""Checks on what was delivered: rejects, repeats, unknown codes and late files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.parsing import is_digits, strict_int
from tarmac.operators import graph, quality, sketches
from tarmac.plans import inputs
from tarmac.sources.lookups import listed_airport_codes


def flight_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines the load would reject, per file and reason."""
    return quality.reject_counts(inputs.flights(spark, data_dir))


def duplicate_flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight records delivered more than once, with copy and distinct-line counts."""
    return quality.repeated_records(inputs.flights(spark, data_dir))


def flight_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight record once: the first delivered copy, all columns unchanged."""
    return quality.first_delivered_copies(inputs.flights(spark, data_dir))


def unknown_airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin and destination codes with no airport line, with their row counts."""
    codes = listed_airport_codes(inputs.airport_lines(spark, data_dir))
    return quality.unknown_codes(inputs.flights(spark, data_dir), codes)


def unregistered_tail_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tail numbers flown but missing from the registry, with their row counts."""
    return quality.unregistered_tails(
        inputs.flights(spark, data_dir), inputs.plane_lines(spark, data_dir)
    )


def plane_registry_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tails registered on several lines with different build years."""
    return quality.registry_conflicts(inputs.plane_lines(spark, data_dir))


def late_row_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per delivery file and flight month, to show how late records arrive."""
    return quality.late_row_profile(inputs.flights(spark, data_dir))


def hub_reachability_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest legs from the busiest origin to every airport reachable from it."""
    records = inputs.flights(spark, data_dir).where(is_digits("year"))
    return graph.hops_from_busiest_origin(records)


def approx_delay_quantiles_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile arrival delay per origin."""
    return sketches.approx_quantiles_by(
        inputs.flights(spark, data_dir),
        "origin",
        strict_int("arr_delay"),
        (0.5, 0.9, 0.99),
        ("p50", "p90", "p99"),
    )


def approx_distinct_tails_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of different aircraft departing each origin."""
    records = inputs.flights(spark, data_dir).where(
        is_digits("year") & F.col("tail_num").isNotNull()
    )
    return sketches.approx_distinct_by(records, "origin", "tail_num", "approx_tails")
