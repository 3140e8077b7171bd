"""Keyed delay totals, counts and truncated means.

Every measure here is one ``groupBy`` with partial (map-side) aggregation: each
task folds its rows into one running total per key before the shuffle, so a hub
airport holding a large share of all rows costs no more shuffle volume than a
small one. Sum and count of the same key are computed in one pass, never as two
aggregations joined afterwards. Rows with unknown delays are not filtered out
first: ``count`` and ``sum`` skip NULLs, and keys left without a known (or late)
delay are dropped after the aggregation, so the delay text is parsed once per
row instead of once in a filter and again in the aggregate.

The delay rules:

* late minutes are the known delays above zero;
* a mean divides late (or clamped) minutes by *all* flights with a known delay,
  not by the late ones, and truncates toward zero;
* airport means leave out keys that were never late; aircraft means clamp
  negative delays to zero and keep never-late aircraft with a mean of 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.parsing import strict_int
from tarmac.functions.scalars import clamp_non_negative, integer_divide, late_minutes


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def arrival_delay() -> Column:
    """Known arrival delay in minutes, NULL when unknown."""
    return strict_int("arr_delay")


def departure_delay() -> Column:
    """Known departure delay in minutes, NULL when unknown."""
    return strict_int("dep_delay")


def _delays(flights: DataFrame, keys: str | Sequence[str], delay: Column | None) -> DataFrame:
    d = arrival_delay() if delay is None else delay
    return flights.select(*_keys(keys), d.alias("_d"))


def late_total_by(
    flights: DataFrame, keys: str | Sequence[str], delay: Column | None = None,
    name: str = "total_delay",
) -> DataFrame:
    """Sum of late minutes per key; keys with no late flight are absent. BIGINT sums."""
    return (
        _delays(flights, keys, delay)
        .groupBy(*_keys(keys))
        .agg(F.sum(late_minutes("_d")).cast("bigint").alias(name))
        .where(F.col(name).isNotNull())
    )


def known_count_by(
    flights: DataFrame, keys: str | Sequence[str], delay: Column | None = None
) -> DataFrame:
    """Number of flights with a known delay per key, late or not."""
    return (
        _delays(flights, keys, delay)
        .groupBy(*_keys(keys))
        .agg(F.count("_d").alias("n_flights"))
        .where(F.col("n_flights") > 0)
    )


def clamped_total_by(
    flights: DataFrame, keys: str | Sequence[str], delay: Column | None = None
) -> DataFrame:
    """Sum of known delays per key with negatives counted as 0 (so it can be 0)."""
    return clamped_sum_and_count_by(flights, keys, delay).select(*_keys(keys), "total_delay")


def late_sum_and_count_by(
    flights: DataFrame, keys: str | Sequence[str], delay: Column | None = None
) -> DataFrame:
    """Late-minute total and known-delay count per key, for keys with a late flight.

    One aggregation gives both measures; keys that were never late lack a total
    and drop out, as an inner join of the two measures would make them.
    """
    return (
        _delays(flights, keys, delay)
        .groupBy(*_keys(keys))
        .agg(
            F.sum(late_minutes("_d")).cast("bigint").alias("total_delay"),
            F.count("_d").alias("n_flights"),
        )
        .where(F.col("total_delay").isNotNull())
    )


def late_mean_by(
    flights: DataFrame, keys: str | Sequence[str], delay: Column | None = None
) -> DataFrame:
    """Truncated mean late minutes per key over all known delays; never-late keys absent."""
    return late_sum_and_count_by(flights, keys, delay).select(
        *_keys(keys), integer_divide("total_delay", "n_flights").alias("avg_delay")
    )


def clamped_sum_and_count_by(
    flights: DataFrame, keys: str | Sequence[str], delay: Column | None = None
) -> DataFrame:
    """Clamped delay total and known-delay count per key with at least one known delay."""
    return (
        _delays(flights, keys, delay)
        .groupBy(*_keys(keys))
        .agg(
            F.sum(clamp_non_negative("_d")).cast("bigint").alias("total_delay"),
            F.count("_d").alias("n_flights"),
        )
        .where(F.col("n_flights") > 0)
    )


def clamped_mean_by(
    flights: DataFrame, keys: str | Sequence[str], delay: Column | None = None
) -> DataFrame:
    """Truncated mean clamped delay per key; never-late keys stay with 0."""
    return clamped_sum_and_count_by(flights, keys, delay).select(
        *_keys(keys), integer_divide("total_delay", "n_flights").alias("avg_delay")
    )


def delay_summary_by(
    flights: DataFrame, keys: str | Sequence[str], delay: Column | None = None
) -> DataFrame:
    """Per key with a known delay: ``n_flights``, ``total_delay`` (late minutes, 0 when
    none) and ``avg_delay`` (total divided by count, truncated)."""
    return (
        _delays(flights, keys, delay)
        .groupBy(*_keys(keys))
        .agg(
            F.count("_d").alias("n_flights"),
            F.coalesce(F.sum(late_minutes("_d")), F.lit(0)).cast("bigint").alias("total_delay"),
        )
        .where(F.col("n_flights") > 0)
        .select(
            *_keys(keys),
            "n_flights",
            "total_delay",
            integer_divide("total_delay", "n_flights").alias("avg_delay"),
        )
    )


def late_totals_both_by(flights: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Late departure and late arrival minutes per key, each NULL when the key has none.

    Keys with no late flight of either kind are absent. One scan, one shuffle.
    """
    return (
        flights.select(
            *_keys(keys),
            late_minutes(departure_delay()).alias("_dep"),
            late_minutes(arrival_delay()).alias("_arr"),
        )
        .groupBy(*_keys(keys))
        .agg(
            F.sum("_dep").cast("bigint").alias("dep_delay_total"),
            F.sum("_arr").cast("bigint").alias("arr_delay_total"),
        )
        .where(F.col("dep_delay_total").isNotNull() | F.col("arr_delay_total").isNotNull())
    )
