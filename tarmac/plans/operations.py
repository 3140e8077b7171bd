"""Operational reports over the other on-time fields: delay causes, cancellations, taxi times.

All reports count flight records only (year digits), every delivered copy
included, like the delay reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.parsing import is_digits, strict_int
from tarmac.plans import inputs

# Delay-cause fields of the on-time layout and the report column for each.
CAUSE_FIELDS = {
    "carrier_delay": "carrier_minutes",
    "weather_delay": "weather_minutes",
    "nas_delay": "nas_minutes",
    "security_delay": "security_minutes",
    "late_aircraft_delay": "late_aircraft_minutes",
}
# Flag value of a cancelled or diverted flight.
FLAG_SET = "1"


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.flights(spark, data_dir).where(is_digits("year"))


def delay_cause_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier, over late arrivals: cause minutes by field and late flights with a cause.

    Cause minutes sum the known values of each cause field (0 when none);
    ``n_with_cause`` counts late flights where at least one cause is known.
    """
    causes = {out: strict_int(field) for field, out in CAUSE_FIELDS.items()}
    known = [c.isNotNull() for c in causes.values()]
    any_cause = known[0]
    for k in known[1:]:
        any_cause = any_cause | k
    late = _records(spark, data_dir).where(strict_int("arr_delay") > 0)
    return late.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("n_late_flights"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(out) for out, c in causes.items()],
        F.count(F.when(any_cause, F.lit(1))).alias("n_with_cause"),
    )


def cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flight month and origin: flights, cancellations, diversions and the top cancellation code.

    The top code is the most frequent non-empty code among cancelled flights,
    ties to the smallest code, NULL when nothing was cancelled with a code.
    Codes are counted per group before the pick, so the pick sees one row per
    code; the join back is null-safe, as an origin may be NULL.
    """
    records = _records(spark, data_dir).where(is_digits("month")).select(
        F.trim("month").try_cast("int").alias("month"),
        "origin",
        (F.trim("cancelled") == FLAG_SET).alias("_c"),
        (F.trim("diverted") == FLAG_SET).alias("_d"),
        F.trim("cancellation_code").alias("_code"),
    )
    counts = records.groupBy("month", "origin").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count(F.when(F.col("_c"), F.lit(1))).alias("n_cancelled"),
        F.count(F.when(F.col("_d"), F.lit(1))).alias("n_diverted"),
    )
    per_code = (
        records.where(F.col("_c") & F.col("_code").isNotNull() & (F.col("_code") != ""))
        .groupBy("month", "origin", "_code")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    top = per_code.groupBy("month", "origin").agg(
        F.min_by("_code", F.struct((-F.col("_n")).alias("k"), F.col("_code").alias("c"))).alias("top")
    )
    joined = counts.join(
        top,
        counts["month"].eqNullSafe(top["month"]) & counts["origin"].eqNullSafe(top["origin"]),
        "left",
    )
    return joined.select(
        counts["month"], counts["origin"], "n_flights", "n_cancelled", "n_diverted",
        F.col("top").alias("top_cancellation_code"),
    )


def taxi_time_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airport: mean taxi-out of its departures and mean taxi-in of its arrivals.

    Only known minutes count; an airport seen on one side only has NULLs on
    the other. Both sides are aggregated before the (full outer) join.
    """
    records = _records(spark, data_dir)
    out = (
        records.select(F.col("origin").alias("airport"), strict_int("taxi_out").alias("_t"))
        .where(F.col("airport").isNotNull() & F.col("_t").isNotNull())
        .groupBy("airport")
        .agg(F.count(F.lit(1)).alias("n_taxi_out"), F.avg("_t").alias("avg_taxi_out"))
    )
    into = (
        records.select(F.col("dest").alias("airport"), strict_int("taxi_in").alias("_t"))
        .where(F.col("airport").isNotNull() & F.col("_t").isNotNull())
        .groupBy("airport")
        .agg(F.count(F.lit(1)).alias("n_taxi_in"), F.avg("_t").alias("avg_taxi_in"))
    )
    return out.join(into, "airport", "full").select(
        "airport", "n_taxi_out", "avg_taxi_out", "n_taxi_in", "avg_taxi_in"
    )
