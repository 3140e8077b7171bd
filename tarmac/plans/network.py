"""Route-network reports: delays carried over, airport importance, peak hours and missed connections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.parsing import is_digits
from tarmac.operators.graph import leg_counts
from tarmac.operators.importance import importance
from tarmac.operators.movements import changes, peak_spans, scheduled_flights
from tarmac.operators.turnarounds import delay_carryover
from tarmac.plans import inputs
from tarmac.sources.flights import record_key
from tarmac.sources.tables import staged
from tarmac.streaming.flights import departure_time


def aircraft_delay_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airport: how often an aircraft that came in late leaves late again.

    Records equal in all flight fields are one flight; flights without a tail
    number or a real scheduled departure are left out.
    """
    flights = inputs.flights(spark, data_dir).select(
        "tail_num", departure_time().alias("departs_at"), "origin", "dest", "arr_delay", "dep_delay", *record_key()
    )
    return delay_carryover(flights.where("tail_num != '' AND departs_at IS NOT NULL"))


def airport_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of steps that a traveller taking random flights spends at each airport."""
    return importance(leg_counts(inputs.flights(spark, data_dir).where(is_digits("year"))))


def airport_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest 60 minutes of every airport, by actual take-offs and landings."""
    return peak_spans(scheduled_flights(inputs.flights(spark, data_dir)))


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airport: planned changes of 30 to 180 minutes, and those with under 30 minutes left in fact."""
    return changes(staged(scheduled_flights(inputs.flights(spark, data_dir)), "scheduled_flights"))
