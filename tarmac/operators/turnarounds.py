"""Turnarounds: each flight with the flight that brought its aircraft in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.delays import arrival_delay, departure_delay
from tarmac.sources.tables import staged

SECONDS_PER_DAY = 24 * 60 * 60


def _before(at: str, *group: str) -> Column:
    """The last earlier value of ``at`` in the group; NULL for the first."""
    return F.max(at).over(Window.partitionBy(*group).orderBy(at).rangeBetween(Window.unboundedPreceding, -1))


def _with_arrivals(calls: DataFrame, *meeting: str) -> DataFrame:
    """Calls at an airport with the arrivals of the same meeting there: ``n_in``, and ``n_in_late`` of them late."""
    there = Window.partitionBy(*meeting, "airport")
    return calls.withColumns({"n_in": F.count("late_in").over(there), "n_in_late": F.count_if("late_in").over(there)})


def delay_carryover(records: DataFrame) -> DataFrame:
    """Per airport: turnarounds, and how many came in late, left late, or both.

    ``records`` holds flights with ``departs_at`` and the columns of
    ``record_key``; equal records count once. The inbound flight of an aircraft
    is the one that departed last before; flights that share that departure
    each make a pair. Arrivals are counted for each departure they meet, so no
    pairs of rows are made.

    Flights move once, to the others of their aircraft and day, so that a tail
    number shared by very many flights is spread over the calendar. Only each
    day's last arrivals and first departures move again, to meet overnight.
    """
    time = F.unix_seconds("departs_at")
    day = F.floor(time / SECONDS_PER_DAY)
    copies = Window.partitionBy("tail_num", "day", "at", "_key", "_key_2").orderBy("at")
    flights = (
        records.select(
            "tail_num", "departs_at", "origin", "dest",
            (arrival_delay() > 0).alias("late_in"), (departure_delay() > 0).alias("late_out"), "_key", "_key_2",
        )
        .repartition("tail_num", day)
        .withColumns({"day": day, "at": time})
        .withColumn("copy", F.row_number().over(copies))
        .where("copy = 1")
    )
    # Both calls of a flight carry the departure time of the inbound flight; it is NULL for calls that may meet overnight.
    last = F.max("at").over(Window.partitionBy("tail_num", "day"))
    unknown = F.lit(None).cast("boolean")
    calls = (
        flights.select("*", _before("at", "tail_num", "day").alias("inbound_at"), last.alias("last"))
        .select("tail_num", "day", F.explode(F.array(
            F.struct(F.col("dest").alias("airport"), F.when(F.col("at") < F.col("last"), F.col("at")).alias("inbound_at"), "late_in", unknown.alias("late_out")),
            F.struct(F.col("origin").alias("airport"), "inbound_at", unknown.alias("late_in"), "late_out"),
        )).alias("call"))
        .select("tail_num", "day", "call.*")
    )
    met = "late_out IS NOT NULL AND n_in > 0 AND airport IS NOT NULL"
    calls = staged(_with_arrivals(calls, "tail_num", "day", "inbound_at").where(f"inbound_at IS NULL OR {met}"), "calls")

    inbound_day = F.when(F.col("late_out").isNull(), F.col("day")).otherwise(_before("day", "tail_num"))
    overnight = calls.where("inbound_at IS NULL").withColumn("day", inbound_day).where("day IS NOT NULL")
    departures = calls.where("inbound_at IS NOT NULL").unionByName(_with_arrivals(overnight, "tail_num", "day").where(met))
    late_out = lambda n: F.when(F.col("late_out"), F.col(n)).otherwise(0)
    return departures.groupBy("airport").agg(
        F.sum("n_in").alias("n_turnarounds"), F.sum("n_in_late").alias("n_late_in"),
        F.sum(late_out("n_in")).alias("n_late_out"), F.sum(late_out("n_in_late")).alias("n_late_both"),
    )
