"""Take-offs, landings and changes between flights, in minutes of scheduled and actual time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.delays import arrival_delay, departure_delay
from tarmac.sources.flights import record_key
from tarmac.streaming.flights import scheduled_time

DAY = 24 * 60
PEAK_MINUTES = 60
# Minutes between scheduled arrival and departure that make a planned change, and that a change takes.
SHORTEST_CHANGE, LONGEST_CHANGE = 30, 180


def scheduled_flights(lines: DataFrame) -> DataFrame:
    """Each flight once: airports, known delays, and scheduled departure and arrival in minutes since 1970 (UTC).

    Lines equal in all flight fields are one flight. Lines without a real date
    and times are left out. An arrival earlier in the day than the departure is
    on the next day. Only these columns and a key of the record are compared.
    """
    minute = lambda field: F.floor(F.unix_seconds(scheduled_time(field)) / 60)
    return (
        lines.select(
            "origin", "dest", departure_delay().alias("dep_delay"), arrival_delay().alias("arr_delay"),
            minute("crs_dep_time").alias("departs"), minute("crs_arr_time").alias("lands"), *record_key(),
        )
        .where("departs IS NOT NULL AND lands IS NOT NULL")
        .distinct().drop("_key", "_key_2")
        .withColumn("lands", F.col("lands") + F.when(F.col("lands") < F.col("departs"), DAY).otherwise(0))
    )


def peak_spans(flights: DataFrame, minutes: int = PEAK_MINUTES) -> DataFrame:
    """Per airport the most movements in any span of ``minutes``, and the first movement that opens such a span.

    Movements are counted per minute first, so an airport's window holds at
    most one row per minute of the calendar, however busy it is.
    """
    movement = lambda airport, at: F.struct(F.col(airport).alias("airport"), at.alias("minute"))
    took_place = flights.select(F.explode(F.array(
        movement("origin", F.col("departs") + F.col("dep_delay")), movement("dest", F.col("lands") + F.col("arr_delay")),
    )).alias("m")).select("m.*").where("airport IS NOT NULL AND minute IS NOT NULL")
    span = Window.partitionBy("airport").orderBy("minute").rangeBetween(0, minutes - 1)
    return (
        took_place.groupBy("airport", "minute").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("n", F.sum("n").over(span))
        .groupBy("airport").agg(F.max(F.struct("n", (-F.col("minute")).alias("before"))).alias("peak"))
        .select("airport", F.timestamp_seconds(F.col("peak.before") * -60).alias("peak_start"), F.col("peak.n").alias("n_movements"))
    )


def changes(flights: DataFrame) -> DataFrame:
    """Per airport the planned changes between two flights, and how many the first flight's delay or the second's early start breaks.

    A change leads on, not back to where the first flight came from. Flights
    alike in times and other airport are counted first and the counts
    multiplied. Both sides meet by airport and stretch of the day, so a hub's
    flights are spread over the calendar.
    """
    known = flights.where("origin IS NOT NULL AND dest IS NOT NULL AND dep_delay IS NOT NULL AND arr_delay IS NOT NULL")
    stretch = lambda minute: F.floor(minute / LONGEST_CHANGE)
    into = known.groupBy(
        F.col("dest").alias("airport"), F.col("origin").alias("came_from"), F.col("lands").alias("due_in"), (F.col("lands") + F.col("arr_delay")).alias("came_in")
    ).agg(F.count(F.lit(1)).alias("n_in"))
    out = known.groupBy(
        F.col("origin").alias("airport"), F.col("dest").alias("goes_to"), F.col("departs").alias("due_out"), (F.col("departs") + F.col("dep_delay")).alias("left")
    ).agg(F.count(F.lit(1)).alias("n_out"))
    reached = F.sequence(stretch(F.col("due_in") + SHORTEST_CHANGE), stretch(F.col("due_in") + LONGEST_CHANGE))
    pairs = into.withColumn("stretch", F.explode(reached)).join(out.withColumn("stretch", stretch(F.col("due_out"))), ["airport", "stretch"]).where(
        (F.col("due_out") - F.col("due_in")).between(SHORTEST_CHANGE, LONGEST_CHANGE) & (F.col("goes_to") != F.col("came_from"))
    )
    n = F.col("n_in") * F.col("n_out")
    missed = F.col("left") - F.col("came_in") < SHORTEST_CHANGE
    return pairs.groupBy("airport").agg(F.sum(n).alias("n_connections"), F.sum(F.when(missed, n).otherwise(0)).alias("n_missed"))
