"""Delay reports over the delivered flight lines.

Each function takes a session and the folder holding the delivered tables and
returns the report as a DataFrame. All keys compare exactly as delivered (case
and spaces matter) and a NULL key is a group of its own; every delivered row
counts, repeated rows included.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.parsing import is_digits, strict_int
from tarmac.functions.scalars import integer_divide
from tarmac.operators import delays
from tarmac.plans import inputs
from tarmac.sources.flights import flight_date
from tarmac.sources.lookups import airport_names
from tarmac.sources.tables import overwrite_table

log = logging.getLogger(__name__)

# Width of an arrival-delay histogram bucket, in minutes.
HISTOGRAM_BUCKET_MINUTES = 15
# Length of the worst-airport list.
WORST_AIRPORTS = 10


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """All delivered flight rows: headers, repeats and unreadable lines included."""
    return inputs.flights(spark, data_dir).agg(F.count(F.lit(1)).alias("n_rows"))


def arr_delay_sum_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late arrival minutes per origin airport."""
    return delays.late_total_by(inputs.flights(spark, data_dir), "origin")


def dep_delay_sum_by_dest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late departure minutes per destination airport."""
    return delays.late_total_by(
        inputs.flights(spark, data_dir), "dest", delays.departure_delay()
    )


def arr_delay_sum_by_dest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late arrival minutes per destination airport."""
    return delays.late_total_by(inputs.flights(spark, data_dir), "dest")


def flight_count_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights with a known arrival delay per origin, late or not."""
    return delays.known_count_by(inputs.flights(spark, data_dir), "origin")


def avg_delay_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncated mean late minutes per origin over all known delays; never-late origins absent."""
    return delays.late_mean_by(inputs.flights(spark, data_dir), "origin")


def delay_sum_by_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delay per aircraft with negative delays counted as 0."""
    return delays.clamped_total_by(inputs.flights(spark, data_dir), "tail_num")


def flight_count_by_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights with a known arrival delay per aircraft."""
    return delays.known_count_by(inputs.flights(spark, data_dir), "tail_num")


def avg_delay_by_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncated mean clamped arrival delay per aircraft; never-late aircraft show 0."""
    return delays.clamped_mean_by(inputs.flights(spark, data_dir), "tail_num")


def join_sum_and_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-minute total with the known-delay count per origin, for origins that were late."""
    return delays.late_sum_and_count_by(inputs.flights(spark, data_dir), "origin")


def carrier_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier: known-delay flights, late minutes and the truncated mean."""
    return delays.delay_summary_by(inputs.flights(spark, data_dir), "carrier")


def route_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (origin, dest) route: known-delay flights, late minutes and the truncated mean."""
    return delays.delay_summary_by(inputs.flights(spark, data_dir), ["origin", "dest"])


def monthly_origin_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flight month and origin: known-delay flights, late minutes and truncated mean."""
    f = inputs.flights(spark, data_dir).where(is_digits("month"))
    f = f.withColumn("month", F.trim("month").try_cast("int"))
    return delays.delay_summary_by(f, ["month", "origin"])


def monthly_report_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each delivery changes the monthly figure of an origin.

    The report is published again after every delivery, from all rows received
    up to then. One row per delivery, month and origin with new known delays;
    ``change`` is NULL at the first publication. Rows are summed per delivery
    first, so the running totals see one row per delivery.
    """
    f = inputs.flights(spark, data_dir).where(is_digits("month"))
    f = f.withColumn("month", F.trim("month").try_cast("int"))
    new = delays.delay_summary_by(f, ["received_at", "month", "origin"])
    in_order = Window.partitionBy("month", "origin").orderBy("received_at")
    return (
        new.withColumnRenamed("n_flights", "n_new")
        .withColumn("n_flights", F.sum("n_new").over(in_order))
        .withColumn("avg_delay", integer_divide(F.sum("total_delay").over(in_order), "n_flights"))
        .withColumn("change", F.col("avg_delay") - F.lag("avg_delay").over(in_order))
        .select("received_at", "month", "origin", "n_new", "n_flights", "avg_delay", "change")
    )


def daily_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flight date: known-delay flights, late minutes and the truncated mean."""
    f = inputs.flights(spark, data_dir).withColumn("flight_date", flight_date())
    return delays.delay_summary_by(f.where(F.col("flight_date").isNotNull()), "flight_date")


def delay_by_departure_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scheduled departure hour: known departure delays and truncated mean late minutes."""
    f = inputs.flights(spark, data_dir).where(is_digits("crs_dep_time"))
    hhmm = F.trim("crs_dep_time").try_cast("int")
    f = f.withColumn("hour", integer_divide(hhmm, F.lit(100)).cast("int"))
    return delays.delay_summary_by(f.where(F.col("hour").isNotNull()), "hour", delays.departure_delay())


def arr_delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known arrival delays counted in 15-minute buckets (``-1`` falls in ``-15``)."""
    w = HISTOGRAM_BUCKET_MINUTES
    d = strict_int("arr_delay")
    return (
        inputs.flights(spark, data_dir)
        .select((F.floor(d / F.lit(w)) * w).cast("int").alias("bucket_start"))
        .where(F.col("bucket_start").isNotNull())
        .groupBy("bucket_start")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def dest_delay_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load check, then late departure and arrival minutes per destination.

    The load check logs the first five flight and airport lines in file order
    and the number of delivered flight rows, as an operator would look at a
    delivery before trusting the totals.
    """
    flights = inputs.flights(spark, data_dir)
    airports = inputs.airport_lines(spark, data_dir)
    first_flights = flights.orderBy("src_file", "line_no").limit(5).collect()
    first_airports = airports.orderBy("line_no").limit(5).collect()
    n_rows = flights.count()
    log.info("first flight lines: %s", first_flights)
    log.info("first airport lines: %s", first_airports)
    log.info("delivered flight rows: %d", n_rows)
    return delays.late_totals_both_by(flights, "dest")


def _named_by_airport(report: DataFrame, code: str, airport_lines: DataFrame) -> DataFrame:
    """Replace a code column by the airport name of every lookup line listing it."""
    names = airport_names(airport_lines)
    return report.join(names, report[code] == names["iata"])


def airport_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncated mean late minutes per origin, named by the airport lookup; saved as a table.

    Origins without a lookup line drop out; a code listed on two lines appears
    under both names. The means are aggregated before the join, so the join
    sees one row per origin.
    """
    means = delays.late_mean_by(inputs.flights(spark, data_dir), "origin")
    report = _named_by_airport(means, "origin", inputs.airport_lines(spark, data_dir))
    report = report.select("airport", "avg_delay")
    return overwrite_table(report, "airport_delay_report", inputs.FLIGHT_DATABASE)


def worst_airports_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten airports of the delay report with the highest means, ranked 1 to 10.

    Ties are broken by airport name, then code. ``orderBy`` + ``limit`` plans
    as a top-k: each task keeps only its best ten rows.
    """
    means = delays.late_mean_by(inputs.flights(spark, data_dir), "origin")
    report = _named_by_airport(means, "origin", inputs.airport_lines(spark, data_dir))
    keys = [F.desc("avg_delay"), F.asc_nulls_last("airport"), F.asc_nulls_last("iata")]
    top = report.orderBy(*keys).limit(WORST_AIRPORTS)
    # Ten rows at most: the rank window runs over the top-k result only.
    order = Window.orderBy(*keys)
    ranked = top.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.select("rank", "iata", "airport", "avg_delay")


def dest_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport names with total late arrival and late departure minutes at that destination."""
    totals = delays.late_totals_both_by(inputs.flights(spark, data_dir), "dest")
    report = _named_by_airport(totals, "dest", inputs.airport_lines(spark, data_dir))
    return report.select(
        "airport",
        F.col("arr_delay_total").alias("arr_total"),
        F.col("dep_delay_total").alias("dep_total"),
    )
