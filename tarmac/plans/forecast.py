"""Forecast of a flight's arrival delay at take-off, learned from earlier months."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.parsing import is_digits, strict_int
from tarmac.operators.delays import arrival_delay
from tarmac.plans import inputs

LAST_TRAINING_MONTH = 9
# Minutes and miles beyond these are misreadings; they are cut so that one cannot bend the fit.
MOST_DELAY, MOST_TAXI, MOST_MILES = 1440, 180, 6000


def _within(value: Column, low: int, high: int) -> Column:
    """``value`` cut to the range; NULL stays NULL."""
    return F.when(value < low, F.lit(low)).when(value > high, F.lit(high)).otherwise(value)


def takeoff_features() -> dict[str, Column]:
    """What is known at take-off, as numbers that are never NULL."""

    def known(field: str, low: int, high: int) -> Column:
        return F.coalesce(_within(strict_int(field), low, high), F.lit(0)).cast("double")

    late = known("dep_delay", -60, MOST_DELAY)
    taxi = known("taxi_out", 0, MOST_TAXI)
    return {
        "late": late,
        "very_late": F.greatest(late - 15, F.lit(0.0)),
        "taxi": taxi,
        "taxi_unknown": (taxi == 0).cast("double"),
        "miles": known("distance", 0, MOST_MILES),
        "hour": F.floor(known("crs_dep_time", 0, 2359) / 100).cast("double"),
    }


def fitted_delay(flights: DataFrame) -> Column:
    """The least-squares line for the arrival delay over the take-off features of ``flights``.

    One pass of sums over all flights. Without any flight that has a known
    arrival delay, the forecast is the departure delay.
    """
    features = takeoff_features()
    label = _within(arrival_delay(), -MOST_DELAY, MOST_DELAY).cast("double").alias("label")
    known = flights.select(label, *(c.alias(n) for n, c in features.items())).where("label IS NOT NULL")
    if known.isEmpty():
        return features["late"]
    table = VectorAssembler(inputCols=list(features), outputCol="features").transform(known)
    model = LinearRegression(solver="normal", regParam=1e-6).fit(table.select("features", "label"))
    forecast = F.lit(float(model.intercept))
    for weight, column in zip(model.coefficients.toArray().tolist(), features.values()):
        forecast = forecast + F.lit(weight) * column
    return forecast


def arrival_delay_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast for every line of the later months with a known departure delay, beside the actual delay."""
    flights = inputs.flights(spark, data_dir).where(is_digits("month")).withColumn("month", F.trim("month").try_cast("int"))
    forecast = fitted_delay(flights.where(F.col("month").between(1, LAST_TRAINING_MONTH)))
    later = flights.where(F.col("month").between(LAST_TRAINING_MONTH + 1, 12) & strict_int("dep_delay").isNotNull())
    return later.select("src_file", "line_no", arrival_delay().alias("arr_delay"), forecast.alias("forecast")).dropDuplicates(["src_file", "line_no"])
