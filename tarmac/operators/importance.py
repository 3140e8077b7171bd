"""Importance of airports in the route network, as the long-run share of random travel steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.lineage import cut_lineage

# Chance that a traveller takes a flight instead of moving to any airport.
FLY = 0.85
# Allowed relative error of the smallest importance.
TOLERANCE = 5e-4


def importance(legs: DataFrame, fly: float = FLY, tolerance: float = TOLERANCE) -> DataFrame:
    """``(airport, importance)`` from flight counts per directed leg ``(src, dst, n)``.

    Every step sends each airport's importance along its legs; whatever does
    not fly is spread evenly. A step shrinks the distance to the result by
    ``fly`` at least, so the size of the last change bounds what is left, and
    steps end when that is below ``tolerance`` of the least possible
    importance. Steps work on one row per leg, however many flights there are,
    and each is written to the checkpoint folder.
    """
    legs = cut_lineage(legs)
    leaving = legs.groupBy("src").agg(F.sum("n").alias("total"))
    shares = cut_lineage(legs.join(leaving, "src").select("src", "dst", (F.col("n") / F.col("total")).alias("share")))
    airports = legs.select(F.explode(F.array("src", "dst")).alias("airport")).distinct()
    n = airports.count()
    if not n:
        return airports.withColumn("importance", F.lit(0.0))
    state = cut_lineage(airports.withColumn("importance", F.lit(1.0 / n)))
    while True:
        flown = shares.join(state, F.col("src") == F.col("airport")).groupBy(F.col("dst").alias("airport")).agg(
            F.sum(F.col("share") * F.col("importance")).alias("flown")
        )
        step = cut_lineage(state.join(flown, "airport", "left").select("airport", F.col("importance").alias("before"), F.coalesce("flown", F.lit(0.0)).alias("flown")))
        spread = (1 - fly * step.agg(F.sum("flown")).first()[0]) / n
        now = F.lit(fly) * F.col("flown") + F.lit(spread)
        change = step.agg(F.sum(F.abs(now - F.col("before")))).first()[0]
        state = step.select("airport", now.alias("importance"))
        if change * fly / (1 - fly) <= tolerance * (1 - fly) / n:
            return state
