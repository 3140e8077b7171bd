"""Aircraft age against delay: the registry joined to per-aircraft mean delays.

A point is one pair of an aircraft's truncated mean clamped delay and one
registry line with a build year for the same tail number. Means are aggregated
per aircraft before the join, so the join sees one row per aircraft on the
flight side however many flights an aircraft made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import correlation, delays
from tarmac.plans import inputs
from tarmac.sources.lookups import plane_ages


def _points(spark: SparkSession, data_dir: str, keys: tuple[str, ...] = ("tail_num",)) -> DataFrame:
    means = delays.clamped_mean_by(inputs.flights(spark, data_dir), list(keys))
    ages = plane_ages(inputs.plane_lines(spark, data_dir))
    return means.join(ages, "tail_num")


def plane_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aircraft age in 2008 for every registry line with a build year."""
    return plane_ages(inputs.plane_lines(spark, data_dir))


def plane_delay_with_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(tail_num, avg_delay, age)`` for aircraft present on both sides."""
    return _points(spark, data_dir).select("tail_num", "avg_delay", "age")


def delay_age_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of aircraft age with truncated mean delay, one point per pair, unweighted."""
    return correlation.pearson(_points(spark, data_dir), "avg_delay", "age")


def delay_age_correlation_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of age with mean delay computed from each carrier's own flights."""
    points = _points(spark, data_dir, ("carrier", "tail_num"))
    return correlation.pearson(points, "avg_delay", "age", keys=["carrier"])


def delay_age_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of mean delay against age over the correlation's points."""
    return correlation.linear_fit(_points(spark, data_dir), "age", "avg_delay")


def spearman_delay_age_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank correlation of age with mean delay (tied values share their average rank)."""
    return correlation.spearman(_points(spark, data_dir), "avg_delay", "age")


def delay_by_plane_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per age: number of points and the mean of their truncated mean delays."""
    return (
        _points(spark, data_dir)
        .groupBy("age")
        .agg(
            F.count(F.lit(1)).alias("n_planes"),
            F.avg(F.col("avg_delay").cast("double")).alias("avg_delay"),
        )
    )
