"""Approximate per-key distributions with bounded-memory sketches.

Both sketches merge partial states from every task, so a hot key is summarised
inside each task before the shuffle and never gathered as raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_quantiles_by(
    df: DataFrame, key: str, value: Column, probs: tuple[float, ...], names: tuple[str, ...]
) -> DataFrame:
    """Exact row count and approximate quantiles of ``value`` per key (NULL values skipped)."""
    return (
        df.select(key, value.alias("_v"))
        .where(F.col("_v").isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("n_flights"),
            F.percentile_approx("_v", list(probs), QUANTILE_ACCURACY).alias("_q"),
        )
        .select(key, "n_flights", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
    )


def approx_distinct_by(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Exact row count and approximate distinct count of ``value`` per key."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(value, DISTINCT_RSD).alias(name),
    )
