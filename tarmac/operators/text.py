"""Text-column clean-up and totals: string counts and lengths, upper-casing, defaults."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.scalars import null_flags, upper_or_null


def string_totals_by(df: DataFrame, key: str, text: str) -> DataFrame:
    """Per key: number of non-NULL strings and their total length in code points.

    Nothing is trimmed or normalised; an emoji or a combining mark is one code
    point. Keys whose strings are all NULL give ``(0, 0)``.
    """
    return df.groupBy(key).agg(
        F.count(text).alias("n_strings"),
        F.coalesce(F.sum(F.length(text)), F.lit(0)).cast("bigint").alias("total_length"),
    )


def upper_words(df: DataFrame, key: str, text: str) -> DataFrame:
    """``(key, upper_text)``: the text upper-cased, NULL for NULL or blank text."""
    return df.select(key, upper_or_null(text).alias("upper_text"))


def word_presence(df: DataFrame, key: str, text: str, default: str = "default") -> DataFrame:
    """``(key, is_empty, is_defined, filled)`` for the upper-cased text."""
    flags = null_flags(upper_or_null(text), default)
    return df.select(key, *[c.alias(n) for n, c in flags.items()])
