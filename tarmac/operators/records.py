"""Row-level operators over flight lines: filters, projections, casts and previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.parsing import MISSING_TEXT, SIGNED_DIGITS, naive_split, strict_int
from tarmac.functions.scalars import clamp_non_negative, integer_divide


def filter_delayed(flights: DataFrame) -> DataFrame:
    """Rows whose arrival delay is known and above 0, with the delay as ``arr_delay_min``."""
    return (
        flights.select(
            "src_file", "line_no", "origin", "dest", "tail_num",
            strict_int("arr_delay").alias("arr_delay_min"),
        )
        .where(F.col("arr_delay_min") > 0)
    )


def drop_sentinel(flights: DataFrame, column: str = "arr_delay", sentinel: str = MISSING_TEXT) -> DataFrame:
    """Rows whose field is not exactly the sentinel text (case-sensitive, untrimmed; NULL stays)."""
    return flights.where(F.col(column).isNull() | (F.col(column) != sentinel))


def numeric_casts(flights: DataFrame, column: str = "arr_delay") -> DataFrame:
    """The delay text as INT and DOUBLE, with flags for missing and unreadable text."""
    t = F.trim(F.col(column))
    as_int = F.when(t.rlike(SIGNED_DIGITS), t.try_cast("int"))
    missing = F.col(column).isNull() | (t == "") | (F.col(column) == MISSING_TEXT)
    return flights.select(
        "src_file",
        "line_no",
        F.col(column).alias("arr_delay"),
        as_int.alias("delay_int"),
        as_int.cast("double").alias("delay_double"),
        missing.alias("is_missing"),
        (as_int.isNull() & ~missing).alias("is_junk"),
    )


def clamp_delays(flights: DataFrame) -> DataFrame:
    """Known arrival delays with negatives replaced by 0 in ``clamped``."""
    return (
        flights.select("src_file", "line_no", strict_int("arr_delay").alias("arr_delay"))
        .where(F.col("arr_delay").isNotNull())
        .select("src_file", "line_no", "arr_delay", clamp_non_negative("arr_delay").alias("clamped"))
    )


def delay_hours(flights: DataFrame, minutes_per_hour: int = 60) -> DataFrame:
    """Known arrival delays with whole hours, truncated toward zero, in ``quotient``."""
    return (
        flights.select("src_file", "line_no", strict_int("arr_delay").alias("arr_delay"))
        .where(F.col("arr_delay").isNotNull())
        .select(
            "src_file",
            "line_no",
            "arr_delay",
            integer_divide("arr_delay", F.lit(minutes_per_hour)).cast("int").alias("quotient"),
        )
    )


def preview(df: DataFrame, order: Sequence[str], columns: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in the given order (a top-n, not a full sort)."""
    return df.orderBy(*order).limit(n).select(*columns)


def project_positions(df: DataFrame, positions: dict[str, int], offset: int = 0) -> DataFrame:
    """Pick columns by position (``offset`` skips leading columns) and name them."""
    cols = df.columns
    return df.select(*[df[cols[offset + i]].alias(name) for name, i in positions.items()])


def rename_by_position(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Name the columns in order; the count must match."""
    return df.toDF(*names)


def split_lines(lines: DataFrame, keys: Sequence[str], line: str = "line") -> DataFrame:
    """Naive comma split of each line: ``fields``, ``n_fields`` and ``last_field``."""
    fields = naive_split(line)
    return lines.select(*keys, fields.alias("fields")).select(
        *keys,
        "fields",
        F.size("fields").alias("n_fields"),
        F.get(F.col("fields"), F.size("fields") - 1).alias("last_field"),
    )


def drop_short_records(lines: DataFrame, keys: Sequence[str], line: str = "line") -> DataFrame:
    """Lines with more than one field after the naive split, unchanged, with ``n_fields``."""
    return (
        lines.select(*keys, line, F.size(naive_split(line)).alias("n_fields"))
        .where(F.col("n_fields") > 1)
    )
