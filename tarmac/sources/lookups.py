"""Parsers for the airport lookup file and the aircraft registry.

Both arrive as text lines. The airport file quotes its fields (names may hold
commas and doubled quotes); registry lines are ragged: some hold only the tail
number, some a tail number followed by empty fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.parsing import csv_fields, is_digits

# Airport file fields in order (position 0 to 6).
AIRPORT_FIELDS = ("iata", "airport", "city", "state", "country", "lat", "lon")
# Registry fields in order (position 0 to 8); position 8 is the build year.
PLANE_FIELDS = (
    "tail_num", "owner_type", "manufacturer", "issue_date", "model", "status",
    "aircraft_type", "engine_type", "build_year",
)
# First field of the header lines.
AIRPORT_HEADER_KEY = "iata"
PLANE_HEADER_KEY = "tailnum"
# Ages are measured in this year, as the on-time data covers 2008.
AGE_YEAR = 2008


def _field(fields: Column, i: int) -> Column:
    return F.get(fields, i)


def airport_names(airport_lines: DataFrame, line: str = "line") -> DataFrame:
    """``(iata, airport)`` for every non-empty airport line, both unquoted.

    Every line counts: a code listed on two lines gives two rows, and the
    header line stays (its code never matches a flight).
    """
    fields = csv_fields(F.col(line))
    return (
        airport_lines.where(F.col(line) != "")
        .select(fields.alias("_f"))
        .select(_field(F.col("_f"), 0).alias("iata"), _field(F.col("_f"), 1).alias("airport"))
    )


def listed_airport_codes(airport_lines: DataFrame, line: str = "line") -> DataFrame:
    """Distinct codes in the first field of the non-empty airport lines (untrimmed)."""
    return airport_names(airport_lines, line).select("iata").distinct()


def parse_airports(airport_lines: DataFrame, keys: Sequence[str] = ("line_no",)) -> DataFrame:
    """Typed airport lookup: one row per line except empty lines and the header.

    ``keys`` are the columns that tell where a line comes from. Text fields are kept untrimmed; ``lat`` and ``lon`` are trimmed and read as
    doubles, NULL when empty, missing or not a number.
    """
    f = F.col("_f")

    def coord(i: int) -> Column:
        return F.trim(_field(f, i)).try_cast("double")

    return (
        airport_lines.where(F.col("line") != "")
        .select(*keys, csv_fields("line").alias("_f"))
        .where(F.coalesce(_field(f, 0) != AIRPORT_HEADER_KEY, F.lit(True)))
        .select(
            *keys,
            *[_field(f, i).alias(n) for i, n in enumerate(AIRPORT_FIELDS[:5])],
            coord(5).alias("lat"),
            coord(6).alias("lon"),
        )
    )


def build_year(fields: Column) -> Column:
    """Field 8 as an INT when, trimmed, it is digits; ``None``, empty or absent give NULL."""
    y = _field(fields, 8)
    return F.when(is_digits(y), F.trim(y).try_cast("int"))


def parse_planes(plane_lines: DataFrame) -> DataFrame:
    """Typed aircraft registry: one row per line except the header lines.

    Absent fields are NULL and empty fields stay empty; ``build_year`` is NULL
    unless field 8 is a number. Repeated lines give repeated rows.
    """
    f = F.col("_f")
    return (
        plane_lines.select("src_file", "line_no", csv_fields("line").alias("_f"))
        .where(F.coalesce(_field(f, 0) != PLANE_HEADER_KEY, F.lit(True)))
        .select(
            "src_file",
            "line_no",
            *[_field(f, i).alias(n) for i, n in enumerate(PLANE_FIELDS[:8])],
            build_year(f).alias("build_year"),
        )
    )


def plane_ages(plane_lines: DataFrame, as_of_year: int = AGE_YEAR) -> DataFrame:
    """``(tail_num, age)`` for every registry line that has a build year.

    ``age = as_of_year - build_year``, without validating the year, so ``0000``
    gives 2008 and later years give negative ages. Header lines, one-field lines
    and ``None`` years give nothing.
    """
    f = F.col("_f")
    return (
        plane_lines.select(csv_fields("line").alias("_f"))
        .select(_field(f, 0).alias("tail_num"), build_year(f).alias("_y"))
        .where(F.col("_y").isNotNull())
        .select("tail_num", (F.lit(as_of_year) - F.col("_y")).cast("int").alias("age"))
    )


def read_airport_file(spark: SparkSession, path: str) -> DataFrame:
    """``(iata, airport)`` from airport files read as text, one record per line.

    The quote-aware split keeps names such as ``"Charlie, Regional"`` whole and
    turns ``""`` into one quote; empty lines are skipped and the header line is
    kept (its code never matches a flight).
    """
    return airport_names(spark.read.text(path), line="value")


def read_plane_file(spark: SparkSession, path: str) -> DataFrame:
    """``(tail_num, build_year)`` from registry files read as text, one record per line.

    Lines holding only a tail number, or a tail number followed by empty
    fields, give a NULL build year, as do ``None`` and other non-numeric years.
    Header lines are left out.
    """
    f = F.col("_f")
    return (
        spark.read.text(path)
        .select(csv_fields("value").alias("_f"))
        .where(F.coalesce(_field(f, 0) != PLANE_HEADER_KEY, F.lit(True)))
        .select(_field(f, 0).alias("tail_num"), build_year(f).alias("build_year"))
    )
