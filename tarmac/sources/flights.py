"""The airline on-time record layout and readers for delivered flight files.

A delivered flight record has 29 text fields in a fixed order. Fields are taken
by position, never by the header text, because the first line of every monthly
file is a header and files from different feeds name their columns differently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.parsing import is_digits, is_readable_or_missing, strict_int

# The 29 fields of the public on-time layout, in file order (position 0 to 28).
FLIGHT_FIELDS = (
    "year", "month", "day_of_month", "day_of_week", "dep_time", "crs_dep_time",
    "arr_time", "crs_arr_time", "carrier", "flight_num", "tail_num",
    "actual_elapsed", "crs_elapsed", "air_time", "arr_delay", "dep_delay",
    "origin", "dest", "distance", "taxi_in", "taxi_out", "cancelled",
    "cancellation_code", "diverted", "carrier_delay", "weather_delay",
    "nas_delay", "security_delay", "late_aircraft_delay",
)
# Fields that stay text in the typed table; every other field is a whole number.
TEXT_FIELDS = frozenset({"carrier", "tail_num", "origin", "dest", "cancellation_code"})
# Columns that describe the delivery of a line rather than the flight.
DELIVERY_COLUMNS = ("src_file", "line_no", "received_at")
# Arrival order of delivered lines.
ARRIVAL_ORDER = ("received_at", "src_file", "line_no")

FLIGHT_TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in FLIGHT_FIELDS])


def flight_lines(delivered: DataFrame) -> DataFrame:
    """Name a delivered flight table by position.

    ``delivered`` holds the three delivery columns (file, line number, arrival
    time) followed by the 29 flight fields as text, whatever their names.
    Unused columns are pruned by the optimizer, so only the fields a query
    touches are read from storage.
    """
    names = DELIVERY_COLUMNS + FLIGHT_FIELDS
    cols = delivered.columns
    if len(cols) < len(names):
        raise ValueError(f"a delivered flight table needs {len(names)} columns, got {len(cols)}")
    return delivered.select(*[delivered[cols[i]].alias(n) for i, n in enumerate(names)])


def record_key() -> list[Column]:
    """Two 64-bit hashes that stand for all 29 fields, to tell equal records without moving them.

    NULL marks are hashed along, as a hash passes over NULL values. Among a
    billion different records the odds that any two share both are below
    one in 10 ** 20.
    """
    fields = [F.col(c) for c in FLIGHT_FIELDS]
    missing = [c.isNull() for c in fields]
    return [F.xxhash64(*fields, *missing).alias("_key"), F.xxhash64(*missing, *fields).alias("_key_2")]


def scan_flight_csv(spark: SparkSession, path: str) -> DataFrame:
    """The 29 text fields of headerless on-time CSV files.

    Every field is read as text, so junk never fails the scan; parsing happens
    in expressions. Spaces are kept. An unquoted empty field and a missing
    trailing field are NULL, a quoted empty field (``""``) is the empty string.
    """
    return (
        spark.read.schema(FLIGHT_TEXT_SCHEMA)
        .option("header", False)
        .option("mode", "PERMISSIVE")
        .option("escape", '"')  # a quote inside a quoted field is doubled
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        # NUL never occurs in text fields; with it as the NULL marker, an unquoted
        # empty field is still NULL while a quoted empty field stays "".
        .option("nullValue", "\u0000")
        .csv(path)
    )


def read_flight_csv(spark: SparkSession, path: str) -> DataFrame:
    """On-time CSV files (see ``scan_flight_csv``) as delivered flight lines.

    ``src_file`` is the file name and ``received_at`` the file's modification
    time; ``line_no`` is NULL, as numbering lines takes a second pass (see
    ``numbered``).
    """
    return scan_flight_csv(spark, path).select(
        F.col("_metadata.file_name").alias("src_file"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        *FLIGHT_FIELDS,
    )


def reject_reason() -> Column:
    """Why a delivered line cannot be loaded, or NULL when it can.

    ``header`` when the year is not digits; ``bad_arr_delay`` when the arrival
    delay is neither a whole number nor missing; ``bad_dep_delay`` likewise for
    the departure delay.
    """
    return (
        F.when(~is_digits("year"), F.lit("header"))
        .when(~is_readable_or_missing("arr_delay"), F.lit("bad_arr_delay"))
        .when(~is_readable_or_missing("dep_delay"), F.lit("bad_dep_delay"))
    )


def typed_flight_columns() -> list[Column]:
    """Delivery columns plus the 29 fields, whole-number fields parsed strictly."""
    out = [F.col(c) for c in DELIVERY_COLUMNS]
    for name in FLIGHT_FIELDS:
        out.append(F.col(name) if name in TEXT_FIELDS else strict_int(name).alias(name))
    return out


def typed_flights(lines: DataFrame) -> DataFrame:
    """The loadable lines of a named flight table as typed records (rejects left out)."""
    return lines.where(reject_reason().isNull()).select(*typed_flight_columns())


def flight_date(year: str = "year", month: str = "month", day: str = "day_of_month") -> Column:
    """The flight date when year, month and day, trimmed, are digits naming a real date.

    Other rows (header lines, truncated lines, impossible dates) give NULL.
    """
    ok = is_digits(year) & is_digits(month) & is_digits(day)
    parts = [F.trim(F.col(c)).try_cast("int") for c in (year, month, day)]
    zero = F.lit(0)
    return F.when(ok, F.try_make_timestamp_ntz(*parts, zero, zero, zero).cast("date"))
