"""Line-level views of the delivered files: filters, casts, splits and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.functions import parsing
from tarmac.operators import records
from tarmac.plans import inputs
from tarmac.sources.flights import DELIVERY_COLUMNS
from tarmac.sources.text import tag_lines

# Names of the staged staff columns, by position.
STAFF_COLUMNS = ("id", "name", "age", "gender")


def filter_delayed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight rows whose arrival delay is known and above 0."""
    return records.filter_delayed(inputs.flights(spark, data_dir))


def drop_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight rows whose arrival delay text is not exactly ``NA``."""
    kept = records.drop_sentinel(inputs.flights(spark, data_dir))
    return kept.select("src_file", "line_no", "origin", "arr_delay")


def numeric_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delay text read as INT and DOUBLE, flagged missing or unreadable."""
    return records.numeric_casts(inputs.flights(spark, data_dir))


def clamp_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known arrival delays with negatives replaced by 0."""
    return records.clamp_delays(inputs.flights(spark, data_dir))


def integer_divide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known arrival delays in whole hours, truncated toward zero."""
    return records.delay_hours(inputs.flights(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five flight lines in file order, with delays and airports as delivered."""
    return records.preview(
        inputs.flights(spark, data_dir),
        ["src_file", "line_no", "received_at"],
        ["src_file", "line_no", "arr_delay", "dep_delay", "origin", "dest"],
    )


def positional_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight fields 16 (origin) and 14 (arrival delay text), picked by position."""
    raw = inputs.table(spark, data_dir, inputs.FLIGHT_ROWS)
    return records.project_positions(
        raw, {"origin": 16, "arr_delay_text": 14}, offset=len(DELIVERY_COLUMNS)
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged staff records with columns named id, name, age, gender by position."""
    return records.rename_by_position(
        inputs.table(spark, data_dir, inputs.EMPLOYEE_STAGE), STAFF_COLUMNS
    )


def text_line_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport and registry files as plain lines, headers and empty lines included."""
    airports = tag_lines(inputs.airport_lines(spark, data_dir), "airport")
    planes = tag_lines(inputs.plane_lines(spark, data_dir), "plane", src_file="src_file")
    return airports.unionByName(planes)


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry lines split at every comma, trailing empty fields dropped."""
    return records.split_lines(inputs.plane_lines(spark, data_dir), ["src_file", "line_no"])


def strip_outer_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """First naive field of each airport line with one outer quote removed per side."""
    lines = inputs.airport_lines(spark, data_dir)
    raw = parsing.first_naive_field("line")
    return lines.select("line_no", raw.alias("raw"), parsing.strip_outer_quotes(raw).alias("stripped"))


def drop_short_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry lines with more than one field after the naive split."""
    return records.drop_short_records(inputs.plane_lines(spark, data_dir), ["src_file", "line_no"])
