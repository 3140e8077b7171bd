"""Named inputs of the jobs: the delivered tables read from one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.sources.flights import flight_lines
from tarmac.sources.tables import read_table

# Names of the delivered tables inside a data folder.
FLIGHT_ROWS = "ontime_rows"
AIRPORT_LINES = "airport_lines"
PLANE_LINES = "plane_lines"
EMPLOYEE_STAGE = "employee_stage"
WORD_LISTS = "word_lists"
MATRIX_ROWS = "matrix_rows"
VECTOR_PAIRS = "vector_pairs"

# Database that receives the tables the load and report jobs write.
FLIGHT_DATABASE = "flight_data"
# Database of the staff table.
STAFF_DATABASE = "staff"


def flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered flight lines with the positional field names."""
    return flight_lines(read_table(spark, data_dir, FLIGHT_ROWS))


def airport_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, AIRPORT_LINES)


def plane_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PLANE_LINES)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)
