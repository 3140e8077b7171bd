"""Load jobs: delivered lines into typed tables, and the staff table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.parsing import csv_fields, strict_int
from tarmac.operators.quality import first_delivered_copies
from tarmac.plans import incremental, inputs
from tarmac.plans.line_ops import STAFF_COLUMNS
from tarmac.sources.flights import flight_date, reject_reason, typed_flights
from tarmac.sources.lookups import build_year, parse_airports, parse_planes
from tarmac.sources.tables import overwrite_table, scratch_path

# Files loaded per batch by the incremental flight load.
FILES_PER_BATCH = 4


def flight_records_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed flight table, partitioned by year and month, plus a reject table.

    Header lines and lines with an unreadable delay go to ``flight_rejects``
    with their file, line and reason. A rerun replaces both tables.
    """
    lines = inputs.flights(spark, data_dir)
    typed = typed_flights(lines)
    rejects = lines.select(
        "src_file", "line_no", reject_reason().alias("reason")
    ).where(F.col("reason").isNotNull())
    overwrite_table(rejects, "flight_rejects", inputs.FLIGHT_DATABASE)
    return overwrite_table(typed, "flights", inputs.FLIGHT_DATABASE, partition_by=("year", "month"))


def airport_lookup_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed airport lookup table (empty lines and the header left out)."""
    airports = parse_airports(inputs.airport_lines(spark, data_dir))
    return overwrite_table(airports, "airports", inputs.FLIGHT_DATABASE)


def plane_registry_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed aircraft registry table with a nullable build year."""
    planes = parse_planes(inputs.plane_lines(spark, data_dir))
    return overwrite_table(planes, "planes", inputs.FLIGHT_DATABASE)


def _first_lines(lines: DataFrame, key: str, *fields: Column) -> DataFrame:
    """Fields of the first lookup line (by file and line number) with each non-empty key, the first CSV field."""
    order = [c for c in ("src_file", "line_no") if c in lines.columns]
    parsed = lines.select(*order, csv_fields("line").alias("_f")).select(*order, F.get("_f", F.lit(0)).alias(key), *fields)
    names = parsed.columns[len(order) + 1 :]
    return parsed.where(F.col(key) != "").groupBy(key).agg(F.min_by(F.struct(*names), F.struct(*order)).alias("_line")).select(key, *(f"_line.{n}" for n in names))


def flight_detail_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flight once with its airports' names and its aircraft's maker and build year, saved as a table.

    Flights keep the place of their first delivered copy. Lookups hold one row
    per code or tail number before the joins, so no flight is repeated; one
    without a lookup line keeps NULLs.
    """
    flights = first_delivered_copies(inputs.flights(spark, data_dir)).select(
        "src_file", "line_no", flight_date().alias("flight_date"), "carrier", "tail_num", "origin", "dest",
        strict_int("dep_delay").alias("dep_delay"), strict_int("arr_delay").alias("arr_delay"),
    )
    names = lambda code, name: _first_lines(inputs.airport_lines(spark, data_dir), code, F.get("_f", F.lit(1)).alias(name))
    planes = _first_lines(
        inputs.plane_lines(spark, data_dir), "tail_num", F.get("_f", F.lit(2)).alias("manufacturer"), build_year(F.col("_f")).alias("build_year")
    )
    detail = (
        flights.join(names("origin", "origin_name"), "origin", "left").join(names("dest", "dest_name"), "dest", "left").join(planes, "tail_num", "left")
        .select(
            "src_file", "line_no", "flight_date", "carrier", "tail_num", "origin", "origin_name", "dest", "dest_name",
            "dep_delay", "arr_delay", "manufacturer", "build_year",
        )
    )
    return overwrite_table(detail, "flight_detail", inputs.FLIGHT_DATABASE)


def managed_table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create or replace the managed ``employee`` table from the staged staff records.

    Values are copied unchanged; schema and rows are replaced on every run.
    """
    staged = inputs.table(spark, data_dir, inputs.EMPLOYEE_STAGE).toDF(*STAFF_COLUMNS)
    return overwrite_table(staged, "employee", inputs.STAFF_DATABASE)


def flight_ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental flight load that stops after its first batch and resumes from the ledger.

    The final table holds each valid delivered line exactly once.
    """
    lines = inputs.flights(spark, data_dir)
    base = scratch_path(spark, "flight_ingest_resume")
    paths = incremental.LoadPaths(f"{base}/flights", f"{base}/rejects", f"{base}/ledger")
    incremental.load_pending(lines, paths, FILES_PER_BATCH, max_batches=1)
    incremental.load_pending(lines, paths, FILES_PER_BATCH)
    return incremental.read_loaded(spark, paths)
