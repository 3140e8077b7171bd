"""Data-quality checks over delivered flight lines and the lookup files.

All checks are aggregations or equi-joins (anti-joins against the lookup keys);
none collects a group or pairs rows within a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.parsing import csv_fields, is_digits
from tarmac.sources.flights import ARRIVAL_ORDER, DELIVERY_COLUMNS, FLIGHT_FIELDS, record_key, reject_reason
from tarmac.sources.lookups import PLANE_HEADER_KEY, build_year


def reject_counts(flights: DataFrame) -> DataFrame:
    """Rejected lines per ``(src_file, reason)``: header, bad arrival or departure delay."""
    return (
        flights.select("src_file", reject_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("src_file", "reason")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def repeated_records(flights: DataFrame) -> DataFrame:
    """Flight records (all 29 fields equal, NULL equal to NULL) delivered more than once.

    ``n_copies`` counts the rows and ``n_lines`` the distinct ``(src_file,
    line_no)`` among them, so a reloaded line shows ``n_lines`` below
    ``n_copies``. Header lines are left out.

    Only records whose key occurs again are grouped, and only the fields
    returned travel with the key.
    The distinct line count is computed from a pre-aggregation on
    ``(record, src_file, line_no)``: repeated copies of one line fold into one
    row in the map-side combine before anything is shuffled by record.
    """
    shown = ["year", "month", "day_of_month", "carrier", "flight_num", "tail_num", "origin", "dest", "crs_dep_time"]
    record = ["_key", "_key_2", *shown]
    lines = flights.where(is_digits("year")).select(*record_key(), *shown, "src_file", "line_no")
    repeats = lines.groupBy("_key").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_key")
    per_line = (
        lines.join(repeats, "_key", "left_semi")
        .groupBy(*record, "src_file", "line_no")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    return (
        per_line.groupBy(*record)
        .agg(F.sum("_c").alias("n_copies"), F.count(F.lit(1)).alias("n_lines"))
        .where(F.col("n_copies") > 1)
        .select(*shown, "n_copies", "n_lines")
    )


def first_delivered_copies(flights: DataFrame) -> DataFrame:
    """One row per flight record: the copy that arrived first (received_at, src_file, line_no).

    Uses ``min`` over a struct that leads with the arrival order; ``min`` is a
    declarative aggregate with a map-side partial step, so a record delivered
    thousands of times is folded inside each task instead of being gathered
    into one group. The fields travel as one text, a third the size of 29 columns
    when rows are sorted in memory.
    """
    record = F.to_json(F.array(*FLIGHT_FIELDS)).alias("_record")
    first = F.min(F.struct(*[F.col(c) for c in ARRIVAL_ORDER])).alias("_first")
    return (
        flights.where(is_digits("year"))
        .select(record, *ARRIVAL_ORDER)
        .groupBy("_record")
        .agg(first)
        .select("_first", F.from_json("_record", "array<string>").alias("_fields"))
        .select(*(F.col(f"_first.{c}").alias(c) for c in DELIVERY_COLUMNS), *(F.get("_fields", F.lit(k)).alias(c) for k, c in enumerate(FLIGHT_FIELDS)))
    )


def each_line_once(lines: DataFrame) -> DataFrame:
    """One row per ``(src_file, line_no)``, as first received.

    Most files hold no line twice. Their rows stay where they are; only those
    of files with repeats are grouped, so whole rows seldom move. Files with
    repeats are found by a bit for each line number, in bitmaps of some
    thousands of lines, so no task holds or sends the lines themselves.
    """
    seen = F.bitmap_construct_agg(F.bitmap_bit_position("line_no"))
    counts = lines.groupBy("src_file", F.bitmap_bucket_number("line_no")).agg(F.count(F.lit(1)).alias("_rows"), F.bitmap_count(seen).alias("_lines"))
    repeated = F.broadcast(counts.where("_rows > _lines").select(F.col("src_file").alias("_file")).distinct())
    in_file = F.col("src_file").eqNullSafe(F.col("_file"))
    first = F.min_by(F.struct(*lines.columns), "received_at").alias("_row")
    grouped = lines.join(repeated, in_file, "left_semi").groupBy("src_file", "line_no").agg(first).select("_row.*")
    return lines.join(repeated, in_file, "left_anti").unionByName(grouped)


def unknown_codes(flights: DataFrame, listed_codes: DataFrame) -> DataFrame:
    """Origin and destination codes of flight records with no airport line.

    ``listed_codes`` has one column ``iata``. Codes compare exactly (case
    matters). Rows are counted per ``(code, role)`` before the anti-join, so the
    join only sees one row per code and role.
    """
    records = flights.where(is_digits("year"))
    roles = records.select(
        F.explode(
            F.array(
                F.struct(F.col("origin").alias("code"), F.lit("origin").alias("role")),
                F.struct(F.col("dest").alias("code"), F.lit("dest").alias("role")),
            )
        ).alias("_r")
    ).select("_r.code", "_r.role")
    counted = (
        roles.where(F.col("code").isNotNull())
        .groupBy("code", "role")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    return counted.join(
        listed_codes.select(F.col("iata").alias("code")).distinct(), "code", "left_anti"
    )


def registered_tails(plane_lines: DataFrame) -> DataFrame:
    """Distinct tail numbers (field 0, unquoted) of all registry lines."""
    return (
        plane_lines.select(F.get(csv_fields("line"), 0).alias("tail_num"))
        .where(F.col("tail_num").isNotNull())
        .distinct()
    )


def unregistered_tails(flights: DataFrame, plane_lines: DataFrame) -> DataFrame:
    """Tail numbers flown but absent from the registry, with their row counts."""
    counted = (
        flights.where(is_digits("year") & F.col("tail_num").isNotNull())
        .groupBy("tail_num")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    return counted.join(registered_tails(plane_lines), "tail_num", "left_anti")


def registry_conflicts(plane_lines: DataFrame) -> DataFrame:
    """Tails registered on several lines with at least two different build years.

    ``years`` lists the distinct build years in ascending order. The distinct
    years of one tail are pre-aggregated per ``(tail, year)``, so the list
    holds at most one entry per year.
    """
    f = F.col("_f")
    parsed = (
        plane_lines.select(csv_fields("line").alias("_f"))
        .select(F.get(f, 0).alias("tail_num"), build_year(f).alias("year"))
        .where(F.coalesce(F.col("tail_num") != PLANE_HEADER_KEY, F.lit(True)))
    )
    per_year = parsed.groupBy("tail_num", "year").agg(F.count(F.lit(1)).alias("_c"))
    return (
        per_year.groupBy("tail_num")
        .agg(
            F.sum("_c").alias("n_lines"),
            F.array_sort(F.collect_list("year")).alias("years"),
        )
        .where(F.size("years") >= 2)
    )


def late_row_profile(flights: DataFrame) -> DataFrame:
    """Rows per delivery file and flight month, with the earliest arrival time."""
    return (
        flights.where(is_digits("year") & is_digits("month"))
        .select(
            "src_file",
            F.trim("year").try_cast("int").alias("flight_year"),
            F.trim("month").try_cast("int").alias("flight_month"),
            "received_at",
        )
        .groupBy("src_file", "flight_year", "flight_month")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min("received_at").alias("first_received"))
    )
