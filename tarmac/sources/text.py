"""Plain text-line scans: one record per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``(src_file, value)``, one row per line, lines unchanged."""
    return spark.read.text(path).select(
        F.col("_metadata.file_name").alias("src_file"), F.col("value")
    )


def tag_lines(
    lines: DataFrame, source: str, line: str = "line", src_file: str | None = None
) -> DataFrame:
    """Give a line table the common shape ``(source, src_file, line_no, value)``."""
    return lines.select(
        F.lit(source).alias("source"),
        (F.col(src_file) if src_file else F.lit(None).cast("string")).alias("src_file"),
        F.col("line_no"),
        F.col(line).alias("value"),
    )


# A part of a file that one task reads.
BLOCK = ("_path", "_start")


def _placed(rows: DataFrame) -> DataFrame:
    """Scanned rows with their file, their block and their place in the order of reading."""
    return rows.select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_at"),
        F.col("_metadata.file_name").alias("src_file"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        *rows.columns,
    )


def counted_blocks(rows: DataFrame, mark: Column | None = None) -> DataFrame:
    """The rows of every block, counted: ``src_file``, ``mark``, ``n_rows`` and where they stand.

    Rows with a ``mark`` stay single, so one pass over the files both counts all
    rows and finds the marked ones. The others give one row per block.
    """
    mark = (F.lit(None).cast("string") if mark is None else mark).alias("mark")
    return (
        _placed(rows.withColumn("mark", mark))
        .groupBy(*BLOCK, "src_file", "mark", F.when(F.col("mark").isNotNull(), F.col("_at")).alias("_place"))
        .agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("n_rows"))
    )


def _shifts(blocks: DataFrame) -> DataFrame:
    """Per block, what leads from a row's place in the order of reading to its line number."""
    earlier = Window.partitionBy("_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    return (
        blocks.groupBy(*BLOCK)
        .agg(F.min("_first").alias("_first"), F.sum("n_rows").alias("_n"))
        .select(*BLOCK, (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) + 1 - F.col("_first")).alias("_shift"))
    )


def marked_lines(blocks: DataFrame) -> DataFrame:
    """``src_file``, ``line_no`` and ``mark`` of the marked rows of ``counted_blocks``."""
    marked = blocks.where("mark IS NOT NULL").join(F.broadcast(_shifts(blocks)), list(BLOCK))
    return marked.select("src_file", (F.col("_place") + F.col("_shift")).alias("line_no"), "mark")


def numbered(rows: DataFrame, blocks: DataFrame | None = None) -> DataFrame:
    """Rows scanned from text or CSV files, led by ``src_file``, ``line_no`` (from 1) and ``received_at``.

    Files are read in blocks by many tasks. A first pass counts the rows of
    every block; a row's number is its place in the block after all earlier
    blocks of its file. Those numbers, one per block, go to all tasks, so the
    rows themselves stay where they are read. ``blocks`` are the stored
    ``counted_blocks`` of the same scan, if that pass was made before.
    """
    shifts = _shifts(counted_blocks(rows) if blocks is None else blocks)
    line_no = (F.col("_at") + F.col("_shift")).alias("line_no")
    return _placed(rows).join(F.broadcast(shifts), list(BLOCK)).select("src_file", line_no, "received_at", *rows.columns)
