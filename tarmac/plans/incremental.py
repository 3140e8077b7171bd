"""Incremental, restartable load of delivered flight files.

Each delivered file is the unit of work. A run loads the files missing from a
ledger in arrival order, a few files per batch; their lines are first staged by
batch in one pass over the input. Every batch writes its rows
under a new load id (nothing is ever overwritten or deleted) and is recorded
in the ledger, with its load id, only after its rows are written. Readers keep
the rows of recorded load ids only, so the rows of a batch interrupted before
its ledger entry stay invisible and the file is loaded again on restart: a
restart after a stop at any point neither loses nor duplicates a line. A file
delivered again with more lines is pending again, and only its new lines are
written.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.quality import each_line_once
from tarmac.sources.flights import DELIVERY_COLUMNS, FLIGHT_FIELDS, reject_reason, typed_flight_columns
from tarmac.sources.tables import staged

# Typed-table columns in their published order.
TYPED_COLUMNS = DELIVERY_COLUMNS + FLIGHT_FIELDS
# Partition column naming the batch that wrote a row.
LOAD_ID = "load_id"
# Partition column of the lines staged for a run.
BATCH = "batch"


@dataclass(frozen=True)
class LoadPaths:
    """Where an incremental load keeps its typed rows, rejects and ledger."""

    table: str
    rejects: str
    ledger: str


def _read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        # A run that stopped during its first write leaves a folder without data files.
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _file_lines(lines: DataFrame) -> DataFrame:
    """Arrival time and number of different lines per delivered file."""
    return lines.groupBy("src_file").agg(
        F.min("received_at").alias("received_at"), F.count_distinct("line_no").alias("n_lines")
    )


def pending_files(lines: DataFrame, ledger_path: str) -> list[str]:
    """Delivered files with more lines than the ledger records, in arrival order (received_at, src_file).

    Only file names travel to the driver (one per delivered file); the lines
    themselves stay on the executors.
    """
    files = _file_lines(lines)
    done = _read_if_present(lines.sparkSession, ledger_path)
    if done is not None:
        loaded = done.groupBy("src_file").agg(F.max("n_lines").alias("n_loaded"))
        files = files.join(loaded, "src_file", "left").where("n_loaded IS NULL OR n_lines > n_loaded")
    ordered = files.orderBy("received_at", "src_file").select("src_file")
    return [r.src_file for r in ordered.toLocalIterator()]


def _new_lines(batch: DataFrame, files: list[str], paths: LoadPaths) -> DataFrame:
    """The lines of ``batch`` that no recorded load has written; only files loaded before are compared."""
    spark = batch.sparkSession
    ledger = _read_if_present(spark, paths.ledger)
    of_batch = F.col("src_file").isin(files)
    if ledger is None or ledger.where(of_batch).isEmpty():
        return batch
    for path in (paths.table, paths.rejects):
        if _read_if_present(spark, path) is not None:
            known = _recorded(spark, path, paths).where(of_batch).select("src_file", "line_no")
            batch = batch.join(known, ["src_file", "line_no"], "left_anti")
    return batch


def numbered_by_batch(lines: DataFrame, batches: list[list[str]]) -> DataFrame:
    """The lines of all batches with the number of their batch; only the list of files travels, no line moves."""
    numbers = lines.sparkSession.createDataFrame(
        [(name, n) for n, files in enumerate(batches) for name in files], f"src_file string, {BATCH} int"
    )
    return lines.join(F.broadcast(numbers), "src_file").select(*lines.columns, BATCH)


def write_rows(batch: DataFrame, paths: LoadPaths) -> str:
    """Append the typed rows and rejects of ``batch`` under a new load id; return the id.

    Of a line delivered more than once the copy received first is kept.
    """
    load_id = uuid.uuid4().hex
    checked = batch.withColumn("_reason", reject_reason())
    typed = each_line_once(checked.where(F.col("_reason").isNull()).select(*typed_flight_columns()))
    rejects = checked.where(F.col("_reason").isNotNull()).select(
        "src_file", "line_no", F.col("_reason").alias("reason")
    )
    for df, path in ((typed, paths.table), (rejects, paths.rejects)):
        df.withColumn(LOAD_ID, F.lit(load_id)).write.mode("append").partitionBy(LOAD_ID).parquet(path)
    return load_id


def record_files(batch: DataFrame, paths: LoadPaths, load_id: str) -> None:
    """Append the files of ``batch`` to the ledger; run only after their rows are written."""
    done = (
        _file_lines(batch)
        .withColumn(LOAD_ID, F.lit(load_id))
        .withColumn("loaded_at", F.current_timestamp())
    )
    done.write.mode("append").parquet(paths.ledger)


def load_pending(
    lines: DataFrame, paths: LoadPaths, files_per_batch: int = 4, max_batches: int | None = None
) -> int:
    """Load files missing from the ledger; return the number of files loaded.

    ``lines`` is the named flight-line table (see ``flight_lines``). Stopping
    after ``max_batches`` batches models an interrupted run: calling again
    resumes with the next file.
    """
    todo = pending_files(lines, paths.ledger)
    batches = [todo[start : start + files_per_batch] for start in range(0, len(todo), files_per_batch)][:max_batches]
    if not batches:
        return 0
    # Written once with a folder per batch, so that a batch reads its own files only.
    delivered = staged(numbered_by_batch(lines, batches), "flight_batches", [BATCH])
    for n, files in enumerate(batches):
        batch = delivered.where(F.col(BATCH) == n).drop(BATCH)
        record_files(batch, paths, write_rows(_new_lines(batch, files, paths), paths))
    return sum(map(len, batches))


def _recorded(spark: SparkSession, path: str, paths: LoadPaths) -> DataFrame:
    rows = spark.read.parquet(path)
    ledger = spark.read.parquet(paths.ledger).select(
        F.col(LOAD_ID).cast("string").alias(LOAD_ID), "src_file"
    )
    rows = rows.withColumn(LOAD_ID, F.col(LOAD_ID).cast("string"))
    return rows.join(ledger, [LOAD_ID, "src_file"], "left_semi").drop(LOAD_ID)


def read_loaded(spark: SparkSession, paths: LoadPaths) -> DataFrame:
    """The typed table of an incremental load, one row per loaded (src_file, line_no)."""
    return _recorded(spark, paths.table, paths).select(*TYPED_COLUMNS)


def read_rejects(spark: SparkSession, paths: LoadPaths) -> DataFrame:
    """The reject table of an incremental load: file, line and reason."""
    if _read_if_present(spark, paths.rejects) is None:
        return spark.createDataFrame([], "src_file string, line_no bigint, reason string")
    return _recorded(spark, paths.rejects, paths).select("src_file", "line_no", "reason")
