"""Reading delivered tables and writing job outputs as catalog tables."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def output_database(spark: SparkSession, name: str) -> str:
    """Make sure the database ``name`` exists and return its name.

    A database made here is placed in a folder of its own under the session's
    warehouse, named after the application, so table folders left by an
    earlier session that the catalog no longer knows can never block a write.
    """
    if not spark.catalog.databaseExists(name):
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        app = spark.sparkContext.applicationId
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{base}/{name}_{app}.db'")
    return name


def overwrite_table(
    df: DataFrame,
    table: str,
    database: str,
    partition_by: Sequence[str] = (),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Create or replace the managed table ``database.table`` with ``df``; read it back.

    Rows and schema are both replaced, never appended, so running a job twice
    leaves what running it once does. The new rows are written under a name of
    their own first; a run that fails leaves the old table. The table's folder belongs to the
    catalog (it is a managed table), and replacing the table is the purpose of
    the jobs that call this; no folder given by a caller is ever cleared. The read-back keeps ``df``'s column order
    (partition columns would otherwise move to the end).
    """
    spark = df.sparkSession
    full = f"`{output_database(spark, database)}`.`{table}`"
    fresh = f"`{database}`.`{table}_{uuid.uuid4().hex}`"
    if partition_by:
        # Few files per partition value; large values are split.
        writer = df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
    else:
        writer = df.write
    writer.format("parquet").saveAsTable(fresh)
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    spark.sql(f"ALTER TABLE {fresh} RENAME TO {full}")
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {full} SYNC PARTITIONS")  # their folders moved with the table
    return spark.table(full).select(*(columns or df.columns))


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder for one run's job state under the session's warehouse.

    The name carries the application id and a random suffix, so two runs never
    share state, even within one session.
    """
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{base}/_jobs/{spark.sparkContext.applicationId}/{name}_{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """``df`` written once to a new folder under the session's warehouse and read back.

    For rows that several later steps read: they then scan only the columns
    and partitions they need, and the steps before run once.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
