"""Reliable materialisation for iterative jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame


def checkpoint_dir(df: DataFrame) -> str | None:
    """The session's reliable checkpoint folder, if one is configured."""
    sc = df.sparkSession.sparkContext
    return sc.getCheckpointDir() or df.sparkSession.conf.get("spark.checkpoint.dir", None)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and continue from the written copy.

    Iterative jobs call this each round so the plan stays short and a lost
    executor only recomputes the latest round. The folder comes from
    ``spark.checkpoint.dir`` (a shared file system on a cluster).
    """
    if checkpoint_dir(df) is None:
        raise RuntimeError(
            "iterative jobs need a reliable checkpoint folder: set spark.checkpoint.dir "
            "to a shared file system path"
        )
    return df.checkpoint(eager=True)
