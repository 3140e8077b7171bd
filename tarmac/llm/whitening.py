"""Whiten embeddings: project them on their principal components, each scaled to unit variance.

1. Products of the centred vectors are added up in every task and between
   tasks, as whole numbers, so the covariance is exact however many rows there are.
2. Its eigenvectors are found in single precision and refined in extended
   precision by matrix products (Ogita and Aishima). Where eigenvalues lie so
   close that a step cannot part their vectors, the small problem in the space
   of these vectors is solved by itself.
3. Every vector is projected, and the covariance of the result is measured.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.shared import all_finite, written
from tarmac.sources.tables import read_table

SCALE, SHIFT = 64, 1_000_000
COMPONENTS = 32
# Task results that are added in one group of the first of two levels.
TASKS_PER_GROUP = 512
# Eigenvalues below this part of the largest are rounding, not variance.
NO_VARIANCE = 1e-13
# A correction above this size means that two eigenvalues are too close for the step.
LARGEST_STEP = 1e-2
MOST_STEPS = 20


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def product_sums(vectors: DataFrame, rows_of: Callable[[np.ndarray], np.ndarray], width: int, whole: bool) -> np.ndarray:
    """The sum of r r' over the ``width`` numbers r that ``rows_of`` makes of each vector.

    Every task adds up its own rows; their sums are added in two levels, a row
    of the matrix at a time. Only the final matrix reaches the driver.
    """
    kind = np.int64 if whole else np.float64

    def add_own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width), kind)
        for batch in batches:
            rows = rows_of(_matrix(batch.column(0)))
            # Whole numbers below 2 ** 53 are exact as doubles, whose products are faster.
            small = not whole or float(np.abs(rows).max(initial=0)) ** 2 * len(rows) < 2**53
            rows = rows.astype(np.float64) if small else rows
            total += (rows.T @ rows).astype(kind)
        task = TaskContext.get().partitionId()
        yield pa.record_batch([
            pa.array(np.full(width, task // TASKS_PER_GROUP), pa.int64()), pa.array(np.full(width, task), pa.int64()),
            pa.array(np.arange(width), pa.int64()), pa.array([r.tobytes() for r in total], pa.binary()),
        ], names=["part", "task", "i", "sums"])

    def add(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("task")
        total = np.sum([np.frombuffer(s, kind) for s in group["sums"]], axis=0, dtype=kind)
        return group.iloc[:1].assign(part=0, task=group["part"].iloc[0], sums=[total.tobytes()])

    schema = "part long, task long, i long, sums binary"
    sums = vectors.select("vector").mapInArrow(add_own, schema)
    for _ in range(2):
        sums = sums.groupBy("part", "i").applyInPandas(add, schema)
    found = sorted(sums.select("i", "sums").collect())  # one row per dimension
    return np.stack([np.frombuffer(s, kind) for _, s in found]) if found else np.zeros((width, width), kind)


def _close_groups(close: np.ndarray) -> list[np.ndarray]:
    """Indices that ``close`` links, directly or over others, in groups of two or more."""
    group = np.arange(len(close))
    for i, j in np.argwhere(close):
        if group[i] != group[j]:
            group[group == group[j]] = group[i]
    return [m for g in np.unique(group) if len(m := np.flatnonzero(group == g)) > 1]


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, the largest first, and unit eigenvectors as columns, to double precision."""
    a = np.asarray(a, np.longdouble)
    scale = np.abs(a).max(initial=0)
    if not scale:
        return np.zeros(len(a)), np.eye(len(a))
    a = a / scale
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    one = np.eye(len(a), dtype=np.longdouble)
    before = np.inf
    for _ in range(MOST_STEPS):
        r, s = one - x.T @ x, x.T @ (a @ x)
        s = (s + s.T) / 2
        values = np.diag(s) / (1 - np.diag(r))
        # A turn, exactly antisymmetric so that vectors stay at right angles, and a correction of their lengths.
        with np.errstate(divide="ignore", invalid="ignore"):
            turn = (s + (values[None, :] + values[:, None]) / 2 * r) / (values[None, :] - values[:, None])
        np.fill_diagonal(turn, 0)
        close = ~(np.abs(turn) <= LARGEST_STEP)
        turn[close] = 0
        step = turn + r / 2
        x = x + x @ step
        for m in _close_groups(close):
            middle = values[m].mean()
            inner = x[:, m].T @ (a @ x[:, m] - middle * x[:, m])
            x[:, m] = x[:, m] @ np.linalg.eigh(((inner + inner.T) / 2).astype(np.float64))[1].astype(np.longdouble)
        size = np.abs(step).max()
        if size < 1e-17 or (size < 1e-12 and size >= before):
            break
        before = size
    values = np.diag(x.T @ (a @ x)) / np.diag(x.T @ x)
    order = np.argsort(-values, kind="stable")
    return (values[order] * scale).astype(np.float64), x[:, order].astype(np.float64)


def whitened(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per vector: id, n, deviation, whitened, explained and identity_error.

    ``vectors`` has ``id`` and ``vector``, an array of whole numbers without
    NULLs, and is read several times. Vectors of another length than most are
    left out. ``whitened`` and ``explained`` have one entry per component with
    variance, the largest first; ``deviation`` is the exact sum of
    (n * x - sum of x) ** 2 over the dimensions, and ``identity_error`` the
    largest entry by which the covariance of the result misses the identity.
    Rows that repeat count as often as they come; an empty table, or one whose
    vectors are all equal, gives rows without components.
    """
    lengths = vectors.groupBy(F.size("vector").alias("width")).agg(F.count(F.lit(1)).alias("n"))
    most = lengths.where("width > 0").orderBy(F.desc("n"), F.desc("width")).first()
    width, n = most or (1, 0)
    vectors = vectors.where(F.size("vector") == width)
    found = vectors.agg(F.max(F.array_max("vector")), F.min(F.array_min("vector")), *(F.sum(F.get("vector", F.lit(k)).cast("decimal(20,0)")) for k in range(width))).first()
    sums = [int(s or 0) for s in found[2:]]
    # Whole-number centres near the means; what is left of the means is exact as well.
    centre = np.array([(2 * s + n) // (2 * n) if n else 0 for s in sums], np.int64)
    rest = [s - n * int(c) for s, c in zip(sums, centre)]
    reach = max(abs(int(e or 0) - int(c)) for e in found[:2] for c in centre)
    whole = n * reach**2 < 2**63
    products = product_sums(vectors, lambda x: x - centre, width, whole)
    mean = np.array(rest, np.longdouble) / max(n, 1)
    covariance = products.astype(np.longdouble) / max(n, 1) - np.outer(mean, mean)
    values, axes = eigenvectors(covariance)
    kept = int(np.count_nonzero(values[:components] > NO_VARIANCE * max(values[0], 0)))
    project, mean = axes[:, :kept] / np.sqrt(values[:kept]), mean.astype(np.float64)
    explained = (values[:kept] / float(np.trace(covariance))).tolist() if kept else []
    error = 0.0
    if kept:
        error = float(np.abs(product_sums(vectors, lambda x: (x - centre - mean) @ project, kept, False) / n - np.eye(kept)).max())
    fits = width * (n * reach + max(map(abs, rest))) ** 2 < 2**63

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own_rest = np.array(rest, np.int64 if fits else object)
        for batch in batches:
            x = _matrix(batch.column(1)) - centre
            away = (n * x.astype(own_rest.dtype) - own_rest) ** 2
            out = ((x - mean) @ project).ravel()
            ends = np.arange(len(x) + 1, dtype=np.int32) * kept
            yield pa.record_batch([
                batch.column(0), pa.array([int(d) for d in away.sum(1)], pa.decimal128(38, 0)), pa.ListArray.from_arrays(pa.array(ends), pa.array(out, pa.float64())),
            ], names=["id", "deviation", "whitened"])

    id_type = vectors.schema["id"].dataType.simpleString()
    return vectors.select("id", "vector").mapInArrow(transform, f"id {id_type}, deviation decimal(38,0), whitened array<double>").select(
        "id", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.lit(explained).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sound embeddings on their first components, one row per vector and component."""
    table = read_table(spark, data_dir, "embeddings")
    x = F.transform("embedding", lambda v: F.floor(v.cast("double") * SCALE) + SHIFT)
    vectors = written(table.where(all_finite("embedding")).select(F.col("vec_id").alias("id"), x.alias("vector")), "embeddings")
    rows = whitened(vectors).select("*", F.posexplode("whitened").alias("k", "value"))
    return rows.select(
        F.col("id").alias("vec_id"), (F.col("k") + 1).alias("component"), "n", F.col("deviation").try_cast("long").alias("deviation"),
        F.col("value").alias("whitened"), F.get("explained", "k").alias("explained"), "identity_error",
    )
