"""Integer vector and matrix products over distributed tables.

Matrices are stored by row: ``(pair_id, side, row_idx, vals)`` where ``side``
is ``L`` for the left factor and ``R`` for the right one. Each left row is
multiplied by its pair's right factor inside one task with Spark's array
functions; sums are exact (DECIMAL(38,0)) and checked against the 64-bit range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.arrays import EXACT, checked_dot, fits_long, has_null_entry
from tarmac.operators.lineage import cut_lineage

# Left rows that are multiplied under one join key, so that a pair with very many is spread over tasks.
SLICE_ROWS = 1024


def vector_dots(pairs: DataFrame, key: str, left: str, right: str) -> DataFrame:
    """``(key, dot, ok)`` for each row's pair of integer vectors (see ``checked_dot``)."""
    dot, ok = checked_dot(left, right)
    return pairs.select(key, dot.alias("dot"), ok.alias("ok"))


def _pair_shapes(rows: DataFrame) -> DataFrame:
    """Per pair: whether its L and R rows form a valid ``m x k`` by ``k x n`` product.

    Rows whose side is neither ``L`` nor ``R`` take no part; a pair with no
    such rows at all is listed as invalid.
    """
    factors = rows.where(F.col("side").isin("L", "R"))
    per_row = factors.groupBy("pair_id", "side", "row_idx").agg(
        F.count(F.lit(1)).alias("_versions"),
        F.max(F.coalesce(has_null_entry(F.col("vals")), F.lit(True)).cast("int")).alias("_bad"),
        F.min(F.size("vals")).alias("_len"),
    )
    is_l = F.col("side") == "L"
    is_r = F.col("side") == "R"
    shapes = per_row.groupBy("pair_id").agg(
        F.max("_versions").alias("max_versions"),
        F.max("_bad").alias("any_bad"),
        F.sum(is_l.cast("int")).alias("n_left"),
        F.min(F.when(is_l, F.col("_len"))).alias("k_min"),
        F.max(F.when(is_l, F.col("_len"))).alias("k_max"),
        F.sum(is_r.cast("int")).alias("n_right"),
        F.min(F.when(is_r, F.col("row_idx"))).alias("r_min"),
        F.max(F.when(is_r, F.col("row_idx"))).alias("r_max"),
        F.min(F.when(is_r, F.col("_len"))).alias("n_min"),
        F.max(F.when(is_r, F.col("_len"))).alias("n_max"),
    )
    k = F.col("k_min")
    valid = (
        (F.col("max_versions") == 1)
        & (F.col("any_bad") == 0)
        & (F.col("n_left") >= 1)
        & (F.col("k_min") == F.col("k_max"))
        & (F.col("n_right") == k)
        & ((k == 0) | ((F.col("r_min") == 0) & (F.col("r_max") == k - 1)))
        & ((F.col("n_right") == 0) | (F.col("n_min") == F.col("n_max")))
    )
    pairs = rows.select("pair_id").distinct()
    return pairs.join(shapes.select("pair_id", valid.alias("_valid")), "pair_id", "left").select(
        "pair_id", F.coalesce(F.col("_valid"), F.lit(False)).alias("shape_ok")
    )


def matrix_products(rows: DataFrame) -> DataFrame:
    """Product of each pair's left and right factors, one output row per left row.

    Rules: exact repeated rows count once; a pair is valid when each
    ``(side, row_idx)`` has one version, no entry is NULL, the left factor has
    at least one row, all left rows have one length ``k``, the right factor has
    rows ``0..k-1`` of one length ``n``, and every result fits 64 bits. Valid
    pairs give ``(pair_id, row_idx, vals, ok=true)`` per left row; an invalid
    pair gives one row ``(pair_id, NULL, NULL, false)``.

    Each right factor has exactly ``k`` rows once validated, ``k`` being the
    width of a single row value, so it is gathered into one value per pair. Left
    rows join it by pair and slice of ``SLICE_ROWS`` row indices: a pair with
    very many left rows is spread over as many keys as it has slices, and the
    right factor is copied once per slice, never more often than it is used.
    """
    row_slice = F.coalesce(F.expr(f"row_idx div {SLICE_ROWS}"), F.lit(0))
    slices = rows.where(F.col("side") == "L").select("pair_id", row_slice.alias("_slice")).distinct()
    rows = rows.dropDuplicates(["pair_id", "side", "row_idx", "vals"])
    # One row per pair, written once: the valid-pair filter and the
    # invalid-pair rows both read it.
    shapes = cut_lineage(_pair_shapes(rows))
    ok_pairs = shapes.where("shape_ok").select("pair_id")

    right = (
        rows.where(F.col("side") == "R")
        .join(ok_pairs, "pair_id", "left_semi")
        .groupBy("pair_id")
        .agg(F.array_sort(F.collect_list(F.struct("row_idx", "vals"))).alias("_r"))
        .select("pair_id", F.transform("_r", lambda r: r["vals"]).alias("rmat"))
    )
    right = slices.join(ok_pairs, "pair_id").join(right, "pair_id", "left")
    left = rows.where(F.col("side") == "L").withColumn("_slice", row_slice)

    def cell(j):
        terms = F.transform(
            F.col("vals"),
            lambda v, t: v.cast("decimal(10,0)") * F.get(F.get(F.col("rmat"), t), j).cast("decimal(10,0)"),
        )
        return F.aggregate(terms, F.lit(0).cast(EXACT), lambda acc, x: (acc + x).cast(EXACT))

    rmat = F.col("rmat")
    width = F.when(rmat.isNull() | (F.size(rmat) == 0), F.lit(0)).otherwise(
        F.size(F.get(rmat, 0))
    )
    products = (
        left.join(right, ["pair_id", "_slice"])
        .withColumn("_width", width)
        .select(
            "pair_id",
            "row_idx",
            F.transform(F.sequence(F.lit(0), F.col("_width") - 1), cell).alias("_cells"),
            "_width",
        )
        .select(
            "pair_id",
            "row_idx",
            F.when(F.col("_width") == 0, F.array().cast(f"array<{EXACT}>"))
            .otherwise(F.col("_cells"))
            .alias("_exact"),
        )
    )
    # Written once to the checkpoint folder: both the overflow check and the
    # output read the products, which are the expensive part of the job.
    products = cut_lineage(
        products.select(
            "pair_id",
            "row_idx",
            "_exact",
            F.forall("_exact", lambda x: fits_long(x)).alias("_fits"),
        )
    )
    overflow = (
        products.where(~F.col("_fits")).select("pair_id").distinct()
    )
    good = products.join(overflow, "pair_id", "left_anti").select(
        "pair_id",
        "row_idx",
        F.transform("_exact", lambda x: x.cast("bigint")).alias("vals"),
        F.lit(True).alias("ok"),
    )
    bad = (
        shapes.where(~F.col("shape_ok"))
        .select("pair_id")
        .unionByName(overflow)
        .select(
            "pair_id",
            F.lit(None).cast("bigint").alias("row_idx"),
            F.lit(None).cast("array<bigint>").alias("vals"),
            F.lit(False).alias("ok"),
        )
    )
    return good.unionByName(bad)
