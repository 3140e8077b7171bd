"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.shared import written


def _with_lowest(pairs: DataFrame) -> DataFrame:
    """Pairs (node, other) with the lowest id among the node and its others."""
    lowest = pairs.groupBy("node").agg(F.min("other").alias("lowest"))
    return pairs.join(lowest, "node").withColumn("lowest", F.least("node", "lowest"))


def components(links: DataFrame) -> DataFrame:
    """``links`` has long columns a and b; returns (id, component) for every linked id.

    The component is the smallest id that links lead to. Each step is a
    combined minimum and a join, so a node with very many links is never
    gathered in one task; steps repeat until the links no longer change.
    """
    links = written(links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _with_lowest(both).where("other > node").select(F.col("other").alias("node"), F.col("lowest").alias("other"))
        small = _with_lowest(large.where("node != other").distinct())
        links = written(
            small.select("node", F.col("lowest").alias("other"))
            .unionByName(small.select(F.col("other").alias("node"), F.col("lowest").alias("other")))
            .where("node != other").distinct(),
            "links",
        )
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return links.select(F.col("node").alias("id"), F.col("other").alias("component")).unionByName(
                links.select(F.col("other").alias("id"), F.col("other").alias("component")).distinct()
            )
        before = now
