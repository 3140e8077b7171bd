"""Route-network reachability by breadth-first search over DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.lineage import cut_lineage


def leg_counts(flights: DataFrame, src: str = "origin", dst: str = "dest") -> DataFrame:
    """Rows per directed leg ``(src, dst, n)`` with both ends present.

    One scan and one partially aggregated shuffle give both the network's
    edges and the busiest origin.
    """
    return (
        flights.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
        .groupBy(F.col(src).alias("src"), F.col(dst).alias("dst"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def busiest_origin(legs: DataFrame) -> DataFrame:
    """One row ``(airport)``: the origin of most rows, ties to the smallest code."""
    return (
        legs.groupBy(F.col("src").alias("airport"))
        .agg(F.sum("n").alias("_n"))
        .orderBy(F.desc("_n"), F.asc("airport"))
        .limit(1)
        .select("airport")
    )


def hops_from_busiest_origin(flights: DataFrame) -> DataFrame:
    """Fewest legs from the busiest origin to every airport reachable from it."""
    legs = cut_lineage(leg_counts(flights))
    return hops_from(legs.select("src", "dst"), busiest_origin(legs), edges_written=True)


def hops_from(edges: DataFrame, start: DataFrame, edges_written: bool = False) -> DataFrame:
    """Fewest legs from the ``start`` airports to every airport reachable along ``edges``.

    Level-synchronous search: each round joins the newest frontier to the legs
    and keeps destinations not reached before (an anti-join against the
    airports reached so far). Every round's frontier is written to the
    checkpoint folder, so later rounds read it instead of recomputing the
    chain, and a lost executor only repeats the current round. Rounds stop
    when a frontier is empty; their number is the network's depth from the
    start. ``edges_written`` says the edges are already read from a written
    copy, so they are not written again.
    """
    if not edges_written:
        edges = cut_lineage(edges)
    frontier = cut_lineage(start.select("airport", F.lit(0).alias("hops")).distinct())
    levels = [frontier]
    depth = 0
    while True:
        depth += 1
        reached = levels[0]
        for level in levels[1:]:
            reached = reached.unionByName(level)
        step = (
            frontier.join(edges, frontier["airport"] == edges["src"])
            .select(F.col("dst").alias("airport"))
            .distinct()
            .join(reached.select("airport"), "airport", "left_anti")
            .select("airport", F.lit(depth).alias("hops"))
        )
        step = cut_lineage(step)
        if step.isEmpty():
            return reached
        levels.append(step)
        frontier = step
