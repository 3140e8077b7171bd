"""Judge web captures by dated URL lists: what was listed when the page was fetched.

List entries add or remove a pattern on a date. Each entry holds until the
next one of its pattern, so entries become intervals. A capture looks up the
patterns that could cover its URL (its host and the domains above it, and the
paths above the page) and takes those whose interval holds its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def validity(entries: DataFrame) -> DataFrame:
    """(pattern, valid_from, valid_to) from entries (pattern, listed_at, listed).

    ``valid_to`` is exclusive and NULL while the entry stands. Entries without
    a pattern or date are ignored; of entries of one moment removal wins.
    """
    moments = (
        entries.where("pattern IS NOT NULL AND listed_at IS NOT NULL")
        .groupBy(F.lower("pattern").alias("pattern"), "listed_at")
        .agg(F.min(F.coalesce("listed", F.lit(True))).alias("listed"))
    )
    following = F.lead("listed_at").over(W.partitionBy("pattern").orderBy("listed_at"))
    return moments.withColumn("valid_to", following).where("listed").select("pattern", F.col("listed_at").alias("valid_from"), "valid_to")


def covering_patterns(url: Column) -> Column:
    """Lower-case patterns that cover a URL: a.b.c, b.c, and a.b.c/x, a.b.c/x/y, ..."""
    address = F.lower(F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#]*@)?|[?#].*$", ""))
    host = F.regexp_replace(F.split(address, "/")[0], r":[0-9]*$|\.(?=:|$)", "")
    names, folders = F.split(host, r"\."), F.filter(F.split(address, "/"), lambda part, i: (i > 0) & (part != ""))
    domains = F.transform(names, lambda _, i: F.array_join(F.slice(names, i + 1, F.size(names)), "."))
    paths = F.transform(folders, lambda _, i: F.concat(host, F.lit("/"), F.array_join(F.slice(folders, F.lit(1), i + 1), "/")))
    return F.array_distinct(F.concat(domains, paths))


def judged_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """(capture_id, fetched_at, blocked, patterns) for captures (capture_id, url, fetched_at).

    ``patterns`` lists what covered the URL at fetch time, sorted. Captures
    without a URL or fetch time are not blocked; repeated rows count once.
    """
    asked = captures.select("capture_id", "fetched_at", F.explode_outer(covering_patterns(F.col("url"))).alias("asked"))
    spans = validity(entries)
    holds = (F.col("asked") == F.col("pattern")) & (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    return (
        asked.join(spans, holds, "left").groupBy("capture_id", "fetched_at")
        .agg(F.sort_array(F.collect_set("pattern")).alias("patterns"))
        .select("capture_id", "fetched_at", (F.size("patterns") > 0).alias("blocked"), "patterns")
    )
