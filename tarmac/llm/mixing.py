"""Mix sources to target token weights by entropy balancing, with built-in functions only.

Each source has a target in words. On top of that the mix is drawn towards the
document length of the whole input, as favoured sources may hold longer or
shorter documents than the others. Among all rates per document between 0 and
``most`` that do both, those closest to "take every word once" have odds that
are exponential in one multiplier per source plus one for the document's length.

The multipliers minimise a convex dual. As the length binds all sources
together, they are found by Newton steps, each of which sums gradient and
curvature over the documents. Rates are then rounded to whole copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tarmac.llm.shared import WORD, documents, written

MOST_COPIES = 3
# Newton steps end when every source is this near its target, in parts of the target.
TOLERANCE = 1e-6
NEWTON_STEPS = 60
# How far lengths may stay from their goal rather than tilt the rates within a source; larger is laxer.
LENGTH_SLACK = 0.1
# Documents whose roundings make up for each other.
ROUNDING_BLOCK = 256


def source_targets(totals: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """Share all words among the sources by weight, at most ``most`` times what each has.

    ``totals`` has one row per source (source, source_size, n_docs). In code
    point order, NULL last, sources weigh 1, 2, 3, 1, 2, 3, ... Sources fill
    up in the order of size to weight, so those before the first that is not
    full take their limit and the rest share what remains.
    """
    alphabetical = W.orderBy(F.col("source").asc_nulls_last())
    ranked = totals.withColumn("weight", (F.row_number().over(alphabetical) - 1) % 3 + 1)
    by_fill = W.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_fill.rowsBetween(W.unboundedPreceding, -1)
    onwards = by_fill.rowsBetween(W.currentRow, W.unboundedFollowing)
    everything = W.partitionBy()
    level = (F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))) / F.sum("weight").over(onwards)
    # The level at the first source that stays below its limit holds for all after it.
    open_level = F.when(F.col("level") * F.col("weight") <= most * F.col("source_size"), F.col("level"))
    return (
        ranked.withColumn("level", level)
        .withColumn("level", F.coalesce(F.first(open_level, ignorenulls=True).over(by_fill.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)), F.lit(float("inf"))))
        .withColumn("target", F.least(F.col("level") * F.col("weight"), (most * F.col("source_size")).cast("double")))
        .drop("level")
    )


def tilted_rate(most: int, tilt: Column, length_tilt: Column, length: Column) -> Column:
    """Copies per document: 1 without any tilt, always between 0 and ``most``."""
    return most / (1 + (most - 1) * F.exp(-(tilt + length_tilt * length)))


def _newton_step(sizes: DataFrame, state: DataFrame, most: int, longest: float) -> DataFrame:
    """``state`` (of, source_size, target, tilt, length_tilt, off) after one damped step; ``off`` is the error before it.

    The curvature is diagonal but for the row of the length, so the step of
    the length comes first, from sums over all sources, and the others follow.
    """
    everything = W.partitionBy()
    rate = tilted_rate(most, F.col("tilt"), F.col("length_tilt"), F.col("length"))
    bend = F.col("words") * F.col("rate") * (1 - F.col("rate") / most)
    sums = (
        sizes.join(state, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("rate", rate)
        .groupBy("of", "source_size", "target", "tilt", "length_tilt")
        .agg(
            (F.sum(F.col("words") * F.col("rate")) - F.col("target")).alias("excess"),
            F.sum(F.col("words") * F.col("rate") * F.col("length")).alias("length_excess"),
            F.sum(bend).alias("curve"), F.sum(bend * F.col("length")).alias("cross"), F.sum(bend * F.col("length") ** 2).alias("length_curve"),
        )
    )
    # Sources taken to the limit have no curvature and stay as they are.
    per_curve = lambda x: F.when(F.col("curve") > 0, x / F.col("curve")).otherwise(0.0)
    slack = LENGTH_SLACK * F.sum("source_size").over(everything)
    pull = F.sum(per_curve(F.col("cross") * F.col("excess")) - F.col("length_excess")).over(everything) - slack * F.col("length_tilt")
    stiffness = F.sum(F.col("length_curve") - per_curve(F.col("cross") ** 2)).over(everything) + slack
    return (
        sums.withColumn("length_step", pull / stiffness)
        .withColumn("step", per_curve(-F.col("excess") - F.col("cross") * F.col("length_step")))
        .withColumn("reach", F.max(F.abs("step")).over(everything) + F.abs("length_step") * longest)
        # Full steps near the solution, logarithmic ones far from it: the dual then falls at every step.
        .withColumn("part", F.when(F.col("reach") > 0, F.log1p("reach") / F.col("reach")).otherwise(1.0))
        .select(
            "of", "source_size", "target", (F.col("tilt") + F.col("part") * F.col("step")).alias("tilt"),
            (F.col("length_tilt") + F.col("part") * F.col("length_step")).alias("length_tilt"),
            F.greatest(F.abs("excess") / F.col("target"), "reach").alias("off"),
        )
    )


def balanced(sizes: DataFrame, targets: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """One row per source with words: of, source_size, target, tilt and length_tilt.

    ``sizes`` has source, length and words (all above 0) of documents or groups
    of them; ``targets`` is the result of ``source_targets``. Multipliers are
    rounded, so that sums taken in another order lead to the same mix.
    """
    share = F.col("target") / F.col("source_size")
    # Without a tilt by length this meets the targets.
    alone = F.when(share < most * (1 - TOLERANCE), F.log(share * (most - 1) / (most - share))).otherwise(float("inf"))
    state = targets.where("source_size > 0").select(
        F.col("source").alias("of"), "source_size", "target", alone.alias("tilt"), F.lit(0.0).alias("length_tilt"), F.lit(1.0).alias("off")
    )
    longest = sizes.agg(F.max(F.abs("length"))).first()[0] or 0.0
    for _ in range(NEWTON_STEPS):
        state = written(_newton_step(sizes, state, most, longest), "multipliers")
        if (state.agg(F.max("off")).first()[0] or 0.0) <= TOLERANCE:
            break
    return state.select("of", "source_size", "target", F.round("tilt", 7).alias("tilt"), F.round("length_tilt", 7).alias("length_tilt"))


def mix(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", most: int = MOST_COPIES) -> DataFrame:
    """One row per document with its copies in the mix and the words they take.

    NULL texts have no words, a NULL source is a source of its own, repeated
    rows count separately and an empty table gives an empty result. Equal
    input gives equal output.
    """
    sized = docs.select(
        F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.col(id_column), F.col(text_column)).alias("hash"),
    )
    sized = written(sized, "document-sizes")
    # Documents of one source and size have one rate, so the steps need only their number.
    sizes = sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"))
    totals = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"), F.sum("n").alias("n_docs"))
    targets = written(source_targets(totals, most), "targets")
    log_size, words = F.log(F.greatest("size", F.lit(1))), F.col("size") * F.col("n")
    usual, squares = sizes.where("size > 0").agg(F.sum(words * log_size) / F.sum(words), F.sum(words * log_size**2) / F.sum(words)).first()
    usual, spread = round(usual or 0.0, 6), round(max((squares or 0.0) - (usual or 0.0) ** 2, 0.0) ** 0.5, 6)
    length = (log_size - usual) / (spread or 1.0)
    weighed = written(sizes.where("size > 0").select("source", length.alias("length"), words.alias("words")), "lengths")
    tilts = balanced(weighed, targets, most).select("of", "tilt", "length_tilt")
    per_source = targets.join(tilts, F.col("source").eqNullSafe(F.col("of")), "left").select(
        F.col("source").alias("of"), "source_size", "target", "n_docs", "tilt", "length_tilt"
    )
    rate = F.coalesce(tilted_rate(most, F.col("tilt"), F.col("length_tilt"), length), F.lit(0.0))
    rated = sized.join(per_source, F.col("source").eqNullSafe(F.col("of"))).withColumn("rate", rate).withColumn(
        "block", F.pmod("hash", F.ceil(F.col("n_docs") / ROUNDING_BLOCK))
    )

    # From the longest document down, take one more copy when the words still owed are nearer to it than to none.
    def owed(state, doc):
        part = doc["rate"] - F.floor(doc["rate"])
        due = state["due"] + doc["size"] * part
        more = ((due * 2 >= doc["size"]) & (part > 0)).cast("int")
        copies = (F.floor(doc["rate"]) + more).cast("int")
        return F.struct(
            (due - more * doc["size"]).alias("due"),
            F.concat(state["done"], F.array(F.struct(
                doc["doc_id"].alias("doc_id"), doc["size"].alias("size"), doc["rate"].alias("rate"), copies.alias("copies")
            ))).alias("done"),
        )

    id_type = sized.schema["doc_id"].dataType.simpleString()
    start = F.struct(F.lit(0.0).alias("due"), F.array().cast(f"array<struct<doc_id:{id_type},size:bigint,rate:double,copies:int>>").alias("done"))
    return (
        rated.groupBy("source", "source_size", "target", "block")
        .agg(F.sort_array(F.collect_list(F.struct("size", "doc_id", "rate")), asc=False).alias("docs"))
        .select("source", "source_size", "target", F.explode(F.aggregate("docs", start, owed)["done"]).alias("doc"))
        .select(
            "doc.doc_id", "doc.size", "source_size", "target",
            (F.col("doc.size") * F.col("doc.copies")).alias("taken"), "source", "doc.copies", "doc.rate",
        )
    )


def mixture(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """``docs`` with every row as often as the mix takes it; rows without an id stay once."""
    copies = mix(docs, id_column, text_column, source_column).groupBy("doc_id").agg(F.max("copies").alias("copies"))
    rows = docs.select(F.struct("*").alias("row"))
    taken = rows.join(copies, F.col("row")[id_column] == F.col("doc_id"), "left").withColumn("copies", F.coalesce("copies", F.lit(1)))
    return taken.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents."""
    return mix(documents(spark, data_dir))
