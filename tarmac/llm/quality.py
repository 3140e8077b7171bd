"""Text quality rules as a short-circuit cascade, with built-in functions only.

Every document is measured once (words, characters, symbols, repeated lines
and word windows). The two basic length and repetition rules come first; the
others are tried one after another, and a document leaves at the first rule it
fails. Their order is chosen on a bounded sample: the share a rule rejects
there, divided by the time it takes. The order changes the cost only, never
which documents are kept.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.shared import documents, written

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 3
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
# Documents that the order of the rules is estimated on.
SAMPLE_ROWS = 1000
# How often a rule runs over them for its time, and the least time that can be told from none.
SAMPLE_REPEATS = 8
LEAST_SECONDS = 0.005


def default_rules() -> dict[str, Column]:
    """Rules beside the basic ones; each is true for a document to reject."""
    text, n = F.col("text"), F.col("n_words")
    return {
        "symbols": F.col("n_symbols") * 10 > n,
        "word_length": (F.col("word_chars") < 2 * n) | (F.col("word_chars") > 15 * n),
        "repeated_lines": F.col("n_dup_lines") * 2 > F.size(F.split(text, "\n")),
        "shouting": F.regexp_count(text, F.lit(r"\p{Lu}{3,}")) * 2 > n,
        "digits": F.regexp_count(text, F.lit("[0-9]")) * 4 > F.col("word_chars"),
    }


def measured(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``row`` (all columns of the document), ``text`` and the measures; NULL texts have no words.

    n_repeat_words counts the words inside three-word windows that occur twice
    or more in the text. Windows are compared by hash; only documents with a
    repeated window sort theirs to find the places.
    """
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\n\x0b\f\r"))) > 0)
    word = lambda i: F.get("words", i)
    base = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    split = base.withColumn("words", F.filter(F.split("text", SPACES), lambda w: w != "")).withColumn("lines", lines)
    hashed = split.withColumn("n_words", F.size("words")).withColumn(
        "windows",
        F.when(F.col("n_words") >= WINDOW, F.transform(
            F.sequence(F.lit(0), F.col("n_words") - WINDOW), lambda i: F.xxhash64(*(word(i + k) for k in range(WINDOW)))
        )).otherwise(F.array().cast("array<bigint>")),
    )
    placed = hashed.withColumn(
        "placed",
        F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(
            F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        )),
    ).withColumn(
        "repeats",
        F.sort_array(F.transform(
            F.filter("placed", lambda x, j: (x["h"] == F.get("placed", j + 1)["h"]) | (x["h"] == F.get("placed", j - 1)["h"])),
            lambda x: x["i"],
        )),
    )
    # A window at i adds the words up to the next repeated window, at most its own three.
    covered = F.aggregate(
        F.transform("repeats", lambda i, j: F.least(F.lit(WINDOW), F.coalesce(F.get("repeats", j + 1) - i, F.lit(WINDOW)))),
        F.lit(0), lambda total, x: total + x,
    )
    return placed.select(
        "row", "text", F.col("n_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def cheapest_first(sample: DataFrame, rules: Mapping[str, Column]) -> list[str]:
    """Order rules by the share of the sample they reject per second they take.

    A rule runs over the cached sample several times in one job. From its time
    goes that of an equal job without a rule, so that starting jobs and reading
    the sample do not count. Each job runs twice, and the faster run counts.
    """
    kept = sample.limit(SAMPLE_ROWS).cache()
    rows = kept.count()
    again = kept.withColumn("again", F.explode(F.sequence(F.lit(1), F.lit(SAMPLE_REPEATS))))

    def timed(rejects: Column) -> tuple[float, int]:
        job = again.agg(F.count_if(F.coalesce(rejects, F.lit(False))))
        began = time.perf_counter()
        rejected = job.first()[0]
        return time.perf_counter() - began, rejected

    empty, _ = min(timed(F.length("text") < 0) for _ in range(3))
    worth = {}
    for name, rejects in rules.items():
        seconds, rejected = min(timed(rejects) for _ in range(2))
        worth[name] = (rejected / SAMPLE_REPEATS + 1) / (rows + 1) / max(seconds - empty, LEAST_SECONDS)
    kept.unpersist()
    return sorted(rules, key=lambda name: -worth[name])


def judged(docs: DataFrame, rules: Mapping[str, Column] | None = None, text_column: str = "text") -> DataFrame:
    """Measures and verdict per document: base_failed, failed_rule (NULL when all pass) and kept.

    An undefined rule counts as passed, repeated rows are judged one by one,
    and an empty table gives an empty result.
    """
    rules = default_rules() if rules is None else rules
    table = measured(docs, text_column)
    base_failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED_PERCENT)
    cascade = F.when(base_failed, F.lit("length_or_repetition"))
    for name in cheapest_first(table, rules):
        cascade = cascade.when(rules[name], F.lit(name))
    return table.withColumn("base_failed", base_failed).withColumn("failed_rule", cascade).withColumn("kept", F.col("failed_rule").isNull())


def passing(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents that pass all rules, with their columns as they came.

    Verdicts are written first: a filter on them would otherwise be pushed
    below the measures, with each measure's expression repeated inside it.
    """
    return written(judged(docs, text_column=text_column).select("row", "kept"), "judged").where("kept").select("row.*")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures and verdict of all documents."""
    return judged(documents(spark, data_dir)).select("row.doc_id", "*").drop("row", "text")
