"""Jobs over the side tables: word lists, integer vectors and matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import linalg, text
from tarmac.plans import inputs


def string_count_and_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word list: non-NULL words and their total length in code points."""
    words = inputs.table(spark, data_dir, inputs.WORD_LISTS)
    return text.string_totals_by(words, "list_id", "word")


def upper_or_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each word upper-cased, NULL for NULL or blank words."""
    words = inputs.table(spark, data_dir, inputs.WORD_LISTS)
    return text.upper_words(words, "word_id", "word")


def null_flags_and_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence flags of the upper-cased word and the word with a default filled in."""
    words = inputs.table(spark, data_dir, inputs.WORD_LISTS)
    return text.word_presence(words, "word_id", "word")


def vector_dot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact dot product of each vector pair, rejecting mismatched shapes."""
    pairs = inputs.table(spark, data_dir, inputs.VECTOR_PAIRS)
    return linalg.vector_dots(pairs, "pair_id", "left_vec", "right_vec")


def matrix_multiply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact product of each left matrix with its right matrix; malformed pairs flagged."""
    return linalg.matrix_products(inputs.table(spark, data_dir, inputs.MATRIX_ROWS))
