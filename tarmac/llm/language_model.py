"""Score texts with a word bigram model smoothed by deleted interpolation.

The probability of a word is a mix of its share among the words after the same
predecessor and its add-one share among all words. The mixture weight depends
on how often the predecessor occurs (by powers of two). Weights are learned by
expectation-maximisation on deleted counts: every training bigram is judged by
counts from which it has been taken out. Counts cover all training documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.blocks import Keys, blocks, joined_totals, open_block, totals
from tarmac.llm.shared import documents, mixed, words, written

END = np.uint64(0x51ED270B7A1F3C95)
FOLDS, HELD_OUT = 7, 2
# Classes of predecessors by frequency, and steps of the ratio of both shares, in quarters of a power of two.
CLASSES, STEPS, ROUNDS = 32, 200, 100


class Tokens:
    """Tokens of a block's documents, each text followed by an end token."""

    def __init__(self, payload: bytes):
        block = open_block(payload)
        found = words(block.data, block.at)
        self.ids = block.rows.column(0)
        self.first = found.of + np.arange(len(found.of))  # the ends shift the later texts
        self.token = np.full(int(self.first[-1]), END, np.uint64)
        is_end = np.zeros(len(self.token), bool)
        is_end[self.first[1:] - 1] = True
        self.token[~is_end] = found.hash
        before = np.concatenate([[END], self.token[:-1]])  # a text begins after an end
        self.pair = mixed(mixed(before) + self.token) & ~np.uint64(1)
        self.token |= np.uint64(1)
        self.before = before | np.uint64(1)
        self.held_out = np.array([zlib.crc32(str(i.as_py()).encode()) % FOLDS == HELD_OUT for i in self.ids])
        self.trained = np.repeat(~self.held_out, np.diff(self.first))

    def keys(self) -> Keys:
        """All tokens (odd) and pairs (even) with their training counts."""
        found, place = np.unique(np.concatenate([self.token, self.pair]), return_inverse=True)
        return found, np.bincount(place, np.concatenate([self.trained, self.trained]), len(found))

    def counts(self, answer: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Training counts over all documents of each token, its predecessor and the pair."""
        found, total = np.unique(np.concatenate([self.token, self.pair])), joined_totals(answer).astype(np.float64)
        at = lambda keys: total[np.searchsorted(found, keys)]
        # The predecessor of a text's first token is the end token, which every block holds.
        return at(self.token), at(self.before), at(self.pair)


def _class(before: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(np.maximum(before, 1)).astype(np.int64), CLASSES - 1)


def _deleted_ratios(n_tokens: int, n_types: int):
    """How often each class of predecessors sees each ratio of pair share to single share, on deleted counts."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for payload, answer in zip(batch.column(0), batch.column(1)):
                tokens = Tokens(payload.as_py())
                single, before, pair = (c[tokens.trained] for c in tokens.counts(answer.as_py()))
                share = (pair - 1) / np.maximum(before - 1, 1)
                ratio = np.where(pair > 1, share * (n_tokens + n_types) / np.maximum(single, 1), 0)
                step = np.where(ratio > 0, np.clip(np.round(4 * np.log2(np.maximum(ratio, 1e-12))) + STEPS // 2, 1, STEPS - 1), 0)
                cells = np.bincount(_class(before) * STEPS + step.astype(np.int64), minlength=1)
                cell = np.flatnonzero(cells)
                yield pa.record_batch([pa.array(cell, pa.int64()), pa.array(cells[cell], pa.int64())], names=["cell", "n"])

    return tally


def mixture_weights(cells: np.ndarray) -> np.ndarray:
    """Per class the weight of the pair share that makes the deleted counts (classes, steps) likeliest."""
    ratio = 2.0 ** ((np.arange(STEPS) - STEPS // 2) / 4)
    ratio[0] = 0
    weights = np.full(len(cells), 0.5)
    for _ in range(ROUNDS):
        credit = weights[:, None] * ratio / (weights[:, None] * ratio + 1 - weights[:, None])
        weights = np.clip((cells * credit).sum(1) / np.maximum(cells.sum(1), 1), 0, 0.999)
    return weights


def _scores(weights: np.ndarray, n_tokens: int, n_types: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for payload, answer in zip(batch.column(0), batch.column(1)):
                tokens = Tokens(payload.as_py())
                single, before, pair = tokens.counts(answer.as_py())
                base = (single + 1) / (n_tokens + n_types + 1)
                weight = np.where(before > 0, weights[_class(before)], 0)
                model = weight * pair / np.maximum(before, 1) + (1 - weight) * base
                per_text = lambda x: np.add.reduceat(x, tokens.first[:-1])
                n = len(tokens.ids)
                yield pa.record_batch([
                    tokens.ids, pa.array(tokens.held_out), pa.array(np.diff(tokens.first), pa.int64()), pa.array(per_text((single > 0).astype(np.int64)), pa.int64()),
                    pa.array(np.full(n, n_tokens), pa.int64()), pa.array(per_text(np.log10(base))), pa.array(per_text(np.log10(model))),
                ], names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return score


def scored(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with its base-10 log probability under both models.

    One document in seven, by the checksum of its id, is left out of the
    counts. NULL texts are the end token alone; repeated rows count as often
    as they come; an empty table gives an empty result.
    """
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    table, buckets = blocks(docs)
    answers = written(totals(table, lambda payload: Tokens(payload).keys(), buckets), "ngram-counts")
    n_types = answers.agg(F.sum("marked")).first()[0] or 0
    told = table.join(answers, "block").select("payload", "totals")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("None")).cast("binary")) % FOLDS == HELD_OUT
    n_words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
    n_tokens = docs.where(~held_out).agg(F.sum(n_words + 1)).first()[0] or 0
    tallied = told.mapInArrow(_deleted_ratios(n_tokens, n_types), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    cells = np.zeros(CLASSES * STEPS)
    for row in tallied:  # at most one row per class and step
        cells[row["cell"]] = row["n"]
    weights = mixture_weights(cells.reshape(CLASSES, STEPS))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return told.mapInArrow(
        _scores(weights, n_tokens, n_types),
        f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scores of all documents."""
    return scored(documents(spark, data_dir))
