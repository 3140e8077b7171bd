"""Pack token ids of documents into sequences of a fixed length.

Harmonic packing: a piece of length r belongs to the class k = capacity // r,
and a sequence of class k holds k pieces. Each worker numbers its own pieces
of a class; the number alone tells the sequence, so no worker waits for
another. A document is cut so that its pieces nearly fill the slots of their
classes. The few pieces left over in the last sequence of every class (their
number is bounded by the classes, not by the data) are packed together.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tarmac.llm.shared import documents, text_slices, written

CAPACITY = 2048
END_ID = 1
# A piece may leave this part of its slot empty before it is cut again.
SLACK = 1 / 64
# Distinct words whose ids a worker remembers.
REMEMBERED_WORDS = 1_000_000
WORDS_AT_ONCE = 64
WORD_END = "</w>"  # how the vocabulary marks the last piece of a word
ENDINGS = b".,;:!?"  # punctuation after a word, encoded apart from it
PIECES_PER_BUCKET = 2_000

PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, class int"


@lru_cache(maxsize=None)
def _rest_pieces(rest: int, capacity: int) -> tuple[int, ...]:
    pieces = []
    while rest:
        k = capacity // rest
        slot = capacity // k
        if slot - rest <= SLACK * slot:  # always so for short rests
            pieces.append(rest)
            break
        pieces.append(capacity // (k + 1))
        rest -= pieces[-1]
    return tuple(pieces)


def piece_lengths(n: int, capacity: int = CAPACITY) -> list[int]:
    """Lengths that a document of n tokens is cut into, in order."""
    return [capacity] * (n // capacity) + list(_rest_pieces(n % capacity, capacity))


class WordIds:
    """The ids of words by a tokenizer that ends every word with a piece of its own kind; a worker remembers them."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.is_last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.is_last[[k for piece, k in vocabulary.items() if piece.endswith(WORD_END)]] = True
        self.known: dict[bytes, bytes] = {b"": b""}

    def _encoded(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, "<u4") for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, words: list[bytes]) -> None:
        """Words of letters alone are encoded many at a time, which is twice as fast, and told apart by their last pieces."""
        texts = [w.decode("utf-8", "replace") for w in words]
        single = [k for k, text in enumerate(texts) if not text.isalpha()]
        letters = [k for k, text in enumerate(texts) if text.isalpha()]
        groups = [letters[k : k + WORDS_AT_ONCE] for k in range(0, len(letters), WORDS_AT_ONCE)]
        for group, ids in zip(groups, self._encoded([" ".join([texts[k] for k in group]) for group in groups])):
            ends = (4 * np.flatnonzero(self.is_last[ids]) + 4).tolist()
            if len(ends) == len(group):
                data = ids.tobytes()
                self.known.update((words[k], data[a:b]) for k, a, b in zip(group, [0, *ends], ends))
            else:
                single += group
        self.known.update((words[k], ids.tobytes()) for k, ids in zip(single, self._encoded([texts[k] for k in single])))


@lru_cache(maxsize=1)
def _word_ids(path: str) -> WordIds:
    return WordIds(path)


def encoded(texts: list[bytes], path: str) -> list[bytes]:
    """The ids of each text as little-endian unsigned 32-bit numbers.

    The tokenizer drops white space and case and never joins characters across
    white space, or a letter and the punctuation after it. So a text is the
    sequence of its words, whose ids are remembered.
    """
    words = _word_ids(path)
    known = words.known
    # A special token is matched as written, so a text that may have one keeps its case.
    found = [(text if b"<|" in text else text.lower()).split() for text in texts]
    new = set().union(*found).difference(known)
    if len(known) + len(new) > REMEMBERED_WORDS:
        known.clear()
        known[b""] = b""
        new = set().union(*found)
    ended = {word: core for word in new if word[-1] in ENDINGS and (core := word.rstrip(ENDINGS))[-1:].isalnum()}
    parts = new.difference(ended).union(ended.values(), {word[len(core) :] for word, core in ended.items()})
    words.learn(list(parts.difference(known)))
    known.update((word, known[core] + known[word[len(core) :]]) for word, core in ended.items())
    return [b"".join(map(known.__getitem__, own)) for own in found]


def document_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenize every document, add the end id and cut: one row per piece."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = END_ID.to_bytes(4, "little")
        for rows, data, at in text_slices(batches, "text"):
            out: list[tuple] = []
            raw = data.tobytes()
            texts = [raw[a:b] for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
            for doc_id, own in zip(rows.column(0).to_pylist(), encoded(texts, tokenizer)):
                ids = memoryview(own + end)
                start, total = 0, len(ids) // 4
                for n in piece_lengths(total, capacity):
                    out.append((doc_id, start, n, zlib.crc32(ids[4 * start : 4 * (start + n)]), total, capacity // n))
                    start += n
            columns = list(zip(*out)) or [()] * 6
            kinds = [pa.int64()] * 5 + [pa.int32()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "class"])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(cut, PIECE_SCHEMA)


def _pack_leftovers(capacity: int):
    def pack(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["length", "doc_id", "start", "ids_crc32"], ascending=[False, True, True, True])
        free: list[int] = []
        chosen, places = [], []
        for n in pieces["length"]:
            k = next((i for i, room in enumerate(free) if room >= n), len(free))
            if k == len(free):
                free.append(capacity)
            places.append(capacity - free[k])
            chosen.append(k)
            free[k] -= n
        return pieces.assign(sequence=chosen, place=places)

    return pack


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece its sequence_id and its offset there.

    ``pieces`` comes from :func:`document_pieces`, written. Repeated rows are
    packed as often as they come; an empty table gives an empty result.
    """
    order = ["doc_id", "start", "ids_crc32"]
    sizes = pieces.groupBy("class").agg(F.floor(F.count(F.lit(1)) / PIECES_PER_BUCKET + 1).alias("buckets"))
    # At most one row per possible length of a piece.
    dealt = pieces.join(F.broadcast(sizes), "class").withColumn("bucket", F.pmod(F.xxhash64(*order), "buckets"))
    counts = dealt.groupBy("class", "bucket").agg(F.count(F.lit(1)).alias("n"))
    whole = W.partitionBy("class")
    before = counts.select(
        "class", "bucket",
        (F.sum("n").over(whole.orderBy("bucket")) - F.col("n")).alias("before"),
        F.sum("n").over(whole).alias("total"),
    )
    numbered = (
        dealt.withColumn("number", F.row_number().over(W.partitionBy("class", "bucket").orderBy(*order)) - 1)
        .join(before, ["class", "bucket"])
        .withColumn("number", F.col("number") + F.col("before"))
        .withColumn("sequence", F.floor(F.col("number") / F.col("class")))
    )
    full = F.col("sequence") < F.floor(F.col("total") / F.col("class"))
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    in_order = W.partitionBy("sequence_id").orderBy("number").rowsBetween(W.unboundedPreceding, -1)
    filled = (
        numbered.where(full)
        .withColumn("sequence_id", F.col("sequence") * (capacity + 1) + F.col("class"))
        .withColumn("offset", F.coalesce(F.sum("length").over(in_order), F.lit(0)))
    )
    # At most class - 1 pieces of every class, whatever the size of the data.
    left = numbered.where(~full).select(*columns).groupBy().applyInPandas(
        _pack_leftovers(capacity), "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence long, place long"
    )
    return filled.select(*columns, "sequence_id", "offset").unionByName(
        left.select(*columns, (F.col("sequence") * (capacity + 1)).alias("sequence_id"), F.col("place").alias("offset"))
    )


def packed_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize, cut and pack; NULL and empty texts are the end id alone."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(written(document_pieces(docs, path, capacity), "pieces"), capacity)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of packed sequences."""
    return packed_documents(documents(spark, data_dir))
