"""Helpers the text operators share: written intermediates and word hashes of Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.lineage import checkpoint_dir
from tarmac.sources.tables import read_table

# A word is a run of characters other than space, tab, LF, VT, FF and CR.
WORD = r"[^\x20\x09-\x0D]+"

_ODD = 0x9E3779B97F4A7C15
_CODE = np.arange(1, 257, dtype=np.uint64)
_CODE[65:91] = _CODE[97:123]  # A-Z as a-z


def marks(characters: bytes) -> np.ndarray:
    """Which of the 256 byte values are among ``characters``."""
    return np.isin(np.arange(256), list(characters))


SPACE = marks(b" \t\n\v\f\r")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def new_shared_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the session's checkpoint folder, which all executors share."""
    base = checkpoint_dir(spark.range(0))
    if base is None:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps read the files, so a lost executor never makes earlier steps
    run again and row numbers given from them stay the same.
    """
    path = new_shared_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_count(df: DataFrame) -> int:
    return df.agg(F.count(F.lit(1))).first()[0]


def all_finite(column: str) -> Column:
    """Whether a vector is neither NULL nor empty and has no NULL or non-finite component."""
    x = F.transform(F.col(column), lambda v: v.cast("double"))
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce((F.size(column) > 0) & sound, F.lit(False))


class Slice(NamedTuple):
    """Some rows of a batch with their text as one UTF-8 byte array; text i is data[at[i]:at[i + 1]]."""

    rows: pa.RecordBatch
    data: np.ndarray
    at: np.ndarray


def text_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 2 << 20) -> Iterator[Slice]:
    """Cut batches into runs of whole texts of about ``limit`` bytes, so that work arrays stay small.

    A text over the limit makes a slice of its own. NULL texts count as empty.
    """
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column))
        if not len(texts):
            continue
        kind = pa.binary() if pa.types.is_string(texts.type) or pa.types.is_binary(texts.type) else pa.large_binary()
        texts = texts.fill_null(b"" if pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type) else "").cast(kind)
        width = np.int32 if kind == pa.binary() else np.int64
        _, offsets, data = texts.buffers()
        at = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
            yield Slice(batch.slice(first, last - first), raw[at[first] : at[last]], at[first : last + 1] - at[first])
            first = last


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64, kept for later calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, 1 << 16), base, np.uint64)
        have[0] = 1
        _powers[base] = have = np.multiply.accumulate(have)
    return have[:n]


class Words(NamedTuple):
    """Words of a slice: byte start and end, hash with A-Z lower-cased, and of[i]:of[i + 1] the words of text i."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    of: np.ndarray


def words(data: np.ndarray, at: np.ndarray, space: np.ndarray = SPACE) -> Words:
    """The runs of bytes that ``space`` does not mark."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, none.astype(np.uint64), np.zeros(len(at), np.int64))
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(space[data], out=inside[:-1])
    opens = inside[:-1].copy()
    opens[1:] &= ~inside[:-2]
    closes = inside[:-1] & ~inside[1:]
    edge = at[1:-1]  # a word never runs on into the next text
    edge = edge[(edge > 0) & (edge < len(data))]
    opens[edge] = inside[edge]
    closes[edge - 1] = inside[edge - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    if not len(start):
        return Words(start, end, start.astype(np.uint64), np.zeros(len(at), np.int64))
    sums = np.add.reduceat(np.where(space, np.uint64(0), _CODE)[data] * powers(_ODD, len(data)), start)
    shift = powers(pow(_ODD, -1, 1 << 64), len(data))[start]
    return Words(start, end, mixed(sums * shift + np.uint64(1)), np.searchsorted(start, at))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n values from each position on; shorter than n: none."""
    if len(hashes) < n:
        return hashes[:0]
    total = hashes[: len(hashes) - n + 1].copy()
    for k in range(1, n):
        total = mixed(total) * np.uint64(_ODD) + hashes[k : len(hashes) - n + 1 + k]
    return mixed(total)
