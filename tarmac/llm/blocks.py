"""Documents in packed blocks, and counts of 64-bit keys over all blocks.

Counting every n-gram of a corpus as rows costs far more than the text itself.
Here a block of documents sends each of its distinct keys once, with its
count, in packed arrays dealt out by key; the totals come back to the block in
the order in which it sent them. A key that occurs everywhere arrives once per
block, so no key is hot. A block sends at most one array per key, whatever the
size of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.shared import Slice, new_shared_path, text_slices

BLOCK_BYTES = 4 << 20
# Text behind the keys that one task adds up, and behind one partition of the block table.
BUCKET_BYTES = 24 << 20
PARTITION_BYTES = 32 << 20

# Spark's limit on the buckets of a table.
MOST_PARTITIONS = 100_000

# Distinct keys of a block, ascending, with a count each.
Keys = tuple[np.ndarray, np.ndarray]


def _encode(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def open_block(payload: bytes) -> Slice:
    """The documents of a block: a batch (doc_id, text) and its text as bytes."""
    batch = pa.ipc.open_stream(payload).read_next_batch()
    return next(text_slices([batch], "text", 1 << 62))


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers in the fewest bytes that hold the largest, compressed."""
    width = np.min_scalar_type(int(numbers.max(initial=0))).itemsize
    return bytes([width]) + pa.compress(numbers.astype(f"u{width}").tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data[1:], n * data[0], "zstd"), f"u{data[0]}")


def blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """``docs`` (doc_id, text) as written rows (block, payload), and a number of buckets for their keys.

    The table is bucketed by block, so that joining it moves only what is
    joined to it and never the text. A text over ``block_bytes`` is a block of
    its own.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for s in text_slices(batches, "text", block_bytes):
            yield pa.record_batch([pa.array([_encode(s.rows)], pa.binary())], names=["payload"])

    spark = docs.sparkSession
    path = new_shared_path(spark, "blocks")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    packed = docs.mapInArrow(pack, "payload binary").withColumn("block", F.monotonically_increasing_id())
    name = "blocks_" + path.rsplit("-", 1)[1]
    partitions = min(size // PARTITION_BYTES + 8, MOST_PARTITIONS)
    packed.write.format("parquet").option("path", path).option("compression", "none").bucketBy(partitions, "block").saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only the name, which told Spark of the buckets; the files stay
    return table, size // BUCKET_BYTES + 8


def totals(
    table: DataFrame, keys_of: Callable[..., Keys], buckets: int, columns: tuple[str, ...] = ("payload",), told: Callable[[np.ndarray, np.ndarray], np.ndarray] = lambda total, first: total
) -> DataFrame:
    """(block, totals, marked): for every block what ``told`` makes of the summed counts of its keys, in key order.

    ``keys_of`` gets the values of ``columns`` of a block. ``told`` gets the
    totals and whether the block is the first that has the key. The sum of
    ``marked`` over all blocks is the number of distinct odd keys with a count.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, *values in zip(*(batch.column(k) for k in range(batch.num_columns))):
                keys, counts = keys_of(*(v.as_py() for v in values))
                bucket = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
                starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(keys) else bucket
                parts = list(zip(starts.tolist(), [*starts[1:].tolist(), len(keys)]))
                yield pa.record_batch([
                    pa.array(bucket[starts], pa.int64()), pa.array([block.as_py()] * len(parts), pa.int64()),
                    pa.array([keys[a:b].tobytes() for a, b in parts], pa.binary()), pa.array([_packed(counts[a:b]) for a, b in parts], pa.binary()),
                ], names=["bucket", "block", "keys", "counts"])

    def add(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("block")
        parts = [np.frombuffer(k, np.uint64) for k in group["keys"]]
        sizes = list(map(len, parts))
        keys = np.concatenate(parts)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        opens = np.append(True, keys[1:] != keys[:-1])
        counts = np.concatenate([_unpacked(c, n).astype(np.int64) for c, n in zip(group["counts"], sizes)])[order]
        total = np.add.reduceat(counts, np.flatnonzero(opens))
        marked = [int(np.count_nonzero((total > 0) & (keys[opens] % np.uint64(2) == 1))), *[0] * (len(parts) - 1)]
        answers = np.empty(len(keys), np.int64)
        answers[order] = told(total[np.cumsum(opens) - 1], opens)
        ends = np.cumsum([0, *sizes])
        return pd.DataFrame({"block": group["block"], "bucket": group["bucket"], "n": sizes, "totals": [_packed(answers[a:b]) for a, b in zip(ends, ends[1:])], "marked": marked})

    sent = table.select("block", *columns).mapInArrow(send, "bucket long, block long, keys binary, counts binary")
    return (
        sent.groupBy("bucket").applyInPandas(add, "block long, bucket long, n int, totals binary, marked long")
        .groupBy("block").agg(F.sort_array(F.collect_list(F.struct("bucket", "n", "totals"))).alias("totals"), F.sum("marked").alias("marked"))
    )


def joined_totals(parts: list[dict] | None) -> np.ndarray:
    """What a block was told of its keys, in key order."""
    return np.concatenate([np.zeros(0, np.int64), *(_unpacked(p["totals"], p["n"]) for p in parts or [])]).astype(np.int64)
