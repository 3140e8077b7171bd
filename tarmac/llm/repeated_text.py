"""Remove every byte covered by a string of 200 bytes that starts anywhere else too.

Every place of a text belongs to a bucket: that of the string of some bytes
that starts there. Buckets of 8 bytes are refined by the buckets of later
offsets: where a place and the one 8 bytes on keep their buckets, the 16 bytes
are equal, then 32, and so on, each round using the one before. A bucket's
identifier follows from its string alone, so all workers give the same; sorting
the identifiers from all documents tells which buckets hold more than one
place. Places alone in their bucket are settled and leave.

1. Every 200-byte string has an anchor, the 40-byte string in it with the
   smallest identifier. Equal strings have equal anchors at the same place.
2. Strings with a shared anchor are taken in runs of 16 starts, laid out from
   the anchor. If all that a run covers occurs again, so does each of its
   strings; if what its strings have in common does not, none of them does.
3. Only runs between the two have the buckets of their single strings sorted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.blocks import Keys, blocks, joined_totals, open_block, totals
from tarmac.llm.shared import documents, mixed, written

LENGTH, ANCHOR, RUN = 200, 40, 16
# Length of the strings whose buckets come first, and what joins two identifiers.
FIRST = 8
_JOIN = np.uint64(0xD6E8FEB86659FD93)
# Text that is worked on at a time; it takes some 60 bytes of memory per byte.
WORK_BYTES = 2 << 20


def _lowest(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of the ``width`` values from each place on."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = np.minimum(x[:-step], x[step:])
        done += step
    return x


class Strings:
    """Bucket identifiers of the strings of a block."""

    def __init__(self, payload: bytes):
        self.block = open_block(payload)
        data, self.at = self.block.data, self.block.at
        self.n = len(data)
        # The first identifiers are the bytes themselves, as numbers with their bits spread.
        grams = np.ndarray(max(self.n - FIRST + 1, 0), "<u8", np.ascontiguousarray(data), strides=(1,)) if self.n >= FIRST else np.zeros(0, np.uint64)
        self.buckets = {FIRST: mixed(grams)}
        self.starts, self.anchors = np.zeros(0, np.int64), np.zeros(0, np.int64)
        inside = np.zeros(self.n, bool)  # starts of strings that end within their text
        for a, b in zip(self.at[:-1], self.at[1:] - LENGTH + 1):
            inside[a : max(a, b)] = True
        if inside.any():
            bits = np.uint64(self.n.bit_length())
            ranked = self.prints(slice(0, self.n - ANCHOR + 1), ANCHOR) >> bits << bits
            ranked |= np.arange(len(ranked), dtype=np.uint64)
            self.starts = np.flatnonzero(inside)
            self.anchors = (_lowest(ranked, LENGTH - ANCHOR + 1)[self.starts] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)

    def _refined(self, length: int) -> np.ndarray:
        """Identifiers of all strings of ``length``, a power of two, from those of half the length, and so on."""
        if length not in self.buckets:
            done = max(n for n in self.buckets if n < length)
            ids = self.buckets[done]
            while done < length:
                later = ids[done:]
                ids = ids[: len(later)] * _JOIN
                ids += later
                done *= 2
            self.buckets[length] = ids
        return self.buckets[length]

    def prints(self, starts: np.ndarray | slice, length: int) -> np.ndarray:
        """Identifiers of strings of any length: two buckets that overlap settle it."""
        if not isinstance(starts, slice) and not len(starts):
            return np.zeros(0, np.uint64)
        part = 1 << (length - 1).bit_length() - 1
        own, on = self._refined(part), length - part
        later = slice(starts.start + on, starts.stop + on) if isinstance(starts, slice) else starts + on
        return mixed(own[starts] * _JOIN + own[later] + np.uint64(length))

    def anchor_keys(self) -> Keys:
        marked = np.zeros(self.n, bool)
        marked[self.anchors] = True
        return np.unique(self.prints(np.flatnonzero(marked), ANCHOR), return_counts=True)

    def _looked_up(self, keys: np.ndarray, wanted: np.ndarray, answer: list[dict]) -> np.ndarray:
        return joined_totals(answer)[np.searchsorted(keys, wanted)] if len(wanted) else np.zeros(0, np.uint32)

    def runs(self, anchors: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First starts of the runs with a shared anchor; identifiers of what a run covers (0 beyond the text) and has in common."""
        shared = np.zeros(self.n, bool)
        places = np.unique(self.anchors)
        shared[places] = self._looked_up(self.anchor_keys()[0], self.prints(places, ANCHOR), anchors) > 1
        on = shared[self.anchors]
        starts, anchors_of = self.starts[on], self.anchors[on]
        marked = np.zeros(self.n + RUN, bool)  # run k before an anchor begins RUN * k + RUN - 1 before it, maybe before the text
        marked[anchors_of - (anchors_of - starts) // RUN * RUN + 1] = True
        first = np.flatnonzero(marked) - RUN
        text = np.searchsorted(self.at, first + RUN - 1, "right") - 1
        whole = (first >= self.at[text]) & (first + RUN - 1 + LENGTH <= self.at[text + 1])
        covered = np.zeros(len(first), np.uint64)
        covered[whole] = self.prints(first[whole], LENGTH + RUN - 1)
        return first, covered, self.prints(first + RUN - 1, LENGTH - RUN + 1)

    def run_keys(self, anchors: list[dict]) -> Keys:
        _, covered, common = self.runs(anchors)
        return np.unique(np.concatenate([covered[covered > 0], common]), return_counts=True)

    def judged(self, anchors: list[dict], runs: list[dict]) -> tuple[np.ndarray, np.ndarray]:
        """Starts that are repeated for sure, and starts to compare one by one."""
        first, covered, common = self.runs(anchors)
        keys = np.unique(np.concatenate([covered[covered > 0], common]))
        n_common = self._looked_up(keys, common, runs)
        n_covered = np.zeros(len(first), np.uint32)
        n_covered[covered > 0] = self._looked_up(keys, covered[covered > 0], runs)
        # Where some occurrence of the common part differs around it, all of them show their strings.
        return self._spread(first[n_covered > 1]), self._spread(first[(n_common > 1) & (n_common > n_covered)])

    def _spread(self, first: np.ndarray) -> np.ndarray:
        marked = np.zeros(self.n + 2 * RUN, bool)
        for k in range(RUN):
            marked[first + k + RUN] = True
        return self.starts[marked[self.starts + RUN]]

    def string_keys(self, anchors: list[dict], runs: list[dict]) -> Keys:
        return np.unique(self.prints(self.judged(anchors, runs)[1], LENGTH), return_counts=True)

    def removed(self, anchors: list[dict], runs: list[dict], strings: list[dict]) -> np.ndarray:
        """Whether each byte lies in a repeated string."""
        sure, open_ = self.judged(anchors, runs)
        prints = self.prints(open_, LENGTH)
        again = open_[self._looked_up(np.unique(prints), prints, strings) > 1]
        edge = np.zeros(self.n + 1, np.int32)
        marked = np.zeros(self.n, bool)
        marked[sure] = marked[again] = True
        starts = np.flatnonzero(marked)
        edge[starts] += 1
        edge[starts + LENGTH] -= 1
        return np.cumsum(edge[:-1]) > 0


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for payload, *answers in zip(*(batch.column(k) for k in range(4))):
            strings = Strings(payload.as_py())
            gone = strings.removed(*(a.as_py() for a in answers))
            rows = []
            for a, b in zip(strings.at[:-1], strings.at[1:]):
                own = gone[a:b]
                opened = int(own[:1].sum()) + int(np.count_nonzero(own[1:] & ~own[:-1]))
                kept = strings.block.data[a:b][~own].tobytes()
                rows.append((b - a, int(own.sum()), opened, hashlib.sha256(kept).hexdigest(), kept))
            n_bytes, n_removed, n_spans, digest, kept = zip(*rows)
            yield pa.record_batch([
                strings.block.rows.column(0), pa.array(n_bytes, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(n_spans, pa.int64()),
                pa.array(digest, pa.string()), pa.array(kept, pa.binary()),
            ], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with the bytes kept and a digest of them.

    Strings never cross documents. NULL texts are empty and texts under 200
    bytes stay whole. A row that repeats another loses its text as any copy does.
    """
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    table, buckets = blocks(docs, WORK_BYTES)
    answer = lambda keys_of, *known: written(totals(table, keys_of, buckets, ("payload", *known)), "buckets").select("block", F.col("totals").alias(f"told_{len(known)}"))
    table = table.join(answer(lambda p: Strings(p).anchor_keys()), "block", "left")
    table = table.join(answer(lambda p, a: Strings(p).run_keys(a), "told_0"), "block", "left")
    table = table.join(answer(lambda p, a, r: Strings(p).string_keys(a, r), "told_0", "told_1"), "block", "left")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return table.select("payload", "told_0", "told_1", "told_2").mapInArrow(
        _kept, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of all documents, as sizes and digests."""
    return without_repeats(documents(spark, data_dir)).drop("kept")
