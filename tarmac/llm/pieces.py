"""Encode texts with a SentencePiece model, keeping the place of every piece, and decode them again.

1. A text is normalised with the model's compiled character map: at every
   place the longest prefix with an entry is replaced. Each normalised byte
   records the source byte that it came from.
2. The normalised text is cut where no piece can reach across, before a space
   that follows a letter, and the parts are encoded; a worker remembers them.
3. The ends of the pieces are looked up in the record and so become places in
   the source text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from sentencepiece import sentencepiece_model_pb2

from tarmac.llm.shared import documents, text_slices

SPACE = "▁"  # how pieces write a space
PARTS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
# Parts that a worker remembers, and the longest of them in characters.
REMEMBERED_PARTS = 250_000
LONGEST_REMEMBERED = 64


def map_entries(compiled: bytes) -> dict[bytes, bytes]:
    """The replacements of a compiled character map: a double-array trie of keys, then the texts they lead to."""
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units, texts = np.frombuffer(compiled, np.uint32, size // 4, 4), compiled[4 + size :]
    labels, entries, waiting = np.arange(1, 256), {}, [(0, b"")]
    while waiting:
        node, key = waiting.pop()
        unit = int(units[node])
        base = node ^ (unit >> 10 << ((unit & 512) >> 6))
        if unit & 256:
            start = int(units[base]) & 0x7FFFFFFF
            entries[key] = texts[start : texts.index(b"\0", start)]
        nodes = base ^ labels
        found = units[np.minimum(nodes, len(units) - 1)] & 0x800000FF
        waiting += [(int(nodes[k]), key + bytes([labels[k]])) for k in np.flatnonzero((found == labels) & (nodes < len(units)))]
    return entries


class Normaliser:
    """The normalisation that a model asks for, with the source place of every byte it gives."""

    def __init__(self, rules: sentencepiece_model_pb2.NormalizerSpec):
        self.rules = rules
        self.entries = map_entries(rules.precompiled_charsmap)
        self.longest = max(map(len, self.entries), default=0)
        self.first = {key.decode("utf-8", "ignore")[:1] for key in self.entries}

    def _mapped(self, text: str, raw: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The mapped bytes, each with the place of its source byte."""
        own = np.frombuffer(raw, np.uint8)
        present = self.first and self.first.intersection(text)
        if not present:
            return own, np.arange(len(own))
        parts, places, at = [], [], 0
        for m in re.finditer(b"|".join(re.escape(c.encode()) for c in present), raw):
            start = m.start()
            if start < at:
                continue
            length = next((n for n in range(min(self.longest, len(raw) - start), 0, -1) if raw[start : start + n] in self.entries), 0)
            if length:
                new = self.entries[raw[start : start + length]]
                parts += [own[at:start], np.frombuffer(new, np.uint8)]
                places += [np.arange(at, start), np.full(len(new), start)]
                at = start + length
        return np.concatenate([*parts, own[at:]]), np.concatenate([*places, np.arange(at, len(own))])

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text and the source place of each of its UTF-8 bytes, with the end of the source last."""
        raw = text.encode()
        data, places = self._mapped(text, raw)
        space = data == 32
        if self.rules.remove_extra_whitespaces:
            keep = ~(space & np.append(True, space[:-1]))
            if keep.any() and space[np.flatnonzero(keep)[-1]]:
                keep[np.flatnonzero(keep)[-1]] = False
            data, places, space = data[keep], places[keep], space[keep]
        places = np.append(np.repeat(places, np.where(space, len(SPACE.encode()), 1)), len(raw))
        out = data.tobytes().decode().replace(" ", SPACE)
        if out and self.rules.add_dummy_prefix:
            return SPACE + out, np.append(np.full(len(SPACE.encode()), places[0]), places)
        return out, places


class Model:
    """A SentencePiece model that encodes part by part."""

    def __init__(self, path: str):
        proto = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            proto.ParseFromString(file.read())
        self.whole = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.normalised = Normaliser(sentencepiece_model_pb2.NormalizerSpec.FromString(proto.normalizer_spec.SerializeToString()))
        # The parts are normalised already.
        proto.normalizer_spec.Clear()
        proto.normalizer_spec.name = "identity"
        proto.normalizer_spec.add_dummy_prefix = proto.normalizer_spec.remove_extra_whitespaces = False
        self.plain = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        self.bytes = {p.piece for p in proto.pieces if p.type == kinds.BYTE}
        self.sizes = np.array([1 if p.type == kinds.BYTE else len(p.piece.encode()) for p in proto.pieces], np.int32)
        self.parted = not any(p.type == kinds.USER_DEFINED or re.search(f"[^{SPACE}]{SPACE}", p.piece) for p in proto.pieces)
        self.unknown = self.plain.unk_id()
        self.known: dict[str, bytes] = {}

    def _learn(self, parts: list[str]) -> None:
        """Remember id and size in bytes of the pieces of each part."""
        found = self.plain.encode(parts, num_threads=1)
        ends = np.cumsum([0, *map(len, found)]).tolist()
        pieces = np.empty((ends[-1], 2), np.int32)
        pieces[:, 0] = np.fromiter(chain.from_iterable(found), np.int32, ends[-1])
        pieces[:, 1] = self.sizes[pieces[:, 0]]
        for k in np.unique(np.searchsorted(ends, np.flatnonzero(pieces[:, 0] == self.unknown), "right") - 1):
            # An unknown piece stands for the characters it was made of.
            pieces[ends[k] : ends[k + 1], 1] = [1 if p in self.bytes else len(p.encode()) for p in self.plain.encode(parts[k], out_type=str)]
        data = pieces.tobytes()
        self.known.update((part, data[8 * a : 8 * b]) for part, a, b in zip(parts, ends, ends[1:]))

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text its piece ids, and the source byte at which each piece ends."""
        normal = [self.normalised(text) for text in texts]
        parts = [PARTS.findall(text) if self.parted else [text] if text else [] for text, _ in normal]
        new = set().union(*parts).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED_PARTS:
            self.known.clear()
            new = set().union(*parts)
        if new:
            self._learn(list(new))
        out = []
        for (_, places), own in zip(normal, parts):
            found = np.frombuffer(b"".join(map(self.known.__getitem__, own)), np.int32).reshape(-1, 2)
            out.append((found[:, 0], places[np.cumsum(found[:, 1], dtype=np.int64)].astype(np.int32)))
        for part in new:
            if len(part) > LONGEST_REMEMBERED:
                del self.known[part]
        return out


@lru_cache(maxsize=2)
def model(path: str) -> Model:
    return Model(path)


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, values)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(values).astype(np.int32), pa.int32()))


def encoded(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, ids and ends.

    Piece k covers the UTF-8 bytes of the source text from ends[k - 1] (0 for
    the first) to ends[k]. NULL and empty texts have no pieces; repeated rows
    are encoded as often as they come; an empty table gives an empty result.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = model(model_path)
        for s in text_slices(batches, "text"):
            found = own.encode([t or "" for t in s.rows.column(1).to_pylist()])
            yield pa.record_batch([s.rows.column(0), *map(_lists, zip(*found))], names=["doc_id", "ids", "ends"])

    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return docs.mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>, ends array<int>")


def decoded(table: DataFrame, model_path: str, ids_column: str = "ids") -> DataFrame:
    """``table`` with a column ``decoded`` (replaced if there is one), the text that its ids stand for; NULL ids give NULL."""
    table = table.drop("decoded")
    place = table.columns.index(ids_column)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = model(model_path).whole
        for batch in batches:
            texts = [own.decode(ids.values.to_numpy(zero_copy_only=False).tolist()) if ids.is_valid else None for ids in batch.column(place)]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "decoded"])

    return table.mapInArrow(decode, StructType([*table.schema.fields, StructField("decoded", StringType())]))


def piece_digests(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Number and digest of the pieces of every document, and the digest of the text decoded from them."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    table = decoded(encoded(documents(spark, data_dir), path).select("doc_id", "ids"), path)
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return table.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        digest(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"), digest(F.col("decoded")).alias("decoded_sha256"),
    )
