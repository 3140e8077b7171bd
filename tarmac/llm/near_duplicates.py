"""Exact Jaccard join of documents on word n-grams, returned as groups of linked documents.

1. Documents with equal shingle sets form a class; its smallest id stands for it.
2. Two sets at the threshold share one of their rarest shingles: of n shingles,
   ordered by the number of documents that have them, the first
   n - ceil(t * n) + 1. Documents that share such a shingle meet in the tile of
   the smallest id that has it.
3. Tiles are banded by size: documents sorted by size meet only those large
   enough. Hashed bitmaps bound the overlap of a pair from above. Only documents
   left with a possible partner send their sets to the tile, where sorted sets
   are intersected. A tile reports no more links than it needs to connect what
   belongs together.
4. Documents of a large tile are first compared in slices, and every slice with
   the same few pivots. Near copies of one text are connected after that; only
   the documents left over are compared with those of all other slices.
5. Linked ids are contracted to components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.blocks import Keys, blocks, joined_totals, open_block, totals
from tarmac.llm.components import components
from tarmac.llm.shared import Words, documents, mixed, ngram_hashes, text_slices, words, written

# Documents of a tile; larger ones are split into cells.
TILE_ROWS = 2000

# Documents of a large tile that all its slices are compared with.
PIVOTS = 8

# Tasks that the copies of one text are dealt to.
COPY_PARTS = 1000


def shingle_set(found: Words, i: int, n: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word n-grams; a shorter text is one shingle, an empty one none."""
    own = found.hash[found.of[i] : found.of[i + 1]]
    return np.unique(ngram_hashes(own, min(n, max(len(own), 1))))


class ShingleSets:
    """Shingle sets of the documents of a block."""

    def __init__(self, payload: bytes, n: int):
        self.block = open_block(payload)
        found = words(self.block.data, self.block.at)
        self.sets = [shingle_set(found, i, n) for i in range(self.block.rows.num_rows)]
        self.all = np.concatenate(self.sets)

    def keys(self) -> Keys:
        return np.unique(self.all, return_counts=True)


def _signatures(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Size, fingerprints, bitmap and rarest shingles of every document; shingles no other document has are left out."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for payload, answer in zip(batch.column(0), batch.column(1)):
                block = ShingleSets(payload.as_py(), n)
                n_docs = joined_totals(answer.as_py())[np.searchsorted(block.keys()[0], block.all)] if len(block.all) else np.zeros(0, np.uint32)
                first, second, keys, maps, at = [], [], [], [], 0
                for own in block.sets:
                    first.append(int(np.add.reduce(mixed(own)).view(np.int64)))
                    second.append(int(np.bitwise_xor.reduce(mixed(own + np.uint64(7))).view(np.int64)))
                    maps.append(bitmap(own).tobytes())
                    count = n_docs[at : at + len(own)]
                    at += len(own)
                    length = len(own) - (percent * len(own) + 99) // 100 + 1 if len(own) else 0
                    rarest = np.argsort(count, kind="stable")[:length]
                    keys.append(own[rarest[count[rarest] > 1]].view(np.int64))
                ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
                yield pa.record_batch([
                    block.block.rows.column(0), pa.array(map(len, block.sets), pa.int64()), pa.array(first, pa.int64()), pa.array(second, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys), pa.int64())),
                    pa.array(maps, pa.binary()),
                ], names=["doc_id", "n_shingles", "fp1", "fp2", "keys", "bitmap"])

    table, buckets = blocks(docs)
    answers = written(totals(table, lambda payload: ShingleSets(payload, n).keys(), buckets), "shingle-counts")
    told = table.join(answers, "block", "left").select("payload", "totals")
    return told.mapInArrow(sign, "doc_id long, n_shingles long, fp1 long, fp2 long, keys array<long>, bitmap binary")


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, list[tuple]]]:
    """Tiles (leader, i, j) with the other columns of their rows, from rows sorted by tile."""
    tile, rows = None, []
    for batch in batches:
        for key, row in zip(zip(*(c.to_pylist() for c in batch.columns[:3])), zip(*(c.to_pylist() for c in batch.columns[3:]))):
            if key != tile and rows:
                yield tile, rows
                rows = []
            tile = key
            rows.append(row)
    if rows:
        yield tile, rows


def _by_tile(rows: DataFrame) -> DataFrame:
    return rows.repartition("leader", "i", "j").sortWithinPartitions("leader", "i", "j")


class Bitmaps:
    """Bitmaps of rows ordered by size, with at least two bits for every shingle.

    Rows of one size band differ by one doubling at most; the wider bitmap is
    then folded onto the narrower, which keeps the bound.
    """

    def __init__(self, sizes: np.ndarray, maps: list[np.ndarray]):
        self.sizes = sizes
        self.width = np.array([len(m) for m in maps])
        self.first = {int(w): int(np.searchsorted(self.width, w)) for w in np.unique(self.width)}
        self.own = {w: np.stack([m for m in maps if len(m) == w]) for w in self.first}
        self.folded = {w // 2: m[:, : w // 2] | m[:, w // 2 :] for w, m in self.own.items()}

    def possible(self, k: int, percent: int) -> np.ndarray:
        """Rows after k that may reach the threshold with row k."""
        last = int(np.searchsorted(self.sizes, self.sizes[k] * 100 // percent, "right"))  # the size band
        width = int(self.width[k])
        at = self.first[width]
        own = self.own[width][k - at]
        others = [self.own[width][k + 1 - at : last - at]]
        if 2 * width in self.first:
            others.append(self.folded[width][: max(0, last - self.first[2 * width])])
        apart = np.concatenate([np.bitwise_count(own ^ other).sum(1, dtype=np.int64) for other in others])
        both = self.sizes[k] + self.sizes[k + 1 : last]
        return k + 1 + np.flatnonzero((100 + percent) * ((both - apart) // 2) >= percent * both)


def _hopeful(percent: int):
    """Documents of a tile whose bitmap leaves them a possible partner there in another group."""

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile, rows in _grouped(batches):
            rows.sort(key=lambda row: row[1])
            sizes = np.array([row[1] for row in rows])
            maps = Bitmaps(sizes, [np.frombuffer(row[2], np.uint64) for row in rows])
            known = np.array([row[3] for row in rows])
            keep = np.zeros(len(rows), bool)
            for k in range(len(rows) - 1):
                near = maps.possible(k, percent)
                near = near[known[near] != known[k]]
                keep[near] = True
                keep[k] |= len(near) > 0
            if keep.any():
                ids = [row[0] for row, kept in zip(rows, keep) if kept]
                groups = known[keep]
                yield pa.record_batch(
                    [pa.array([x] * len(ids), kind) for x, kind in zip(tile, (pa.int64(), pa.int32(), pa.int32()))] + [pa.array(ids, pa.int64()), pa.array(groups, pa.int64())],
                    names=["leader", "i", "j", "doc_id", "known"],
                )

    return bound


def _tile_members(classes: DataFrame) -> DataFrame:
    """(leader, doc_id) for every document that shares a key with another."""
    keyed = classes.select("doc_id", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")).where("leader < last")
    return written(keyed.join(shared.select("key", "leader"), "key").select("leader", "doc_id").distinct(), "members")


def _part(parts: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(parts)).cast("int")


def _large_tiles(members: DataFrame) -> DataFrame:
    """(leader, parts, pivots) of the tiles that need more than one slice."""
    pivots = F.array_distinct(F.array(*(F.min_by("doc_id", F.xxhash64("doc_id", F.lit(k))) for k in range(PIVOTS))))
    sized = members.groupBy("leader").agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).cast("int").alias("parts"), pivots.alias("pivots"))
    return written(sized.where("parts > 1"), "large-tiles")


def _slices(members: DataFrame, large: DataFrame) -> DataFrame:
    """Cells (leader, i, j, doc_id, known) that hold every document once, and the pivots of its tile."""
    own = members.join(large.drop("pivots"), "leader", "left").withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn("i", _part("parts"))
    pivots = (
        large.withColumn("doc_id", F.explode("pivots"))
        .withColumn("i", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .where(F.col("i") != _part("parts"))
    )
    cells = own.select("leader", "i", "doc_id").unionByName(pivots.select("leader", "i", "doc_id"))
    return cells.select("leader", "i", F.col("i").alias("j"), "doc_id", F.col("doc_id").alias("known"))


def _left_over(members: DataFrame, large: DataFrame, groups: DataFrame) -> DataFrame:
    """Cells that bring together all pairs of a large tile but those within its largest group.

    ``groups`` (id, component) tells what is connected already. Cells with a
    negative i hold a slice of the largest group and one of the others.
    """
    known = (
        members.join(large.select("leader"), "leader", "left_semi")
        .join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
        .select("leader", "doc_id", F.coalesce("component", "doc_id").alias("known"))
    )
    known = written(known, "known")
    sizes = known.groupBy("leader", "known").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy("leader").agg(
        F.max_by("known", F.struct("n", "known")).alias("largest"),
        F.ceil(F.max("n") / TILE_ROWS).cast("int").alias("inner"),
        F.ceil((F.sum("n") - F.max("n")) / TILE_ROWS).cast("int").alias("outer"),
    )
    inside = F.col("known") == F.col("largest")
    own = F.when(inside, -1 - _part("inner")).otherwise(_part("outer"))
    others = F.when(inside, F.sequence(F.lit(0), F.col("outer") - 1)).otherwise(F.sequence(-F.col("inner"), F.col("outer") - 1))
    return (
        known.join(largest.where("outer > 0"), "leader")
        .withColumn("own", own).withColumn("other", F.explode(others))
        .select("leader", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "doc_id", "known")
    )


def _cell_links(docs: DataFrame, classes: DataFrame, cells: DataFrame, n: int, percent: int) -> DataFrame:
    """Links (a, b) between the known groups of documents that meet in a cell."""
    placed = cells.join(classes.select("doc_id", "n_shingles", "bitmap"), "doc_id").select("leader", "i", "j", "doc_id", "n_shingles", "bitmap", "known")
    hopeful = _by_tile(placed).mapInArrow(_hopeful(percent), "leader long, i int, j int, doc_id long, known long")
    tiles = hopeful.groupBy("doc_id", "known").agg(F.collect_set(F.struct("leader", "i", "j")).alias("tiles"))
    sets = docs.join(tiles, "doc_id").select("known", "text", "tiles").mapInArrow(
        _tiled_sets(n), "leader long, i int, j int, known long, shingles binary"
    )
    return _by_tile(sets).mapInArrow(_links(percent), "a long, b long")


def _tiled_sets(n: int):
    """Shingle sets of the documents, once for every tile they belong to."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for s in text_slices(batches, "text"):
            found = words(s.data, s.at)
            tiles = s.rows.column(2)
            repeats = np.diff(tiles.offsets.to_numpy())
            sets = [shingle_set(found, i, n).tobytes() for i in range(s.rows.num_rows)]
            flat = tiles.flatten()
            row = np.repeat(np.arange(len(sets)), repeats)
            yield pa.record_batch([
                flat.field(0), flat.field(1), flat.field(2), s.rows.column(0).take(pa.array(row)), pa.array([sets[r] for r in row], pa.binary()),
            ], names=["leader", "i", "j", "known", "shingles"])

    return spread


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """One bit for every shingle, in a power of two of them that is at least twice their number."""
    n = max(64, 2 << max(0, len(shingles) - 1).bit_length())
    bits = np.zeros(n, bool)
    bits[(shingles & np.uint64(n - 1)).astype(np.int64)] = True
    return np.packbits(bits).view(np.uint64)


def tile_links(ids: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """What the threshold connects within a tile, as links to the smallest id of each group.

    Sets with the same id belong together already.
    """
    order = sorted(range(len(ids)), key=lambda k: (len(sets[k]), ids[k]))
    ids, sets = [ids[k] for k in order], [sets[k] for k in order]
    sizes = np.array([len(s) for s in sets])
    maps = Bitmaps(sizes, [bitmap(s) for s in sets])
    group = np.unique(ids, return_inverse=True)[1]
    for k in range(len(sets) - 1):
        near = maps.possible(k, percent)
        near = near[group[near] != group[k]]
        if not len(near):
            continue
        joined = np.concatenate([sets[m] for m in near])
        place = np.minimum(np.searchsorted(sets[k], joined), sizes[k] - 1)
        starts = np.concatenate([[0], np.cumsum(sizes[near])[:-1]])
        overlap = np.add.reduceat(sets[k][place] == joined, starts, dtype=np.int64)
        for m in near[(100 + percent) * overlap >= percent * (sizes[k] + sizes[near])]:
            if group[m] != group[k]:
                group[group == group[m]] = group[k]
    smallest: dict[int, int] = {}
    members = sorted(set(zip(ids, group.tolist())))
    for own, g in members:
        smallest.setdefault(g, own)
    return [(smallest[g], own) for own, g in members if own != smallest[g]]


def _links(percent: int):
    """Links of tiles whose rows arrive one tile after another."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _grouped(batches):
            found = tile_links([row[0] for row in rows], [np.frombuffer(row[1], np.uint64) for row in rows], percent)
            if found:
                yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*found)], names=["a", "b"])

    return link


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest id that links lead to.

    Documents link when the Jaccard similarity of their lower-cased word
    n-gram sets is at least ``percent`` / 100. Texts without words have no
    shingles and link with nothing. Rows without an id take no part and keep
    NULL as their component; repeated rows are returned as often as they come.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    signed = written(_signatures(docs, n, percent), "signatures")
    text = ["n_shingles", "fp1", "fp2"]
    dealt = signed.drop("keys", "bitmap").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(COPY_PARTS)))
    same = dealt.where("n_shingles > 0").groupBy(*text, "part").agg(F.min("doc_id").alias("first"))
    same = written(same.withColumn("first", F.min("first").over(Window.partitionBy(*text))), "copies")
    first = F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(F.col("doc_id"))
    classed = dealt.join(same, [*text, "part"], "left").select("doc_id", "n_shingles", first.alias("first"))
    alone = signed.join(same.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi")
    members = _tile_members(alone)
    large = _large_tiles(members)
    groups = components(_cell_links(docs, alone, _slices(members, large), n, percent))
    if not large.isEmpty():
        rest = _cell_links(docs, alone, _left_over(members, large, groups), n, percent)
        groups = components(groups.select(F.col("component").alias("a"), F.col("id").alias("b")).unionByName(rest))
    return classed.join(groups.withColumnRenamed("id", "first"), "first", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first")).alias("component_id")
    )


def one_of_each_group(docs: DataFrame, n: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with only the smallest id of each group; rows without an id stay."""
    groups = near_duplicates(docs, n, percent, id_column, text_column)
    firsts = written(groups.where("doc_id = component_id").select(F.col("doc_id").alias(id_column)).distinct(), "firsts")
    return docs.join(firsts, id_column, "left_semi").dropDuplicates([id_column]).unionByName(docs.where(F.col(id_column).isNull()))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their group at 85% overlap of four-word shingles."""
    return near_duplicates(documents(spark, data_dir), n=4, percent=85)
