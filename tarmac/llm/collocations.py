"""Find collocations: phrases whose words stand together far more often than their parts would by chance.

1. Words and word pairs are counted over all documents. A frequent phrase has
   only frequent pairs, so texts are cut at all others.
2. Every shard of documents builds an FM-index of what is left, over word ids.
   Extending its intervals word by word gives all phrases of a few words with
   their counts, which are summed over the shards. The first shard that has a
   frequent phrase spells it out, so there is one row per phrase.
3. A phrase that occurs as often as one of its extensions to the left or right
   always stands in it and is dropped; the others are scored at their weakest cut.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tarmac.llm.blocks import Keys, blocks, joined_totals, open_block, totals
from tarmac.llm.shared import documents, marks, mixed, words, written

BREAKS = marks(b".,;:!?\n\v\f\r")  # no phrase reaches across these
APART = BREAKS | marks(b" \t")
LEAST, MOST_WORDS, REPORTED = 100, 5, 2000
NO_LANGUAGE = "und"
SHARD_BYTES = 2 << 20


class ShardWords:
    """The words of a block's documents, told apart by language, and which of them follow each other in a phrase."""

    def __init__(self, payload: bytes):
        block = open_block(payload)
        self.data, self.found = block.data, words(block.data, block.at, APART)
        self.languages = [lang or "" for lang in block.rows.column(0).to_pylist()]
        self.n_words = np.diff(self.found.of)
        self.text = np.repeat(np.arange(len(self.n_words)), self.n_words)
        seed = np.array([zlib.crc32(lang.encode()) for lang in self.languages], np.uint64)
        self.word = mixed(self.found.hash + mixed(seed)[self.text]) | np.uint64(1)
        n_breaks = np.append(0, np.cumsum(BREAKS[self.data]))
        start, end = self.found.start, self.found.end
        self.follows = np.flatnonzero((self.text[1:] == self.text[:-1]) & (n_breaks[end[:-1]] == n_breaks[start[1:]]))
        self.pair = mixed(mixed(self.word[self.follows]) + self.word[self.follows + 1]) & ~np.uint64(1)

    def keys(self) -> Keys:
        """All words (odd) and pairs (even) with their counts."""
        return np.unique(np.concatenate([self.word, self.pair]), return_counts=True)


class PhraseIndex:
    """An FM-index over word ids from 1; a 0 ends each run of words, the last one too."""

    def __init__(self, ids: np.ndarray):
        self.ids = ids
        # Every end is a symbol of its own, so the order of two suffixes is settled within their runs.
        ends = ids == 0
        rank = np.where(ends, np.cumsum(ends), ids + ends.sum())
        step = 1
        while True:
            key = rank * (rank.max(initial=0) + 1) + np.append(rank[step:], np.zeros(min(step, len(rank)), np.int64))
            self.order = np.argsort(key, kind="stable")
            key = key[self.order]
            settled = np.cumsum(np.append(False, key[1:] != key[:-1])[: len(key)])
            if not len(key) or settled[-1] == len(key) - 1:
                break
            rank = np.empty(len(key), np.int64)
            rank[self.order] = settled
            step *= 2
        self.before = ids[self.order - 1]  # the transform: the word before every suffix
        # Suffix k, with the word before it taken on, is suffix number j when came_from[j] == k.
        self.came_from = np.argsort(self.before, kind="stable")

    def phrases(self, most_words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For every length from 2 the phrases: one place of each, and its count."""
        label = self.ids[self.order]  # the interval of every suffix; 0 is none
        for length in range(2, most_words + 1):
            word, inner = self.before[self.came_from], label[self.came_from]
            inside = (word > 0) & (inner > 0)
            opens = inside.copy()
            opens[1:] &= (word[1:] != word[:-1]) | (inner[1:] != inner[:-1])
            label = np.where(inside, np.cumsum(opens), 0)
            first = np.flatnonzero(opens)
            yield length, self.order[first], np.bincount(label, minlength=len(first) + 1)[1:]


class ShardPhrases:
    """The longer phrases of a block, from texts cut at rare pairs."""

    def __init__(self, payload: bytes, pairs: list[dict], most_words: int):
        self.shard = ShardWords(payload)
        self.known, _ = self.shard.keys()
        self.told = joined_totals(pairs)
        joined = np.zeros(len(self.shard.word) + 1, bool)  # whether a word and the next make a frequent pair
        joined[self.shard.follows] = self.told[np.searchsorted(self.known, self.shard.pair)] > 0
        kept = np.flatnonzero(joined[:-1] | np.append(False, joined[:-2])[: len(self.shard.word)])
        ends = ~joined[kept]
        ids = np.zeros(len(kept) + int(ends.sum()), np.int64)
        places = np.arange(len(kept)) + np.cumsum(ends) - ends
        ids[places] = np.searchsorted(self.known, self.shard.word[kept]) + 1
        at = np.zeros(len(ids), np.int64)
        at[places] = kept
        keys, counts, first, lengths = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for length, place, count in PhraseIndex(ids).phrases(most_words):
            if length > 2:  # pairs are counted already
                first.append(at[place])
                counts.append(count)
                lengths.append(np.full(len(place), length))
                keys.append(mixed(ngram_at(self.shard.word, first[-1], length)))
        order = np.argsort(np.concatenate(keys))
        self.keys, self.counts, self.first, self.lengths = (np.concatenate(c)[order] for c in (keys, counts, first, lengths))

    def spelled(self, first: np.ndarray, length: int) -> pa.Array:
        """The phrases of ``length`` words from the words ``first`` on."""
        place = (first[:, None] + np.arange(length)).ravel()
        own = [self.shard.data[a:b].tobytes().lower() for a, b in zip(self.shard.found.start[place], self.shard.found.end[place])]
        return pa.array([b" ".join(own[k : k + length]) for k in range(0, len(own), length)], pa.binary()).cast(pa.string())


def ngram_at(hashes: np.ndarray, first: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n values from each of the places ``first`` on."""
    total = np.full(len(first), n, np.uint64)
    for k in range(n):
        total = mixed(total + hashes[first + k])
    return total


def _reported(most_words: int):
    """A row for every frequent phrase that a block is the first to have. Rows of no words count all words of a language."""

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for payload, pairs, longer in zip(*(batch.column(k) for k in range(3))):
                block = ShardPhrases(payload.as_py(), pairs.as_py(), most_words)
                shard, told = block.shard, joined_totals(longer.as_py())
                languages = pa.array(shard.languages, pa.string())

                def rows(first: np.ndarray, length: int, n: np.ndarray) -> pa.RecordBatch:
                    own = n > 1
                    first = first[own]
                    return pa.record_batch([
                        languages.take(pa.array(shard.text[first])), pa.array(np.full(len(first), length), pa.int32()), block.spelled(first, length), pa.array(n[own], pa.int64()),
                    ], names=["lang", "words", "phrase", "n"])

                place = np.zeros(len(block.known), np.int64)
                place[np.searchsorted(block.known, shard.pair)] = shard.follows
                place[np.searchsorted(block.known, shard.word)] = np.arange(len(shard.word))
                single = block.known % np.uint64(2) == 1
                yield rows(place[single], 1, block.told[single])
                yield rows(place[~single], 2, block.told[~single])
                for length in range(3, most_words + 1):
                    own = block.lengths == length
                    yield rows(block.first[own], length, told[own])
                sums = pa.table({"lang": languages, "n": shard.n_words}).group_by("lang").aggregate([("n", "sum")]).combine_chunks()
                yield pa.record_batch([
                    pa.array(sums["lang"].to_pylist(), pa.string()), pa.array([0] * len(sums), pa.int32()), pa.array([""] * len(sums), pa.string()), pa.array(sums["n_sum"].to_pylist(), pa.int64()),
                ], names=["lang", "words", "phrase", "n"])

    return report


def phrase_counts(docs: DataFrame, least: int = LEAST, most_words: int = MOST_WORDS) -> DataFrame:
    """Phrases of up to ``most_words`` words with ``least`` or more occurrences in their language.

    ``docs`` has lang and text. Columns: lang, words, phrase and n. Rows of no
    words hold the number of all words of a language. ``least`` is 2 or more.
    """
    # The first block that has a frequent phrase gets its count, the others a 1.
    told = lambda total, first: np.where(total >= least, np.where(first, np.maximum(total, 2), 1), 0)
    table, buckets = blocks(docs.select(F.col("lang").alias("doc_id"), "text"), SHARD_BYTES)
    pairs = written(totals(table, lambda payload: ShardWords(payload).keys(), buckets, told=told), "word-pairs")
    table = table.join(pairs.select("block", F.col("totals").alias("pairs")), "block", "left")

    def longer_keys(payload: bytes, pairs: list[dict]) -> Keys:
        block = ShardPhrases(payload, pairs, most_words)
        return block.keys, block.counts

    longer = written(totals(table, longer_keys, buckets, ("payload", "pairs"), told), "phrases")
    table = table.join(longer.select("block", F.col("totals").alias("longer")), "block", "left")
    found = table.select("payload", "pairs", "longer").mapInArrow(_reported(most_words), "lang string, words int, phrase string, n long")
    every_word = found.where("words = 0").groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))
    return found.where("words > 0").unionByName(every_word)


def _score(together: Column, everything: Column, first: Column, rest: Column) -> Column:
    """floor(1000 * together * everything / (first * rest)), exact beyond 64 bits."""
    wide = lambda x: x.cast("decimal(19,0)")
    return F.call_function("div", F.lit(1000).cast("decimal(4,0)") * wide(together) * wide(everything), wide(first) * wide(rest))


def collocations(
    docs: DataFrame, least: int = LEAST, most_words: int = MOST_WORDS, reported: int = REPORTED, text_column: str = "text", language_column: str = "lang"
) -> DataFrame:
    """The best-scored phrases of two words or more per language.

    A phrase is cut in two where that gives the lowest score: 1000 times its
    count ``a`` and the number ``n`` of all words, over the counts ``l`` and
    ``r`` of the parts. A-Z count as a-z. NULL texts are empty, documents
    without a language share one (``und``), repeated rows count as often as
    they come, and an empty table gives an empty result.
    """
    docs = docs.select(F.coalesce(F.col(language_column), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text_column).alias("text"))
    counts = written(phrase_counts(docs, least, most_words), "phrase-counts")
    everything = counts.where("words = 0").select("lang", F.col("n").alias("n_words"))
    part = lambda name, n: counts.where("words > 0").select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    spelled = F.split("phrase", " ")
    inner = lambda start: F.array_join(F.slice(spelled, F.lit(start), F.col("words") - 1), " ").alias("phrase")
    extended = counts.where("words > 2").select("lang", "n", inner(2)).unionByName(counts.where("words > 2").select("lang", "n", inner(1)))
    cuts = (
        counts.where("words > 1").join(extended, ["lang", "phrase", "n"], "left_anti")
        .withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
        .withColumn("first", F.array_join(F.slice(spelled, F.lit(1), F.col("cut")), " "))
        .withColumn("rest", F.array_join(F.slice(spelled, F.col("cut") + 1, F.col("words")), " "))
        .join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).join(everything, "lang")
    )
    weakest = F.min(F.struct(_score(F.col("n"), F.col("n_words"), F.col("l"), F.col("r")).alias("score"), "cut", "l", "r"))
    scored = cuts.groupBy("lang", "phrase").agg(F.max("n").alias("a"), F.max("n_words").alias("n"), weakest.alias("weakest"))
    rank = F.row_number().over(W.partitionBy("lang").orderBy(F.desc("weakest.score"), F.desc("a"), "phrase"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= reported).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"
    )


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collocations of all documents."""
    return collocations(documents(spark, data_dir))
