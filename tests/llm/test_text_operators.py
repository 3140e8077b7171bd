"""The text operators against plain Python on small rows with odd cases, all made up for these tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarmac.llm import language_model, mixing, near_duplicates, packing, personal_data, quality, repeated_text, tagger, url_lists

SCHEMA = "doc_id long, text string, source string, label string, count int"


def split(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgéß", k=rng.randint(2, 8))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    base = [prose(rng.randint(30, 200)) for _ in range(30)]
    edited = [" ".join("EDITED" if k == 60 else w for k, w in enumerate(t.split())) for t in base[:8]]
    passage = prose(70)
    return [None, "", " \n\t", "one", "Two words", "a " * 500, *base, *base[:4], base[0].upper(), *edited, prose(20) + " " + passage, prose(30) + "\n" + passage, prose(6000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, None if k % 9 == 0 else "AB"[k % 2], None, k) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def pairwise_groups(texts: list[str | None]) -> dict[int, tuple[int, int]]:
    """Number of four-word shingles and smallest linked id at 85%, from comparing all pairs."""
    sets = []
    for text in texts:
        own = split(text)
        sets.append({tuple(own[k : k + 4]) for k in range(max(1, len(own) - 3))} if own else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return {k: (len(s), g) for k, (s, g) in enumerate(zip(sets, group))}


def test_near_duplicates_equal_pairwise_comparison(docs, texts, none):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs, 4, 85).collect()}
    assert got == pairwise_groups(texts)
    assert near_duplicates.near_duplicates(none).count() == 0


def test_large_tiles_keep_every_link(spark, monkeypatch):
    """Many near copies of one text, and texts that share its middle but belong to other or to no groups."""
    monkeypatch.setattr(near_duplicates, "TILE_ROWS", 12)
    rng = random.Random(8)
    prose = lambda n: [str(rng.randrange(10**6)) for _ in range(n)]
    family, texts = prose(120), []
    for k in range(70):
        own = list(family)
        own[rng.choice([*range(50), *range(70, 120)])] = f"edit{k}"
        own[k % 2 * 119] = f"end{k}"
        texts.append(" ".join(own))
    for k in range(20):
        apart = prose(40) + family[50:70] + prose(40)
        texts.append(" ".join(apart))
        if k % 2:
            texts.append(" ".join(apart[:-2]))
    rng.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = pairwise_groups(texts)
    assert len({g for _, g in want.values()}) == 21
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs, 4, 85).collect()} == want


def test_compared_rows_grow_linearly_with_one_group(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_ROWS", 10)

    def compared(copies: int) -> int:
        members = spark.range(copies + 5).select(F.lit(0).cast("long").alias("leader"), F.col("id").alias("doc_id"))
        groups = spark.range(copies).select("id", F.lit(0).cast("long").alias("component"))
        large = near_duplicates._large_tiles(members)
        return near_duplicates._slices(members, large).count() + near_duplicates._left_over(members, large, groups).count()

    assert compared(2000) < 2.1 * compared(1000)


def test_repeated_bytes_equal_brute_force(docs, texts, none):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(b[k : k + 200] for b in raw for k in range(len(b) - 199))
    want = {}
    for doc_id, b in enumerate(raw):
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 199):
            if seen[b[k : k + 200]] > 1:
                gone[k : k + 200] = True
        kept = bytes(c for c, g in zip(b, gone) if not g)
        spans = int(np.count_nonzero(np.diff(np.append(0, gone.astype(int))) == 1))
        want[doc_id] = (len(b), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
    got = repeated_text.without_repeats(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == want
    assert repeated_text.without_repeats(none).count() == 0


def test_language_model_base_scores_and_gain_on_held_out_texts(docs, texts, none):
    tokens = {k: [*split(t), None] for k, t in enumerate(texts)}
    held_out = {k: zlib.crc32(str(k).encode()) % 7 == 2 for k in tokens}
    counts = Counter(w for k, own in tokens.items() if not held_out[k] for w in own)
    total = counts.total()
    got = {r.doc_id: r for r in language_model.scored(docs).collect()}
    for k, own in tokens.items():
        assert (got[k].held_out, got[k].n_tokens, got[k].train_tokens) == (held_out[k], len(own), total)
        assert got[k].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
    assert sum(r.score for r in got.values()) > sum(r.base_score for r in got.values())
    assert language_model.scored(none).count() == 0


def test_packing_is_a_round_trip_with_little_padding(docs, texts, none):
    rows = packing.packed_documents(docs).collect()
    assert {r.doc_id for r in rows} == set(range(len(texts)))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for doc_id, text in enumerate(texts):
        at, ids = 0, np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID], "<u4")
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) and r.doc_tokens == len(ids) for r in rows if r.doc_id == doc_id)
        for r in sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start):
            assert r.start == at
            at += r.length
        assert at == r.doc_tokens
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        ends = [0, *(a + n for a, n in sorted(places))]
        assert [a for a, _ in sorted(places)] == ends[:-1] and ends[-1] <= packing.CAPACITY
    assert packing.packed_documents(none).count() == 0


def test_remembered_words_give_the_ids_of_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "It's The END, the end... (x) ÉTÉ. été!? O'RE, 'S 12,5. <|ENDOFTEXT|> <|endoftext|>. Σ. ΟΔΟΣ, a\u0301. e.g., ... \u00a0x"
    ids = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert packing.encoded([text.encode(), b""], path) == [np.array(ids, "<u4").tobytes(), b""]


@pytest.mark.parametrize("words", [0, 4, 40, 300])
def test_short_documents_fill_their_sequences(spark, words):
    n = 300_000 // (words + 1)
    docs = spark.range(n).select(F.col("id").alias("doc_id"), F.repeat(F.lit("a "), words).alias("text"))
    rows = packing.packed_documents(docs)
    tokens, sequences = rows.agg(F.sum("length"), F.count_distinct("sequence_id")).first()
    assert tokens == n * (words + 1) >= 0.95 * sequences * packing.CAPACITY


def test_mix_meets_targets_and_repeats(docs, none):
    rows = mixing.mix(docs).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mixing.mix(docs).collect()), key=str)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert own[0].target <= 3 * own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.1 * own[0].target
        assert all(r.taken <= 3 * r.size for r in own)
    assert mixing.mix(none).count() == 0
    assert mixing.mixture(docs).columns == docs.columns


def test_mix_balances_lengths_across_sources(spark):
    rng = random.Random(3)
    # Source b, which weighs more, has the shorter documents.
    rows = [(k, "w " * int(rng.lognormvariate(5 if k % 3 else 4, 0.7) + 1), "ab"[k % 3 == 0], k) for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    mixed = mixing.mix(docs).collect()
    size = {s: sum(len(t) // 2 for _, t, source, _ in rows if source == s) for s in "ab"}
    level = sum(size.values()) / 3
    want = {"b": min(2 * level, 3 * size["b"])}
    want["a"] = min(sum(size.values()) - want["b"], 3 * size["a"])
    mean = lambda weight: sum(weight(r) * math.log(r.size) for r in mixed) / sum(weight(r) for r in mixed)
    usual = mean(lambda r: r.size)
    for source in "ab":
        own = [r for r in mixed if r.source == source]
        assert own[0].target == pytest.approx(want[source])
        assert sum(r.size * r.rate for r in own) == pytest.approx(want[source], rel=1e-5)
        assert sum(r.taken for r in own) == pytest.approx(want[source], rel=0.01)
        assert source == "b" and want["b"] == 3 * size["b"] or len({r.rate for r in own}) > 10
    even = mean(lambda r: r.size * r.target / r.source_size)
    assert abs(mean(lambda r: r.taken) - usual) < 0.5 * abs(even - usual)
    taken = Counter(r.doc_id for r in mixing.mixture(docs).collect())
    assert taken == Counter({r.doc_id: r.copies for r in mixed if r.copies})


def test_quality_measures_and_verdicts(docs, texts, none):
    got = {r.row.doc_id: r for r in quality.judged(docs).collect()}
    for k, text in enumerate(texts):
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(own, own[1:], own[2:]))
        covered = {i + j for i in range(len(own) - 2) if windows[tuple(own[i : i + 3])] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")]
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        measures = (got[k].n_words, got[k].word_chars, got[k].n_symbols, got[k].n_dup_lines, got[k].n_repeat_words)
        assert measures == (len(own), sum(map(len, own)), symbols, len(lines) - len(set(lines)), len(covered))
        assert got[k].base_failed == (len(own) < 50 or 100 * len(covered) > 50 * len(own))
        assert got[k].kept == (got[k].failed_rule is None) and not (got[k].kept and got[k].base_failed)
    assert quality.passing(docs).columns == docs.columns
    assert quality.judged(none).count() == 0


def test_cheap_quality_rules_come_first(spark):
    table = spark.range(1000).select("id", F.concat(F.repeat(F.lit("some words "), 200), F.col("id")).alias("text"))
    slow = F.regexp_count("text", F.lit("(s|o|m|e|w|r|d)+ [0-9]")) + F.col("id") < 100
    unlike = {"slow": slow, "fast": F.col("id") < 100}
    assert quality.cheapest_first(table, unlike) == ["fast", "slow"]
    assert quality.cheapest_first(table, {"none": F.col("id") < 0, "half": F.col("id") < 500}) == ["half", "none"]


def prose_of(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefghij", k=9)) for _ in range(n)]


def test_tagger_learns_forms_that_patterns_miss():
    texts = ["the quick brown fox jumps over the lazy dog and runs away from it " * 5]
    chars, tags = personal_data.training_windows(texts, 1500)
    weights = tagger.train(chars, tags, len(personal_data.KINDS))
    chars, tags = personal_data.training_windows(texts, 300, seed=11)
    assert (tagger.decode(weights, chars) == tags).mean() > 0.97
    text = "please call (555) 555-0142 or write bob@mail.example.com about it"  # invented
    plain, found = personal_data.find_spans([text], weights)
    assert plain == [[(0, 36, 56)]] and set(plain[0]) <= set(found[0])
    assert personal_data.masked("a b@c.de f", [(0, 2, 8)]) == "a <email> f"


def test_plain_spans_equal_the_patterns_tried_everywhere():
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(?:\.[0-9]+){3}",
        "card": r"[0-9](?:[\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    rng = random.Random(2)
    made = ["a@b.c", "1.2.3.4", "+1 (555) 555-0100", "4111 1111 1111 1111", "4111111111111111"]  # made up
    for _ in range(20_000):
        text = "".join(rng.choice(["@", ".", "1", "25", "a", "-", "+", " ", "x.y", "é", *made]) for _ in range(rng.randrange(14)))
        want = [(k, *m.span()) for k, kind in enumerate(personal_data.KINDS) for m in re.finditer(patterns[kind], text) if personal_data._sound(kind, m[0])]
        assert personal_data.pattern_spans(text) == want


@pytest.mark.parametrize("run", ["1", "a", "@", "1.", "a@", "+1", "+1(", "1 ", "@a.b", "a.", "-1"])
def test_long_runs_take_little_time(run):
    text = run * (1_000_000 // len(run))
    began = time.process_time()
    personal_data.pattern_spans(text + "@")
    if run == "1":
        assert personal_data.tagged_spans([text], [[]], None) == [[]]  # nothing to read for the tagger
    assert time.process_time() - began < 5


def test_address_cut_by_every_window_is_found_whole(monkeypatch):
    address = "longer.name.of.one @ post.office.example.tests"  # made up for the test
    text = "x" * 19 + " " + address + " " + "x" * 60
    tags = np.zeros((2, 64), np.int64)
    tags[0, 20:] = tags[1, : len(address) - 12] = 2
    tags[0, 20] = tags[1, 0] = 1  # what a window cuts off begins anew at its edge
    monkeypatch.setattr(tagger, "decode", lambda weights, windows: tags)
    assert personal_data.tagged_spans([text], [[]], None) == [[(0, 20, 20 + len(address))]]


def test_url_lists_hold_between_their_dates(spark):
    entries = spark.sql("""SELECT pattern, timestamp(day) AS listed_at, listed FROM VALUES
        ('bad.test', '2024-01-05', true), ('bad.test', '2024-01-10', false), ('ok.test/x', '2024-01-01', true), (NULL, '2024-01-01', true) AS t(pattern, day, listed)""")
    captures = spark.sql("""SELECT capture_id, url, timestamp(day) AS fetched_at FROM VALUES
        (1, 'http://a.BAD.test/p?q', '2024-01-04'), (2, 'http://a.bad.test/p', '2024-01-05'), (3, 'https://bad.test', '2024-01-10'),
        (4, 'https://ok.test/x/y#z', '2024-02-01'), (5, 'https://ok.test/xy', '2024-02-01'), (6, NULL, '2024-02-01') AS t(capture_id, url, day)""")
    got = {r.capture_id: r.blocked for r in url_lists.judged_captures(captures, entries).collect()}
    assert got == {1: False, 2: True, 3: False, 4: True, 5: False, 6: False}
