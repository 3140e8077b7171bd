"""Collocations against plain Python, on texts made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tarmac.llm import collocations


def expected(rows: list[tuple[str | None, str | None]], least: int, most_words: int, reported: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall(r"[^ \t]+", piece)
            own[()] += len(found)
            own.update(tuple(found[i : i + k]) for k in range(1, most_words + 1) for i in range(len(found) - k + 1))
    out = []
    for lang, own in counts.items():
        frequent = {p for p, a in own.items() if len(p) > 1 and a >= least}
        inside = {q for p in frequent for k in range(2, len(p)) for i in range(len(p) - k + 1) if own[q := p[i : i + k]] == own[p]}
        scored = []
        for p in frequent - inside:
            score, cut = min((1000 * own[p] * own[()] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -own[p], " ".join(p).encode(), own[p[:cut]], own[p[cut:]]))
        out += [(lang, k + 1, p.decode(), -a, left, right, own[()], -s) for k, (s, a, p, left, right) in enumerate(sorted(scored)[:reported])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows() -> list[tuple[str | None, str | None]]:
    rng = random.Random(3)
    vocabulary = ["a", "b", "The", "the", "é", "of", "New", "york", "x-y", "'s"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n"]) for _ in range(n))
    fixed = "in the long run everything counts! "
    out = [(rng.choice(["en", "en", "de", None, "und"]), text(rng.randrange(200)) + fixed * rng.randrange(3)) for _ in range(60)]
    return out + [("en", None), ("en", ""), (None, " .,\n"), ("fr", "once only"), ("en", "a " * 3000), out[0], out[0]]


@pytest.mark.parametrize(("least", "most_words"), [(5, 5), (2, 3), (40, 4)])
def test_collocations_equal_brute_force(spark, rows, least, most_words):
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, words int").repartition(5)
    got = collocations.collocations(docs, least, most_words, 30)
    assert sorted(map(tuple, got.collect())) == expected(rows, least, most_words, 30)
    assert collocations.collocations(docs.where("false")).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    a, n, left, right = 3 * 10**12 + 7, 9 * 10**15 + 1, 10**13 + 9, 7 * 10**12 + 3
    numbers = spark.createDataFrame([(a, n, left, right)], "a long, n long, l long, r long")
    assert numbers.select(collocations._score(*(numbers[c] for c in "anlr"))).first()[0] == 1000 * a * n // (left * right)


def test_index_counts_every_phrase():
    rng = np.random.default_rng(7)
    ids = np.append(rng.integers(0, 4, 500), 0)
    want = Counter(tuple(ids[i : i + k].tolist()) for k in range(2, 6) for i in range(len(ids) - k + 1) if ids[i : i + k].all())
    got = {tuple(ids[at : at + k].tolist()): int(n) for k, first, count in collocations.PhraseIndex(ids).phrases(5) for at, n in zip(first, count)}
    assert got == want
