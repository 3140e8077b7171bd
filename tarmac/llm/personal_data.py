"""Find personal data: exact patterns, and a character tagger for the forms they miss.

E-mail addresses, IP addresses, card and phone numbers in their plain forms
are found by patterns over the whole text. A tagger trained on labelled spans
(see ``tagger``) adds forms such as ``(555) 555-0100`` or an address written
with spaces round the @. It reads overlapping windows wherever a digit or an @
stands, since every span holds one. Readings that two
windows cut are joined; of those that overlap, the one farthest from its
window's edge counts.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import tagger
from tarmac.llm.shared import documents

KINDS = ("email", "ip", "card", "phone")
# Every pattern passes over a run of like characters once, however long it is.
PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
# An e-mail address is found by its @ and host; the characters of its name are then counted off to the left.
HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
NAME_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
NUMBER_CHARACTERS = re.compile(r"[0-9 ().+-]+")
TRIGGER = re.compile("[0-9@]")
# Every form to tag has an @ or a run of at most 19 digits.
TAGGED = re.compile("(?<![0-9])[0-9]{1,19}(?![0-9])|@")
# Texts that give the training windows their surroundings, and how many windows are made of them.
SAMPLE_ROWS = 500
TRAINING_WINDOWS = 2500
STRIDE = tagger.WINDOW // 2
BATCH_WINDOWS = 4096

Span = tuple[int, int, int]
# How far a span lies from both edges of the window that it was read in, and the span.
Reading = tuple[int, int, Span]


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 if k % 2 else int(d) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _sound(kind: str, text: str) -> bool:
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in re.findall("[0-9]+", text))
    if kind == "card":
        return 16 <= len(_digits(text)) <= 19 and luhn(_digits(text))
    return kind == "email" or 8 <= len(_digits(text)) <= 15


def address_spans(text: str) -> list[tuple[int, int]]:
    """Leftmost e-mail addresses that do not overlap."""
    found, done = [], 0
    for host in HOST.finditer(text):
        before = text[max(done, text.rfind("@", done, host.start()) + 1) : host.start()]
        name = len(before) - len(before.rstrip(NAME_CHARACTERS))
        if name:
            done = host.end()
            found.append((host.start() - name, done))
    return found


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) of the plain forms, by kind and place; matches that fail their check are dropped."""
    found = [(0, *span) for span in address_spans(text)] if "@" in text else []
    for k, kind in enumerate(KINDS):
        if kind in PATTERNS and (kind != "phone" or "+" in text):
            found += [(k, *m.span()) for m in PATTERNS[kind].finditer(text) if _sound(kind, m[0])]
    return found


def _examples(rng: np.random.Generator) -> tuple[int | None, str]:
    """An invented item in one of the forms to learn, with its kind; None for numbers that are not personal data."""
    number = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    pick = lambda *forms: forms[rng.integers(len(forms))]
    name = "".join(chr(97 + c) for c in rng.integers(0, 26, rng.integers(3, 10))) + pick("", "." + number(2), number(1))
    host = pick("mail", "post", "web") + pick("", number(1)) + pick(".example", ".test", ".sample") + pick(".com", ".org", ".net")
    ip = [str(x) for x in rng.integers(0, 256, 4)]
    card = pick("4", "5") + number(14)
    card += next(d for d in "0123456789" if luhn(card + d))
    groups = [card[k : k + 4] for k in range(0, 16, 4)]
    area, first, last = number(3), number(3), number(4)
    return [
        (0, name + pick("@", "@", " @ ", "@ ") + host), (1, pick(".", ".", " . ").join(ip)), (2, pick("", " ", "-", ".").join(groups)),
        (3, pick(f"+1 ({area}) {first}-{last}", f"({area}) {first}-{last}", f"{area}-{first}-{last}", f"{area} {first} {last}", f"+{number(2)} {area} {first}{last}", f"{area}.{first}.{last}")),
        (None, pick(number(4), number(2), number(1) + "." + number(1), "#" + number(5), number(1) + "," + number(3), number(7), "19" + number(2) + "-" + number(2) + "-" + number(2))),
        (None, ""),
    ][rng.integers(6)]


def training_windows(texts: list[str], n: int, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Windows of the texts with an invented, labelled item set in at a random place."""
    rng, size = np.random.default_rng(seed), tagger.WINDOW
    plain = [t for t in (TRIGGER.sub("", t or "") for t in texts) if len(t) > 2 * size] or ["the of and " * 20]
    chars, tags = np.zeros((n, size), np.int64), np.zeros((n, size), np.int64)
    for row in range(n):
        text = plain[rng.integers(len(plain))]
        at, (kind, item) = int(rng.integers(0, len(text) - size)), _examples(rng)
        start = int(rng.integers(-8, size - 8))
        before, after = text[at : at + max(start - 1, 0)] + " ", " " + text[at + size : at + 2 * size] + " " * size
        whole = (before + item if start > 0 else item[max(-start, 0) :]) + after
        first, last = (len(before), len(before) + len(item)) if start > 0 else (0, len(item[max(-start, 0) :]))
        chars[row] = tagger.classes(whole[:size].ljust(size))
        if kind is not None and first < min(last, size):
            tags[row, first : min(last, size)] = 2 * kind + 2
            tags[row, first] = 2 * kind + 1
    return chars, tags


def train_tagger(docs: DataFrame) -> tagger.Weights:
    """Fit the tagger on windows of the first SAMPLE_ROWS texts."""
    chars, tags = training_windows([r[0] for r in docs.select("text").take(SAMPLE_ROWS)], TRAINING_WINDOWS)
    return tagger.train(chars, tags, len(KINDS))


def _added(kind: str, text: str) -> bool:
    """Whether a tagged form holds what its kind needs."""
    n = len(_digits(text))
    if kind == "email":
        return re.fullmatch(r"\S+ ?@ ?\S+\.\S+", text) is not None
    if kind == "ip":
        return len(re.findall("[0-9]+", text)) == 4 and text.count(".") == 3 and _sound(kind, text)
    if not NUMBER_CHARACTERS.fullmatch(text):
        return False
    return _sound(kind, text) if kind == "card" else 10 <= n <= 15 and n < len(text)


def _joined(read: list[Reading]) -> list[Reading]:
    """``read`` and, for readings of one kind that windows cut where they overlap, what they make together."""
    out, chain = list(read), None
    for left, right, (kind, a, b) in sorted(read, key=lambda x: x[2]):
        if chain and left == 0 and chain[1] == 0 and kind == chain[2][0] and a < chain[2][2] < b:
            chain = (chain[0], right, (kind, chain[2][1], b))
            out.append(chain)
        elif not chain or kind != chain[2][0] or b > chain[2][2]:
            chain = (left, right, (kind, a, b))
    return out


def tagged_spans(texts: list[str], plain: list[list[Span]], weights: tagger.Weights) -> list[list[Span]]:
    """What the tagger finds in each text beside its plain spans."""
    size, owners, starts, windows = tagger.WINDOW, [], [], []
    for n, text in enumerate(texts):
        covered = np.zeros(len(text) + 1, bool)
        for _, a, b in plain[n]:
            covered[a:b] = True
        marks = np.array([at for m in TAGGED.finditer(text) for at in (m.start(), m.end() - 1)], np.int64)
        marks = marks[~covered[marks]] // STRIDE if len(marks) else marks
        if not len(marks):
            continue
        kinds = np.concatenate([tagger.classes(text), np.full(2 * size, 5)])
        for k in np.unique(np.concatenate([marks, np.maximum(marks - 1, 0)])):
            owners.append(n)
            starts.append(int(k) * STRIDE)
            windows.append(kinds[k * STRIDE : k * STRIDE + size])
    read: list[list[Reading]] = [[] for _ in texts]
    for at in range(0, len(windows), BATCH_WINDOWS):
        tags = tagger.decode(weights, np.stack(windows[at : at + BATCH_WINDOWS]))
        for row in np.flatnonzero(tags.any(1)):
            n, start = owners[at + row], starts[at + row]
            for kind, a, b in tagger.spans(tags[row]):
                read[n].append((a if start else size, size - b, (kind, start + a, min(start + b, len(texts[n])))))
    out = []
    for n, found in enumerate(read):
        taken = [(a, b) for _, a, b in plain[n]]
        kept = []
        # Cut readings come last, the longest first.
        for _, _, (kind, a, b) in sorted(_joined(found), key=lambda x: (-min(x[:2]), x[2][1] - x[2][2], x[2])):
            if all(b <= c or a >= d for c, d in taken) and _added(KINDS[kind], texts[n][a:b]):
                taken.append((a, b))
                kept.append((kind, a, b))
        out.append(kept)
    return out


def find_spans(texts: list[str], weights: tagger.Weights) -> tuple[list[list[Span]], list[list[Span]]]:
    """Plain spans and all spans of each text, by kind and place."""
    plain = [pattern_spans(t) if TRIGGER.search(t) else [] for t in texts]
    return plain, [sorted(a + b) for a, b in zip(plain, tagged_spans(texts, plain, weights))]


def _listed(found: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in found)


def _texts(column: pa.Array) -> list[str]:
    return [t or "" for t in column.to_pylist()]


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with the number of plain spans per kind, their digest and all spans.

    Places are code points, ends exclusive. NULL texts are empty; repeated
    rows are reported as often as they come.
    """
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    weights = train_tagger(docs)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plain, found = find_spans(_texts(batch.column(1)), weights)
            counts = [pa.array([sum(k == kind for kind, _, _ in own) for own in plain], pa.int64()) for k in range(len(KINDS))]
            digests = [hashlib.sha256(_listed(own).encode()).hexdigest() for own in plain]
            yield pa.record_batch(
                [batch.column(0), *counts, pa.array(digests, pa.string()), pa.array(map(_listed, found), pa.string())],
                names=["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(find, f"doc_id {id_type}, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def masked(text: str, found: list[Span]) -> str:
    """``text`` with each span replaced by its kind in angle brackets; spans that overlap become one."""
    merged: list[list[int]] = []
    for kind, start, end in sorted(found, key=lambda span: span[1:]):
        if merged and start < merged[-1][2]:
            merged[-1][2] = max(end, merged[-1][2])
        else:
            merged.append([kind, start, end])
    ends = [0, *(end for _, _, end in merged)]
    return "".join(f"{text[at:start]}<{KINDS[kind]}>" for at, (kind, start, _) in zip(ends, merged)) + text[ends[-1] :]


def redacted(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with the personal data in the texts masked; NULL texts stay NULL."""
    weights = train_tagger(docs.select(F.col(text_column).alias("text")))
    place = docs.columns.index(text_column)

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place).to_pylist()
            found = find_spans([t or "" for t in texts], weights)[1]
            out = pa.array([t and masked(t, own) for t, own in zip(texts, found)], pa.string())
            yield pa.record_batch([*batch.columns[:place], out, *batch.columns[place + 1 :]], names=batch.schema.names)

    return docs.mapInArrow(redact, docs.schema)


def document_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data of all documents."""
    return personal_data(documents(spark, data_dir))
