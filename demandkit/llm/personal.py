"""Search of texts for personal data.

Four patterns find e-mail addresses, IP addresses, payment cards (checked by
their last digit) and international phone numbers. A linear-chain conditional
random field finds what is written less strictly: national phone numbers and
identity numbers, told by the shapes of the words and of their neighbours. It
is trained from a small labelled table, ``EXAMPLES`` or one's own, and decoded
by Viterbi for many stretches of text at once.

What the field looks for has digits, so it reads the words around every group
of digits in the text, however long the text is.

Defined cases: a null or empty text has no personal data. Spans are code point
offsets, end exclusive. A found number that touches a pattern's span isn't
reported twice. Repeated rows get equal results, other columns pass through.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.llm.spans import Span, add_free
from demandkit.llm.workers import prepare_workers

PATTERN_KINDS = ["email", "ip", "card", "phone"]
MODEL_KINDS = ["local_phone", "identity_number"]
KINDS = PATTERN_KINDS + MODEL_KINDS
SPANS = "array<struct<kind: string, start: long, end: long>>"

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match can only begin where its digits begin, so long numbers take linear time.
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Invented sentences; a labelled stretch is written [kind:text].
EXAMPLES = """
call me on [local_phone:555-0142] after six
tel [local_phone:(212) 555-0187] or write
Phone: [local_phone:020 7946 0958] office hours
reach the desk at [local_phone:415-555-0133] today
fax [local_phone:(030) 23125 014] Berlin
mobile [local_phone:06 39 98 01 23] le soir
my number is [local_phone:617 555 0199] thanks
ring [local_phone:01632 960 983] for a table
contact (office) [local_phone:(503) 555-0110] ext
home [local_phone:91 055 52 41] por favor
support line [local_phone:800-555-0100] is free
whatsapp [local_phone:612 345 678] gracias
SSN [identity_number:078-05-1120] on file
social security number [identity_number:219-09-9999] was sent
her id is [identity_number:457-55-5462] please check
ssn: [identity_number:987-65-4320] valid
insured as [identity_number:123-45-6789] since then
the number [identity_number:321-54-9876] belongs to him
version 2.0 of the licence
released in 2021 and again in 2022
pages 120-134 of volume 12
order 4711 costs 19.99 in total
on 2024-05-17 at 10:30 we met
from 12-05-2023 to 14-05-2023
chapter 12 section 34 paragraph 56
about 1500 people and 300 cars
ISBN 978-3-16-148410-0 paperback
the years 1914-1918 and 1939-1945
4736962573099581 was printed there
server 10.0.0.12 port 8080 is down
token = 04dbebab91ab85687d33eeaaf9ac699e next
the 100 metres in 9.58 seconds
population 83,240,525 in 2020
part no 12-345-6789-0 in stock
grew by 12.5 % or 1,250 units
room 101 floor 12 building 7
scores of 21-19 21-17 in the final
32 000 pieces and 128 256 more
CC BY-NC 4.0 licence
model 737-800 landed at 18:45
""".strip().split("\n")

LABELS = ["out", *[f"{edge} {kind}" for kind in MODEL_KINDS for edge in ("begin", "in")]]
FEATURES = 1 << 12
#: Characters read on either side of a group of digits.
CONTEXT = 60
DIGITS, TOKEN = re.compile(r"[0-9]{2,}"), re.compile(r"\S+")
TRAILING = "!\"#$%&'*,.:;<=>?@]|"


@dataclass
class Field:
    """Weights of the features by label, and of each label after another."""

    emit: np.ndarray
    follow: np.ndarray


def _hashed(name: str) -> int:
    code = 2166136261
    for c in name.encode():
        code = (code ^ c) * 16777619 & 0xFFFFFFFF
    return code % FEATURES


@lru_cache(1 << 14)
def word_shape(word: str) -> str:
    """Digits as 9 and letters as a, with repeats of letters written once."""
    shape = re.sub(r"[0-9]", "9", re.sub(r"[^\W\d_]+", "a", word[:40]))
    return shape if len(shape) < 16 else shape[:15] + "~"


@lru_cache(1 << 15)
def _own_features(before: str, shape: str, after: str, word: str) -> tuple[int, ...]:
    digits = min(shape.count("9"), 12)
    names = (f"s {shape}", f"b {before}", f"a {after}", f"bs {before} {shape}", f"sa {shape} {after}", f"d {digits}", f"w {word}", "any")
    return tuple(_hashed(n) for n in names)


def token_features(words: list[str]) -> np.ndarray:
    """Numbers of the features of every word, one row each."""
    shapes = ["<", *map(word_shape, words), ">"]
    return np.array([_own_features(*shapes[i : i + 3], "" if re.search("[0-9]", w) else w.lower()[:20]) for i, w in enumerate(words)], np.int64)


def _padded(rows: list[np.ndarray], emit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    scores = np.zeros((len(rows), max(map(len, rows)), len(LABELS)))
    for i, features in enumerate(rows):
        scores[i, : len(features)] = emit[features].sum(axis=1)
    return scores, np.array([len(r) for r in rows])


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def train_field(examples: list[tuple[list[str], list[int]]], rounds: int = 150, rate: float = 0.1, decay: float = 1e-3) -> Field:
    """Maximise the examples' conditional likelihood by gradient steps.

    An example is a list of words and a list of the numbers of their labels.
    """
    rows = [token_features(words) for words, _ in examples]
    n, size = len(LABELS), sum(len(r) for r in rows)
    field = Field(np.zeros((FEATURES, n)), np.zeros((n, n)))
    squares = Field(np.full((FEATURES, n), 1e-8), np.full((n, n), 1e-8))
    for _ in range(rounds):
        emit, follow = -decay * size * field.emit, -decay * size * field.follow
        for features, (_, labels) in zip(rows, examples):
            scores = field.emit[features].sum(axis=1)
            ahead, behind = scores.copy(), np.zeros_like(scores)
            for t in range(1, len(scores)):
                ahead[t] += _logsum(ahead[t - 1][:, None] + field.follow, 0)
            for t in range(len(scores) - 2, -1, -1):
                behind[t] = _logsum(field.follow + (scores[t + 1] + behind[t + 1])[None, :], 1)
            total = _logsum(ahead[-1], 0)
            gap = -np.exp(ahead + behind - total)
            gap[np.arange(len(labels)), labels] += 1
            np.add.at(emit, features, gap[:, None, :])
            for t in range(1, len(scores)):
                follow -= np.exp(ahead[t - 1][:, None] + field.follow + scores[t] + behind[t] - total)
                follow[labels[t - 1], labels[t]] += 1
        for weights, step, square in ((field.emit, emit, squares.emit), (field.follow, follow, squares.follow)):
            square += step**2
            weights += rate * step / np.sqrt(square)
    return field


def viterbi(rows: list[np.ndarray], field: Field) -> list[np.ndarray]:
    """The best labels of several feature tables, decoded side by side."""
    scores, lengths = _padded(rows, field.emit)
    best, back = scores[:, 0], np.zeros(scores.shape, np.int64)
    for t in range(1, scores.shape[1]):
        steps = best[:, :, None] + field.follow[None]
        back[:, t] = steps.argmax(axis=1)
        # A sequence that has ended keeps its scores.
        best = np.where((t < lengths)[:, None], steps.max(axis=1) + scores[:, t], best)
    out = []
    for i, length in enumerate(lengths):
        labels = np.empty(length, np.int64)
        labels[-1] = best[i].argmax()
        for t in range(length - 1, 0, -1):
            labels[t - 1] = back[i, t, labels[t]]
        out.append(labels)
    return out


def parse_example(line: str) -> tuple[list[str], list[int]]:
    """Words and labels of a sentence with stretches marked [kind:text]."""
    words: list[str] = []
    labels: list[int] = []
    for part in re.split(r"(\[\w+:[^\]]+\])", line):
        kind, _, text = part[1:-1].partition(":") if part.startswith("[") else ("", "", part)
        own = text.split()
        words += own
        labels += [LABELS.index(f"{'in' if i else 'begin'} {kind}") if kind else 0 for i in range(len(own))]
    return words, labels


def _passes_luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans of the four patterns, by kind and then by start."""
    spans = []
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at)):
            spans.append(("email", start, domain.end()))
            done = domain.end()
        at = text.find("@", max(at + 1, done))
    if DIGITS.search(text) or "." in text:
        spans += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m.groups())]
    for m in CARD.finditer(text):
        if len(m[0]) >= 16 and 16 <= len(digits := re.sub("[^0-9]", "", m[0])) <= 19 and _passes_luhn(digits):
            spans.append(("card", *m.span()))
    spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return spans


def _number_contexts(text: str) -> Iterator[list[tuple[int, int]]]:
    """Word offsets of the stretches around groups of digits."""
    begin = end = -1
    for m in DIGITS.finditer(text):
        if m.start() - CONTEXT > end:
            if end > 0:
                yield _words(text, begin, end)
            begin = max(0, m.start() - CONTEXT)
        end = min(len(text), m.end() + CONTEXT)
    if end > 0:
        yield _words(text, begin, end)


def _words(text: str, begin: int, end: int) -> list[tuple[int, int]]:
    found = [m.span() for m in TOKEN.finditer(text, begin, end)]
    return [(s, s + (len(text[s:e].rstrip(TRAILING)) or e - s)) for s, e in found]


def find_personal_data(texts: list[str], field: Field) -> list[list[Span]]:
    """Kind, start and end of the personal data in each text, by kind and start."""
    found = [pattern_spans(t) for t in texts]
    stretches = [(i, words) for i, t in enumerate(texts) for words in _number_contexts(t)]
    stretches.sort(key=lambda s: len(s[1]))
    numbers: list[list[Span]] = [[] for _ in texts]
    for part in range(0, len(stretches), 64):
        batch = stretches[part : part + 64]
        labels = viterbi([token_features([texts[i][s:e] for s, e in words]) for i, words in batch], field)
        for (i, words), own in zip(batch, labels):
            at = 0
            while at < len(words):
                name, after = LABELS[own[at]], at + 1
                if name.startswith("begin "):
                    while after < len(words) and LABELS[own[after]] == f"in {name[6:]}":
                        after += 1
                    start, end = words[at][0], words[after - 1][1]
                    digits = sum(c.isdigit() for c in texts[i][start:end])
                    if 7 <= digits <= 12:
                        numbers[i].append((name[6:], start, end))
                at = after
    for text, spans, more in zip(texts, found, numbers):
        add_free(spans, more, len(text))
    return [sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])) for spans in found]


def personal_spans(df: DataFrame, text_col: str = "text", out: str = "personal", examples: list[str] = EXAMPLES) -> DataFrame:
    """Add the personal data of every text as an array of kind, start and end."""
    prepare_workers(df.sparkSession)
    field = train_field([parse_example(line) for line in examples])

    @F.pandas_udf(SPANS)
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in texts:
            found = find_personal_data([t or "" for t in series], field)
            yield pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in spans] for spans in found], dtype=object)

    return df.withColumn(out, scan(F.col(text_col)))
