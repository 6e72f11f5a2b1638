"""Search of texts for credentials.

Three patterns find what is written like a secret: an assignment to a name
such as ``token``, a cloud access key, and a long run of hexadecimal digits.
Beyond them, every long unbroken string is scanned with a sliding window whose
Shannon entropy is kept up to date from the counts of its characters: one
character enters and one leaves at each step, so a string of any length takes
time in proportion to it. Each character class has its own threshold, because
random hexadecimal digits reach less entropy than random base64. Strings on
the allow-list (numbers, words, paths, published example keys) are left alone.

Defined cases: a null or empty text has no secret. Spans are code point
offsets, end exclusive, in order of their start. A string found by entropy
that touches a pattern's span isn't reported twice. Repeated rows get equal
results, other columns pass through.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.llm.spans import Span, add_free, masked
from demandkit.llm.workers import prepare_workers

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
PATTERN_KINDS = ["assign", "access", "hex"]

WINDOW = 24
UNBROKEN = re.compile(rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{WINDOW},}}")
#: Character classes with the entropy, in bits per character, of a secret.
CLASSES = [("entropy_hex", re.compile(rf"[0-9A-Fa-f]{{{WINDOW},}}"), 3.0), ("entropy_base64", re.compile(rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}"), 3.9)]
KINDS = PATTERN_KINDS + [name for name, _, _ in CLASSES]
ALLOWED = [
    re.compile(r"[0-9_=-]+"),  # numbers and rulers
    re.compile(r"[^0-9]+"),  # words and paths without a digit
    re.compile(r"[^A-Za-z]+"),
    re.compile(r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"),  # UUIDs
    re.compile(r".*EXAMPLE.*"),  # keys that documentation publishes
    re.compile(r"(/?[A-Za-z]+[0-9]{0,4}[/_-])+[A-Za-z]*[0-9]*"),  # slugs and paths
]

SPANS = "array<struct<kind: string, start: long, end: long>>"
_TERM = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def random_stretches(string: str, threshold: float) -> Iterator[tuple[int, int]]:
    """Stretches covered by windows whose entropy reaches the threshold."""
    most = WINDOW * (math.log2(WINDOW) - threshold)
    counts: dict[str, int] = {}
    total, begin, end = 0.0, -1, -1
    for i, entering in enumerate(string):
        n = counts.get(entering, 0)
        counts[entering] = n + 1
        total += _TERM[n + 1] - _TERM[n] if n < WINDOW else 0.0
        if i >= WINDOW - 1:
            # The entropy is log2(WINDOW) less the mean of n * log2(n).
            if total <= most + 1e-9:
                if i - WINDOW + 1 > end:
                    if end > 0:
                        yield begin, end
                    begin = i - WINDOW + 1
                end = i + 1
            leaving = string[i - WINDOW + 1]
            n = counts[leaving]
            counts[leaving] = n - 1
            total += _TERM[n - 1] - _TERM[n]
    if end > 0:
        yield begin, end


def _random_strings(text: str) -> Iterator[Span]:
    """Stretches of unbroken strings that look random for their characters."""
    for m in UNBROKEN.finditer(text):
        if any(a.fullmatch(m[0]) for a in ALLOWED):
            continue
        for kind, members, threshold in CLASSES:
            for run in members.finditer(m[0]):
                at = m.start() + run.start()
                for start, end in random_stretches(run[0], threshold):
                    yield kind, at + start, at + end


def find_secrets(text: str) -> list[Span]:
    """Kind, start and end of every secret in a text."""
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    add_free(spans, _random_strings(text), len(text))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_spans(df: DataFrame, text_col: str = "text", out: str = "secrets") -> DataFrame:
    """Add the secrets of every text as an array of kind, start and end."""
    prepare_workers(df.sparkSession)

    @F.pandas_udf(SPANS)
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in texts:
            yield pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(t)] if t else [] for t in series], dtype=object)

    return df.withColumn(out, scan(F.col(text_col)))


def without_secrets(df: DataFrame, text_col: str = "text", mask: str = "[removed]") -> DataFrame:
    """Replace the secrets inside every text by ``mask``; null texts stay null."""
    prepare_workers(df.sparkSession)

    @F.pandas_udf("string")
    def clean(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in texts:
            yield pd.Series([masked(t, find_secrets(t), mask) if t else t for t in series], dtype=object)

    return df.withColumn(text_col, clean(F.col(text_col)))
