"""Encoding and decoding with a SentencePiece byte-pair vocabulary.

A text's encoding is the merge order's only fixed point: a sequence of pieces
is the encoding exactly when every two neighbours would also stay apart if
they were encoded alone. So each prefix of a string has one last piece, the
piece that ends there and is compatible with the last piece of the prefix
before it. An Aho-Corasick automaton reports the pieces ending at each
position, a table keeps the last piece of every prefix, and the ids are read
from its end backwards. Compatibility of two pieces is worked out once.

Texts are cut where no piece can reach across: before spaces and around line
breaks. A worker remembers the encodings of the words it has seen, up to a
fixed number.

Defined cases: a null text has null ids, an empty text no ids. Characters
outside the vocabulary become byte pieces. Repeated rows get equal results,
other columns pass through.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from demandkit.llm.workers import prepare_workers

#: What a model's pieces write for a space.
SPACE = "▁"
#: Words whose ids a worker remembers; it starts anew when they are full.
REMEMBERED = 200_000


@dataclass
class PieceVocabulary:
    """The pieces of a model, in the order of their ids, with plain spaces."""

    pieces: list[str]
    scores: dict[str, float]
    byte_ids: dict[int, int]
    unknown: int
    #: By id: the pieces that can occur, as they grow at their left and right edge.
    edges: dict[int, tuple[tuple, tuple] | None]


def read_vocabulary(model_file: str) -> PieceVocabulary:
    """Read the pieces and merge scores of a SentencePiece BPE model."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    pieces = [model.id_to_piece(i) for i in ids]
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    for i in plain:
        pieces[i] = pieces[i].replace(SPACE, " ")
    scores = {pieces[i]: model.get_score(i) for i in plain}
    byte_ids = {int(pieces[i][3:5], 16): i for i in ids if model.is_byte(i)}
    if any(re.search("[^ ] |\n", p) for p in scores):
        raise ValueError("pieces that span words or lines aren't supported")
    if any(c not in scores for p in scores for c in p):
        raise ValueError("a piece has a character that isn't a piece itself")
    edges: dict[int, tuple[tuple, tuple] | None] = {}
    # Pieces grow from the same few symbols, so each symbol with its score is kept once.
    once: dict[tuple[str, float], tuple[str, float]] = {}
    for i in plain:
        piece, steps = pieces[i], []
        # A piece that its own characters don't merge into never occurs.
        if _merge(list(piece), scores, steps) == [piece]:
            in_order = all(a[0] >= b[0] for a, b in zip(steps, steps[1:]))
            edges[i] = (_edge(piece[0], [(s, a) for s, a, _ in steps], once), _edge(piece[-1], [(s, b) for s, _, b in steps], once)) if in_order else None
    return PieceVocabulary(pieces, scores, byte_ids, model.unk_id(), edges)


def _merge(symbols: list[str], scores: dict[str, float], steps: list | None = None) -> list[str]:
    """Merge the best-scored neighbours, the leftmost first, until none is left.

    ``steps`` receives the score of each merge and the symbols after it.
    """
    while True:
        pairs = [(scores[a + b], -i) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if a + b in scores]
        if not pairs:
            return symbols
        score, i = max(pairs)
        symbols[-i : 2 - i] = [symbols[-i] + symbols[1 - i]]
        if steps is not None:
            steps.append((score, symbols[0], symbols[-1]))


def _edge(first: str, steps: list[tuple[float, str]], once: dict) -> tuple[tuple[str, float], ...]:
    """The symbols at one edge of a piece as it grows from its ``first``
    character, each with the score of the merge that replaces it.

    Equal entries are taken from ``once``.
    """
    seen, ends = [first], []
    for score, symbol in steps:
        if symbol != seen[-1]:
            seen.append(symbol)
            ends.append(score)
    return tuple(once.setdefault(entry, entry) for entry in zip(seen, [*ends, -math.inf]))


class _Remembered(dict):
    """Ids of words as little-endian bytes, worked out when first asked for."""

    def __init__(self, encode: Callable[[str], list[int]], before: str):
        super().__init__()
        self.work_out, self.before = encode, before

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = ids = array("i", self.work_out(self.before + word)).tobytes()
        return ids


class PieceEncoder:
    """Encodes and decodes texts, remembering the words it has seen."""

    def __init__(self, vocabulary: PieceVocabulary):
        self.pieces, self.scores, self.edges = vocabulary.pieces, vocabulary.scores, vocabulary.edges
        self.byte_ids, self.unknown = vocabulary.byte_ids, vocabulary.unknown
        self.characters = frozenset(p for p in self.scores if len(p) == 1)
        self.lengths = [len(p) for p in self.pieces]
        self.compatible: list[dict[int, bool]] = [{} for _ in self.pieces]
        self.automaton = ahocorasick.Automaton()
        for i in self.edges:
            self.automaton.add_word(self.pieces[i], (i, len(self.pieces[i])))
        self.automaton.make_automaton()
        self.surface = [p.encode() if p in self.scores else b"" for p in self.pieces]
        self.surface[self.unknown] = " ⁇ ".encode()
        for byte, i in self.byte_ids.items():
            self.surface[i] = bytes([byte])
        self.after_space, self.after_break = _Remembered(self.encode_stretch, " "), _Remembered(self.encode_stretch, "")
        self.line_break = array("i", self.encode_stretch("\n")).tobytes()

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether two pieces side by side are encoded as just these two.

        Both grow from their characters in the order of the scores. They stay
        apart unless the symbols that meet at the seam have a better merge
        with each other than with the rest of their own piece.
        """
        if not self.edges[left] or not self.edges[right]:
            pair = [self.pieces[left], self.pieces[right]]
            return _merge(list("".join(pair)), self.scores) == pair
        ends, starts = self.edges[left][1], self.edges[right][0]
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = ends[i], starts[j]
            across = self.scores.get(a + b)
            if across is not None and across > a_until and across >= b_until:
                return False
            if a_until == b_until == -math.inf:
                return True
            if a_until >= b_until:
                i += 1
            else:
                j += 1

    def _known(self, stretch: str) -> list[int]:
        """Ids of a string whose characters all are pieces."""
        last: list[int | None] = [None] * len(stretch)
        compatible = self.compatible
        for at, (piece, length) in self.automaton.iter(stretch):
            if last[at] is None:
                if at >= length:
                    before = last[at - length]
                    fits = compatible[piece].get(before)
                    if fits is None:
                        fits = compatible[piece][before] = self._stay_apart(before, piece)
                    if not fits:
                        continue
                last[at] = piece
        ids, at = [], len(stretch) - 1
        while at >= 0:
            piece = last[at]
            ids.append(piece)
            at -= self.lengths[piece]
        return ids[::-1]

    def encode_stretch(self, stretch: str) -> list[int]:
        """Ids of a string, with byte pieces for characters that aren't pieces."""
        if self.characters.issuperset(stretch):
            return self._known(stretch)
        ids: list[int] = []
        for is_known, run in groupby(stretch, self.characters.__contains__):
            if is_known:
                ids += self._known("".join(run))
            else:
                ids += [self.byte_ids.get(b, self.unknown) for b in "".join(run).encode("utf-8", "replace")]
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, as the model's own library gives them."""
        if not text:
            return np.empty(0, "<i4")
        parts = []
        for i, line in enumerate(text.replace(SPACE, " ").split("\n")):
            words = line.split(" ")
            if i:
                parts += [self.line_break, self.after_break[words.pop(0)]]
            if "" in words:
                # Spaces in a row may share a piece, with the next word too.
                parts += [array("i", self.encode_stretch(s)).tobytes() for s in re.findall(" +[^ ]*", " " + " ".join(words))] if words else []
            else:
                parts += map(self.after_space.__getitem__, words)
        return np.frombuffer(b"".join(parts), "<i4")

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[np.ndarray | None]:
        """Ids of several texts; one that repeats the text before it is encoded once."""
        last, ids = None, None
        for text in texts:
            if text != last:
                last, ids = text, None if text is None else self.encode(text)
            yield ids

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; each invalid byte becomes a replacement mark."""
        text = b"".join(map(self.surface.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


def _encoder(shared: Broadcast) -> PieceEncoder:
    """The worker's encoder, kept with the vocabulary until tasks need neither."""
    if not hasattr(shared, "encoder"):
        # Workers serve one task after another; what earlier ones left comes back first.
        pa.default_memory_pool().release_unused()
        shared.encoder = PieceEncoder(shared.value)
    return shared.encoder


class PieceTokenizer:
    """Column functions that encode and decode with one vocabulary."""

    def __init__(self, spark: SparkSession, model_file: str):
        prepare_workers(spark)
        # A vocabulary is some ten thousand short strings, whatever the data.
        shared = spark.sparkContext.broadcast(read_vocabulary(model_file))

        @F.pandas_udf("array<int>")
        def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            encoder = _encoder(shared)
            for series in texts:
                yield pd.Series(list(encoder.encode_all(series)), dtype=object)

        @F.pandas_udf("string")
        def decode(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
            encoder = _encoder(shared)
            for series in ids:
                yield pd.Series([None if x is None else encoder.decode(x) for x in series], dtype=object)

        @F.pandas_udf("ids array<int>, text string")
        def round_trip(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            encoder = _encoder(shared)
            for series in texts:
                ids = list(encoder.encode_all(series))
                yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "text": pd.Series([None if x is None else encoder.decode(x) for x in ids], dtype=object)})

        self._encode, self._decode, self._round_trip = encode, decode, round_trip

    def encode(self, text: Column | str) -> Column:
        """The ids of a text column."""
        return self._encode(text)

    def decode(self, ids: Column | str) -> Column:
        """The text of a column of ids."""
        return self._decode(ids)

    def round_trip(self, text: Column | str) -> Column:
        """The ids and the text that they decode to, in one pass by one worker."""
        return self._round_trip(text)
