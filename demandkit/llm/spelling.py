"""Spelling variants: words one edit apart, grouped under the most frequent.

Every word's edits (one letter replaced or left out) are generated as hashes
and looked up in Bloom filters of the vocabulary, one filter for each word
length. Only edits that the filters seem to know become strings, and an exact
join with the vocabulary removes those that they don't. Added letters need no
edits of their own: they are the other word's letter left out.

The filters are blocked (a word sets its bits within one 64-bit number, so a
look-up reads memory once) and take about three bytes a word. They are sent to
every worker in portions of at most ``FILTER_BYTES``; a larger vocabulary takes
several passes, so what is broadcast doesn't grow with it.

Defined cases: null texts hold no words; a null or empty word, or one that
repeats, is dropped by the counting. Replaced letters are taken from
``LETTERS``, all that ``word_counts`` finds.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.llm.words import GOLDEN, base_powers, mix
from demandkit.llm.workers import prepare_workers
from demandkit.session import shared_dir

#: a-z and the upper half of Latin-1 from U+00C0.
LETTERS = np.array([*range(0x61, 0x7B), *range(0xC0, 0x100)], np.uint64)
WORD = re.compile("[A-Za-zÀ-ÿ]+")
#: Filter bytes sent to the workers at once.
FILTER_BYTES = 64 << 20
#: Bits of filter for each word, and 64-bit numbers in a piece built by one group.
BITS_PER_WORD, PIECE = 24, 8192
#: Lengths from this one on share a filter.
LONGEST = 64
#: Letters whose edits are looked up at once.
STRIP = 16384

_ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def word_counts(docs: DataFrame, text_col: str = "text", min_length: int = 6, min_count: int = 5) -> DataFrame:
    """How often each word occurs in all texts, A-Z read as lower case."""
    prepare_workers(docs.sparkSession)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: Counter = Counter()
            for text in batch["text"].dropna():
                found.update(WORD.findall(text))
            yield pd.DataFrame([(w.translate(_ASCII_LOWER), n) for w, n in found.items() if len(w) >= min_length], columns=["word", "n"])

    counted = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class _Letters:
    """The letters of many words, with the hash that each of their edits gives."""

    def __init__(self, words: list[str]):
        self.codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        self.lengths = np.array([len(w) for w in words], np.int64)
        self.start = np.cumsum(self.lengths) - self.lengths
        self.owner = np.repeat(np.arange(len(words)), self.lengths)
        self.place = np.arange(len(self.codes)) - self.start[self.owner]
        self.power, self.inverse = base_powers(int(self.lengths.max(initial=0)) + 1)
        self.sums = np.zeros(len(self.codes) + 1, np.uint64)
        np.cumsum(mix(self.codes) * self.power[self.place], out=self.sums[1:])
        self.total = self.sums[self.start + self.lengths] - self.sums[self.start]

    def keys(self) -> np.ndarray:
        return _key(self.total, self.lengths)

    def without(self, at: np.ndarray) -> np.ndarray:
        """Keys of the words that lack the letters ``at``."""
        own, end = self.owner[at], self.start[self.owner[at]] + self.lengths[self.owner[at]]
        left = self.sums[at] - self.sums[self.start[own]]
        return _key(left + (self.sums[end] - self.sums[at + 1]) * self.inverse[1], self.lengths[own] - 1)

    def replaced(self, at: np.ndarray) -> np.ndarray:
        """Keys of the words with each of ``LETTERS`` in the places ``at``."""
        change = (mix(LETTERS)[None, :] - mix(self.codes[at])[:, None]) * self.power[self.place[at]][:, None]
        return _key(self.total[self.owner[at]][:, None] + change, self.lengths[self.owner[at]][:, None])


def _key(total: np.ndarray, length: np.ndarray) -> np.ndarray:
    return mix(total + length.astype(np.uint64) * GOLDEN)


def _bits(key: np.ndarray) -> np.ndarray:
    """The four bits of a 64-bit number that a key sets."""
    one = np.uint64(1)
    return np.bitwise_or.reduce([one << ((key >> np.uint64(6 * k)) & np.uint64(63)) for k in range(4)])


def _block(key: np.ndarray, length: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Which number of the filters a key falls on; ``first`` is where each length's begin."""
    shard = np.minimum(length, LONGEST)
    begin, size = first[shard], first[shard + 1] - first[shard]
    return begin + ((key >> np.uint64(32)) * size.astype(np.uint64) >> np.uint64(32)).astype(np.int64)


def _filter(words: DataFrame, first: np.ndarray, part: int, parts: int) -> np.ndarray:
    """The filters of those words that fall into one part of several."""

    @F.pandas_udf("part int, block long, bits long")
    def place(series: pd.Series) -> pd.DataFrame:
        letters = _Letters(series.tolist())
        key = letters.keys()
        return pd.DataFrame({"part": (key >> np.uint64(24)) % np.uint64(parts), "block": _block(key, letters.lengths, first), "bits": _bits(key).view(np.int64)})

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        piece = np.zeros(PIECE, np.int64)
        np.bitwise_or.at(piece, rows["block"].to_numpy() % PIECE, rows["bits"].to_numpy())
        return pd.DataFrame({"piece": [rows["piece"].iloc[0]], "bits": [piece.tobytes()]})

    placed = words.select(place("word").alias("at")).where(F.col("at.part") == part)
    pieces = placed.select(F.floor(F.col("at.block") / PIECE).alias("piece"), "at.block", "at.bits").groupBy("piece").applyInPandas(build, "piece long, bits binary")
    built = np.zeros((int(first[-1]) // PIECE + 1, PIECE), np.uint64)
    for row in pieces.collect():
        built[row.piece] = np.frombuffer(row.bits, np.uint64)
    return built.reshape(-1)


def likely_edits(words: list[str], known: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, str]]:
    """Edits that the filters seem to know, with the number of the edited word."""
    letters = _Letters(words)

    def seem_known(keys: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        bits = _bits(keys)
        return (known[_block(keys, lengths, first)] & bits) == bits

    for low in range(0, len(letters.codes), STRIP):
        at = np.arange(low, min(low + STRIP, len(letters.codes)))
        own = letters.owner[at]
        # Of equal neighbours either may go; the first one does.
        goes = (letters.place[at] == 0) | (letters.codes[at] != letters.codes[at - 1])
        goes &= seem_known(letters.without(at), letters.lengths[own] - 1)
        for i, k in zip(own[goes], letters.place[at[goes]]):
            yield i, words[i][:k] + words[i][k + 1 :]
        # The other word of a pair finds the smaller letters.
        fits = seem_known(letters.replaced(at), np.broadcast_to(letters.lengths[own][:, None], (len(at), len(LETTERS))))
        rows, columns = np.nonzero(fits & (LETTERS[None, :] > letters.codes[at][:, None]))
        for i, k, letter in zip(own[rows], letters.place[at[rows]], LETTERS[columns]):
            yield i, words[i][:k] + chr(letter) + words[i][k + 1 :]


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words one edit apart, in both directions.

    ``words`` holds each ``word`` once with its count ``n``. Returns ``word``,
    ``n``, ``other`` and ``other_n``.
    """
    spark = words.sparkSession
    prepare_workers(spark)
    sizes = np.zeros(LONGEST + 1, np.int64)
    for length, n in words.groupBy(F.least(F.length("word"), F.lit(LONGEST))).count().collect():
        sizes[length] = n
    parts = -(-int(sizes.sum()) * BITS_PER_WORD // 8 // FILTER_BYTES) or 1
    first = np.concatenate([[0], np.cumsum(sizes * BITS_PER_WORD // 64 // parts + 1)])

    found = None
    for part in range(parts):
        sent = spark.sparkContext.broadcast(_filter(words, first, part, parts))

        def edits(batches: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            for batch in batches:
                own, counts = batch["word"].tolist(), batch["n"].tolist()
                rows = [(own[i], counts[i], edit) for i, edit in likely_edits(own, sent.value, first)]
                yield pd.DataFrame(rows, columns=["word", "n", "other"])

        some = words.select("word", "n").mapInPandas(edits, "word string, n long, other string")
        # A word of one part may pass for known in the filters of another.
        found = some if found is None else found.union(some).distinct()
    pairs = found.join(words.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
    both = F.array(F.struct("word", "n", "other", "other_n"), F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    return pairs.select(F.inline(both))


def spelling_forms(words: DataFrame, ratio: int = 5) -> DataFrame:
    """The form each word is a variant of, and the root that forms lead to.

    ``words`` holds ``word`` and its count ``n``. A word's form is its most
    frequent near word (the first in code-point order among equals), if that
    occurs at least ``ratio`` times as often. Counts rise along forms, so they
    end; following them takes a number of joins that grows with the logarithm
    of the longest way.
    """
    shared_dir(words.sparkSession)
    words = words.where("length(word) > 0").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    judged = words.join(best, "word", "left").withColumn("form_n", -F.col("best.less"))
    judged = judged.withColumn("is_form", F.coalesce(F.col("form_n") >= ratio * F.col("n"), F.lit(False)))
    judged = judged.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), *[F.when(F.col("is_form"), c).alias(a) for c, a in ((F.col("best.other"), "form"), (F.col("form_n"), "form_n"))]).checkpoint()

    ways = judged.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = ways.join(ways.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left")
        ways = further.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if ways.where("moved").isEmpty():
            break
        ways = ways.drop("moved")
    return judged.join(ways.select("word", "root"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
