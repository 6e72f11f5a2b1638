"""Log probabilities of texts under a word-pair model with Kneser-Ney smoothing.

The model is interpolated modified Kneser-Ney of order two. A word's
probability after another is its discounted share of the pairs that begin with
that word; what the discounts free is spread by how many different words each
word follows. Discounts differ for pairs seen once, twice and more often, and
are estimated from the counts of counts.

Spark counts the pairs and groups them by first word; frequent first words
are split by second word, so no group outgrows a task. Each group becomes a
sorted array of hashes in a file of the shared folder, and workers map these
files into memory instead of loading them: a task reads only the pages that
its words fall on. The files grow with the corpus; nothing of it passes
through the driver but a few sums and the list of very frequent words.

Defined cases: letters A-Z are lower-cased, words are separated by white space
of ASCII, and every text ends with one end token, so an empty or null text has
one token. Words not trained on share the probability of one unknown word. A
model of an empty corpus gives every token a probability of one.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandkit.llm.words import GOLDEN, mix, text_blocks, word_hashes
from demandkit.llm.workers import prepare_workers
from demandkit.session import work_path

#: Stand for the begin and the end of a text.
START, END = np.uint64(0xA3B1956359A1D4F7), np.uint64(0x5C9F1D3B7E26A84D)
#: Bytes of text counted or scored at once, unless one text is longer.
BLOCK_BYTES = 4 << 20
#: Bytes of the corpus whose pairs one group holds.
GROUP_BYTES = 12 << 20
#: A word that begins more pairs than this is split over all groups.
FREQUENT = 250_000

_HIGH = np.uint64(0xFFFFFFFF00000000)
_WORD_COLUMNS = ["n", "follows", "starts", "ones", "twos", "threes", "fours", "kinds"]


@dataclass(frozen=True)
class PairModel:
    """Where the arrays of a model lie, and the sums that hold for all of it."""

    folder: str
    bits: int
    frequent: np.ndarray
    n_tokens: int
    n_words: int
    n_pairs: int
    pair_discounts: tuple[float, float, float]
    word_discounts: tuple[float, float, float]
    freed: float


def _mounted(folder: str) -> str:
    """The path under which every node sees the shared folder."""
    parts = urlparse(folder)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"memory-mapped models need a shared folder mounted on every node, not {folder}")
    return parts.path


def tokens_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of texts, the token before each, and how many each text has."""
    words, sizes = word_hashes([t.lower() for t in texts])
    sizes = sizes + 1
    last = np.cumsum(sizes) - 1
    tokens = np.empty(len(words) + len(texts), np.uint64)
    ends = np.zeros(len(tokens), bool)
    ends[last] = True
    tokens[ends], tokens[~ends] = END, words
    before = np.roll(tokens, 1)
    before[last - sizes + 1] = START
    return tokens, before, sizes


def _group_of(before: np.ndarray, word: np.ndarray, frequent: np.ndarray, bits: int) -> np.ndarray:
    """The group that holds a pair: by first word, or by both if that is frequent."""
    place = np.where(np.isin(before, frequent), mix(before ^ (word * GOLDEN)), before)
    return (place >> np.uint64(63 - bits) >> np.uint64(1)).astype(np.int32)


def _pair_key(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return (before & _HIGH) | (word >> np.uint64(32))


def _merged(keys: list[np.ndarray], counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Equal rows of parallel key arrays as one, sorted, with their counts summed."""
    order = np.lexsort(keys[::-1])
    keys = [k[order] for k in keys]
    changed = np.ones(len(order), bool)
    changed[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    first = np.flatnonzero(changed)
    return [k[first] for k in keys], np.add.reduceat(counts[order], first)


def _save(folder: str, name: str, **arrays: np.ndarray) -> None:
    """Write arrays so that a repeated task replaces whole files only."""
    os.makedirs(folder, exist_ok=True)
    for part, array in arrays.items():
        draft = os.path.join(folder, f"{uuid.uuid4().hex}.npy")
        np.save(draft, array)
        os.replace(draft, os.path.join(folder, f"{name}-{part}.npy"))


def _write_pairs(rows: pd.DataFrame, folder: str) -> pd.DataFrame:
    """Write the pairs of one group; return what they say about single words."""
    group = rows["group"].iloc[0]
    (before, word), n = _merged([rows["before"].to_numpy().view(np.uint64), rows["word"].to_numpy().view(np.uint64)], rows["n"].to_numpy())
    key = _pair_key(before, word)
    order = np.argsort(key, kind="stable")
    once = n[order] == 1
    _save(folder, f"pairs-{group}", once=key[order][once], more=key[order][~once], counts=n[order][~once].astype(np.min_scalar_type(n.max())))

    first = np.flatnonzero(np.diff(before, prepend=~before[:1]))
    starts = pd.DataFrame({"word": before[first].view(np.int64), "starts": np.add.reduceat(n, first), "kinds": np.diff(np.append(first, len(n)))})
    for times, name in enumerate(["ones", "twos", "threes", "fours"], 1):
        starts[name] = np.add.reduceat((n == times).astype(np.int64), first)
    words, at, follows = np.unique(word, return_inverse=True, return_counts=True)
    ends = pd.DataFrame({"word": words.view(np.int64), "n": np.bincount(at, n).astype(np.int64), "follows": follows})
    return pd.concat([starts, ends]).reindex(columns=["word", *_WORD_COLUMNS]).fillna(0).astype(np.int64)


def _write_words(rows: pd.DataFrame, folder: str) -> pd.DataFrame:
    """Write the words of one group; return its sums."""
    rows = rows.assign(key=rows["word"].to_numpy().view(np.uint64)).sort_values("key")
    more = rows["kinds"] - rows["ones"] - rows["twos"]
    stats = np.stack([rows["n"], rows["follows"], rows["starts"], rows["ones"], rows["twos"], more], axis=1)
    _save(folder, f"words-{rows['group'].iloc[0]}", keys=rows["key"].to_numpy(), stats=stats.astype(np.min_scalar_type(stats.max())))
    sums = {"n_tokens": rows["n"].sum(), "n_words": (rows["n"] > 0).sum(), "n_pairs": rows["kinds"].sum()}
    sums |= {f"pairs_{k}": rows[name].sum() for k, name in enumerate(["ones", "twos", "threes", "fours"], 1)}
    return pd.DataFrame([sums | {f"words_{k}": (rows["follows"] == k).sum() for k in range(1, 5)}])


def discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, float, float]:
    """What to take off counts of one, two and more, from the counts of counts.

    Half, one and one and a half where too few counts occur to tell.
    """
    if not n1 or not n2 or not n3:
        return 0.5, 1.0, 1.5
    share = n1 / (n1 + 2 * n2)
    found = (1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2, 3 - 4 * share * n4 / n3)
    return tuple(float(np.clip(d, 0, k)) for k, d in enumerate(found, 1))


def train_pair_model(docs: DataFrame, text_col: str = "text") -> PairModel:
    """Count the words and word pairs of all texts and write them as arrays."""
    spark = docs.sparkSession
    prepare_workers(spark)
    folder = _mounted(work_path(spark, "pair_model"))
    texts = docs.select(F.col(text_col).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(0, int(size // GROUP_BYTES).bit_length())

    def first_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in text_blocks((b["text"] for b in batches), BLOCK_BYTES):
            words, n = np.unique(tokens_of(block)[1], return_counts=True)
            # A word that is rare in every block isn't frequent.
            often = n > FREQUENT * len(b"".join(block)) // max(size, 1) // 2
            yield pd.DataFrame({"word": words[often].view(np.int64), "n": n[often]})

    often = texts.mapInPandas(first_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") > FREQUENT // 2)
    frequent = np.array([r[0] for r in often.select("word").collect()], np.int64).view(np.uint64)

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in text_blocks((b["text"] for b in batches), BLOCK_BYTES):
            tokens, before, _ = tokens_of(block)
            (before, word), n = _merged([before, tokens], np.ones(len(tokens), np.int64))
            yield pd.DataFrame({"group": _group_of(before, word, frequent, bits), "before": before.view(np.int64), "word": word.view(np.int64), "n": n})

    counted = texts.mapInPandas(pairs, "group int, before long, word long, n long")
    about_words = counted.groupBy("group").applyInPandas(lambda rows: _write_pairs(rows, folder), ", ".join(f"{c} long" for c in ["word", *_WORD_COLUMNS]))
    words = about_words.groupBy("word").agg(*[F.sum(c).alias(c) for c in _WORD_COLUMNS])
    grouped = words.withColumn("group", F.shiftrightunsigned(F.shiftrightunsigned("word", 63 - bits), 1).cast("int"))
    names = ["n_tokens", "n_words", "n_pairs", *[f"pairs_{k}" for k in range(1, 5)], *[f"words_{k}" for k in range(1, 5)]]
    sums = grouped.groupBy("group").applyInPandas(lambda rows: _write_words(rows, folder), ", ".join(f"{c} long" for c in names))
    total = {k: v or 0 for k, v in sums.agg(*[F.sum(c).alias(c) for c in names]).first().asDict().items()}

    of_words = discounts(*[total[f"words_{k}"] for k in range(1, 5)])
    in_groups = total["words_1"], total["words_2"], total["n_words"] - total["words_1"] - total["words_2"]
    return PairModel(
        folder, bits, frequent, total["n_tokens"], total["n_words"], total["n_pairs"],
        discounts(*[total[f"pairs_{k}"] for k in range(1, 5)]), of_words, float(np.dot(of_words, in_groups)),
    )


@lru_cache(maxsize=1024)
def _mapped(path: str) -> np.ndarray | None:
    """A file's array, or None if the group has no words."""
    return np.load(path, mmap_mode="r") if os.path.exists(path) else None


def _look_up(keys: np.ndarray, path: str, values: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Which sorted keys a file holds, and their values (one where it has none)."""
    held = _mapped(f"{path}.npy")
    if held is None or not len(held):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    at = np.minimum(np.searchsorted(held, keys), len(held) - 1)
    found = np.flatnonzero(held[at] == keys)
    return found, np.ones(len(found), np.int64) if values is None else np.asarray(_mapped(f"{values}.npy")[at[found]], np.int64)


def _by_group(groups: np.ndarray, keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each group with the places of its keys, in the order of the keys."""
    order = np.lexsort((keys, groups))
    first = np.flatnonzero(np.diff(groups[order], prepend=-1))
    for low, high in zip(first, np.append(first[1:], len(order))):
        yield groups[order[low]], order[low:high]


def _word_stats(words: np.ndarray, model: PairModel) -> np.ndarray:
    stats = np.zeros((len(words), 6), np.int64)
    for group, at in _by_group((words >> np.uint64(63 - model.bits) >> np.uint64(1)).astype(np.int32), words):
        path = f"{model.folder}/words-{group}"
        found, values = _look_up(words[at], f"{path}-keys", f"{path}-stats")
        if len(found):
            stats[at[found]] = values
    return stats


def _pair_counts(before: np.ndarray, word: np.ndarray, model: PairModel) -> np.ndarray:
    counts, key = np.zeros(len(word), np.int64), _pair_key(before, word)
    for group, at in _by_group(_group_of(before, word, model.frequent, model.bits), key):
        path = f"{model.folder}/pairs-{group}"
        for held, values in ((f"{path}-once", None), (f"{path}-more", f"{path}-counts")):
            found, n = _look_up(key[at], held, values)
            counts[at[found]] = n
    return counts


def score_texts(texts: list[bytes], model: PairModel) -> pd.DataFrame:
    """Tokens, known tokens and both log10 probabilities of each text."""
    tokens, before, sizes = tokens_of(texts)
    distinct, at = np.unique(np.concatenate([tokens, before]), return_inverse=True)
    stats = _word_stats(distinct, model)
    n, follows = stats[at[: len(tokens)], :2].T
    starts, ones, twos, more = stats[at[len(tokens) :], 2:].T

    def kept(counts: np.ndarray, off: tuple[float, float, float]) -> np.ndarray:
        return counts - np.array([0.0, *off])[np.minimum(counts, 3)]

    alone = (kept(follows, model.word_discounts) + model.freed / (model.n_words + 1)) / max(model.n_pairs, 1) if model.n_pairs else np.ones(len(tokens))
    d1, d2, d3 = model.pair_discounts
    after = (kept(_pair_counts(before, tokens, model), model.pair_discounts) + (d1 * ones + d2 * twos + d3 * more) * alone) / np.maximum(starts, 1)
    likely = np.where(starts > 0, after, alone)
    base = (n + 0.5) / (model.n_tokens + 0.5 * (model.n_words + 1))
    first = np.cumsum(sizes) - sizes
    return pd.DataFrame(
        {"n_tokens": sizes, "n_known": np.add.reduceat((n > 0).astype(np.int64), first), "base_score": np.add.reduceat(np.log10(base), first), "score": np.add.reduceat(np.log10(likely), first)}
    )


def text_scores(text: Column, model: PairModel) -> Column:
    """``n_tokens``, ``n_known``, ``base_score`` and ``score`` of a text.

    ``score`` is the model's log10 probability of the whole text, end token
    included; ``base_score`` that of words drawn one by one, each count
    raised by a half. A text's perplexity is ``10 ** (-score / n_tokens)``.
    """

    @F.pandas_udf("n_tokens long, n_known long, base_score double, score double")
    def scores(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in series:
            found = [score_texts(block, model) for block in text_blocks(iter([part]), BLOCK_BYTES)]
            yield pd.concat(found, ignore_index=True) if found else score_texts([b""], model)[:0]

    return scores(text)
