"""Language identification by multinomial naive Bayes over character trigrams.

Trigrams of the lower-cased text are hashed into a fixed number of buckets.
Training counts buckets per language in Spark; the log-probabilities, a matrix
of buckets by languages whose size is set by the parameters, go to the
executors as a broadcast. Texts are scored in blocks of bounded size: each
trigram of a text adds its row of the matrix, wherever it stands, so whole
texts are read.

Training takes at most about ``max_rows`` labelled texts of each language,
drawn by a hash of the text, or all of them where there are fewer.

Defined cases: a null text or one without a letter is ``und`` with score 0,
and so is every text when no labelled text was given. Languages that are
equally probable are decided in alphabetical order. Repeated texts get equal
results. Rows without a label don't train. Other columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandkit.llm.workers import prepare_workers

BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
#: Languages a model can hold; with the buckets it bounds the broadcast.
MAX_LANGUAGES = 128
UNDETERMINED = "und"
#: Characters scored at once, which bounds a worker's memory.
BLOCK_CHARS = 1 << 19


@dataclass
class LanguageModel:
    """Log-probabilities of every bucket, and a last bucket that counts as nothing."""

    languages: list[str]
    log_prob: np.ndarray


def _blocks(texts: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Bucket numbers of the trigrams of consecutive pieces of texts.

    Yields the number of the first text, the buckets, and where each text
    begins in them. Two null characters end every text, so that no trigram
    reaches into the next one.
    """
    first, chars, parts = 0, 0, []
    for i, text in enumerate(texts):
        parts.append(f" {text.lower()} \0\0")
        chars += len(text)
        if chars >= BLOCK_CHARS or i == len(texts) - 1:
            code = np.frombuffer("".join(parts).encode("utf-32-le", "replace"), dtype=np.uint32)
            mixed = (code[:-2] * np.uint32(0x9E3779B1)) ^ (code[1:-1] * np.uint32(0x85EBCA6B)) ^ (code[2:] * np.uint32(0xC2B2AE35))
            mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            buckets = (mixed >> np.uint32(32 - BUCKET_BITS)).astype(np.int32)
            ends = np.cumsum([len(p) for p in parts])
            buckets[ends[:-1] - 1] = BUCKETS
            buckets[ends - 2 - (ends == ends[-1])] = BUCKETS
            yield first, buckets, np.concatenate([[0], ends[:-1]])
            first, chars, parts = i + 1, 0, []


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        labels = batch.column(0).to_pylist()
        for first, buckets, starts in _blocks([t or "" for t in batch.column(1).to_pylist()]):
            for i, own in enumerate(np.split(buckets, starts[1:])):
                total = counts.setdefault(labels[first + i], np.zeros(BUCKETS + 1, np.int64))
                total += np.bincount(own, minlength=BUCKETS + 1)
    for label, total in counts.items():
        used = np.flatnonzero(total[:BUCKETS])
        yield pa.RecordBatch.from_arrays([pa.array([label] * len(used), pa.string()), pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["label", "bucket", "n"])


def train_language_model(df: DataFrame, label_col: str = "lang", text_col: str = "text", max_rows: int = 5000) -> LanguageModel:
    """Fit the model on the rows with a label, at most about ``max_rows`` each."""
    prepare_workers(df.sparkSession)
    labelled = df.select(F.col(label_col).cast("string").alias("label"), F.col(text_col).alias("text")).where("label is not null and text is not null")
    sizes = {r.label: r["count"] for r in labelled.groupBy("label").count().limit(MAX_LANGUAGES + 1).collect()}
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"{label_col} has more than {MAX_LANGUAGES} values")
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((0, BUCKETS + 1)))
    # A share of the hash range in place of a row limit: no order, no single task.
    share = F.create_map(*[x for k in languages for x in (F.lit(k), F.lit(min(1.0, max_rows / sizes[k])))])
    drawn = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("label")] * 1_000_000)
    counted = drawn.repartition(8).mapInArrow(_count_buckets, "label string, bucket long, n long")
    table = counted.groupBy("label", "bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((len(languages), BUCKETS))
    counts[np.searchsorted(languages, table["label"]), table["bucket"]] = table["n"]
    smoothed = counts + 0.5
    log_prob = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    return LanguageModel(languages, np.hstack([log_prob, np.zeros((len(languages), 1))]))


def score_texts(texts: list[str | None], model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """The most probable language of each text, and its posterior probability."""
    totals = np.zeros((len(texts), len(model.languages)))
    if model.languages:
        for first, buckets, starts in _blocks([t or "" for t in texts]):
            for k, log_prob in enumerate(model.log_prob):
                totals[first : first + len(starts), k] = np.add.reduceat(log_prob[buckets], starts)
    known = np.array([bool(model.languages) and t is not None and next(filter(str.isalpha, t), None) is not None for t in texts], dtype=bool)
    if not known.any():
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    best = totals.argmax(axis=1)
    posterior = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
    return [model.languages[b] if k else UNDETERMINED for b, k in zip(best, known)], np.where(known, posterior, 0.0)


def language_of(df: DataFrame, text: Column, model: LanguageModel) -> Column:
    """A struct column of ``language`` and ``score`` for the texts of ``df``."""
    prepare_workers(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("language string, score double")
    def identify(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for series in texts:
            language, score = score_texts(series.tolist(), shared.value)
            yield pd.DataFrame({"language": language, "score": score})

    # Else a filter on the language would have every text scored a second time.
    return identify.asNondeterministic()(text)
