"""Spelling variants, vector codes and word-pair scores against direct computations."""

import collections
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandkit.llm import ngrams, spelling, vector_codes


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("filter_bytes", [1 << 20, 64])
def test_forms_equal_a_comparison_of_all_words(spark, monkeypatch, filter_bytes):
    monkeypatch.setattr(spelling, "FILTER_BYTES", filter_bytes)
    rng = random.Random(1)
    words = {"".join(rng.choices("abéß", k=rng.randint(1, 5))): rng.choice([5, 7, 40, 300, 2000]) for _ in range(120)}
    words |= {"a" * 100: 9, "a" * 99: 90, "b" + "a" * 99: 500}
    got = {r.word: r for r in spelling.spelling_forms(spark.createDataFrame(list(words.items()), "word string, n long")).collect()}
    assert set(got) == set(words)
    forms = {}
    for word, n in words.items():
        near = [w for w in words if _near(word, w)]
        best = min(near, key=lambda w: (-words[w], w), default=None)
        forms[word] = best if best and words[best] >= 5 * n else None
        assert (got[word].n_near, got[word].form, got[word].form_n) == (len(near), forms[word], words.get(forms[word]))
    for word in words:
        root = word
        while forms[root]:
            root = forms[root]
        assert got[word].root == root


def test_words_are_counted_in_whole_texts(spark):
    texts = [None, "", "Straße STRASSE strasse", "x1strasse-ÄRGER Ärger", "y" * 70_000, "1 2"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    got = {r.word: r.n for r in spelling.word_counts(docs, min_count=1).collect()}
    assert got == {"straße": 1, "strasse": 3, "y" * 70_000: 1}
    assert spelling.spelling_forms(spelling.word_counts(docs.limit(0))).count() == 0


@pytest.mark.parametrize("spread", [4, 300])
def test_nearest_entries_equal_all_distances(spread):
    rng = np.random.default_rng(2)
    for _ in range(60):
        n, k, d = rng.integers(1, 200), rng.integers(1, 70), rng.integers(1, 6)
        parts, entries = rng.integers(-spread, spread, (n, d)), rng.integers(-spread, spread, (k, d))
        want = ((parts[:, None] - entries[None]) ** 2).sum(axis=2).argmin(axis=1)
        chosen, sums, counts = vector_codes.nearest_entries(parts, entries)
        assert (chosen == want).all() and (counts == np.bincount(want, minlength=k)).all()
        assert all((sums[e] == parts[want == e].sum(axis=0)).all() for e in range(k))


def test_codebooks_don_t_depend_on_partitions(spark):
    rng = np.random.default_rng(3)
    vectors = [v.tolist() for v in rng.normal(size=(300, 8))]
    odd = [None, [], [float("nan")] * 8, [None] * 8, [1.0, 2.0], [1e300] * 8, vectors[0], vectors[0]]
    table = spark.createDataFrame(list(enumerate(vectors + odd)), "id long, v array<double>").withColumn("code", F.lit("x"))
    books, again = (vector_codes.train_codebooks(df, "id", "v", parts=4, entries=16) for df in (table.repartition(7), table.coalesce(1)))
    assert all((a == b).all() for a, b in zip(books, again))
    rows = {r.id: r.found for r in table.select("id", vector_codes.vector_codes(F.col("v"), books).alias("found")).collect()}
    assert [rows[300 + i].code is None for i in range(len(odd))] == [True] * 5 + [False] * 3 and rows[306].code == rows[0].code
    values = np.floor(np.array(vectors) * 256)
    kept = np.array([np.concatenate([books[p][c] for p, c in enumerate(rows[i].code)]) for i in range(300)])
    assert [rows[i].error for i in range(300)] == ((values - kept) ** 2).sum(axis=1).tolist()
    assert vector_codes.train_codebooks(table.limit(0), "id", "v")[0].shape[0] == 0


def _direct_scores(texts, scored):
    """Interpolated modified Kneser-Ney of order two, word by word."""
    split = lambda text: ["<s>", *(text or "").lower().split(), "</s>"]
    pairs = collections.Counter(p for t in texts for p in zip(split(t), split(t)[1:]))
    follows, starts = collections.Counter(w for _, w in pairs), collections.defaultdict(list)
    for (v, _), n in pairs.items():
        starts[v].append(n)
    off = ngrams.discounts(*[sum(n == k for n in pairs.values()) for k in range(1, 5)])
    off_word = ngrams.discounts(*[sum(n == k for n in follows.values()) for k in range(1, 5)])
    freed = sum(off_word[min(n, 3) - 1] for n in follows.values())

    def alone(w):
        return (follows[w] - (off_word[min(follows[w], 3) - 1] if follows[w] else 0) + freed / (len(follows) + 1)) / len(pairs)

    def after(v, w):
        if v not in starts:
            return alone(w)
        n = pairs[v, w]
        return (n - (off[min(n, 3) - 1] if n else 0) + sum(off[min(k, 3) - 1] for k in starts[v]) * alone(w)) / sum(starts[v])

    # All words after one, the unknown one included, share a probability of one.
    assert math.isclose(sum(after("<s>", w) for w in [*follows, "?"]), 1)
    return [sum(math.log10(after(v, w)) for v, w in zip(split(t), split(t)[1:])) for t in scored]


@pytest.mark.parametrize(("group_bytes", "frequent"), [(12 << 20, 250_000), (200, 20)])
def test_scores_equal_a_direct_model(spark, monkeypatch, group_bytes, frequent):
    monkeypatch.setattr(ngrams, "GROUP_BYTES", group_bytes)
    monkeypatch.setattr(ngrams, "FREQUENT", frequent)
    rng = random.Random(4)
    words = [f"w{i}" for i in range(40)]
    texts = [" ".join(rng.choices(words, weights=range(1, 41), k=rng.randint(0, 30))) for _ in range(60)] + [None, "W1 w1\tw2\n", "hot " * 300]
    model = ngrams.train_pair_model(spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(3))
    assert (len(model.frequent) > 0) == (frequent == 20)
    scored = [*texts[:10], None, "", "never seen w3", "long " * 100_000]
    rows = spark.createDataFrame(list(enumerate(scored)), "id long, text string").select("id", ngrams.text_scores(F.col("text"), model).alias("s")).orderBy("id").collect()
    assert np.allclose([r.s.score for r in rows], _direct_scores(texts, scored), rtol=1e-9)
    assert rows[10].s.n_tokens == 1 and rows[12].s.n_tokens == 4 and rows[12].s.n_known == 2


def test_a_model_of_nothing(spark):
    empty = spark.createDataFrame([], "text string")
    model = ngrams.train_pair_model(empty)
    assert model.n_tokens == 0 and empty.select(ngrams.text_scores(F.col("text"), model).alias("s")).count() == 0
    assert ngrams.score_texts([b"a b"], model)["score"].tolist() == [0.0]
