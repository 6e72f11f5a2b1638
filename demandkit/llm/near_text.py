"""Near-duplicate texts by weighted MinHash.

A text is the multiset of its runs of five words; two texts are near
duplicates when the weighted Jaccard similarity of these multisets is 0.8 or
more. Each run emits a Poisson process of points in time, each point falls on
a random place of the signature, and each place keeps its earliest point. A
run that occurs ``n`` times owns the weights from 0 to ``n``: the weights are
split into intervals 1, 1, 2, 4, 8 ... wide with a process each, whose points
have a random height and count only below ``n``. So places agree with exactly
the probability of the weighted similarity, and a run repeated a thousand
times costs ten processes. Points later than every place's earliest are never
drawn.

Signatures are cut into bands. Texts that agree in a band are first compared
with one leader. A band's leader is the text that meets most others in all its
bands, which in a group of near copies is the one that was changed least; a text
takes the leader that shares most bands with it. So groups grow together in a
few rounds with one comparison a text each time. Bands whose texts then are in one group are done
with. The texts of all other bands, such as those that share a long
passage with many others, meet by an exact rule: two similar texts share one of
their rarest word runs. A text's runs are put in order of how many texts hold
them, and only the few first ones are joined. What comes after a shared run
bounds how much two texts can have in common, and pairs that can't reach the
threshold are dropped inside the join. So common passages bring no texts
together, and no pair is lost however many texts a band holds. Pairs whose
signatures differ too much to reach the threshold are dropped, and the rest are
decided by the exact overlap of their words.

A pair at the threshold is found with a probability of about 0.9998.

Defined cases: words are separated by white space. A text of fewer than five
words is one run. Null texts and texts without a word are groups of their own.
Equal texts are always in one group. Only the id and the text are used.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import count as steps

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandkit.llm.components import connected_components
from demandkit.llm.words import GOLDEN, mix, text_blocks, word_hashes
from demandkit.llm.workers import prepare_workers
from demandkit.operators.joins import broadcast_if_small

RUN = 5
BANDS, ROWS = 25, 5
PLACES = BANDS * ROWS
#: Word runs whose frequency workers know, and in how many texts one is frequent.
KNOWN_RUNS, FREQUENT = 1 << 20, 4
#: Rounds of comparisons with leaders, at most; those left apart are joined exactly.
ROUNDS = 4
#: Bytes of text signed at once, unless one text is longer.
BLOCK_BYTES = 1 << 19
#: Four standard deviations of the agreement of two texts at the threshold.
SLACK = 4 * (0.8 * 0.2 / PLACES) ** 0.5


def _runs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word runs of texts, and how many each text has."""
    words, n_words = word_hashes(texts)
    last = np.cumsum(n_words)
    end_of_text = np.repeat(last, n_words)
    at = np.arange(len(words))
    runs = words.copy()
    padded = np.concatenate([words, np.zeros(RUN, np.uint64)])
    for k in range(1, RUN):
        runs = runs * GOLDEN + np.where(at + k < end_of_text, padded[k : k + len(words)], np.uint64(0))
    whole = (at + RUN <= end_of_text) | (at == np.repeat(last - n_words, n_words))
    return mix(runs[whole]), np.where(n_words > 0, np.maximum(n_words - RUN + 1, 1), 0)


def signatures(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Earliest point in each place of every text, and the texts' run counts."""
    runs, sizes = _runs(texts)
    owner = np.repeat(np.arange(len(texts)), sizes)
    # One element per distinct run of a text, with its number of occurrences.
    _, at, counts = np.unique(mix(runs + owner.astype(np.uint64) * GOLDEN), return_index=True, return_counts=True)
    runs, owner = runs[at], owner[at]
    earliest = np.full((len(texts), PLACES), np.inf)
    until = PLACES / np.maximum(sizes, 1) * (np.log(PLACES) + 5)
    todo = sizes > 0
    while todo.any():
        low, width = 0, 1
        chosen = todo[owner]
        while chosen.any():
            _add_points(earliest, runs[chosen], owner[chosen], counts[chosen], until, low, width)
            low, width = low + width, max(1, low + width)
            chosen = chosen & (counts > low)
        # Where a place is still empty, later points are needed too.
        todo = todo & np.isinf(earliest).any(axis=1)
        until *= 2
    return earliest, sizes


def _add_points(earliest: np.ndarray, runs: np.ndarray, owner: np.ndarray, counts: np.ndarray, until: np.ndarray, low: int, width: int) -> None:
    """Add the points of the weights from ``low`` to ``low + width``.

    ``until`` is when each text's points stop to matter, and is brought
    forward once all its places are taken.
    """
    flat = earliest.reshape(-1)
    state, time = mix(runs + _ring_seed(low)), np.zeros(len(runs))
    for step in steps():
        # A few points at a time; more once only short texts are left.
        n = 1 + step // 4
        drawn = mix(state[:, None] + GOLDEN * np.arange(1, n + 1, dtype=np.uint64))
        times = np.log(((drawn >> np.uint64(24)).astype(np.float64) + 0.5) * 2.0**-40) * (-1 / width)
        times[:, 0] += time
        np.cumsum(times, axis=1, out=times)
        early = times < until[owner][:, None]
        point, at = drawn[early], times[early]
        place = ((point & np.uint64(0xFFFFFF)) * np.uint64(PLACES) >> np.uint64(24)).astype(np.int64)
        rows = np.repeat(np.arange(len(owner)), early.sum(axis=1)) if n > 1 else np.flatnonzero(early)
        place += owner[rows] * PLACES
        if low:
            height = low + ((mix(point) >> np.uint64(11)).astype(np.float64) * (width * 2.0**-53)).astype(np.int64)
            place, at = place[height < counts[rows]], at[height < counts[rows]]
        np.minimum.at(flat, place, at)
        more = early[:, -1]
        if not more.any():
            return
        state, time, owner, counts = state[more] + np.uint64(n * int(GOLDEN) % (1 << 64)), times[more, -1], owner[more], counts[more]
        if step % 4 == 3:
            np.minimum(until, earliest.max(axis=1), out=until)


def _ring_seed(low: int) -> np.uint64:
    return np.uint64((low + 1) * 0xD6E8FEB86659FD93 % (1 << 64))


def _sign(series: pd.Series) -> pd.DataFrame:
    """Bands and one byte for every place of each text; null without a word."""
    bands: list = []
    codes: list = []
    block: list[bytes] = []
    size = 0
    for i, text in enumerate(series):
        block.append((text or "").encode("utf-8", "replace"))
        size += len(block[-1])
        if size >= BLOCK_BYTES or i == len(series) - 1:
            earliest, sizes = signatures(block)
            bits = mix(earliest.view(np.uint64))
            joined = np.zeros((len(block), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for row in range(ROWS):
                joined = mix(joined * GOLDEN + bits[:, row::ROWS])
            byte = (bits >> np.uint64(56)).astype(np.uint8)
            bands += [b if n else None for b, n in zip(joined.view(np.int64), sizes)]
            codes += [c.tobytes() if n else None for c, n in zip(byte, sizes)]
            block, size = [], 0
    return pd.DataFrame({"bands": pd.Series(bands, dtype=object), "codes": pd.Series(codes, dtype=object)})


def word_runs(text: str) -> Counter:
    words = text.encode("utf-8", "replace").split()
    return Counter(tuple(words[i : i + RUN]) for i in range(max(1, len(words) - RUN + 1)))


def similarity(a: str, b: str) -> float:
    """Weighted Jaccard similarity of the word runs of two texts."""
    runs_a, runs_b = word_runs(a), word_runs(b)
    shared = sum((runs_a & runs_b).values())
    return shared / (runs_a.total() + runs_b.total() - shared)


def numbered_runs(text: bytes) -> np.ndarray:
    """A text's word runs as a set: each repetition is an element of its own."""
    runs, counts = np.unique(_runs([text])[0], return_counts=True)
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    runs = np.repeat(runs, counts)
    return np.where(nth > 0, mix(runs + nth.astype(np.uint64) * GOLDEN), runs)


def rarest_runs(runs: np.ndarray, known: np.ndarray, counts: np.ndarray, threshold: float) -> tuple[np.ndarray, int]:
    """The runs of which a similar text shares one, rarest first.

    The second result is how many of them a similar text that is no shorter
    has one of; of shorter ones it may be any.
    """
    at = np.minimum(np.searchsorted(known, runs), max(len(known) - 1, 0))
    often = np.where(known[at] == runs, counts[at], 0) if len(known) else np.zeros(len(runs), np.int64)
    least = np.ceil(threshold * len(runs) - 1e-6)
    least_longer = np.ceil(2 * threshold / (1 + threshold) * len(runs) - 1e-6)
    return runs[np.lexsort((runs, often))][: int(len(runs) - least + 1)], int(len(runs) - least_longer + 1)


def _texts_of(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """One text for each id, with the other columns of ``ids``."""
    return texts.join(broadcast_if_small(ids), "id").dropDuplicates(["id"]).checkpoint()


def _similar_pairs(pairs: DataFrame, signed: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``a``, ``b`` whose texts reach the threshold."""

    @F.pandas_udf("double")
    def agreement(left: pd.Series, right: pd.Series) -> pd.Series:
        a, b = (np.frombuffer(b"".join(side), np.uint8).reshape(-1, PLACES) for side in (left, right))
        return pd.Series((a == b).mean(axis=1))

    @F.pandas_udf("double")
    def exact(left: pd.Series, right: pd.Series) -> pd.Series:
        # Most texts of a batch are in several of its pairs.
        runs = {text: numbered_runs(text.encode("utf-8", "replace")) for text in {*left, *right}}
        shared = np.array([len(np.intersect1d(runs[a], runs[b], assume_unique=True)) for a, b in zip(left, right)], float)
        return pd.Series(shared / (left.map(runs).map(len) + right.map(runs).map(len) - shared).to_numpy(float))

    def both(column: str, found: DataFrame, given: DataFrame) -> DataFrame:
        for side in "ab":
            found = found.join(given.select(F.col("id").alias(side), F.col(column).alias(f"{column}_{side}")), side)
        return found

    likely = both("codes", pairs, signed).where(agreement("codes_a", "codes_b") >= threshold - SLACK).select("a", "b").checkpoint()
    involved = likely.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    return both("text", likely, _texts_of(involved, texts)).where(exact("text_a", "text_b") >= threshold).select("a", "b")


def _pairs_by_rare_runs(texts: DataFrame, threshold: float) -> DataFrame:
    """Pairs of texts of different groups that may be similar; none is missing.

    ``texts`` has ``id``, ``text`` and ``group``. Groups that share a rare run
    are found first, so the texts of one large group never meet each other.
    All texts order their runs alike, so two texts share nothing before their
    first common run, and at most the ``rest`` of the shorter list from there on.
    """
    share = threshold / (1 + threshold)

    def may_reach(rest_a: str, rest_b: str, size_a: str, size_b: str) -> Column:
        return F.least(rest_a, rest_b) >= share * (F.col(size_a) + F.col(size_b)) - 1e-6

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in text_blocks((b["text"] for b in batches), BLOCK_BYTES):
            runs, n = np.unique(np.concatenate([numbered_runs(t) for t in block]), return_counts=True)
            yield pd.DataFrame({"run": runs.view(np.int64), "n": n})

    frequent = texts.select("text").mapInPandas(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).where(F.col("n") >= FREQUENT).checkpoint()
    # The most frequent runs, as many powers of two of the count as fit.
    lowest, room = FREQUENT, KNOWN_RUNS
    for level, n in frequent.groupBy(F.floor(F.log2("n")).alias("level")).count().orderBy(F.desc("level")).collect():
        room -= n
        if room < 0:
            lowest = 2 ** (level + 1)
            break
    common = frequent.where(F.col("n") >= lowest).toPandas().sort_values("run", key=lambda s: s.to_numpy().view(np.uint64))
    known = texts.sparkSession.sparkContext.broadcast((common["run"].to_numpy().view(np.uint64), common["n"].to_numpy()))

    def rare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for own, group, text in zip(batch["id"], batch["group"], batch["text"]):
                runs = numbered_runs(text.encode("utf-8", "replace"))
                first, n = rarest_runs(runs, *known.value, threshold)
                yield pd.DataFrame({"run": first.view(np.int64), "id": own, "group": group, "size": len(runs), "rest": len(runs) - np.arange(len(first)), "short": np.arange(len(first)) < n})

    held = texts.mapInPandas(rare, "run long, id long, group long, size long, rest long, short boolean").checkpoint()

    def side(runs: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        """The runs of texts, and those of groups with the loosest bounds of their texts."""
        own = runs.select("run", *[F.col(c).alias(f"{c}_{name}") for c in ("group", "id", "size", "rest")])
        return own, own.groupBy("run", f"group_{name}").agg(F.min(f"size_{name}").alias(f"least_{name}"), F.max(f"rest_{name}").alias(f"most_{name}"))

    (shorter, groups_a), (longer, groups_b) = side(held.where("short"), "a"), side(held, "b")
    meet = groups_a.join(groups_b, "run").where((F.col("group_a") != F.col("group_b")) & may_reach("most_a", "most_b", "least_a", "least_b")).select("run", "group_a", "group_b")
    ordered = (F.col("size_a") <= F.col("size_b")) & (F.col("size_a") >= threshold * F.col("size_b") - 1e-6)
    pairs = meet.join(shorter, ["run", "group_a"]).join(longer, ["run", "group_b"]).where(ordered & may_reach("rest_a", "rest_b", "size_a", "size_b"))
    pairs = pairs.select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _open_bands(grouped: DataFrame) -> DataFrame:
    """Bands with texts of several groups, and the leader of each."""
    leader = F.max_by(F.struct("id", "group"), F.struct("n_met", -F.col("id"))).alias("leader")
    return grouped.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high"), leader).where("low < high").select("band", "leader")


def _leader_pairs(grouped: DataFrame) -> DataFrame:
    """Each text with a leader of another group that shares most bands with it."""
    shared = grouped.join(_open_bands(grouped), "band").where("group <> leader.group").groupBy("id", F.col("leader.id").alias("leader")).count()
    best = shared.groupBy("id").agg(F.max_by("leader", F.struct("count", -F.col("leader"))).alias("leader"))
    return best.select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct()


def near_texts(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """The group of near duplicates that each text belongs to.

    Returns the id and ``class_id``, the smallest id of the group.
    """
    prepare_workers(df.sparkSession)
    texts = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    @F.pandas_udf("bands array<long>, codes binary")
    def sign(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in series:
            yield _sign(part)

    signed = texts.select("id", F.unhex(F.md5("text")).alias("digest"), sign("text").alias("s")).select("id", "digest", "s.bands", "s.codes").checkpoint()
    with_words = signed.where("bands is not null")
    # Equal texts first: only the smallest id of each goes on.
    unique = with_words.groupBy("digest").agg(F.min("id").alias("id"), F.count("*").alias("copies")).checkpoint()
    once = with_words.join(unique.select("id"), "id", "left_semi").dropDuplicates(["id"]).select("id", "bands", "codes")

    members = once.select("id", F.explode("bands").alias("band"))
    met = members.join(members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "band").checkpoint()
    met = met.join(met.groupBy("id").agg(F.sum("n").alias("n_met")), "id").select("id", "band", "n_met").checkpoint()
    grouped, links = met.withColumn("group", F.col("id")), None
    for _ in range(ROUNDS):
        found = _similar_pairs(_leader_pairs(grouped), once, texts, threshold).checkpoint()
        if found.isEmpty():
            break
        links = found if links is None else links.union(found)
        groups = connected_components(links).select(F.col("node").alias("id"), "component")
        grouped = met.join(groups, "id", "left").select("id", "band", "n_met", F.coalesce("component", "id").alias("group")).checkpoint()

    apart = grouped.join(_open_bands(grouped).select("band"), "band", "left_semi").select("id", "group").distinct()
    apart = _texts_of(apart.checkpoint(), texts)
    more = _similar_pairs(_pairs_by_rare_runs(apart, threshold), once, apart.select("id", "text"), threshold)
    links = more if links is None else links.union(more)
    groups = connected_components(links).select(F.col("node").alias("first_id"), "component")

    # One text may have any number of copies: they meet their first by broadcast, or in split partitions.
    repeated = broadcast_if_small(unique.where("copies > 1").select("digest", F.col("id").alias("copy_of")))
    firsts = with_words.join(repeated, "digest", "left").select("id", F.coalesce("copy_of", "id").alias("first_id"))
    firsts = firsts.unionByName(signed.where("bands is null").select("id", F.col("id").alias("first_id")))
    return firsts.join(groups, "first_id", "left").select(F.col("id").alias(id_col), F.coalesce("component", "first_id").alias("class_id"))
