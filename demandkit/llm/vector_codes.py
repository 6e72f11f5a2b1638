"""Vectors as short codes: each part of a vector becomes its nearest codebook entry.

Components are scaled to integers, so codebooks are the same however the rows
are dealt to tasks. Codebooks are refined by Lloyd's rounds: every part goes to
its nearest entry, and every entry moves to the mean of its parts.

Nearest entries are found with two trees, one over the parts of a batch and
one over the entries. Boxes around the nodes bound the distances between them:
a pair of nodes is dropped once it is surely farther than another entry. Where
one entry is left for a node, all its parts are assigned at once and their sum
is read from running sums; parts in leaves that stay uncertain are compared
one by one. Bounds and distances are integers, so ties are exact: the lower
index wins.

Defined cases: vectors that are null, hold a null or non-finite component or
have another length than the first one get no code. Scaled components beyond
``LARGEST`` count as that. Fewer rows than entries give a smaller codebook.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandkit.llm.workers import prepare_workers

#: Parts in a leaf.
LEAF = 8
#: Keeps squared distances of parts within 64 bits.
LARGEST = 1 << 27
SCALE = 256


def is_codable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


class Tree:
    """Points in an order in which every node of a balanced tree is a range."""

    def __init__(self, points: np.ndarray, leaf: int):
        n = len(points)
        self.depth = max(0, int(np.ceil(np.log2(max(n, 1) / leaf))))
        self.bounds = [(np.arange((1 << level) + 1) * n) >> level for level in range(self.depth + 1)]
        self.order = np.arange(n)
        self.boxes = []
        for level in range(self.depth + 1):
            inside, start = points[self.order], self.bounds[level][:-1]
            low, high = np.minimum.reduceat(inside, start), np.maximum.reduceat(inside, start)
            self.boxes.append((low, high))
            if level < self.depth:
                # Halve every node along its widest side.
                node = np.repeat(np.arange(len(start)), np.diff(self.bounds[level]))
                side = np.argmax(high - low, axis=1)
                self.order = self.order[np.lexsort((inside[np.arange(n), side[node]], node))]
        self.points = points[self.order]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of each part, and the sum and number of each entry's parts."""
    # Equal entries: the first stands for all, or no bound could part them.
    distinct, index = np.unique(entries, axis=0, return_index=True)
    tree, codes = Tree(parts, LEAF), Tree(distinct, 1)
    index = index[codes.order]
    running = np.concatenate([np.zeros((1, parts.shape[1]), np.int64), np.cumsum(tree.points, axis=0)])
    chosen = np.empty(len(parts), np.int64)
    sums, counts = np.zeros_like(entries), np.zeros(len(entries), np.int64)

    node, entry = np.zeros(1, np.int64), np.zeros(1, np.int64)
    level, fine = 0, 0
    while len(node):
        (low, high), (least, most) = tree.boxes[level], codes.boxes[fine]
        low, high, least, most = low[node], high[node], least[entry], most[entry]
        near = (np.maximum(0, np.maximum(least - high, low - most)) ** 2).sum(axis=1)
        far = (np.maximum(most - low, high - least) ** 2).sum(axis=1)
        bound = np.full(1 << level, np.iinfo(np.int64).max)
        np.minimum.at(bound, node, far)
        node, entry = node[near <= bound[node]], entry[near <= bound[node]]
        if fine == codes.depth:
            sure = np.bincount(node, minlength=1 << level)[node] == 1
            begin, end = tree.bounds[level][node[sure]], tree.bounds[level][node[sure] + 1]
            code = index[codes.bounds[fine][entry[sure]]]
            np.add.at(sums, code, running[end] - running[begin])
            np.add.at(counts, code, end - begin)
            at = np.repeat(begin - np.cumsum(end - begin) + (end - begin), end - begin) + np.arange((end - begin).sum())
            chosen[at] = np.repeat(code, end - begin)
            node, entry = node[~sure], entry[~sure]
            if level == tree.depth:
                break
        if fine < codes.depth and (fine <= level or level == tree.depth):
            node, entry, fine = np.repeat(node, 2), np.stack([2 * entry, 2 * entry + 1], axis=1).reshape(-1), fine + 1
            filled = codes.bounds[fine][entry] < codes.bounds[fine][entry + 1]
            node, entry = node[filled], entry[filled]
        else:
            node, entry, level = np.stack([2 * node, 2 * node + 1], axis=1).reshape(-1), np.repeat(entry, 2), level + 1
    if len(node):
        order = np.argsort(node, kind="stable")
        node, code = node[order], index[codes.bounds[fine][entry[order]]]
        begin, end = tree.bounds[level][node], tree.bounds[level][node + 1]
        at = begin[:, None] + np.arange((end - begin).max())
        inside = at < end[:, None]
        at = np.minimum(at, len(parts) - 1)
        distance = ((tree.points[at] - entries[code][:, None, :]) ** 2).sum(axis=2)
        first = np.flatnonzero(np.diff(node, prepend=-1))
        group = np.cumsum(np.diff(node, prepend=-1) > 0) - 1
        ties = distance == np.minimum.reduceat(distance, first, axis=0)[group]
        winner = np.minimum.reduceat(np.where(ties, code[:, None], len(entries)), first, axis=0)
        at, winner = at[first][inside[first]], winner[inside[first]]
        chosen[at] = winner
        np.add.at(sums, winner, tree.points[at])
        np.add.at(counts, winner, 1)
    result = np.empty_like(chosen)
    result[tree.order] = chosen
    return result, sums, counts


def _integers(vectors: list, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Scaled components of the vectors that have a code, and which these are."""
    usable = np.array([v is not None and len(v) == dims for v in vectors], bool)
    values = np.array([v for v, u in zip(vectors, usable) if u], dtype=np.float64).reshape(-1, dims)
    finite = np.isfinite(values).all(axis=1)
    return np.clip(np.floor(values[finite] * SCALE), -LARGEST, LARGEST).astype(np.int64), np.flatnonzero(usable)[finite]


def _edges(dims: int, parts: int) -> list[int]:
    return [i * dims // parts for i in range(parts + 1)]


def train_codebooks(df: DataFrame, id_col: str, vector_col: str, parts: int = 16, entries: int = 64, rounds: int = 2) -> list[np.ndarray]:
    """One codebook for each part of the vectors.

    They start as the parts of the vectors with the smallest ids.
    """
    prepare_workers(df.sparkSession)
    vectors = df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(is_codable(F.col("vector")))
    first = [r.vector for r in vectors.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()]
    dims = len(first[0]) if first else parts
    start, _ = _integers(first, dims)
    edges = _edges(dims, parts)
    books = [start[:, a:b] for a, b in zip(edges, edges[1:])]

    for _ in range(rounds if first else 0):

        def sums(batches: Iterator[pd.DataFrame], books=books) -> Iterator[pd.DataFrame]:
            for batch in batches:
                values, _ = _integers(batch["vector"].tolist(), dims)
                for part, (book, a, b) in enumerate(zip(books, edges, edges[1:])):
                    if len(values) and b > a:
                        _, total, counts = nearest_entries(values[:, a:b], book)
                        used = np.flatnonzero(counts)
                        yield pd.DataFrame({"part": part, "entry": used, "n": counts[used], "total": list(total[used])})

        found = vectors.select("vector").mapInPandas(sums, "part int, entry int, n long, total array<long>")
        found = found.select("part", "entry", "n", F.posexplode("total").alias("at", "total")).groupBy("part", "entry", "at").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        books = [book.copy() for book in books]
        for row in found.collect():
            books[row.part][row.entry, row["at"]] = row.total // row.n
    return books


def vector_codes(vector: Column, books: list[np.ndarray]) -> Column:
    """``code``, the nearest entry of each part, and ``error``, the squared distance."""
    dims = sum(book.shape[1] for book in books)
    edges = np.cumsum([0] + [book.shape[1] for book in books])

    @F.pandas_udf("code array<int>, error long")
    def encode(series: pd.Series) -> pd.DataFrame:
        codes, errors = pd.Series([None] * len(series), dtype=object), pd.Series([None] * len(series), dtype="Int64")
        values, rows = _integers(series.tolist(), dims)
        if len(rows) and len(books[0]):
            found = np.zeros((len(rows), len(books)), np.int32)
            error = np.zeros(len(rows), np.int64)
            for part, (book, a, b) in enumerate(zip(books, edges, edges[1:])):
                if b > a:
                    found[:, part] = nearest_entries(values[:, a:b], book)[0]
                    error += ((values[:, a:b] - book[found[:, part]]) ** 2).sum(axis=1)
            for row, code in zip(rows, found):
                codes[row] = code
            errors[rows] = error
        return pd.DataFrame({"code": codes, "error": errors})

    return encode(vector)
