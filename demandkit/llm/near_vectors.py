"""Near-duplicate vectors by cosine, compared exactly in tiles.

Equal vectors are joined first, so a vector that occurs a million times is
compared once. The others are dealt into tiles of bounded size by a hash of
their id, and every two tiles meet in one task. Vectors are rotated onto their
principal components: the product of the leading components plus the product
of the norms of what is left bounds each cosine from above, and a pair is
dropped as soon as that bound falls below the threshold. Pairs that stay are
decided by their cosine in double precision.

A task returns one row per vector (how many it is linked to, and the smallest
id of its group within the tiles), never the pairs. Work grows with the square
of the number of distinct vectors, as every exact comparison of unordered
vectors does in many dimensions; memory per task doesn't grow.

The rotation is fitted on a sample; it only affects speed, since any rotation
keeps cosines.

Defined cases: vectors that are null, empty or zero or hold a null or
non-finite component link with nothing, and vectors of unequal length don't
link. Rows that repeat an id and its vector count as two vectors. Only the id
and the vector column are used.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandkit.llm.components import connected_components
from demandkit.llm.workers import prepare_workers

#: Vectors in a tile, and rows of it compared at once: they bound a task's memory.
TILE, STRIP = 4096, 512
#: Vectors that the rotation is fitted on.
SAMPLE = 4096
#: Components summed before each test of the bound.
STEP = 16


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _principal_axes(vectors: np.ndarray) -> np.ndarray:
    """Orthonormal axes in order of falling variance, as columns."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.linalg.eigh(unit.T @ unit)[1][:, ::-1]


def linked_pairs(left: np.ndarray, right: np.ndarray, axes: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of the pairs whose cosine reaches the threshold."""

    def rotated(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        turned = unit @ axes
        rest = np.sqrt(np.maximum(np.cumsum((turned**2)[:, ::-1], axis=1)[:, ::-1], 0))
        return unit, turned.astype(np.float32), np.hstack([rest, np.zeros((len(rest), 1))]).astype(np.float32)

    (unit_a, a, rest_a), (unit_b, b, rest_b) = rotated(left), rotated(right)
    least = np.float32(threshold - 1e-4)  # more than single precision can be off
    dims = a.shape[1]
    for top in range(0, len(a), STRIP):
        head = min(STEP, dims)
        sums = a[top : top + STRIP, :head] @ b[:, :head].T
        rows, cols = np.nonzero(sums + np.outer(rest_a[top : top + STRIP, head], rest_b[:, head]) >= least)
        sums = sums[rows, cols]
        rows += top
        for part in range(0, len(rows), 65536):
            r, c, s = rows[part : part + 65536], cols[part : part + 65536], sums[part : part + 65536]
            for begin in range(head, dims, STEP):
                end = min(begin + STEP, dims)
                s = s + np.einsum("ij,ij->i", a[r, begin:end], b[c, begin:end])
                stay = s + rest_a[r, end] * rest_b[c, end] >= least
                r, c, s = r[stay], c[stay], s[stay]
            sure = np.einsum("ij,ij->i", unit_a[r], unit_b[c]) >= threshold
            yield r[sure], c[sure]


def _tile_links(rows: pd.DataFrame, axes: np.ndarray, threshold: float) -> pd.DataFrame:
    """Links and smallest group member of each vector within two tiles."""
    first, second = rows["first"].iloc[0], rows["second"].iloc[0]
    ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
    vectors = np.array(rows["vector"].tolist(), dtype=np.float64)
    if axes.shape[0] != vectors.shape[1]:
        axes = np.eye(vectors.shape[1])
    at_a, at_b = np.flatnonzero(rows["tile"] == first), np.flatnonzero(rows["tile"] == second)
    links, group = np.zeros(len(ids), np.int64), np.arange(len(ids))
    order = np.argsort(ids, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(ids))
    if not len(at_a) or not len(at_b):
        return pd.DataFrame({"id": [], "n_links": [], "low": []})
    for r, c in linked_pairs(vectors[at_a], vectors[at_b], axes, threshold):
        a, b = at_a[r], at_b[c]
        if first == second:
            a, b = a[r < c], b[r < c]
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        a, b = rank[a], rank[b]
        while len(a):
            low = np.minimum(group[a], group[b])
            np.minimum.at(group, group[a], low)
            np.minimum.at(group, group[b], low)
            while (group != group[group]).any():
                group = group[group]
            apart = group[a] != group[b]
            a, b = a[apart], b[apart]
    linked = links > 0
    return pd.DataFrame({"id": ids[linked], "n_links": links[linked], "low": ids[order[group[rank[linked]]]]})


def near_vectors(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.95) -> DataFrame:
    """Links and component of every vector.

    Returns the id, ``n_links`` (other vectors whose cosine reaches the
    threshold), ``component_id`` (the smallest id reachable over links) and
    ``kept``, true for that smallest id.
    """
    prepare_workers(df.sparkSession)
    every = df.select(F.col(id_col).alias("id"), F.when(_usable(F.col(vector_col)), F.col(vector_col)).alias("vector"))
    distinct = every.where("vector is not null").groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")).checkpoint()
    total = distinct.count()
    n_tiles = max(1, -(-total // TILE))
    share = F.pmod(F.xxhash64("id", F.lit(7)), F.lit(1_000_000)) < min(1.0, SAMPLE / max(total, 1)) * 1_000_000
    sample = [r[0] for r in distinct.where(share).select("vector").limit(2 * SAMPLE).collect()]
    dims = max(map(len, sample), default=1)
    axes = _principal_axes(np.array([v for v in sample if len(v) == dims], dtype=np.float64)) if sample else np.eye(1)

    tiled = distinct.withColumn("tile", F.pmod(F.xxhash64("id"), F.lit(n_tiles)).cast("int"))
    met = tiled.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(n_tiles - 1)))).select(
        "*", F.size("vector").alias("dims"), F.least("tile", "other").alias("first"), F.greatest("tile", "other").alias("second")
    )
    found = met.groupBy("dims", "first", "second").applyInPandas(lambda rows: _tile_links(rows, axes, threshold), "id long, n_links long, low long").checkpoint()

    groups = connected_components(found.select(F.col("id").alias("a"), F.col("low").alias("b")))
    linked = found.groupBy("id").agg(F.sum("n_links").alias("n_links")).join(groups.withColumnRenamed("node", "id"), "id", "left")
    linked = linked.withColumnsRenamed({"id": "copy_of", "n_links": "other_links"})
    repeated = distinct.where("copies > 1").select("vector", F.col("id").alias("first_id"), "copies")
    return (
        every.join(repeated, "vector", "left")
        .withColumn("copy_of", F.coalesce("first_id", "id"))
        .join(linked, "copy_of", "left")
        .select(
            F.col("id").alias(id_col),
            (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("other_links", F.lit(0))).cast("long").alias("n_links"),
            F.coalesce("component", "copy_of").alias("component_id"),
            (F.col("id") == F.coalesce("component", "copy_of")).alias("kept"),
        )
    )
