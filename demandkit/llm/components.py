"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest member of each node's component.

    ``links`` has the long columns ``a`` and ``b`` in any direction, with
    repeats and loops allowed. Returns ``node`` and ``component`` for every
    node of a link.

    Every round links each node to the smallest node it knows of, and all its
    larger neighbours to that one. Paths shorten by half or more, so the
    rounds grow with the logarithm of the longest one. Links are counted in
    partial sums and minima, never gathered by node, and each round is
    checkpointed so that lost executors don't repeat earlier ones.
    """
    shared_dir(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    before = None
    while True:
        # Larger neighbours of every node move to its smallest neighbour.
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).withColumn("low", F.least("node", "low"))
        large = both.where("b > a").join(least, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = large.where("a <> b").distinct()
        # Then smaller neighbours do, and the node with them.
        least = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        small = edges.join(least, F.col("a") == F.col("node"))
        edges = small.select(F.col("b").alias("a"), F.col("low").alias("b")).union(least.select("node", "low")).where("a <> b").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        before = now
