"""Connected components of a large link table, without gathering it anywhere."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigmaline.llm.textmap import stash


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links`` (columns ``a`` and ``b``, bigint).

    ``component`` is the smallest id reachable. Alternates two steps until
    nothing changes: hang every larger neighbour of a node on the smallest
    neighbour, then do the same for the smaller neighbours. The rounds needed
    grow with the logarithm of the table. Each round is written to the shared
    folder; the driver sees only two totals of it.
    """
    edges = _larger_first(links.select(F.col("a"), F.col("b")))
    before = None
    while True:
        edges = stash(_small_star(_large_star(edges)), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)


def _larger_first(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    # Each edge (a > b) is moved from b to the smallest neighbour of b.
    moved = edges.join(lowest, edges.b == lowest.node).select("a", F.least("b", "low").alias("b"))
    return moved.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    moved = edges.join(lowest, edges.a == lowest.node).select(F.col("b").alias("a"), F.col("low").alias("b"))
    return lowest.select(F.col("node").alias("a"), F.col("low").alias("b")).union(moved).where("a <> b").distinct()


def star_links(left: np.ndarray, right: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same ids as the pairs ``left[i]``-``right[i]`` do, one per id at most.

    ``left`` and ``right`` are places in ``ids``. A dense group of n ids
    yields n - 1 links rather than all of its pairs.
    """
    low = np.arange(len(ids))
    while True:
        old = low.copy()
        least = np.minimum(low[left], low[right])
        np.minimum.at(low, left, least)
        np.minimum.at(low, right, least)
        low = low[low]
        if np.array_equal(low, old):
            break
    moved = np.flatnonzero(low != np.arange(len(ids)))
    return ids[moved], ids[low[moved]]
