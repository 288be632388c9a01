"""Connected components of a stored graph by alternating stars, with joins and minimums only."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from vitrine.llm.storage import release, store


def _star(edges: DataFrame) -> DataFrame:
    """Link every node ``a`` and its neighbours ``b`` to the smallest node among them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    return edges.join(least, "a").select("a", "b", F.least("a", "m").alias("m"))


def _step(edges: DataFrame) -> DataFrame:
    """One large star and one small star; ``edges`` and the result run from ``a`` to a smaller ``b``."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    large = _star(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    small = _star(large)
    return (small.select("a", F.col("m").alias("b"))
            .unionByName(small.where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct())


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``edges`` has two columns of one ordered type, in any direction and with
    any repetition; rows with a null or with two equal ends link nothing.
    Returns ``node`` and ``component``, one row per node with a link.  Steps are
    repeated until one changes nothing, each from a stored table, so no task
    and no driver ever holds a component.
    """
    a, b = edges.columns
    current = store(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                    .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("a") > F.col("b"))).distinct())
    before = None
    while True:
        seen = Observation()
        following = store(_step(current).observe(
            seen, F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")))
        after = (seen.get["n"], seen.get["h"])
        release(current)
        current = following
        if after == before or not after[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = after


def forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest node connected to each of n nodes by the links a-b."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        after = root.copy()
        np.minimum.at(after, a, least)
        np.minimum.at(after, b, least)
        after = after[after]
        if (after == root).all():
            return root
        root = after
