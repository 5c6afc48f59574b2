"""Connected components, in a task over arrays and across the cluster over link tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikiflow.session import checkpoint_dir


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of each of ``n`` items' component, given links between items ``a`` and ``b``."""
    root = np.arange(n)
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while True:
            above = root[root]
            if (above == root).all():
                break
            root = above


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every id in ``links`` of ids ``a`` and ``b``.

    Alternates two steps until nothing changes: each id's larger neighbours,
    then its smaller ones, link to the smallest id around it. The number of
    rounds grows with the logarithm of the longest chain; each is checkpointed.
    """
    checkpoint_dir(links.sparkSession)
    pairs = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        pairs = (larger.join(least, "a").where("b <> least").select("b", "least")
                 .union(least).toDF("a", "b").distinct().checkpoint())
        now = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
        if now == before:
            ids = pairs.select(F.col("a").alias("id"), F.col("b").alias("component"))
            return ids.union(pairs.select("b", "b").distinct())
        before = now


def in_blocks(rows: DataFrame, group: str, member: str | Column, most: int) -> DataFrame:
    """Deal large groups out so that every two members meet in a task that holds about ``2 * most`` rows at most.

    Adds ``task``, and ``block``: only members of different blocks need
    comparing where a task holds two. Groups of up to ``most`` rows have one
    task; a row of a group of ``k * most`` is repeated ``k`` times.
    """
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    blocks = F.ceil(F.col("_n") / most).cast("int")
    own = F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int")
    return (rows.join(sizes, group).withColumn("_blocks", blocks).withColumn("block", own)
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .withColumn("task", F.xxhash64(group, F.least("block", "_other"), F.greatest("block", "_other")))
            .drop("_n", "_blocks", "_other"))
