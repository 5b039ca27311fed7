"""Connected components of link tables that no single machine holds."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platecheck.llm.hot_keys import join_evenly
from platecheck.llm.storage import stored


def _least_neighbours(pairs: DataFrame) -> DataFrame:
    """For each ``u`` its smallest ``v`` or itself, as ``m``, and its number
    of neighbours."""
    found = pairs.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n"))
    return found.select("u", F.least("u", "m").alias("m"), "n")


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` has pairs of ids ``a`` and ``b``.  Returns every linked
    ``id`` with its ``component``, the smallest id that it can reach.

    Each round first ties the larger neighbours of every id to its smallest
    neighbour, then does the same with the smaller ones, until each id is
    tied to one other."""
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stored(links, "links")
    before, size = None, links.count()
    while True:
        # a > b always; the first half looks at both directions.
        larger = links.select(F.col("b").alias("u"), F.col("a").alias("v"))
        least = _least_neighbours(larger.union(links.select("a", "b")))
        large = join_evenly(larger, least, ["u"], "v", size).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = _least_neighbours(large)
        tied = join_evenly(large, least, ["u"], "v", size).where("v <> m").select(F.col("v").alias("a"), F.col("m").alias("b"))
        links = stored(tied.union(least.select("u", "m")).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before, size = now, now[0]
    tied = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return tied.union(tied.select("component", "component").distinct())


def local_roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For ``n`` items linked by index pairs, the smallest index that each
    can reach."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new
