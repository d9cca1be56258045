"""Connected components of a link graph, as rounds of joins; no link leaves the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.llm.storage import stored


def merge_roots(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Unite the sets of ``i[k]`` and ``j[k]`` for every k. ``root[x]`` is the smallest
    member of x's set, before and after."""
    while True:
        a, b = root[i], root[j]
        differ = a != b
        if not differ.any():
            return
        i, j, a, b = i[differ], j[differ], a[differ], b[differ]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root[:] = root[root]


def _lowest(pairs: DataFrame) -> DataFrame:
    """Each ``a`` with the smallest of itself and its ``b``."""
    return pairs.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root): the smallest node reachable from every node that has a link.

    ``links`` has two columns of node numbers, in any order and repeated at will; nulls
    link nothing. Alternates two steps until nothing changes: every node's larger
    neighbours are linked to its smallest neighbour, then its smaller ones are. The number
    of rounds grows with the logarithm of the longest chain, and a node with very many
    links is never gathered: its rows only meet their minimum in a join that Spark can
    split.
    """
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull()).where("a <> b").distinct()
    before, pairs = None, stored(pairs, "links")
    while True:
        found = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if found == before or not found[0]:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = found
        both = pairs.union(pairs.select("b", "a")).toDF("a", "b")
        larger = both.join(_lowest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = stored(larger.where("a <> b").distinct(), "links")
        lowest = _lowest(larger)
        smaller = larger.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        pairs = stored(smaller.union(lowest).where("a <> b").distinct(), "links")
