"""Connected components of a distributed table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.tables import cut


def forest(left: np.ndarray, right: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among nodes 0 to n-1 reduced to one from each node to the smallest it reaches.

    Within one task this turns the many links of a dense group into fewer
    links than nodes, and connects the same nodes.
    """
    low = np.arange(n)
    while len(left):
        least = np.minimum(low[left], low[right])
        before = low.copy()
        np.minimum.at(low, left, least)
        np.minimum.at(low, right, least)
        np.minimum.at(low, before, low)
        while not np.array_equal(low, low[low]):
            low = low[low]
        if np.array_equal(low, before):
            break
    nodes = np.flatnonzero(low != np.arange(n))
    return nodes, low[nodes]


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): component is the smallest node it reaches.

    Alternates two steps until nothing changes: link each larger neighbour of
    a node to the node's smallest neighbour, then each smaller one.  The
    smallest neighbour is an aggregate joined back to the links, so a node
    with very many links never meets in one task.  Null ends and links from a
    node to itself are ignored; repeated links count once.
    """
    high, low = F.greatest("a", "b"), F.least("a", "b")
    links = links.where("a is not null and b is not null and a != b").select(high.alias("hi"), low.alias("lo"))
    links, before = cut(links.distinct()), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
                links.select("lo", "lo").distinct()
            )
        before = now
        # The smallest neighbour of lo is the least of lo itself and what lo points to.
        least = links.groupBy(F.col("hi").alias("lo")).agg(F.min("lo").alias("least"))
        larger = links.join(least, "lo", "left").select("hi", F.coalesce("least", "lo").alias("lo")).distinct()
        least = larger.groupBy("hi").agg(F.min("lo").alias("least"))
        smaller = larger.join(least, "hi").select(
            F.explode(
                F.array(
                    F.struct(F.col("hi").alias("hi"), F.col("least").alias("lo")),
                    F.struct(F.col("lo").alias("hi"), F.col("least").alias("lo")),
                )
            ).alias("link")
        )
        links = cut(smaller.select("link.*").where("hi != lo").distinct())
