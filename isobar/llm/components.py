"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has columns ``a`` and ``b``. Returns ``node`` and ``component`` for every node that
    has a link to another node. Links to itself, repeats and links with a null end change nothing.

    Alternates two steps that keep the components: every node hands its smallest neighbour to its
    larger neighbours, then to its smaller ones. Both take minima, which are combined before the
    shuffle, and the links become a star around each component's smallest node after a number of
    rounds that grows with the logarithm of the graph's size.
    """
    edges = _downward(links.select("a", "b"))
    edges, state = _kept(edges)
    while state[0]:
        both = edges.union(edges.select("b", "a")).toDF("node", "other")
        lowest = both.groupBy("node").agg(F.min("other").alias("low"))
        lowest = lowest.select("node", F.least("node", "low").alias("low"))
        larger = both.where("other > node").join(lowest, "node").select(F.col("other").alias("a"), F.col("low").alias("b"))
        larger = _downward(larger)
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges, now = _kept(_downward(smaller.union(lowest)))
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller node."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _kept(edges: DataFrame) -> tuple[DataFrame, tuple[int, int]]:
    edges = stored(edges, "components")
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return edges, (row[0], row[1])
