"""Connected components of a graph given by its links, by alternating star contraction.

Each round links every node's larger neighbours, then its smaller ones, to its smallest neighbour. The links shrink to one star around the smallest node of each component, in a number of
rounds that grows with the logarithm of the size, whatever the component's shape. Minima are taken
partially before each shuffle, and joins on a node with very many links can be split by Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import stored


def _with_smallest(links: DataFrame) -> DataFrame:
    """Add to each link of ``a`` its smallest neighbour as ``root``."""
    return links.join(links.groupBy("a").agg(F.min("b").alias("root")), "a")


def _state(links: DataFrame) -> tuple:
    """Changes whenever the set of links does."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For links ``a``, ``b`` return ``node`` and ``root``, the smallest node it is connected with.

    Nodes may be of any type that sorts. Roots themselves and nodes without links are not listed.
    """
    downwards = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = stored(links.filter("a <> b").select(*downwards).distinct(), "links")
    before = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _with_smallest(both).filter("b > a").select(F.col("b").alias("a"), F.least("a", "root").alias("b"))
        smaller = _with_smallest(larger.distinct())
        contracted = smaller.filter("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        contracted = contracted.unionByName(smaller.select("a", F.col("root").alias("b")))
        links = stored(contracted.distinct(), "links")
        now = _state(links)
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
