"""Connected components of a large graph, as repeated Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import written


def component_roots(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node, as ``node`` and ``root``.

    ``links`` has long columns ``a`` and ``b``; order and repeats do not matter. Each
    pass points neighbours at the smallest node around them, first the larger
    neighbours and then the smaller ones, until every node hangs on its root. Passes
    grow with the logarithm of the longest chain. A node with very many links is
    reduced by partial minimums, and Spark splits its rows in the joins.
    """
    stars = written(_oriented(links, "a", "b"), "links")
    before = None
    while True:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m"))
        larger = (both.where("b > a").join(smallest, "a")
                  .select("b", F.least("a", "m").alias("m")))
        stars = _oriented(larger, "b", "m")
        smallest = stars.groupBy("a").agg(F.min("b").alias("m"))
        smaller = stars.join(smallest, "a").select("b", "m").union(smallest.select("a", "m"))
        stars = written(_oriented(smaller, "b", "m"), "links")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def _oriented(links: DataFrame, left: str, right: str) -> DataFrame:
    """Distinct links from the larger node ``a`` to the smaller node ``b``."""
    return (links.where(F.col(left) != F.col(right))
            .select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b")).distinct())
