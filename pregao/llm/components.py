"""Connected components of a link table, by alternating star contractions in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregao.llm.common import staged


def _contract(links: DataFrame, upward: bool) -> DataFrame:
    """Point each node's neighbours (only larger ones if ``upward``) at its smallest neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if upward else links
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    met = both.join(least, "a")
    if upward:
        moved = met.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = met.select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a > b") \
            .unionByName(least.select("a", F.col("m").alias("b")))
    return moved.distinct()


def component_labels(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a`` > ``b``) that is not the smallest of its own.

    Every pass is a grouped minimum and a join, so a node with very many links is spread out;
    the number of passes grows with the logarithm of the longest chain.
    """
    links = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a > b").distinct(), "links")
    state = None
    while True:
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).head()
        if seen == state or not seen[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = seen
        links = staged(_contract(_contract(links, True), False), "links")
