"""Connected components of a link table, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.llm.frames import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Every neighbour above a node is linked to the node's smallest neighbour."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Every neighbour below a node, and the node, are linked to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    lower = links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return lower.union(least).distinct()


def components(links: DataFrame) -> DataFrame:
    """Maps each linked node to the smallest node it can reach.

    ``links`` has two columns of one orderable type. Returns ``node`` and
    ``root``, without the roots themselves; links with a null end or between
    a node and itself are ignored. Each round moves counts and minima only,
    combined before the shuffle, so a node with very many links is no hot
    key, and stores its links in the shared checkpoint folder.
    """
    x, y = (F.col(c) for c in links.columns[:2])
    links = stored(links.where(x != y).select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).distinct())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        links = stored(_small_star(_large_star(links)))
