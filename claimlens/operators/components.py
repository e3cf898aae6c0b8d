"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.sources.tables import store_table


def connected_components(edges: DataFrame, store: Callable[[DataFrame, str], DataFrame] = store_table) -> DataFrame:
    """The smallest node reachable from each node: columns node and component.

    ``edges`` has columns a and b of one type with an order; nulls, loops and repeats
    do no harm. In each round every node first ties its larger neighbours, then its
    smaller ones, to the smallest node it knows, so that components collapse to stars
    in a number of rounds that grows with the logarithm of their size. Minima are
    aggregated before the shuffle, so a node with very many neighbours is no burden.
    ``store`` writes a round's edges and reads them back.
    """
    links = store(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select("b", "least").where("b != least").union(least).toDF("a", "b").distinct()
        links = store(small, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
    return links.toDF("node", "component").union(links.select("b", "b").distinct())
