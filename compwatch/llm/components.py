"""Connected components of a link table, by joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each node: columns ``node`` and ``component``.

    ``links`` has two integer columns ``a`` and ``b``; direction, repeats and loops
    don't matter, rows with a null are ignored. Nodes without a link to another
    node have no row. In turn, each node's larger neighbours and then its smaller
    ones are hung on its smallest neighbour, until every tree is a star. A node
    with very many links costs no more than as many rows: only minima are
    aggregated. Each round is checkpointed, so its plan stays short and lost
    executors cost one round.
    """
    links = links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = links.select(F.col("a").alias("u"), F.col("b").alias("v")).union(links.select("b", "a"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("x"), "m").union(least).where("x <> m")
        links = small.select(F.col("x").alias("a"), F.col("m").alias("b")).distinct().checkpoint()
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = found
