"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesight.llm.storage import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root`` (the smallest node reachable) for each linked node.

    ``links`` has the integer columns ``a`` and ``b``. Every round hangs the neighbours of a
    node below the smallest of them, first the larger ones and then the smaller ones, until
    only stars are left; the rounds grow with the logarithm of the longest path. Minima are
    added up before the shuffle and joined back, so a node with very many links is no
    single task's load.
    """
    def pairs(df: DataFrame) -> DataFrame:
        """Each link once, from the larger node to the smaller one."""
        return df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()

    stars = staged(pairs(links), "links")
    while True:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = pairs(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        moved = staged(pairs(small.select(F.col("b").alias("a"), F.col("least").alias("b"))
                             .union(small.select("a", "least"))), "links")
        # A star forest maps onto itself.
        if not moved.exceptAll(stars).take(1) and not stars.exceptAll(moved).take(1):
            return moved.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                moved.select("b", "b").distinct())
        stars = moved
