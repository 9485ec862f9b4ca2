"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.session import reliable_checkpoint


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (``a``, ``b``), the smallest node that it can reach.

    Returns ``node`` and ``component``.  Every round links each node to the
    smallest of its neighbours, once from larger and once from smaller ones
    (Kiveris et al., 2014), until only stars are left; their number of links
    never grows, and the number of rounds grows with the logarithm of the
    longest path.  Nodes with many links are aggregated before the shuffle.
    """
    ordered = lambda df: (df.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                          .where("a < b").distinct())
    edges = reliable_checkpoint(ordered(links))
    while True:
        # Large star: larger neighbours of a node move to its smallest neighbour or itself.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("_a")).agg(F.least(F.min("b"), F.first("a")).alias("_least"))
        large = ordered(edges.join(least, F.col("a") == F.col("_a")).select(F.col("_least").alias("a"), "b"))
        # Small star: smaller neighbours of a node and the node itself move to the smallest.
        least = large.groupBy(F.col("b").alias("_b")).agg(F.min("a").alias("_least"))
        joined = large.join(least, F.col("b") == F.col("_b"))
        small = reliable_checkpoint(ordered(
            joined.select(F.col("_least").alias("a"), F.col("a").alias("b"))
            .unionByName(joined.select(F.col("_least").alias("a"), "b"))))
        # In a set of stars no node is both a centre and a leaf.
        centres = small.select(F.col("a").alias("b")).distinct()
        done = small.join(centres, "b", "left_semi").limit(1).count() == 0
        twice = small.groupBy("b").count().where("count > 1").limit(1).count()
        edges = small
        if done and not twice:
            break
    stars = edges.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return stars.unionByName(edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
