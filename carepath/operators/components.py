"""Connected components of an undirected graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node that has a link to another.

    ``links`` has two columns of one orderable type, ``a`` and ``b``, in any
    order, repeats and self-links allowed.  Returns ``node`` and ``component``,
    one row per node that has a link to another node; no links give no rows.

    Each step hangs every neighbour of a node under the smallest node in its
    neighbourhood, first the larger neighbours and then the rest, so trees
    flatten to stars in about as many steps as the logarithm of the longest
    path.  Each step is checkpointed.  A node's neighbourhood is never gathered:
    its minimum is an aggregate that is joined back.
    """
    now = _distinct(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))).checkpoint()
    while True:
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = _distinct(larger.union(now.join(smallest, "a").where("least = a").select("a", "b")))
        smallest = larger.groupBy("a").agg(F.min("b").alias("least"))
        joined = larger.join(smallest, "a")
        smaller = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(joined.select("a", F.col("least").alias("b")))
        new = _distinct(smaller).checkpoint()
        # A forest of stars has one link per node, and no root that is also a leaf.
        nodes = new.groupBy("a").agg(F.count(F.lit(1)).alias("n"))
        if new.join(nodes.select(F.col("a").alias("b")), "b", "left_semi").isEmpty() and nodes.where("n > 1").isEmpty():
            break
        now = new
    return new.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        new.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _distinct(links: DataFrame) -> DataFrame:
    return links.where("a > b").distinct()
