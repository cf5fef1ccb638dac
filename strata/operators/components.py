"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node with the smallest node it is linked to, directly or not.

    ``links`` has two long columns ``a`` and ``b``.  Returns ``node`` and
    ``component`` for every node that has a link to another node; NULLs and
    links of a node to itself are ignored.

    Each round moves every node's larger neighbours, then its smaller ones, to
    its smallest neighbour, until the links are stars around each component's
    smallest node.  The number of rounds grows with the logarithm of the
    longest chain.  A node with very many links is only ever the key of a
    minimum (combined before the shuffle) and of a join that adaptive
    execution can split.  Every round is written to the shared folder, so a
    lost executor costs one round at most.
    """
    greater, lesser = F.greatest("a", "b"), F.least("a", "b")
    links = (links.where("a <> b").select(greater.alias("a"), lesser.alias("b")).distinct())
    links, before = materialize(links, "links"), None
    while (state := _state(links)) != before:
        before = state
        # Larger neighbours of each node move to the smallest node around it.
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        moved = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        # Smaller neighbours of each node move to the smallest of them.
        least = moved.groupBy("a").agg(F.min("b").alias("m"))
        stars = (moved.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b"))
        )).alias("l")).select("l.*").where("a <> b").distinct())
        links = materialize(stars, "links")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)


def _state(links: DataFrame) -> tuple:
    """The number of links and an order-free sum over them; equal when nothing moved."""
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)
