"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.common import stage


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node: ``node`` and ``component``, its
    smallest node.

    ``links`` has columns ``a`` and ``b``. Links are rewired in turns, first to
    the smallest neighbour of each node, then among the smaller ones, until
    each node points straight at the smallest of its component. The number of
    turns grows with the logarithm of the largest distance. Neighbours are only
    ever reduced to a minimum and joined, never gathered, so a node with very
    many links is no burden to one task.
    """

    def rewire(pairs: DataFrame, larger: bool) -> DataFrame:
        """Link each node's larger neighbours, or itself and its smaller ones, to its smallest."""
        if larger:
            pairs = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        joined = pairs.join(least, "a")
        if larger:
            out = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        else:
            out = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
                least.select("a", F.col("m").alias("b"))
            )
        return out.where(F.col("a") > F.col("b")).distinct()

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    pairs = stage(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(),
        "links",
    )
    before = state(pairs)
    while before[0]:
        pairs = stage(rewire(rewire(pairs, larger=True), larger=False), "links")
        now = state(pairs)
        if now == before:
            break
        before = now
    stars = pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component")).distinct()
