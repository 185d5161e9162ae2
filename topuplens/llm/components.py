"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topuplens.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked id with the smallest id it can reach.

    ``links`` has integer columns ``a`` and ``b``; order, repeats and self-links do
    not matter, null ends are ignored. Returns ``id`` and ``component``; ids without
    a link to another id are absent. Each pass points neighbours at the smallest
    neighbour, which shrinks any component to a star in a logarithmic number of
    passes. Neighbour lists are aggregated and joined, never gathered, so an id with
    very many links is split like any skewed join key.
    """
    edges = materialize(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = _summary(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (both.join(nearest, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        joined = large.join(lowest, "a")
        small = (joined.select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(joined.select("a", F.col("m").alias("b"))).where("a <> b").distinct())
        edges = materialize(small, "links")
        latest = _summary(edges)
        if latest == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        state = latest


def _summary(edges: DataFrame) -> tuple:
    """Count and order-free checksum, equal when a pass changed nothing."""
    code = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count("*"), F.bit_xor(code), F.sum(code % 1_000_003)).first())
