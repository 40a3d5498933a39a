"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.common import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    return down.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every linked node, from edges ``a``, ``b``.

    Loops, repeated and reversed edges do no harm; edges with a null end are
    ignored. Each step is written to the shared folder, so a lost executor
    repeats one step at most. The number of steps grows with the logarithm of
    the number of nodes.
    """
    clean = lambda frame: frame.where("a != b").distinct()
    state = lambda frame: frame.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
    edges, before = stored(clean(edges.select("a", "b")), "edges"), None
    while (now := state(edges)) != before:
        before = now
        edges = stored(clean(_small_star(clean(_large_star(edges)))), "edges")
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
