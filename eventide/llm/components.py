"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import ensure_checkpoint_folder


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` but the smallest of its component.

    ``links`` has two columns of one sortable type, which name linked nodes; order,
    repeats, self links and nulls don't matter. ``component`` is the smallest node that can be
    reached. Each round points every node at the smallest neighbour it knows; the number
    of rounds grows with the logarithm of the longest path. Smallest neighbours are found by
    an aggregate that combines before the shuffle, so a node with very many links is no hot spot.
    """
    ensure_checkpoint_folder(links.sparkSession)
    a, b = links.columns
    edges = _oriented(links.select(F.col(a).alias("u"), F.col(b).alias("v"))).checkpoint()
    state = _state(edges)
    while True:
        edges = _small_star(_large_star(edges)).checkpoint()
        before, state = state, _state(edges)
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _oriented(edges: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    return edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return _oriented(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _oriented(moved.unionByName(least.select("u", F.col("m").alias("v"))))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())
