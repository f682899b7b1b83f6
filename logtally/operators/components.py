"""Connected components of a graph that may be larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.session import stored_copy


def _to_minimum(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang each node's neighbours (its larger ones, or itself and its smaller ones) on the smallest of them."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    hung = both.join(least, "a")
    if larger:
        return hung.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    own = least.select("a", F.col("m").alias("b"))
    return hung.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(own).where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (id, component) for every id in ``links`` (a, b): the smallest id reachable from it.

    Each round joins nodes to the smallest neighbour, first from the larger
    side, then from the smaller, and so roughly halves all distances.  The
    number of rounds grows with the logarithm of the longest chain.  A node's
    neighbours are never gathered in one place.  Loops and repeated links do no
    harm; an id that only links to itself is left out.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = stored_copy(edges, "components")
    before = None
    while True:
        # Once every node hangs on the root of its component, a round changes nothing.
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
        before = state
        edges = stored_copy(_to_minimum(_to_minimum(edges, larger=True), larger=False), "components")
