"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipfolio.llm.texts import materialise


def _towards_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Re-link the neighbours of every node to the smallest node among them and the node itself: all larger
    neighbours, or all smaller ones together with the node.  The minimum is an aggregate joined back to the
    links, so a node with many links never gathers in one task."""
    if larger_only:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    joined = links.join(low, "a")
    if larger_only:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select("b", "low").unionByName(low.select(F.col("a").alias("b"), "low"))
        moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b: of any type that sorts) that is not the smallest of its component; root
    is that smallest node.

    Alternates two re-linking steps until the links no longer change; the number of rounds grows with the
    logarithm of the component's size.  Each round is written to the shared checkpoint folder.
    """
    links = materialise(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        links = materialise(_towards_smallest(_towards_smallest(links, True), False))
