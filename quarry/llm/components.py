"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.staging import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two columns of one ordered type, in any direction, repeated or not; self
    links and links with a null are ignored. Returns ``node`` and ``component``. A node
    that no link names is not in the result.

    Each round lets every node link its larger neighbours, then its smaller ones, to the
    smallest node among them and itself. That keeps the components, never adds links, and
    turns each component into a star around its smallest node in a number of rounds that
    grows with the logarithm of the component's size. Only tables are kept between rounds.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    edges = stored(edges.where("high > low").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                edges.select("low", "low").distinct()
            )
        before = state
        edges = stored(_small_star(_large_star(edges)), "links")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node next to it, or to itself."""
    smallest = edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    # A node's larger neighbours are the edges in which it is the lower end.
    return (
        edges.join(smallest, F.col("low") == F.col("node"), "left")
        .select("high", F.coalesce("least", "low").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    moved = edges.join(smallest, F.col("high") == F.col("node")).select(F.col("low").alias("high"), F.col("least").alias("low"))
    return (
        moved.where("high > low").union(smallest.select("node", "least")).distinct()
    )
