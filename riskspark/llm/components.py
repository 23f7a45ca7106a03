"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.session import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """For edges (a, b) of whole numbers, one row (node, component) per node that is not its component's smallest.

    Every step ties the neighbours of each node to the smallest of them, first the
    larger neighbours and then the smaller, until each component is a star around
    its smallest node. The number of steps grows with the logarithm of the graph.
    """
    checkpoint_dir(edges.sparkSession)

    def settle(frame: DataFrame) -> tuple[DataFrame, tuple]:
        frame = frame.where("a > b").distinct().checkpoint()
        state = frame.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return frame, tuple(state)

    edges, state = settle(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while state[0]:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a > b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest.select("a", "low"))
        before = state
        edges, state = settle(small)
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
