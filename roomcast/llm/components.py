"""Connected components of a graph given as an edge list."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomcast.execution import prepare_skew_join_lookup, pin


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edge_list`` has two columns of node IDs. Each iteration hooks a node's parents onto the
    smallest of them and then applies pointer jumping. This takes a logarithmic number of iterations
    on chains and one on stars (Liu and Tarjan, 2019). The edge count never increases, and no step
    collects a node's neighbours in a single task.
    """
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    edges = edges.filter(F.col("node") != F.col("root"))
    while True:
        min_parents = prepare_skew_join_lookup(
            edges.groupBy("node").agg(F.min("root").alias("best")), "node"
        )
        is_hooked = F.col("root") != F.col("best")
        hooked_edges = edges.join(min_parents, "node").select(
            F.when(is_hooked, F.col("root")).otherwise(F.col("node")).alias("node"),
            F.col("best").alias("parent"),
            is_hooked.alias("moved"),
        )
        edges = pin(
            hooked_edges.join(
                min_parents.toDF("parent", "grandparent"), "parent", "left"
            )
            .groupBy("node", F.coalesce("grandparent", "parent").alias("root"))
            .agg(
                F.max(F.col("moved") | F.col("grandparent").isNotNull()).alias("moved")
            )
        )
        if edges.filter("moved").isEmpty():
            return edges.drop("moved")


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Run a task-local union-find in place. ``roots`` maps each node to its component's smallest."""
    while len(src):
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]
