"""Task-local and distributed connected components for graphs with bigint node ids."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.operators.lookup import lookup_join
from gaugehouse.session import checkpoint_dataframe


def build_star_forest(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a graph to one edge from each non-root node to its root, the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparent := root[root]) != root).any():
            root = grandparent
        endpoints = root[endpoints]
    is_non_root = root != np.arange(len(nodes))
    return nodes[is_non_root], nodes[root[is_non_root]]


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map edges (`node`, `other`) to one (`node`, `root`) row per non-root node. A root is its component's minimum.

    Each node's parent is the minimum of its smaller neighbours. Each iteration redirects parent edges to the
    grandparent, and all other edges to the parents of their endpoints, until the graph is a star forest (based on
    Liu and Tarjan, 2019). The edge count never grows, and path lengths halve in each iteration.
    """
    edges = _orient_edges(input_edges, F.col("node"), F.col("other"), moved=F.lit(True))
    while not edges.filter("moved").isEmpty():
        parents = checkpoint_dataframe(
            edges.groupBy("node").agg(F.min("other").alias("parent"))
        )
        joined = lookup_join(
            lookup_join(edges, parents, ["node"]),
            parents.toDF("other", "above_other"),
            ["other"],
        )
        is_parent_edge = F.col("other") == F.col("parent")
        edges = _orient_edges(
            joined,
            F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent")),
            F.coalesce("above_other", "other"),
            moved=~is_parent_edge | F.col("above_other").isNotNull(),
        )
    return edges.select("node", F.col("other").alias("root"))


def _orient_edges(df: DataFrame, src: Column, dst: Column, moved: Column) -> DataFrame:
    """Orient edges from the larger node to the smaller, dropping self-loops and duplicates."""
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("other")
    return checkpoint_dataframe(
        df.filter(src != dst).groupBy(*endpoints).agg(F.bool_or(moved).alias("moved"))
    )
