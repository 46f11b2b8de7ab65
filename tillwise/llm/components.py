"""Find the connected components of a graph, identifying each by its smallest node id."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.joins import lookup_join
from tillwise.sources.scratch import stage_as_parquet


class UnionFind:
    """Tracks components within a single task, so the task can emit one edge per node instead of every pair."""

    def __init__(self, ids: np.ndarray):
        self.nodes, self.node_of_row = np.unique(ids, return_inverse=True)
        self._root = np.arange(len(self.nodes))

    def link(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        """Merge the components of each pair of nodes, given as indices into ``ids``."""
        left = self._root[self.node_of_row[left_rows]]
        right = self._root[self.node_of_row[right_rows]]
        while (roots_differ := left != right).any():
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(self._root, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self._root[self._root]) != self._root).any():
                self._root = grandparents
            left, right = self._root[left], self._root[right]

    def roots(self) -> np.ndarray:
        """Return the smallest node id in the component of each entry in ``nodes``."""
        return self.nodes[self._root]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component_id`` of each ``node`` in (``node``, ``parent``) edges, omitting each component's smallest.

    Each iteration repoints a node to its smallest parent's smallest parent and connects its other parents to that
    parent instead. Path lengths halve, so the iteration count is polylogarithmic. Rows are never grouped by component:
    the aggregation combines map-side, and each join is either broadcast or salted by the edge's other endpoint.
    """
    edges = _orient_edges(edges, F.col("node"), F.col("parent"))
    while n_unconverged := (unconverged := _find_unconverged_nodes(edges)).count():
        node_lookup = unconverged.withColumnRenamed("least", "own_least")
        parent_lookup = unconverged.select(
            F.col("node").alias("parent"), F.col("least").alias("parent_least")
        )
        joined = lookup_join(edges, node_lookup, ["node"], "parent", n_unconverged)
        joined = lookup_join(joined, parent_lookup, ["parent"], "node", n_unconverged)
        new_src = F.when(
            F.col("own_least") < F.col("parent"), F.col("own_least")
        ).otherwise(F.col("node"))
        edges = _orient_edges(joined, new_src, F.coalesce("parent_least", "parent"))
    return edges.withColumnRenamed("parent", "component_id")


def _orient_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    oriented = edges.where(src != dst).select(F.greatest(src, dst), F.least(src, dst))
    return stage_as_parquet(oriented.toDF("node", "parent").distinct())


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes with multiple parents, or both a parent and a child, with their smallest parent as ``least``."""
    endpoints = edges.union(edges.select("parent", F.lit(None)))
    nodes = endpoints.groupBy("node").agg(
        F.min("parent").alias("least"), F.count("*").alias("n_links")
    )
    return stage_as_parquet(
        nodes.where(F.col("least").isNotNull() & (F.col("n_links") > 1)).drop("n_links")
    )
