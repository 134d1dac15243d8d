"""Connected components: union-find within a task, then a distributed merge across tasks."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from musterbook.operators.graph import connected_components
from musterbook.operators.joins import lookup_join, splittable_join
from musterbook.sources.scratch import materialize


class DisjointSets:
    """Union-find over ``range(size)``. ``roots`` has one entry per element, regardless of the number of edges."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing ``left[i]`` and ``right[i]`` for every i."""
        while (roots_differ := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[roots_differ]]
            right = self.roots[right[roots_differ]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents


def find_linked_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge with its ``component`` and ``component_id`` (the component's minimum ``least_id``).

    ``nodes`` has one row per ``node``, and ``edges`` has ``node`` and ``neighbour`` columns.
    """
    leaves = connected_components(edges)
    roots = leaves.select(col("component").alias("node"), "component").distinct()
    members = materialize(leaves.unionByName(roots), "members")
    linked_nodes = materialize(
        lookup_join(nodes.select("node", "least_id"), members, ["node"], "inner"),
        "linked",
    )
    component_ids = linked_nodes.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    return materialize(
        splittable_join(linked_nodes.drop("least_id"), component_ids, ["component"]),
        "groups",
    )
