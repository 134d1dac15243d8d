"""Transitive closure and connected components using iterative joins.

Each iteration is materialized to truncate lineage and tolerate executor loss.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from musterbook.operators.joins import splittable_join
from musterbook.sources.scratch import materialize


def shortest_paths(edges_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return every reachable (``source``, ``target``) pair per group, with the shortest path length as ``depth``.

    A node in a cycle is paired with itself. Each iteration extends the longest known paths with all
    known paths, doubling the search depth, so the number of iterations is logarithmic in the depth.
    """
    paths_df = materialize(
        edges_df.select(*group_cols, "source", "target")
        .distinct()
        .withColumn("depth", lit(1)),
        "paths",
    )
    max_depth = 1
    while not (frontier_df := paths_df.filter(col("depth") == max_depth)).isEmpty():
        prefixes_df = frontier_df.select(
            *group_cols,
            "source",
            col("target").alias("via"),
            col("depth").alias("head_depth"),
        )
        extended_df = splittable_join(
            prefixes_df,
            paths_df.withColumnRenamed("source", "via"),
            [*group_cols, "via"],
        ).select(
            *group_cols,
            "source",
            "target",
            (col("head_depth") + col("depth")).alias("depth"),
        )
        shortest_df = (
            paths_df.unionByName(extended_df)
            .groupBy(*group_cols, "source", "target")
            .agg(F.min("depth").alias("depth"))
        )
        paths_df = materialize(shortest_df, "paths")
        max_depth *= 2
    return paths_df


def build_shared_value_edges(df: DataFrame, node_col: str, value_col: str) -> DataFrame:
    """Connect nodes that share a non-null value, with an edge from each ``node`` to the smallest (``neighbour``).

    A value shared by n nodes produces n - 1 edges instead of all pairs.
    """
    node_values_df = (
        df.select(col(node_col).alias("node"), value_col).dropna().distinct()
    )
    shared_values_df = (
        node_values_df.groupBy(value_col)
        .agg(F.min("node").alias("neighbour"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    joined_df = splittable_join(node_values_df, shared_values_df, [value_col])
    return joined_df.select("node", "neighbour").filter(col("node") != col("neighbour"))


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its ``component``. The smallest node itself is omitted.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and even long chains converge in few iterations.
    """
    oriented_df = input_edges_df.select(
        greatest("node", "neighbour").alias("high"),
        least("node", "neighbour").alias("low"),
    )
    edges_df = materialize(
        oriented_df.filter(col("high") != col("low")).distinct(), "edges"
    )
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)), "edges")
    return edges_df.select(col("high").alias("node"), col("low").alias("component"))


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    joined_df = splittable_join(
        edges_df,
        _min_neighbours(edges_df).withColumnRenamed("high", "low"),
        ["low"],
        "left",
    )
    return joined_df.select("high", coalesce("least", "low").alias("low")).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined_df = splittable_join(edges_df, _min_neighbours(edges_df), ["high"])
    return joined_df.select(
        new_high.alias("high"), col("least").alias("low")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.unpivot([], ["high", "low"], "end", "node")
    degrees_df = endpoints_df.groupBy("node").agg(
        count("*").alias("links"), bool_or(col("end") == "high").alias("leaf")
    )
    return degrees_df.filter(col("leaf") & (col("links") > 1)).isEmpty()
