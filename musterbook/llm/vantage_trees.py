"""Exact Hamming-radius search over 64-bit fingerprints using vantage-point trees.

A *split* has a vantage point and a distance threshold, ``cut``. By the triangle inequality, the distances from two
matching fingerprints to the vantage point differ by at most the radius. If the inner branch takes distances up to
``cut + radius`` and the outer branch takes those above ``cut``, every matching pair shares a branch, so no cross-branch
comparisons are needed.

When the spread of distances barely exceeds the radius, that overlap duplicates more work than the split saves. The node
then uses a *bit partition*: two subtrees that each measure distance on half of its bits. For example, a pair within
3 bits is within 1 bit on one of the halves. Each node chooses by the fraction of candidate pairs that would remain, so
the rule is independent of the number of fingerprints. Spark applies the top levels until each overlapping shard fits
in a task, and that task processes the remaining levels locally.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_remove,
    bit_count,
    ceil,
    col,
    explode,
    explode_outer,
    get,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from musterbook.llm.linking import DisjointSets
from musterbook.llm.tasks import ship_package
from musterbook.operators.joins import lookup_join
from musterbook.sources.scratch import materialize

SHARD_SIZE = 1 << 17

_ALL_BITS = -1
_LEAF_SIZE = 512
_MIN_SHARDS = 8
_SAMPLE_SIZE = 4096
_LEVELS_PER_PASS = 6
_VANTAGE_TRIALS = 8
_COMPARISON_BATCH_SIZE = 1 << 18

# Maximum fraction of a node's candidate pairs that may remain after a split, or after the splits a bit partition enables.
_MAX_SPLIT_PAIR_RATIO = 0.75
_MAX_BIT_PARTITION_PAIR_RATIO = 0.5


class _SearchScope(NamedTuple):
    """The pairs a branch must cover: those within Hamming distance ``radius`` under the ``bits`` mask."""

    bits: int
    radius: int


class _Node(NamedTuple):
    """A tree node that routes points by their distance to ``vantage`` under the ``bits`` mask.

    Distances up to ``inner_limit`` go to the inner branch, and distances above ``cut`` go to the outer branch.
    """

    vantage: int
    bits: int
    inner_limit: int
    cut: int
    reaches: tuple[_SearchScope, _SearchScope]

    def sides(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distances = _bit_count((points ^ self.vantage) & self.bits)
        return distances <= self.inner_limit, distances > self.cut


def build_hamming_edges(
    fingerprints_df: DataFrame, radius: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return (``node``, ``neighbour``) edges with the same connected components as all pairs within ``radius`` bits.

    ``fingerprints_df`` must be materialized and have distinct values in ``node``.
    """
    shards = assign_overlapping_shards(fingerprints_df, radius, shard_size).groupBy(
        "shard"
    )
    return shards.applyInArrow(
        lambda shard: _build_shard_edges(radius, shard), "node long, neighbour long"
    )


def assign_overlapping_shards(
    fingerprints_df: DataFrame, radius: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return one row per ``node`` and assigned ``shard``. Any two nodes within ``radius`` bits share a shard.

    The top levels are fitted on a sample of about 4,096 fingerprints per shard. The sample size and ``shard_size``
    affect load balancing but never connectivity. Shards that cannot be split effectively are tiled to bound task size.
    """
    if not 0 <= radius < 64:
        raise ValueError("The radius is between 0 and 63 bits.")
    ship_package(fingerprints_df.sparkSession)
    max_rows = min(shard_size, max(fingerprints_df.count() // _MIN_SHARDS, _LEAF_SIZE))
    root_df = fingerprints_df.selectExpr(
        "0L AS shard", "node", f"array({_ALL_BITS}L, {radius}L) AS reach"
    )
    points_df = materialize(
        root_df, "shards"
    )  # A constant join key would otherwise cause nested loop joins.
    while True:
        oversized_df = materialize(
            points_df.groupBy("shard", "reach").count().filter(col("count") > max_rows),
            "crowded_shards",
        )
        if oversized_df.dropna(subset="reach").isEmpty():
            return _tile_oversized_shards(
                points_df, oversized_df.drop("reach"), max_rows
            )
        points_df = materialize(
            _split_oversized_shards(
                points_df,
                oversized_df.dropna(subset="reach").drop("reach"),
                radius,
                max_rows,
            ),
            "shards",
        )


def _split_oversized_shards(
    points_df: DataFrame, oversized_df: DataFrame, radius: int, max_rows: int
) -> DataFrame:
    """Route fingerprints in oversized shards down several tree levels. Branch b has children 2b and 2b + 1."""
    with_counts_df = lookup_join(points_df, oversized_df, ["shard"], "inner")
    sample_df = with_counts_df.filter(
        pmod(xxhash64("shard", "node"), col("count")) < _SAMPLE_SIZE
    )
    schema = "shard long, tree array<array<long>>, reaches array<array<long>>"
    trees_df = sample_df.groupBy("shard").applyInArrow(
        lambda sample: _fit_levels(radius, max_rows, sample), schema
    )
    routed_df = lookup_join(
        points_df, materialize(trees_df, "vantages"), ["shard"]
    ).withColumn("branch", lit(1))
    branch = col("branch")
    vantage, bits, inner_limit, cut = (get("tree", branch)[field] for field in range(4))
    distance = bit_count(col("node").bitwiseXOR(vantage).bitwiseAND(bits))
    first_child, last_child = (
        2 * branch + when(distance > bound, 1).otherwise(0)
        for bound in (inner_limit, cut)
    )
    for _ in range(_LEVELS_PER_PASS):
        routed_df = routed_df.withColumn(
            "branch", explode(sequence(first_child, last_child))
        )
    scope = when(isnull("tree"), col("reach")).otherwise(get("reaches", branch))
    return routed_df.select(
        xxhash64("shard", "branch").alias("shard"), "node", scope.alias("reach")
    )


def _fit_levels(radius: int, max_rows: int, sample: pa.Table) -> pa.Table:
    """Fit the node and search scope of each branch. A branch without a node routes all points to its inner child.

    If no effective node is found for the full sample, the shard's scope is set to null so it is not retried.
    """
    shard, row_count, scope = (
        sample[name][0].as_py() for name in ("shard", "count", "reach")
    )
    rng = np.random.default_rng(abs(shard))
    branch_points = {1: np.sort(sample["node"].to_numpy())}
    tree = [None] * 2**_LEVELS_PER_PASS
    scopes = [_SearchScope(*scope)] * 2 ** (_LEVELS_PER_PASS + 1)
    for branch in filter(branch_points.__contains__, range(1, len(tree))):
        points, inner, outer = branch_points[branch], 2 * branch, 2 * branch + 1
        is_oversized = scopes[branch] and len(points) * row_count > max_rows * len(
            sample
        )
        if is_oversized and (node := _choose_node(points, scopes[branch], radius, rng)):
            *tree[branch], (scopes[inner], scopes[outer]) = node
            branch_points[inner], branch_points[outer] = (
                points[mask] for mask in node.sides(points)
            )
        else:
            branch_points[inner], scopes[inner] = points, (
                scopes[branch] if branch > 1 else None
            )
    list_type = pa.list_(pa.list_(pa.int64()))
    return pa.table(
        {
            "shard": [shard],
            "tree": pa.array([tree], list_type),
            "reaches": pa.array([scopes], list_type),
        }
    )


def _tile_oversized_shards(
    points_df: DataFrame, oversized_df: DataFrame, max_rows: int
) -> DataFrame:
    """Hash-partition each oversized shard into blocks and create one shard per pair of blocks."""
    num_blocks = ceil(2 * col("count") / max_rows)
    block = pmod(xxhash64("node"), num_blocks)
    other_block = col("partner")
    paired_df = lookup_join(points_df, oversized_df, ["shard"]).withColumn(
        "partner", explode_outer(array_remove(sequence(lit(0), num_blocks - 1), block))
    )
    tile_id = xxhash64("shard", least(block, other_block), greatest(block, other_block))
    return paired_df.select(tile_id.alias("shard"), "node", "reach")


def _choose_node(
    points: np.ndarray, scope: _SearchScope, radius: int, rng: np.random.Generator
) -> _Node | None:
    """Try a split, then a bit partition, then a partition of all bits for points too similar on the branch's bits."""
    return (
        _split(points, scope, rng)
        or _partition_bits(points, scope)
        or _partition_bits(points, _SearchScope(_ALL_BITS, radius))
    )


def _split(
    points: np.ndarray, scope: _SearchScope, rng: np.random.Generator
) -> _Node | None:
    """Search for an effective split, alternating between sampled and random vantage points.

    A sampled point separates its cluster from the rest; a random one separates points within a cluster.
    """
    for trial in range(_VANTAGE_TRIALS):
        vantage = int(
            rng.integers(-(1 << 63), 1 << 63)
            if trial % 2
            else points[rng.integers(len(points))]
        )
        distances = _bit_count((points ^ vantage) & scope.bits)
        distance_cdf = np.bincount(
            distances, minlength=65 + scope.radius
        ).cumsum() / len(points)
        pair_ratios = distance_cdf[scope.radius :] ** 2 + (1 - distance_cdf[:65]) ** 2
        cut = int(pair_ratios.argmin())
        if pair_ratios[cut] <= _MAX_SPLIT_PAIR_RATIO:
            return _Node(vantage, scope.bits, cut + scope.radius, cut, (scope, scope))
    return None


def _partition_bits(points: np.ndarray, scope: _SearchScope) -> _Node | None:
    """Assign bits round-robin to ``radius + 1`` bands, highest variance first, and give each child half the bands.

    A pair that differs in at least as many bits as a child has bands, for both children, is outside the radius.
    """
    if scope.radius == 0:
        return None
    bits = np.int64(1) << np.flatnonzero(scope.bits >> np.arange(64) & 1)
    imbalance = [abs(2 * np.count_nonzero(points & bit) - len(points)) for bit in bits]
    sorted_bits = bits[np.argsort(imbalance, kind="stable")]
    bands = [
        np.bitwise_or.reduce(sorted_bits[offset :: scope.radius + 1])
        for offset in range(scope.radius + 1)
    ]
    bucket_shares = (
        np.unique(points & band, return_counts=True)[1] / len(points) for band in bands
    )
    if sum(shares @ shares for shares in bucket_shares) > _MAX_BIT_PARTITION_PAIR_RATIO:
        return None
    inner, outer = (
        _SearchScope(int(np.bitwise_or.reduce(half)), len(half) - 1)
        for half in (bands[::2], bands[1::2])
    )
    return _Node(vantage=0, bits=0, inner_limit=0, cut=-1, reaches=(inner, outer))


def _bit_count(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64))


def _iter_leaves(
    points: np.ndarray, scope: _SearchScope, radius: int
) -> Iterator[np.ndarray]:
    """Partition the points into a tree and yield the point indices of each leaf."""
    rng = np.random.default_rng(0)
    stack = [(np.arange(len(points)), scope)]
    while stack:
        indices, scope = stack.pop()
        if len(indices) > _LEAF_SIZE and (
            node := _choose_node(points[indices], scope, radius, rng)
        ):
            stack += zip(
                (indices[mask] for mask in node.sides(points[indices])),
                node.reaches,
                strict=True,
            )
        else:
            yield indices


def _build_shard_edges(radius: int, shard: pa.Table) -> pa.Table:
    points = shard["node"].to_numpy()
    components = DisjointSets(len(shard))
    for indices in _iter_leaves(
        points, _SearchScope(*shard["reach"][0].as_py() or (_ALL_BITS, radius)), radius
    ):
        leaf = points[indices]
        batch_rows = max(1, _COMPARISON_BATCH_SIZE // len(indices))
        for start in range(0, len(leaf), batch_rows):
            is_match = (
                _bit_count(leaf[start : start + batch_rows, None] ^ leaf[start:])
                <= radius
            )
            if np.count_nonzero(is_match) > len(is_match):
                components.join(
                    *(indices[start + offsets] for offsets in is_match.nonzero())
                )
    neighbours = points[components.roots]
    return pa.table({"node": points, "neighbour": neighbours}).filter(
        points != neighbours
    )
