"""Semantic deduplication: partition vectors into cells with spherical k-means, then compute cosine similarity per cell.

Based on Abbas et al., "SemDeDup" (2023), with three additions:

- Multi-probe assignment puts each vector in several of its nearest cells, so pairs that cross a cell boundary are
  also found. The number of probes is calibrated against a brute-force search.
- Vectors within half the threshold angle of a centroid form its *core*. By the triangle inequality they are all linked
  to each other, so links within a dense cluster of near-duplicates are counted without pairwise comparison.
- Oversized cells are split recursively, then divided into blocks. Each pair of blocks is a bounded unit of work, so a
  cell of any size is compared in full. Tasks emit counts and one link per vector, never the full list of pairs.
"""

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from musterbook.llm.embedding_cells import CELL_KEY, CellIndex
from musterbook.llm.linking import DisjointSets, find_linked_components
from musterbook.llm.spherical_kmeans import to_unit_vectors, iter_chunks
from musterbook.operators.joins import lookup_join, splittable_join
from musterbook.sources.scratch import materialize

RECALL = 0.98
MAX_CENTROIDS = 4096
VECTORS_PER_CELL = 128
CELL_SIZE = 1 << 15
BLOCK_SIZE = 4096

_MIN_BLOCK_SIZE = 256


def embedding_duplicates(
    vectors: DataFrame,
    threshold: float,
    within: Column | str | None = None,
    recall: float = RECALL,
    max_cells: int | None = None,
    block_size: int = BLOCK_SIZE,
    cell_size: int = CELL_SIZE,
    max_centres: int = MAX_CENTROIDS,
    vectors_per_cell: int = VECTORS_PER_CELL,
) -> DataFrame:
    """Group rows into connected components, linking those with ``embedding`` cosine similarity >= ``threshold``.

    Returns per row: ``vec_id``, ``n_links`` (number of other rows linked directly), ``component_id`` (the minimum id in
    its component) and ``kept`` (whether it has that id). Every link is verified in double precision; a pair is missed
    only if it shares no cell. Use ``max_cells=1`` for an exact search of all pairs, in bounded tiles at quadratic cost.

    By default there is one cell per ``vectors_per_cell`` vectors, and at least sqrt(n) cells for n vectors. Centroids
    are composed from as many codebooks of ``max_centres`` entries as needed. Fitting uses ``SAMPLES_PER_CELL`` vectors
    per entry, and 2,048 more calibrate the number of probes needed to reach ``recall``. The sample is capped at
    ``MAX_SAMPLE_COMPONENTS`` values, but every row is indexed. A cell with more than ``cell_size`` vectors is split if
    that reduces the work, into subcells that overlap enough to preserve every link, so ``cell_size`` and
    ``block_size`` never affect the result. Centroids are fitted for the most common vector dimension; other vectors
    start in one cell per dimension, so none of their links are missed.

    If ``within`` is given, only rows with the same non-null value of it are compared. Vectors that are null, empty,
    zero, or contain a null or non-finite element are never linked, nor are two vectors of different dimensions.
    Identical vectors are always linked, including duplicate rows. ``component_id`` is null only if every id in the
    component is null. Other columns are ignored, and empty input produces empty output.
    """
    if not -1 <= threshold <= 1 or not 0 <= recall <= 1:
        raise ValueError(
            "A cosine lies between -1 and 1, and a recall between 0 and 1."
        )
    scope = (
        lit(0) if within is None else col(within) if isinstance(within, str) else within
    )
    element_type = (
        "float"
        if vectors.select("embedding").dtypes[0][1] == "array<float>"
        else "double"
    )
    vector = col("embedding").cast(f"array<{element_type}>")
    rows = vectors.select(
        col("vec_id").cast("long").alias("vec_id"),
        scope.alias("scope"),
        vector.alias("vector"),
    )

    # Deduplicate identical vectors so each is compared only once.
    is_finite = forall(
        "vector", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    is_valid = (
        isnotnull("scope") & is_finite & exists("vector", lambda value: value != 0)
    )
    valid_rows = rows.filter(is_valid)
    deduped = valid_rows.groupBy("scope", "vector").agg(
        count("*").alias("copies"), F.min("vec_id").alias("least_id")
    )
    nodes = materialize(
        deduped.withColumn("node", monotonically_increasing_id()), "distinct_vectors"
    )

    max_cells = max_cells or sys.maxsize
    index = CellIndex(
        threshold,
        recall,
        max_cells,
        cell_size,
        min(max_centres, max_cells),
        vectors_per_cell,
    )
    assigned = index.assign(nodes)
    tiles = _tiles(*index.members(assigned), block_size).groupBy(
        *CELL_KEY, "low_block", "high_block"
    )
    tile_links = tiles.applyInArrow(
        lambda tile: _compare_blocks(threshold, tile),
        "node long, neighbour long, links long",
    )
    links = materialize(tile_links.unionByName(_core_links(assigned)), "vector_links")

    # Join the results back to the input rows on a 128-bit digest to avoid shuffling the vectors again.
    digest = struct(*(xxhash64(lit(seed), "scope", "vector") for seed in range(2)))
    node_digests = nodes.select("node", "copies", "least_id", digest.alias("digest"))
    link_counts = lookup_join(
        node_digests, links.groupBy("node").agg(F.sum("links").alias("links")), ["node"]
    )
    node_results = lookup_join(
        link_counts, find_linked_components(nodes, links), ["node"]
    ).select(
        "digest",
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        coalesce("component_id", "least_id").alias("component_id"),
    )
    component_id = coalesce("component_id", "vec_id")
    row_digests = rows.select("vec_id", when(is_valid, digest).alias("digest"))
    return splittable_join(row_digests, node_results, ["digest"], "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _core_links(assigned: DataFrame) -> DataFrame:
    """Compute by aggregation the links that ``_compare_blocks`` would find among the vectors in each core."""
    core_members = assigned.filter(isnotnull("core"))
    cores = core_members.groupBy("scope", "core").agg(
        F.min("node").alias("neighbour"), F.sum("copies").alias("rows")
    )
    link_count = (col("rows") - col("copies")).alias("links")
    return splittable_join(core_members, cores, ["scope", "core"]).select(
        "node", "neighbour", link_count
    )


def _tiles(members: DataFrame, sizes: DataFrame, block_size: int) -> DataFrame:
    """Replicate each cell member to every tile (pair of blocks) that includes its block.

    Members of a cell's largest core (``crowd``) go in the last blocks, which are paired only with the other blocks.
    Block size is capped at a few times the average cell size, so that a large cell does not cause a straggler task.
    """
    avg_cell_size = sizes.agg(avg(col("others") + col("crowd_size"))).first()[0] or 0
    block_size = min(block_size, max(_MIN_BLOCK_SIZE, 4 * avg_cell_size))
    core_blocks = ceil(col("crowd_size") / block_size)
    other_blocks = ceil(col("others") / block_size)
    in_largest_core = col("core") == col("crowd")
    node_hash = xxhash64("node")
    block = when(
        in_largest_core, other_blocks + pmod(node_hash, core_blocks)
    ).otherwise(pmod(node_hash, other_blocks))
    num_tiles = when(in_largest_core, other_blocks).otherwise(
        other_blocks + core_blocks
    )
    return (
        lookup_join(members, sizes, CELL_KEY, "inner")
        .select(
            *members.columns,
            block.alias("block"),
            explode(sequence(lit(0), num_tiles - 1)).alias("partner"),
        )
        .withColumns(
            {
                "low_block": least("block", "partner"),
                "high_block": greatest("block", "partner"),
            }
        )
        .drop("partner")
    )


def _compare_blocks(threshold: float, tile: pa.Table) -> pa.Table:
    """Compare a pair of blocks, returning each linked vector's linked row count and its component root in the tile."""
    unit_vectors = to_unit_vectors(
        tile["vector"].combine_chunks(), tile["width"][0].as_py()
    )
    nodes, copies, block = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    earlier_cells = tile["earlier"].combine_chunks()
    core = tile["core"].fill_null(-1).to_numpy()
    low, high = (
        np.flatnonzero(block == tile[side][0].as_py())
        for side in ("low_block", "high_block")
    )
    is_diagonal = tile["low_block"][0] == tile["high_block"][0]

    link_counts = np.zeros(len(tile), np.int64)
    components = DisjointSets(len(tile))
    for rows in iter_chunks(low):
        for columns in iter_chunks(high[high >= rows[0]] if is_diagonal else high):
            row, column = np.nonzero(
                unit_vectors[rows] @ unit_vectors[columns].T >= threshold
            )
            left, right = rows[row], columns[column]
            is_uncounted = ((core[left] < 0) | (core[left] != core[right])) & (
                (left < right) | (not is_diagonal)
            )
            left = left[is_uncounted]
            right = right[is_uncounted]
            if not len(left):
                continue
            # Count each pair only in its first shared cell to avoid double counting.
            is_first_cell = ~_lists_overlap(earlier_cells, left, right)
            left = left[is_first_cell]
            right = right[is_first_cell]
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            components.join(left, right)
    return pa.table(
        {"node": nodes, "neighbour": nodes[components.roots], "links": link_counts}
    ).filter(link_counts > 0)


def _lists_overlap(
    lists: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return whether the lists at each pair of indices intersect, using one matrix multiplication for all pairs."""
    (left_rows, left_inverse), (right_rows, right_inverse) = (
        np.unique(side, return_inverse=True) for side in (left, right)
    )
    left_lists = lists.take(left_rows)
    right_lists = lists.take(right_rows)
    common = np.intersect1d(left_lists.flatten(), right_lists.flatten())

    def encode_multi_hot(list_array: pa.ListArray) -> np.ndarray:
        values = list_array.flatten().to_numpy()
        parent_indices = list_array.value_parent_indices().to_numpy()
        is_common = np.isin(values, common)
        matrix = np.zeros((len(list_array), len(common)), np.float32)
        matrix[
            parent_indices[is_common], np.searchsorted(common, values[is_common])
        ] = 1
        return matrix

    return (encode_multi_hot(left_lists) @ encode_multi_hot(right_lists).T)[
        left_inverse, right_inverse
    ] > 0
