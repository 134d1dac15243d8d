"""Hierarchical partitioning of vectors into overlapping cells that are small enough for pairwise comparison.

The number of first-level cells scales with the table size. Their centroids are composed from bounded-size codebooks,
and only the codebooks are broadcast. An oversized cell is split with its own centroids if that reduces the work, which
mostly applies to low-dimensional data. Splitting is lossless: two linked vectors that share a cell also share one of
its subcells.

A *member* is a (vector, cell) pair. A cell is identified by its ``path``, one centroid id per level. ``earlier`` lists
the lower centroid ids that the vector was also assigned to along that path, so each pair can be counted in only one cell.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    coalesce,
    col,
    concat,
    desc,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
)

from musterbook.llm.spherical_kmeans import (
    ROWS_PER_CHUNK,
    CALIBRATION_SAMPLE_SIZE,
    Centroids,
    codebook_sizes,
    to_unit_vectors,
    fit_distinct_centroids,
    fit_centroids,
)
from musterbook.llm.tasks import Batches, sizes_to_offsets, map_batches
from musterbook.operators.joins import lookup_join
from musterbook.sources.layout import to_ddl
from musterbook.sources.scratch import materialize

SAMPLES_PER_CELL = 32
MAX_SAMPLE_COMPONENTS = 1 << 24

CELL_KEY = ["scope", "width", "path"]

_MEMBERS_PER_PART = 1 << 14
_ROUNDING_MARGIN = 1e-5
_SPLIT_SCHEMA = pa.schema({"split": pa.int64(), "centres": pa.binary()})


@dataclass(frozen=True)
class CellIndex:
    """Partitions vectors into cells. See ``embedding_duplicates`` for the settings."""

    threshold: float
    recall: float
    max_cells: int
    cell_size: int
    max_centres: int
    vectors_per_cell: int

    def assign(self, nodes: DataFrame) -> DataFrame:
        """Materialize the vectors with their first-level ``cells`` and the cell whose ``core`` they are in, if any.

        Centroids are fitted for the most common dimension. Other vectors share one cell per scope and dimension.
        """
        centroids, probes = self._fit_first_level(nodes)
        assign_fn = partial(
            _assign_cells,
            nodes.sparkSession.sparkContext.broadcast(centroids),
            probes,
            self.threshold,
        )
        schema = f"{to_ddl(dict(nodes.dtypes))}, cells array<long>, core long"
        return materialize(map_batches(nodes, assign_fn, schema), "assigned_vectors")

    def members(self, assigned: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the members of the leaf cells, and the sizes of the cells that still have pairs to compare.

        Pairs within a cell's largest core (``crowd``) are never compared, so it does not count towards ``cell_size``.
        """
        empty_array = array().cast("array<long>")
        root_members = assigned.withColumns(
            {"width": size("vector"), "path": empty_array, "earlier": empty_array}
        )
        members = _explode_cells(root_members.drop("least_id"))
        for level in count(1):
            sizes = _cell_sizes(members)
            oversized = sizes.filter(
                (size("path") == level) & (col("others") > self.cell_size)
            )
            if oversized.isEmpty():
                return members, sizes
            members = materialize(
                self._split(members, oversized, level), "cell_members"
            )

    def _sample_size(self, num_vectors: Column, width: Column) -> Column:
        target_size = (
            least(floor(sqrt(num_vectors)), lit(self.max_centres)) * SAMPLES_PER_CELL
            + CALIBRATION_SAMPLE_SIZE
        )
        return greatest(
            least(target_size, floor(MAX_SAMPLE_COMPONENTS / width)), lit(1)
        )

    def _fit_first_level(self, nodes: DataFrame) -> tuple[Centroids, int]:
        width_counts = (
            nodes.groupBy(size("vector").alias("width"))
            .count()
            .orderBy(desc("count"), "width")
        )
        most_common = width_counts.first()
        if most_common is None:
            return Centroids([np.ones((1, 1), np.float32)]), 1
        width, num_vectors = most_common
        num_cells = min(
            max(math.isqrt(num_vectors), num_vectors // self.vectors_per_cell),
            self.max_cells,
        )
        sizes = codebook_sizes(num_cells, self.max_centres, width)
        sample_size = max(
            1,
            min(
                sizes[0] * SAMPLES_PER_CELL + CALIBRATION_SAMPLE_SIZE,
                MAX_SAMPLE_COMPONENTS // width,
            ),
        )
        row_hash = pmod(xxhash64("scope", "vector"), lit(1 << 62))
        candidates = nodes.filter(
            row_hash <= min(1.0, (1.25 * sample_size + 64) / num_vectors) * (1 << 62)
        )
        sample = (
            candidates.filter(size("vector") == width)
            .orderBy(row_hash)
            .limit(sample_size)
            .select("vector")
            .toArrow()
        )
        return fit_centroids(
            _to_float32_matrix(sample, width), sizes, self.threshold, self.recall
        )

    def _split(self, members: DataFrame, oversized: DataFrame, level: int) -> DataFrame:
        """Return all members, moving those in ``oversized`` cells to subcells where a split reduces the work.

        Each cell is salted by ``part``, and its centroids are replicated to every part.
        """
        oversized = materialize(
            oversized.withColumn("split", monotonically_increasing_id()), "large_cells"
        )
        candidates = lookup_join(members, oversized, CELL_KEY, "inner").withColumn(
            "draw", xxhash64("path", "vector")
        )
        in_largest_core = coalesce(col("core") == col("crowd"), lit(False))
        stratum_size = when(in_largest_core, col("crowd_size")).otherwise(col("others"))
        samples = candidates.filter(
            pmod("draw", stratum_size) < self._sample_size(stratum_size, col("width"))
        ).select(
            "split",
            "others",
            "crowd_size",
            "width",
            "draw",
            "vector",
            in_largest_core.alias("in_crowd"),
        )
        fitted = samples.groupBy("split").applyInArrow(
            lambda rows: self._fit_split(rows), "split long, centres binary"
        )
        models = materialize(fitted, "cell_centres")
        num_parts = ceil((col("others") + col("crowd_size")) / _MEMBERS_PER_PART)
        splits = oversized.join(models, "split", "left_semi").select(
            *CELL_KEY, "split", num_parts.alias("parts")
        )

        with_splits = lookup_join(members, materialize(splits, "splits"), CELL_KEY)
        salted = with_splits.filter(isnotnull("split")).withColumn(
            "part", pmod(xxhash64("node"), "parts")
        )
        replicas = models.join(
            oversized.select(
                "split", explode(sequence(lit(0), num_parts - 1)).alias("part")
            ),
            "split",
        )
        cogrouped = salted.groupBy("split", "part").cogroup(
            replicas.groupBy("split", "part")
        )
        routed = cogrouped.applyInArrow(
            lambda part, model: _route_to_subcells(
                -level * self.max_centres, self.threshold, part, model
            ),
            f"{to_ddl(dict(salted.dtypes))}, cells array<long>",
        )
        unsplit = with_splits.filter(isnull("split"))
        return unsplit.select(members.columns).union(
            _explode_cells(routed).select(members.columns)
        )

    def _fit_split(self, sample: pa.Table) -> pa.Table:
        """Fit centroids to split a cell. Return no rows if the subcells would retain at least half of its pairs.

        The largest core is excluded from fitting, but its pairs with the other members count towards the estimate,
        since it may be assigned to every subcell.
        """
        split_id, num_others, core_size, width = (
            sample[name][0].as_py()
            for name in ("split", "others", "crowd_size", "width")
        )
        training_rows = sample.filter(~sample["in_crowd"].to_numpy()).sort_by("draw")
        if not len(training_rows):
            return _SPLIT_SCHEMA.empty_table()
        num_cells = min(math.isqrt(num_others), self.max_centres)
        centroids = fit_distinct_centroids(
            _to_float32_matrix(training_rows, width), num_cells, self.threshold
        )
        fractions, core_fractions = (
            sum(
                mask.sum(axis=0) / len(rows)
                for mask in _candidate_centroid_masks(rows, centroids, self.threshold)
            )
            for rows in (training_rows, sample.filter(sample["in_crowd"]))
        )
        pair_ratio = (
            fractions
            @ (fractions * num_others / 2 + core_fractions * core_size)
            / (num_others / 2 + core_size)
        )
        model = {"split": split_id, "centres": centroids.tobytes()}
        return pa.Table.from_pylist([model] if pair_ratio < 0.5 else [], _SPLIT_SCHEMA)


def _to_float32_matrix(rows: pa.Table, width: int) -> np.ndarray:
    chunks = (
        to_unit_vectors(batch["vector"], width)
        for batch in rows.to_batches(ROWS_PER_CHUNK)
    )
    return np.concatenate([chunk.astype(np.float32) for chunk in chunks])


def _to_list_array(cells: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(cells.ravel(), cells.shape[1]).cast(
        pa.list_(pa.int64())
    )


def _assign_cells(
    broadcast: Broadcast, probes: int, threshold: float, batches: Batches
) -> Batches:
    centroids = broadcast.value
    core_threshold = math.sqrt((1 + threshold) / 2) + _ROUNDING_MARGIN
    width = centroids.width
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_CHUNK):
            rows = batch.slice(start, ROWS_PER_CHUNK)
            cells, cosines = centroids.nearest(
                to_unit_vectors(rows["vector"], width), probes
            )
            width_mismatch = rows["vector"].value_lengths().to_numpy() != width
            core = pa.array(
                cells[:, 0], mask=(cosines[:, 0] < core_threshold) | width_mismatch
            )
            assigned_cells = pc.if_else(
                width_mismatch,
                pa.scalar([0], pa.list_(pa.int64())),
                _to_list_array(cells),
            )
            yield rows.append_column("cells", assigned_cells).append_column(
                "core", core
            )


def _candidate_centroid_masks(
    rows: pa.Table, centres: np.ndarray, threshold: float
) -> Iterator[np.ndarray]:
    """Yield a row-by-centroid assignment mask per chunk, such that any two linked vectors share a centroid.

    Both must be assigned to the centroid ``c`` nearest their midpoint. Each is within half the maximum chord length of
    a link from that midpoint, so for either vector ``x`` and any centroid ``h``, ``x . (h - c) <= half_chord * |h - c|``.
    A vector is assigned to every ``c`` that satisfies this bound with its own nearest centroid as ``h``.
    """
    centres = centres.astype(np.float64)
    half_chord = math.sqrt((1 - threshold) / 2)
    sq_norms = (centres**2).sum(axis=1)
    for batch in filter(len, rows.to_batches(ROWS_PER_CHUNK)):
        cosines = to_unit_vectors(batch["vector"], centres.shape[1]) @ centres.T
        nearest = cosines.argmax(axis=1)
        distances = np.sqrt(
            np.maximum(
                sq_norms[nearest, None] + sq_norms - 2 * centres[nearest] @ centres.T, 0
            )
        )
        yield cosines.max(
            axis=1, keepdims=True
        ) - cosines <= half_chord * distances + _ROUNDING_MARGIN


def _route_to_subcells(
    id_offset: int, threshold: float, part: pa.Table, model: pa.Table
) -> pa.Table:
    """Append each member's next-level ``cells``. ``id_offset`` keeps cell ids from colliding across levels."""
    if not len(part):
        return part.append_column("cells", pa.array([], pa.list_(pa.int64())))
    width = part["width"][0].as_py()
    centroids = np.frombuffer(model["centres"][0].as_py(), np.float32).reshape(
        -1, width
    )
    cells = [
        pa.ListArray.from_arrays(
            sizes_to_offsets(mask.sum(axis=1)),
            pa.array(id_offset + mask.nonzero()[1], pa.int64()),
        )
        for mask in _candidate_centroid_masks(part, centroids, threshold)
    ]
    return part.append_column("cells", pa.chunked_array(cells))


def _explode_cells(routed: DataFrame) -> DataFrame:
    """Explode ``cells`` into one row per cell, extending ``path`` and ``earlier``."""
    centroid_id = col("centre")
    lower_ids = F.filter("cells", lambda other_id: other_id < centroid_id)
    path_updates = {
        "path": array_append("path", centroid_id),
        "earlier": concat("earlier", lower_ids),
    }
    return (
        routed.withColumn("centre", explode("cells"))
        .withColumns(path_updates)
        .drop("cells", "centre")
    )


def _cell_sizes(members: DataFrame) -> DataFrame:
    """Return the largest core (``crowd``), its size and the count of ``others`` for each cell with pairs to compare."""
    largest_core = F.max(
        struct(when(isnotnull("core"), col("count")).otherwise(0).alias("size"), "core")
    )
    per_cell = (
        members.groupBy(*CELL_KEY, "core")
        .count()
        .groupBy(*CELL_KEY)
        .agg(
            largest_core["core"].alias("crowd"),
            largest_core["size"].alias("crowd_size"),
            (F.sum("count") - largest_core["size"]).alias("others"),
        )
    )
    return materialize(
        per_cell.filter("others > 0 AND others + crowd_size > 1"), "cell_sizes"
    )
