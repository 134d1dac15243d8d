"""Test SimHash and embedding near-duplicate detection against brute-force pairwise comparison."""

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from musterbook.llm import embedding_cells, embedding_dedup
from musterbook.llm.embedding_dedup import embedding_duplicates
from musterbook.llm.linking import DisjointSets
from musterbook.llm.simhash import drop_near_duplicates, find_near_duplicates
from musterbook.llm.spherical_kmeans import Centroids
from musterbook.llm.vantage_trees import build_hamming_edges, assign_overlapping_shards
from musterbook.sources.scratch import materialize
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    prose,
    add_conflicting_columns,
)
from tests.support import values


def reference_components(n_nodes, pairs):
    """Return the smallest node index in each node's connected component."""
    parents = list(range(n_nodes))

    def find_root(node):
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for pair in pairs:
        low, high = sorted(map(find_root, pair))
        parents[high] = low
    return [find_root(node) for node in range(n_nodes)]


def reference_hamming_pairs(fingerprints, radius):
    points = np.array(fingerprints, np.uint64)
    for left, point in enumerate(points):
        yield from (
            (left, right)
            for right in np.flatnonzero(
                np.bitwise_count(points[:left] ^ point) <= radius
            )
        )


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def test_disjoint_sets_merge_long_chains():
    order = np.random.default_rng(0).permutation(500)
    components = DisjointSets(501)
    components.join(order[:-1], order[1:])
    assert components.roots.tolist() == [0] * 500 + [500]


@pytest.mark.parametrize(
    ("radius", "shard_size"), [(3, 100_000), (3, 400), (5, 1500), (2, 40), (15, 600)]
)
def test_vantage_point_trees_preserve_connected_components(spark, radius, shard_size):
    rng = random.Random(radius)

    def flip_bits(value, count, bits=64):
        return value ^ sum(1 << bit for bit in rng.sample(range(bits), count))

    originals = [rng.getrandbits(64) for _ in range(1500)]
    neighbours = [
        flip_bits(value, rng.choice([radius, radius + 1])) for value in originals
    ]
    cluster = [flip_bits(originals[0], rng.randrange(7), bits=24) for _ in range(1500)]
    fingerprints = sorted({0, 2**63, 2**64 - 1, *originals, *neighbours, *cluster})
    nodes = np.array(fingerprints, np.uint64).view(np.int64)
    nodes_df = materialize(spark.createDataFrame(pa.table({"node": nodes})), "nodes")

    index = {node: position for position, node in enumerate(nodes.tolist())}
    edges = [
        (index[node], index[neighbour])
        for node, neighbour in build_hamming_edges(
            nodes_df, radius, shard_size
        ).collect()
    ]
    pairs = list(reference_hamming_pairs(fingerprints, radius))
    assert reference_components(len(nodes), edges) == reference_components(
        len(nodes), pairs
    )
    if (
        shard_size > 100
    ):  # Very small shards overlap heavily and produce many duplicate edges.
        assert len(edges) < len(pairs)


def make_template_fingerprints(n_pages, n_unique_shingles):
    rng = np.random.default_rng(n_unique_shingles)
    bit_counts = rng.binomial(200, 0.5, 64) + rng.binomial(
        n_unique_shingles, 0.5, (n_pages, 64)
    )
    return np.unique(
        np.packbits(2 * bit_counts > 200 + n_unique_shingles, axis=1).view(np.int64)
    )


def brute_force_components(nodes):
    points = nodes.view(np.uint64)
    components = DisjointSets(len(nodes))
    for start in range(0, len(points), 200):
        left, right = np.nonzero(
            np.bitwise_count(points[start : start + 200, None] ^ points[start:]) <= 3
        )
        components.join(start + left, start + right)
    return components.roots.tolist()


@pytest.mark.parametrize(
    ("pages", "own_shingles"), [(40_000, 8), (20_000, 20), (300_000, 12)]
)
def test_sharding_reduces_candidate_pairs_in_dense_cluster(spark, pages, own_shingles):
    nodes = make_template_fingerprints(pages, own_shingles)
    nodes_df = materialize(spark.createDataFrame(pa.table({"node": nodes})), "nodes")
    sizes = (
        assign_overlapping_shards(nodes_df, 3)
        .groupBy("shard")
        .count()
        .toArrow()["count"]
        .to_numpy()
    )
    assert (
        sizes.max() <= len(nodes) / 8
        and sizes.sum() <= 8 * len(nodes)
        and sizes @ sizes < 0.6 * len(nodes) ** 2
    )
    if pages < 100_000:
        edges = np.searchsorted(
            nodes, np.column_stack(build_hamming_edges(nodes_df, 3).toArrow().columns)
        )
        assert reference_components(
            len(nodes), edges.tolist()
        ) == brute_force_components(nodes)


def test_shard_is_tiled_when_no_vantage_point_splits_it_well(spark):
    nodes_df = materialize(
        spark.range(3000).selectExpr("xxhash64(id) AS node"), "nodes"
    )
    assert (
        max(
            values(
                assign_overlapping_shards(nodes_df, 25, shard_size=400), "shard"
            ).values()
        )
        < 500
    )


def test_simhash_components_and_deduplicated_rows_match_reference(spark):
    base = prose(1, 600)
    rows = [
        *make_edge_case_rows(),
        *((doc_id, f"{base} {prose(doc_id, doc_id % 9)}") for doc_id in range(60)),
    ]
    rows += [
        (60, base.replace(" ", "\t").replace("a", "A")),
        *((n, prose(n, n % 5)) for n in range(61, 150)),
    ]
    rows.sort(key=lambda row: math.inf if row[0] is None else row[0])
    fingerprints = [reference_simhash(text) for _, text in rows]
    roots = reference_components(len(rows), reference_hamming_pairs(fingerprints, 3))
    assert any(
        fingerprints[root] != value
        for root, value in zip(roots, fingerprints, strict=True)
    )

    docs = make_documents_df(spark, rows)
    actual = Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in find_near_duplicates(docs).collect()
    )
    assert actual == Counter(
        (rows[i][0], fingerprints[i], rows[root][0]) for i, root in enumerate(roots)
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert values(deduped_df, "doc_id", "text") == Counter(
        rows[root] for root in set(roots)
    )


def make_embeddings_df(spark, rows):
    ids, vectors, labels = zip(*rows, strict=True)
    table = pa.table(
        {
            "vec_id": ids,
            "embedding": pa.array(vectors, pa.list_(pa.float64())),
            "label": labels,
        }
    )
    return add_conflicting_columns(spark.createDataFrame(table))


def reference_cosine_pairs(matrix, labels, threshold):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.argwhere(
        np.tril(
            (unit_vectors @ unit_vectors.T >= threshold) & (labels[:, None] == labels),
            -1,
        )
    )


def test_all_pairs_in_a_cell_are_compared_across_blocks(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(900, 4))
    labels = rng.integers(2, size=900)
    matrix[:600] = matrix[0] + rng.normal(scale=0.2, size=(600, 4))
    matrix[:50], labels[:600] = matrix[0], 0
    pairs = reference_cosine_pairs(matrix, labels, 0.93)
    degrees = np.bincount(pairs.ravel(), minlength=900)
    roots = reference_components(900, pairs.tolist())
    expected = Counter(
        (vec_id, degrees[vec_id], root, vec_id == root)
        for vec_id, root in enumerate(roots)
    )

    vectors_df = make_embeddings_df(
        spark, zip(range(900), matrix.tolist(), labels.tolist(), strict=True)
    )
    # A three-way split saves no work, so cells above the size limit are not split.
    for block_size, cell_size in ((150, 1000), (1000, 50)):
        result_df = embedding_duplicates(
            vectors_df,
            0.93,
            "label",
            max_cells=3,
            block_size=block_size,
            cell_size=cell_size,
        )
        assert values(result_df) == expected


def barely_linked_pairs(chance):
    originals = chance.normal(size=(2000, 64))
    return np.concatenate(
        [originals, originals + chance.normal(scale=0.37, size=originals.shape)]
    )


def a_third_in_one_crowd(chance):
    matrix = chance.normal(size=(4500, 64))
    matrix[:1500] = matrix[0] + 0.1 * matrix[:1500]
    return matrix


def a_densely_filled_sphere(chance):
    return chance.normal(size=(4000, 4))


@pytest.mark.parametrize(
    "draw", [barely_linked_pairs, a_third_in_one_crowd, a_densely_filled_sphere]
)
def test_recall_against_brute_force(spark, draw):
    matrix = draw(np.random.default_rng(2))
    pairs = reference_cosine_pairs(matrix, np.zeros(len(matrix)), 0.93)
    result_df = embedding_duplicates(
        make_embeddings_df(spark, ((*row, 0) for row in enumerate(matrix.tolist()))),
        0.93,
    )
    degrees = np.array([row.n_links for row in result_df.orderBy("vec_id").collect()])
    assert (degrees <= np.bincount(pairs.ravel(), minlength=len(matrix))).all()
    assert degrees.sum() / 2 >= 0.95 * len(pairs) > 1000


def test_nearest_product_centroids_match_brute_force():
    rng = np.random.default_rng(7)
    codebooks = [rng.normal(size=(5, dim)) for dim in (3, 2, 4)]
    directions = rng.normal(size=(50, 9))
    cosines = (
        directions
        @ np.array([np.concatenate(codewords) for codewords in product(*codebooks)]).T
        / math.sqrt(3)
    )
    cells, similarities = Centroids(codebooks).nearest(directions, 12)
    assert (cells == np.argsort(-cosines)[:, :12]).all()
    assert similarities == pytest.approx(-np.sort(-cosines)[:, :12])


@pytest.mark.parametrize("width", [64, 768])
def test_cell_count_scales_with_input_beyond_broadcast_centroid_limit(
    spark, monkeypatch, width
):
    shuffle_stats = []
    original_tiles = embedding_dedup._tiles

    def tiles_spy(members, sizes, block_size):
        tiles_df = original_tiles(members, sizes, block_size)
        shuffle_stats.append(
            (
                tiles_df.count() / members.select("node").distinct().count(),
                sizes.count(),
            )
        )
        return tiles_df

    monkeypatch.setattr(embedding_dedup, "_tiles", tiles_spy)
    for count in (1000, 4000):
        rng = np.random.default_rng(count)
        originals = rng.normal(size=(count // 2, width))
        matrix = np.concatenate(
            [originals, originals + rng.normal(scale=0.37, size=originals.shape)]
        )
        vectors_df = make_embeddings_df(
            spark, ((*row, 0) for row in enumerate(matrix.tolist()))
        )
        result_df = embedding_duplicates(
            vectors_df, 0.93, block_size=256, max_centres=15, vectors_per_cell=20
        )
        assert result_df.groupBy().sum("n_links").first()[0] / 2 >= 0.95 * len(
            reference_cosine_pairs(matrix, np.zeros(count), 0.93)
        )
    (small_replication, small_cells), (large_replication, large_cells) = shuffle_stats
    assert (
        large_cells > 3 * small_cells > 45
        and large_replication <= 1.6 * small_replication
    )


def test_large_cells_are_split_without_double_counting_pairs(spark, monkeypatch):
    rng = np.random.default_rng(4)
    cells = []
    original_tiles = embedding_dedup._tiles
    originals = rng.normal(size=(15_000, 12))
    matrix = np.concatenate(
        [originals, originals + rng.normal(scale=0.12, size=originals.shape)]
    )
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    expected = np.concatenate(
        [
            (batch @ unit_vectors.T >= 0.99).sum(axis=1) - 1
            for batch in np.split(unit_vectors, 60)
        ]
    )

    def tiles_spy(members, sizes, block_size):
        cells.extend(sizes.collect())
        return original_tiles(members, sizes, block_size)

    monkeypatch.setattr(embedding_dedup, "_tiles", tiles_spy)
    monkeypatch.setattr(embedding_cells, "_MEMBERS_PER_PART", 1000)
    vectors_df = make_embeddings_df(
        spark, ((*row, 0) for row in enumerate(matrix.tolist()))
    )
    result_df = embedding_duplicates(vectors_df, 0.99, max_cells=48, cell_size=2500)
    degrees = result_df.toArrow().sort_by("vec_id")["n_links"].to_numpy()
    assert {len(cell.path) for cell in cells} == {1, 2}
    assert max(cell.others for cell in cells) <= 2500
    assert (degrees <= expected).all()
    assert degrees.sum() >= 0.96 * expected.sum() > 10_000


def test_cell_size_does_not_change_the_result(spark, monkeypatch):
    """Split half of the cells so that many pairs appear in both a split and an unsplit cell."""
    rng = np.random.default_rng(5)
    cells_by_run = []
    original_tiles = embedding_dedup._tiles
    matrix = rng.normal(size=(2000, 8)).repeat(10, axis=0) + rng.normal(
        scale=0.3, size=(20_000, 8)
    )
    matrix[:500] = matrix[0] + rng.normal(scale=0.05, size=(500, 8))

    def tiles_spy(members, sizes, block_size):
        cells_by_run.append(sizes.collect())
        return original_tiles(members, sizes, block_size)

    monkeypatch.setattr(embedding_dedup, "_tiles", tiles_spy)
    vectors_df = make_embeddings_df(
        spark, ((*row, 0) for row in enumerate(matrix.tolist()))
    )
    unsplit_df = embedding_duplicates(
        vectors_df, 0.93, max_cells=48, cell_size=len(matrix)
    )
    split_df = embedding_duplicates(
        vectors_df,
        0.93,
        max_cells=48,
        cell_size=int(np.median([cell.others for cell in cells_by_run[0]])),
    )
    assert [{len(cell.path) for cell in cells} for cells in cells_by_run] == [
        {1},
        {1, 2},
    ]
    assert (
        split_df.groupBy().sum("n_links").first()
        == unsplit_df.groupBy().sum("n_links").first()
    )
    assert values(split_df) == values(unsplit_df)


def test_dense_cluster_skips_pairwise_comparison(spark):
    """Comparing all pairs of these vectors would take minutes."""
    matrix = np.ones(8) + np.random.default_rng(3).normal(scale=0.03, size=(60_000, 8))
    result_df = embedding_duplicates(
        make_embeddings_df(spark, ((*row, 0) for row in enumerate(matrix.tolist()))),
        0.93,
    )
    assert values(result_df.groupBy("n_links", "component_id").count()) == {
        (59_999, 0, 60_000): 1
    }


@pytest.mark.parametrize("cell_size", [embedding_dedup.CELL_SIZE, 250])
def test_vectors_with_uncommon_dimensions_keep_all_edges(spark, cell_size):
    rng = np.random.default_rng(6)
    common = rng.normal(size=(2000, 8))
    shorter = rng.normal(size=(600, 3))
    # These pairs are similar only in the dimensions beyond the most common vector length.
    longer = np.hstack(
        [
            rng.normal(scale=0.1, size=(600, 8)),
            rng.normal(size=(300, 24)).repeat(2, axis=0),
        ]
    )
    rows, expected = [], Counter()
    for start, matrix in ((0, longer), (600, shorter)):
        labels = np.arange(600) // 300
        pairs = reference_cosine_pairs(matrix, labels, 0.93)
        degrees = np.bincount(pairs.ravel(), minlength=600)
        for i, root in enumerate(reference_components(600, pairs.tolist())):
            rows.append((start + i, matrix[i].tolist(), int(labels[i])))
            expected[start + i, degrees[i], start + root, i == root] += 1
    rows += [(*row, 0) for row in enumerate(common.tolist(), 1200)]

    result_df = embedding_duplicates(
        make_embeddings_df(spark, rows), 0.93, "label", cell_size=cell_size
    )
    assert result_df.filter("vec_id < 600 AND NOT kept").count() == 300
    assert values(result_df.filter("vec_id < 1200")) == expected


def test_embedding_dedup_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
        (23, [1.0, 0.0, 0.0], 1),
    ]
    duplicates = [
        (30, [1.0, -0.0], 1),
        *[(31, [1.0, 0.0], 1)] * 2,
        (32, [1e200, 1.0], 1),
        (None, [1e-200, 0], 1),
    ]
    assert values(
        embedding_duplicates(
            make_embeddings_df(spark, rows + duplicates), 0.93, "label"
        )
    ) == Counter(
        [
            *((vec_id, 0, vec_id, True) for vec_id, *_ in rows),
            *((vec_id, 4, 30, vec_id == 30) for vec_id, *_ in duplicates),
        ]
    )
