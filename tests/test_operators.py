"""Check generic operators against Python reference implementations on random data with nulls, ties and duplicates."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import groupby, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, count

from musterbook.operators import compare, graph, intervals, reshape, selection
from musterbook.operators.quantiles import exact_quantiles
from tests.support import values


@pytest.fixture
def chance():
    return random.Random(7)


def group_by_key(rows):
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(tuple(rest))
    return groups


def test_cascade_select_matches_reference_implementation(spark, chance):
    rows = [
        (group, member, *(chance.choice([0, 1, 1, None]) for _ in "abc"))
        for group in range(400)
        for member in range(chance.randint(1, 5))
    ]

    def select_best(members):
        if len(members) == 1:
            return False, members[0][0], None
        for index, (name, agg_func) in enumerate(
            [("a", max), ("b", min), ("c", max)], start=1
        ):
            non_null_values = [
                member[index] for member in members if member[index] is not None
            ]
            if not non_null_values:
                return True, None, None
            members = [
                member
                for member in members
                if member[index] == agg_func(non_null_values)
            ]
            if len(members) == 1 or name == "c":
                return True, min(members)[0], name

    criteria = [
        selection.Criterion(name, col(name), lowest_wins=name == "b") for name in "abc"
    ]
    df = spark.createDataFrame(rows, "grp int, member int, a int, b int, c int")
    best_df = selection.cascade_select(df, ["grp"], criteria, "member")
    assert values(best_df) == Counter(
        (group, *select_best(members)) for group, members in group_by_key(rows).items()
    )


def test_filter_to_group_min_keeps_and_counts_ties(spark):
    df = spark.createDataFrame(
        [(1, 2, "a"), (1, 2, "a"), (1, 3, "b"), (2, 5, "c")],
        "key int, seq int, tag string",
    )
    assert values(selection.filter_to_group_min(df, ["key"], "seq")) == {
        (1, 2, "a", 2): 2,
        (2, 5, "c", 1): 1,
    }


def test_prioritised_union_uses_one_source_per_key(spark):
    sources = [[(1, None), (1, None)], [(1, "b"), (2, "b")], [(2, "c"), (3, "c")]]
    dfs = [spark.createDataFrame(rows, "key int, tag string") for rows in sources]
    assert values(selection.prioritised_union(dfs, ["key"])) == {
        (1, None): 2,
        (2, "b"): 1,
        (3, "c"): 1,
    }


def test_unpivot_families_skips_empty_slots_and_two_digit_suffixes(spark):
    schema = "key int, a_1 string, a_2 string, b_2 string, b_3 string, a_10 string"
    df = spark.createDataFrame([(1, "x", None, None, "", "ten")] * 2, schema)
    assert values(reshape.unpivot_families(df, ["key"], df.columns)) == {
        (1, 1, "x", None): 2,
        (1, 3, None, ""): 2,
    }


def test_pivot_role_flags_creates_one_flag_per_role(spark):
    roles_df = spark.createDataFrame(
        [(0, "owner"), (0, "owner"), (1, "owner"), (1, "payer")], "id int, role string"
    )
    flags_df = reshape.pivot_role_flags(
        roles_df, ["id"], ["owner", "payer"], size=count("*")
    )
    assert values(flags_df) == {(0, "Y", "N", 2): 1, (1, "Y", "Y", 2): 1}


def test_replicate_rows_handles_counts_above_batch_size(spark, monkeypatch):
    monkeypatch.setattr(reshape, "COPIES_AT_ONCE", 4)
    df = spark.range(1, 40).withColumn("times", col("id"))
    assert values(reshape.replicate_rows(df, "times")) == {n: n for n in range(1, 40)}


def test_overlap_join_finds_each_pair_once(spark, chance):
    def generate_ranges():
        for row_id in range(330):
            start = date(1969, 1, 1) + timedelta(chance.randrange(900))
            end = start + timedelta(chance.choice([-1, 0, 1, 7, 8, 63, 64, 600]))
            bounds = chance.choices(
                [(start, end), (start, date.max), (date(1900, 1, 1), end)], [20, 1, 1]
            )[0]
            yield row_id % 6 if row_id < 30 else 0, row_id, *bounds

    left = list(generate_ranges())
    right = list(generate_ranges())
    expected = Counter(
        (
            left_key,
            left_id,
            max(left_start, right_start),
            min(left_end, right_end),
            right_id,
        )
        for left_key, left_id, left_start, left_end in left
        for right_key, right_id, right_start, right_end in right
        if left_key == right_key
        and max(left_start, right_start) <= min(left_end, right_end)
    )
    schema = "key int, {} int, start_date date, end_date date"
    dfs = (
        spark.createDataFrame(rows, schema.format(name))
        for rows, name in ((left, "ours"), (right, "theirs"))
    )
    assert values(intervals.overlap_join(*dfs, ["key"])) == expected


def random_ranges(rng):
    base_date = date(2020, 1, 1)
    starts = [
        (key, base_date + timedelta(rng.randrange(15)))
        for key in range(80)
        for _ in range(rng.randint(1, 7))
    ]
    return [
        (key, start, start + timedelta(rng.randint(-2, 4))) for key, start in starts
    ]


def test_merge_ranges_preserves_date_coverage(spark, chance):
    rows = random_ranges(chance)
    expected = Counter()
    for key, ranges in group_by_key(rows).items():
        days = sorted(
            {
                start + timedelta(offset)
                for start, end in ranges
                for offset in range((end - start).days + 1)
            }
        )
        for _, run in groupby(
            enumerate(days),
            lambda indexed_day: indexed_day[1].toordinal() - indexed_day[0],
        ):
            run = [day for _, day in run]
            expected[
                key,
                run[0],
                run[-1],
                len({start for start, end in ranges if start <= end and start in run}),
            ] += 1
    df = spark.createDataFrame(rows, "key int, start_date date, end_date date")
    assert values(intervals.merge_ranges(df, ["key"])) == expected


def test_with_max_prior_end_returns_latest_end_of_preceding_ranges(spark, chance):
    rows = random_ranges(chance)
    expected = Counter()
    for key, ranges in group_by_key(rows).items():
        valid_ranges = {(start, end) for start, end in ranges if start <= end}
        for current in set(ranges):
            prior_ends = [
                other[1]
                for other in valid_ranges
                if other < current and current in valid_ranges
            ]
            expected[(key, *current, max(prior_ends, default=None))] += 1
    df = spark.createDataFrame(rows, "key int, start_date date, end_date date")
    assert values(intervals.with_max_prior_end(df, ["key"])) == expected


def test_exact_quantiles_match_numpy(spark, chance):
    groups = {
        "single": [5.0],
        "signed": [chance.uniform(-1e6, 1e6) for _ in range(101)] + [0.0, 1e300],
        "one bucket": [50_000 + chance.randrange(40) / 100 for _ in range(500)],
        None: [1.0, 1.0, 1.0, 9.0],
    }
    rows = [(group, value) for group, sample in groups.items() for value in sample]
    counts_df = (
        spark.createDataFrame(rows, "grp string, value double")
        .groupBy("grp", "value")
        .count()
    )
    quantiles = {
        "least": 0.0,
        "lower": 0.25,
        "median": 0.5,
        "upper": 0.75,
        "greatest": 1.0,
    }
    actual = {
        row[0]: list(row[1:])
        for row in exact_quantiles(counts_df, ["grp"], "value", quantiles).collect()
    }
    assert actual.keys() == groups.keys()
    for group, sample in groups.items():
        assert actual[group] == pytest.approx(
            [len(sample), *np.quantile(sample, list(quantiles.values()))], rel=1e-12
        )


def test_shortest_paths_match_breadth_first_search(spark, chance):
    edges = [(chance.randrange(25), chance.randrange(25)) for _ in range(30)] + list(
        pairwise(range(100, 140))
    )
    expected = {}
    for source in {source for source, _ in edges}:
        frontier, depth = {source}, 0
        while frontier:
            depth += 1
            frontier = {
                dst
                for src, dst in edges
                if src in frontier and (source, dst) not in expected
            }
            expected.update({(source, node): depth for node in frontier})
    paths_df = graph.shortest_paths(
        spark.createDataFrame(edges, "source int, target int"), []
    )
    assert values(paths_df) == Counter(
        (*pair, depth) for pair, depth in expected.items()
    )


def test_connected_components_on_chain_star_and_random_graphs(spark, chance):
    shuffled_chain = pairwise(chance.sample(range(1000, 1100), 100))
    random_edges = [(chance.randrange(150), chance.randrange(150)) for _ in range(110)]
    edges = [
        *shuffled_chain,
        *pairwise(range(2000, 2100)),
        *((3999, dst) for dst in range(3000, 3050)),
        *random_edges,
    ]
    labels = {node: node for edge in edges for node in edge}
    while pending_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for src, dst in pending_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    components_df = graph.connected_components(
        spark.createDataFrame(edges, "node int, neighbour int")
    )
    assert values(components_df) == Counter(
        pair for pair in labels.items() if pair[0] != pair[1]
    )


def test_shared_value_edges_form_star_graph(spark):
    rows = [
        (1, "x"),
        (2, "x"),
        (3, "x"),
        (3, "x"),
        (4, None),
        (5, None),
        (None, "x"),
        (6, "y"),
    ]
    edges_df = graph.build_shared_value_edges(
        spark.createDataFrame(rows, "id int, mark string"), "id", "mark"
    )
    assert values(edges_df) == {(2, 1): 1, (3, 1): 1}


def test_compare_totals_matches_null_keys_and_counts_null_measures_as_zero(spark):
    new_df = spark.createDataFrame(
        [(None, 1), (None, 2), ("a", None), ("b", 1)], "key string, fte int"
    )
    old_df = spark.createDataFrame(
        [(None, 3), ("b", 2), ("c", 0)], "key string, fte int"
    )
    assert set(values(compare.compare_totals(new_df, old_df, ["key"], ["fte"]))) == {
        (None, 3, 3, "equal"),
        ("a", 0, None, "only_new"),
        ("b", 1, 2, "differs"),
        ("c", None, 0, "only_old"),
    }


def test_compare_sets_ignores_duplicates(spark):
    new_df = spark.createDataFrame(
        [(1, None), (1, None), (2, "a"), (3, "a")], "key int, tag string"
    )
    old_df = spark.createDataFrame(
        [(1, None), (2, "a"), (2, "b"), (4, "a")], "key int, tag string"
    )
    assert set(values(compare.compare_sets(new_df, old_df, ["key"], ["tag"]))) == {
        (1, 1, 1, 1, "equal"),
        (2, 1, 2, 2, "differs"),
        (3, 1, 0, 1, "only_new"),
        (4, 0, 1, 1, "only_old"),
    }
