"""Tests for physical plan properties that affect scalability: skew handling, shuffles, broadcasts and pushdown."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, date_from_unix_date, lit, when, xxhash64

from musterbook.history.timelines import promotion_pay_change
from musterbook.operators import compare, joins
from musterbook.operators.intervals import overlap_join
from musterbook.operators.selection import Criterion, cascade_select
from musterbook.plans import steps
from musterbook.plans.census import Census
from musterbook.plans.positions import enrich_positions
from musterbook.quality.sources import funding_percent_audit
from musterbook.reports.org_tree import org_subtree_headcount
from musterbook.sources.scratch import materialize
from musterbook.sql_definitions import build_sql_definition
from tests.support import Warehouse, assert_same_rows, run_sql, values


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(60_000, numPartitions=8).select(
        "id", key.alias("key"), xxhash64("id").alias("payload")
    )


def test_join_with_own_aggregate_splits_skewed_partition(hot_rows, plan_of):
    joined_df = joins.splittable_join(
        hot_rows, hot_rows.groupBy("key").count(), ["key"], "left"
    )
    assert sum(row["count"] == 20_000 for row in joined_df.collect()) == 20_000
    assert "skew=true" in plan_of(joined_df)


def test_left_join_handles_right_side_skew(spark, hot_rows, plan_of, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1000)
    left_df = spark.createDataFrame([(0,), (0,), (1,), (3,), (None,)], "key bigint")
    right_df = hot_rows.unionByName(spark.range(2000), allowMissingColumns=True)
    joined_df = joins.skew_safe_join(left_df, right_df, ["key"])
    assert values(joined_df) == values(left_df.join(right_df, "key", "left"))
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize(
    ("job", "column", "expected"),
    [
        (promotion_pay_change, "salary_before", {50000: 200}),
        (org_subtree_headcount, "subtree_positions", {200: 1}),
    ],
)
def test_skewed_actions_are_aggregated_before_semi_join(
    spark, plan_of, tmp_path, job, column, expected
):
    warehouse = Warehouse().add("org_master", org_code="O1")
    for pers_nbr in range(200):
        warehouse.appoint(pers_nbr, "a")
    promotion = {"actn_typ_cd": "ZP", "emp_status_cd": "3", "start_date": "2018-03-01"}
    for pers_nbr in [*range(200), *[0] * 200]:
        warehouse.add("personnel_action", pers_nbr=pers_nbr, **promotion)
    result_df = job(spark, warehouse.write(tmp_path))
    assert values(result_df, column) == expected
    semi_join_plan = re.split(r"pers_nbr.*LeftSemi", plan_of(result_df), maxsplit=1)[1]
    pre_shuffle_plan = semi_join_plan.split("personnel_action.parquet")[0].rsplit(
        "Exchange", 1
    )[1]
    assert "HashAggregate" in pre_shuffle_plan


def test_join_old_rows_handles_skew_in_old_table(spark, hot_rows, plan_of):
    joined_df = compare.join_old_rows(
        spark.range(4).toDF("key"), hot_rows, ["key"], ["payload"]
    )
    assert Counter((row.key, row.missing) for row in joined_df.collect()) == {
        (0, False): 20_000,
        (1, False): 1,
        (2, False): 1,
        (3, True): 1,
    }
    assert "skew=true" in plan_of(joined_df)


def test_overlap_join_buckets_disjoint_versions_of_skewed_key(spark, plan_of):
    """Check that ranges are bucketed, since joining on the key alone would take ten billion comparisons."""

    def make_versions(offset):
        start = date_from_unix_date((col("id") * 4 + offset).cast("int"))
        return (
            spark.range(100_000)
            .select(lit(0), start, start + 3)
            .toDF("key", "start_date", "end_date")
        )

    overlaps_df = overlap_join(
        materialize(make_versions(0), "left"),
        materialize(make_versions(2), "right"),
        ["key"],
    )
    assert re.search(
        r"Exchange hashpartitioning\(key#\d+, longer_side#\d+, level#\d+, bucket#",
        plan_of(overlaps_df),
    )
    assert overlaps_df.count() == 199_999


def test_cascade_select_applies_group_limit_before_single_shuffle(hot_rows, plan_of):
    plan = plan_of(
        cascade_select(hot_rows, ["key"], [Criterion("payload", col("payload"))], "id")
    )
    _, pre_shuffle_plan = plan.split("Exchange")
    assert re.search(r"WindowGroupLimit .* 2, Partial", pre_shuffle_plan)


def test_lookups_are_broadcast_only_if_their_size_is_known_and_small(
    spark, hot_rows, plan_of, monkeypatch
):
    unknown_size_df = spark.range(10).toDF("key")
    small_df = materialize(unknown_size_df, "keys")
    assert "Broadcast" in plan_of(joins.lookup_join(hot_rows, small_df, ["key"]))
    assert "Broadcast" not in plan_of(
        joins.lookup_join(hot_rows, unknown_size_df, ["key"])
    )
    duplicates_df = materialize(
        spark.range(1_000_000).select(lit(1).cast("bigint").alias("key")), "copies"
    )
    assert "Broadcast" not in plan_of(
        joins.lookup_join(hot_rows, duplicates_df, ["key"])
    )
    monkeypatch.setattr(joins, "SMALL_TABLE_BYTES", 100)
    assert "Broadcast" not in plan_of(joins.lookup_join(hot_rows, small_df, ["key"]))


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (steps.person_demographics, 0),
        (steps.assignment_slots_long, 0),
        (steps.employment_status, 1),
        (funding_percent_audit, 1),
    ],
)
def test_job_shuffle_count(spark, scrambled, plan_of, job, shuffles):
    assert plan_of(job(spark, scrambled)).count("Exchange") == shuffles


def test_position_and_org_relation_shuffle_counts(spark, scrambled, plan_of):
    census = Census(spark, scrambled)
    enriched_df = enrich_positions(
        census.population(), census.extracts, census.hierarchy, census.additional_ranks
    )
    dfs = (enriched_df, census.person_position_job(), census.employee_org_relation())
    assert [plan_of(df).count("Exchange hashpartitioning") for df in dfs] == [11, 13, 7]


def test_positions_match_sql_with_large_table_join_strategies(
    spark, scrambled, large_data, monkeypatch
):
    monkeypatch.setattr(joins, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1)
    positions_df = Census(spark, scrambled).table("person_position_job")
    assert_same_rows(
        positions_df, run_sql(build_sql_definition("person_position_job"), scrambled)
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, scrambled, plan_of):
    plan = plan_of(Census(spark, scrambled, years=[2018]).fund_shares())
    (pay_scan,) = (line for line in plan.splitlines() if "base_pay.parquet" in line)
    assert "EqualTo(cyear,2018)" in pay_scan
    assert "EqualTo(src_stype,0)" in pay_scan
    assert "anl_sal" not in pay_scan


def test_positions_materialize_and_compute_only_requested_columns(
    spark, scrambled, plan_of
):
    positions_df = Census(spark, scrambled).person_position_job("pers_id", "anl_sal")
    assert sorted(spark.read.parquet(*positions_df.inputFiles()).columns) == [
        "anl_sal",
        "pers_id",
    ]
    assert "Exchange" not in plan_of(positions_df)


def test_bloom_anti_join_shuffles_only_candidate_matches(
    spark, hot_rows, large_data, monkeypatch
):
    keys_df = materialize(spark.range(1, 60_000, 10).toDF("key"), "keys")
    row_counts = []
    join = joins.splittable_join

    def join_spy(left_df, *args):
        row_counts.append(left_df.count())
        return join(left_df, *args)

    monkeypatch.setattr(joins, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(joins, "splittable_join", join_spy)
    df = hot_rows.unionByName(spark.range(5), allowMissingColumns=True)
    unmatched_df = joins.bloom_anti_join(df, keys_df, ["key"])
    assert values(unmatched_df) == values(
        df.join(keys_df, "key", "left_anti"), *df.columns
    )
    assert 4000 <= row_counts[0] < 4200
