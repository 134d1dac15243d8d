"""Test what the jobs shuffle, materialize and hold in memory. All rows are synthetic."""

import re
from collections import Counter

from pyspark.sql import functions as F

from musterbook.history import adjustments
from musterbook.operators import grouping, joins
from musterbook.plans.census import Census
from musterbook.publishing import export, revisions
from musterbook.publishing.publication import Publication
from musterbook.quality.outputs import check_widths
from musterbook.reports.funding import fiscal_year_fund_cost
from musterbook.sources.database import exceeds_column_limits
from musterbook.sources.extracts import Extracts
from musterbook.sources.scratch import materialize
from musterbook.sources.yearly_table import YearlyTable
from tests.support import Warehouse, make_funded_warehouse, values


def test_personal_details_and_org_names_are_joined_after_materialization(
    spark, tmp_path
):
    warehouse = (
        make_funded_warehouse(2018)
        .add("person", pers_id="a", lst_nm="One")
        .add("person", pers_id="a", lst_nm="Two")
    )
    positions_df = Census(spark, warehouse.write(tmp_path)).person_position_job()
    materialized_df = spark.read.parquet(
        *(file for file in positions_df.inputFiles() if "/positions-" in file)
    )
    assert not {"lst_nm", "name", "org_full_name"} & {*materialized_df.columns}
    assert values(positions_df, "lst_nm", "cul", "pos_num") == {
        ("One", 200, 2): 1,
        ("Two", 200, 2): 1,
        (None, 100, 1): 1,
    }


def test_large_diff_avoids_joining_unchanged_rows(spark, plan_of, monkeypatch):
    def make_version(start, end):
        return materialize(
            spark.range(start, end).selectExpr("2018 AS cyear", "id"), "version"
        )

    monkeypatch.setattr(joins, "SMALL_TABLE_BYTES", 0)
    diff_df = revisions.diff_rows(
        make_version(100, 5000).union(make_version(4900, 5000)), make_version(0, 5000)
    )
    assert values(diff_df, "id", "row_change") == Counter(
        [
            *((row_id, -1) for row_id in range(100)),
            *((row_id, 1) for row_id in range(4900, 5000)),
        ]
    )
    assert not re.search("Join|sha2", plan_of(diff_df))


def test_audit_reads_delivered_files_in_place(spark, published, tmp_path, monkeypatch):
    table_name = "academic_detail"
    destination = export.open_destination(spark, str(tmp_path), export.LAYOUTS)
    destination.table(table_name).replace_all(
        Publication(spark, published).read(table_name)
    )
    monkeypatch.setattr(
        export,
        "store_changes",
        lambda spark, delivered, expected, folder: delivered(table_name),
    )
    input_files = export.audit_delivery(spark, published, str(tmp_path)).inputFiles()
    assert input_files and all(str(tmp_path) in file for file in input_files)


def test_status_name_join_reuses_existing_partitioning(spark, scrambled, plan_of):
    base_plan, detailed_plan = (
        plan_of(Census(spark, scrambled, detailed=detailed).population())
        for detailed in (False, True)
    )
    # Only the status names are shuffled: once to deduplicate and once for the join.
    assert (
        detailed_plan.count("Exchange hashpartitioning")
        == base_plan.count("Exchange hashpartitioning") + 2
    )


def test_overflow_rows_are_detected_by_code_points_and_materialized(spark):
    rows = [("é" * 255, 1), ("é" * 256, None), (None, 2**31), (None, None)]
    df = spark.createDataFrame(rows, "title string, number bigint")
    assert values(df.filter(~exceeds_column_limits(dict(df.dtypes)))) == {
        ("é" * 255, 1): 1,
        (None, None): 1,
    }
    overflow_df = export._materialize_overflow_rows(df)
    assert values(spark.read.parquet(*overflow_df.inputFiles()), "misfit_columns") == {
        "title": 1,
        "number": 1,
    }


def test_chunked_aggregation_matches_group_by_with_skewed_and_null_keys(
    spark, plan_of, monkeypatch
):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 100)
    df = spark.range(3000).selectExpr(
        "id", "IF(id % 3 = 0, 0, nullif(id % 500, 7)) AS key"
    )
    totals_df = grouping.aggregate_in_chunks(df, ["key"], F.sum("id"))
    assert values(totals_df) == values(df.groupBy("key").agg(F.sum("id")))
    assert "Union" in plan_of(totals_df)


def test_adjustment_partition_count_scales_with_row_count(
    spark, plan_of, tmp_path, monkeypatch
):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 4)
    warehouse = Warehouse()
    for pers_nbr in range(1200):
        warehouse.charge(pers_nbr, "MSG1", pymt_wage_typ_amt=100)
    costs_df = Extracts(spark, warehouse.write(tmp_path)).table("cost_distribution")
    assert ", 301), REPARTITION_BY_NUM" in plan_of(
        adjustments._find_restated_months(costs_df, [2018])
    )


def test_only_small_tables_are_shuffled_into_fewer_files(
    spark, scrambled, tmp_path, monkeypatch
):
    repartition_flags = []
    monkeypatch.setattr(
        YearlyTable,
        "_write_partitions",
        lambda table, *_: repartition_flags.append(table.gather_years),
    )
    for threshold in (joins.SMALL_TABLE_BYTES, 0):
        monkeypatch.setattr(joins, "SMALL_TABLE_BYTES", threshold)
        Publication(spark, str(tmp_path)).store(
            Census(spark, scrambled), "employee_category_decode"
        )
    assert repartition_flags == [True, False]


def test_widths_are_aggregated_before_unpivot(spark, plan_of):
    df = spark.createDataFrame(
        [(2018, "x" * 256, None), (2018, "é", None)],
        "cyear int, title string, number bigint",
    )
    summary_df, _ = check_widths(df)
    assert values(summary_df) == {
        (2018, "title", "varchar(255)", 256, 1): 1,
        (2018, "number", "int", None, 0): 1,
    }
    assert "Generate" not in plan_of(summary_df).split("Exchange")[1]


def test_fiscal_year_cost_partition_count_scales_with_row_count(
    spark, plan_of, tmp_path, monkeypatch
):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 4)
    warehouse = Warehouse()
    for pers_nbr in range(1200):
        warehouse.charge(pers_nbr, "MSG1", pymt_wage_typ_amt=100)
    assert ", 301), REPARTITION_BY_NUM" in plan_of(
        fiscal_year_fund_cost(spark, warehouse.write(tmp_path))
    )
