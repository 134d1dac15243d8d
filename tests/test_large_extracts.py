"""Tests for publishing extracts that are too large to broadcast. All test data is synthetic."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from musterbook.operators import joins
from musterbook.plans.census import Census
from musterbook.plans.funding import FUNDING_INPUTS
from musterbook.plans.relations import RELATION_INPUTS
from musterbook.publishing.backfill import Backfill
from musterbook.publishing.publication import Publication
from musterbook.rules import CURRENT, LEGACY
from musterbook.sources.extracts import Extracts
from musterbook.sources.scratch import materialize
from musterbook.sources.year_index import YearIndex
from musterbook.sources.yearly_table import YearlyTable
from tests.support import make_funded_warehouse, values


def test_dictionary_encoding_is_used_for_codes_but_not_ids(spark, tmp_path):
    df = spark.range(1000, numPartitions=1).selectExpr(
        "2018 AS cyear", "id % 3 AS pers_nbr", "id % 3 AS org_cd"
    )
    table = YearlyTable(spark, str(tmp_path / "table"), dict(df.dtypes))
    table.replace_all(df)
    (file,) = Path(table.path).glob("*/*.parquet")
    row_group = pq.read_metadata(file).row_group(0)
    assert [row_group.column(i).has_dictionary_page for i in (0, 1)] == [False, True]


def test_schema_validation_skips_per_year_jobs_when_no_columns_are_missing(
    spark, tmp_path, monkeypatch
):
    extracts = Extracts(
        spark, make_funded_warehouse(2017, 2018).write(tmp_path / "given")
    )
    extracts.table("base_pay").repartition(2).write.parquet(
        str(tmp_path / "base_pay.parquet")
    )
    monkeypatch.setattr(
        YearIndex,
        "layouts",
        lambda *_: pytest.fail("The files were read year by year."),
    )
    Extracts(spark, str(tmp_path), [2018]).require(["base_pay"])


def test_cost_lines_are_shuffled_once_unless_appointment_keys_are_skewed(
    spark, scrambled, plan_of, monkeypatch
):
    expected = values(Census(spark, scrambled).fund_shares())
    monkeypatch.setattr(
        joins, "is_small", lambda df: "fund_master" in df.inputFiles()[0]
    )
    # The expected counts include one shuffle each for funds and pay rows.
    for hot_key_rows, expected_shuffles in ((joins.HOT_KEY_ROWS, 3), (1, 4)):
        monkeypatch.setattr(joins, "HOT_KEY_ROWS", hot_key_rows)
        shares_df = Census(spark, scrambled).fund_shares()
        assert (
            plan_of(shares_df).count("Exchange hashpartitioning") == expected_shuffles
        )
        assert values(shares_df) == expected


@pytest.mark.parametrize("rules", [LEGACY, CURRENT])
def test_relations_are_shuffled_once_unless_appointment_keys_are_skewed(
    spark, scrambled, plan_of, monkeypatch, rules
):
    census = Census(spark, scrambled, rules=rules)
    census.stored["person_position_job"] = materialize(
        census.person_position_job(*RELATION_INPUTS, *FUNDING_INPUTS), "positions"
    )
    census.stored["cost_fund_distribution"] = materialize(
        census.cost_fund_distribution(), "funding"
    )
    expected = values(census.table("employee_org_relation"))
    monkeypatch.setattr(
        joins, "is_small", lambda df: "/hierarchy-" in df.inputFiles()[0]
    )
    relations_df = census.table("employee_org_relation")
    assert plan_of(relations_df).count("Exchange hashpartitioning") == 1
    assert values(relations_df) == expected
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1)
    assert "Window" not in plan_of(census.employee_org_relation())


def test_large_backfill_writes_full_rows_without_staging(spark, tmp_path, monkeypatch):
    source = (
        make_funded_warehouse(2017, 2018)
        .add("person", pers_id="a", lst_nm="One")
        .write(tmp_path / "source")
    )
    table = Publication(spark, str(tmp_path / "target")).table("person_position_job")
    expected = values(Census(spark, source).table("person_position_job"))
    monkeypatch.setattr(joins, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(
        YearlyTable, "stage", lambda *_: pytest.fail("Full rows were written twice.")
    )
    Backfill(source, table).run()
    assert values(table.read()) == expected


def test_full_and_partition_overwrites_use_zstd_compression(spark, tmp_path):
    df = spark.range(4).selectExpr("CAST(2017 + id % 2 AS int) AS cyear", "id")
    table = YearlyTable(spark, str(tmp_path / "table"), dict(df.dtypes))
    table.replace_all(df)
    table.replace_year(df, 2018)
    assert values(table.read()) == values(df)
    assert all(file.endswith(".zstd.parquet") for file in table.read().inputFiles())


def test_fund_shares_are_joined_to_positions_without_derived_columns(
    spark, tmp_path, plan_of
):
    warehouse = make_funded_warehouse(2018).charge(1, "MSG1", pymt_wage_typ_amt=300)
    funding_df = Census(spark, warehouse.write(tmp_path)).cost_fund_distribution()
    (scan,) = (
        line for line in plan_of(funding_df).splitlines() if "/fund_shares-" in line
    )
    assert "weight_percent" not in scan and "fund_typ" not in scan
    assert values(funding_df, "pers_nbr", "weight_percent") == {
        (1, 100.0): 1,
        (2, None): 1,
    }


def test_joined_appointments_are_materialized_with_zstd_compression(spark, tmp_path):
    positions_df = Census(
        spark, make_funded_warehouse(2018).write(tmp_path)
    ).all_employee_positions("pers_id")
    assert values(positions_df) == {"a": 1, "b": 1}
    assert all(file.endswith(".zstd.parquet") for file in positions_df.inputFiles())


@pytest.fixture
def longest_method(spark, capsys, large_data):
    def get_max_method_size(df):
        df.explain("codegen")
        return max(
            map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out))
        )

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield get_max_method_size
    spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize("name", ["person_position_job", "all_employee_positions"])
def test_positions_codegen_stays_within_jit_method_size_limit(
    spark, scrambled, longest_method, name
):
    """The JVM does not JIT-compile methods larger than 8,000 bytes."""
    assert longest_method(Census(spark, scrambled).table(name)) <= 8000


def test_skew_safe_join_skips_per_key_counts_when_hot_keys_are_impossible(
    spark, monkeypatch
):
    monkeypatch.setattr(
        joins,
        "materialize",
        lambda *_: pytest.fail("Every key was shuffled to be counted."),
    )
    right_df = spark.range(60_000).selectExpr("id AS key", "-id AS value")
    assert values(
        joins.skew_safe_join(spark.range(-1, 2).toDF("key"), right_df, ["key"])
    ) == {
        (-1, None): 1,
        (0, 0): 1,
        (1, -1): 1,
    }
