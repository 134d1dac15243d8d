"""Tests for reports and data quality checks, using handcrafted inputs with known results."""

from datetime import date
from decimal import Decimal

from musterbook.history.timelines import leave_spells
from musterbook.plans.census import Census
from musterbook.plans.funding import fte_by_fund_unit
from musterbook.quality.outputs import publish_width_check
from musterbook.reports.funding import fiscal_year_fund_cost
from musterbook.reports.org_tree import org_ancestors, org_subtree_headcount
from tests.support import Warehouse, values


def test_monthly_cost_is_prorated_and_rounded_half_away_from_zero(spark, tmp_path):
    warehouse = Warehouse()
    half_of_june = {"lbr_dstr_tbl_typ": "DIST", "start_date": "2018-06-16"}
    for fund, amounts in {
        "gain": ["0.01"],
        "loss": ["-0.01"],
        None: ["0.01", "0.01"],
    }.items():
        for amount in amounts:
            warehouse.add(
                "cost_distribution",
                pers_nbr=1,
                fund=fund,
                pymt_wage_typ_amt=amount,
                **half_of_june,
            )
    costs_df = fiscal_year_fund_cost(spark, warehouse.write(tmp_path))
    cent = Decimal("0.01")
    assert set(values(costs_df, "fund", "cost")) == {
        ("gain", cent),
        ("loss", -cent),
        (None, cent),
    }
    assert values(costs_df, "month_start", "positions") == {(date(2018, 6, 1), 1): 3}


def test_one_day_gap_splits_leave_spells(spark, tmp_path):
    warehouse = Warehouse()
    leave_fields = {"pers_nbr": 1, "emp_status_cd": "1"}
    warehouse.add(
        "personnel_action",
        start_date="2018-01-01",
        end_date="2018-01-10",
        **leave_fields,
    )
    warehouse.add(
        "personnel_action",
        start_date="2018-01-11",
        end_date="2018-01-20",
        cust_status_cd="8",
        **leave_fields,
    )
    warehouse.add("personnel_action", start_date="2018-01-22", **leave_fields)
    spells_df = leave_spells(spark, warehouse.write(tmp_path))
    assert set(values(spells_df, "day_count", "action_starts", "disability")) == {
        (20, 2, True),
        (None, 1, False),
    }


def test_headcount_does_not_double_count_with_cycles_or_multiple_paths(spark, tmp_path):
    warehouse = (
        Warehouse()
        .appoint(1, "a", org_cd="leaf")
        .appoint(1, "a", org_cd="left")
        .appoint(2, "b", org_cd="top")
    )
    for org, parent in [
        ("leaf", "left"),
        ("leaf", "right"),
        ("left", "top"),
        ("right", "top"),
        ("top", "right"),
    ]:
        warehouse.add("org_master", org_code=org, parent_org_code=parent)
    source = warehouse.write(tmp_path)
    assert set(values(org_ancestors(spark, source).filter("in_loop"), "org_code")) == {
        "right",
        "top",
    }
    assert set(values(org_subtree_headcount(spark, source).drop("cyear"))) == {
        ("leaf", 1, 1, 1),
        ("left", 2, 1, 1),
        ("right", 4, 0, 2),
        ("top", 4, 1, 2),
    }


def test_rows_without_paying_unit_are_dropped_unless_keep_incomplete(spark, tmp_path):
    warehouse = Warehouse().appoint(1, "a", capc_util_lvl=50)
    warehouse.add("fund_master", fund="MSR1", org_cd="unplaced", fund_grp_cd="RF")
    warehouse.add(
        "cost_distribution", pers_nbr=1, fund="MSR1", lbr_dstr_tbl_typ="DIST", wt_pct=50
    )
    funding_df = Census(spark, warehouse.write(tmp_path)).cost_fund_distribution()
    assert fte_by_fund_unit(funding_df).isEmpty()
    assert values(
        fte_by_fund_unit(funding_df, keep_incomplete=True), "cuc", "onrngfte"
    ) == {(None, Decimal("0.25")): 1}


def test_width_check_counts_code_points_and_does_not_truncate_oversized_values(
    spark, tmp_path
):
    warehouse = (
        Warehouse()
        .appoint(1, "a", pos_ttl="𝒳" * 255)
        .appoint(2, "b", pos_ttl="x" * 256)
        .appoint(2**31, "c")
    )
    failed_checks_df = publish_width_check(
        spark, warehouse.write(tmp_path / "source"), str(tmp_path)
    ).filter("misfits > 0")
    assert set(values(failed_checks_df, "column_name", "largest", "misfits")) == {
        ("pos_ttl", 256, 1),
        ("pers_nbr", 2**31, 1),
    }
    oversized_df = spark.read.parquet(f"{tmp_path}/width_misfits")
    assert set(values(oversized_df, "pers_id", "pos_ttl")) == {
        ("b", "x" * 256),
        ("c", None),
    }
