"""Tests for the position table, using hand-written cases with known results."""

from datetime import date

import pytest

from musterbook.plans import steps
from musterbook.plans.census import Census
from musterbook.plans.steps import org_hierarchy
from musterbook.rules import Rules
from tests.support import YEAR, Warehouse, values

# Per criterion, the column overrides that disqualify the second of two otherwise identical appointments.
DISQUALIFYING_OVERRIDES = {
    "LTDTempexlusion": {"emp_status_cd": "1"},
    "Acad": {"emp_cat_cd": "SP"},
    "paid": {"anl_sal": None},
    "capc_util_lvl": {"capc_util_lvl": None},
    "pay_scale_lvl_cd": {"pay_scale_lvl_cd": "099"},
    "acadunit": {"org_cd": "O2"},
    "ContEndDate": {"prim_asgn_end_date": None},
    "start_date": {"start_date": date(2001, 1, 1)},
}


@pytest.fixture(scope="module")
def positions(spark, tmp_path_factory):
    warehouse = Warehouse()
    warehouse.add("org_master", org_code="O1", cyear=YEAR + 1, tenure_org_flag="Y")
    warehouse.add("org_master", org_code="O2", tenure_org_flag="Y")
    continuing = {"prim_asgn_end_date": date(1900, 1, 1)}
    for index, (criterion, overrides) in enumerate(DISQUALIFYING_OVERRIDES.items()):
        warehouse.appoint(100 + index, criterion, **continuing).appoint(
            index, criterion, **continuing | overrides
        )
    warehouse.appoint(20, "tie").appoint(21, "tie")
    warehouse.appoint(22, "no winner", capc_util_lvl=None).appoint(
        23, "no winner", capc_util_lvl=None
    )
    warehouse.appoint(24, "student", capc_util_lvl=25).appoint(
        25, "student", emp_cat_cd="G", capc_util_lvl=50
    )
    warehouse.appoint(26, None).appoint(27, None)

    warehouse.appoint(30, "repeated", org_cd="O3", capc_util_lvl="33.35")
    for rank_code in ("FR02", "FR02", "FR03"):
        warehouse.add(
            "fas_assignment",
            pers_nbr=30,
            fas_asgn_nm_2="LECTURER",
            fas_rnk_cd_3=rank_code,
        )
    warehouse.add("fas_assignment", pers_nbr=30, fas_rnk_cd_4="FR04")
    for mau_code in ("A", "B"):
        warehouse.add(
            "org_level", org_code="O3", structure_type="HR", mau_code=mau_code
        )

    warehouse.appoint(40, "left out", emp_grp_cd="5").appoint(
        41, "left out", emp_cat_cd="T0"
    )
    warehouse.appoint(42, "left out", emp_status_cd="0").appoint(
        43, "left out", src_stype="1"
    )
    warehouse.appoint(44, "left out", prim_asgn_end_date=date(YEAR, 9, 30))
    source = warehouse.write(tmp_path_factory.mktemp("positions"))
    rows = (
        Census(spark, source, years=[YEAR])
        .person_position_job()
        .orderBy("pers_nbr")
        .collect()
    )
    return lambda pers_id, *columns: [
        tuple(row[name] for name in columns) for row in rows if row.pers_id == pers_id
    ]


@pytest.mark.parametrize("criterion", DISQUALIFYING_OVERRIDES)
def test_each_criterion_can_determine_primary_position(positions, criterion):
    assert positions(criterion, "deterfac", "ipeds_flag", "pos_num") == [
        (None, "N", 2),
        (criterion, "Y", 2),
    ]


def test_lowest_personnel_number_is_final_tiebreaker(positions):
    assert positions("tie", "deterfac", "cul") == [("pers_nbr", 200), (None, 200)]


def test_no_primary_position_when_criterion_is_all_null(positions):
    assert (
        positions("no winner", "deterfac", "fac_staf_pos_flag", "cul")
        == [(None, 0, None)] * 2
    )


def test_graduate_position_is_excluded_from_primary_selection(positions):
    columns = ("fac_staff", "pos_num", "deterfac", "ipeds_flag", "cul")
    assert positions("student", *columns) == [
        ("Y", 1, None, "Y", 25),
        ("N", 1, None, "N", 50),
    ]


def test_null_person_ids_are_not_grouped_together(positions):
    assert (
        positions(None, "pos_num", "cul", "ipeds_flag", "gender", "citizen")
        == [(None, None, "N", "M", "1")] * 2
    )


def test_tied_ranks_and_placements_fan_out_without_inflating_capacity_utilization(
    positions,
):
    assert sorted(positions("repeated", "derived_rank_rev", "mau_code")) == [
        (2, "A"),
        (2, "A"),
        (2, "B"),
        (2, "B"),
        (3, "A"),
        (3, "B"),
    ]
    assert {
        (str(cul), pos_num) for cul, pos_num in positions("repeated", "cul", "pos_num")
    } == {("33.35", 6)}


def test_census_excludes_ineligible_appointments(positions):
    assert positions("left out", "pers_nbr") == []


def test_rank_falls_back_to_title_only_when_census_year_has_no_rank_codes(
    spark, tmp_path
):
    warehouse = Warehouse()
    for year, coded_job_status in ((2017, "3"), (2018, "0")):
        warehouse.appoint(1, "a", cyear=year, job_ttl="Professor")
        warehouse.appoint(
            2,
            "b",
            cyear=year,
            emp_cat_cd="SP",
            fac_rnk_cd="FR01",
            emp_status_cd=coded_job_status,
        )
    ranks_df = steps.faculty_rank(spark, warehouse.write(tmp_path))
    assert set(values(ranks_df, "cyear", "pers_nbr", "fac_rnk")) == {
        (2017, 1, None),
        (2017, 2, 1),
        (2018, 1, 4),
    }
    academics_df = Census(spark, str(tmp_path)).class_positions("F", "cyear", "fac_rnk")
    assert set(values(academics_df)) == {("F", 2017, None), ("F", 2018, 4)}


def test_later_active_status_clears_disability_flag(spark, tmp_path):
    warehouse = Warehouse()
    disability_action = {
        "actn_typ_cd": "ZQ",
        "emp_status_cd": "1",
        "cust_status_cd": "6",
    }
    for pers_nbr, resumed in ((1, "2018-03-01"), (2, "2018-03-02"), (3, "2010-01-01")):
        warehouse.add(
            "personnel_action",
            pers_nbr=pers_nbr,
            start_date="2018-03-01",
            **disability_action,
        )
        warehouse.add(
            "personnel_action",
            pers_nbr=pers_nbr,
            start_date=resumed,
            end_date=resumed,
            emp_status_cd="3",
        )
    warehouse.add(
        "personnel_action", pers_nbr=3, start_date="2018-10-02", **disability_action
    )
    status_df = steps.employment_status(spark, warehouse.write(tmp_path))
    assert set(values(status_df, "pers_nbr", "emp_status_cd", "ltd")) == {
        (1, "1", "Y"),
        (2, "1", "N"),
        (3, "1", "N"),
    }


def test_schema_evolution_detects_new_numbered_columns(spark, tmp_path):
    path = f"{tmp_path}/fas_assignment.parquet"
    base_query = "SELECT 1L AS pers_nbr, DATE '2018-01-01' AS start_date, DATE '2019-12-31' AS end_date"
    spark.sql(
        f"{base_query}, 'FR01' AS fas_rnk_cd_2, 'FR02' AS fac_rnk_cd_3"
    ).write.parquet(f"{path}/cyear=2018")
    evolved_query = f"{base_query}, 'FR04' AS FAS_RNK_CD_6, 'O1' AS asgn_org_cd_6, 'O2' AS prim_asgn_also_rpt_to_12"
    spark.sql(evolved_query).write.parquet(f"{path}/cyear=2019")
    spark.sql("SELECT 'O1' AS org_code, 2019 AS cyear").write.parquet(
        f"{tmp_path}/org_level.parquet"
    )

    slots = steps.assignment_slots_long(spark, str(tmp_path))
    assert set(values(slots, "cyear", "seq", "fas_rnk_cd")) == {
        (2018, 2, "FR01"),
        (2018, 3, None),
        (2019, 6, "FR04"),
    }
    assert set(
        values(steps.additional_ranks(spark, str(tmp_path)), "seq", "derived_rnk")
    ) == {(2, 1), (3, 2), (6, 4)}
    orgs = steps.assignment_orgs_long(spark, str(tmp_path), f"{tmp_path}/out")
    assert set(values(orgs, "asgngrp", "seq", "org_cd")) == {
        ("asgn_org_cd", 6, "O1"),
        (None, None, "O2"),
    }
    usage = spark.read.parquet(f"{tmp_path}/out/org_column_usage")
    assert set(values(usage, "org_column", "entries")) == {
        ("asgn_org_cd_6", 1),
        ("prim_asgn_also_rpt_to_12", 1),
    }


def test_placement_deduplication_is_opt_in(spark, tmp_path):
    warehouse = Warehouse().appoint(1, "a")
    for mau_code in ("10", "10", "20"):
        warehouse.add(
            "org_level", org_code="O1", structure_type="HR", mau_code=mau_code
        )
    source = warehouse.write(tmp_path)
    assert values(org_hierarchy(spark, source), "mau_code") == {"10": 2, "20": 1}
    assert values(org_hierarchy(spark, source, distinct=True), "mau_code") == {
        "10": 1,
        "20": 1,
    }
    census = Census(spark, source, rules=Rules(distinct_placements=True))
    assert values(census.person_position_job("mau_code")) == {"10": 1, "20": 1}
