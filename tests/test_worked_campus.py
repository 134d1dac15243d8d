"""Tests for census reports on small campus and career history datasets, with hand-calculated expected results."""

import hashlib
from collections import Counter
from decimal import Decimal

import pytest

from musterbook.history.careers import (
    cohort_retention,
    time_to_promotion,
    workforce_flow,
)
from musterbook.models.projection import workforce_projection
from musterbook.publishing import tables
from musterbook.publishing.publication import Publication
from musterbook.publishing.runs import publish_all_years
from musterbook.quality.definitions import (
    fixed_term_definition_diff,
    new_hire_definition_diff,
)
from musterbook.quality.outputs import audit_sample, position_value_counts
from musterbook.reports import bridges
from tests.support import Warehouse, values


def to_row_multiset(df):
    """Collect rows into a Counter, dropping cyear and converting decimals to floats."""
    rows = values(df.drop("cyear")).elements()
    return Counter(
        tuple(float(value) if isinstance(value, Decimal) else value for value in row)
        for row in rows
    )


def add_two_major_units(warehouse, cyear):
    """Map O1 to major unit 10 and O2 to major unit 20, leaving O3 out of the hierarchy."""
    for org, unit in (("O1", "10"), ("O2", "20")):
        warehouse.add(
            "org_level",
            cyear=cyear,
            org_code=org,
            structure_type="HR",
            mau_code=unit,
            dept_code=f"{unit}0",
        )
    return warehouse


@pytest.fixture(scope="module")
def extracts(tmp_path_factory):
    """Write extracts with a two-job employee, a duplicate assignment, a null ID, a temp, null FTE and a termination."""
    new_hire_fields = {"cont_svc_date": "2018-01-01"}
    warehouse = (
        add_two_major_units(Warehouse(), 2018)
        .appoint(1, "a", fac_rnk_cd="FR02", eeo_cd="21", **new_hire_fields)
        .appoint(2, "a", emp_cat_cd="SP", org_cd="O2", capc_util_lvl=50)
        .appoint(3, "b", emp_cat_cd="FFT", fac_rnk_cd="FR01", **new_hire_fields)
        .add("primary_assignment", pers_nbr=3, job_cd="J3", org_cd="O1")
        .appoint(4, None, emp_cat_cd="SP")
        .appoint(
            5,
            "c",
            emp_cat_cd="SP",
            org_cd="O3",
            emp_sgrp_cd="AC",
            capc_util_lvl=20,
            hrly_rate="12.50",
        )
        .appoint(
            6, "d", emp_cat_cd="FNF", fac_rnk_cd="FR03", org_cd="O2", capc_util_lvl=None
        )
        .appoint(
            7,
            "e",
            emp_cat_cd="D",
            emp_status_cd="0",
            anl_sal=0,
            prim_asgn_end_date="2018-09-30",
        )
        .add(
            "person",
            pers_id="a",
            status_cd="TENR",
            gndr_cd="2",
            tenure_cont_grant_dept="O2",
        )
        .add("fas_assignment", pers_nbr=6, jnt_org_cd_1="O1", jnt_org_cd_2="O1")
        .add("fas_assignment", pers_nbr=7, prim_asgn_also_rpt_to_1="O2")
    )
    for hired_pers_nbr in (1, 5):
        warehouse.add(
            "personnel_action",
            pers_nbr=hired_pers_nbr,
            actn_typ_cd="ZA",
            emp_status_cd="3",
            start_date="2018-08-01",
        )
    for fund, org, group in (
        ("MSG1", "O1", "GF"),
        ("MSR2", "O2", "RF"),
        ("MSR3", "O3", "RF"),
    ):
        warehouse.add("fund_master", fund=fund, org_cd=org, fund_grp_cd=group)
    for pers_nbr, fund, percent, amount in [
        (1, "MSG1", 60, 600),
        (1, "MSR2", 40, 400),
        (2, "MSG1", 100, 300),
        (3, "MSR2", 90, 500),
        (4, "MSG1", 100, 200),
        (5, "MSG1", 100, 100),
        (6, "MSR3", 100, None),
    ]:
        warehouse.charge(pers_nbr, fund, wt_pct=percent, pymt_wage_typ_amt=amount)
    return warehouse.write(tmp_path_factory.mktemp("extracts"))


@pytest.fixture(scope="module")
def campus(spark, extracts, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("campus"))
    publish_all_years(spark, extracts, output_dir)
    tables.all_employee_positions(spark, extracts, output_dir)
    return output_dir


def test_all_employee_positions_exposes_filters_as_flags(spark, campus):
    positions_df = (
        Publication(spark, campus)
        .read("all_employee_positions")
        .filter("pers_nbr IN (3, 4, 7)")
    )
    assert values(
        positions_df,
        "pers_id",
        "active",
        "primasgndtfilter",
        "salaryflag",
        "employee_category",
        "cul",
    ) == {
        ("b", "Y", "Y", "Y", "Fix Fac", 200): 2,
        (None, "Y", "Y", "Y", "Non Acad", None): 1,
        ("e", None, "N", "N", None, 100): 1,
    }


def test_all_employee_org_relation_covers_every_employee(spark, extracts):
    relations_df = tables.all_employee_org_relation(spark, extracts).selectExpr(
        "pers_nbr",
        "org_cd",
        "concat(owner_org, tenure_org, also_reports_to_org, payer_org)",
        "fund_grp_cd",
        "wt_pct",
    )
    assert values(relations_df) == Counter(
        [
            (1, "O1", "YNNY", "GF", 60),
            (1, "O2", "NYNY", "RF", 40),
            (2, "O2", "YYNN", None, None),
            (2, "O1", "NNNY", "GF", 100),
            (3, "O1", "YNNN", None, None),
            (3, "O2", "NNNY", "RF", 180),
            (4, "O1", "YNNY", "GF", 100),
            (5, "O1", "NNNY", "GF", 100),
            (6, "O2", "YNNN", None, None),
            (6, "O1", "NNYN", None, None),
            (7, "O1", "YNNN", None, None),
            (7, "O2", "NNYN", None, None),
        ]
    )


def test_value_counts_include_null(spark, campus):
    counts_df = (
        position_value_counts(spark, campus)
        .filter("column_name = 'deterfac'")
        .drop("column_name")
    )
    assert to_row_multiset(counts_df) == Counter(
        [("Acad", 1, 1 / 7), ("pers_nbr", 2, 2 / 7), (None, 4, 4 / 7)]
    )


def test_audit_sample_is_hash_based_and_weighted(spark, campus):
    first, second, _ = sorted(
        [2, 4, 5], key=lambda pers_nbr: hashlib.sha256(b"2018:%d" % pers_nbr).digest()
    )
    assert to_row_multiset(audit_sample(spark, campus, size=2)) == Counter(
        [
            ("Non Acad", first, 1, 3, 1.5),
            ("Non Acad", second, 2, 3, 1.5),
            ("Tenure Sys", 1, 1, 1, 1),
            ("Fix Fac", 3, 1, 1, 1),
            ("Fix Staff", 6, 1, 1, 1),
        ]
    )


def test_fte_bridge(spark, extracts):
    assert to_row_multiset(bridges.published_fte_bridge(spark, extracts)) == Counter(
        [
            ("Tenure Sys", 1, 0, 0, 0, 0, 1, 0, 1, 0, 0, 1),
            ("Fix Fac", 2, 0, 0, 0, 0, 2, -0.2, 1.8, 0, 0, 1.8),
            ("Non Acad", 1.7, 0.2, 0, 0, 0, 1.5, 0, 1.5, 1, 0, 0.5),
            ("Fix Staff", *[0] * 11),
        ]
    )


@pytest.fixture(scope="module")
def career_extracts(tmp_path_factory):
    """Write four career histories: transfer and promotion, break in service, reclassification and exit, null ID."""
    staff_fields = {"emp_cat_cd": "SP"}
    warehouse = (
        Warehouse()
        .appoint(1, "a", cyear=2016, fac_rnk_cd="FR02", anl_sal="100.01")
        .appoint(
            1,
            "a",
            cyear=2017,
            fac_rnk_cd="FR02",
            anl_sal=60,
            capc_util_lvl=50,
            org_cd="O2",
        )
        .appoint(1, "a", cyear=2018, fac_rnk_cd="FR03", anl_sal=0)
        .appoint(2, "b", cyear=2016, anl_sal=200, **staff_fields)
        .appoint(2, "b", cyear=2018, anl_sal=None, **staff_fields)
        .appoint(3, "c", cyear=2016, anl_sal=300, org_cd="O3", **staff_fields)
        .appoint(3, "c", cyear=2017, anl_sal=330, org_cd="O3")
        .add("crosswalk", pers_nbr=3, pers_id="c", cyear=2017)
        .appoint(4, None, cyear=2017, anl_sal=400, **staff_fields)
    )
    for cyear in (2016, 2017, 2018):
        add_two_major_units(warehouse, cyear).add(
            "person", cyear=cyear, pers_id="a", status_cd="TENR"
        )
    return warehouse.write(tmp_path_factory.mktemp("career_extracts"))


@pytest.fixture(scope="module")
def careers(spark, career_extracts, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("careers"))
    tables.person_position_job(spark, career_extracts, output_dir)
    return output_dir


def test_workforce_flow_counts_transitions_between_censuses(spark, careers):
    assert values(workforce_flow(spark, careers)) == Counter(
        [
            (2017, "Tenure Sys", "Tenure Sys", 1),
            (2017, "Non Acad", "Absent", 1),
            (2017, "Non Acad", "Fix Staff", 1),
            (2018, "Tenure Sys", "Tenure Sys", 1),
            (2018, "Absent", "Non Acad", 1),
            (2018, "Fix Staff", "Absent", 1),
        ]
    )


def test_workforce_projection_extrapolates_observed_transitions(spark, careers):
    steady_state = {"Tenure Sys": 1, "Non Acad": 0.5, "Fix Staff": 0.25}
    expected = {
        (category, year): headcount
        for category, headcount in steady_state.items()
        for year in range(2019, 2029)
    }
    projected = {
        (category, year): headcount
        for category, year, headcount in values(workforce_projection(spark, careers))
    }
    assert projected == expected | {("Fix Staff", 2019): 0.5}


def test_time_to_promotion(spark, careers):
    assert values(time_to_promotion(spark, careers)) == {
        ("a", 2, 2016, 2018, 2): 1,
        ("a", 3, 2018, None, 0): 1,
    }


def test_rehire_counts_as_retained_but_not_continuously_employed(
    spark, career_extracts
):
    assert values(cohort_retention(spark, career_extracts)) == Counter(
        [
            *((2016, "F", cyear, 1, 1, 1, 1) for cyear in (2016, 2017, 2018)),
            (2016, "S", 2016, 2, 2, 2, 1),
            (2016, "S", 2017, 2, 1, 1, 0.5),
            (2016, "S", 2018, 2, 1, 0, 0.5),
        ]
    )


def test_payroll_bridge_rounds_half_away_from_zero_and_skips_years_without_salaries(
    spark, careers
):
    assert to_row_multiset(bridges.payroll_change_bridge(spark, careers)) == Counter(
        [
            ("10", 300.01, 400, 200, 0, 100.01, 0, 0, 400),
            ("20", 0, 0, 0, 100.01, 0, -50.01, 10, 60),
            (None, 300, 0, 0, 0, 0, 0, 30, 330),
        ]
    )
