"""End-to-end tests for the legacy rules, with one appointment for each rule that changed."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from musterbook.publishing.publication import CENSUS_TABLES, Publication
from musterbook.publishing.runs import legacy_rules_rebuild, publish_all_years
from musterbook.quality.definitions import legacy_rules_impact
from musterbook.quality.reconcile import reconcile_publications
from tests.support import Warehouse, values


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    warehouse = (
        Warehouse()
        .appoint(1, "lapsed", pos_nbr=99999999, prim_asgn_end_date=date(2017, 1, 1))
        .appoint(2, "recovered")
        .appoint(3, "two ranks", fac_rnk_cd="FR02")
        .appoint(4, "extension", emp_cat_cd="FEF", vstd_date=date(2900, 1, 1))
        .appoint(5, "type four", asgn_typ_cd="4")
        .appoint(6, "on call", emp_cat_cd="SP", emp_sgrp_cd="AC")
        .appoint(7, "off campus", emp_cat_cd="SZ")
        .appoint(8, "two jobs", emp_sgrp_cd="AC")
        .appoint(9, "two jobs", emp_cat_cd="SP")
        .appoint(10, "unsalaried", anl_sal=0)
        .appoint(11, "student", emp_cat_cd="D")
        .appoint(12, "part leave", emp_status_cd="1")
        .appoint(13, "part leave", capc_util_lvl=50)
        .add("fas_assignment", pers_nbr=3, fas_rnk_cd_2="FR01", fas_rnk_cd_3="FR04")
        .add("fas_assignment", pers_nbr=11, jnt_org_cd_1="O1")
        .add("fund_master", fund="MSG1", org_cd="O2", fund_grp_cd="GF")
    )
    past_disability = {
        "start_date": "1999-01-01",
        "end_date": "1999-12-31",
        "cust_status_cd": "6",
    }
    warehouse.add(
        "personnel_action",
        pers_nbr=2,
        actn_typ_cd="ZQ",
        emp_status_cd="1",
        **past_disability,
    )
    for org in ("O1", "O2"):
        warehouse.add(
            "org_level",
            org_code=org,
            structure_type="HR",
            mau_code="10",
            dept_code="100",
        )
    for pers_nbr in range(1, 14):
        warehouse.add(
            "cost_distribution",
            pers_nbr=pers_nbr,
            fund="MSG1",
            lbr_dstr_tbl_typ="DIST",
            wt_pct=100,
        )
    return warehouse.write(tmp_path_factory.mktemp("source"))


@pytest.fixture(scope="module")
def publications(spark, source, tmp_path_factory):
    current, legacy = (
        Publication(spark, tmp_path_factory.mktemp(name))
        for name in ("current", "legacy")
    )
    publish_all_years(spark, source, current.folder)
    assert set(
        values(legacy_rules_rebuild(spark, source, legacy.folder), "output_name")
    ) == set(CENSUS_TABLES)
    return current, legacy


@pytest.mark.parametrize(
    ("table", "pers_id", "columns", "current", "legacy"),
    [
        ("person_position_job", "lapsed", ["pers_nbr"], {1}, set()),
        (
            "person_position_job",
            "recovered",
            ["ltd", "ipeds_flag"],
            {("N", "Y")},
            {("Y", "N")},
        ),
        (
            "person_position_job",
            "two jobs",
            ["pers_nbr", "fac_staf_pos_flag"],
            {(8, 0), (9, 1)},
            {(8, 1), (9, 0)},
        ),
        (
            "person_position_job",
            "part leave",
            ["deterfac"],
            {None, "LTDTempexlusion"},
            {None, "capc_util_lvl"},
        ),
        (
            "academic_detail",
            "two ranks",
            ["rpname", "ethnic"],
            {("Asst Professor", None)},
            {("Professor", "5")},
        ),
        (
            "academic_detail",
            "extension",
            ["statc", "rankpc"],
            {("MT", "MU00")},
            {("MT", "YZ00")},
        ),
        ("academic_detail", "extension", ["vdate"], {None}, {date(2900, 1, 1)}),
        ("academic_detail", "type four", ["total"], {1}, set()),
        ("cost_fund_distribution", "on call", ["gffte"], set(), {1}),
        ("nonacademic_fte_detail", "off campus", ["employee_group"], {"E"}, {"Z"}),
        (
            "employee_org_relation",
            "unsalaried",
            ["org_cd", "wt_pct"],
            {("O1", None)},
            {("O1", 0), ("O2", 100)},
        ),
        ("employee_org_relation", "student", ["also_reports_to_org"], set(), {"Y"}),
    ],
)
def test_changed_rule(publications, table, pers_id, columns, current, legacy):
    person_dfs = (
        publication.table(table).read().filter(col("pers_id") == pers_id)
        for publication in publications
    )
    assert [set(values(df, *columns)) for df in person_dfs] == [current, legacy]


def test_legacy_rules_impact_on_summary_metrics(spark, source):
    impact_df = legacy_rules_impact(spark, source).filter(
        "employee_category = 'Non Acad'"
    )
    assert set(
        values(impact_df, "measure", "current_value", "legacy_value", "difference")
    ) == {
        ("positions", 3, 3, 0),
        ("reported_people", 2, 1, 1),
        ("funded_fte", 2, 3, -1),
        ("general_fund_fte", 2, 3, -1),
    }


def test_reconciles_current_and_legacy_publications(spark, publications, tmp_path):
    current, legacy = publications
    totals_df = reconcile_publications(
        spark, current.folder, legacy.folder, str(tmp_path)
    )
    assert ("fyaffte", 2, 3, -1) in values(
        totals_df, "measure", "new_total", "old_total", "difference"
    )
    academic_diffs = values(
        spark.read.parquet(f"{tmp_path}/academic_differences"),
        "pers_id",
        "missing",
        "differing",
    )
    assert {
        ("type four", True, None),
        ("two ranks", False, "ethnic,rankpc,rpname"),
    } <= set(academic_diffs)
    staff_fte_diffs = values(
        spark.read.parquet(f"{tmp_path}/staff_fte_differences"), "pers_id", "outcome"
    )
    assert ("on call", "only_old") in staff_fte_diffs
    staff_code_diffs = values(
        spark.read.parquet(f"{tmp_path}/staff_code_differences"), "pers_id", "differing"
    )
    assert set(staff_code_diffs) == {
        ("off campus", "ethnic_code"),
        ("two jobs", "ethnic_code"),
    }
    assert ("fte_gf", -1) in values(
        spark.read.parquet(f"{tmp_path}/staff_source_totals"), "measure", "difference"
    )
