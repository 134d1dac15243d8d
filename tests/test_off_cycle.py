"""Tests for an off-cycle census, with an as-of date other than 1 October."""

import re
from collections import Counter
from datetime import date

import pytest

from musterbook.plans.layouts import LAYOUTS
from musterbook.publishing.off_cycle import census_on_chosen_day, publish_as_of
from musterbook.publishing.publication import CENSUS_TABLES
from tests.support import Warehouse, values


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return (
        Warehouse()
        .add("org_level", org_code="O1", structure_type="HR")
        .add("fund_master", fund="MSG1", org_cd="O1", fund_grp_cd="GF")
        .appoint(1, "leaves", prim_asgn_end_date="2018-10-31")
        .appoint(
            2, "joins", start_date="2018-11-01", cont_svc_date="2018-11-01", org_cd="O2"
        )
        .appoint(3, "renamed", emp_status_nm="Active")
        .add("personnel_action", pers_nbr=3, emp_status_cd="3", emp_status_nm="Active")
        .add("personnel_action", pers_nbr=3, emp_status_cd="3")
        .charge(3, "MSG1", wt_pct=100, start_date="2018-10-02")
        .add("fas_assignment", pers_nbr=3, jnt_org_cd_1="O9", end_date="2018-10-31")
        .write(tmp_path_factory.mktemp("source"))
    )


def test_as_of_defaults_to_regular_census_date(spark, source, tmp_path):
    positions = publish_as_of(spark, source, str(tmp_path))
    assert values(positions, "as_of") == {date(2018, 10, 1): 2}
    assert values(positions, "pers_id", "funded_fte") == {
        ("leaves", 0): 1,
        ("renamed", 0): 1,
    }
    assert (
        set(spark.read.parquet(f"{tmp_path}/person_position_job").columns)
        == LAYOUTS["person_position_job"].keys()
    )
    assert values(
        spark.read.parquet(f"{tmp_path}/unmatched_assignment_orgs"), "org_cd"
    ) == {"O9": 1}


def test_november_census_selects_effective_rows_and_fans_out_on_status_name(
    spark, source, tmp_path
):
    positions = census_on_chosen_day(spark, source, str(tmp_path))
    assert values(
        positions,
        "pers_id",
        "emp_status_nm",
        "new_hires",
        "cul",
        "funded_fte",
        "related_orgs",
    ) == Counter(
        [
            ("joins", None, 0, 100, 0, 0),
            ("renamed", "Active", 0, 200, 2, 1),
            ("renamed", None, 0, 200, 2, 1),
        ]
    )
    assert all((tmp_path / name).is_dir() for name in CENSUS_TABLES)
    assert spark.read.parquet(f"{tmp_path}/unmatched_assignment_orgs").isEmpty()


def test_rejects_leap_day(spark, source):
    with pytest.raises(ValueError, match="day"):
        publish_as_of(spark, source, day=(2, 29))
