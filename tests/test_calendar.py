"""Test calendar-driven runs, where each year has its own as-of date and extracts."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from musterbook.publishing.off_cycle import (
    publish_from_calendar,
    publish_restated_census,
)
from musterbook.sources.calendars import Calendar
from musterbook.sources.extracts import Extracts
from tests.support import Warehouse, values
from tests.test_extracts import YEAR_FILE_TEMPLATES, write_yearly_files


def test_each_year_uses_its_own_as_of_date_and_org_extract(spark, tmp_path):
    warehouse = Warehouse()
    for cyear in range(2015, 2019):
        warehouse.add(
            "org_level",
            cyear=cyear,
            org_code="O1",
            structure_type="HR",
            mau_code=f"M{cyear}",
        )
        warehouse.add(
            "fund_master", cyear=cyear, fund="MSG1", org_cd="O1", fund_grp_cd="GF"
        )
        warehouse.appoint(1, "stays", cyear=cyear).charge(
            1, "MSG1", cyear=cyear, wt_pct=50
        )
        warehouse.appoint(2, "leaves", cyear=cyear, prim_asgn_end_date=f"{cyear}-10-14")
        warehouse.appoint(3, "joins", cyear=cyear, start_date=f"{cyear}-10-15")
        warehouse.charge(3, "MSG1", cyear=cyear, wt_pct=25)
    calendar = [
        (2018, "2019-01-10", 2017),
        (2017, date(2017, 10, 1), 2017),
        ("2016", "2016-10-15", "2010"),
    ]
    assert set(
        values(publish_from_calendar(spark, warehouse.write(tmp_path), calendar))
    ) == {
        (2016, None, date(2016, 10, 15), 2010, 2, 2, 0.75, 0),
        (2017, "M2017", date(2017, 10, 1), 2017, 2, 2, 0.5, 2),
        (2018, "M2017", date(2019, 1, 10), 2017, 2, 2, 0.75, 2),
    }


def test_duplicate_year_fails_before_writing(spark, scrambled, tmp_path):
    with pytest.raises(ValueError, match="2012 more than once"):
        publish_from_calendar(
            spark, scrambled, [(2012, "2012-10-01", 2012)] * 2, str(tmp_path / "target")
        )
    assert not (tmp_path / "target").exists()


def test_empty_calendar_selects_no_rows(spark, scrambled):
    extracts = Extracts(spark, scrambled, calendar=Calendar([]))
    assert all(
        extracts.snapshot(table).select(extracts.as_of()).isEmpty()
        for table in ("person", "org_level")
    )


@pytest.mark.parametrize("form", ["one file", *YEAR_FILE_TEMPLATES])
def test_personnel_extract_shared_across_years_is_scanned_once(
    spark, tmp_path, plan_of, form
):
    warehouse = (
        Warehouse()
        .add("person", cyear=2017, pers_id="withdrawn")
        .add("person", pers_id="stays")
    )
    warehouse.add("person", pers_id="leaves", end_date="2017-10-01")
    warehouse.add(
        "person", pers_id="visits", start_date="2017-10-02", end_date="2018-10-14"
    )
    warehouse.add("person", pers_id="joins", start_date="2018-10-15")
    calendar = Calendar(
        [(2017, "2017-10-01", 2017, "2018"), (2018, "2018-10-15", 2018, "")]
    )
    people_df = Extracts(
        spark,
        write_yearly_files(warehouse, tmp_path, "person", form),
        calendar=calendar,
    ).snapshot("person")
    expected = [(2017, "stays"), (2017, "leaves"), (2018, "stays"), (2018, "joins")]
    assert values(people_df, "cyear", "pers_id") == dict.fromkeys(expected, 1)
    plan = plan_of(people_df)
    assert plan.count("FileScan") == 1 and "hashpartitioning" not in plan
    assert (
        "LessThanOrEqual(start_date,2018-10-15)" in plan
        and "GreaterThanOrEqual(end_date,2017-10-01)" in plan
    )


def test_reference_to_missing_extract_fails_before_writing(spark, scrambled, tmp_path):
    with pytest.raises(
        ValueError, match="no assignments for 2014, which the calendar gives to 2013"
    ):
        publish_from_calendar(
            spark,
            scrambled,
            [(2013, "2013-10-01", 2013, 2014)],
            str(tmp_path / "target"),
        )
    assert not (tmp_path / "target").exists()
