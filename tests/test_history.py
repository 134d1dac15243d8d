"""Tests that incremental merges produce the same history tables as a single batch merge."""

from datetime import date

from musterbook.history.merges import merge_assignment_history, org_history_merge
from tests.scrambled import YEARS
from tests.support import Warehouse, values


def test_assignment_history_keeps_latest_version_and_counts_revisions(spark, tmp_path):
    warehouse = Warehouse()
    for cyear, org in ((2015, None), (2016, None), (2018, "O1"), (2019, None)):
        warehouse.add("primary_assignment", pers_nbr=1, cyear=cyear, org_cd=org)
    warehouse.add(
        "primary_assignment",
        pers_nbr=2,
        cyear=2015,
        org_cd="O1",
        last_update_date="2015-01-01 00:00:00",
    )
    warehouse.add("primary_assignment", pers_nbr=2, cyear=2015, org_cd="O9")
    history_df = merge_assignment_history(spark, warehouse.write(tmp_path))
    assert set(
        values(
            history_df,
            "pers_nbr",
            "start_date",
            "org_cd",
            "first_cyear",
            "last_cyear",
            "revisions",
        )
    ) == {
        (1, date(2000, 1, 1), None, 2015, 2019, 2),
        (2, date(2000, 1, 1), "O1", 2015, 2015, 0),
    }


def test_incremental_assignment_merge_is_idempotent_and_matches_full_merge(
    spark, scrambled, tmp_path
):
    for years in (YEARS[:1], YEARS[1:3], YEARS[2:3], YEARS[3:], YEARS[:2], None):
        incremental_df = merge_assignment_history(
            spark, scrambled, str(tmp_path), years
        )
    assert values(incremental_df) == values(merge_assignment_history(spark, scrambled))


def test_org_history_extends_closes_and_opens_versions(spark, tmp_path):
    names_by_year = {
        2015: {"kept": None, "renamed": "Old", "paused": "Same", "closed": "Gone"},
        2016: {"kept": None, "renamed": "New"},
        2017: {"kept": None, "renamed": "New", "paused": "Same"},
    }
    for cyear, names in names_by_year.items():
        extract = Warehouse()
        for org, name in names.items():
            extract.add(
                "org_level",
                cyear=cyear,
                org_code=org,
                structure_type="HR",
                org_full_name=name,
            )
        source = extract.write(tmp_path / str(cyear))
        org_history_merge(spark, source, str(tmp_path / "target"))
    history_df = org_history_merge(spark, source, str(tmp_path / "target"))
    assert sorted(
        values(
            history_df, "org_code", "from_cyear", "to_cyear", "is_current"
        ).elements()
    ) == [
        ("closed", 2015, 2015, False),
        ("kept", 2015, 2017, True),
        ("paused", 2015, 2015, False),
        ("paused", 2017, 2017, True),
        ("renamed", 2015, 2015, False),
        ("renamed", 2016, 2017, True),
    ]
