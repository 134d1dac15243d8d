"""Tests for reconciliation against hand-written baseline publications."""

from decimal import Decimal

import pytest

from musterbook.quality.reconcile import (
    academic_differences,
    reconcile_publications,
    staff_fte_differences,
)
from musterbook.sources.layout import LayoutError
from tests.support import values

ACADEMIC_ROW = {
    "cyear": 2018,
    "citizen": "1",
    "ethnic": "5",
    "fixed_term_faculty": 0,
    "fixed_term_staff": 1,
    "rankpc": "YZ00",
    "rpname": "Instructor",
    "sal_fte": 100.0,
    "statc": "UT",
    "ranked_faculty": 0,
}


def test_academic_differences_reports_mismatched_and_missing_rows(spark, tmp_path):
    def make_df(overrides):
        return spark.createDataFrame(
            [
                {"pers_id": name, **ACADEMIC_ROW, **row}
                for name, row in overrides.items()
            ]
        )

    old_rows = {
        "within tolerance": {"sal_fte": 101.0},
        "beyond tolerance": {"sal_fte": 101.5},
        "nulls": {"sal_fte": None, "citizen": None},
        "unranked": {"rankpc": "AA00"},
        "ranked": {"rankpc": "AA00"},
        "reclassified": {"fixed_term_faculty": 1},
        None: {},
    }
    new_rows = {name: {} for name in old_rows} | {
        "ranked": {"ranked_faculty": 1},
        "newcomer": {},
    }
    diff_df = academic_differences(
        make_df(new_rows), make_df(old_rows).union(make_df(old_rows)), str(tmp_path)
    )
    assert values(diff_df, "missing") == {False: 8, True: 2}
    assert set(values(diff_df, "pers_id", "missing", "differing")) == {
        ("beyond tolerance", False, "sal_fte"),
        ("nulls", False, "citizen,sal_fte"),
        ("ranked", False, "rankpc"),
        ("reclassified", False, "fixed_term_faculty"),
        ("newcomer", True, None),
        (None, True, None),
    }
    exported_df = spark.read.csv(f"{tmp_path}/fixed_term_differences", header=True)
    assert values(exported_df) == {("2018", "reclassified", "0", "1", "1", "1"): 2}


def test_changed_unit_code_is_reported_as_only_new_and_only_old(spark, tmp_path):
    schema = "cyear int, pers_id string, cuc string, account string, fte_total decimal(24,9), fte_gf decimal(24,9)"
    half_fte, full_fte = Decimal("0.5"), Decimal(1)
    new = [(2018, None, None, "F", half_fte, None)] * 2 + [
        (2018, "a", "10", "F", full_fte, half_fte)
    ]
    old = [
        (2018, None, None, "F", full_fte, Decimal(0)),
        (2018, "a", "00", "F", full_fte, half_fte),
    ]
    diff_df = staff_fte_differences(
        *(spark.createDataFrame(rows, schema) for rows in (new, old)), str(tmp_path)
    )
    assert set(values(diff_df, "cuc", "outcome", "fte_total_new", "fte_total_old")) == {
        (None, "equal", 1, 1),
        ("10", "only_new", 1, None),
        ("00", "only_old", None, 1),
    }
    assert set(values(spark.read.parquet(f"{tmp_path}/one_sided_units"))) == {
        (2018, "10"),
        (2018, "00"),
    }


def test_missing_publication_raises_layout_error(spark, published, tmp_path):
    with pytest.raises(LayoutError, match="academic_detail"):
        reconcile_publications(spark, published, str(tmp_path / "mistyped"))
