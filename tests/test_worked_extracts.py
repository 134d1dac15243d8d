"""Tests for data quality checks and history reports on small extracts, with hand-calculated expected results."""

from collections import Counter
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq

from musterbook.history.changes import census_restatement, extract_change_feed
from musterbook.history.timelines import (
    assignment_pay_timeline,
    promotion_pay_change,
    salary_growth,
)
from musterbook.plans.steps import highest_degree, primary_position_candidates
from musterbook.quality import sources
from musterbook.quality.definitions import primary_position_order_diff, rank_seq_vs_max
from musterbook.reports.funding import top_funds_per_unit
from tests.support import OPEN_END_DATE, Warehouse, values


def add_base_pay(
    warehouse, pers_nbr, anl_sal, start="2000-01-01", end=OPEN_END_DATE, **overrides
):
    dates = {"base_pay_start_date": start, "base_pay_end_date": end}
    return warehouse.add(
        "base_pay",
        pers_nbr=pers_nbr,
        anl_sal=anl_sal,
        **dates,
        **{"src_stype": "0", **overrides},
    )


def test_highest_degree_compares_codes_as_strings(spark, tmp_path):
    warehouse = Warehouse()
    for pers_id, certificates in {
        "a": ["65", "7"],
        "b": ["07", "82", "82", None],
        "c": [None],
    }.items():
        for cert_cd in certificates:
            warehouse.add("education", pers_id=pers_id, cert_cd=cert_cd)
    degrees_df = highest_degree(spark, warehouse.write(tmp_path)).drop("cyear")
    assert values(degrees_df) == Counter(
        [("a", "7", None), ("b", "82", "C0"), ("c", None, None)]
    )


def test_primary_position_selection_under_both_rule_orders(spark, tmp_path):
    source = (
        Warehouse()
        .appoint(1, "swayed", emp_sgrp_cd="AC")
        .appoint(2, "swayed", emp_cat_cd="SP")
        .appoint(3, "tied")
        .appoint(4, "tied")
        .add("crosswalk", pers_nbr=4, pers_id="tied")
        .appoint(5, "undecided", capc_util_lvl=None)
        .appoint(6, "undecided", capc_util_lvl=None)
        .appoint(7, "alone")
        .write(tmp_path)
    )
    assert values(
        primary_position_candidates(spark, source),
        "pers_nbr",
        "acad",
        "chosen",
        "decided_by",
    ) == Counter(
        [
            (1, True, False, "LTDTempexlusion"),
            (2, False, True, "LTDTempexlusion"),
            (3, True, True, "pers_nbr"),
            (4, True, False, "pers_nbr"),
            (4, True, False, "pers_nbr"),
            (5, True, False, None),
            (6, True, False, None),
        ]
    )
    assert values(primary_position_order_diff(spark, source)) == {
        (2018, "swayed", 2, "LTDTempexlusion", 1, "Acad"): 1
    }


def test_rank_seq_vs_max_reports_mismatches(spark, tmp_path):
    warehouse = (
        Warehouse()
        .appoint(1, "a", fac_rnk_cd="FR02")
        .add("fas_assignment", pers_nbr=1, fas_rnk_cd_2="FR01", fas_rnk_cd_3="FR04")
        .appoint(2, "b")
        .add("fas_assignment", pers_nbr=2, fas_rnk_cd_2="FR01")
        .add("fas_assignment", pers_nbr=2, fas_rnk_cd_2="FR01")
        .add("fas_assignment", pers_nbr=2, fas_rnk_cd_2="FR03")
        .appoint(3, "c", fac_rnk_cd="FR01")
        .add(
            "fas_assignment",
            pers_nbr=3,
            fas_rnk_cd_2="FR01",
            fas_rnk_cd_3="FR04",
            asgn_typ_cd_3="4",
        )
        .appoint(
            4, "d", fac_rnk_cd="FR01", pos_nbr=99999999, prim_asgn_end_date="2018-09-30"
        )
        .add("fas_assignment", pers_nbr=4, fas_rnk_cd_2="FR04")
    )
    mismatches_df = rank_seq_vs_max(spark, warehouse.write(tmp_path)).drop("cyear")
    assert values(mismatches_df) == {(1, 2, 1, 4, 2, 4): 1, (2, None, 1, 3, 1, 3): 2}


def test_top_funds_breaks_ties_by_name_and_computes_share_of_unit_total(
    spark, tmp_path
):
    warehouse = add_base_pay(add_base_pay(Warehouse(), 1, 1), 2, 1)
    for fund, org in {
        "b": "O1",
        "B": "O1",
        "small": "O1",
        "plus": "O2",
        "minus": "O2",
        "none": "O2",
    }.items():
        warehouse.add("fund_master", fund=fund, org_cd=org, fund_grp_cd="GF")
    charges = [(1, "b", 20), (1, "b", 20), (1, "B", 30), (2, "B", 10), (1, "small", 20)]
    for pers_nbr, fund, amount in [
        *charges,
        (1, "plus", 5),
        (1, "minus", -5),
        (2, "none", None),
    ]:
        warehouse.charge(pers_nbr, fund, pymt_wage_typ_amt=amount)
    assert values(
        top_funds_per_unit(spark, warehouse.write(tmp_path), count=2).drop("cyear")
    ) == Counter(
        [
            ("O1", 1, "B", 40, 2, 0.4),
            ("O1", 2, "b", 40, 1, 0.4),
            ("O2", 1, "plus", 5, 1, None),
            ("O2", 2, "none", 0, 1, None),
        ]
    )


def add_undeclared_column(source_dir, table_name, column_name, column_values):
    """Append a column outside the declared schema to a Parquet table."""
    path = f"{source_dir}/{table_name}.parquet"
    pq.write_table(
        pq.read_table(path).append_column(column_name, pa.array(column_values)), path
    )
    return source_dir


def test_duplicate_key_report_compares_all_columns(spark, tmp_path):
    warehouse = (
        Warehouse()
        .add("person", pers_id="a")
        .add("person", pers_id="a", end_date="2018-09-30")
    )
    for pers_nbr, pers_id in [
        (1, None),
        (1, None),
        (1, "a"),
        (2, "b"),
        (2, "b"),
        (3, "c"),
    ]:
        warehouse.add("crosswalk", pers_nbr=pers_nbr, pers_id=pers_id)
    add_base_pay(add_base_pay(add_base_pay(warehouse, 1, 5), 1, 5), 1, 6, src_stype="1")
    source = add_undeclared_column(
        warehouse.write(tmp_path), "crosswalk", "badge", [0, 0, 0, 1, 2, 3]
    )
    assert values(sources.duplicate_key_report(spark, source).drop("cyear")) == Counter(
        [
            ("crosswalk", "1", 3, 2),
            ("crosswalk", "2", 2, 2),
            ("base_pay", "1", 2, 1),
        ]
    )


def test_profile_flags_newly_null_and_newly_populated_columns(spark, tmp_path):
    warehouse = Warehouse()
    for cyear, cert_cd in [
        (2015, "07"),
        (2017, ""),
        (2017, ""),
        (2017, None),
        (2018, None),
    ]:
        warehouse.add("education", cyear=cyear, pers_id="a", cert_cd=cert_cd)
    source = add_undeclared_column(
        warehouse.write(tmp_path), "education", "school.code", [1, None, None, None, 2]
    )
    profile_df = sources.extract_column_profile(spark, source).filter(
        "column_name IN ('cert_cd', 'school.code')"
    )
    assert values(profile_df.drop("table_name")) == Counter(
        [
            (2015, "cert_cd", 1, 0, 1, False, False),
            (2015, "school.code", 1, 0, 1, False, False),
            (2017, "cert_cd", 3, 1, 1, False, False),
            (2017, "school.code", 3, 3, 0, True, False),
            (2018, "cert_cd", 1, 1, 0, True, True),
            (2018, "school.code", 1, 0, 1, False, True),
        ]
    )


def test_orphan_reference_report_counts_assignment_rows(spark, tmp_path):
    warehouse = (
        Warehouse()
        .add("org_master", org_code="O1", struct_type="HR")
        .add("person", pers_id="a")
        .appoint(1, "a")
        .add("crosswalk", pers_nbr=1, pers_id="unknown")
        .appoint(2, None)
        .add("primary_assignment", pers_nbr=2, job_cd="J2", org_cd=None)
        .add("primary_assignment", pers_nbr=3, org_cd="O1")
    )
    assert values(
        sources.orphan_reference_report(spark, warehouse.write(tmp_path)).drop("cyear")
    ) == Counter(
        [
            (2, "person", 2),
            (2, "org", 1),
            (3, "crosswalk", 1),
            (3, "job", 1),
            (3, "pay", 1),
            (3, "action", 1),
        ]
    )


def test_unmatched_orgs_depend_on_report_date(spark, tmp_path):
    source = (
        Warehouse()
        .add("org_level", org_code="placed", structure_type="RTHR", mau_code="10")
        .add("org_level", org_code="no unit", structure_type="RTHR", dept_code="100")
        .add("org_level", org_code="elsewhere", structure_type="HR", mau_code="10")
        .add(
            "fas_assignment",
            pers_nbr=1,
            jnt_org_cd_1="placed",
            jnt_org_cd_2="no unit",
            end_date="2018-10-01",
        )
        .add(
            "fas_assignment",
            pers_nbr=2,
            jnt_org_cd_1="elsewhere",
            start_date="2019-01-01",
        )
        .add(
            "fas_assignment",
            pers_nbr=2,
            jnt_org_cd_1="elsewhere",
            start_date="2019-01-01",
        )
        .add(
            "fas_assignment",
            pers_nbr=3,
            jnt_org_cd_1="elsewhere",
            end_date="2018-09-30",
        )
        .write(tmp_path)
    )
    columns = ("pers_nbr", "org_cd", "dept_code")
    future_rows = {(2, "elsewhere", None): 2}
    assert values(sources.unmatched_assignment_orgs(spark, source), *columns) == {
        **future_rows,
        (1, "no unit", "100"): 1,
    }
    assert (
        values(sources.unmatched_assignment_orgs(spark, source, day=(10, 2)), *columns)
        == future_rows
    )


def test_funding_percent_findings(spark, tmp_path):
    warehouse = Warehouse()
    for pers_nbr, salary, percents in [
        (1, 9, [50, 50]),
        (2, 9, []),
        (3, 0, [100]),
        (4, 9, [60, 60]),
        (5, 9, [None]),
    ]:
        add_base_pay(add_base_pay(warehouse, pers_nbr, salary), pers_nbr, salary)
        warehouse.charge(pers_nbr, None, wt_pct=7, lbr_dstr_tbl_typ="PLAN")
        for percent in percents:
            warehouse.charge(pers_nbr, None, wt_pct=percent)
    assert values(
        sources.funding_percent_audit(spark, warehouse.write(tmp_path)).drop("cyear")
    ) == Counter(
        [
            (2, "unfunded", 0, 0),
            (3, "unsalaried", 1, 100),
            (4, "over", 2, 120),
            (5, "under", 1, 0),
        ]
    )


def test_change_feed_compares_distinct_rows_per_key(spark, tmp_path):
    warehouse = Warehouse()
    salaries = {1: ([None], [None, None]), 2: ([5, 7], [7]), 3: ([5], []), 4: ([], [6])}
    for pers_nbr, amounts_by_year in salaries.items():
        for cyear, amounts in zip((2017, 2018), amounts_by_year, strict=True):
            for amount in amounts:
                add_base_pay(warehouse, pers_nbr, amount, cyear=cyear)
    changes_df = extract_change_feed(
        spark, add_base_pay(warehouse, 5, 1, cyear=2020).write(tmp_path)
    )
    assert values(
        changes_df, "cyear", "pers_nbr", "change_type", "old_anl_sal", "new_anl_sal"
    ) == Counter(
        [
            (2018, 2, "update", 7, 7),
            (2018, 3, "delete", 5, None),
            (2018, 4, "insert", None, 6),
        ]
    )


def test_restatement_compares_two_extracts_as_of_same_date(spark, tmp_path):
    warehouse = Warehouse()
    for cyear, pers_nbr, overrides in [
        (2017, 1, {}),
        (2018, 1, {}),
        (2018, 1, {"end_date": "2017-10-01"}),
        (2017, 2, {"org_cd": "O2"}),
        (2018, 2, {"org_cd": "O2"}),
        (2018, 2, {"org_cd": "O1"}),
        (2017, 3, {"org_cd": "O1"}),
        (2018, 3, {"org_cd": "O1", "end_date": "2017-09-30"}),
        (2017, 4, {"pos_nbr": 99999999}),
        (2018, 4, {"pos_nbr": 4}),
    ]:
        warehouse.add("primary_assignment", cyear=cyear, pers_nbr=pers_nbr, **overrides)
    assert values(census_restatement(spark, warehouse.write(tmp_path))) == Counter(
        [
            (2017, 2, "changed", "O2", "O1"),
            (2017, 3, "removed", "O1", None),
            (2017, 4, "added", None, None),
        ]
    )


def test_timeline_deduplicates_interval_intersections(spark, tmp_path):
    warehouse = Warehouse()
    versions = [
        ("O1", "2018-01-01", "2018-03-01"),
        (None, "2018-03-02", OPEN_END_DATE),
        ("O9", OPEN_END_DATE, "2018-01-01"),
    ]
    for org, start, end in versions * 2:
        warehouse.add(
            "primary_assignment", pers_nbr=1, org_cd=org, start_date=start, end_date=end
        )
    add_base_pay(
        add_base_pay(
            add_base_pay(warehouse, 1, 10, end="2018-02-01"),
            1,
            10,
            "2017-01-01",
            "2018-02-01",
        ),
        1,
        20,
        "2018-03-01",
    )
    timeline_df = assignment_pay_timeline(
        spark, add_base_pay(warehouse, 1, 99, src_stype="1").write(tmp_path)
    )
    assert values(
        timeline_df, "valid_from", "valid_to", "org_cd", "anl_sal"
    ) == Counter(
        [
            (date(2018, 1, 1), date(2018, 2, 1), "O1", 10),
            (date(2018, 3, 1), date(2018, 3, 1), "O1", 20),
            (date(2018, 3, 2), OPEN_END_DATE, None, 20),
        ]
    )


def test_pay_before_and_after_promotion(spark, tmp_path):
    warehouse = Warehouse()
    for pers_nbr, promotion_date in [
        (1, "2018-03-01"),
        (1, "2018-03-01"),
        (2, "2018-10-01"),
        (2, "2017-10-01"),
    ]:
        warehouse.add(
            "personnel_action",
            pers_nbr=pers_nbr,
            actn_typ_cd="ZP",
            start_date=promotion_date,
        )
    for salary, month in [(90, 1), (10, 2), (11, 2), (None, 3), (15, 4), (99, 5)]:
        add_base_pay(warehouse, 1, salary, date(2018, month, 1))
    changes_df = promotion_pay_change(
        spark, add_base_pay(warehouse, 2, 7, "2018-10-01").write(tmp_path)
    ).drop("cyear")
    assert values(changes_df) == Counter(
        [(1, date(2018, 3, 1), 11, 15, 4), (2, date(2018, 10, 1), None, 7, None)]
    )


def test_salary_growth_is_annualized_across_missing_years(spark, tmp_path):
    warehouse = add_base_pay(
        Warehouse(), 1, 999, "1999-01-01", cyear=2015, capc_util_lvl=100
    )
    for cyear, salary, percent in [
        (2015, 50, 50),
        (2015, 50, 25),
        (2016, 70, None),
        *[(2017, 400, 100)] * 2,
    ]:
        add_base_pay(warehouse, 1, salary, cyear=cyear, capc_util_lvl=percent)
    growth_df = salary_growth(spark, warehouse.write(tmp_path)).drop("pers_nbr")
    assert values(growth_df) == Counter(
        [(2015, 100, None, None, 1), (2017, 400, 2015, 2, 4)]
    )
