"""Tests for every branch of each business rule, including nulls and boundary values."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from musterbook.functions import academic, appointments, dates, funds, logic, ranks
from musterbook.functions.demographics import demographic_columns
from musterbook.rules import CURRENT, LEGACY


@pytest.fixture
def check(spark):
    """Assert expression results. Each case is a tuple of inputs matching ``schema``, then the expected outputs."""

    def assert_cases(schema, expressions, cases):
        expressions = expressions if isinstance(expressions, list) else [expressions]
        input_df = spark.createDataFrame(
            [case[: -len(expressions)] for case in cases], schema
        ).coalesce(1)
        assert [
            tuple(row) for row in input_df.select("*", *expressions).collect()
        ] == cases

    return assert_cases


def test_null_matches_no_list_or_condition(check):
    rule = logic.first_match([(col("code") == "a", 1), (col("code") != "a", 2)], 3)
    check(
        "code string",
        [
            logic.is_null_or_not_in("code", ["a"]),
            logic.is_null_or_not_in("code", []),
            rule,
            logic.recode("code", {"a": "x"}, "other"),
        ],
        [
            ("a", False, True, 1, "x"),
            ("b", True, True, 2, "other"),
            (None, True, True, 3, "other"),
        ],
    )


def test_effective_date_bounds_are_inclusive(check):
    before = date(2018, 9, 30)
    census_date = date(2018, 10, 1)
    after = date(2018, 10, 2)
    check(
        "cyear int, start_date date, end_date date",
        dates.is_effective_on(dates.census_date()),
        [
            (2018, census_date, census_date, True),
            (2018, before, before, False),
            (2018, after, before, False),
        ],
    )


def test_census_year_starts_the_day_after_the_previous_census(check):
    expected_by_date = {
        date(2017, 10, 1): False,
        date(2017, 10, 2): True,
        date(2018, 10, 1): True,
        date(2018, 10, 2): False,
    }
    expressions = [dates.in_census_year("day"), dates.fiscal_year_label()]
    check(
        "cyear int, day date",
        expressions,
        [(2018, day, expected, "1819") for day, expected in expected_by_date.items()],
    )


def test_rank_from_code(check):
    cases = [
        ("FR04", 4),
        ("FR00", 0),
        ("FR021", 2),
        ("FR", None),
        ("FR0X", None),
        ("FR0٣", None),
        (None, None),
    ]
    check("code string", ranks.rank_from_code("code"), cases)


def test_rank_matching_ignores_case_for_job_titles_but_not_assignment_names(check):
    check(
        "text string",
        [ranks.rank_from_job_title("text"), ranks.rank_from_assignment_name("text")],
        [
            ("PROFESSORIAL AIDE", None, None),
            ("ASSISTANT INSTRUCTOR", None, None),
            ("INSTRUCTOR AND PROFESSOR", 1, 1),
            ("ASSISTANT PROFESSOR", 2, 2),
            ("ASSOCIATE PROFESSOR", 3, 3),
            ("VISITING PROFESSOR", 4, 4),
            ("Assistant Professor", 2, None),
            ("DEAN, PROF, LAW", 4, None),
            ("DEAN PROF-HP", 4, None),
            ("CLINICAL PROF", 4, None),
            ("CLINICAL PROF\n", None, None),
            ("PROFESSIONAL AIDE", None, 4),
            (None, None, None),
        ],
    )


def test_conferred_rank(check):
    check(
        "asgn_typ_cd string, derived_rnk int, fas_asgn_nm string",
        ranks.conferred_rank(),
        [
            ("A", 4, "PROFESSOR", None),
            (None, 3, "LECTURER", 3),
            ("1", None, "LECTURER", 0),
            ("1", None, None, None),
        ],
    )


def test_appointment_rank_under_both_rule_sets(check):
    check(
        "cyear int, job_cd string, fac_rnk int, derived_rnk_bc int",
        [ranks.appointment_rank(CURRENT), ranks.appointment_rank(LEGACY)],
        [
            (2018, "J", 2, 4, 2, 4),
            (2018, "J", None, 3, 3, 3),
            (2011, "20001600", 1, None, 4, 4),
            (2012, "20001600", None, None, None, None),
        ],
    )


def test_term_end_date_applies_unless_continuing_or_without_position(check):
    check(
        "cyear int, prim_asgn_end_date date, pos_nbr bigint",
        [appointments.is_within_term(CURRENT), appointments.is_within_term(LEGACY)],
        [
            (2018, date(1900, 1, 1), 1, True, True),
            (2018, None, None, True, True),
            (2018, date(2018, 10, 1), 1, True, True),
            (2018, date(2018, 9, 30), None, False, False),
            (2018, date(2018, 9, 30), 99999999, True, False),
        ],
    )


def test_employee_category_under_both_rule_sets(check):
    check(
        "emp_cat_cd string, status_cd string, derived_rank_rev int",
        [
            appointments.employee_category(CURRENT),
            appointments.employee_category(LEGACY),
        ],
        [
            ("G", "TENR", 4, "Grad Asst", "Grad Asst"),
            ("SP", "TENR", 4, "Non Acad", "Non Acad"),
            ("FFT", "TPRO", None, "Tenure Sys", "Tenure Sys"),
            ("FFF", None, 2, "Fix Fac", "Fix Fac"),
            ("FHF", "FIXE", 2, "Fix Fac", "Fix Fac"),
            ("FSF", "FIXE", 2, "Fix Staff", "Fix Fac"),
            ("FFF", "CLIB", 2, "Cont Staff", "Cont Staff"),
            ("FFF", None, None, "Fix Staff", "Fix Staff"),
            ("T0", "TENR", 4, None, None),
            (None, None, None, None, None),
        ],
    )


def test_ethnicity_is_ordered_before_race_codes(check):
    recoded = demographic_columns(CURRENT)
    check(
        "ethnc_cd string, "
        + ", ".join(f"racial_cat_cd_{i} string" for i in range(1, 6)),
        [
            demographic_columns(LEGACY)["ethnic"],
            recoded["ethnic"],
            recoded["ethnic1"],
            recoded["ethnic4"],
            recoded["ethnic5"],
        ],
        [
            ("E1", "R1", "R2", "R3", "R4", "R5", "3", "3", "4", "6", "5"),
            (None, "R1", "R2", "R3", "R4", "R5", "4", "4", "7", "5", None),
            ("E2", "R9", "R3", None, None, None, "5", None, "1", None, None),
        ],
    )


def test_name_formatting(check):
    # All names are fictitious.
    check(
        "lst_nm string, fst_nm string, mid_nm string",
        [
            demographic_columns(CURRENT)["name"],
            demographic_columns(CURRENT)["lst_fst_mid_name"],
            demographic_columns(LEGACY)["name"],
        ],
        [
            (
                "\xa0Vey\t",
                " Ona ",
                "\N{EM SPACE}J",
                "Vey,  Ona ",
                "Vey, Ona J",
                "Vey,  Ona ",
            ),
            ("Vey", " Ona", None, "Vey,  Ona", "Vey,  Ona", "Vey,  Ona"),
            ("Vey ", None, None, "Vey", "Vey", None),
            ("Vey", None, "J", "Vey", None, None),
            (None, "Ona", None, None, None, None),
        ],
    )


def test_age_under_both_rule_sets(check):
    ages = [demographic_columns(CURRENT)["age"], demographic_columns(LEGACY)["age"]]
    check(
        "cyear int, birth_date date",
        ages,
        [(2018, date(2014, 7, 1), 4.0, 1553 / 365), (2018, None, None, None)],
    )


def test_appointment_class(check):
    check(
        "status_cd string, emp_cat_cd string, derived_rank_rev int",
        academic.appointment_class(),
        [
            ("TENR", "FLF", None, "FW"),
            (None, "FLF", 1, "FT"),
            ("FIXE", "FLF", 1, "FT"),
            ("CPLB", "FLF", 1, "LW"),
            ("CEXT", "FLF", None, "LT"),
            ("CEXT", "FEF", None, "MW"),
            ("CNSC", "FEF", None, "MT"),
            ("CPNS", "FNF", None, "NW"),
            (None, "FNF", None, "NT"),
            ("CSPC", "FSF", None, "SW"),
            ("COTR", "FSF", None, "ST"),
            ("COTR", "FFF", 1, "UW"),
            (None, None, None, "UT"),
        ],
    )


def test_rank_pay_code(check):
    codes_by_title = {
        "A - Advisor": "SSA0",
        "A - Curriculum": "SSC0",
        "A - Outreach": "SSP0",
        "A - Research": "SSR0",
        "A - Teacher": "SST0",
        "Coach": "VJ00",
        "Athletic Lecturer": "VJ00",
        "Lecturer": "TL00",
        "Intern-Vet": "Ul00",
        "Resident-Med": "UR00",
        "Scholar-Guest": "UVSV",
        "Assistant Instructor": "TA00",
        "Research Associate": "URA0",
        "COACH": "YZ00",
        None: "YZ00",
    }
    check(
        "job_ttl string, emp_cat_cd string, status_cd string, derived_rank_rev int, statc string",
        academic.rank_pay_code(col("statc"), CURRENT),
        [
            ("Postdoc", "FXE", None, 4, "FT", "XPF0"),
            ("Coach", "FXE", None, None, "UT", "0000"),
            ("Coach", "FMM", "TENR", None, "FW", "AA00"),
            *(
                ("Coach", "FMM", None, rank, "FT", code)
                for rank, code in [(3, "BB00"), (2, "CC00"), (1, "DD00")]
            ),
            ("Coach", "FMM", "TENR", 7, "FW", "VJ00"),
            ("Coach", "FLC", "CEXT", None, "MW", "MU00"),
            ("Coach", "FLC", "CNSC", None, "NW", "LLD0"),
            ("Coach", "FNF", None, None, "NT", "NEC0"),
            *(
                (title, "FRF", None, None, "UT", code)
                for title, code in codes_by_title.items()
            ),
        ],
    )


def test_appointment_months_are_truncated_and_capped_at_twelve(check):
    start_date = date(2018, 8, 16)
    months_by_end_date = {
        date(2019, 5, 15): "8",
        date(2019, 8, 15): "11",
        date(2019, 8, 16): "12",
        date(9999, 12, 31): "12",
    }
    cases = [
        (start_date, end_date, months)
        for end_date, months in months_by_end_date.items()
    ]
    check(
        "start_date date, end_date date", academic.appointment_terms()["posmo"], cases
    )


def test_full_time_salary_is_null_for_zero_or_null_utilization(check):
    cases = [(30000, 50, 60000.0), (30000, 0, None), (30000, None, None)]
    check("anl_sal int, cul int", academic.full_time_salary(), cases)


def test_only_legacy_age_bands_have_gaps(check):
    def get_age_band(rules):
        flags = academic.outlook_flags(rules)
        return sum(flags[f"ar{band}"] * band for band in range(1, 9))

    cases = [
        (34.99, 1, 1),
        (35.0, 2, 2),
        (39.0, 2, 2),
        (39.5, 2, 0),
        (64.99, 7, 0),
        (65.0, 8, 8),
        (None, 0, 0),
    ]
    check("age double", [get_age_band(CURRENT), get_age_band(LEGACY)], cases)


def test_outlook_cutoff_is_july_first_of_next_year(check):
    flags = academic.outlook_flags(CURRENT)
    expected_by_date = {
        date(2019, 7, 1): (1, 1),
        date(2019, 7, 2): (0, 0),
        date(1900, 1, 1): (1, 0),
        None: (0, 0),
    }
    check(
        "cyear int, vstd_date date, prim_asgn_end_date date",
        [flags["retire_elig"], flags["fixterm_exp"]],
        [(2018, day, day, *expected) for day, expected in expected_by_date.items()],
    )


def test_fund_types_and_sources(check):
    fte = Decimal(10)
    check(
        "fund string, org_cd string, fte_funding_derived decimal(24,9)",
        [
            funds.fund_type(),
            *(funds.fte_by_source()[name] for name in funds.SOURCE_COLUMNS),
        ],
        [
            ("MSG1", "O", fte, "1", 10, 0, 0, 0, 0),
            ("MSR1", "O", None, "2", 0, None, 0, 0, 0),
            ("MSD1", "O", fte, "3", 0, 0, 10, 0, 0),
            ("MSDC1", "O", fte, "5", 0, 0, 0, 0, 0),
            ("MSX1", "O", fte, "4", 0, 0, 0, 10, 0),
            ("MSXC023271", None, fte, "4", 7, 0, 0, 3, 0),
            ("MSXC023271", "10070386", fte, "4", 5, 0, 0, 5, 0),
            ("MSL1", "O", fte, "5", 0, 0, 0, 0, 10),
            ("MSA1", "O", fte, "9", 0, 0, 0, 0, 0),
            ("msg1", "O", fte, "5", 0, 0, 0, 0, 0),
        ],
    )


def test_shared_fund_split_applies_only_to_nonacademic_staff(check):
    fte = Decimal(10)
    check(
        "employee_category string, fund string, fund_grp_cd string, org_cd string, fte_funding_derived decimal(24,9)",
        funds.general_fund_fte(),
        [
            ("Non Acad", "MSXC023271", "AX", "O", fte, 7),
            ("Fix Fac", "MSXC023271", "AX", "O", fte, 0),
            ("Non Acad", "MSG1", "GF", "O", fte, 10),
            ("Non Acad", "MSG1", "GF", "O", None, None),
            ("Non Acad", "MSG1", "gf", "O", None, 0),
        ],
    )
