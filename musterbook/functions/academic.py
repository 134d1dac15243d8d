"""Terms, classes, pay codes and outlook flags of academic appointments."""

from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    floor,
    least,
    lit,
    substring,
    when,
)

from musterbook import codes
from musterbook.functions.appointments import (
    has_fixed_term_status,
    in_tenure_system,
    is_continuing,
    is_ranked_fixed_term,
    is_salaried,
)
from musterbook.functions.dates import extract_year_date
from musterbook.functions.logic import (
    first_match,
    is_null_or_not_in,
    binary_flag,
    recode,
    recode_phrase,
)
from musterbook.functions.measures import safe_divide
from musterbook.functions.ranks import reported_rank
from musterbook.rules import Rules

FULL_TIME_PERCENT = 100


def is_paid_academic(rules: Rules) -> Column:
    """Return whether a position belongs in the academic table."""
    return (
        (col("emp_cat_cd_1") == codes.ACADEMIC_CLASS)
        & is_salaried()
        & (col("ltd") == "N")
        & is_null_or_not_in("emp_sgrp_cd", codes.NON_ACADEMIC_SUBGROUPS)
        & is_null_or_not_in("asgn_typ_cd", rules.non_academic_assignment_types)
    )


def full_time_salary() -> Column:
    """Scale the salary to full time using the person's total academic employment percentage."""
    return safe_divide("anl_sal", "cul") * FULL_TIME_PERCENT


def appointment_terms() -> dict[str, Column]:
    """Return columns for employment percentage, appointment months, basis, full-time salary and fixed-term dates."""
    whole_months = floor(datediff("end_date", "start_date") * 12 / 365)
    is_fixed_term = has_fixed_term_status()
    return {
        "fullpart": when(col("cul") >= FULL_TIME_PERCENT, "1").otherwise("2"),
        "empperc": col("cul"),
        "posmo": least(whole_months, lit(12)).cast("string"),
        "apptbas": recode("emp_sgrp_cd", codes.APPOINTMENT_BASES),
        "sal_fte": full_time_salary(),
        "tbdate": when(is_fixed_term, col("start_date")),
        "tedate": when(is_fixed_term, col("prim_asgn_end_date")),
    }


def appointment_class() -> Column:
    """Return the two-letter class code: the appointment system, then W for continuing or T for fixed term."""
    cases = [(in_tenure_system(), "FW"), (is_ranked_fixed_term(), "FT")]
    for system, statuses, categories in codes.APPOINTMENT_SYSTEMS:
        cases.append((col("status_cd").isin(*statuses), f"{system}W"))
        cases.append((col("emp_cat_cd").isin(*categories), f"{system}T"))
    return first_match(cases, "UT")


def rank_pay_code(class_code: Column, rules: Rules) -> Column:
    """Return the pay code from the first lookup that matches the job; ``class_code`` is its appointment class."""
    rank = reported_rank()
    pay_class = class_code if rules.pay_code_by_class else lit(None).cast("string")
    return coalesce(
        recode_phrase("job_ttl", codes.POSTDOC_PAY_CODES),
        when(
            rank.isNull(),
            recode(substring("emp_cat_cd", 1, 2), codes.MANAGEMENT_PAY_CODES),
        ),
        recode(rank, codes.RANK_PAY_CODES),
        recode_phrase("job_ttl", codes.SPECIALIST_PAY_CODES),
        recode(pay_class, codes.EXTENSION_PAY_CODES),
        recode("emp_cat_cd", codes.LIBRARIAN_PAY_CODES),
        recode(pay_class, codes.LABORATORY_PAY_CODES),
        recode_phrase("job_ttl", codes.OTHER_TITLE_PAY_CODES),
        lit(codes.DEFAULT_PAY_CODE),
    )


def outlook_flags(rules: Rules) -> dict[str, Column]:
    """Return flags for retirement eligibility and term expiry by next July 1, and for the eight age bands."""
    cutoff_date = extract_year_date(7, 1, years_later=1)
    age = col("age")
    lower_bounds = codes.AGE_BAND_STARTS
    inner_bands = [
        (
            age.between(low, high - 1)
            if rules.whole_year_age_bands
            else (age >= low) & (age < high)
        )
        for low, high in pairwise(lower_bounds)
    ]
    bands = [age < lower_bounds[0], *inner_bands, age >= lower_bounds[-1]]
    return {
        "retire_elig": binary_flag(col("vstd_date") <= cutoff_date),
        "fixterm_exp": binary_flag(
            (col("prim_asgn_end_date") <= cutoff_date) & ~is_continuing()
        ),
        **{
            f"ar{number}": binary_flag(band)
            for number, band in enumerate(bands, start=1)
        },
    }


def is_ranked_faculty() -> Column:
    """Return whether the category is tenure-system or fixed-term faculty, as opposed to academic staff."""
    return col("employee_category").isin(codes.TENURE_SYSTEM, codes.FIXED_TERM_FACULTY)


def category_flags() -> dict[str, Column]:
    """Return 0/1 indicator columns that sum to headcounts per category."""
    category = col("employee_category")
    ranked_flag = binary_flag(is_ranked_faculty())
    return {
        "total": lit(1),
        "tenure_system": binary_flag(category == codes.TENURE_SYSTEM),
        "fixed_term_faculty": binary_flag(category == codes.FIXED_TERM_FACULTY),
        "continuing_staff": binary_flag(category == codes.CONTINUING_STAFF),
        "fixed_term_staff": binary_flag(category == codes.FIXED_TERM_STAFF),
        "ranked_faculty": ranked_flag,
        "unranked_faculty": 1 - ranked_flag,
    }
