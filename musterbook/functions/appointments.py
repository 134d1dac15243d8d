"""Census eligibility and employee category rules."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, isnotnull, lit, substring

from musterbook import codes
from musterbook.functions.dates import census_date
from musterbook.functions.logic import first_match, null_to_false, is_null_or_not_in
from musterbook.rules import Rules


def employee_class() -> Column:
    """Return the first character of the employee category code."""
    return substring("emp_cat_cd", 1, 1)


def is_continuing() -> Column:
    """Return whether the appointment is open-ended."""
    return col("prim_asgn_end_date") == lit(codes.CONTINUING_APPOINTMENT)


def is_within_term(rules: Rules, as_of: Column | None = None) -> Column:
    """Return true unless an applicable end date falls before ``as_of``, which defaults to the census date."""
    is_expired = (
        col("prim_asgn_end_date") < (census_date() if as_of is None else as_of)
    ) & ~is_continuing()
    if rules.no_position_never_ends:
        is_expired &= is_null_or_not_in("pos_nbr", [codes.NO_POSITION])
    return ~null_to_false(is_expired)


def is_census_eligible(rules: Rules, as_of: Column | None = None) -> Column:
    """Return true for academic, staff and graduate appointments that are employed, within term and not no-pay."""
    return (
        employee_class().isin(*codes.CENSUS_CLASSES)
        & isnotnull("emp_status_cd")
        & is_within_term(rules, as_of)
        & is_null_or_not_in("emp_grp_cd", [codes.NO_PAY_GROUP])
    )


def is_salaried() -> Column:
    """Return whether the annual salary is positive."""
    return col("anl_sal") > 0


def is_regular() -> Column:
    """Return whether the employee is not temporary, on call or on long-term disability."""
    return (col("temp_on_call") == "N") & (col("ltd") == "N")


def is_reportable() -> Column:
    """Return whether the employee is regular and active, as the official headcount requires."""
    return is_regular() & (col("emp_status_cd") == codes.ACTIVE)


def in_tenure_system() -> Column:
    """Return whether the employee is tenured or tenure-track; never null."""
    return null_to_false(col("status_cd").isin(*codes.TENURE_STATUSES))


def has_fixed_term_status() -> Column:
    """Return whether the academic status is null or fixed-term (outside any continuing system); never null."""
    return coalesce(col("status_cd").endswith(codes.FIXED_TERM_SUFFIX), lit(True))


def is_ranked_fixed_term() -> Column:
    """Return whether the appointment is fixed-term and has an academic rank."""
    return isnotnull("derived_rank_rev") & has_fixed_term_status()


def employee_category(rules: Rules) -> Column:
    """Return one of the six published categories, or null for classes outside the census."""
    is_fixed_term_faculty = is_ranked_fixed_term()
    if rules.fixed_term_faculty_codes is not None:
        is_fixed_term_faculty &= col("emp_cat_cd").isin(*rules.fixed_term_faculty_codes)
    academic_category = first_match(
        [
            (in_tenure_system(), codes.TENURE_SYSTEM),
            (is_fixed_term_faculty, codes.FIXED_TERM_FACULTY),
            (has_fixed_term_status(), codes.FIXED_TERM_STAFF),
        ],
        codes.CONTINUING_STAFF,
    )
    category_by_class = {
        codes.ACADEMIC_CLASS: academic_category,
        codes.STAFF_CLASS: codes.SUPPORT_STAFF,
        codes.GRADUATE_CLASS: codes.GRADUATE_ASSISTANT,
    }
    return first_match(
        (employee_class() == code, category)
        for code, category in category_by_class.items()
    )


def unit_codes(major_unit_col: str, department_col: str) -> dict[str, Column]:
    """Return the short and long forms of the published unit code; null if either part is null."""
    unit_code = concat(major_unit_col, department_col)
    return {"cuc": unit_code, "ncuc": concat(unit_code, lit("00"))}
