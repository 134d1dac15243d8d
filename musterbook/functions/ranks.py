"""Academic rank, from 1 (instructor) to 4 (professor)."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, greatest, substring, when

from musterbook import codes
from musterbook.functions.logic import as_column, first_match, is_null_or_not_in
from musterbook.rules import Rules


def rank_from_code(code: Column | str) -> Column:
    """Extract the rank digit from a code such as 'FR03'; null for a malformed code."""
    return substring(code, 4, 1).try_cast("int")


def rank_from_job_title(title: Column | str) -> Column:
    """Derive the rank from a job title using case-insensitive pattern matching."""
    text = as_column(title)
    return first_match(
        (text.rlike(f"(?i){pattern}"), rank)
        for pattern, rank in codes.JOB_TITLE_RANK_PATTERNS
    )


def rank_from_assignment_name(name: Column | str) -> Column:
    """Derive the rank from an additional assignment's name, matching uppercase text only."""
    text = as_column(name)
    return first_match(
        (text.rlike(pattern), rank)
        for pattern, rank in codes.ASSIGNMENT_NAME_RANK_PATTERNS
    )


def conferred_rank() -> Column:
    """Return the rank conferred by an additional assignment: null for unranked types, 0 for a lecturer."""
    lecturer_rank = when(col("fas_asgn_nm").contains("LECTURER"), codes.LECTURER)
    return when(
        is_null_or_not_in("asgn_typ_cd", codes.UNRANKED_ASSIGNMENT_TYPES),
        coalesce("derived_rnk", lecturer_rank),
    )


def appointment_rank(rules: Rules) -> Column:
    """Resolve a single rank from the primary job (``fac_rnk``) and additional assignment (``derived_rnk_bc``)."""
    combine = greatest if rules.highest_rank_counts else coalesce
    overrides = (
        ((col("cyear") == year) & col("job_cd").isin(*job_codes), codes.PROFESSOR)
        for year, job_codes in codes.PROFESSOR_JOBS_BY_YEAR.items()
    )
    return first_match(overrides, combine("fac_rnk", "derived_rnk_bc"))


def reported_rank() -> Column:
    """Return the rank used for rank names and pay codes; unranked tenure-system faculty default to professor."""
    default_rank = when(col("status_cd").isin(*codes.TENURE_STATUSES), codes.PROFESSOR)
    return coalesce("derived_rank_rev", default_rank)
