"""Assemble each appointment's census-date record from the source tables.

No source has a unique key. When a key has multiple effective rows, the joins keep every combination;
``quality.sources.duplicate_key_report`` lists those keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode_outer,
    isnotnull,
    lit,
    substring,
    when,
)

from musterbook import codes
from musterbook.functions.appointments import employee_class
from musterbook.functions.dates import (
    census_date,
    is_effective_on,
    nullify_sentinel_date,
    extract_year_date,
)
from musterbook.functions.logic import (
    first_match,
    null_to_false,
    binary_flag,
    recode,
    yes_no_flag,
)
from musterbook.operators.joins import (
    skew_safe_join,
    lookup_join,
    splittable_join,
    repartition_if_small,
)
from musterbook.operators.selection import union_all
from musterbook.plans import layouts
from musterbook.rules import Rules
from musterbook.sources.extracts import Extracts, filter_base_salaries
from musterbook.sources.schemas import APPOINTMENT_KEY, AUDIT_COLUMNS, PERSON_KEY

# An appointment with no personnel actions defaults to not on disability and not a new hire.
_NO_ACTION_DEFAULTS = {"ltd": "N", "new_hires_act": 0}


def derive_appointment_statuses(
    actions: DataFrame, rules: Rules, as_of_date: Column | None = None
) -> DataFrame:
    """Derive the census status, summer-hire flag and long-term disability flag in one pass over the actions.

    Returns one row per appointment and active or on-leave status effective on ``as_of_date``, or one row
    with a null status if there is none. The two flags always use the regular census date, which is also
    the default for ``as_of_date``.
    """
    action_type = col("actn_typ_cd")
    status = col("emp_status_cd")
    start_date = col("start_date")
    is_on_leave = status == codes.ON_LEAVE
    is_active = status == codes.ACTIVE
    is_effective = is_effective_on(census_date() if as_of_date is None else as_of_date)
    is_summer_hire = (
        (action_type == codes.HIRE_ACTION)
        & (is_on_leave | is_active)
        & start_date.between(extract_year_date(7, 1), extract_year_date(9, 30))
    )
    is_disability_leave = (
        (action_type == codes.LEAVE_ACTION)
        & is_on_leave
        & col("cust_status_cd").isin(*codes.DISABILITY_REASONS)
    )
    last_disability_date = F.max(when(is_disability_leave, start_date))
    action_summary = actions.groupBy(*APPOINTMENT_KEY).agg(
        bool_or(is_effective & is_on_leave).alias("on_leave"),
        bool_or(is_effective & is_active).alias("active"),
        F.max(binary_flag(is_summer_hire)).alias("new_hires_act"),
        when(last_disability_date <= census_date(), last_disability_date).alias(
            "max_actn_dt"
        ),
        F.max(when(is_active, start_date)).alias("max_active_date"),
    )

    statuses = first_match(
        [
            (col("on_leave") & col("active"), lit([codes.ON_LEAVE, codes.ACTIVE])),
            (col("on_leave"), lit([codes.ON_LEAVE])),
            (col("active"), lit([codes.ACTIVE])),
        ]
    )
    is_on_disability = isnotnull("max_actn_dt")
    if rules.return_ends_disability:
        is_on_disability &= ~null_to_false(col("max_active_date") > col("max_actn_dt"))
    return action_summary.select(
        *APPOINTMENT_KEY,
        explode_outer(statuses).alias("emp_status_cd"),
        "new_hires_act",
        "max_actn_dt",
        "max_active_date",
        yes_no_flag(is_on_disability).alias("ltd"),
    )


def get_highest_certificates(education: DataFrame) -> DataFrame:
    """Return each person's lexicographically highest certificate code and its degree code."""
    certificates = education.groupBy(*PERSON_KEY).agg(F.max("cert_cd").alias("cert_cd"))
    return certificates.withColumn("degree", recode("cert_cd", codes.DEGREES))


def clean_assignments(assignments: DataFrame) -> DataFrame:
    """Drop audit columns and replace the open-ended sentinel in ``prim_asgn_end_date`` with null."""
    assignment_end_date = nullify_sentinel_date(
        "prim_asgn_end_date", codes.OPEN_END.year
    )
    return assignments.drop(*AUDIT_COLUMNS).withColumn(
        "prim_asgn_end_date", assignment_end_date
    )


def get_assignments_with_jobs(extracts: Extracts) -> DataFrame:
    """Join effective assignments to the job catalog, dropping unmatched rows before any shuffle."""
    return _with_job(
        clean_assignments(extracts.snapshot("primary_assignment")), extracts
    )


def with_status(records: DataFrame, extracts: Extracts, rules: Rules) -> DataFrame:
    """Add the status columns from ``derive_appointment_statuses``."""
    return splittable_join(
        records, _load_statuses(extracts, rules), APPOINTMENT_KEY, "left"
    ).fillna(_NO_ACTION_DEFAULTS)


def with_status_name(records: DataFrame, extracts: Extracts) -> DataFrame:
    """Add ``emp_status_nm`` from the effective actions, producing one row per distinct name for a record's status."""
    status_names = (
        extracts.snapshot("personnel_action")
        .select(*APPOINTMENT_KEY, "emp_status_cd", "emp_status_nm")
        .distinct()
    )
    return skew_safe_join(
        records, status_names, APPOINTMENT_KEY, also_on=["emp_status_cd"]
    )


def build_appointment_records(extracts: Extracts, rules: Rules) -> DataFrame:
    """Return effective assignments that have a holder, base salary and job, with all appointment-level attributes."""
    joined_parts = (
        (_join_in_buckets if part.is_bucketed else _join_by_shuffle)(part, rules)
        for part in extracts.parts()
    )
    return union_all(joined_parts).withColumns(
        {
            "emp_cat_cd_1": employee_class(),
            "temp_on_call": yes_no_flag(
                col("emp_sgrp_cd").isin(*codes.TEMPORARY_SUBGROUPS)
            ),
            "eeo_1": substring("eeo_cd", 1, 1),
            "new_hires": binary_flag(
                col("cont_svc_date").between(census_date(-1), census_date())
            ),
        }
    )


def with_person(records: DataFrame, extracts: Extracts) -> DataFrame:
    """Add the appointment holder's personal details and highest degree, where available."""
    return with_degree(with_personal_details(records, extracts), extracts)


def with_personal_details(records: DataFrame, extracts: Extracts) -> DataFrame:
    """Add the appointment holder's personal details, producing one row per effective person row."""
    return skew_safe_join(
        records,
        extracts.snapshot("person").select(*PERSON_KEY, *layouts.PERSON_ATTRIBUTES),
        PERSON_KEY,
    )


def with_degree(records: DataFrame, extracts: Extracts) -> DataFrame:
    """Add the appointment holder's certificate and degree codes from ``get_highest_certificates``."""
    return splittable_join(
        records,
        get_highest_certificates(extracts.table("education")),
        PERSON_KEY,
        "left",
    )


def repeated_people(extracts: Extracts) -> DataFrame:
    """Return the duplicate person keys that cause fan-out in ``with_person``, with their ``person_rows`` count."""
    counts = (
        extracts.snapshot("person")
        .groupBy(*PERSON_KEY)
        .agg(count("*").cast("int").alias("person_rows"))
    )
    return counts.filter("person_rows > 1")


def _join_by_shuffle(extracts: Extracts, rules: Rules) -> DataFrame:
    assignments_with_pay = splittable_join(
        get_assignments_with_jobs(extracts), _load_salaries(extracts), APPOINTMENT_KEY
    )
    records = skew_safe_join(
        assignments_with_pay, extracts.snapshot("crosswalk"), APPOINTMENT_KEY, "inner"
    )
    return with_status(
        repartition_if_small(records, extracts.table("primary_assignment")),
        extracts,
        rules,
    )


def _join_in_buckets(extracts: Extracts, rules: Rules) -> DataFrame:
    """Join bucketed sources. The job catalog is joined last because it forces a shuffle if too large to broadcast."""
    join_keys = list(APPOINTMENT_KEY)
    records = (
        clean_assignments(extracts.snapshot("primary_assignment"))
        .join(_load_salaries(extracts), join_keys)
        .join(extracts.snapshot("crosswalk"), join_keys)
        .join(_load_statuses(extracts, rules), join_keys, "left")
    )
    return _with_job(records.fillna(_NO_ACTION_DEFAULTS), extracts)


def _with_job(assignments: DataFrame, extracts: Extracts) -> DataFrame:
    jobs = extracts.snapshot("job_catalog").select(
        "cyear", "job_cd", *layouts.JOB_ATTRIBUTES
    )
    return lookup_join(assignments, jobs, ["cyear", "job_cd"], "inner")


def _load_salaries(extracts: Extracts) -> DataFrame:
    return filter_base_salaries(extracts.snapshot("base_pay")).select(
        *APPOINTMENT_KEY, *layouts.PAY_ATTRIBUTES
    )


def _load_statuses(extracts: Extracts, rules: Rules) -> DataFrame:
    return derive_appointment_statuses(
        extracts.table("personnel_action"), rules, extracts.as_of()
    )
