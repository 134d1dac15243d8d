"""Intermediate pipeline steps exposed as standalone jobs, for tracing how a published value was derived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import equal_null, lit

from musterbook import codes
from musterbook.functions.demographics import DEMOGRAPHIC_COLUMNS, demographic_columns
from musterbook.operators.joins import splittable_join
from musterbook.plans import additional, positions
from musterbook.plans.census import Census
from musterbook.plans.hierarchy import (
    get_level_placements,
    merge_hierarchy_sources,
    with_placement,
)
from musterbook.plans.layouts import PLACEMENT, POSITION_STAR
from musterbook.plans.records import (
    build_appointment_records,
    derive_appointment_statuses,
    get_highest_certificates,
    with_person,
)
from musterbook.rules import CURRENT
from musterbook.sources.extracts import Extracts
from musterbook.sources.schemas import APPOINTMENT_KEY, PERSON_KEY
from musterbook.sources.scratch import materialize, resolve_output_folder
from musterbook.sources.yearly_table import write_report

_TRACED_COLUMNS = (
    "cyear",
    "pers_id",
    "pers_nbr",
    "start_date",
    "job_cd",
    "job_ttl",
    "org_cd",
    "emp_cat_cd",
    "fac_rnk_cd",
    "status_cd",
    "emp_status_cd",
    "ltd",
    "prim_asgn_end_date",
    "pay_scale_lvl_cd",
    "capc_util_lvl",
    "anl_sal",
    "emp_cat_cd_1",
    "temp_on_call",
)


def employment_status(spark: SparkSession, source: str) -> DataFrame:
    """Return each appointment's census-date status, summer-hire flag and disability flag."""
    return derive_appointment_statuses(
        Extracts(spark, source).table("personnel_action"), CURRENT
    )


def highest_degree(spark: SparkSession, source: str) -> DataFrame:
    """Return each person's highest certificate per extract and its published degree code."""
    return get_highest_certificates(Extracts(spark, source).table("education"))


def person_demographics(spark: SparkSession, source: str) -> DataFrame:
    """Return each person's age, citizenship, gender, ethnicity and names in their published format."""
    people = Extracts(spark, source).snapshot("person")
    return people.withColumns(demographic_columns(CURRENT)).select(
        *PERSON_KEY, *DEMOGRAPHIC_COLUMNS
    )


def position_star(spark: SparkSession, source: str) -> DataFrame:
    """Return effective assignments joined to person, job, pay, status and degree, before any census filter."""
    extracts = Extracts(spark, source)
    return with_person(build_appointment_records(extracts, CURRENT), extracts).select(
        *POSITION_STAR
    )


def census_population(spark: SparkSession, source: str) -> DataFrame:
    """Return the census appointments with each holder's total working time per employee class."""
    census = Census(spark, source)
    records = with_person(census.population(), census.extracts).select(
        *_TRACED_COLUMNS, "eeo_1", "new_hires"
    )
    materialized = materialize(records, "population")
    class_totals = positions.compute_class_totals(
        materialized.withColumn("copies", lit(1))
    )
    return positions.with_working_time(materialized, class_totals).select(
        *_TRACED_COLUMNS, "cul", "eeo_1", "new_hires"
    )


def additional_ranks(spark: SparkSession, source: str) -> DataFrame:
    """Return each effective additional assignment with its stated and conferred ranks."""
    return additional.derive_slot_ranks(
        Extracts(spark, source).snapshot("fas_assignment")
    )


def faculty_rank(spark: SparkSession, source: str) -> DataFrame:
    """Return each census appointment's rank from its job, falling back to its first ranked additional assignment."""
    census = Census(spark, source)
    records = positions.with_additional_rank(
        census.population(), census.additional_ranks
    )
    materialized = materialize(
        with_person(records, census.extracts).select(
            *_TRACED_COLUMNS, "derived_rnk_bc"
        ),
        "population",
    )
    ranked = positions.with_rank_and_category(materialized, CURRENT)
    return ranked.select(
        *_TRACED_COLUMNS, "fac_rnk", "derived_rnk_bc", "derived_rank_rev", "rank_name"
    )


def org_hierarchy(
    spark: SparkSession, source: str, distinct: bool = False
) -> DataFrame:
    """Return each org's department and major unit per year from ``org_level``, falling back to the org master.

    Exact duplicates in a source are kept unless ``distinct`` is set. Conflicting rows are always kept.
    """
    extracts = Extracts(spark, source)
    return merge_hierarchy_sources(
        extracts.table("org_level"), extracts.table("org_master"), distinct
    )


def classified_positions(spark: SparkSession, source: str) -> DataFrame:
    """Return each census appointment's owning unit and employee category."""
    return Census(spark, source).person_position_job(
        *_TRACED_COLUMNS, "derived_rank_rev", *PLACEMENT, "employee_category"
    )


def primary_position(spark: SparkSession, source: str) -> DataFrame:
    """Return each person's positions with the primary position flag and the deciding criterion."""
    return Census(spark, source).person_position_job(
        *PERSON_KEY,
        "pers_nbr",
        "emp_cat_cd_1",
        "fac_staff",
        "pos_num",
        "deterfac",
        "fac_staf_pos_flag",
        "ipeds_flag",
    )


def primary_position_candidates(spark: SparkSession, source: str) -> DataFrame:
    """Return each candidate's criterion values and selection result, for people with multiple candidate positions."""
    census = Census(spark, source)
    census_positions = census.person_position_job(*positions.CRITERIA_INPUTS)
    tenure_orgs = census.tenure_orgs()
    criterion_columns = (
        criterion.value.alias(criterion.name.lower())
        for criterion in positions.selection_criteria(CURRENT)
    )
    candidates = positions.selection_candidates(census_positions, tenure_orgs).select(
        *PERSON_KEY, *criterion_columns
    )
    contested_selections = positions.select_primary_positions(
        census_positions, tenure_orgs, CURRENT
    ).filter("contested")
    return splittable_join(candidates, contested_selections, PERSON_KEY).select(
        *candidates.columns,
        equal_null("pers_nbr", "winner").alias("chosen"),
        "decided_by",
    )


def fund_shares(spark: SparkSession, source: str) -> DataFrame:
    """Return each paid appointment's census-date funding per fund, with the fund's share of total pay."""
    return Census(spark, source).fund_shares()


def assignment_slots_long(spark: SparkSession, source: str) -> DataFrame:
    """Unpivot the full history of additional assignments to one row per populated slot."""
    return additional.unpivot_slots(Extracts(spark, source).table("fas_assignment"))


def reporting_line_entries(extracts: Extracts) -> DataFrame:
    """Return every org referenced by an additional assignment, with its units in the reporting-line hierarchy."""
    reporting_hierarchy = get_level_placements(
        extracts.table("org_level"), codes.REPORTING_LINE_STRUCTURE
    )
    unit_columns = ["mau_code", "dept_code"]
    entries = with_placement(
        additional.unpivot_org_columns(extracts.table("fas_assignment")),
        reporting_hierarchy,
        "org_cd",
        unit_columns,
    )
    return entries.select(
        *APPOINTMENT_KEY,
        "start_date",
        "end_date",
        "org_column",
        "asgngrp",
        "seq",
        "org_cd",
        *unit_columns,
    )


def assignment_orgs_long(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Unpivot the org columns of all additional assignments and join them to the reporting-line hierarchy.

    Also writes the count of populated values per org column to ``org_column_usage`` under ``target``.
    """
    extracts = Extracts(spark, source)
    usage_counts = (
        additional.unpivot_org_columns(extracts.table("fas_assignment"))
        .groupBy("org_column", "seq", "asgngrp")
        .count()
    )
    write_report(
        usage_counts.withColumnRenamed("count", "entries"),
        f"{resolve_output_folder(spark, target)}/org_column_usage",
    )
    return reporting_line_entries(extracts)
