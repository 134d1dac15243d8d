"""Report discrepancies between alternative definitions of the same attribute or metric."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    greatest,
    isnotnull,
    lit,
    when,
)

from musterbook import codes
from musterbook.functions.appointments import (
    is_census_eligible,
    in_tenure_system,
    is_ranked_fixed_term,
)
from musterbook.functions.logic import binary_flag
from musterbook.functions.measures import FTE_TYPE, total
from musterbook.operators.compare import compare_totals
from musterbook.operators.joins import splittable_join
from musterbook.operators.selection import filter_to_group_min, union_all
from musterbook.plans.additional import derive_slot_ranks
from musterbook.plans.census import Census
from musterbook.plans.funding import FUNDING_INPUTS, build_funded_positions
from musterbook.plans.positions import (
    CRITERIA_INPUTS,
    select_primary_positions,
    with_job_rank,
)
from musterbook.plans.records import get_assignments_with_jobs, with_status
from musterbook.publishing.publication import open_census
from musterbook.reports.academic import academic_positions
from musterbook.rules import CURRENT, LEGACY, Rules
from musterbook.session import map_concurrently
from musterbook.sources.extracts import Extracts
from musterbook.sources.schemas import APPOINTMENT_KEY, PERSON_KEY
from musterbook.sources.scratch import materialize


def rank_seq_vs_max(spark: SparkSession, source: str) -> DataFrame:
    """Return appointments whose rank by sequence (job rank, else first additional rank) is not their highest rank.

    Covers appointments with employed status within their agreed term, even if they have no pay or holder.
    """
    extracts = Extracts(spark, source)
    rules = replace(CURRENT, no_position_never_ends=False)
    assignments = with_status(get_assignments_with_jobs(extracts), extracts, rules)
    jobs = materialize(
        assignments.filter(is_census_eligible(rules)).select(
            *APPOINTMENT_KEY, "fac_rnk_cd", "job_ttl"
        ),
        "jobs",
    )
    primary_ranks = with_job_rank(jobs).select(
        *APPOINTMENT_KEY, col("fac_rnk").alias("primary_rank")
    )

    slot_ranks = derive_slot_ranks(extracts.snapshot("fas_assignment")).dropna(
        subset=["derived_rnk", "derived_rnk_bc"]
    )
    first_ranks = filter_to_group_min(slot_ranks, APPOINTMENT_KEY, "seq").select(
        *APPOINTMENT_KEY, "derived_rnk"
    )
    max_ranks = slot_ranks.groupBy(*APPOINTMENT_KEY).agg(
        F.max("derived_rnk").alias("highest_additional_rank")
    )
    return (
        splittable_join(
            splittable_join(primary_ranks, first_ranks, APPOINTMENT_KEY),
            max_ranks,
            APPOINTMENT_KEY,
        )
        .withColumnRenamed("derived_rnk", "first_additional_rank")
        .withColumn(
            "rank_by_sequence", coalesce("primary_rank", "first_additional_rank")
        )
        .withColumn("rank_by_max", greatest("primary_rank", "highest_additional_rank"))
        .filter(col("rank_by_sequence") != col("rank_by_max"))
    )


def fixed_term_definition_diff(spark: SparkSession, source: str) -> DataFrame:
    """Return academic appointments that are fixed-term faculty by status but not by category, or vice versa."""
    output_columns = [
        "pers_id",
        "pers_nbr",
        "emp_cat_cd",
        "status_cd",
        "derived_rank_rev",
        "employee_category",
    ]
    is_fixed_term_by_category = (
        isnotnull("derived_rank_rev")
        & col("emp_cat_cd").isin(*codes.COMPETING_FIXED_TERM_FACULTY_CODES)
        & ~in_tenure_system()
    )
    return (
        academic_positions(spark, source, *output_columns)
        .select("cyear", *output_columns)
        .withColumns(
            {
                "by_status": binary_flag(is_ranked_fixed_term()),
                "by_category": binary_flag(is_fixed_term_by_category),
            }
        )
        .filter(col("by_status") != col("by_category"))
    )


def primary_position_order_diff(spark: SparkSession, source: str) -> DataFrame:
    """Return people whose primary position changes when the selection criteria are applied in the legacy order."""
    census = Census(spark, source)
    positions = census.person_position_job(*CRITERIA_INPUTS)
    tenure_orgs = census.tenure_orgs()

    def select_primary(order: tuple[str, ...], suffix: str) -> DataFrame:
        selected = select_primary_positions(
            positions, tenure_orgs, replace(CURRENT, selection_order=order)
        ).filter("contested")
        return selected.select(*PERSON_KEY, "winner", "decided_by").toDF(
            *PERSON_KEY, f"pers_nbr{suffix}", f"deterfac{suffix}"
        )

    joined = select_primary(CURRENT.selection_order, "").join(
        select_primary(LEGACY.selection_order, "_old"), list(PERSON_KEY)
    )
    return joined.filter(~equal_null("pers_nbr", "pers_nbr_old"))


def new_hire_definition_diff(spark: SparkSession, source: str) -> DataFrame:
    """Count positions per year and category that are new hires by service date, by hire action, by both or neither."""
    group_keys = ["cyear", "employee_category"]
    is_new_by_service = col("new_hires") == 1
    is_new_by_action = col("new_hires_act") == 1
    return (
        open_census(spark, source)
        .person_position_job(*group_keys, "new_hires", "new_hires_act")
        .groupBy(*group_keys)
        .agg(
            count_if(is_new_by_service & is_new_by_action).alias("by_both"),
            count_if(is_new_by_service & ~is_new_by_action).alias("by_service_only"),
            count_if(~is_new_by_service & is_new_by_action).alias("by_action_only"),
            count_if(~is_new_by_service & ~is_new_by_action).alias("by_neither"),
        )
    )


def legacy_rules_impact(spark: SparkSession, source: str) -> DataFrame:
    """Compare key metrics under the current and legacy rules for each year and employee category.

    Use this to explain a step change in a time series that spans publications under both sets of rules.
    """
    keys = ["cyear", "employee_category"]
    measures = ["positions", "reported_people", "funded_fte", "general_fund_fte"]
    fund_shares = materialize(Census(spark, source).fund_shares(), "fund_shares")

    def compute_metrics(rules: Rules) -> DataFrame:
        census = Census(spark, source, rules=rules)
        positions = census.person_position_job(*FUNDING_INPUTS, "ipeds_flag")
        headcount = count_distinct(when(col("ipeds_flag") == "Y", col("pers_id")))
        counts = positions.groupBy(*keys).agg(
            count("*").alias("positions"), headcount.alias("reported_people")
        )
        fte_totals = (
            build_funded_positions(fund_shares, positions, census.hierarchy, rules)
            .groupBy(*keys)
            .agg(
                total("fte_funding_derived", FTE_TYPE).alias("funded_fte"),
                total("gffte", FTE_TYPE).alias("general_fund_fte"),
            )
        )
        return union_all([counts, fte_totals]).unpivot(
            keys, measures, "measure", "value"
        )

    comparison = compare_totals(
        *map_concurrently(spark, compute_metrics, [CURRENT, LEGACY]),
        [*keys, "measure"],
        ["value"],
    )
    current, legacy = (
        coalesce(column, lit(0)).cast(FTE_TYPE) for column in ("value_new", "value_old")
    )
    return comparison.select(
        *keys,
        "measure",
        current.alias("current_value"),
        legacy.alias("legacy_value"),
        (current - legacy).cast(FTE_TYPE).alias("difference"),
    )
