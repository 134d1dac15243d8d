"""Bridge (waterfall) reports that break the difference between two totals into components that sum exactly."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    first,
    isnull,
    lit,
    struct,
    when,
)

from musterbook.functions.appointments import is_salaried
from musterbook.functions.logic import all_of, first_match, null_to_false
from musterbook.functions.measures import (
    FTE_TYPE,
    MONEY_TYPE,
    percent_to_fraction,
    total,
    sum_if,
)
from musterbook.operators.joins import splittable_join
from musterbook.operators.reshape import unpivot_groups
from musterbook.operators.selection import top_per_group, union_all
from musterbook.plans.census import Census
from musterbook.plans.funding import FUNDING_INPUTS
from musterbook.publishing.publication import open_census
from musterbook.sources.schemas import APPOINTMENT_KEY
from musterbook.sources.scratch import materialize

_CATEGORY_KEY = ("cyear", "employee_category")
_APPOINTED_FTE_COMPONENTS = (
    "temp_or_on_call",
    "on_disability",
    "unsalaried",
    "unfunded",
    "funded",
)
_DROPPED_FTE_COMPONENTS = ("no_person", "no_unit")
_ACADEMIC_ALL_FUNDS = ("gaaffte", "tsaffte", "oraffte", "csaffte", "ftsaffte")


def published_fte_bridge(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile appointed FTE to the FTE in the two tables by fund and unit, per year and employee category.

    Appointed FTE splits into ``funded`` and four components excluded from the funding table. ``weighting_gap`` is
    ``distributed`` minus ``funded``, caused by duplicate rows and funding percentages that do not sum to 100. Lines
    with no person or paying unit are then dropped, and the remainder is ``published``.
    """
    census = Census(spark, source)
    census.stored["person_position_job"] = census.person_position_job(*FUNDING_INPUTS)
    census.store_fund_shares()
    census.stored["cost_fund_distribution"] = materialize(
        census.cost_fund_distribution(), "funding"
    )

    funded_appointments = (
        census.fund_shares()
        .select(*APPOINTMENT_KEY, lit(True).alias("has_shares"))
        .distinct()
    )
    appointed_component = first_match(
        [
            (col("temp_on_call") == "Y", "temp_or_on_call"),
            (col("ltd") == "Y", "on_disability"),
            (~null_to_false(is_salaried()), "unsalaried"),
            (isnull("has_shares"), "unfunded"),
        ],
        "funded",
    )
    is_missing_unit = isnull("mau_code_pay") | isnull("dept_code_pay")
    distributed_component = first_match(
        [(isnull("pers_id"), "no_person"), (is_missing_unit, "no_unit")], "complete"
    )

    def select_component_fte(
        df: DataFrame, component: Column, fte: Column
    ) -> DataFrame:
        return df.select(
            *_CATEGORY_KEY, component.alias("part"), fte.cast(FTE_TYPE).alias("fte")
        )

    def sum_fte(*components: str) -> Column:
        return sum_if(col("part").isin(*components), "fte", FTE_TYPE)

    positions = splittable_join(
        census.person_position_job(), funded_appointments, APPOINTMENT_KEY, "left"
    )
    published_component = lit("published")
    component_dfs = [
        select_component_fte(
            positions, appointed_component, percent_to_fraction("capc_util_lvl")
        ),
        select_component_fte(
            census.cost_fund_distribution(),
            distributed_component,
            col("fte_funding_derived"),
        ),
        select_component_fte(
            census.table("academic_fte_by_fund_unit"),
            published_component,
            sum(map(col, _ACADEMIC_ALL_FUNDS)),
        ),
        select_component_fte(
            census.table("nonacademic_fte_by_fund_unit"),
            published_component,
            col("fyaffte"),
        ),
    ]
    distributed_fte = sum_fte(*_DROPPED_FTE_COMPONENTS, "complete")
    return (
        union_all(component_dfs)
        .groupBy(*_CATEGORY_KEY)
        .agg(
            sum_fte(*_APPOINTED_FTE_COMPONENTS).alias("appointed"),
            *(
                sum_fte(component).alias(component)
                for component in _APPOINTED_FTE_COMPONENTS
            ),
            (distributed_fte - sum_fte("funded")).cast(FTE_TYPE).alias("weighting_gap"),
            distributed_fte.alias("distributed"),
            *(
                sum_fte(component).alias(component)
                for component in (*_DROPPED_FTE_COMPONENTS, "published")
            ),
        )
    )


def payroll_change_bridge(spark: SparkSession, source: str) -> DataFrame:
    """Break down the change in each major unit's total salary between consecutive censuses.

    The components are entries, exits, transfers between units at the previous salary, working time changes at the
    previous rate, and rate changes. Appointments with multiple rows are deduplicated to the highest-paid row.
    """
    term_cols = ["mau_code", "anl_sal", "capc_util_lvl"]
    positions = open_census(spark, source).person_position_job(
        *APPOINTMENT_KEY, *term_cols
    )
    dedup_order = [desc("anl_sal"), desc("capc_util_lvl"), asc_nulls_last("mau_code")]
    deduplicated_df = top_per_group(
        positions.filter(is_salaried() & (col("capc_util_lvl") > 0)),
        APPOINTMENT_KEY,
        dedup_order,
        1,
    )

    # Each row feeds its own year's closing balance (vs. the previous year) and the next year's opening balance (vs. that year).
    appointment_window = Window.partitionBy("pers_nbr").orderBy("cyear")
    adjacent_windows = {
        "before": appointment_window.rangeBetween(-1, -1),
        "after": appointment_window.rangeBetween(1, 1),
    }
    adjacent_years_df = deduplicated_df.withColumns(
        {
            name: first(struct(*term_cols)).over(window)
            for name, window in adjacent_windows.items()
        }
    )
    salary = col("anl_sal")
    prev_terms = col("before")
    next_terms = col("after")
    time_change = col("capc_util_lvl") - prev_terms["capc_util_lvl"]
    time_effect = F.round(
        prev_terms["anl_sal"] * time_change / prev_terms["capc_util_lvl"], 2
    )

    def is_different_unit(adjacent_terms: Column) -> Column:
        return adjacent_terms.isNotNull() & ~adjacent_terms["mau_code"].eqNullSafe(
            col("mau_code")
        )

    components = {
        "opening": (1, salary),
        "entries": (0, when(prev_terms.isNull(), salary)),
        "exits": (1, when(next_terms.isNull(), salary)),
        "moved_in": (0, when(is_different_unit(prev_terms), prev_terms["anl_sal"])),
        "moved_out": (1, when(is_different_unit(next_terms), salary)),
        "time_effect": (0, time_effect),
        "rate_effect": (0, salary - prev_terms["anl_sal"] - time_effect),
        "closing": (0, salary),
    }
    cols_by_year_offset = {
        year_offset: {
            name: (amount if offset == year_offset else lit(0)).cast(MONEY_TYPE)
            for name, (offset, amount) in components.items()
        }
        for year_offset in (0, 1)
    }
    bridge_df = (
        unpivot_groups(
            adjacent_years_df, ["cyear", "mau_code"], "years_later", cols_by_year_offset
        )
        .groupBy((col("cyear") + col("years_later")).alias("cyear"), "mau_code")
        .agg(*(total(name, MONEY_TYPE).alias(name) for name in components))
    )
    has_both_censuses = all_of(
        F.sum(balance).over(Window.partitionBy("cyear")) > 0
        for balance in ("opening", "closing")
    )
    return (
        bridge_df.withColumn("observed", has_both_censuses)
        .filter("observed")
        .drop("observed")
    )
