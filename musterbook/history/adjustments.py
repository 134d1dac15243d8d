"""Adjusting entries for months that were booked before late funding entries and corrections arrived."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last_day, lit, make_date, when

from musterbook.functions.dates import extract_year_date
from musterbook.functions.funds import amount_days, monthly_charge
from musterbook.functions.logic import first_match
from musterbook.functions.measures import MONEY_TYPE
from musterbook.operators.grouping import aggregate_in_chunks
from musterbook.operators.joins import splittable_join
from musterbook.operators.reshape import unpivot_groups
from musterbook.sources.extracts import Extracts, filter_booked_costs
from musterbook.sources.schemas import APPOINTMENT_KEY
from musterbook.sources.scratch import materialize

# Months of the extract year that are already closed when the extract is taken.
BOOKED_MONTHS = range(1, 10)


def retroactive_fund_adjustments(spark: SparkSession, source: str) -> DataFrame:
    """Compute the charge or credit per fund and appointment for months restated by the next extract.

    Covers January to September of each year for which the next year's extract exists. ``kind`` classifies all of an
    appointment's entries for the month: transfer if they net to zero, otherwise charge, credit or mixed.
    """
    extracts = Extracts(spark, source)
    years = extracts.years_in("cost_distribution")
    restated_df = _find_restated_months(
        extracts.table("cost_distribution"),
        [year for year in years if year + 1 in years],
    )
    entries_df = materialize(restated_df, "adjustments")

    month_key = [*APPOINTMENT_KEY, "month_start"]
    net_amount = F.sum("adjustment")
    min_amount = F.min("adjustment")
    max_amount = F.max("adjustment")
    kind = first_match(
        [
            (net_amount == 0, "transfer"),
            (min_amount > 0, "charge"),
            (max_amount < 0, "credit"),
        ],
        "mixed",
    )
    return splittable_join(
        entries_df, entries_df.groupBy(*month_key).agg(kind.alias("kind")), month_key
    )


def _find_restated_months(costs_df: DataFrame, years: list[int]) -> DataFrame:
    """Return monthly charges per appointment and fund in ``years`` that differ between consecutive extracts.

    Each row is booked in its own year and restates the previous year, so one scan covers both sides. Months are
    unpivoted only after aggregation, to avoid exploding the largest table by the number of months.
    """
    year_projections = {
        False: {"cyear": col("cyear")},
        True: {"cyear": col("cyear") - 1},
    }
    booked_df = filter_booked_costs(costs_df).dropna(subset="pymt_wage_typ_amt")
    lines_df = unpivot_groups(
        booked_df, booked_df.drop("cyear").columns, "restates", year_projections
    ).filter(
        col("cyear").isin(years)
        & (col("end_date") >= extract_year_date(BOOKED_MONTHS[0], 1))
        & (col("start_date") <= last_day(extract_year_date(BOOKED_MONTHS[-1], 1)))
    )
    side_filters = {"booked": ~col("restates"), "restated": col("restates")}

    def sum_charges(side: str, month: int) -> Column:
        month_start = extract_year_date(month, 1)
        return monthly_charge(
            F.sum(when(side_filters[side], amount_days(month_start))), month_start
        )

    charge_aggs = (
        sum_charges(side, month).alias(f"{side}_{month}")
        for month in BOOKED_MONTHS
        for side in side_filters
    )
    fund_totals_df = aggregate_in_chunks(
        lines_df, [*APPOINTMENT_KEY, "fund"], *charge_aggs
    )
    columns_by_month = {
        month: {side: f"{side}_{month}" for side in side_filters}
        for month in BOOKED_MONTHS
    }
    return (
        unpivot_groups(
            fund_totals_df, [*APPOINTMENT_KEY, "fund"], "month", columns_by_month
        )
        .filter(col("booked") != col("restated"))
        .select(
            *APPOINTMENT_KEY,
            "fund",
            make_date("cyear", "month", lit(1)).alias("month_start"),
            *side_filters,
            (col("restated") - col("booked")).cast(MONEY_TYPE).alias("adjustment"),
        )
    )
