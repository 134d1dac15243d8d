"""Reports on workforce funding by fund and paying unit."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count_distinct,
    desc,
    greatest,
    grouping,
    least,
)

from musterbook.functions.dates import extract_year_date
from musterbook.functions.funds import amount_days, fte_by_source, monthly_charge
from musterbook.functions.logic import first_match
from musterbook.functions.measures import FTE_TYPE, MONEY_TYPE, safe_divide, total
from musterbook.operators.grouping import aggregate_in_chunks
from musterbook.operators.reshape import unpivot_groups
from musterbook.operators.selection import top_per_group
from musterbook.plans.census import Census
from musterbook.plans.funding import fte_by_fund_unit, is_support_staff
from musterbook.plans.layouts import ACADEMIC_FTE_MEASURES, STAFF_FTE_MEASURES
from musterbook.publishing.publication import open_census
from musterbook.sources.extracts import Extracts, filter_booked_costs


def staff_fte_by_fund_source(spark: SparkSession, source: str) -> DataFrame:
    """Sum yearly support staff FTE, in total and for general, restricted, designated, auxiliary and other funds."""
    staff = (
        open_census(spark, source).cost_fund_distribution().filter(is_support_staff())
    )
    return staff.groupBy("cyear").agg(
        *(total(fte, FTE_TYPE).alias(name) for name, fte in fte_by_source().items())
    )


def yearly_fte_totals(spark: SparkSession, source: str) -> DataFrame:
    """Return yearly totals of the fifteen FTE measures published in the two tables by fund and unit."""
    fund_unit_fte = fte_by_fund_unit(
        open_census(spark, source).cost_fund_distribution()
    )
    measures = (*ACADEMIC_FTE_MEASURES, *STAFF_FTE_MEASURES)
    return fund_unit_fte.groupBy("cyear").agg(
        *(total(measure, FTE_TYPE).alias(measure) for measure in measures)
    )


def unit_fte_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up headcount, funded FTE and pay to the paying department, major unit and institution levels."""
    unit_key = ["cyear", "mau_code_pay", "dept_code_pay"]
    person_totals = (
        open_census(spark, source)
        .cost_fund_distribution()
        .groupBy(*unit_key, "pers_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("fte_funding_derived", "gffte", "pymt_wage_typ_amt")
            )
        )
    )
    unit_level = first_match(
        [
            (grouping("mau_code_pay") == 1, "all"),
            (grouping("dept_code_pay") == 1, "mau"),
        ],
        "dept",
    )
    return (
        person_totals.groupingSets([unit_key, unit_key[:2], unit_key[:1]], *unit_key)
        .agg(
            unit_level.alias("unit_level"),
            count_distinct("pers_id").alias("people"),
            total("fte_funding_derived", FTE_TYPE).alias("fte"),
            total("gffte", FTE_TYPE).alias("general_fund_fte"),
            total("pymt_wage_typ_amt", MONEY_TYPE).alias("amount"),
        )
        .select(
            "cyear",
            "unit_level",
            "mau_code_pay",
            "dept_code_pay",
            "people",
            "fte",
            "general_fund_fte",
            "amount",
        )
    )


def cross_unit_funding(spark: SparkSession, source: str) -> DataFrame:
    """Return the FTE that each major unit funds in other units, and the net FTE for each pair of units."""
    flows = (
        open_census(spark, source)
        .cost_fund_distribution()
        .withColumnsRenamed({"mau_code_pay": "payer_mau", "mau_code": "owner_mau"})
        .filter(col("payer_mau") != col("owner_mau"))
        .groupBy("cyear", "payer_mau", "owner_mau")
        .agg(
            count_distinct("pers_nbr").alias("positions"),
            total("fte_funding_derived", FTE_TYPE).alias("fte"),
            total("pymt_wage_typ_amt", MONEY_TYPE).alias("amount"),
        )
    )
    unit_pair_window = Window.partitionBy(
        "cyear", least("payer_mau", "owner_mau"), greatest("payer_mau", "owner_mau")
    )
    reverse_fte = F.sum("fte").over(unit_pair_window) - col("fte")
    return flows.withColumn("net_fte", (col("fte") - reverse_fte).cast(FTE_TYPE))


def top_funds_per_unit(spark: SparkSession, source: str, count: int = 5) -> DataFrame:
    """Return the top ``count`` funds by pay amount for each paying org, with their share of the org's total."""
    org_key = ["cyear", "org_cd_pay"]
    fund_totals = (
        Census(spark, source)
        .fund_shares()
        .groupBy(*org_key, "fund")
        .agg(
            total("pymt_wage_typ_amt", MONEY_TYPE).alias("amount"),
            count_distinct("pers_nbr").alias("positions"),
        )
        .withColumn(
            "share",
            safe_divide("amount", F.sum("amount").over(Window.partitionBy(*org_key))),
        )
    )
    top_funds = top_per_group(fund_totals, org_key, [desc("amount"), "fund"], count)
    return top_funds.select(*org_key, "place", "fund", "amount", "positions", "share")


def fiscal_year_fund_cost(spark: SparkSession, source: str) -> DataFrame:
    """Return each fund's monthly cost, prorated by effective days, and appointment count for the last closed fiscal year.

    Months stay in wide format until the final unpivot to avoid a 12x row explosion on the largest table.
    Amounts are summed as amount times days, then divided and rounded to cents only once.
    """
    fiscal_year_start = col("opening")
    months = range(12)
    cost_lines = (
        filter_booked_costs(Extracts(spark, source).table("cost_distribution"))
        .withColumn("opening", extract_year_date(7, 1, years_later=-1))
        .filter(
            (col("end_date") >= fiscal_year_start)
            & (col("start_date") < extract_year_date(7, 1))
        )
    )
    charge_aggs = (
        F.sum(amount_days(add_months(fiscal_year_start, month))).alias(
            f"charge_{month}"
        )
        for month in months
    )
    fund_totals = (
        aggregate_in_chunks(
            cost_lines, ["cyear", "opening", "fund", "pers_nbr"], *charge_aggs
        )
        .groupBy("cyear", "opening", "fund")
        .agg(
            *(F.sum(f"charge_{month}").alias(f"charge_{month}") for month in months),
            *(
                F.count(f"charge_{month}").alias(f"positions_{month}")
                for month in months
            ),
        )
    )
    cols_by_month = {
        month: {"charge": f"charge_{month}", "positions": f"positions_{month}"}
        for month in months
    }
    month_start = add_months(fiscal_year_start, col("month"))
    cost = monthly_charge(col("charge"), month_start)
    return (
        unpivot_groups(
            fund_totals, ["cyear", "opening", "fund"], "month", cols_by_month
        )
        .filter(col("positions") > 0)
        .select(
            "cyear",
            "fund",
            month_start.alias("month_start"),
            cost.alias("cost"),
            "positions",
        )
    )
