"""Validation of incoming cost distribution rows."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, lit

from musterbook.functions.logic import first_match, null_to_false
from musterbook.functions.measures import MONEY_TYPE, total
from musterbook.operators.intervals import is_valid_range
from musterbook.operators.joins import lookup_join, splittable_join
from musterbook.sources.extracts import Extracts
from musterbook.sources.layout import quoted
from musterbook.sources.schemas import APPOINTMENT_KEY
from musterbook.sources.scratch import materialize, resolve_output_folder
from musterbook.sources.yearly_table import YearlyTable

ACCEPTED = "accepted"

_SOURCE_TABLES = ("cost_distribution", "fund_master", "crosswalk")


def with_cost_outcome(
    df: DataFrame, fund_master: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Add an ``outcome`` column with the first check that each cost row fails, or 'accepted'."""
    funds_df = fund_master.select(
        "cyear", "fund", lit(True).alias("known_fund")
    ).distinct()
    appointments_df = crosswalk.select(
        *APPOINTMENT_KEY, lit(True).alias("known_appointment")
    ).distinct()
    failure_cases = [
        (~is_valid_range(), "inverted_dates"),
        (isnull("fund"), "missing_fund"),
        (isnull("known_fund"), "unknown_fund"),
        (isnull("known_appointment"), "unknown_pers_nbr"),
        (~null_to_false(col("wt_pct").between(0, 100)), "bad_percent"),
    ]
    joined_df = lookup_join(
        splittable_join(df, appointments_df, APPOINTMENT_KEY, "left"),
        funds_df,
        ["cyear", "fund"],
    )
    return joined_df.select(
        *map(quoted, df.columns), first_match(failure_cases, ACCEPTED).alias("outcome")
    )


def quarantine_cost_rows(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    years: Collection[int] | None = None,
) -> DataFrame:
    """Write valid cost rows to ``accepted_costs`` and invalid rows, with the reason, to ``quarantined_costs``.

    All source columns are preserved, including undeclared ones. Nothing is written if a table or column required
    by the checks is missing. Returns the stored row count and total amount per year and outcome.
    """
    extracts = Extracts(spark, source, years, as_stored=True)
    folder = resolve_output_folder(spark, target)
    extracts.require(_SOURCE_TABLES)
    layout = dict(extracts.table("cost_distribution").dtypes)
    accepted = YearlyTable(spark, f"{folder}/accepted_costs", layout)
    quarantined = YearlyTable(
        spark,
        f"{folder}/quarantined_costs",
        {**layout, "outcome": "string"},
        gather_years=True,
    )

    source_years = extracts.years_in("cost_distribution")
    validated_df = materialize(
        with_cost_outcome(*map(extracts.table, _SOURCE_TABLES)), "judged_costs"
    )
    accepted.replace_years(
        validated_df.filter(col("outcome") == ACCEPTED), source_years
    )
    quarantined.replace_years(
        validated_df.filter(col("outcome") != ACCEPTED), source_years
    )

    stored_df = (
        accepted.read()
        .withColumn("outcome", lit(ACCEPTED))
        .unionByName(quarantined.read())
    )
    return stored_df.groupBy("cyear", "outcome").agg(
        count("*").alias("row_count"),
        total("pymt_wage_typ_amt", MONEY_TYPE).alias("amount"),
    )
