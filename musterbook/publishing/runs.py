"""Publish the seven census tables together. Each run returns row and person counts per stored table and year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from musterbook.plans.census import Census
from musterbook.publishing.editions import publish_census
from musterbook.rules import CURRENT, LEGACY, Rules
from musterbook.sources.extracts import Extracts


def publish_all_years(
    spark: SparkSession, source: str, target: str | None = None, rules: Rules = CURRENT
) -> DataFrame:
    """Rebuild all seven tables for all years, replacing their existing data in ``target``."""
    return publish_census(Census(spark, source, rules=rules), target).summary()


def legacy_rules_rebuild(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild all seven tables under the legacy rules to reproduce figures published before the rules changed."""
    return publish_all_years(spark, source, target, LEGACY)


def append_census_year(
    spark: SparkSession, source: str, target: str | None = None, year: int | None = None
) -> DataFrame:
    """Append one year's extract (default: latest) to all seven tables. Rerunning a year replaces it."""
    available_years = Extracts(spark, source).years_in("primary_assignment")
    if year is not None and year not in available_years:
        raise ValueError(f"{source} has no assignments for {year}.")
    years = available_years[-1:] if year is None else [year]
    publication = publish_census(
        Census(spark, source, years), target, keep_other_years=True
    )
    return publication.summary().withColumn("appended", col("cyear").isin(years))
