"""Publish a single table.

Each job reads the extracts in ``source``, writes its table to ``target`` and returns the stored
rows. For jobs that accept ``years``, a rerun overwrites the years for which the extracts contain
assignments and leaves other years unchanged.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from musterbook.plans.census import Census
from musterbook.publishing.publication import Publication
from musterbook.sources.layout import quoted

Years = Collection[int] | None

_POSITION_ORG_VIEW = """
    CREATE OR REPLACE TEMPORARY VIEW {view} AS
    SELECT CAST(cyear AS int) AS cyear, pers_id, pers_nbr, ties.org_cd, ties.mau_code, ties.dept_code,
           owner_org, tenure_org, also_reports_to_org, payer_org, fund, wt_pct, positions.org_cd AS home_org_cd,
           name, job_ttl, employee_category, rank_name, capc_util_lvl, anl_sal, ipeds_flag
    FROM parquet.{ties} AS ties JOIN parquet.{positions} AS positions USING (cyear, pers_id, pers_nbr)
"""


def person_position_job(
    spark: SparkSession, source: str, target: str | None = None, years: Years = None
) -> DataFrame:
    """Publish every academic, staff and graduate appointment in the census, with person, job, pay, rank and unit.

    Duplicate (year, person, appointment) keys are reported in ``person_position_job_repeats``.
    """
    return Publication(spark, target).store(
        Census(spark, source, years), "person_position_job"
    )


def cost_fund_distribution(
    spark: SparkSession, source: str, target: str | None = None, years: Years = None
) -> DataFrame:
    """Publish the funding of each salaried appointment: fund, paying unit, share of pay, FTE and general-fund FTE.

    Duplicate (year, appointment, paying org, fund) keys are reported in ``cost_fund_distribution_repeats``.
    """
    return Publication(spark, target).store(
        Census(spark, source, years), "cost_fund_distribution"
    )


def academic_detail(
    spark: SparkSession, source: str, target: str | None = None, years: Years = None
) -> DataFrame:
    """Publish paid academic appointments with their terms, class, pay code, age band and category flags."""
    return Publication(spark, target).store(
        Census(spark, source, years), "academic_detail"
    )


def nonacademic_fte_detail(
    spark: SparkSession, source: str, target: str | None = None, years: Years = None
) -> DataFrame:
    """Publish support staff FTE per account, split by source of funds."""
    return Publication(spark, target).store(
        Census(spark, source, years), "nonacademic_fte_detail"
    )


def academic_fte_by_fund_unit(
    spark: SparkSession, source: str, target: str | None = None, years: Years = None
) -> DataFrame:
    """Publish academic and graduate FTE per appointment, paying unit and fund group, pivoted by employee group."""
    return Publication(spark, target).store(
        Census(spark, source, years), "academic_fte_by_fund_unit"
    )


def nonacademic_fte_by_fund_unit(
    spark: SparkSession, source: str, target: str | None = None, years: Years = None
) -> DataFrame:
    """Publish support staff FTE per appointment, paying unit and fund group: total, general fund and other funds."""
    return Publication(spark, target).store(
        Census(spark, source, years), "nonacademic_fte_by_fund_unit"
    )


def employee_org_relation(
    spark: SparkSession, source: str, target: str | None = None, years: Years = None
) -> DataFrame:
    """Publish each org related to a census appointment as owner, tenure home, also-reports-to or payer."""
    return Publication(spark, target).store(
        Census(spark, source, years), "employee_org_relation"
    )


def employee_category_decode(
    spark: SparkSession, source: str, target: str | None = None, years: Years = None
) -> DataFrame:
    """Publish each extract's employee category codes, parsed into components and labeled."""
    return Publication(spark, target).store(
        Census(spark, source, years), "employee_category_decode"
    )


def all_employee_positions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the positions of all employees, with the census filters as flags. Overwrites the whole table."""
    return Publication(spark, target).store(
        Census(spark, source), "all_employee_positions", keep_other_years=False
    )


def all_employee_org_relation(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish org roles and paying funds of all employees, including temporary and inactive. Overwrites the table."""
    return Publication(spark, target).store(
        Census(spark, source), "all_employee_org_relation", keep_other_years=False
    )


def position_org_view(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish positions and org relations, and return the view ``position_org_view`` over them."""
    publication = Publication(spark, target)
    census = Census(spark, source)
    publication.store(census, "person_position_job")
    publication.store(census, "employee_org_relation")
    return register_position_org_view(publication)


def register_position_org_view(
    publication: Publication, view: str = "position_org_view"
) -> DataFrame:
    """Register a denormalized view for unit administrators: each org's appointments with role, funding, job and pay.

    The temporary view queries the two table paths directly, so each query reads the currently published data.
    """
    org_path, pos_path = (
        publication.table(name).path
        for name in ("employee_org_relation", "person_position_job")
    )
    publication.spark.sql(
        _POSITION_ORG_VIEW.format(
            view=quoted(view), ties=quoted(org_path), positions=quoted(pos_path)
        )
    )
    return publication.spark.table(quoted(view))
