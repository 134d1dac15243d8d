"""Off-cycle census runs, using an as-of date other than 1 October or extracts from a different year."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from musterbook import codes
from musterbook.functions.dates import MonthDay, extract_year_date
from musterbook.functions.measures import FTE_TYPE, percent_to_fraction, total
from musterbook.operators.compare import compare_totals
from musterbook.operators.joins import splittable_join
from musterbook.operators.selection import union_all
from musterbook.plans.census import Census
from musterbook.publishing.editions import publish_census
from musterbook.quality.sources import unmatched_assignment_orgs
from musterbook.session import run_concurrently
from musterbook.sources.calendars import Calendar
from musterbook.sources.layout import LayoutError
from musterbook.sources.schemas import APPOINTMENT_KEY
from musterbook.sources.yearly_table import write_report

# The first day of a month following the warehouse snapshot.
AFTER_EXTRACT_DAY = (11, 1)

_OVERVIEW_COLUMNS = (
    "cyear",
    "as_of",
    "pers_id",
    "pers_nbr",
    "start_date",
    "end_date",
    "job_cd",
    "job_ttl",
    "org_cd",
    "mau_code",
    "dept_code",
    "prim_asgn_end_date",
    "status_cd",
    "emp_status_cd",
    "emp_status_nm",
    "ltd",
    "new_hires",
    "new_hires_act",
    "age",
    "capc_util_lvl",
    "anl_sal",
    "cul",
    "derived_rank",
    "derived_rank_rev",
    "employee_category",
    "pos_num",
    "deterfac",
    "ipeds_flag",
    "funded_fte",
    "related_orgs",
)


def publish_as_of(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    day: MonthDay = codes.CENSUS_DAY,
    detailed: bool = False,
) -> DataFrame:
    """Rebuild all seven tables as of ``day`` in each extract year, replacing any existing versions in ``target``.

    ``detailed`` adds ``emp_status_nm`` and ``derived_rank`` to the positions. Additional assignments with no major
    unit on that day are written to ``unmatched_assignment_orgs``. Returns each stored position with its appointment's
    funded FTE and number of related orgs.
    """
    census = Census(spark, source, day=day, detailed=detailed)
    if detailed and "emp_status_nm" not in census.extracts.stored_layout(
        "personnel_action"
    ):
        raise LayoutError(f"Missing in {source}: personnel_action.emp_status_nm")
    publication = publish_census(census, target)
    write_report(
        unmatched_assignment_orgs(spark, source, day),
        f"{publication.folder}/unmatched_assignment_orgs",
    )

    funding_df = census.stored["cost_fund_distribution"].select(
        *APPOINTMENT_KEY, "fte_funding_derived"
    )
    org_relations_df = census.stored["employee_org_relation"].select(
        *APPOINTMENT_KEY, "org_cd"
    )
    appointment_totals_df = (
        union_all([funding_df, org_relations_df])
        .groupBy(*APPOINTMENT_KEY)
        .agg(
            total("fte_funding_derived", FTE_TYPE).alias("funded_fte"),
            count_distinct("org_cd").alias("related_orgs"),
        )
    )
    positions_df = (
        splittable_join(
            census.stored["person_position_job"],
            appointment_totals_df,
            APPOINTMENT_KEY,
            "left",
        )
        .fillna(0, ["funded_fte", "related_orgs"])
        .withColumn("as_of", extract_year_date(*day))
    )
    return positions_df.select(
        *(name for name in _OVERVIEW_COLUMNS if name in positions_df.columns)
    )


def census_on_chosen_day(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the 1 November follow-up census with detailed positions. Use ``publish_as_of`` for other dates."""
    return publish_as_of(spark, source, target, AFTER_EXTRACT_DAY, detailed=True)


def publish_from_calendar(
    spark: SparkSession,
    source: str,
    calendar: Iterable[tuple],
    target: str | None = None,
) -> DataFrame:
    """Rebuild all seven tables for the years in ``calendar``, each with its own as-of date and org extract.

    Each ``calendar`` entry holds the census year, the as-of date, the org extract year and, if it differs from the
    census year, the personnel extract year. A duplicate year, or a reference to a missing personnel extract from
    another year, fails the run before any write. Returns the positions, reported people, paid FTE and org relations
    per year and major unit.
    """
    schedule = Calendar(calendar)
    census = Census(spark, source, calendar=schedule)
    for year, extract_year in schedule.extracts_of("primary_assignment").items():
        if extract_year != year and year not in census.years("person_position_job"):
            raise ValueError(
                f"{source} has no assignments for {extract_year}, which the calendar gives to {year}."
            )
    publication = publish_census(census, target)
    position_counts_df = (
        publication.read("person_position_job")
        .groupBy("cyear", "mau_code")
        .agg(
            count("*").alias("positions"),
            count_distinct(when(col("ipeds_flag") == "Y", col("pers_id"))).alias(
                "reported_people"
            ),
        )
    )
    funding_df = publication.read("cost_fund_distribution").select(
        "cyear",
        col("mau_code_pay").alias("mau_code"),
        col("fte_funding_derived").alias("paid_fte"),
    )
    org_relations_df = publication.read("employee_org_relation").select(
        "cyear", "mau_code", lit(1).alias("org_ties")
    )
    measures = {
        "positions": "bigint",
        "reported_people": "bigint",
        "paid_fte": FTE_TYPE,
        "org_ties": "bigint",
    }
    return (
        union_all([position_counts_df, funding_df, org_relations_df])
        .groupBy("cyear", "mau_code")
        .agg(
            *(
                total(name, data_type).alias(name)
                for name, data_type in measures.items()
            )
        )
        .join(schedule.table(spark), "cyear")
        .select("cyear", "mau_code", "as_of", "org_cyear", *measures)
    )


def publish_restated_census(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild all seven tables, restating each census from the following year's personnel extract.

    An extract is taken weeks after its census date, so it misses records and corrections that arrive later. Units
    still come from the year's own org extract, and a year with no following extract is unchanged. Returns
    ``positions``, ``reported`` positions and appointed ``fte`` per year and employee category, as both original
    (``_first``) and restated (``_restated``) values, along with the ``personnel_cyear`` that was read.
    """
    original_census = Census(spark, source)
    years = original_census.years("person_position_job")
    schedule = Calendar(
        (
            year,
            date(year, *codes.CENSUS_DAY),
            year,
            year + 1 if year + 1 in years else year,
        )
        for year in years
    )
    group_keys = ["cyear", "employee_category"]
    position_dfs = run_concurrently(
        spark,
        lambda: publish_census(Census(spark, source, calendar=schedule), target).read(
            "person_position_job"
        ),
        lambda: original_census.person_position_job(
            *group_keys, "ipeds_flag", "capc_util_lvl"
        ),
    )
    measures = {
        "positions": (lit(1), "bigint"),
        "reported": ((col("ipeds_flag") == "Y").cast("int"), "bigint"),
        "fte": (percent_to_fraction("capc_util_lvl"), FTE_TYPE),
    }
    measure_dfs = (
        df.withColumns({name: expr for name, (expr, _) in measures.items()})
        for df in position_dfs
    )
    total_columns = (
        coalesce(f"{name}_{side}", lit(0)).cast(data_type).alias(f"{name}_{version}")
        for name, (_, data_type) in measures.items()
        for side, version in (("old", "first"), ("new", "restated"))
    )
    comparison_df = compare_totals(*measure_dfs, group_keys, list(measures)).join(
        schedule.table(spark), "cyear"
    )
    return comparison_df.select(*group_keys, "personnel_cyear", *total_columns)
