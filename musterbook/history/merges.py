"""Incremental merges of new extracts into history tables. Window partitions hold at most one row per year."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    lag,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from musterbook.functions.logic import null_to_false
from musterbook.operators.selection import top_per_group, union_all
from musterbook.plans.census import Census
from musterbook.sources.extracts import Extracts
from musterbook.sources.keyed_table import KeyedTable
from musterbook.sources.layout import select_layout, text, columns_of_type
from musterbook.sources.schemas import SOURCE_LAYOUTS
from musterbook.sources.scratch import resolve_output_folder

_VERSION_KEY = ["pers_nbr", "start_date"]
_VERSION_ATTRIBUTES = ["end_date", "job_cd", "org_cd", "pos_nbr"]
_ASSIGNMENT_HISTORY_SCHEMA = {
    **select_layout(
        SOURCE_LAYOUTS["primary_assignment"], _VERSION_KEY + _VERSION_ATTRIBUTES
    ),
    **columns_of_type("int", "first_cyear", "last_cyear", "revisions"),
}

_ORG_ATTRIBUTES = ["mau_code", "dept_code", "org_full_name"]
_ORG_HISTORY_SCHEMA = {
    "org_code": "string",
    **columns_of_type("int", "from_cyear", "to_cyear"),
    **text(*_ORG_ATTRIBUTES),
    "is_current": "boolean",
}


def merge_assignment_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    years: Collection[int] | None = None,
) -> DataFrame:
    """Upsert the latest known state of every assignment version into ``assignment_history`` in ``target``.

    Versions later purged from the warehouse are retained. ``revisions`` counts how often a version changed
    between extracts. The merge is idempotent: reapplying an extract, or applying an older one, is a no-op.
    """
    history = KeyedTable(
        spark,
        f"{resolve_output_folder(spark, target)}/assignment_history",
        _ASSIGNMENT_HISTORY_SCHEMA,
        _VERSION_KEY,
    )
    extracts = Extracts(spark, source, years)
    extracts.require(["primary_assignment"])
    history.upsert(
        build_assignment_upserts(history.read(), extracts.table("primary_assignment"))
    )
    return history.read()


def build_assignment_upserts(history: DataFrame, assignments: DataFrame) -> DataFrame:
    """Apply any number of new extracts in order and return the updated history rows for the versions they contain.

    A version's existing history row is treated as its first observation, followed by those in the new extracts.
    """
    attributes = struct(*_VERSION_ATTRIBUTES)
    incoming = (
        assignments.groupBy(*_VERSION_KEY, col("cyear").alias("last_cyear"))
        .agg(
            F.max(struct("last_update_date", attributes.alias("content"))).alias(
                "latest"
            )
        )
        .select(*_VERSION_KEY, "last_cyear", "latest.content.*")
    )
    existing = history.join(incoming, _VERSION_KEY, "left_semi").withColumn(
        "known_until", col("last_cyear")
    )

    version_window = Window.partitionBy(*_VERSION_KEY)
    by_year = version_window.orderBy("last_cyear", asc_nulls_last("known_until"))
    return (
        union_all([existing, incoming])
        .withColumn(
            "stale",
            null_to_false(
                col("last_cyear") < F.max("known_until").over(version_window)
            ),
        )
        .filter(~col("stale"))
        .withColumns(
            {
                "revised": attributes != lag(attributes).over(by_year),
                "step": row_number().over(by_year),
            }
        )
        .groupBy(*_VERSION_KEY)
        .agg(
            max_by(attributes, "step").alias("content"),
            F.min(coalesce("first_cyear", "last_cyear")).alias("first_cyear"),
            F.max("last_cyear").alias("last_cyear"),
            (coalesce(F.max("revisions"), lit(0)) + count_if("revised")).alias(
                "revisions"
            ),
        )
        .select(*_VERSION_KEY, "content.*", "first_cyear", "last_cyear", "revisions")
    )


def org_history_merge(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Update the SCD Type 2 table ``org_history`` in ``target``.

    Each version covers consecutive years in which an org's name and position in the hierarchy are unchanged.
    Pending years before the latest are backfilled in one batch, then the latest year is merged.
    """
    history = KeyedTable(
        spark,
        f"{resolve_output_folder(spark, target)}/org_history",
        _ORG_HISTORY_SCHEMA,
        ["org_code", "from_cyear"],
    )
    census = Census(spark, source)
    census.extracts.require(["org_level", "org_master"])
    hierarchy = census.hierarchy
    last_merged_year = history.read().agg(F.max("to_cyear")).first()[0]
    years = sorted(row.cyear for row in hierarchy.select("cyear").distinct().collect())
    pending_years = [
        year for year in years if last_merged_year is None or year > last_merged_year
    ]
    for batch in filter(None, [pending_years[:-1], pending_years[-1:]]):
        history.upsert(
            build_org_upserts(
                history.read(), hierarchy.filter(col("cyear").isin(batch)), batch[-1]
            )
        )
    return history.read()


def build_org_upserts(
    history: DataFrame, hierarchy: DataFrame, latest_year: int
) -> DataFrame:
    """Return the org versions extended, closed or opened by the new years in ``hierarchy``."""
    yearly = top_per_group(
        hierarchy,
        ["org_code", "cyear"],
        [asc_nulls_last(name) for name in _ORG_ATTRIBUTES],
        1,
    )
    yearly_intervals = yearly.withColumns(
        {"from_cyear": col("cyear"), "to_cyear": col("cyear")}
    )
    intervals = union_all([history.filter("is_current"), yearly_intervals])
    by_year = Window.partitionBy("org_code").orderBy("from_cyear")
    attributes = struct(*_ORG_ATTRIBUTES)
    is_contiguous = lag("to_cyear").over(by_year) + 1 == col("from_cyear")
    extends_previous = is_contiguous & (lag(attributes).over(by_year) == attributes)
    return (
        intervals.withColumn(
            "opened", when(~null_to_false(extends_previous), col("from_cyear"))
        )
        .withColumn("from_cyear", F.max("opened").over(by_year))
        .groupBy("org_code", "from_cyear", *_ORG_ATTRIBUTES)
        .agg(F.max("to_cyear").alias("to_cyear"))
        .withColumn("is_current", col("to_cyear") == latest_year)
    )
