"""Streaming aggregations of personnel actions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnull,
    least,
    lit,
    struct,
    to_date,
    trunc,
)

from musterbook.functions.logic import binary_flag
from musterbook.operators.joins import splittable_join
from musterbook.sources.keyed_table import KeyedTable
from musterbook.sources.layout import select_layout, columns_of_type
from musterbook.sources.schemas import SOURCE_LAYOUTS
from musterbook.sources.scratch import materialize, resolve_output_folder
from musterbook.streaming.runner import (
    FILES_PER_BATCH,
    read_source_stream,
    upsert_stream_aggregate,
    upsert_stream_with_facts,
)

ENTRY_DEADLINE_DAYS = 30

_LATEST_ACTION_COLUMNS = ["cyear", "start_date", "actn_typ_cd", "emp_status_cd"]
_STATUS_LAYOUT = {
    **select_layout(
        SOURCE_LAYOUTS["personnel_action"], ["pers_nbr", *_LATEST_ACTION_COLUMNS]
    ),
    "rows_seen": "bigint",
}
_ACTION_KEY = ["start_date", "pers_nbr", "actn_typ_cd"]
_ENTRY_LAYOUT = select_layout(
    SOURCE_LAYOUTS["personnel_action"], [*_ACTION_KEY, "entered_at"]
)
_MONTHLY_KEY = ["month_start", "actn_typ_cd"]
_MONTHLY_LAYOUT = {
    "month_start": "date",
    "actn_typ_cd": "string",
    **columns_of_type("bigint", "actions", "late_actions"),
}


def get_latest_actions(actions: DataFrame) -> DataFrame:
    """Return each appointment's latest action from its most recent extract, along with its total row count."""
    latest = F.max(
        struct("cyear", "start_date", "entered_at", "emp_status_cd", "actn_typ_cd")
    )
    return actions.groupBy("pers_nbr").agg(
        *(latest[name].alias(name) for name in _LATEST_ACTION_COLUMNS),
        count("*").alias("rows_seen"),
    )


def find_new_or_earlier_entries(
    first_entries: DataFrame, stored_entries: DataFrame
) -> DataFrame:
    """Return actions that are new or were entered before their stored entry time, which is added as ``known_entry``."""
    previous_entries = stored_entries.select(
        *_ACTION_KEY, col("entered_at").alias("known_entry"), lit(True).alias("known")
    )
    is_earlier = ~least("entered_at", "known_entry").eqNullSafe(col("known_entry"))
    return splittable_join(
        first_entries, previous_entries, _ACTION_KEY, "left", _ACTION_KEY
    ).filter(isnull("known") | is_earlier)


def compute_monthly_deltas(changed_entries: DataFrame) -> DataFrame:
    """Compute monthly count deltas from the output of ``find_new_or_earlier_entries``.

    An earlier entry can reclassify a late action as on time, so the ``late_actions`` delta may be negative.
    """

    def late_flag(entry_column: str) -> Column:
        return binary_flag(
            datediff(to_date(entry_column), "start_date") > ENTRY_DEADLINE_DAYS
        )

    return changed_entries.groupBy(
        trunc("start_date", "month").alias("month_start"), "actn_typ_cd"
    ).agg(
        count_if(isnull("known")).alias("actions"),
        F.sum(late_flag("entered_at") - late_flag("known_entry")).alias("late_actions"),
    )


def stream_current_status(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update ``current_status`` in ``target`` using ``get_latest_actions``."""
    table = KeyedTable(
        spark,
        f"{resolve_output_folder(spark, target)}/current_status",
        _STATUS_LAYOUT,
        ["pers_nbr"],
    )
    return upsert_stream_aggregate(
        get_latest_actions(
            read_source_stream(spark, source, "personnel_action", files_per_batch)
        ),
        table,
    )


def stream_monthly_actions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update ``monthly_actions`` in ``target`` with distinct and late action counts per month and type.

    An action is late if it was first entered more than ``ENTRY_DEADLINE_DAYS`` days after its start date. Each
    micro-batch is first deduplicated to one row per action, and those rows are kept as state in ``first_entries``.
    """
    folder = resolve_output_folder(spark, target)
    counts_table = KeyedTable(
        spark, f"{folder}/monthly_actions", _MONTHLY_LAYOUT, _MONTHLY_KEY
    )
    entries_table = KeyedTable(
        spark, f"{folder}/first_entries", _ENTRY_LAYOUT, _ACTION_KEY
    )

    def process_batch(batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        batch_entries = materialize(
            batch_df.groupBy(*_ACTION_KEY).agg(F.min("entered_at").alias("entered_at")),
            "actions",
        )
        changed_entries = materialize(
            find_new_or_earlier_entries(
                batch_entries, entries_table.in_range_of(batch_entries)
            ),
            "news",
        )
        sum_exprs = (F.sum(name).alias(name) for name in ("actions", "late_actions"))
        return (
            counts_table.read()
            .unionByName(compute_monthly_deltas(changed_entries))
            .groupBy(*_MONTHLY_KEY)
            .agg(*sum_exprs),
            changed_entries,
        )

    return upsert_stream_with_facts(
        read_source_stream(spark, source, "personnel_action", files_per_batch),
        counts_table,
        entries_table,
        process_batch,
    )
