"""Streaming job that matches new hires to their first pay record, regardless of arrival order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, desc, last, lit, struct, when

from musterbook import codes
from musterbook.functions.dates import census_date, in_census_year
from musterbook.operators.joins import splittable_join
from musterbook.operators.selection import union_all
from musterbook.sources.extracts import filter_base_salaries
from musterbook.sources.keyed_table import KeyedTable
from musterbook.sources.schemas import APPOINTMENT_KEY
from musterbook.sources.scratch import materialize, resolve_output_folder
from musterbook.streaming.runner import (
    FILES_PER_BATCH,
    read_source_stream,
    upsert_stream_with_facts,
)

PAY_SETUP_DEADLINE_DAYS = 31

_APPOINTMENT_LAYOUT = {"cyear": "int", "pers_nbr": "bigint"}
_DAY_KEY = [*APPOINTMENT_KEY, "day"]
_DAY_LAYOUT = {
    **_APPOINTMENT_LAYOUT,
    "day": "date",
    "hired": "boolean",
    "paid": "boolean",
    "anl_sal": "decimal(12,2)",
}
_HIRE_KEY = [*APPOINTMENT_KEY, "hire_date"]
_HIRE_LAYOUT = {
    **_APPOINTMENT_LAYOUT,
    "hire_date": "date",
    "first_pay_date": "date",
    "anl_sal": "decimal(12,2)",
}


def build_hire_and_pay_events(actions: DataFrame, pay: DataFrame) -> DataFrame:
    """Union the census year's hires with the base salary starts that could meet a hire's pay setup deadline."""
    hires = actions.filter(
        (col("actn_typ_cd") == codes.HIRE_ACTION) & in_census_year("start_date")
    ).select(*APPOINTMENT_KEY, col("start_date").alias("day"), lit(True).alias("hired"))
    salaries = (
        filter_base_salaries(pay)
        .filter(
            col("base_pay_start_date").between(
                census_date(-1), date_add(census_date(), PAY_SETUP_DEADLINE_DAYS)
            )
        )
        .select(
            *APPOINTMENT_KEY,
            col("base_pay_start_date").alias("day"),
            lit(True).alias("paid"),
            "anl_sal",
        )
    )
    return union_all([hires, salaries])


def aggregate_daily_events(events: DataFrame) -> DataFrame:
    """Aggregate events per appointment and day into hire and pay-start flags and the highest salary starting that day."""
    return events.groupBy(*_DAY_KEY).agg(
        *(F.max(name).alias(name) for name in ("hired", "paid", "anl_sal"))
    )


def match_hires_to_first_pay(daily_events: DataFrame) -> DataFrame:
    """Match each hire to its first pay record within the pay setup deadline.

    Expects the output of ``aggregate_daily_events``, so a window partition holds at most a year of daily rows.
    """
    lookahead_window = (
        Window.partitionBy(*APPOINTMENT_KEY)
        .orderBy(desc("day"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    next_pay = last(when(col("paid"), struct("day", "anl_sal")), ignorenulls=True).over(
        lookahead_window
    )
    on_time_pay = when(
        datediff("next_pay.day", "day") <= PAY_SETUP_DEADLINE_DAYS, col("next_pay")
    )
    match_columns = {
        "hire_date": col("day"),
        "first_pay_date": on_time_pay["day"],
        "anl_sal": on_time_pay["anl_sal"],
    }
    return (
        daily_events.withColumn("next_pay", next_pay)
        .filter("hired")
        .withColumns(match_columns)
        .select(*_HIRE_LAYOUT)
    )


def stream_hire_pay_match(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update ``hire_pay_match`` in ``target`` with each hire's first pay, or null if none was set up.

    Each micro-batch is first aggregated to one row per appointment and day, and those rows are kept as
    state in ``hire_pay_days``. Only the appointments affected by a batch are rematched.
    """
    folder = resolve_output_folder(spark, target)
    matches_table = KeyedTable(
        spark, f"{folder}/hire_pay_match", _HIRE_LAYOUT, _HIRE_KEY
    )
    events_table = KeyedTable(spark, f"{folder}/hire_pay_days", _DAY_LAYOUT, _DAY_KEY)

    def process_batch(batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        batch_events = materialize(aggregate_daily_events(batch_df), "days")
        affected_keys = batch_events.select(*APPOINTMENT_KEY).distinct()
        stored_events = splittable_join(
            events_table.in_range_of(batch_events),
            affected_keys,
            APPOINTMENT_KEY,
            "left_semi",
        )
        merged_events = materialize(
            aggregate_daily_events(batch_events.unionByName(stored_events)), "days"
        )
        return match_hires_to_first_pay(merged_events), merged_events

    actions, pay = (
        read_source_stream(spark, source, name, files_per_batch)
        for name in ("personnel_action", "base_pay")
    )
    return upsert_stream_with_facts(
        build_hire_and_pay_events(actions, pay),
        matches_table,
        events_table,
        process_batch,
    )
