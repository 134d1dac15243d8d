"""Ingest raw files into typed tables, and bucket extracts for repeated runs."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from musterbook.operators.joins import HOT_KEY_ROWS, lookup_join
from musterbook.operators.selection import union_all
from musterbook.plans.layouts import ASSIGNMENT_ATTRIBUTES
from musterbook.plans.records import clean_assignments
from musterbook.plans.steps import position_star
from musterbook.session import map_concurrently
from musterbook.sources import files
from musterbook.sources.buckets import Bucketing
from musterbook.sources.csv_files import read_yearly_csv
from musterbook.sources.extracts import Extracts
from musterbook.sources.layout import select_layout
from musterbook.sources.schemas import (
    APPOINTMENT_KEY,
    APPOINTMENT_TABLES,
    SOURCE_LAYOUTS,
)
from musterbook.sources.scratch import materialize, resolve_output_folder
from musterbook.sources.yearly_table import YearlyTable

_BUCKET_BYTES = 256 * 1024 * 1024

_ASSIGNMENT_LAYOUT = select_layout(
    SOURCE_LAYOUTS["primary_assignment"],
    [*APPOINTMENT_KEY, "start_date", "end_date", *ASSIGNMENT_ATTRIBUTES],
)


def load_drifting_extracts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load yearly CSV folders of assignments into one typed table, handling schema and date format drift.

    The table is written to ``primary_assignment.parquet`` in ``target`` and can be used as an extract.
    Reloading a year overwrites it.
    """
    table = YearlyTable(
        spark,
        f"{resolve_output_folder(spark, target)}/primary_assignment.parquet",
        _ASSIGNMENT_LAYOUT,
    )
    return table.replace_years(
        clean_assignments(read_yearly_csv(spark, source, _ASSIGNMENT_LAYOUT))
    )


def bucket_extracts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    buckets: int | None = None,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Copy the extracts to a new folder, bucketed by appointment key.

    Any job can use the copy as its source with identical results. A census can then join assignment, pay, holder and
    actions, and aggregate funds per appointment, without a shuffle. This is worthwhile when the same extracts are
    processed repeatedly with different dates or rules. Defaults to one bucket per 256 MB, and at least one per core.
    Hot keys (appointments with more than ``hot_rows`` rows) are stored unbucketed. Returns row counts per table and
    year.
    """
    extracts = Extracts(spark, source, as_stored=True)
    output = Extracts(spark, resolve_output_folder(spark, target))
    extracts.require(SOURCE_LAYOUTS)
    if files.list_child_names(spark, output.folder):
        raise FileExistsError(output.folder)
    if buckets is None:
        size_bytes = sum(
            files.total_bytes(spark, extracts.path(table))
            for table in APPOINTMENT_TABLES
        )
        buckets = max(
            spark.sparkContext.defaultParallelism, math.ceil(size_bytes / _BUCKET_BYTES)
        )
    keys_df = union_all(
        extracts.table(table).select(*APPOINTMENT_KEY) for table in APPOINTMENT_TABLES
    )
    hot_keys_df = materialize(
        keys_df.groupBy(*APPOINTMENT_KEY).count().filter(col("count") > hot_rows),
        "hot_appointments",
    )
    bucketing = Bucketing(buckets, hot_keys_df.count())

    def write_table(table: str) -> None:
        df = extracts.table(table)
        path = output.path(table)
        if table not in APPOINTMENT_TABLES:
            df.write.parquet(path)
            return
        bucketing.write(
            lookup_join(df, hot_keys_df, APPOINTMENT_KEY, "left_anti"), path, hot=False
        )
        if bucketing.hot_appointments:
            bucketing.write(
                lookup_join(df, hot_keys_df, APPOINTMENT_KEY, "left_semi"),
                path,
                hot=True,
            )

    map_concurrently(spark, write_table, SOURCE_LAYOUTS)
    bucketing.record(spark, output.folder)
    written_df = union_all(
        output.table(table).select(lit(table).alias("table_name"), "cyear")
        for table in SOURCE_LAYOUTS
    )
    return written_df.groupBy("table_name", "cyear").agg(count("*").alias("row_count"))


def bucketed_position_star(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Bucket the extracts by appointment key and build ``position_star`` from the bucketed copy."""
    folder = resolve_output_folder(spark, target)
    bucket_extracts(spark, source, folder, buckets)
    return position_star(spark, folder)
