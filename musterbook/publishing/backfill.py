"""Resumable year-by-year backfill of the position table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from musterbook.operators.joins import is_small
from musterbook.plans.census import Census
from musterbook.publishing.publication import Publication, backfill_progress
from musterbook.sources.extracts import Extracts
from musterbook.sources.yearly_table import YearlyTable

log = logging.getLogger(__name__)


class Backfill:
    """Backfills ``table`` from the extracts in ``source``, oldest year first.

    A year is recorded in the adjacent progress table only after its rows are written. Unrecorded years
    are overwritten, which also replaces any partial output from an interrupted run.

    The appointment joins run once per batch of ``years_per_pass`` years. Smaller batches lose less work
    when interrupted; larger ones need fewer scans of sources that are not partitioned by year. Unless the
    batch is small, full-width rows are computed one year at a time and written only once.
    """

    def __init__(self, source: str, table: YearlyTable, years_per_pass: int = 5):
        self.spark = table.spark
        self.source = source
        self.table = table
        self.years_per_pass = years_per_pass
        self.progress = backfill_progress(table)

    def run(self) -> None:
        """Write every year not completed by a previous run."""
        self.table.check_stored_layout()
        completed = dict(self.progress.read().collect())
        run_number = max(completed.values(), default=0) + 1
        years = Extracts(self.spark, self.source).years_in("primary_assignment")
        pending = [year for year in years if year not in completed]
        for offset in range(0, len(pending), self.years_per_pass):
            batch = pending[offset : offset + self.years_per_pass]
            census = Census(self.spark, self.source, batch)
            positions_df = census.person_position_job()
            census.extracts.require()
            if len(batch) > 1 and is_small(positions_df):
                positions_df = self.table.stage(positions_df)
            for year in batch:
                self.table.replace_year(positions_df.filter(col("cyear") == year), year)
                self._record(year, run_number)

    def summary(self) -> DataFrame:
        """Return the run number, total row count and official headcount row count for each completed year."""
        counts_df = (
            self.table.read()
            .groupBy("cyear")
            .agg(
                count("*").alias("row_count"),
                count_if(col("ipeds_flag") == "Y").alias("reported_rows"),
            )
        )
        return (
            self.progress.read()
            .join(counts_df, "cyear", "left")
            .fillna(0, ["row_count", "reported_rows"])
        )

    def _record(self, year: int, run_number: int) -> None:
        progress_df = self.spark.range(1, numPartitions=1).withColumns(
            {"cyear": lit(year), "completed_in_run": lit(run_number)}
        )
        self.progress.replace_year(progress_df, year)
        log.info("Completed %d in run %d", year, run_number)


def resume_backfill(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Backfill the position table in ``target``, skipping years completed by a previous run."""
    publication = Publication(spark, target)
    backfill = Backfill(source, publication.table("person_position_job"))
    backfill.run()
    if backfill.table.is_stored():
        publication.list_repeats("person_position_job")
    return backfill.summary()
