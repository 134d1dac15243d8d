"""Parquet tables partitioned by census year."""

import logging
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from musterbook.session import map_concurrently
from musterbook.sources import files
from musterbook.sources.layout import (
    Layout,
    LayoutError,
    conform_to_layout,
    to_ddl,
    find_schema_mismatches,
    create_empty_df,
)
from musterbook.sources.scratch import new_work_path

log = logging.getLogger(__name__)

# These values are nearly unique per person, so building a Parquet dictionary in each file would gain little or nothing.
_HIGH_CARDINALITY_COLUMNS = (
    "pers_id",
    "person_id",
    "pers_nbr",
    "personnel_number",
    "pos_nbr",
    "ssn",
    "eid",
    "zpid",
    "name",
    "lst_fst_mid_name",
)
PARQUET_OPTIONS = {"compression": "zstd"} | {
    f"parquet.enable.dictionary#{name}": "false" for name in _HIGH_CARDINALITY_COLUMNS
}

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class YearlyTable:
    """A year-partitioned table with a declared schema. All writes are idempotent overwrites.

    Set ``gather_years`` to rebalance rows by year before writing. This is intended for narrow tables
    computed per person, where every task would otherwise write a small file for each year.
    """

    spark: SparkSession
    path: str
    layout: Layout
    gather_years: bool = field(default=False, kw_only=True)

    def read(self, **options: object) -> DataFrame:
        """Read the table with the given Parquet ``options``. Return an empty DataFrame before the first write."""
        if not self.is_stored():
            return create_empty_df(self.spark, self.layout)
        return conform_to_layout(
            self.spark.read.schema(to_ddl(self.layout))
            .options(**options)
            .parquet(self.path),
            self.layout,
        )

    def is_stored(self) -> bool:
        """Return whether any partition contains a data file. A failed write leaves a folder without one."""
        return any(self._stored_folders())

    def replace_all(self, df: DataFrame) -> DataFrame:
        """Overwrite the entire table with ``df`` and return the table."""
        self._write_partitions(df, "static")
        return self.read()

    def replace_years(self, df: DataFrame, years: Collection[int] = ()) -> DataFrame:
        """Overwrite only the year partitions present in ``df`` and return the table.

        ``years`` lists the years that were rebuilt. Any of them with no rows in ``df`` are truncated.
        """
        old_files = {
            year: files.find_data_file(self.spark, self._folder(year)) for year in years
        }
        self._write_partitions(df, "dynamic")
        for year, old_file in old_files.items():
            if old_file and files.exists(self.spark, old_file):
                log.warning("%s has no rows for %d any more", self.path, year)
                self.replace_year(create_empty_df(self.spark, self.layout), year)
        return self.read()

    def replace_year(self, df: DataFrame, year: int) -> None:
        """Overwrite one year's partition with that year's rows from ``df``."""
        year_df = (
            conform_to_layout(df, self.layout)
            .filter(col("cyear") == year)
            .drop("cyear")
        )
        year_df.write.options(**PARQUET_OPTIONS).parquet(
            self._folder(year), mode="overwrite"
        )

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` in a partitioned staging table so that individual years are cheap to read."""
        return YearlyTable(
            self.spark, new_work_path(self.spark, "years"), self.layout
        ).replace_all(df)

    def check_stored_layout(self) -> None:
        """Raise ``LayoutError`` if any stored partition's columns or types differ from the declared schema."""
        map_concurrently(self.spark, self._check_folder, self._stored_folders())

    def _check_folder(self, folder: str) -> None:
        stored_layout = {
            **dict(self.spark.read.parquet(folder, mergeSchema=True).dtypes),
            "cyear": self.layout["cyear"],
        }
        mismatches = find_schema_mismatches(stored_layout, self.layout)
        mismatches += [
            f"{name} is not in the layout"
            for name in stored_layout
            if name.lower() not in self.layout
        ]
        if mismatches:
            raise LayoutError(f"In {folder}: {'; '.join(mismatches)}")

    def _stored_folders(self) -> Iterator[str]:
        for name in files.list_child_names(self.spark, self.path):
            if name.startswith("cyear=") and files.find_data_file(
                self.spark, f"{self.path}/{name}"
            ):
                yield f"{self.path}/{name}"

    def _folder(self, year: int | str) -> str:
        return f"{self.path}/cyear={year}"

    def _write_partitions(self, df: DataFrame, overwrite_mode: str) -> None:
        conformed_df = conform_to_layout(df, self.layout)
        writer = (
            conformed_df.hint("rebalance", "cyear")
            if self.gather_years
            else conformed_df
        ).write.options(**PARQUET_OPTIONS)
        writer.option("partitionOverwriteMode", overwrite_mode).parquet(
            self.path, "overwrite", partitionBy="cyear"
        )
        if not self.is_stored():
            # Readers need at least one file to infer the schema, so write an empty one.
            create_empty_df(self.spark, self.layout).drop("cyear").write.parquet(
                self._folder(_NULL_PARTITION), "append"
            )


def write_report(df: DataFrame, path: str) -> DataFrame:
    """Write a job's side output, overwriting that of any previous run, and read it back."""
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)
