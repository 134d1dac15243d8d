"""Read and write the tables in a publication folder."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable, Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from musterbook.operators.joins import is_small
from musterbook.operators.selection import union_all
from musterbook.plans.census import Census
from musterbook.plans.layouts import DETAILED_LAYOUTS, LAYOUTS, person_id_column
from musterbook.publishing.manifests import EditionError, Manifest, ManifestStore
from musterbook.session import run_concurrently, map_concurrently
from musterbook.sources import files
from musterbook.sources.layout import (
    Layout,
    LayoutError,
    create_empty_df,
    select_layout,
    columns_of_type,
)
from musterbook.sources.schemas import SOURCE_LAYOUTS
from musterbook.sources.scratch import resolve_output_folder
from musterbook.sources.year_index import YearIndex
from musterbook.sources.yearly_table import YearlyTable

log = logging.getLogger(__name__)

_POSITION_DERIVED_TABLES = (
    "cost_fund_distribution",
    "academic_detail",
    "nonacademic_fte_detail",
)
_FUNDING_DERIVED_TABLES = (
    "academic_fte_by_fund_unit",
    "nonacademic_fte_by_fund_unit",
    "employee_org_relation",
)
CENSUS_TABLES = (
    "person_position_job",
    *_POSITION_DERIVED_TABLES,
    *_FUNDING_DERIVED_TABLES,
)

_WIDE_TABLES = ("person_position_job", "all_employee_positions")

# Keys that should be unique. Duplicates caused by repeated source rows are reported in ``<table>_repeats``.
_EXPECTED_KEYS = {
    "person_position_job": ("cyear", "pers_id", "pers_nbr"),
    "cost_fund_distribution": ("cyear", "pers_nbr", "org_cd_pay", "fund"),
}


def backfill_progress(table: YearlyTable) -> YearlyTable:
    """Return the progress table that records which years a backfill has completed, and in which run."""
    return YearlyTable(
        table.spark,
        f"{table.path}_progress",
        columns_of_type("int", "cyear", "completed_in_run"),
    )


class PublishedTables(ABC):
    """Read interface for the publication in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def names(self) -> list[str]:
        """Return the names of the published tables."""

    @abstractmethod
    def years(self) -> list[int]:
        """Return the years for which the census tables are published, in ascending order."""

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read a table, which must already be published."""

    def summary(self, names: Iterable[str] = CENSUS_TABLES) -> DataFrame:
        """Count stored rows and distinct people per table and year."""
        person_dfs = (
            self.read(name).select(lit(name), "cyear", person_id_column(name))
            for name in names
        )
        return (
            union_all(df.toDF("output_name", "cyear", "pers_id") for df in person_dfs)
            .groupBy("output_name", "cyear")
            .agg(
                count("*").alias("row_count"), count_distinct("pers_id").alias("people")
            )
        )


class Edition(PublishedTables):
    """An immutable snapshot of the seven census tables, unaffected by later publishes or rollbacks."""

    def __init__(self, spark: SparkSession, folder: str, manifest: Manifest):
        super().__init__(spark, folder)
        self.manifest = manifest

    def names(self) -> list[str]:
        return list(CENSUS_TABLES)

    def years(self) -> list[int]:
        return sorted(
            year for years in self.manifest.generations.values() for year in years
        )

    def read(self, name: str) -> DataFrame:
        generation_dfs = []
        for generation, years in self.manifest.generations.items():
            table = self._table(generation, name, LAYOUTS)
            if name not in CENSUS_TABLES or not files.exists(self.spark, table.path):
                raise LayoutError(
                    f"Missing in edition {self.manifest.edition} of {self.folder}: {generation}/{name}"
                )
            generation_dfs.append(table.read().filter(col("cyear").isin(list(years))))
        return union_all(generation_dfs)

    def readable_rows(self, name: str) -> DataFrame:
        """Read a table with the detailed census schema, tolerating corrupt files and missing files or folders."""
        return union_all(
            self._table(gen, name, DETAILED_LAYOUTS)
            .read(ignoreCorruptFiles=True)
            .filter(col("cyear").isin(*years))
            for gen, years in self.manifest.generations.items()
        )

    def check_stored_layouts(self, layouts: Mapping[str, Layout]) -> None:
        """Raise ``LayoutError`` if the columns or types of any stored table differ from ``layouts``."""
        tables = (
            self._table(gen, name, layouts)
            for gen in self.manifest.generations
            for name in CENSUS_TABLES
        )
        map_concurrently(self.spark, YearlyTable.check_stored_layout, tables)

    def _table(
        self, generation: str, name: str, layouts: Mapping[str, Layout]
    ) -> YearlyTable:
        return YearlyTable(
            self.spark, f"{self.folder}/{generation}/{name}", layouts[name]
        )


class Publication(PublishedTables):
    """Unversioned tables that are overwritten in place, in ``target`` or a new subfolder of the shared folder."""

    def __init__(self, spark: SparkSession, target: str | None = None):
        super().__init__(spark, resolve_output_folder(spark, target))
        if target and ManifestStore(spark, self.folder).editions():
            raise EditionError(
                f"{self.folder} has editions. Publish all seven tables, or use open_publication."
            )

    def names(self) -> list[str]:
        return [
            name
            for name in files.list_child_names(self.spark, self.folder)
            if name in LAYOUTS
        ]

    def years(self) -> list[int]:
        indexes = (
            YearIndex(self.spark, self.table(name).path) for name in CENSUS_TABLES
        )
        return sorted({year for index in indexes for year in index.partitions})

    def table(self, name: str, layouts: Mapping[str, Layout] = LAYOUTS) -> YearlyTable:
        """Return a published table by name."""
        return YearlyTable(
            self.spark,
            f"{self.folder}/{name}",
            layouts[name],
            gather_years=name not in _WIDE_TABLES,
        )

    def repeats(self, name: str) -> YearlyTable:
        """Return the duplicate key report for the position or funding table, with a ``row_count`` per key."""
        layout = {
            **select_layout(LAYOUTS[name], _EXPECTED_KEYS[name]),
            "row_count": "bigint",
        }
        return YearlyTable(
            self.spark, f"{self.folder}/{name}_repeats", layout, gather_years=True
        )

    def read(self, name: str) -> DataFrame:
        table = self.table(name)
        if not files.exists(self.spark, table.path):
            raise LayoutError(f"Missing in {self.folder}: {name}")
        return table.read()

    def store(
        self, census: Census, name: str, keep_other_years: bool = True
    ) -> DataFrame:
        """Write one table of a census and return the stored rows for the census's years."""
        df = census.table(name)
        census.extracts.require()
        if keep_other_years:
            self.table(name, census.layouts).check_stored_layout()
        self._write(census, name, keep_other_years, df)
        if name in _EXPECTED_KEYS:
            self._list_rebuilt_repeats(census, name, keep_other_years)
        return census.stored[name]

    def store_census(self, census: Census, keep_other_years: bool) -> None:
        """Write the seven ``CENSUS_TABLES``. Nothing is written unless sources and stored schemas pass validation.

        Each table is derived from its stored upstream tables, and independent tables are written concurrently.
        A full rebuild also resets the progress of any earlier backfill.
        """
        census.extracts.require(SOURCE_LAYOUTS)
        progress = backfill_progress(self.table("person_position_job"))
        if keep_other_years:
            tables = (self.table(name, census.layouts) for name in CENSUS_TABLES)
            map_concurrently(self.spark, YearlyTable.check_stored_layout, tables)
        elif progress.is_stored():
            progress.replace_all(create_empty_df(self.spark, progress.layout))

        writers = {
            name: partial(self._write, census, name, keep_other_years)
            for name in CENSUS_TABLES
        }
        audits = {
            name: partial(self._list_rebuilt_repeats, census, name, keep_other_years)
            for name in _EXPECTED_KEYS
        }
        run_concurrently(
            self.spark, writers["person_position_job"], census.store_fund_shares
        )
        run_concurrently(
            self.spark,
            *map(writers.get, _POSITION_DERIVED_TABLES),
            audits["person_position_job"],
        )
        run_concurrently(
            self.spark,
            *map(writers.get, _FUNDING_DERIVED_TABLES),
            audits["cost_fund_distribution"],
        )

    def list_repeats(self, name: str, years: Collection[int] | None = None) -> None:
        """Refresh a table's duplicate key report for ``years`` (default: all), leaving other years unchanged."""
        report, df = self.repeats(name), self.read(name)
        duplicates_df = (
            df.groupBy(*_EXPECTED_KEYS[name])
            .agg(count("*").alias("row_count"))
            .filter("row_count > 1")
        )
        if years is None:
            report.replace_all(duplicates_df)
        else:
            report.replace_years(
                duplicates_df.filter(col("cyear").isin(list(years))), years
            )
        log.info("Listed the keys with several rows in %s", report.path)

    def _write(
        self,
        census: Census,
        name: str,
        keep_other_years: bool,
        df: DataFrame | None = None,
    ) -> None:
        table = self.table(name, census.layouts)
        years = census.extracts.years
        df = census.table(name) if df is None else df
        if table.gather_years and not is_small(df):
            # Reducing the file count is not worth a shuffle several times the size of the stored table.
            table = replace(table, gather_years=False)
        if keep_other_years:
            stored_df = table.replace_years(
                df, census.years(name) if table.is_stored() else ()
            )
        else:
            stored_df = table.replace_all(df)
        log.info("Stored %s", table.path)
        census.stored[name] = (
            stored_df if years is None else stored_df.filter(col("cyear").isin(years))
        )

    def _list_rebuilt_repeats(
        self, census: Census, name: str, keep_other_years: bool
    ) -> None:
        self.list_repeats(
            name,
            (
                census.years(name)
                if keep_other_years and self.repeats(name).is_stored()
                else None
            ),
        )


def open_publication(
    spark: SparkSession, folder: str, edition: int | None = None
) -> PublishedTables:
    """Open the given edition (default: current), or the unversioned tables if the publication has no editions."""
    manifest_store = ManifestStore(spark, folder)
    manifest = (
        manifest_store.current() if edition is None else manifest_store.read(edition)
    )
    return Edition(spark, folder, manifest) if manifest else Publication(spark, folder)


def open_census(spark: SparkSession, source: str) -> Census:
    """Open a census for reporting. ``source`` is a folder of extracts or a publication, which is much cheaper."""
    census = Census(spark, source)
    child_names = files.list_child_names(spark, census.extracts.folder)
    if not any(f"{table}.parquet" in child_names for table in SOURCE_LAYOUTS):
        publication = open_publication(spark, source)
        census.stored.update(
            {name: publication.read(name) for name in publication.names()}
        )
    return census
