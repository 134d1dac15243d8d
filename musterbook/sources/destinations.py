"""Destinations for published tables: the reporting database, or a Parquet directory with matching column types."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from typing import Protocol
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, monotonically_increasing_id

from musterbook.operators.selection import union_all
from musterbook.session import map_concurrently
from musterbook.sources.database import Database, Dialect, is_jdbc_url
from musterbook.sources.layout import (
    Layout,
    LayoutError,
    conform_to_layout,
    create_empty_df,
    select_layout,
    columns_of_type,
)
from musterbook.sources.yearly_table import YearlyTable

_ROW_NUMBER_COLUMN = "load_row"


class Destination(Protocol):
    """A set of tables with declared schemas that supports overwriting individual years."""

    def column_types(self, name: str) -> Mapping[str, str]:
        """Return the destination's type for each column of a table."""

    def check_layout(self, name: str) -> None:
        """Raise ``LayoutError`` if the table exists with an incompatible schema."""

    def replace_years(
        self, tables: Mapping[str, DataFrame], years: Collection[int]
    ) -> None:
        """Overwrite ``years`` in each table with the given rows. A failed load leaves the existing rows intact."""

    def yearly_totals(
        self, name: str, person: str, measures: Sequence[str]
    ) -> DataFrame:
        """Aggregate a table by ``cyear`` into ``loaded_rows``, distinct ``people`` and the sum of each measure."""

    def read(self, name: str, years: Collection[int] | None = None) -> DataFrame:
        """Read the given years (all by default) with the table's declared schema. The table must already exist."""


@dataclass(frozen=True)
class FileDestination:
    """A directory of Parquet tables. Spark replaces a table's year partitions only after all files are written."""

    spark: SparkSession
    folder: str
    layouts: Mapping[str, Layout]

    def table(self, name: str) -> YearlyTable:
        """Return the destination table, with integers narrowed to 32 bits to match the database."""
        narrowed_layout = {
            column: "int" if dtype == "bigint" else dtype
            for column, dtype in self.layouts[name].items()
        }
        return YearlyTable(self.spark, f"{self.folder}/{name}", narrowed_layout)

    def column_types(self, name: str) -> Mapping[str, str]:
        return Dialect().column_types(self.layouts[name])

    def check_layout(self, name: str) -> None:
        self.table(name).check_stored_layout()

    def replace_years(
        self, tables: Mapping[str, DataFrame], years: Collection[int]
    ) -> None:
        map_concurrently(
            self.spark,
            lambda name: self.table(name).replace_years(tables[name], years),
            tables,
        )

    def yearly_totals(
        self, name: str, person: str, measures: Sequence[str]
    ) -> DataFrame:
        counts = count("*").alias("loaded_rows"), count_distinct(person).alias("people")
        return (
            self.table(name)
            .read()
            .groupBy("cyear")
            .agg(*counts, *(F.sum(col).alias(col) for col in measures))
        )

    def read(self, name: str, years: Collection[int] | None = None) -> DataFrame:
        if not self.table(name).is_stored():
            raise LayoutError(f"Missing in {self.folder}: {name}")
        df = conform_to_layout(self.table(name).read(), self.layouts[name])
        return df if years is None else df.filter(F.col("cyear").isin(list(years)))


@dataclass(frozen=True)
class DatabaseDestination:
    """A JDBC database destination.

    Executors load one staging table per target, then a single transaction replaces the years in all target tables.
    """

    database: Database
    layouts: Mapping[str, Layout]

    def column_types(self, name: str) -> Mapping[str, str]:
        return self.database.dialect.column_types(self.layouts[name])

    def check_layout(self, name: str) -> None:
        if missing := self.layouts[name].keys() - self._identifiers(name).keys():
            raise LayoutError(
                f"The database's {name} lacks {', '.join(sorted(missing))}."
            )

    def replace_years(
        self, tables: Mapping[str, DataFrame], years: Collection[int]
    ) -> None:
        staging = {name: f"load_{uuid4().hex[:24]}" for name in tables}
        with ExitStack() as cleanup:
            for name in tables:
                if not self.database.has_table(name):
                    self._create(name, self.column_types(name))
                self._create(
                    staging[name],
                    {**self.column_types(name), _ROW_NUMBER_COLUMN: "DECIMAL(19,0)"},
                )
                cleanup.callback(self.database.transact, f"DROP TABLE {staging[name]}")
            sources = map_concurrently(
                self.database.spark,
                lambda name: self._stage(tables[name], staging[name]),
                tables,
            )
            sql_batches = (
                self._swap(name, source, years)
                for name, source in zip(tables, sources, strict=True)
            )
            self.database.transact(
                *(statement for batch in sql_batches for statement in batch)
            )

    def yearly_totals(
        self, name: str, person: str, measures: Sequence[str]
    ) -> DataFrame:
        layout = {
            "cyear": "int",
            **columns_of_type("bigint", "loaded_rows", "people"),
            **select_layout(self.layouts[name], measures),
        }
        if not self.database.has_table(name):
            return create_empty_df(self.database.spark, layout)
        identifiers = self._identifiers(name)
        exprs = [
            identifiers["cyear"],
            "COUNT(*)",
            f"COUNT(DISTINCT {identifiers[person]})",
        ]
        exprs += [f"SUM({identifiers[measure]})" for measure in measures]
        select_list = ", ".join(
            f'{expr} AS "{alias}"' for expr, alias in zip(exprs, layout, strict=True)
        )
        return self.database.query(
            f"SELECT {select_list} FROM {name} GROUP BY {identifiers['cyear']}"
        )

    def read(self, name: str, years: Collection[int] | None = None) -> DataFrame:
        """Read a table with one query per year, so years load in parallel and the filters are pushed down."""
        if not self.database.has_table(name):
            raise LayoutError(f"Missing in the database: {name}")
        self.check_layout(name)
        if years is None:
            years_df = self.database.query(
                f"SELECT DISTINCT {self._identifiers(name)['cyear']} FROM {name}"
            )
            years = [int(year) for (year,) in years_df.dropna().collect()]
        df = self.database.read(name)
        yearly_dfs = [
            df.filter(F.col("cyear") == year) for year in sorted({*years})
        ] or [df.filter("false")]
        return conform_to_layout(
            union_all(yearly_dfs).coalesce(self.database.connections),
            self.layouts[name],
        )

    def _identifiers(self, name: str) -> dict[str, str]:
        """Map lowercase column names to quoted SQL identifiers. Externally created tables may use uppercase names."""
        columns = (
            self.database.read(name).columns
            if self.database.has_table(name)
            else self.layouts[name]
        )
        return {column.lower(): f'"{column}"' for column in columns}

    def _create(self, table: str, column_types: Mapping[str, str]) -> None:
        column_defs = ", ".join(
            f'"{name}" {sql_type}' for name, sql_type in column_types.items()
        )
        self.database.transact(f"CREATE TABLE {table} ({column_defs})")

    def _stage(self, df: DataFrame, staging_table: str) -> str:
        """Load a staging table and return its name, or a deduplicating subquery if rows were inserted more than once.

        Rows get an ID as they are read from their files, which distinguishes duplicates caused by task retries from
        duplicates in the published data.
        """
        self.database.append(
            df.withColumn(_ROW_NUMBER_COLUMN, monotonically_increasing_id()),
            staging_table,
        )
        query = f'SELECT COUNT(*) AS arrived, COUNT(DISTINCT "{_ROW_NUMBER_COLUMN}") AS numbered FROM {staging_table}'
        (staged_count, distinct_count), source_count = (
            self.database.query(query).first(),
            df.count(),
        )
        if distinct_count != source_count:
            raise RuntimeError(
                f"{staging_table} holds {distinct_count} of the {source_count} rows that were sent."
            )
        return (
            staging_table
            if staged_count == source_count
            else f"(SELECT DISTINCT * FROM {staging_table}) staged"
        )

    def _swap(self, name: str, source: str, years: Iterable[int]) -> tuple[str, str]:
        identifiers = self._identifiers(name)
        columns = list(self.layouts[name])
        target_cols = ", ".join(map(identifiers.get, columns))
        source_cols = ", ".join(f'"{col}"' for col in columns)
        return (
            f"DELETE FROM {name} WHERE {identifiers['cyear']} IN ({', '.join(f'{year:d}' for year in years)})",
            f"INSERT INTO {name} ({target_cols}) SELECT {source_cols} FROM {source}",
        )


def open_destination(
    spark: SparkSession,
    location: str,
    layouts: Mapping[str, Layout],
    connection: Mapping[str, str] | None = None,
) -> Destination:
    """Return the destination for a directory path or JDBC URL. ``connection`` holds the JDBC options."""
    if is_jdbc_url(location):
        return DatabaseDestination(Database(spark, location, connection), layouts)
    return FileDestination(spark, location, layouts)
