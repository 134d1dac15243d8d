"""Readers for the yearly extracts. Each extract is stored in its own *area*: a folder or a database schema."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from musterbook.sources import files
from musterbook.sources.database import Database, is_jdbc_url


class Warehouse(Protocol):
    """Interface for reading source tables by area. The tables have no ``cyear`` column."""

    def read(self, area: str, table: str) -> DataFrame | None:
        """Read a table with the columns it has in ``area``, or return None if it does not exist there."""


@dataclass(frozen=True)
class FileWarehouse:
    """A warehouse with one subfolder per area, each containing a ``<table>.parquet`` file or folder per table."""

    spark: SparkSession
    folder: str

    def path(self, area: str, table: str) -> str:
        """Return the path of a table in the given area."""
        return f"{self.folder}/{area}/{table}.parquet"

    def read(self, area: str, table: str) -> DataFrame | None:
        path = self.path(area, table)
        return (
            self.spark.read.parquet(path, mergeSchema=True)
            if files.exists(self.spark, path)
            else None
        )


@dataclass(frozen=True)
class DatabaseWarehouse:
    """A warehouse with one database schema per area, each containing a table or view per source table."""

    database: Database

    def read(self, area: str, table: str) -> DataFrame | None:
        qualified_name = f"{area}.{table}"
        return (
            self.database.read_in_ranges(qualified_name)
            if self.database.has_table(qualified_name)
            else None
        )


def open_warehouse(
    spark: SparkSession, location: str, jdbc_options: Mapping[str, str] | None = None
) -> Warehouse:
    """Open the warehouse at ``location``: either a folder, or a JDBC URL accessed with ``jdbc_options``."""
    if is_jdbc_url(location):
        return DatabaseWarehouse(Database(spark, location, jdbc_options))
    return FileWarehouse(spark, location)
