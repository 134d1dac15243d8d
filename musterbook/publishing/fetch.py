"""Fetch yearly extracts from the warehouse into a source folder.

Each year has two warehouse areas, named by snapshot date: one for the personnel system and one for the org system.
Their schemas drift from year to year, so every extract is validated before anything is written.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from musterbook.functions.measures import total
from musterbook.operators.selection import union_all
from musterbook.session import map_concurrently
from musterbook.sources.buckets import Bucketing
from musterbook.sources.extracts import Extracts
from musterbook.sources.layout import (
    Layout,
    LayoutError,
    conform_to_layout,
    create_literal_df,
    create_empty_df,
    quoted,
    select_layout,
    text,
)
from musterbook.sources.schemas import (
    ORG_TABLES,
    SOURCE_LAYOUTS,
    VALIDITY_COLUMNS,
    is_numbered_column,
    get_required_columns,
)
from musterbook.sources.scratch import resolve_output_folder
from musterbook.sources.warehouses import Warehouse, open_warehouse
from musterbook.sources.yearly_table import YearlyTable

_SCHEMA_DRIFT_LAYOUT = {
    "cyear": "int",
    **text("table_name", "area", "lacking", "gained"),
}


class IncompleteExtractError(LayoutError):
    """Raised when extracts are missing tables or columns that a census requires.

    ``missing`` holds ``(year, table, column)`` tuples, where ``column`` is None if the whole table is missing.
    """

    def __init__(self, missing: Sequence[tuple[int, str, str | None]]):
        details = (
            f"{table}.{column} in {year}" if column else f"{table} in {year}"
            for year, table, column in missing
        )
        super().__init__(f"Missing in the warehouse: {', '.join(details)}")
        self.missing = missing


@dataclass(frozen=True)
class _Extract:
    """One year's snapshot of a table, with ``cyear`` added and column names lowercased.

    ``rows`` is None if the table does not exist in the area.
    """

    year: int
    table: str
    area: str
    rows: DataFrame | None

    def missing(self) -> list[str | None]:
        return (
            [None]
            if self.rows is None
            else [
                name
                for name in self.lacking()
                if name in get_required_columns(self.table)
            ]
        )

    def lacking(self) -> list[str]:
        return sorted(SOURCE_LAYOUTS[self.table].keys() - self.rows.columns)

    def gained(self) -> dict[str, str]:
        return {
            name: dtype
            for name, dtype in sorted(self.rows.dtypes)
            if name not in SOURCE_LAYOUTS[self.table]
        }

    def drift(self) -> tuple:
        return (
            self.year,
            self.table,
            self.area,
            ",".join(self.lacking()) or None,
            ",".join(self.gained()) or None,
        )


def fetch_dated_extracts(
    spark: SparkSession,
    source: str,
    areas: Mapping[int, Sequence[str]],
    target: str | None = None,
    connection: Mapping[str, str] | None = None,
) -> DataFrame:
    """Copy the extracts for the given years from the warehouse into the twelve source tables in ``target``.

    ``source`` is a folder of areas or a JDBC URL, and ``areas`` maps each year to its personnel area and org area.
    Values, duplicate rows and new columns are preserved, and missing optional columns are filled with nulls. A missing
    table or required column fails the fetch before any write. Refetching a year overwrites only that year.

    Returns, per fetched year and table, the ``area``, the missing (``lacking``) and added (``gained``) columns, and
    counts of stored rows and non-null values. ``fetch_log`` in ``target`` records the same for all years.
    """
    folder = resolve_output_folder(spark, target)
    if Bucketing.of(spark, folder):
        raise LayoutError(
            f"{folder} is bucketed. Fetch into the folder that it was made from."
        )
    locations = [
        (int(year), table, org_area if table in ORG_TABLES else personnel_area)
        for year, (personnel_area, org_area) in areas.items()
        for table in SOURCE_LAYOUTS
    ]
    extracts = map_concurrently(
        spark,
        partial(_inspect_extract, open_warehouse(spark, source, connection)),
        locations,
    )
    if missing := [
        (extract.year, extract.table, column)
        for extract in extracts
        for column in extract.missing()
    ]:
        raise IncompleteExtractError(missing)

    stored = Extracts(spark, folder, map(int, areas))
    counts_df = union_all(
        map_concurrently(spark, partial(_store_table, stored, extracts), SOURCE_LAYOUTS)
    )
    drift_df = create_literal_df(
        spark, (extract.drift() for extract in extracts), _SCHEMA_DRIFT_LAYOUT
    )
    report_df = drift_df.join(counts_df, ["cyear", "table_name"], "left").fillna(
        0, ["row_count", "filled_cells"]
    )
    fetch_log_df = YearlyTable(
        spark, f"{folder}/fetch_log", dict(report_df.dtypes)
    ).replace_years(report_df)
    return fetch_log_df.filter(col("cyear").isin(stored.years))


def _inspect_extract(warehouse: Warehouse, place: tuple[int, str, str]) -> _Extract:
    year, table, area = place
    df = warehouse.read(area, table)
    if df is not None:
        df = df.toDF(*map(str.lower, df.columns)).withColumn("cyear", lit(year))
    return _Extract(year, table, area, df)


def _store_table(
    stored: Extracts, extracts: Sequence[_Extract], table: str
) -> DataFrame:
    """Overwrite the fetched years of one table and return their row and non-null value counts.

    Rows are sorted by validity end date within each partition, which clusters long-expired versions into row groups
    that snapshot queries can skip.
    """
    spark = stored.spark
    table_extracts = [extract for extract in extracts if extract.table == table]
    layout = {
        **SOURCE_LAYOUTS[table],
        **_resolve_added_columns(stored, table, table_extracts),
    }
    typed_dfs = (
        conform_to_layout(extract.rows, select_layout(layout, extract.rows.columns))
        for extract in table_extracts
    )
    combined_df = union_all([create_empty_df(spark, layout), *typed_dfs])
    sorted_df = combined_df.sortWithinPartitions(
        "cyear", *VALIDITY_COLUMNS.get(table, ())[-1:]
    )
    written_df = YearlyTable(spark, stored.path(table), layout).replace_years(
        sorted_df, stored.years
    )
    non_null_count = expr(
        " + ".join(
            f"int({quoted(name)} IS NOT NULL)" for name in layout if name != "cyear"
        )
    )
    return (
        written_df.filter(col("cyear").isin(stored.years))
        .groupBy("cyear", lit(table).alias("table_name"))
        .agg(
            count("*").alias("row_count"),
            total(non_null_count, "bigint").alias("filled_cells"),
        )
    )


def _resolve_added_columns(
    stored: Extracts, table: str, copies: Sequence[_Extract]
) -> Layout:
    """Resolve the data type of each added column.

    A type stored by a previous fetch takes precedence. Otherwise use the source type, or string if it varies by year.
    """
    source_types = defaultdict(set)
    for extract in copies:
        for name, dtype in extract.gained().items():
            source_types[name].add(
                "string" if is_numbered_column(table, name) else dtype
            )
    table_exists = YearlyTable(
        stored.spark, stored.path(table), SOURCE_LAYOUTS[table]
    ).is_stored()
    existing_layout = (
        stored.stored_layout(table) if source_types and table_exists else {}
    )
    return {
        name: existing_layout.get(name, min(dtypes) if len(dtypes) == 1 else "string")
        for name, dtypes in source_types.items()
    }
