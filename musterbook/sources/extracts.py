"""Typed access to a directory of source tables."""

from collections.abc import Collection, Iterable
from copy import copy
from datetime import date
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from musterbook import codes
from musterbook.functions.dates import MonthDay, extract_year_date
from musterbook.operators.selection import union_all
from musterbook.session import enable_skew_join, map_concurrently
from musterbook.sources import files
from musterbook.sources.absent_columns import find_missing_columns
from musterbook.sources.buckets import HOT_COLUMN, Bucketing
from musterbook.sources.calendars import Calendar
from musterbook.sources.layout import Layout, LayoutError, to_ddl, select_layout, text
from musterbook.sources.schemas import (
    APPOINTMENT_TABLES,
    SOURCE_LAYOUTS,
    VALIDITY_COLUMNS,
    VARIABLE_WIDTH_TABLES,
    is_numbered_column,
    get_required_columns,
)
from musterbook.sources.year_index import YearIndex

_NON_LEAP_YEAR = 2001


class Extracts:
    """Reader for the source tables in ``directory``, each a Parquet file or directory named ``<table>.parquet``.

    ``years`` filters every table to the given extract years. The filter is pushed down, so tables
    partitioned by ``cyear`` are pruned to those years. ``day`` is the month and day of the snapshot
    date in each extract year. A ``calendar`` overrides both, and also determines which extracts each
    year reads. Tables are read with their declared columns or, if ``as_stored`` is set, with the
    union of the columns in their files.
    """

    def __init__(
        self,
        spark: SparkSession,
        directory: str,
        years: Iterable[int] | None = None,
        day: MonthDay = codes.CENSUS_DAY,
        as_stored: bool = False,
        calendar: Calendar | None = None,
    ):
        date(
            _NON_LEAP_YEAR, *day
        )  # Reject dates that do not exist in every year, such as February 29.
        enable_skew_join(spark)
        years = calendar.days if calendar else years
        self.spark = spark
        self.folder = str(directory).rstrip("/")
        self.years = None if years is None else sorted(years)
        self._day = day
        self._calendar = calendar
        self._as_stored = as_stored
        self._is_hot_part: bool | None = None
        self._indexes = {
            table: YearIndex(spark, self.path(table)) for table in SOURCE_LAYOUTS
        }
        self._years_found: dict[str, list[int]] = {}
        self._scans: dict[str, DataFrame] = {}
        self._checked: set[str] = set()

    def path(self, table: str) -> str:
        """Return a table's storage path."""
        return f"{self.folder}/{table}.parquet"

    def as_of(self) -> Column:
        """Return the as-of date for each row's year."""
        return (
            self._calendar.as_of() if self._calendar else extract_year_date(*self._day)
        )

    def all_years(self, table: str) -> DataFrame:
        """Read a table without applying ``years`` or ``calendar``."""
        path = self.path(table)
        if table not in self._scans:
            self._scans[table] = (
                self.spark.read.schema(to_ddl(self._layout(table)))
                .parquet(path)
                .drop(HOT_COLUMN)
            )
        if self._is_hot_part is None or table not in APPOINTMENT_TABLES:
            return self._scans[table]
        return self._bucketing.read(
            self.spark, path, self._layout(table), self._is_hot_part
        )

    def table(self, table: str) -> DataFrame:
        """Return all rows of the selected extracts, regardless of their validity dates."""
        df = self.all_years(table)
        if self._calendar:
            return self._calendar.paired(table, df)
        return df if self.years is None else df.filter(col("cyear").isin(self.years))

    def snapshot(self, table: str) -> DataFrame:
        """Return the rows valid on their year's as-of date, or all rows if the table has no validity columns.

        Each as-of date is a literal, so Parquet can skip row groups with no matching rows. A predicate that mixes
        partition and date columns would not be pushed down, so a table partitioned by year gets one scan per year.
        An extract shared by several years of a calendar is still scanned only once.
        """
        if table not in VALIDITY_COLUMNS:
            return self.table(table)
        df, index, (start_col, end_col) = (
            self.all_years(table),
            self._indexes[table],
            VALIDITY_COLUMNS[table],
        )
        predicates = [
            f"cyear = {extract_year} AND {start_col} <= {max_date} AND {end_col} >= {min_date}"
            for extract_year, (min_date, max_date) in self._days_asked_of(table).items()
        ] or ["false"]
        scan_df = (
            union_all(map(df.where, predicates))
            if index.partitions
            else df.filter(" OR ".join(predicates))
        )
        if self._calendar and self._calendar.borrows(table):
            return self._calendar.paired(table, scan_df).filter(
                self.as_of().between(col(start_col), col(end_col))
            )
        return scan_df

    def parts(self) -> list["Extracts"]:
        """Split the appointments into a bucketed view and, if needed, a hot-key view. Return ``[self]`` if unbucketed."""
        if self._bucketing is None:
            return [self]
        bucketed_view, hot_view = copy(self), copy(self)
        bucketed_view._is_hot_part, hot_view._is_hot_part = False, True
        return (
            [bucketed_view, hot_view]
            if self._bucketing.hot_appointments
            else [bucketed_view]
        )

    @property
    def is_bucketed(self) -> bool:
        """Whether this is the bucketed view, whose appointment tables can be joined without a shuffle."""
        return self._is_hot_part is False

    def years_in(self, table: str) -> list[int]:
        """Return the extract years that a table has rows for, in ascending order."""
        if table not in self._years_found:
            self._years_found[table] = [
                row.cyear
                for row in self.table(table).select("cyear").distinct().collect()
            ]
        return sorted(self._years_found[table])

    def stored_layout(self, table: str) -> Layout:
        """Return the merged schema of a table's files, with lowercase column names."""
        return {
            name: dtype
            for name, dtype in self._indexes[table].merged_layout.items()
            if name != HOT_COLUMN
        }

    def require(self, tables: Iterable[str] | None = None) -> None:
        """Raise ``LayoutError`` listing any missing tables and required columns. Defaults to the tables read so far.

        Each selected year is validated against its own files, and is reported if all or some of them lack a column
        that exists elsewhere. A declared schema reads missing columns as null, so call this before any write.
        """
        unchecked = [
            table for table in list(tables or self._scans) if table not in self._checked
        ]
        missing = [
            name
            for names in map_concurrently(self.spark, self._missing_from, unchecked)
            for name in names
        ]
        if missing:
            raise LayoutError(f"Missing in {self.folder}: {', '.join(missing)}")
        self._checked.update(unchecked)

    def _missing_from(self, table: str) -> list[str]:
        if not files.exists(self.spark, self.path(table)):
            return [table]
        index, years, missing = self._indexes[table], self.years, []
        if self._calendar:
            years = self._calendar.extracts_of(table).values()
        if not index.is_one_file and not index.partitions:
            # Grouping unpartitioned files by year costs a scan and a job per year, so skip it if nothing is missing.
            candidate_years = [
                year for year in index.possible_years if years is None or year in years
            ]
            if candidate_years and not self._missing_from_files(table, candidate_years):
                return []
        layouts = {} if index.is_one_file else index.layouts(years)
        for column in get_required_columns(table):
            affected_years = [
                str(year) for year, layout in layouts.items() if column not in layout
            ]
            if (affected_years or not layouts) and column not in index.merged_layout:
                missing.append(f"{table}.{column}")
            elif affected_years:
                missing.append(f"{table}.{column} in {' and '.join(affected_years)}")
        return (
            missing
            if missing or not layouts
            else self._missing_from_files(table, layouts.keys())
        )

    def _missing_from_files(self, table: str, years: Collection[int]) -> list[str]:
        """Return one message per missing column and year, regardless of how many files are affected."""
        required = select_layout(
            SOURCE_LAYOUTS[table],
            (name for name in get_required_columns(table) if name != "cyear"),
        )
        missing_df = find_missing_columns(
            self.spark, self.path(table), required
        ).filter(col("cyear").isin(*years))
        summary_rows = (
            missing_df.groupBy("column_name", "cyear")
            .agg(count("*"), F.min("file"))
            .collect()
        )
        return [
            f"{table}.{column} in {file_count} of the files of {year} ({unquote(sample_file)})"
            for column, year, file_count, sample_file in sorted(summary_rows)
        ]

    @cached_property
    def _bucketing(self) -> Bucketing | None:
        return Bucketing.of(self.spark, self.folder)

    def _days_asked_of(self, table: str) -> dict[int, tuple[str, ...]]:
        """Map each extract year of a table to its earliest and latest as-of dates, as constant SQL expressions."""
        if self._calendar:
            date_ranges = self._calendar.spans_of(table)
            return {
                year: tuple(f"DATE '{bound}'" for bound in bounds)
                for year, bounds in date_ranges.items()
            }
        month, day = self._day
        years = (
            self._indexes[table].possible_years if self.years is None else self.years
        )
        return {year: (f"make_date({year}, {month}, {day})",) * 2 for year in years}

    def _layout(self, table: str) -> Layout:
        declared = SOURCE_LAYOUTS[table]
        if self._as_stored:
            return {
                name: declared.get(name, dtype)
                for name, dtype in self.stored_layout(table).items()
            }
        if table not in VARIABLE_WIDTH_TABLES:
            return declared
        return {
            **declared,
            **text(
                *(
                    name
                    for name in self.stored_layout(table)
                    if is_numbered_column(table, name)
                )
            ),
        }


def filter_base_salaries(pay_df: DataFrame) -> DataFrame:
    """Filter pay rows to base salaries, excluding supplements."""
    return pay_df.filter(col("src_stype") == codes.BASE_SALARY)


def filter_booked_costs(costs_df: DataFrame) -> DataFrame:
    """Filter cost rows to booked costs, excluding planned and encumbered costs."""
    return costs_df.filter(col("lbr_dstr_tbl_typ") == codes.BOOKED_COST)
