"""Census calendars that map each year to its as-of date and its personnel and org extracts."""

from collections import Counter, defaultdict
from collections.abc import Collection, Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from musterbook.functions.logic import first_match
from musterbook.sources.layout import create_literal_df
from musterbook.sources.schemas import ORG_TABLES

_LAYOUT = {
    "cyear": "int",
    "as_of": "date",
    "org_cyear": "int",
    "personnel_cyear": "int",
}


class CensusYear(NamedTuple):
    """A calendar entry: census ``cyear`` reads the ``personnel_cyear`` and ``org_cyear`` extracts as of ``as_of``."""

    cyear: int
    as_of: date
    org_cyear: int
    personnel_cyear: int

    @classmethod
    def of(cls, year, as_of_date, org_year, personnel_year=None) -> "CensusYear":
        """Build an entry from typed values or strings. ``personnel_year`` defaults to ``year``."""
        return cls(
            int(year),
            date.fromisoformat(str(as_of_date)),
            int(org_year),
            int(personnel_year or year),
        )


class Calendar:
    """The census years of a run, which must be unique. Entry values may be strings, with dates as ``YYYY-MM-DD``."""

    def __init__(self, entries: Iterable[tuple]):
        self.entries = sorted(CensusYear.of(*entry) for entry in entries)
        year_counts = Counter(entry.cyear for entry in self.entries)
        if duplicate_years := [
            str(year) for year, count in year_counts.items() if count > 1
        ]:
            raise ValueError(
                f"The calendar lists {', '.join(duplicate_years)} more than once."
            )
        self.days = {entry.cyear: entry.as_of for entry in self.entries}

    def only(self, years: Collection[int]) -> "Calendar":
        """Return a calendar filtered to the given years."""
        return Calendar(entry for entry in self.entries if entry.cyear in years)

    def as_of(self) -> Column:
        """Return the as-of date for each row's ``cyear``, or null if the year is not in the calendar."""
        return first_match(
            (col("cyear") == year, as_of_date) for year, as_of_date in self.days.items()
        ).cast("date")

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the entries as a DataFrame, broadcast because it has only one row per year."""
        return broadcast(create_literal_df(spark, self.entries, _LAYOUT))

    def extracts_of(self, table: str) -> dict[int, int]:
        """Map each census year to the extract year it reads a source table from."""
        is_org = table in ORG_TABLES
        return {
            entry.cyear: entry.org_cyear if is_org else entry.personnel_cyear
            for entry in self.entries
        }

    def borrows(self, table: str) -> bool:
        """Return whether any census year reads a source table from another year's extract."""
        return any(
            year != extract_year
            for year, extract_year in self.extracts_of(table).items()
        )

    def spans_of(self, table: str) -> dict[int, tuple[date, date]]:
        """Map each extract year used for a source table to its earliest and latest as-of dates."""
        dates_by_extract = defaultdict(list)
        for year, extract_year in self.extracts_of(table).items():
            dates_by_extract[extract_year].append(self.days[year])
        return {
            extract_year: (min(dates), max(dates))
            for extract_year, dates in dates_by_extract.items()
        }

    def paired(self, table: str, df: DataFrame) -> DataFrame:
        """Map source rows to every census year (``cyear``) that uses their extract, without a shuffle."""
        extract_years = self.extracts_of(table)
        filtered_df = df.filter(col("cyear").isin(list(extract_years.values())))
        if not self.borrows(table):
            return filtered_df
        lookup = create_literal_df(
            df.sparkSession, extract_years.items(), {"cyear": "int", "_extract": "int"}
        )
        return (
            filtered_df.withColumnRenamed("cyear", "_extract")
            .join(broadcast(lookup), "_extract")
            .drop("_extract")
        )
