"""Date expressions relative to a row's extract year, ``cyear``.

The year is read from each row, so a single query plan can process all extracts.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, date_add, datediff, lit, make_date, when

from musterbook import codes
from musterbook.functions.logic import as_column

# A (month, day) pair without a year.
MonthDay = tuple[int, int]


def extract_year_date(month: int, day: int, years_later: int = 0) -> Column:
    """Build a date in the extract year, offset by ``years_later``, which may be negative."""
    year = col("cyear") + years_later if years_later else "cyear"
    return make_date(year, lit(month), lit(day))


def census_date(years_later: int = 0) -> Column:
    """Return the census date of the extract year, offset by ``years_later``."""
    return extract_year_date(*codes.CENSUS_DAY, years_later)


def in_census_year(date_col: Column | str) -> Column:
    """Return whether a date falls after the previous census and on or before the current one."""
    return as_column(date_col).between(date_add(census_date(-1), 1), census_date())


def is_effective_on(
    as_of: Column, start_col: str = "start_date", end_col: str = "end_date"
) -> Column:
    """Return whether an effective-dated row is in effect on ``as_of``; both bounds are inclusive."""
    return as_of.between(col(start_col), col(end_col))


def nullify_sentinel_date(date_col: Column | str, min_sentinel_year: int) -> Column:
    """Replace far-future sentinel dates meaning "never" with null."""
    return when(F.year(date_col) < min_sentinel_year, as_column(date_col))


def days_inclusive(start: Column | str, end: Column | str) -> Column:
    """Return the number of days from ``start`` to ``end``, inclusive."""
    return datediff(end, start) + 1


def fiscal_year_label() -> Column:
    """Return the label of the fiscal year containing the census, such as '1819' for 2018."""
    start_year = col("cyear") - 2000
    return concat(start_year.cast("string"), (start_year + 1).cast("string"))
