"""Sums and ratios. Money and FTE are decimals, so totals do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from musterbook.functions.logic import as_column

FTE_TYPE = "decimal(24,9)"
MONEY_TYPE = "decimal(22,2)"
PERCENT_TYPE = "decimal(15,2)"


def total(column: Column | str, data_type: str) -> Column:
    """Return the exact sum cast to ``data_type``, treating nulls as 0."""
    return coalesce(F.sum(column), lit(0)).cast(data_type)


def sum_if(condition: Column, column: str, data_type: str = "bigint") -> Column:
    """Return the exact sum over rows matching ``condition``, or 0 if none match."""
    return total(when(condition, col(column)), data_type)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null where the denominator is 0 or null."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent_to_fraction(column: Column | str) -> Column:
    """Convert a decimal percentage to an exact fraction."""
    return as_column(column) * lit("0.01").cast("decimal(2,2)")
