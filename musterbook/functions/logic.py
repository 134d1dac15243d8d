"""Conditional and lookup helpers for business rules. Null conditions are treated as false throughout."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, create_map, lit, try_element_at, when


def as_column(column: Column | str) -> Column:
    """Convert a column name to a ``Column``; return a ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def first_match(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a flat CASE expression that returns the value of the first matching ``(condition, value)`` pair."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)


def recode(
    column: Column | str, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up codes in ``mapping``, returning ``default`` for null and unmapped codes."""
    lookup_map = create_map(*(lit(item) for pair in mapping.items() for item in pair))
    mapped_value = try_element_at(lookup_map, column)
    return mapped_value if default is None else coalesce(mapped_value, lit(default))


def recode_prefix(
    column: Column | str, mapping: Mapping[str, Any], default: Any = None
) -> Column:
    """Look up text in ``mapping`` by longest prefix match."""
    text = as_column(column)
    prefixes = sorted(mapping, key=len, reverse=True)
    return first_match(
        ((text.startswith(prefix), mapping[prefix]) for prefix in prefixes), default
    )


def recode_phrase(column: Column | str, mapping: Mapping[str, Any]) -> Column:
    """Return the value of the first key in ``mapping`` that is a substring of the text."""
    text = as_column(column)
    return first_match(
        (text.contains(phrase), value) for phrase, value in mapping.items()
    )


def null_to_false(condition: Column) -> Column:
    """Coalesce a null condition to false so that it can be negated safely."""
    return coalesce(condition, lit(False))


def is_null_or_not_in(column: Column | str, values: Iterable[Any]) -> Column:
    """Return whether the column is null or not in ``values``."""
    return ~null_to_false(as_column(column).isin(*values))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(or_, conditions)


def yes_no_flag(condition: Column) -> Column:
    """Return 'Y' where the condition is true, otherwise 'N'."""
    return when(condition, "Y").otherwise("N")


def binary_flag(condition: Column) -> Column:
    """Return 1 where the condition is true, otherwise 0."""
    return when(condition, 1).otherwise(0)
