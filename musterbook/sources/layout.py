"""Schema helpers. A layout is an ordered mapping of a table's column names to SQL types."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

Layout = Mapping[str, str]


class LayoutError(ValueError):
    """Raised when a table is missing or does not match the schema a job requires."""


def columns_of_type(data_type: str, *names: str) -> dict[str, str]:
    """Return a layout in which every named column has type ``data_type``."""
    return dict.fromkeys(names, data_type)


def text(*names: str) -> dict[str, str]:
    """Return a layout of string columns."""
    return columns_of_type("string", *names)


def select_layout(layout: Layout, names: Iterable[str]) -> dict[str, str]:
    """Select the named columns from a layout, in the order given."""
    return {name: layout[name] for name in names}


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(layout: Layout) -> str:
    """Convert a layout to a DDL schema string for Spark readers."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in layout.items()
    )


def conform_to_layout(df: DataFrame, layout: Layout) -> DataFrame:
    """Select only the layout's columns, in order, and cast them to their declared types."""
    casts = (
        f"CAST({quoted(name)} AS {data_type}) AS {quoted(name)}"
        for name, data_type in layout.items()
    )
    return df.selectExpr(*casts)


def create_empty_df(spark: SparkSession, layout: Layout) -> DataFrame:
    """Create an empty DataFrame with the given layout."""
    null_exprs = (
        f"CAST(NULL AS {data_type}) AS {quoted(name)}"
        for name, data_type in layout.items()
    )
    return spark.range(1).selectExpr(*null_exprs).filter("false")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], layout: Layout
) -> DataFrame:
    """Create a DataFrame from a few literal rows, such as job settings, without requiring a Python worker."""
    records_json = json.dumps(
        [dict(zip(layout, row, strict=True)) for row in rows], default=str
    )
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(records_json), f"array<struct<{to_ddl(layout)}>>"))
    )


def find_schema_mismatches(actual: Layout, expected: Layout) -> list[str]:
    """Return a message for each expected column that is missing or has the wrong type."""
    actual = {name.lower(): data_type for name, data_type in actual.items()}
    return [
        (
            f"{name} is {actual[name]}, not {data_type}"
            if name in actual
            else f"{name} is missing"
        )
        for name, data_type in expected.items()
        if actual.get(name) != data_type
    ]
