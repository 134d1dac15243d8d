"""Detect Parquet files with missing columns, using a distributed scan that mostly reads only the footers.

Spark reads a missing column as null, indistinguishable from an all-null column, unless the column has a default. Each
column is therefore given a sentinel default, and the scan filters on it. For files that have every column, the
statistics rule out the sentinels, so all row groups are skipped.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, map_from_arrays, when
from pyspark.sql.types import StructType

from musterbook.functions.logic import any_of
from musterbook.sources.layout import Layout, to_ddl, quoted

# Field metadata key for the default value that Spark uses when a file lacks the column.
_DEFAULT_KEY = "EXISTS_DEFAULT"
_INTEGER_DIGITS = {"int": 9, "bigint": 18}


def find_missing_columns(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Return a (``cyear``, ``file``, ``column_name``) row for each ``layout`` column missing from a file.

    Supports string, date, integer and decimal columns. A file could contain a sentinel by coincidence, so the scan runs
    twice with different sentinels: no stored value can equal both. Filters on ``cyear`` are pushed down to both scans.
    """
    first_df, second_df = (
        _find_first_default_rows(spark, path, layout, variant) for variant in (1, 2)
    )
    return first_df.intersect(second_df).drop("row_index")


def _find_first_default_rows(
    spark: SparkSession, path: str, layout: Layout, variant: int
) -> DataFrame:
    defaults = {
        name: _sentinel_literal(data_type, variant)
        for name, data_type in layout.items()
    }
    schema = StructType.fromDDL(to_ddl(layout))
    for field in schema:
        field.metadata = {_DEFAULT_KEY: defaults[field.name]}
    df = spark.read.schema(schema.add("cyear", "integer")).parquet(path)

    is_default = [
        expr(f"{quoted(name)} = {default}") for name, default in defaults.items()
    ]
    first_row_indexes = array(
        *(
            F.min(when(condition, col("_metadata.row_index")))
            for condition in is_default
        )
    )
    return (
        df.filter(any_of(is_default))
        .groupBy("cyear", col("_metadata.file_path").alias("file"))
        .agg(map_from_arrays(lit(list(layout)), first_row_indexes).alias("first_rows"))
        .select(
            "cyear", "file", explode("first_rows").alias("column_name", "row_index")
        )
        .dropna(subset="row_index")
    )


def _sentinel_literal(data_type: str, variant: int) -> str:
    """Return a SQL literal outside the range of values expected in the extracts."""
    if data_type == "string":
        return f"'\U0010ffff{variant}'"
    if data_type == "date":
        return f"DATE '1600-01-0{variant}'"
    precision, scale = map(
        int, re.findall(r"\d+", data_type) or (_INTEGER_DIGITS[data_type], 0)
    )
    return f"CAST({variant - 10 ** (precision - scale)} AS {data_type})"
