"""Write lossless CSV exports and read yearly CSV extracts with schema drift."""

import re
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from musterbook.operators.selection import union_all
from musterbook.session import map_concurrently
from musterbook.sources import files
from musterbook.sources.layout import Layout, to_ddl, create_empty_df, text

# Nulls are encoded as empty fields and empty strings as "". Quoted values may span lines;
# the line ending is detected per file.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Date formats seen in the extracts, e.g. 2013-10-01 and 01-OCT-2011.
DATE_FORMATS = ("yyyy-MM-dd", "dd-MMM-yyyy")

_YEAR_FOLDER_PATTERN = re.compile(r"(?![._])\D*(\d{4})")


def write_csv(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write a DataFrame to a directory of CSV files with headers. ``mode`` is the Spark save mode."""
    df.write.options(**CSV_OPTIONS).csv(path, mode=mode)


def read_yearly_csv(spark: SparkSession, directory: str, layout: Layout) -> DataFrame:
    """Read subdirectories with a year suffix, such as ``extract_2011``, into one DataFrame with schema ``layout``.

    Columns are matched by header name, ignoring order and case. Missing columns are null and extra columns are
    dropped; ``cyear`` comes from the directory name. A value that cannot be cast to its type fails the job.
    """
    if not files.exists(spark, directory):
        raise FileNotFoundError(directory)
    matches = filter(
        None,
        map(_YEAR_FOLDER_PATTERN.fullmatch, files.list_child_names(spark, directory)),
    )
    year_by_path = {f"{directory}/{match[0]}": int(match[1]) for match in matches}
    dfs = map_concurrently(
        spark,
        lambda path: _read_csv_extract(spark, path, year_by_path[path], layout),
        year_by_path,
    )
    return union_all([create_empty_df(spark, layout), *dfs])


def _read_csv_extract(
    spark: SparkSession, path: str, year: int, layout: Layout
) -> DataFrame:
    # Spark also reads quoted empty strings as null, unless nullValue is a sentinel that never occurs in the data.
    options = {
        **CSV_OPTIONS,
        "multiLine": True,
        "nullValue": uuid4().hex,
        "mode": "FAILFAST",
    }
    header = [name.lower() for name in spark.read.options(**options).csv(path).columns]
    raw_df = (
        spark.read.options(**options, enforceSchema=False)
        .schema(to_ddl(text(*header)))
        .csv(path)
    )
    exprs = {
        name: _build_parse_expr(name, layout[name]) for name in header if name in layout
    } | {"cyear": year}
    return raw_df.selectExpr(*(f"{expr} AS {name}" for name, expr in exprs.items()))


def _build_parse_expr(name: str, data_type: str) -> str:
    if data_type != "date":
        return f"CAST({name} AS {data_type})"
    *lenient_exprs, strict_expr = (
        f"to_date({name}, '{pattern}')" for pattern in DATE_FORMATS
    )
    return (
        f"coalesce({', '.join(f'try_{expr}' for expr in lenient_exprs)}, {strict_expr})"
    )
