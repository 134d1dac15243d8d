"""Detect schema drift where columns are missing from some files of an extract.

When a year arrives in several batches, one batch may omit a column, which then reads as null for its rows. Jobs that
write tables fail if the column is required; this report covers all columns and lists every affected file.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
)

from musterbook.operators.joins import splittable_join
from musterbook.operators.selection import union_all
from musterbook.session import map_concurrently
from musterbook.sources import files
from musterbook.sources.extracts import Extracts
from musterbook.sources.layout import to_ddl, create_literal_df, quoted
from musterbook.sources.schemas import SOURCE_LAYOUTS, get_required_columns
from musterbook.sources.scratch import materialize, resolve_output_folder
from musterbook.sources.yearly_table import write_report

_COLUMN_KEY = ("table_name", "cyear", "column_name")


def extract_file_gaps(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Find columns that are missing from some files of an extract but populated in other files of the same year.

    Returns per table, year and column: whether it is required (``needed``), the ``rows_without`` it and the year's
    ``row_count``. Files that need redelivery are listed in ``file_gaps`` in ``target``. A single scan counts non-null
    values per file. Footers are read only for files with no values in such a column, to distinguish a missing column
    from an all-null one.
    """
    extracts = Extracts(spark, source, as_stored=True)
    counts = materialize(
        union_all(_count_values_per_file(extracts, table) for table in SOURCE_LAYOUTS),
        "file_counts",
    )
    totals = counts.groupBy(*_COLUMN_KEY).agg(
        F.sum("file_rows").alias("row_count"), F.sum("filled").alias("filled")
    )
    all_null = splittable_join(
        counts.filter("filled = 0"),
        totals.filter("filled > 0").drop("filled"),
        _COLUMN_KEY,
    )

    candidate_files = [file for (file,) in all_null.select("file").distinct().collect()]
    file_columns = map_concurrently(
        spark,
        lambda file: (file, sorted(files.column_names(spark, file))),
        candidate_files,
    )
    file_schemas = create_literal_df(
        spark, file_columns, {"file": "string", "stored": "array<string>"}
    )
    missing_columns = all_null.join(file_schemas, "file").filter(
        ~array_contains("stored", col("column_name"))
    )
    gaps = write_report(
        missing_columns.drop("stored", "filled"),
        f"{resolve_output_folder(spark, target)}/file_gaps",
    )
    return gaps.groupBy(*_COLUMN_KEY, "needed", "row_count").agg(
        F.sum("file_rows").alias("rows_without")
    )


def _count_values_per_file(extracts: Extracts, table: str) -> DataFrame:
    """Count rows (``file_rows``) and non-null values (``filled``) per year, file and column."""
    layout = dict(extracts.table(table).dtypes)
    columns = [column for column in layout if column != "cyear"]
    df = extracts.spark.read.schema(to_ddl(layout)).parquet(extracts.path(table))
    non_null_counts = map_from_arrays(
        lit(columns), array(*(count(quoted(column)) for column in columns))
    )
    return (
        df.groupBy("cyear", df.metadataColumn("_metadata")["file_path"].alias("file"))
        .agg(count("*").alias("file_rows"), non_null_counts.alias("counts"))
        .select(
            "cyear",
            "file",
            "file_rows",
            explode("counts").alias("column_name", "filled"),
        )
        .withColumns(
            {
                "table_name": lit(table),
                "needed": col("column_name").isin(get_required_columns(table)),
            }
        )
    )
