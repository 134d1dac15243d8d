"""Export individual years of the seven census tables to the reporting database.

The database has narrower types than Spark: strings are limited to 255 code points and integers to 32 bits. A row that
exceeds these limits is an overflow row (``misfit`` in output names). Values are never truncated.
"""

import logging
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count_if,
    lit,
    posexplode,
    sort_array,
    split,
)

from musterbook.functions.measures import total
from musterbook.operators.compare import matched_condition_names
from musterbook.operators.selection import union_all
from musterbook.plans.layouts import (
    ACADEMIC_FTE_MEASURES,
    LAYOUTS,
    STAFF_FTE_MEASURES,
    person_id_column,
)
from musterbook.publishing.publication import (
    CENSUS_TABLES,
    PublishedTables,
    open_publication,
)
from musterbook.publishing.revisions import store_changes
from musterbook.quality.reconcile import yearly_fte_differences
from musterbook.session import map_concurrently
from musterbook.sources.database import exceeds_column_limits, build_overflow_checks
from musterbook.sources.destinations import (
    Destination,
    FileDestination,
    open_destination,
)
from musterbook.sources.layout import create_literal_df, text
from musterbook.sources.scratch import materialize, resolve_output_folder
from musterbook.sources.yearly_table import YearlyTable, write_report

log = logging.getLogger(__name__)

# Measures whose yearly totals are reconciled after a load.
_FTE_MEASURES = {
    "cost_fund_distribution": ("fte_funding_derived", "gffte"),
    "nonacademic_fte_detail": ("fte_total",),
    "academic_fte_by_fund_unit": ACADEMIC_FTE_MEASURES,
    "nonacademic_fte_by_fund_unit": STAFF_FTE_MEASURES,
}


class ValueOverflowError(ValueError):
    """Raised when published values exceed the destination's column limits."""


def export_census_year(
    spark: SparkSession,
    source: str,
    destination: str,
    years: Collection[int] | None = None,
    target: str | None = None,
    set_aside: bool = False,
    connection: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load the given years (default: the latest) of the publication in ``source`` into the reporting database.

    ``destination`` is a JDBC URL, or a folder for files with the same column types. Reloading a year overwrites only
    that year, and a failed load leaves the table unchanged. All seven tables are validated first. Overflow rows fail
    the export before any write, unless ``set_aside`` is enabled to quarantine them in ``misfits`` under ``target``.

    Also writes two reports to ``target``: the declared ``column_types``, and ``fte_totals`` comparing the destination
    with the publication. Returns counts of loaded rows, people and quarantined rows per table and year.
    """
    publication = open_publication(spark, source)
    folder = resolve_output_folder(spark, target)
    sink = open_destination(spark, destination, LAYOUTS, connection)
    years = _years_to_load(publication, years)
    published_dfs = {
        name: publication.read(name).filter(col("cyear").isin(years))
        for name in CENSUS_TABLES
    }

    map_concurrently(spark, sink.check_layout, CENSUS_TABLES)
    overflow_dfs = dict(
        zip(
            CENSUS_TABLES,
            map_concurrently(spark, _materialize_overflow_rows, published_dfs.values()),
            strict=True,
        )
    )
    if violations := sorted(_count_overflow_rows(overflow_dfs).collect()):
        details = "; ".join(
            f"{count} of {name} in {year} ({columns})"
            for name, year, count, columns in violations
        )
        if not set_aside:
            raise ValueOverflowError(f"Rows do not fit the destination: {details}")
        log.warning("Setting rows aside: %s", details)

    if years:
        sink.replace_years(
            {name: _drop_overflow_rows(df) for name, df in published_dfs.items()}, years
        )

    def quarantine_rows(name: str) -> DataFrame:
        table = YearlyTable(
            spark, f"{folder}/misfits/{name}", dict(overflow_dfs[name].dtypes)
        )
        return table.replace_years(overflow_dfs[name], years)

    quarantined_dfs = dict(
        zip(
            CENSUS_TABLES,
            map_concurrently(spark, quarantine_rows, CENSUS_TABLES),
            strict=True,
        )
    )
    loaded_totals_df = _write_export_reports(sink, publication, folder)
    return (
        union_all([loaded_totals_df, _count_overflow_rows(quarantined_dfs)])
        .groupBy("output_name", "cyear")
        .agg(
            *(
                total(column, "bigint").alias(column)
                for column in ("loaded_rows", "people", "misfit_rows")
            ),
            F.max("misfit_columns").alias("misfit_columns"),
        )
    )


def audit_delivery(
    spark: SparkSession,
    source: str,
    destination: str,
    years: Collection[int] | None = None,
    target: str | None = None,
    connection: Mapping[str, str] | None = None,
) -> DataFrame:
    """Reconcile the reporting database with the publication row by row for the given years (default: the latest).

    This catches differences that totals miss, such as manual edits and deletes offset by inserts. Overflow rows are
    not expected in the destination. Mismatched rows are written to ``discrepancies`` in ``target``. Returns, for each
    table and year that differs, counts of rows added and removed in the destination and of people affected. An empty
    result means the data matches.
    """
    publication = open_publication(spark, source)
    sink = open_destination(spark, destination, LAYOUTS, connection)
    years = publication.years()[-1:] if years is None else sorted({*years})

    def read_actual(name: str) -> DataFrame:
        """Read a stable snapshot of a destination table, since the comparison scans it twice.

        Files are listed only once, but a database can change between scans, so its rows are materialized.
        """
        if not years:
            return read_expected(name)
        df = sink.read(name, years)
        return df if isinstance(sink, FileDestination) else materialize(df, "delivered")

    def read_expected(name: str) -> DataFrame:
        return _drop_overflow_rows(
            publication.read(name).filter(col("cyear").isin(years))
        )

    return store_changes(
        spark,
        read_actual,
        read_expected,
        f"{resolve_output_folder(spark, target)}/discrepancies",
    )


def _years_to_load(
    publication: PublishedTables, years: Collection[int] | None
) -> list[int]:
    """Resolve the years to load. Unpublished years are rejected, as loading one would clear it in the destination."""
    published_years = publication.years()
    if unknown_years := sorted({*(years or ())} - {*published_years}):
        raise ValueError(
            f"{publication.folder} has nothing for {', '.join(map(str, unknown_years))}."
        )
    return published_years[-1:] if years is None else sorted({*years})


def _materialize_overflow_rows(rows: DataFrame) -> DataFrame:
    """Materialize overflow rows so that counting and quarantining share one scan.

    The offending column names are computed only for these rows.
    """
    layout = dict(sorted(rows.dtypes))
    overflow_df = rows.filter(exceeds_column_limits(layout)).withColumn(
        "misfit_columns", matched_condition_names(build_overflow_checks(layout))
    )
    return materialize(overflow_df, "misfits")


def _drop_overflow_rows(rows: DataFrame) -> DataFrame:
    return rows.filter(~exceeds_column_limits(dict(rows.dtypes)))


def _output_name_column(name: str) -> Column:
    return lit(name).alias("output_name")


def _count_overflow_rows(misfits: Mapping[str, DataFrame]) -> DataFrame:
    overflow_columns = posexplode(split("misfit_columns", ",")).alias("place", "column")
    violations_df = union_all(
        df.select(_output_name_column(name), "cyear", overflow_columns)
        for name, df in misfits.items()
    )
    return violations_df.groupBy("output_name", "cyear").agg(
        count_if(col("place") == 0).alias("misfit_rows"),
        array_join(sort_array(collect_set("column")), ",").alias("misfit_columns"),
    )


def _write_export_reports(
    sink: Destination, publication: PublishedTables, folder: str
) -> DataFrame:
    """Write the ``column_types`` and ``fte_totals`` reports and return the destination's totals.

    Aggregation is pushed down to the destination, so no detail rows are read back.
    """
    spark = publication.spark
    column_types = [
        (name, *column)
        for name in CENSUS_TABLES
        for column in sink.column_types(name).items()
    ]
    column_types_df = create_literal_df(
        spark, column_types, text("output_name", "column_name", "destination_type")
    )
    write_report(column_types_df, f"{folder}/column_types")

    totals_dfs = (
        sink.yearly_totals(
            name, person_id_column(name), _FTE_MEASURES.get(name, ())
        ).select(_output_name_column(name), "*")
        for name in CENSUS_TABLES
    )
    loaded_totals_df = materialize(
        union_all(totals_dfs).withColumn("cyear", col("cyear").cast("int")), "loaded"
    )
    published_dfs = [
        publication.read(name).select("cyear", *measures)
        for name, measures in _FTE_MEASURES.items()
    ]
    comparison_df = yearly_fte_differences(
        [loaded_totals_df],
        published_dfs,
        [m for measures in _FTE_MEASURES.values() for m in measures],
    )
    column_renames = {"new_total": "destination_total", "old_total": "published_total"}
    write_report(
        comparison_df.withColumnsRenamed(column_renames), f"{folder}/fte_totals"
    )
    return loaded_totals_df
