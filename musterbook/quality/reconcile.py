"""Compare rebuilt tables with an earlier publication of the same tables."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from musterbook.functions.funds import SOURCE_COLUMNS
from musterbook.functions.measures import FTE_TYPE
from musterbook.operators import compare
from musterbook.operators.reshape import replicate_rows, unpivot_groups
from musterbook.operators.selection import union_all
from musterbook.plans.layouts import (
    ACADEMIC_FTE_MEASURES,
    LAYOUTS,
    STAFF_FTE_MEASURES,
    person_id_column,
)
from musterbook.publishing.publication import open_publication
from musterbook.sources.csv_files import write_csv
from musterbook.sources.database import is_jdbc_url
from musterbook.sources.destinations import Destination, open_destination
from musterbook.sources.layout import conform_to_layout, select_layout
from musterbook.sources.schemas import PERSON_KEY
from musterbook.sources.scratch import materialize, resolve_output_folder
from musterbook.sources.yearly_table import write_report

SALARY_TOLERANCE = 1.0

_ACADEMIC_FIELDS = (
    "citizen",
    "ethnic",
    "fixed_term_faculty",
    "fixed_term_staff",
    "rankpc",
    "rpname",
    "sal_fte",
    "statc",
)
_RANKED_FACULTY_FIELDS = ("rankpc", "rpname")
_STAFF_ACCOUNT_KEY = (*PERSON_KEY, "cuc", "account")
_STAFF_FIELDS = ("fund", "ethnic_code")
_FUND_UNIT_MEASURES = (*ACADEMIC_FTE_MEASURES, *STAFF_FTE_MEASURES)
_DETAIL_COLUMNS = {
    "academic_detail": (*PERSON_KEY, *_ACADEMIC_FIELDS),
    "nonacademic_fte_detail": (
        *_STAFF_ACCOUNT_KEY,
        *_STAFF_FIELDS,
        "fte_total",
        *SOURCE_COLUMNS,
    ),
}


def academic_differences(new: DataFrame, old: DataFrame, folder: str) -> DataFrame:
    """Report academic rows missing from the old table, and each person's mismatched row pairs and fields.

    Rank fields are compared only for ranked faculty, and salary differences within ``SALARY_TOLERANCE`` are ignored.
    Mismatches on the fixed-term faculty flag are also exported as CSV to ``fixed_term_differences`` in ``folder``.
    """
    diff_conditions = {name: compare.differs(name) for name in _ACADEMIC_FIELDS}
    diff_conditions["sal_fte"] = compare.differs("sal_fte", SALARY_TOLERANCE)
    for name in _RANKED_FACULTY_FIELDS:
        diff_conditions[name] &= col("ranked_faculty") == 1
    fixed_term_cols = [
        "fixed_term_faculty",
        "fixed_term_staff",
        "fixed_term_faculty_old",
        "fixed_term_staff_old",
    ]
    differences = (
        compare.join_old_rows(new, old, PERSON_KEY, _ACADEMIC_FIELDS)
        .withColumn(
            "differing",
            when(~col("missing"), compare.matched_condition_names(diff_conditions)),
        )
        .filter(col("missing") | isnotnull("differing"))
        .select(
            *PERSON_KEY,
            "missing",
            "differing",
            "sal_fte",
            "sal_fte_old",
            *fixed_term_cols,
            "old_rows",
        )
        .fillna({"old_rows": 1})
    )
    report_df = write_report(
        replicate_rows(differences, "old_rows"), f"{folder}/academic_differences"
    )
    reclassified_df = report_df.filter(
        ~col("missing") & diff_conditions["fixed_term_faculty"]
    )
    write_csv(
        reclassified_df.select(*PERSON_KEY, *fixed_term_cols),
        f"{folder}/fixed_term_differences",
        "overwrite",
    )
    return report_df.drop(*fixed_term_cols)


def staff_fte_differences(new: DataFrame, old: DataFrame, folder: str) -> DataFrame:
    """Compare total and general-fund staff FTE between the two tables by year, person, unit and account.

    Units with keys in only one table are written to ``one_sided_units`` in ``folder``; they usually indicate
    an org that the two hierarchies map to different units.
    """
    measures = ["fte_total", "fte_gf"]
    total_cols = [
        f"{measure}_{side}" for measure in measures for side in ("new", "old")
    ]
    comparison_df = compare.compare_totals(
        new, old, _STAFF_ACCOUNT_KEY, measures
    ).select(
        *_STAFF_ACCOUNT_KEY,
        "outcome",
        *(col(name).cast(FTE_TYPE) for name in total_cols),
    )
    report_df = write_report(comparison_df, f"{folder}/staff_fte_differences")
    unmatched_df = report_df.filter(
        col("outcome").isin(compare.ONLY_NEW, compare.ONLY_OLD)
    )
    write_report(
        unmatched_df.select("cyear", "cuc").distinct(), f"{folder}/one_sided_units"
    )
    return report_df


def staff_code_differences(new: DataFrame, old: DataFrame) -> DataFrame:
    """Return staff accounts present in both tables whose fund type or ethnic code differs."""
    deduplicated_dfs = (
        df.select(*_STAFF_ACCOUNT_KEY, *_STAFF_FIELDS).distinct() for df in (new, old)
    )
    return (
        compare.join_old_rows(*deduplicated_dfs, _STAFF_ACCOUNT_KEY, _STAFF_FIELDS)
        .withColumn(
            "differing",
            compare.matched_condition_names(
                {name: compare.differs(name) for name in _STAFF_FIELDS}
            ),
        )
        .filter(~col("missing") & isnotnull("differing"))
        .drop("missing", "old_rows")
    )


def yearly_fte_differences(
    new: Iterable[DataFrame],
    old: Iterable[DataFrame],
    measures: Sequence[str] = _FUND_UNIT_MEASURES,
) -> DataFrame:
    """Return each FTE measure's yearly total in the new and old tables, and the difference between them."""
    totals = compare.compare_totals(union_all(new), union_all(old), ["cyear"], measures)
    cols_by_measure = {
        measure: {"new": f"{measure}_new", "old": f"{measure}_old"}
        for measure in measures
    }
    new_total, old_total = (
        coalesce(side, lit(0)).cast(FTE_TYPE) for side in ("new", "old")
    )
    return unpivot_groups(totals, ["cyear"], "measure", cols_by_measure).select(
        "cyear",
        "measure",
        new_total.alias("new_total"),
        old_total.alias("old_total"),
        (new_total - old_total).cast(FTE_TYPE).alias("difference"),
    )


def reconcile_publications(
    spark: SparkSession,
    source: str,
    earlier: str,
    target: str | None = None,
    connection: Mapping[str, str] | None = None,
) -> DataFrame:
    """Reconcile the publication in ``source`` with ``earlier``: another publication or a reporting database JDBC URL.

    Writes the differences in the two detail tables to ``target``, and returns the yearly totals of the
    FTE tables by fund and unit.
    """
    folder = resolve_output_folder(spark, target)
    new_publication = open_publication(spark, source)
    if is_jdbc_url(earlier):
        read_earlier = partial(
            _read_destination_table,
            open_destination(spark, earlier, LAYOUTS, connection),
        )
    else:
        read_earlier = open_publication(spark, earlier).read

    def read_table_pair(name: str) -> tuple[DataFrame, DataFrame]:
        return new_publication.read(name), read_earlier(name)

    academic_differences(*read_table_pair("academic_detail"), folder)
    new_staff, old_staff = read_table_pair("nonacademic_fte_detail")
    staff_fte_differences(new_staff, old_staff, folder)
    write_report(
        staff_code_differences(new_staff, old_staff), f"{folder}/staff_code_differences"
    )
    fund_source_totals = yearly_fte_differences(
        [new_staff], [old_staff], ["fte_total", *SOURCE_COLUMNS]
    )
    write_report(fund_source_totals, f"{folder}/staff_source_totals")
    new, old = zip(
        read_table_pair("academic_fte_by_fund_unit"),
        read_table_pair("nonacademic_fte_by_fund_unit"),
        strict=True,
    )
    return yearly_fte_differences(new, old)


def _read_destination_table(destination: Destination, name: str) -> DataFrame:
    """Materialize only the compared data so it is read once: selected detail columns, or other tables' yearly totals."""
    df = destination.read(name)
    if name in _DETAIL_COLUMNS:
        return materialize(df.select(*_DETAIL_COLUMNS[name]), "earlier")
    measures = [column for column in df.columns if column in _FUND_UNIT_MEASURES]
    totals = destination.yearly_totals(name, person_id_column(name), measures)
    return materialize(
        conform_to_layout(totals, select_layout(LAYOUTS[name], ["cyear", *measures])),
        "earlier",
    )
