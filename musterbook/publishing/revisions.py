"""Row-level diffs between two versions of the seven census tables.

No published table has a unique key, so versions are compared as multisets of whole rows. An updated row counts as one
removal and one addition, and a row that occurs three times instead of once counts as two additions.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    explode,
    greatest,
    isnull,
    lit,
)

from musterbook.operators.compare import compare_multisets, row_hash
from musterbook.operators.joins import prefilter_by_keys
from musterbook.operators.selection import union_all
from musterbook.plans.layouts import person_id_column
from musterbook.publishing.manifests import EditionError, ManifestStore
from musterbook.publishing.publication import CENSUS_TABLES, Edition
from musterbook.session import map_concurrently
from musterbook.sources.layout import quoted
from musterbook.sources.scratch import materialize, resolve_output_folder
from musterbook.sources.yearly_table import write_report

TableReader = Callable[[str], DataFrame]


def publication_changes(
    spark: SparkSession,
    source: str,
    since: int | None = None,
    target: str | None = None,
) -> DataFrame:
    """Report the rows added and removed by the current edition of the publication in ``source``.

    The baseline is edition ``since``, by default the previous one. Years that both editions take from the same
    generation are identical and are skipped, so only one year is read after a yearly run. Writes the changed rows to
    ``changes`` in ``target`` and returns the counts from ``store_changes``.
    """
    manifest_store = ManifestStore(spark, source)
    current = manifest_store.current()
    if current is None:
        raise EditionError(f"{source} has no editions to compare.")
    baseline = manifest_store.read(current.edition - 1 if since is None else since)
    may_differ = ~col("cyear").isin(current.years_shared_with(baseline))

    def read_table(edition: Edition, name: str) -> DataFrame:
        return edition.read(name).filter(may_differ)

    read_new, read_old = (
        partial(read_table, Edition(spark, source, manifest))
        for manifest in (current, baseline)
    )
    return store_changes(
        spark, read_new, read_old, f"{resolve_output_folder(spark, target)}/changes"
    )


def store_changes(
    spark: SparkSession, new: TableReader, old: TableReader, folder: str
) -> DataFrame:
    """Write each census table's ``diff_rows`` result to ``folder``, under the table's name.

    Returns ``rows_added``, ``rows_removed`` and ``people_affected`` for each table and year with any change.
    """

    def write_diff(name: str) -> DataFrame:
        stored_df = write_report(diff_rows(new(name), old(name)), f"{folder}/{name}")
        return stored_df.select(
            lit(name), "cyear", person_id_column(name), "row_change"
        )

    row_change = col("row_change")
    diff_dfs = map_concurrently(spark, write_diff, CENSUS_TABLES)
    return (
        union_all(
            df.toDF("output_name", "cyear", "pers_id", "row_change") for df in diff_dfs
        )
        .groupBy("output_name", "cyear")
        .agg(
            F.sum(greatest(row_change, lit(0))).alias("rows_added"),
            F.sum(greatest(-row_change, lit(0))).alias("rows_removed"),
            count_distinct("pers_id").alias("people_affected"),
        )
    )


def diff_rows(new: DataFrame, old: DataFrame) -> DataFrame:
    """Return each distinct row whose count differs between two versions of a yearly table, with the difference.

    ``row_change`` is the new count minus the old count: positive for additions, negative for removals. Row hashes
    identify the changed rows. Only the affected years are then read again, and those rows are counted by value.
    """
    mismatches_df = compare_multisets(new, old, ["cyear"]).filter(
        "new_rows != old_rows"
    )
    changed_hashes_df = materialize(
        mismatches_df.select("cyear", "row_hash"), "changes"
    )
    changed_years = [
        year for (year,) in changed_hashes_df.select("cyear").distinct().collect()
    ]
    in_changed_year = col("cyear").isin(changed_years) | (
        isnull("cyear") & lit(None in changed_years)
    )
    signed_df = new.selectExpr("*", "1L AS row_change").unionByName(
        old.selectExpr("*", "-1L AS row_change")
    )
    # Use explode because a plain projection would recompute the hash wherever a filter references it.
    hashed_df = signed_df.filter(in_changed_year).withColumn(
        "row_hash", explode(array(row_hash(new.columns)))
    )
    return (
        prefilter_by_keys(hashed_df, changed_hashes_df.drop("cyear"), ["row_hash"])
        .groupBy(*map(quoted, new.columns))
        .agg(F.sum("row_change").alias("row_change"))
        .filter("row_change != 0")
    )
