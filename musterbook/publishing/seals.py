"""Verify the integrity of a published edition using partition checksums.

Parquet detects a corrupt file, but not a missing, duplicated or rewritten one. A manifest therefore records a checksum
in ``seals`` for each table and year: the row count and the sum of the row hashes. It is independent of row order and
of how rows are split across files, so it remains valid after a storage migration or an identical rebuild.
This detects accidental corruption, not tampering by someone who can also write manifests.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from musterbook.functions.logic import first_match
from musterbook.operators.compare import compare_totals
from musterbook.operators.selection import union_all
from musterbook.plans.layouts import DETAILED_LAYOUTS
from musterbook.publishing.manifests import (
    EditionError,
    ManifestStore,
    PartitionChecksum,
)
from musterbook.publishing.publication import CENSUS_TABLES, Edition, Publication
from musterbook.sources.layout import create_literal_df, quoted

INTACT, UNSEALED = "intact", "unsealed"

_CHECKSUM_LAYOUT = {
    "output_name": "string",
    "cyear": "int",
    "row_count": "bigint",
    "checksum": "decimal(38,0)",
}


def verify_publication(
    spark: SparkSession, source: str, edition: int | None = None
) -> DataFrame:
    """Check that each table and year of the publication in ``source`` still contains exactly the published rows.

    ``edition`` defaults to the current one. Returns the expected (``sealed_rows``) and readable (``stored_rows``) row
    counts and a ``state``: intact, rows_lost, rows_added, altered (same count, different checksum), or unsealed for a
    year migrated from unversioned tables. An unreadable file counts as lost rows. Each table is scanned once, and only
    partial sums are shuffled.
    """
    return seal_states(open_edition(spark, source, edition))


def open_edition(
    spark: SparkSession, folder: str, edition: int | None = None
) -> Edition:
    """Open the given edition (default: current). Raise ``EditionError`` if the publication has no editions."""
    manifest_store = ManifestStore(spark, folder)
    manifest = (
        manifest_store.current() if edition is None else manifest_store.read(edition)
    )
    if manifest is None:
        raise EditionError(f"{folder} has no editions.")
    return Edition(spark, folder, manifest)


def compute_checksums(publication: Publication) -> list[PartitionChecksum]:
    """Read back the seven stored tables and compute a checksum for each year partition."""
    hashed_dfs = (
        _hash_rows(publication.table(name, DETAILED_LAYOUTS).read(), name)
        for name in CENSUS_TABLES
    )
    sums_df = (
        union_all(hashed_dfs)
        .groupBy("output_name", "cyear")
        .sum("row_count", "checksum")
        .dropna()
    )
    return sorted(
        PartitionChecksum(name, year, count, int(checksum))
        for name, year, count, checksum in sums_df.collect()
    )


def seal_states(edition: Edition, years: Collection[int] | None = None) -> DataFrame:
    """Return the ``verify_publication`` results for ``years`` of an edition (default: all). No other year is read."""
    years = edition.years() if years is None else list(years)
    checksums = [
        checksum for checksum in edition.manifest.seals if checksum.year in years
    ]
    hashed_df = union_all(
        _hash_rows(edition.readable_rows(name), name) for name in CENSUS_TABLES
    )
    comparison_df = compare_totals(
        hashed_df.filter(col("cyear").isin(years)),
        create_literal_df(edition.spark, checksums, _CHECKSUM_LAYOUT),
        ["output_name", "cyear"],
        ["row_count", "checksum"],
    )
    actual_count, expected_count = (
        coalesce(column, lit(0)) for column in ("row_count_new", "row_count_old")
    )
    has_checksum = col("cyear").isin({checksum.year for checksum in checksums})
    failure_cases = [
        (~has_checksum, UNSEALED),
        (actual_count < expected_count, "rows_lost"),
        (actual_count > expected_count, "rows_added"),
        (col("checksum_new") != col("checksum_old"), "altered"),
    ]
    return comparison_df.select(
        "output_name",
        "cyear",
        when(has_checksum, expected_count).alias("sealed_rows"),
        actual_count.alias("stored_rows"),
        first_match(failure_cases, INTACT).alias("state"),
    )


def find_corrupted_years(states_df: DataFrame) -> list[int]:
    """Return the years in which any table failed the ``seal_states`` check, in ascending order."""
    corrupted_df = states_df.filter(~col("state").isin(INTACT, UNSEALED))
    return sorted({year for (year,) in corrupted_df.select("cyear").collect()})


def _hash_rows(df: DataFrame, name: str) -> DataFrame:
    """Hash each row for the partition checksum. Values are hashed with their column name, and nulls are skipped."""
    hash_inputs = (
        f"nvl2({quoted(column)}, '{column}', NULL), {quoted(column)}"
        for column in sorted(df.columns)
    )
    checksum_expr = (
        f"CAST(xxhash64({', '.join(hash_inputs)}) AS {_CHECKSUM_LAYOUT['checksum']})"
    )
    return df.selectExpr(f"'{name}'", "cyear", "1L", checksum_expr).toDF(
        *_CHECKSUM_LAYOUT
    )
