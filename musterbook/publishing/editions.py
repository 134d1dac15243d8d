"""Atomic publishing and rollback of the seven census tables.

A run writes a new generation alongside the existing ones, then commits a single small manifest. Readers see the
previous edition until the commit, and a failed run leaves only an unreferenced folder. Nothing is overwritten or
deleted, so readers keep a consistent snapshot of the edition they opened.
"""

import logging
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from musterbook import codes
from musterbook.functions.dates import MonthDay
from musterbook.operators.compare import compare_totals
from musterbook.operators.selection import union_all
from musterbook.plans.census import Census
from musterbook.publishing.manifests import (
    EditionError,
    Manifest,
    ManifestStore,
    PartitionChecksum,
)
from musterbook.publishing.publication import (
    CENSUS_TABLES,
    Edition,
    Publication,
    PublishedTables,
)
from musterbook.publishing.seals import (
    find_corrupted_years,
    open_edition,
    seal_states,
    compute_checksums,
)
from musterbook.rules import CURRENT, Rules
from musterbook.sources import files
from musterbook.sources.calendars import Calendar
from musterbook.sources.layout import create_literal_df, text
from musterbook.sources.scratch import materialize, resolve_output_folder

log = logging.getLogger(__name__)

_GENERATIONS = "generations"
_HISTORY = {
    "edition": "int",
    **text("state", "action", "committed_at", "generation"),
    "years": "array<int>",
}


@dataclass(frozen=True)
class _Generation:
    """The seven tables written by one run. ``name`` is their path relative to the publication folder."""

    name: str
    tables: Publication
    years: list[int]
    seals: list[PartitionChecksum]


def republish_as_one_unit(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    max_loss: float | None = None,
) -> DataFrame:
    """Rebuild all seven tables and publish them atomically as a new edition of ``target``.

    Existing unversioned tables in ``target`` become the previous edition. From then on, every job that publishes the
    seven tables there adds an edition. If ``max_loss`` is set, the edition is rejected when any year of any table would
    lose more than that fraction of its rows, e.g. due to truncated input. Returns row and person counts per table and
    year.
    """
    return publish_edition(
        Census(spark, source), resolve_output_folder(spark, target), max_loss=max_loss
    ).summary()


def roll_back_publication(
    spark: SparkSession, source: str, edition: int | None = None
) -> DataFrame:
    """Roll back the publication in ``source`` to its previous edition.

    No extracts are needed and no tables are written. The years being restored are verified against their checksums,
    and corruption fails the job. Repeated calls roll back further; pass ``edition`` to restore a specific one.
    Returns row and person counts per table and year for the restored edition.
    """
    manifest_store = ManifestStore(spark, source)
    current = manifest_store.current()
    if current is None or (edition is None and current.earlier is None):
        raise EditionError(f"{source} has no earlier edition to restore.")
    restored = manifest_store.read(current.earlier if edition is None else edition)
    tables = Edition(spark, source, restored)
    if corrupted_years := find_corrupted_years(
        seal_states(tables, {*tables.years()} - {*restored.years_shared_with(current)})
    ):
        raise EditionError(
            f"Edition {restored.edition} of {source} is damaged in {_format_findings(corrupted_years)}."
        )
    manifest = manifest_store.commit(
        current, "roll_back", restored.generations, restored.earlier, restored.seals
    )
    log.info(
        "Edition %d of %s restores edition %d",
        manifest.edition,
        source,
        restored.edition,
    )
    return Edition(spark, source, manifest).summary()


def repair_publication(
    spark: SparkSession,
    source: str,
    target: str,
    rules: Rules = CURRENT,
    day: MonthDay = codes.CENSUS_DAY,
    detailed: bool = False,
    calendar: Iterable[tuple] | None = None,
) -> DataFrame:
    """Rebuild the years in ``target`` that fail checksum verification, using the extracts in ``source``.

    The rebuilt years are committed as a new edition only if they exactly match what was published, so pass the same
    options as the original run. The repair supersedes the corrupted edition, and a rollback skips both. Returns, per
    table and year, the current ``row_count``, the state ``found`` before the repair, and whether it was ``rebuilt``.
    """
    edition = open_edition(spark, resolve_output_folder(spark, target))
    current = edition.manifest
    states_df = materialize(seal_states(edition), "seal_states")
    if years := find_corrupted_years(states_df):
        schedule = None if calendar is None else Calendar(calendar).only(years)
        generation = _store_generation(
            Census(spark, source, years, rules, day, detailed, schedule), edition.folder
        )
        expected_checksums = {
            checksum for checksum in current.seals if checksum.year in years
        }
        if mismatches := {
            f"{c.table} in {c.year}"
            for c in expected_checksums.symmetric_difference(generation.seals)
        }:
            raise EditionError(
                f"{source} does not give what was published of {_format_findings(mismatches)}."
            )
        _commit_edition(
            ManifestStore(spark, edition.folder),
            current,
            "repair",
            generation,
            current.earlier,
            keep_other_years=True,
        )
    is_rebuilt = col("cyear").isin(years)
    row_count = when(is_rebuilt, col("sealed_rows")).otherwise(col("stored_rows"))
    return states_df.select(
        "output_name",
        "cyear",
        row_count.alias("row_count"),
        col("state").alias("found"),
        is_rebuilt.alias("rebuilt"),
    )


def publication_history(spark: SparkSession, source: str) -> DataFrame:
    """Return the history of the publication in ``source``, with one row per edition and referenced generation.

    ``state`` is current, restorable or withdrawn. A generation with no edition is unfinished: its run failed, was
    rejected or is still in progress. Only the folders of current and restorable rows need to be retained.
    """
    manifest_store = ManifestStore(spark, source)
    manifests = {
        number: manifest_store.read(number) for number in manifest_store.editions()
    }
    states, number = {}, max(manifests, default=None)
    while number is not None:
        states[number] = "restorable" if states else "current"
        number = manifests[number].earlier
    rows = [
        (
            number,
            states.get(number, "withdrawn"),
            manifest.action,
            manifest.committed_at,
            generation,
            years,
        )
        for number, manifest in manifests.items()
        for generation, years in manifest.generations.items()
    ]
    generations = {
        f"{_GENERATIONS}/{name}"
        for name in files.list_child_names(spark, f"{source}/{_GENERATIONS}")
    }
    uncommitted = generations.difference(
        *(manifest.generations for manifest in manifests.values())
    )
    rows += [
        (None, "unfinished", None, None, generation, None)
        for generation in sorted(uncommitted)
    ]
    return create_literal_df(spark, rows, _HISTORY)


def publish_census(
    census: Census, target: str | None, keep_other_years: bool = False
) -> PublishedTables:
    """Write the seven tables as a new edition if ``target`` is versioned, otherwise in place."""
    spark = census.extracts.spark
    folder = resolve_output_folder(spark, target)
    if ManifestStore(spark, folder).editions():
        return publish_edition(census, folder, keep_other_years)
    publication = Publication(spark, folder)
    publication.store_census(census, keep_other_years)
    return publication


def publish_edition(
    census: Census,
    folder: str,
    keep_other_years: bool = False,
    max_loss: float | None = None,
) -> Edition:
    """Write the seven tables as a new edition. Retained years stay in their generations and are not copied.

    Raises ``EditionError``, without affecting readers, if a concurrent run commits an edition first, or if any year
    of any table would lose more than the fraction ``max_loss`` of its rows.
    """
    if max_loss is not None and not 0 <= max_loss <= 1:
        raise ValueError("A share lies between 0 and 1.")
    spark = census.extracts.spark
    manifest_store = ManifestStore(spark, folder)
    current = manifest_store.current()
    if current and keep_other_years:
        Edition(spark, folder, current).check_stored_layouts(census.layouts)
    generation = _store_generation(census, folder)

    if current is None and set(CENSUS_TABLES) <= set(
        (unversioned := Publication(spark, folder)).names()
    ):
        current = manifest_store.commit(None, "adopt", {".": unversioned.years()}, None)
    if current and max_loss is not None:
        current_edition = Edition(spark, folder, current)
        retained_years = (
            {*current_edition.years()} - {*generation.years}
            if keep_other_years
            else set()
        )
        _check_row_loss(current_edition, generation.tables, retained_years, max_loss)
    action = "append" if keep_other_years else "rebuild"
    return _commit_edition(
        manifest_store,
        current,
        action,
        generation,
        current and current.edition,
        keep_other_years,
    )


def _store_generation(census: Census, folder: str) -> _Generation:
    name = f"{_GENERATIONS}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:12]}"
    tables = Publication(census.extracts.spark, f"{folder}/{name}")
    tables.store_census(census, keep_other_years=False)
    return _Generation(
        name,
        tables,
        sorted({*census.years("person_position_job"), *tables.years()}),
        compute_checksums(tables),
    )


def _commit_edition(
    manifest_store: ManifestStore,
    current: Manifest | None,
    action: str,
    generation: _Generation,
    earlier: int | None,
    keep_other_years: bool,
) -> Edition:
    """Commit a generation as a new edition. Retained years keep their existing generations and checksums."""
    retained = {}
    checksums = []
    years = {*generation.years}
    if current and keep_other_years:
        retained = {
            name: remaining
            for name, old_years in current.generations.items()
            if (remaining := sorted({*old_years} - years))
        }
        checksums = [
            checksum for checksum in current.seals if checksum.year not in years
        ]
    generations = {**retained, generation.name: generation.years}
    manifest = manifest_store.commit(
        current, action, generations, earlier, sorted(checksums + generation.seals)
    )
    log.info("Published edition %d of %s", manifest.edition, manifest_store.folder)
    return Edition(manifest_store.spark, manifest_store.folder, manifest)


def _format_findings(findings: Collection) -> str:
    return ", ".join(map(str, sorted(findings)))


def _check_row_loss(
    current: Edition, staged: Publication, retained_years: set[int], max_loss: float
) -> None:
    """Raise ``EditionError`` if the row count for any table and year drops by more than the fraction ``max_loss``.

    Counting reads no data columns, and at most one row per table and year is collected to the driver.
    """

    def build_count_input(tables: PublishedTables) -> DataFrame:
        dfs = (
            tables.read(name).select(lit(name), "cyear", lit(1))
            for name in CENSUS_TABLES
        )
        return union_all(df.toDF("name", "cyear", "rows") for df in dfs).filter(
            ~col("cyear").isin(retained_years)
        )

    counts_df = compare_totals(
        build_count_input(staged),
        build_count_input(current),
        ["name", "cyear"],
        ["rows"],
    ).fillna({"rows_new": 0})
    violations_df = counts_df.filter(
        expr("(rows_old - rows_new) / rows_old") > max_loss
    )
    if violations := sorted(
        violations_df.select("name", "cyear", "rows_old", "rows_new").collect()
    ):
        details = "; ".join(
            f"{name} in {year} from {before} to {after}"
            for name, year, before, after in violations
        )
        raise EditionError(
            f"{staged.folder} is held back, because rows would fall: {details}"
        )
