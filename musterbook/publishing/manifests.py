"""Manifests that track the editions of a publication.

Each run writes its tables to its own immutable folder, called a *generation*. An *edition* is a version of the
publication that maps each year to a generation. It is committed once its manifest exists, and the highest-numbered
edition is current.
"""

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import SparkSession

from musterbook.sources import files

_MANIFEST_NAME = re.compile(r"(\d+)\.json")


class EditionError(RuntimeError):
    """Raised when the state of a publication's editions does not allow the requested operation."""


class PartitionChecksum(NamedTuple):
    """Row count and checksum of a table's year partition at publish time."""

    table: str
    year: int
    rows: int
    checksum: int


@dataclass(frozen=True)
class Manifest:
    """Metadata for one edition.

    Attributes:
        edition: the edition number, starting at 1.
        action: the operation that created it: adopt, rebuild, append, repair or roll_back.
        generations: the years read from each generation, keyed by its path relative to the publication folder.
        earlier: the edition that a rollback restores, if any.
        seals: one checksum for each non-empty year partition of each table.
    """

    edition: int
    action: str
    committed_at: str
    generations: Mapping[str, Sequence[int]]
    earlier: int | None
    seals: Sequence[PartitionChecksum]

    def years_shared_with(self, other: "Manifest") -> list[int]:
        """Return the years that both editions read from the same generation, and that are therefore identical."""
        shared = (
            {*years} & {*other.generations.get(name, ())}
            for name, years in self.generations.items()
        )
        return sorted(set().union(*shared))


class ManifestStore:
    """Append-only store for the manifests of the publication in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def editions(self) -> list[int]:
        """Return all edition numbers in ascending order."""
        names = files.list_child_names(self.spark, f"{self.folder}/editions")
        return sorted(
            int(match[1]) for match in map(_MANIFEST_NAME.fullmatch, names) if match
        )

    def read(self, edition: int) -> Manifest:
        """Read the manifest of the given edition."""
        if not files.exists(self.spark, self._path(edition)):
            raise EditionError(f"{self.folder} has no edition {edition}.")
        fields = json.loads(files.read_text(self.spark, self._path(edition)))
        checksums = tuple(map(PartitionChecksum._make, fields.pop("seals", ())))
        return Manifest(**fields, seals=checksums)

    def current(self) -> Manifest | None:
        """Return the manifest of the latest edition, or None if there are no editions."""
        editions = self.editions()
        return self.read(editions[-1]) if editions else None

    def commit(
        self,
        base: Manifest | None,
        action: str,
        generations: Mapping[str, Sequence[int]],
        rollback_edition: int | None,
        checksums: Sequence[PartitionChecksum] = (),
    ) -> Manifest:
        """Commit a new edition with optimistic concurrency, raising ``EditionError`` if ``base`` is no longer current."""
        now = datetime.now(UTC).isoformat(timespec="seconds")
        manifest = Manifest(
            base.edition + 1 if base else 1,
            action,
            now,
            generations,
            rollback_edition,
            tuple(checksums),
        )
        try:
            files.create_text_file(
                self.spark, self._path(manifest.edition), json.dumps(asdict(manifest))
            )
        except FileExistsError as exc:
            raise EditionError(
                f"Another run has published edition {manifest.edition} of {self.folder}."
            ) from exc
        return manifest

    def _path(self, edition: int) -> str:
        return f"{self.folder}/editions/{edition:06d}.json"
