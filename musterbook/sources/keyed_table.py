"""Upserts into plain Parquet directories."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from musterbook.functions.logic import all_of
from musterbook.sources import files
from musterbook.sources.layout import Layout, conform_to_layout, to_ddl, create_empty_df


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key. Key comparison is null-safe.

    An upsert writes only its own rows, to ``changes/version=N``, so its cost does not grow with
    the table. Every ``compact_every`` upserts, the changes are compacted into ``snapshots/version=N``.
    Readers use only directories with a ``_SUCCESS`` marker, so partial writes are never
    visible. Directories older than the latest snapshot are no longer read and may be archived.
    """

    spark: SparkSession
    path: str
    layout: Layout
    key: Sequence[str]
    compact_every: int = 16

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        snapshot_versions, change_versions = self._live_versions()
        snapshot_df = self._scan("snapshots", snapshot_versions).select(*self.layout)
        if not change_versions:
            return snapshot_df
        value_struct = struct(*(name for name in self.layout if name not in self.key))
        changes_df = (
            self._scan("changes", change_versions)
            .groupBy(*self.key)
            .agg(max_by(value_struct, "version").alias("latest"))
            .select(*self.key, "latest.*")
        )
        join_condition = all_of(
            snapshot_df[name].eqNullSafe(changes_df[name]) for name in self.key
        )
        return snapshot_df.join(changes_df, join_condition, "left_anti").unionByName(
            changes_df
        )

    def in_range_of(self, df: DataFrame) -> DataFrame:
        """Return the current rows whose leading key column is null or within that column's min/max range in ``df``.

        Files are sorted by key, so the scan skips data outside the range.
        """
        leading_key = col(self.key[0])
        min_key, max_key = df.agg(F.min(leading_key), F.max(leading_key)).first()
        return self.read().filter(
            leading_key.between(lit(min_key), lit(max_key)) | leading_key.isNull()
        )

    def version(self) -> int | None:
        """Return the version of the latest committed upsert, or None if there is none."""
        snapshot_versions, change_versions = self._live_versions()
        return max(snapshot_versions + change_versions, default=None)

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Insert new keys and overwrite existing ones. Keys must be unique in ``df``.

        Streaming queries pass their batch ID as ``version``. If the last batch is replayed after
        a restart, it is written only if the first attempt did not commit.
        """
        snapshot_versions, change_versions = self._live_versions()
        latest_version = max(snapshot_versions + change_versions, default=-1)
        version = latest_version + 1 if version is None else version
        if version < latest_version:
            raise ValueError(
                f"{self.path} is at version {latest_version}; version {version} comes too late."
            )
        if version == latest_version:
            return
        self._write(df, "changes" if snapshot_versions else "snapshots", version)
        if len(change_versions) + 1 >= self.compact_every:
            self.compact()

    def compact(self) -> None:
        """Merge the pending changes into a new snapshot."""
        _, change_versions = self._live_versions()
        if change_versions:
            self._write(self.read(), "snapshots", max(change_versions))

    def _live_versions(self) -> tuple[list[int], list[int]]:
        """Return the latest snapshot version (as a list of at most one) and the change versions after it."""
        snapshot_versions = self._complete_versions("snapshots")[-1:]
        return snapshot_versions, self._complete_versions(
            "changes", after=max(snapshot_versions, default=-1)
        )

    def _complete_versions(self, subdir: str, after: int = -1) -> list[int]:
        names = files.list_child_names(self.spark, f"{self.path}/{subdir}")
        versions = sorted(
            int(name.removeprefix("version="))
            for name in names
            if name.startswith("version=")
        )
        return [
            version
            for version in versions
            if version > after
            and files.exists(self.spark, f"{self._folder(subdir, version)}/_SUCCESS")
        ]

    def _folder(self, subdir: str, version: int) -> str:
        return f"{self.path}/{subdir}/version={version}"

    def _scan(self, subdir: str, versions: list[int]) -> DataFrame:
        layout = {**self.layout, "version": "bigint"}
        if not versions:
            return create_empty_df(self.spark, layout)
        reader = self.spark.read.schema(to_ddl(layout)).option(
            "basePath", f"{self.path}/{subdir}"
        )
        return reader.parquet(*(self._folder(subdir, version) for version in versions))

    def _write(self, df: DataFrame, subdir: str, version: int) -> None:
        sorted_df = conform_to_layout(df, self.layout).sortWithinPartitions(*self.key)
        writer = sorted_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(self._folder(subdir, version), mode="overwrite")
