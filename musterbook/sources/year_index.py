"""Discovery of the extract years in a stored table and the schema of each year."""

import re
from collections import defaultdict
from collections.abc import Collection, Sequence
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from musterbook.session import map_concurrently
from musterbook.sources import files
from musterbook.sources.layout import Layout

_YEAR_PARTITION_PATTERN = re.compile(r"cyear=(-?\d+)")
_MAX_YEAR_SPAN = 100


class YearIndex:
    """Index of the years in the Parquet file or folder at ``path``.

    Years come from folder names if the table is partitioned by year, from the footer if it is a single file, and
    otherwise from a scan of ``cyear`` alone. Schemas are always read from the footers by Spark tasks.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @cached_property
    def is_one_file(self) -> bool:
        """Whether the table is a single file, in which case all years share one schema."""
        return files.is_file(self.spark, self.path)

    @cached_property
    def partitions(self) -> dict[int, str]:
        """Partition folders that contain a data file, keyed by year. Empty unless the table is partitioned by year."""
        if not (files.find_data_file(self.spark, self.path) or "").startswith(
            f"{self.path}/cyear="
        ):
            return {}
        matches = filter(
            None,
            map(
                _YEAR_PARTITION_PATTERN.fullmatch,
                files.list_child_names(self.spark, self.path),
            ),
        )
        folders = {int(match[1]): f"{self.path}/{match[0]}" for match in matches}
        return {
            year: folder
            for year, folder in folders.items()
            if files.find_data_file(self.spark, folder)
        }

    @cached_property
    def possible_years(self) -> Sequence[int]:
        """A superset of the years that have rows, in ascending order."""
        if self.partitions:
            return sorted(self.partitions)
        year_range = (
            files.read_column_range(self.spark, self.path, "cyear")
            if self.is_one_file
            else None
        )
        if year_range is not None and len(year_range) <= _MAX_YEAR_SPAN:
            return year_range
        return sorted(
            year
            for (year,) in self._years_of_rows().select("cyear").distinct().collect()
        )

    @cached_property
    def merged_layout(self) -> Layout:
        """The merged schema of all files, with lowercase column names."""
        return self._layout_of([self.path])

    def layouts(self, years: Collection[int] | None = None) -> dict[int, Layout]:
        """Return the merged schema of each stored year's files, optionally restricted to ``years``."""
        paths_by_year = {
            year: paths
            for year, paths in self._paths_by_year().items()
            if years is None or year in years
        }
        path_groups = list(set(paths_by_year.values()))
        layouts = dict(
            zip(
                path_groups,
                map_concurrently(self.spark, self._layout_of, path_groups),
                strict=True,
            )
        )
        return {
            year: {"cyear": "int", **layouts[paths_by_year[year]]}
            for year in sorted(paths_by_year)
        }

    def _paths_by_year(self) -> dict[int, tuple[str, ...]]:
        if self.partitions:
            return {year: (folder,) for year, folder in self.partitions.items()}
        paths_by_year = defaultdict(list)
        for year, uri in (
            self._years_of_rows()
            .select("cyear", "_metadata.file_path")
            .distinct()
            .collect()
        ):
            paths_by_year[year].append(unquote(uri))
        return {year: tuple(sorted(paths)) for year, paths in paths_by_year.items()}

    def _years_of_rows(self) -> DataFrame:
        return (
            self.spark.read.schema("cyear int")
            .parquet(self.path)
            .filter("cyear IS NOT NULL")
        )

    def _layout_of(self, paths: Sequence[str]) -> Layout:
        merged_df = self.spark.read.parquet(*paths, mergeSchema=True)
        return {name.lower(): data_type for name, data_type in merged_df.dtypes}
