"""Source tables bucketed by appointment key, so joins and aggregations on that key avoid a shuffle.

Each bucket is read by a single task and cannot be split. To avoid skew, hot keys (appointments with very many rows)
are stored in a second, unbucketed directory of each table and joined normally. Any Parquet reader treats the two
directories as partitions, so it still sees the whole table.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from musterbook.sources import files
from musterbook.sources.layout import Layout, to_ddl
from musterbook.sources.schemas import APPOINTMENT_KEY

# Partition column that separates hot-key rows from bucketed rows.
HOT_COLUMN = "_hot"

_METADATA_FILE = "_buckets.json"


@dataclass(frozen=True)
class Bucketing:
    """Bucketing metadata for the appointment tables in a directory."""

    buckets: int
    hot_appointments: int

    @classmethod
    def of(cls, spark: SparkSession, directory: str) -> "Bucketing | None":
        """Load a directory's bucketing metadata, or return None if its tables are not bucketed."""
        metadata_path = f"{directory}/{_METADATA_FILE}"
        return (
            cls(**json.loads(files.read_text(spark, metadata_path)))
            if files.exists(spark, metadata_path)
            else None
        )

    def record(self, spark: SparkSession, directory: str) -> None:
        """Write the metadata file that marks a directory as bucketed. Call after all its tables are written."""
        files.create_text_file(
            spark, f"{directory}/{_METADATA_FILE}", json.dumps(asdict(self))
        )

    def write(self, df: DataFrame, path: str, hot: bool) -> None:
        """Write a new table's hot-key partition, or its bucketed partition with one file per bucket."""
        spark = df.sparkSession
        partition_dir = _partition_path(path, hot)
        if hot:
            df.write.parquet(partition_dir)
            return
        writer = df.repartition(self.buckets, *APPOINTMENT_KEY).write.bucketBy(
            self.buckets, *APPOINTMENT_KEY
        )
        with _temp_table_name(spark) as name:
            writer.sortBy(*APPOINTMENT_KEY).saveAsTable(
                name, "parquet", path=files.qualify_path(spark, partition_dir)
            )

    def read(
        self, spark: SparkSession, path: str, layout: Layout, hot: bool
    ) -> DataFrame:
        """Read a table's hot-key partition, or its bucketed partition with the bucket spec exposed to Spark."""
        partition_dir = _partition_path(path, hot)
        if hot:
            return spark.read.schema(to_ddl(layout)).parquet(partition_dir)
        location = (
            files.qualify_path(spark, partition_dir)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        with _temp_table_name(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({to_ddl(layout)}) USING parquet "
                f"CLUSTERED BY ({', '.join(APPOINTMENT_KEY)}) INTO {self.buckets} BUCKETS LOCATION '{location}'"
            )
            return spark.table(name)


def _partition_path(path: str, hot: bool) -> str:
    return f"{path}/{HOT_COLUMN}={int(hot)}"


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only through its catalog. The table is external, so dropping it keeps the data files.
    """
    name = f"bucketed_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
