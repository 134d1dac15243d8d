"""Working storage in the shared folder named by ``spark.checkpoint.dir``.

Intermediate tables are written there rather than cached, so losing an executor costs only
its running tasks, and later steps read just the columns they need.
"""

import threading
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from musterbook.session import is_local
from musterbook.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_lock = threading.Lock()
_work_folders: dict[str, str] = {}
_local_default: str | None = None


def set_default_checkpoint_folder(folder: str) -> None:
    """Name the folder for local sessions that are started elsewhere and without ``spark.checkpoint.dir``."""
    global _local_default
    _local_default = folder


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which must be configured unless the session is local.

    Local sessions fall back to the folder set by ``set_default_checkpoint_folder``, then to the Spark SQL warehouse.
    """
    folder = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder and not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
        )
    return (
        folder or _local_default or spark.conf.get("spark.sql.warehouse.dir")
    ).rstrip("/")


def resolve_output_folder(spark: SparkSession, target: str | None = None) -> str:
    """Return a job's output folder: ``target`` if given, otherwise a unique path under the checkpoint folder."""
    return (
        str(target).rstrip("/")
        if target
        else f"{get_checkpoint_folder(spark)}/output-{uuid4().hex}"
    )


def new_work_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in this application's work folder, which is deleted on exit."""
    root = get_checkpoint_folder(spark)
    with _lock:
        if root not in _work_folders:
            folder = f"{root}/work-{uuid4().hex}"
            files.make_temporary_folder(spark, folder)
            _work_folders[root] = folder
    return f"{_work_folders[root]}/{name}-{uuid4().hex}"


def materialize(df: DataFrame, name: str, **parquet_options: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back, truncating its lineage and giving it a known size."""
    spark = df.sparkSession
    path = new_work_path(spark, name)
    df.write.options(**parquet_options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
