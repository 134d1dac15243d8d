"""Helpers for running this package's NumPy code in Spark tasks on size-bounded Arrow batches."""

import io
import threading
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from pathlib import Path
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from musterbook.sources import files
from musterbook.sources.scratch import new_work_path

Batches = Iterator[pa.RecordBatch]

TEXT_BYTES_PER_BATCH = 4 * 1024 * 1024

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).parents[1]
_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package to the executors once per application, so it does not need to be installed on them."""
    context = spark.sparkContext
    with _lock:
        if context.applicationId in _shipped_app_ids:
            return
        zip_buffer = io.BytesIO()
        with ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
        fs, zip_path = files.resolve_hadoop_path(
            spark, f"{new_work_path(spark, _PACKAGE_DIR.name)}.zip"
        )
        with closing(fs.create(zip_path)) as stream:
            stream.write(zip_buffer.getvalue())
        context.addPyFile(fs.makeQualified(zip_path).toUri().toString())
        _shipped_app_ids.add(context.applicationId)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply a function from this package with ``mapInArrow``, keeping executor memory overhead low.

    Batches default to a few megabytes unless the session already configures a size. Python workers are reused across
    tasks, so unused Arrow memory is released after each batch.
    """

    def apply_and_release_memory(batches: Batches) -> Batches:
        for result in func(batches):
            yield result
            pa.default_memory_pool().release_unused()

    spark = df.sparkSession
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(
            _BATCH_BYTES_CONF_KEY, TEXT_BYTES_PER_BATCH * 3 // 4
        )  # Soft limit: batches can overshoot it.
    return df.mapInArrow(apply_and_release_memory, schema)


def chunk_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield (start, stop) index ranges whose sizes sum to at most ``limit``. An oversized item gets its own range."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(ends, ends[start] - sizes[start] + limit, side="right")
            ),
        )
        yield start, stop
        start = stop


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = TEXT_BYTES_PER_BATCH
) -> Batches:
    """Split batches to at most ``max_bytes`` of ``text`` each, since intermediate arrays are many times that size."""
    for batch in batches:
        for start, stop in chunk_ranges_by_size(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch.slice(start, stop - start)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
