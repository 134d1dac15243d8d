"""Spark session configuration required by the jobs, and helpers for running jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Split skewed join partitions even if that introduces an extra shuffle.
_FORCE_SKEW_JOIN_CONF = "spark.sql.adaptive.forceOptimizeSkewedJoin"
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    _FORCE_SKEW_JOIN_CONF: "true",
    # Prefer a shuffled hash join to a sort-merge join when every partition on one side is small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Preserve parallelism: years of narrow, well-compressed rows are small in bytes but can still use several cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # The plans have hundreds of expressions: cache their generated code, and skip call-site tracing and verbose plans.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # Streaming state grows with key cardinality, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``SETTINGS``. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("musterbook").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def enable_skew_join(spark: SparkSession) -> None:
    """Force skew join optimisation on an externally created session, unless the option is already set."""
    if spark.conf.get(_FORCE_SKEW_JOIN_CONF, None) is None:
        spark.conf.set(_FORCE_SKEW_JOIN_CONF, "true")


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def state_partitions_to_fit(spark: SparkSession) -> Iterator[None]:
    """Start streams with one state partition per core when running locally with shuffle partitions unset.

    State partitions are never coalesced, so Spark's default of 200 would slow down every small micro-batch.
    """
    if (
        not is_local(spark)
        or spark.conf.get(_SHUFFLE_PARTITIONS_CONF, None) is not None
    ):
        yield
        return
    spark.conf.set(_SHUFFLE_PARTITIONS_CONF, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_PARTITIONS_CONF)


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent job per item concurrently, so one job's straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run the given jobs concurrently using ``map_concurrently``."""
    return map_concurrently(spark, lambda job: job(), jobs)
