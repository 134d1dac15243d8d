"""Helpers for reading file streams and upserting micro-batches into stored tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from musterbook.session import state_partitions_to_fit
from musterbook.sources.keyed_table import KeyedTable
from musterbook.sources.layout import to_ddl
from musterbook.sources.schemas import SOURCE_LAYOUTS

FILES_PER_BATCH = 2000


def read_source_stream(
    spark: SparkSession, source: str, table: str, files_per_batch: int
) -> DataFrame:
    """Read a source table as a file stream with its declared schema."""
    reader = spark.readStream.schema(to_ddl(SOURCE_LAYOUTS[table])).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(f"{source}/{table}.parquet")


def upsert_stream_aggregate(aggregate_df: DataFrame, table: KeyedTable) -> DataFrame:
    """Upsert a streaming aggregate of all available input into ``table`` in micro-batches and return the table.

    The checkpoint is stored next to the table and batch IDs serve as table versions,
    so a restart neither loses nor duplicates rows.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.version() == batch_id:
            # A replayed batch is already stored, but must still be computed for its state to be saved.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, batch_id)

    return _run_stream(aggregate_df, write_batch, table)


def upsert_stream_with_facts(
    stream_df: DataFrame,
    table: KeyedTable,
    facts_table: KeyedTable,
    process_batch: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
) -> DataFrame:
    """Like ``upsert_stream_aggregate``, but for a table derived from ``facts_table`` rather than a single aggregate.

    ``process_batch`` maps a micro-batch to the changed rows of ``table`` and ``facts_table``. The facts are
    written last, so a batch replayed after a crash reads the same facts as on its first attempt.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if facts_table.version() != batch_id:
            changed_rows, changed_facts = process_batch(batch_df)
            table.upsert(changed_rows, batch_id)
            facts_table.upsert(changed_facts, batch_id)

    return _run_stream(stream_df, write_batch, table)


def _run_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    table: KeyedTable,
) -> DataFrame:
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
    )
    with state_partitions_to_fit(table.spark):
        query = writer.start(checkpointLocation=f"{table.path}_checkpoint")
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return table.read()
