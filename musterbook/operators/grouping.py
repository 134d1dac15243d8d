"""Compute many aggregates per group while keeping task memory independent of table size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

ROWS_PER_TASK = 100_000

_HASH_SLOTS = 1 << 14


def aggregate_in_chunks(
    df: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute ``df.groupBy(*key).agg(*aggregates)``, optimised for narrow rows, small groups and many aggregates.

    By default, Spark keeps the aggregation buffers for a whole input split in memory and sizes downstream tasks by
    compressed bytes. This function counts the rows first and repartitions to about ``ROWS_PER_TASK`` rows per task
    before aggregating. Rows are counted per hash bucket of the key, so the few buckets with a skewed key can still
    be partially aggregated before the shuffle.
    """
    bucket = pmod(xxhash64(*key), lit(_HASH_SLOTS))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    skew_threshold = ROWS_PER_TASK + 2 * sum(bucket_sizes.values()) // _HASH_SLOTS
    skewed_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold
    ]
    non_skewed_count = sum(
        size for size in bucket_sizes.values() if size <= skew_threshold
    )
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        non_skewed_count // ROWS_PER_TASK + 1,
    )
    non_skewed_df = df.filter(~bucket.isin(skewed_buckets)) if skewed_buckets else df
    aggregated_df = (
        non_skewed_df.repartition(num_partitions, *key).groupBy(*key).agg(*aggregates)
    )
    return (
        aggregated_df.union(
            df.filter(bucket.isin(skewed_buckets)).groupBy(*key).agg(*aggregates)
        )
        if skewed_buckets
        else aggregated_df
    )
