"""Distributed prefix sums: running totals over a whole DataFrame without moving it to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, struct

from musterbook.operators.joins import lookup_join
from musterbook.sources.scratch import materialize


def exclusive_prefix_sum(value_col: str, window: WindowSpec) -> Column:
    """Sum ``value_col`` over the preceding rows of an ordered window. The first row gets 0."""
    return F.sum(value_col).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - col(value_col)


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], value_cols: Sequence[str]
) -> DataFrame:
    """Add ``<name>_before`` for each of ``value_cols``: its sum over all preceding rows, sorted by ``order_by``.

    Rows are range-partitioned and summed within each partition. Only the totals, one row per partition, go to one task.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id()),
        "ranges",
    )
    partition_totals = partitioned_df.groupBy("_range").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    preceding_totals = struct(
        *(
            exclusive_prefix_sum(name, Window.orderBy("_range")).alias(name)
            for name in value_cols
        )
    )
    offsets = materialize(
        partition_totals.select("_range", preceding_totals.alias("_earlier")),
        "range_offsets",
    )
    partition_window = Window.partitionBy("_range").orderBy(*order_by)
    running_totals = {
        f"{name}_before": col("_earlier")[name]
        + exclusive_prefix_sum(name, partition_window)
        for name in value_cols
    }
    return (
        lookup_join(partitioned_df, offsets, ["_range"], "inner")
        .withColumns(running_totals)
        .drop("_range", "_earlier")
    )
