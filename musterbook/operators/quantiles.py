"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, log1p, signum, when

from musterbook.functions.logic import any_of
from musterbook.operators.joins import splittable_join

_BUCKETS_PER_LOG_UNIT = 2048


def exact_quantiles(
    value_counts: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute each group's ``size`` and the named quantiles, using linear interpolation.

    ``value_counts`` has one row per group and distinct non-null value, with its ``count``.

    Spark's ``percentile`` holds all of a group's values in one task. This instead uses a histogram with
    buckets 0.05 percent wide to find the few buckets containing a target position, and sorts only those.
    """
    numeric_value = col(value_col).cast("double")
    bucketed_df = value_counts.withColumn(
        "bucket",
        floor(
            signum(numeric_value) * log1p(F.abs(numeric_value)) * _BUCKETS_PER_LOG_UNIT
        ),
    )
    positions = {
        name: (col("size") - 1) * quantile for name, quantile in quantiles.items()
    }
    contains_target = any_of(
        _contains_position(round_func(position))
        for position in positions.values()
        for round_func in (floor, ceil)
    )

    group_window = Window.partitionBy(*group_cols)
    target_buckets = (
        bucketed_df.groupBy(*group_cols, "bucket")
        .agg(F.sum("count").alias("count"))
        .withColumn("size", F.sum("count").over(group_window))
        .withColumn(
            "before", F.sum("count").over(group_window.orderBy("bucket")) - col("count")
        )
        .filter(contains_target)
        .drop("count")
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*group_cols, "bucket").orderBy(value_col)
    )
    positioned_df = splittable_join(
        bucketed_df, target_buckets, [*group_cols, "bucket"], null_matches=group_cols
    ).withColumn("before", col("before") + cumulative_count - col("count"))

    def interpolate(position: Column) -> Column:
        lower, upper = (
            F.max(when(_contains_position(round_func(position)), numeric_value))
            for round_func in (floor, ceil)
        )
        return lower + (upper - lower) * (position - floor(position))

    return positioned_df.groupBy(*group_cols, "size").agg(
        *(interpolate(position).alias(name) for name, position in positions.items())
    )


def _contains_position(position: Column) -> Column:
    """Return whether a zero-based position is in the range ``[before, before + count)``."""
    return position.between(col("before"), col("before") + col("count") - 1)
