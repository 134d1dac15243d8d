"""Merge and join date ranges by key; ``start_date`` and ``end_date`` are inclusive.

Ranges are pre-aggregated to one row per key and day, so the size of a window partition
is bounded by the number of calendar days, even for skewed keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    greatest,
    inline,
    lag,
    least,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from musterbook.functions.logic import first_match
from musterbook.operators.joins import lookup_join, splittable_join
from musterbook.sources.scratch import materialize

# Keys with at most this many left-side ranges skip bucketing; their join cost is linear in the right side.
RANGE_BUCKETING_THRESHOLD = 64

# Time buckets are 1, 8, 64, ... days wide; top-level buckets are wider than the full calendar range.
_BITS_PER_LEVEL = 3
_TOP_LEVEL = 8


def merge_ranges(
    ranges: DataFrame, key_cols: Sequence[str], flag_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge overlapping, nested and adjacent ranges into maximal contiguous ranges (gaps and islands).

    Each merged range has ``start_date``, ``end_date``, its number of distinct start dates in ``starts``,
    and the logical OR of each boolean flag. Ranges that end before they start are dropped.
    """
    agg_exprs = [
        F.max("end_date").alias("end_date"),
        *(bool_or(flag).alias(flag) for flag in flag_cols),
    ]
    per_start = (
        ranges.filter(is_valid_range()).groupBy(*key_cols, "start_date").agg(*agg_exprs)
    )
    follows_gap = datediff("start_date", _max_prior_end(key_cols)) > 1
    return (
        per_start.withColumn("follows_gap", follows_gap)
        .withColumn("run", count_if("follows_gap").over(_window_by_start(key_cols)))
        .groupBy(*key_cols, "run")
        .agg(
            F.min("start_date").alias("start_date"),
            *agg_exprs,
            count("*").alias("starts"),
        )
        .drop("run")
    )


def with_max_prior_end(ranges: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate ranges and add ``reach``, the max end date of preceding ranges ordered by start, then end.

    Ranges that end before they start are excluded from the maximum and get a null ``reach``.
    """
    distinct_ranges = ranges.select(*key_cols, "start_date", "end_date").distinct()
    valid_end = when(is_valid_range(), col("end_date"))
    prior_ends = (
        distinct_ranges.groupBy(*key_cols, "start_date")
        .agg(F.max(valid_end).alias("end_date"))
        .select(*key_cols, "start_date", _max_prior_end(key_cols).alias("reach"))
    )
    same_start_prior_end = lag(valid_end).over(
        Window.partitionBy(*key_cols, "start_date").orderBy("end_date")
    )
    max_prior_end = when(is_valid_range(), greatest("reach", same_start_prior_end))
    return distinct_ranges.join(prior_ends, [*key_cols, "start_date"]).withColumn(
        "reach", max_prior_end
    )


def overlap_join(
    left: DataFrame, right: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Join overlapping ranges with the same key, returning each intersection as ``start_date`` and ``end_date``.

    Hot keys are also joined on time buckets, which compares only nearby ranges and spreads the work across tasks.
    Each pair is matched at its longer range's level and deduplicated by keeping the bucket where the overlap starts.
    """
    left, right = left.filter(is_valid_range()), right.filter(is_valid_range())
    hot_keys = materialize(
        left.groupBy(*key_cols)
        .count()
        .filter(col("count") > RANGE_BUCKETING_THRESHOLD),
        "crowded_keys",
    )
    if hot_keys.isEmpty():
        return _join_overlapping(left, right, key_cols)
    unskewed_dfs = (
        lookup_join(df, hot_keys, key_cols, "left_anti") for df in (left, right)
    )
    skewed_left, skewed_right = (
        lookup_join(df, hot_keys, key_cols, "left_semi") for df in (left, right)
    )
    bucket_cols = ["longer_side", "level", "bucket"]
    bucketed_pairs = _join_overlapping(
        _explode_to_buckets(skewed_left, "left", "right"),
        _explode_to_buckets(skewed_right, "right", "left"),
        [*key_cols, *bucket_cols],
    )
    return _join_overlapping(*unskewed_dfs, key_cols).unionByName(
        bucketed_pairs.filter(col("bucket") == _time_bucket("start_date")).drop(
            *bucket_cols
        )
    )


def is_valid_range() -> Column:
    """Return whether a range covers at least one day."""
    return col("start_date") <= col("end_date")


def _window_by_start(key_cols: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*key_cols).orderBy("start_date")


def _max_prior_end(key_cols: Sequence[str]) -> Column:
    return F.max("end_date").over(
        _window_by_start(key_cols).rowsBetween(Window.unboundedPreceding, -1)
    )


def _join_overlapping(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    right_aliases = {"start_date": "_other_start", "end_date": "_other_end"}
    overlap = {
        "start_date": greatest("start_date", "_other_start"),
        "end_date": least("end_date", "_other_end"),
    }
    pairs = splittable_join(left, right.withColumnsRenamed(right_aliases), on)
    return (
        pairs.withColumns(overlap)
        .drop(*right_aliases.values())
        .filter(is_valid_range())
    )


def _explode_to_buckets(ranges: DataFrame, side: str, other_side: str) -> DataFrame:
    """Explode each range into the buckets (at most two per level) where it can be the longer or shorter of a pair.

    When both ranges have the same level, the left one is treated as the longer.
    """
    span_days = datediff("end_date", "start_date")
    base_level = first_match(
        (
            (span_days < 1 << _BITS_PER_LEVEL * level, level)
            for level in range(_TOP_LEVEL)
        ),
        _TOP_LEVEL,
    )

    def build_level_key(longer_side: str, level: Column) -> Column:
        return struct(lit(longer_side).alias("longer_side"), level.alias("level"))

    coarser_levels = F.filter(
        sequence(base_level, lit(_TOP_LEVEL)),
        lambda level: (level > base_level) | lit(side == "right"),
    )
    level_keys = array_prepend(
        transform(coarser_levels, lambda level: build_level_key(other_side, level)),
        build_level_key(side, base_level),
    )
    buckets = sequence(_time_bucket("start_date"), _time_bucket("end_date"))
    return ranges.select("*", inline(level_keys)).withColumn("bucket", explode(buckets))


def _time_bucket(date_col: str) -> Column:
    return expr(f"shiftright(unix_date({date_col}), {_BITS_PER_LEVEL} * level)")
