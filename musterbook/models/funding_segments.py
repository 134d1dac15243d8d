"""Cluster paying orgs into peer groups by their mix of funding sources."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    expr,
    lit,
    struct,
    var_pop,
)

from musterbook.functions.measures import MONEY_TYPE, safe_divide, sum_if
from musterbook.plans.census import Census
from musterbook.sources.scratch import materialize, resolve_output_folder
from musterbook.sources.yearly_table import write_report

# Maps each share column to its fund type and the initial segment for orgs where that share is the largest.
_SHARE_COLUMNS = {
    "share_general": ("1", 0),
    "share_restricted": ("2", 1),
    "share_designated": ("3", 2),
    "share_auxiliary": ("4", 3),
    "share_other": ("5", 4),
    "share_agency": ("9", 4),
}
_MIN_IMPROVEMENT = 0.002


def unit_funding_segments(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Compute each paying org's yearly funding mix and assign it to one of at most five segments.

    Uses k-means, initialized by grouping orgs by their largest share. This needs no random seed and keeps segment
    meanings stable across runs. Iteration stops when the within-cluster sum of squares (WCSS) stops improving.
    Segment sizes and centroids are written to ``funding_segments`` in ``target``.
    """
    amount_col = "pymt_wage_typ_amt"
    shares = (
        safe_divide(
            sum_if(col("fund_typ") == fund_type, amount_col, MONEY_TYPE),
            F.sum(amount_col),
        ).alias(name)
        for name, (fund_type, _) in _SHARE_COLUMNS.items()
    )
    census = Census(spark, source)
    payments_df = census.fund_shares().filter(col(amount_col) > 0)
    census.extracts.require()
    funding_mix_df = materialize(
        payments_df.groupBy("cyear", "org_cd_pay").agg(*shares), "mixes"
    )

    segment = _argmin_segment(
        [
            (-col(name), initial_segment)
            for name, (_, initial_segment) in _SHARE_COLUMNS.items()
        ]
    )
    wcss = float("inf")
    while True:
        clusters = _summarize_segments(
            funding_mix_df.withColumn("segment", segment)
        ).collect()
        previous_wcss = wcss
        wcss = sum(cluster.scatter for cluster in clusters)
        if not clusters or wcss >= previous_wcss * (1 - _MIN_IMPROVEMENT):
            break
        segment = _argmin_segment(
            [
                (_squared_distance_to(cluster.asDict()), cluster.segment)
                for cluster in clusters
            ]
        )

    segmented_df = funding_mix_df.withColumn("segment", segment)
    write_report(
        _summarize_segments(segmented_df),
        f"{resolve_output_folder(spark, target)}/funding_segments",
    )
    return segmented_df


def _summarize_segments(segmented_df: DataFrame) -> DataFrame:
    """Return each segment's size, centroid and ``scatter`` (the sum of squared distances to the centroid)."""
    size = count("*")
    wcss = size * sum(var_pop(name) for name in _SHARE_COLUMNS)
    return segmented_df.groupBy("segment").agg(
        size.alias("size"),
        *(avg(name).alias(name) for name in _SHARE_COLUMNS),
        wcss.alias("scatter"),
    )


def _squared_distance_to(centroid: Mapping[str, float]) -> Column:
    return expr(
        " + ".join(f"pow({name} - {centroid[name]!r}D, 2)" for name in _SHARE_COLUMNS)
    )


def _argmin_segment(scores: Sequence[tuple[Column, int]]) -> Column:
    """Return the segment with the lowest score, breaking ties by lowest segment ID."""
    candidates = (
        struct(score.alias("score"), lit(segment).alias("segment"))
        for score, segment in scores
    )
    return array_min(array(*candidates))["segment"]
