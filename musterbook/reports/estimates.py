"""Single-pass approximate aggregations using bounded-size sketches."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from musterbook.functions.appointments import is_salaried
from musterbook.sources.extracts import (
    Extracts,
    filter_base_salaries,
    filter_booked_costs,
)
from musterbook.sources.scratch import resolve_output_folder
from musterbook.sources.yearly_table import YearlyTable

# 2^14 registers keep a sketch under 17 kB and the standard error under 1 percent.
_SKETCH_PRECISION = 14
_SKETCH_LAYOUT = {
    "fund": "string",
    "cyear": "int",
    "row_count": "bigint",
    "appointments": "binary",
}

# A percentile's rank error is at most 1/10,000 of its group's row count.
_PERCENTILE_ACCURACY = 10_000
_PERCENTILES = (10, 50, 90, 99)


def approx_positions_per_fund(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    years: Collection[int] | None = None,
) -> DataFrame:
    """Estimate the distinct appointments paid by each fund, per extract and across all extracts (null year).

    HyperLogLog sketches per fund and year are persisted to ``fund_sketches`` in ``target``. Totals are computed by
    merging sketches, so a new extract can be loaded incrementally via ``years`` without rereading earlier ones.
    """
    extracts = Extracts(spark, source, years)
    extracts.require(["cost_distribution"])
    sketches = (
        filter_booked_costs(extracts.table("cost_distribution"))
        .dropna(subset="fund")
        .groupBy("fund", "cyear")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("pers_nbr", _SKETCH_PRECISION).alias("appointments"),
        )
    )
    sketch_table = YearlyTable(
        spark, f"{resolve_output_folder(spark, target)}/fund_sketches", _SKETCH_LAYOUT
    )
    return (
        sketch_table.replace_years(
            sketches,
            extracts.years_in("cost_distribution") if sketch_table.is_stored() else (),
        )
        .groupingSets([["fund", "cyear"], ["fund"]], "fund", "cyear")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("appointments")).alias(
                "approx_positions"
            ),
        )
    )


def approx_salary_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the 10th, 50th, 90th and 99th percentiles of base salary by year and pay group."""
    estimates = percentile_approx(
        "anl_sal",
        [percentile / 100 for percentile in _PERCENTILES],
        _PERCENTILE_ACCURACY,
    )
    percentile_cols = (
        estimates[index].alias(f"p{percentile}")
        for index, percentile in enumerate(_PERCENTILES)
    )
    salaries = filter_base_salaries(
        Extracts(spark, source).snapshot("base_pay")
    ).filter(is_salaried())
    return salaries.groupBy("cyear", "pay_scale_grp_cd").agg(
        count("*").alias("row_count"), *percentile_cols
    )
