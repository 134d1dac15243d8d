"""Headcount projection from observed entries, transitions and exits."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from musterbook.history.careers import ABSENT, workforce_flow

_SCHEMA = "employee_category string, projected_year int, headcount double"


def project_headcount(flows_df: DataFrame, years_ahead: int = 10) -> DataFrame:
    """Project the latest headcount forward using pooled transition rates and mean annual entrants.

    ``flows_df`` is the output of ``workforce_flow``. With six categories it has at most 48 rows
    per year, so it is collected and processed on the driver.
    """
    flow_rows = flows_df.collect()
    categories = sorted(
        {name for row in flow_rows for name in (row.from_category, row.to_category)}
        - {ABSENT}
    )
    years = sorted({row.cyear for row in flow_rows})
    states = [*categories, ABSENT]
    counts = np.zeros((len(years), len(states), len(states)))
    for row in flow_rows:
        counts[
            years.index(row.cyear),
            states.index(row.from_category),
            states.index(row.to_category),
        ] = row.people

    projections = []
    if years:
        pooled_counts = counts.sum(axis=0)
        transition_rates = pooled_counts[:-1, :-1] / np.maximum(
            pooled_counts[:-1].sum(axis=1, keepdims=True), 1
        )
        mean_entrants = pooled_counts[-1, :-1] / len(years)
        headcount = counts[-1, :, :-1].sum(axis=0)
        for year in range(years[-1] + 1, years[-1] + years_ahead + 1):
            headcount = mean_entrants + headcount @ transition_rates
            projections += [
                (name, year, float(size))
                for name, size in zip(categories, headcount, strict=True)
            ]
    return flows_df.sparkSession.createDataFrame(projections, _SCHEMA)


def workforce_projection(spark: SparkSession, source: str) -> DataFrame:
    """Return the expected headcount per employee category for each of the next ten years."""
    return project_headcount(workforce_flow(spark, source))
