"""Estimate the adjusted gender pay gap among faculty."""

from collections.abc import Mapping
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, log

from musterbook import codes
from musterbook.reports.academic import ranked_faculty_salaries

_BASE_YEAR = 2011
_COLLINEARITY_TOLERANCE = 1e-10


def fit_least_squares(
    df: DataFrame, outcome: Column, predictors: Mapping[str, Column]
) -> DataFrame:
    """Fit ordinary least squares with an intercept. All coefficients are null if the solution is not unique.

    Means and covariances are computed in a single pass, reducing the problem to one equation per predictor.
    Spark ML's regression is not used because it returns an arbitrary solution when there is no unique one.
    """
    names = [f"v{index}" for index in range(len(predictors) + 1)]
    variables_df = df.select(
        *(value.cast("double") for value in [*predictors.values(), outcome])
    ).toDF(*names)
    pairs = list(combinations_with_replacement(names, 2))
    moments = variables_df.selectExpr(
        "count(*) AS observations",
        f"array({', '.join(f'avg({name})' for name in names)}) AS means",
        f"array({', '.join(f'min({name}) < max({name})' for name in names[:-1])}) AS varies",
        f"array({', '.join(f'covar_pop({left}, {right})' for left, right in pairs)}) AS covariances",
    ).first()

    coefficients = (
        _solve_coefficients(moments.means, moments.covariances)
        if all(moments.varies)
        else None
    )
    estimates = zip(
        ["intercept", *predictors], coefficients or [None] * len(names), strict=True
    )
    return df.sparkSession.createDataFrame(
        [(term, coefficient, moments.observations) for term, coefficient in estimates],
        "term string, coefficient double, observations bigint",
    )


def _solve_coefficients(
    means: list[float], upper_triangle: list[float]
) -> list[float] | None:
    """Return the intercept and slopes, or None if the predictors are collinear. The outcome is the last variable."""
    covariance = np.zeros((len(means), len(means)))
    covariance[np.triu_indices(len(means))] = upper_triangle
    covariance += np.triu(covariance, 1).T
    stddevs = np.sqrt(np.diag(covariance)[:-1])
    correlation = covariance[:-1, :-1] / np.outer(stddevs, stddevs)
    if np.linalg.eigvalsh(correlation)[0] < _COLLINEARITY_TOLERANCE:
        return None
    slopes = np.linalg.solve(correlation, covariance[:-1, -1] / stddevs) / stddevs
    return [float(means[-1] - slopes @ means[:-1]), *slopes.tolist()]


def salary_equity_model(spark: SparkSession, source: str) -> DataFrame:
    """Regress the log full-time salary of ranked faculty on gender, tenure system, rank, age and year.

    The 'female' coefficient approximates the relative pay gap, controlling for the other predictors.
    """
    faculty_df = (
        ranked_faculty_salaries(spark, source, "gender", "age")
        .filter(col("sal_fte") > 0)
        .dropna(subset="age")
    )
    rank = col("rank_name")
    predictors = {
        "female": col("gender") == "F",
        "tenure_system": col("employee_category") == codes.TENURE_SYSTEM,
        "professor": rank == codes.RANK_NAMES[codes.PROFESSOR],
        "assoc_professor": rank == codes.RANK_NAMES[codes.ASSOCIATE_PROFESSOR],
        "asst_professor": rank == codes.RANK_NAMES[codes.ASSISTANT_PROFESSOR],
        "age": col("age"),
        "year": col("cyear") - _BASE_YEAR,
    }
    return fit_least_squares(faculty_df, log("sal_fte"), predictors)
