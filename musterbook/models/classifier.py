"""Logistic regression on hashed string features, shared by the rank and attrition models."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from musterbook.sources.scratch import materialize

_NUM_FEATURES = 2**12
_PRIOR_WEIGHT = 0.01
_TOLERANCE = 1e-4

# Training raises an error at this iteration limit rather than producing an unconverged model.
HOPELESS_ITERATIONS = 10_000


def train(examples_df: DataFrame, num_classes: int, path: str, penalty: float) -> None:
    """Train and save a model that predicts ``label`` (0 to ``num_classes`` - 1) from the string array ``traits``.

    Examples are weighted by ``count``, so the optimiser only iterates over distinct rows. A low-weight example with
    no features is added for each class to keep the fit defined when some or all classes are absent. If training
    does not converge, ``RuntimeError`` is raised and no model is saved.
    """
    prior_df = examples_df.sparkSession.range(num_classes, numPartitions=1).select(
        array().cast("array<string>").alias("traits"),
        col("id").alias("label"),
        lit(_PRIOR_WEIGHT).alias("count"),
    )
    training_df = materialize(
        examples_df.select(*prior_df.columns).unionByName(prior_df), "examples"
    )
    estimator = LogisticRegression(
        weightCol="count",
        regParam=penalty,
        standardization=False,
        maxIter=HOPELESS_ITERATIONS,
        tol=_TOLERANCE,
    )
    model = estimator.fit(_with_features(training_df))
    if model.summary.totalIterations >= HOPELESS_ITERATIONS:
        raise RuntimeError(
            f"The model for {path} did not converge in {HOPELESS_ITERATIONS} iterations."
        )
    model.write().overwrite().save(path)


def predict(df: DataFrame, path: str) -> DataFrame:
    """Score each row's ``traits`` with the saved model, adding ``prediction`` and class ``probability``."""
    return LogisticRegressionModel.load(path).transform(_with_features(df))


def _with_features(df: DataFrame) -> DataFrame:
    return HashingTF(
        inputCol="traits", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    ).transform(df)
