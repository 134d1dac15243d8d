"""Predict the probability that an active appointment ends by the next census."""

import logging
from collections.abc import Sequence

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    first,
    floor,
    lit,
    months_between,
    when,
)

from musterbook import codes
from musterbook.functions.appointments import employee_class, is_continuing, is_salaried
from musterbook.functions.dates import census_date, is_effective_on
from musterbook.functions.logic import (
    first_match,
    null_to_false,
    is_null_or_not_in,
    binary_flag,
)
from musterbook.functions.measures import sum_if
from musterbook.models import classifier
from musterbook.operators.joins import lookup_join
from musterbook.plans.records import clean_assignments
from musterbook.sources.extracts import Extracts, filter_base_salaries
from musterbook.sources.schemas import APPOINTMENT_KEY
from musterbook.sources.scratch import materialize, resolve_output_folder
from musterbook.sources.yearly_table import write_report

log = logging.getLogger(__name__)


def attrition_model(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Predict attrition risk for each active appointment, using features from the same year's extract.

    The model is trained on all but the last two years, evaluated on the second-to-last, and scores the latest.
    It is saved as ``attrition_model`` in ``target``, and its test metrics as ``attrition_model_test``.
    """
    extracts = Extracts(spark, source)
    output_dir = resolve_output_folder(spark, target)
    model_path = f"{output_dir}/attrition_model"
    outcomes = _active_appointments(
        extracts.table("personnel_action"), extracts.years_in("personnel_action")
    )
    features_df = _with_job_and_pay(outcomes, extracts).withColumn(
        "profile", _feature_profile()
    )
    extracts.require()
    examples = materialize(
        features_df.select(*APPOINTMENT_KEY, "split_name", "departed", "profile"),
        "examples",
    )
    profile_counts = materialize(
        examples.groupBy(
            "profile", "split_name", col("departed").alias("label")
        ).count(),
        "counts",
    )
    labelled = profile_counts.dropna(subset="label")
    split = col("split_name")
    feature_tokens = F.split("profile", ";")

    classifier.train(
        labelled.filter(split == "train").withColumn("traits", feature_tokens),
        2,
        model_path,
        penalty=0.0005,
    )
    predictions = classifier.predict(
        profile_counts.select("profile")
        .distinct()
        .withColumn("traits", feature_tokens),
        model_path,
    )
    risk_scores = materialize(
        predictions.select("profile", vector_to_array("probability")[1].alias("risk")),
        "risks",
    )

    test_metrics = area_under_roc(
        lookup_join(labelled.filter(split == "test"), risk_scores, ["profile"])
    )
    log.info(
        "Attrition model on the test year: %s",
        write_report(test_metrics, f"{output_dir}/attrition_model_test").first(),
    )
    return lookup_join(examples, risk_scores, ["profile"]).drop("profile")


def _active_appointments(actions: DataFrame, years: Sequence[int]) -> DataFrame:
    """Return appointments active on the census date, with their split, label and personnel action features."""
    status = col("emp_status_cd")
    is_effective = is_effective_on(census_date())
    next_year_window = (
        Window.partitionBy("pers_nbr").orderBy("cyear").rangeBetween(1, 1)
    )
    has_next_extract = (col("cyear") + 1).isin(*years)
    years_before_latest = max(years, default=0) - col("cyear")
    return (
        actions.groupBy(*APPOINTMENT_KEY)
        .agg(
            bool_or(is_effective & (status == codes.ACTIVE)).alias("active"),
            bool_or(is_effective & status.isin(*codes.EMPLOYED_STATUSES)).alias(
                "employed"
            ),
            F.min("start_date").alias("first_action"),
            bool_or(
                (col("start_date") > census_date())
                & is_null_or_not_in(status, codes.EMPLOYED_STATUSES)
            ).alias("notice"),
        )
        .withColumn(
            "departed",
            when(
                has_next_extract,
                binary_flag(~null_to_false(first("employed").over(next_year_window))),
            ),
        )
        .withColumn(
            "split_name",
            first_match(
                [
                    (years_before_latest == 0, "score"),
                    (years_before_latest == 1, "test"),
                ],
                "train",
            ),
        )
        .filter("active")
    )


def _with_job_and_pay(appointments: DataFrame, extracts: Extracts) -> DataFrame:
    job_classes = (
        extracts.snapshot("job_catalog")
        .groupBy("cyear", "job_cd")
        .agg(F.max(employee_class()).alias("class"))
    )
    jobs = (
        lookup_join(
            clean_assignments(extracts.snapshot("primary_assignment")),
            job_classes,
            ["cyear", "job_cd"],
        )
        .groupBy(*APPOINTMENT_KEY)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("class", "emp_sgrp_cd", "prim_asgn_end_date")
            )
        )
    )
    pay = (
        filter_base_salaries(extracts.snapshot("base_pay"))
        .groupBy(*APPOINTMENT_KEY)
        .agg(*(F.max(name).alias(name) for name in ("capc_util_lvl", "anl_sal")))
    )
    return appointments.join(jobs, list(APPOINTMENT_KEY), "left").join(
        pay, list(APPOINTMENT_KEY), "left"
    )


def _feature_profile() -> Column:
    """Encode categorical and bucketed features as a string, such as 'class=F;service=3'.

    Many appointments share the same profile. Missing values form their own category.
    """
    years_remaining = floor(months_between("prim_asgn_end_date", census_date()) / 12)
    term_cases = [
        (is_continuing(), "continuing"),
        (years_remaining < 0, "lapsed"),
        (years_remaining > 1, "long"),
    ]
    term = first_match(term_cases, years_remaining.cast("string"))
    features = {
        "class": ["class"],
        "subgroup": ["emp_sgrp_cd"],
        "term": [term],
        "class_and_term": ["class", term],
        "service": [floor(months_between(census_date(), "first_action") / 36) * 3],
        "working_time": [floor(col("capc_util_lvl") / 25) * 25],
        "salaried": [is_salaried()],
        "notice_given": ["notice"],
    }
    return concat_ws(
        ";", *(concat_ws("=", lit(name), *values) for name, values in features.items())
    )


def area_under_roc(predictions: DataFrame) -> DataFrame:
    """Return one row with the stayed and departed counts and the exact ROC AUC (null if either class is absent)."""
    is_departed = col("label") == 1
    class_counts = predictions.agg(
        sum_if(~is_departed, "count").alias("stayed"),
        sum_if(is_departed, "count").alias("departed"),
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="risk", weightCol="count", numBins=0
    )
    auc = evaluator.evaluate(predictions) if all(class_counts.first()) else None
    return class_counts.withColumn("area_under_roc", lit(auc).cast("double"))
