"""Predict academic rank from assignment names for extracts that have no rank codes."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    lower,
    regexp_extract_all,
    when,
)

from musterbook import codes
from musterbook.functions.measures import safe_divide, total, sum_if
from musterbook.functions.ranks import rank_from_code
from musterbook.models import classifier
from musterbook.operators.joins import lookup_join, with_year_summary
from musterbook.plans.additional import unpivot_slots
from musterbook.sources.extracts import Extracts
from musterbook.sources.schemas import APPOINTMENT_KEY
from musterbook.sources.scratch import materialize, resolve_output_folder
from musterbook.sources.yearly_table import write_report

log = logging.getLogger(__name__)

_HOLDOUT_MODULUS = 5


def rank_from_name_model(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Predict a rank (0 for none) from the name of each additional assignment.

    The model is trained on years with rank codes, holding out one in five appointments.
    It is saved as ``rank_model`` in ``target``, with its holdout accuracy in ``rank_model_accuracy``.
    """
    extracts = Extracts(spark, source)
    folder = resolve_output_folder(spark, target)
    extracts.require(["fas_assignment"])
    model_path = f"{folder}/rank_model"
    assignments_df = (
        unpivot_slots(extracts.table("fas_assignment"))
        .dropna(subset="fas_asgn_nm")
        .withColumn("held_out", col("pers_nbr") % _HOLDOUT_MODULUS == 0)
    )
    rank = rank_from_code("fas_rnk_cd")
    label = (
        when(rank.between(codes.INSTRUCTOR, codes.PROFESSOR), rank)
        .otherwise(0)
        .alias("label")
    )
    counts_df = assignments_df.groupBy("cyear", "fas_asgn_nm", "held_out", label).agg(
        count("*").alias("count"), count("fas_rnk_cd").alias("with_code")
    )
    examples_df = materialize(counts_df, "names")
    labelled_df = with_year_summary(examples_df, coded=F.sum("with_code")).filter(
        col("coded") > 0
    )

    training_df = (
        labelled_df.filter(~col("held_out"))
        .groupBy("fas_asgn_nm", "label")
        .agg(F.sum("count").alias("count"))
    )
    classifier.train(
        training_df.withColumn("traits", _extract_name_features()),
        codes.PROFESSOR + 1,
        model_path,
        penalty=0.001,
    )
    names_df = (
        examples_df.select("fas_asgn_nm")
        .distinct()
        .withColumn("traits", _extract_name_features())
    )
    predicted_rank = col("prediction").cast("int").alias("predicted_rank")
    ranks_df = materialize(
        classifier.predict(names_df, model_path).select("fas_asgn_nm", predicted_rank),
        "ranks",
    )

    correct_count = sum_if(col("predicted_rank") == col("label"), "count")
    accuracy_df = lookup_join(
        labelled_df.filter("held_out"), ranks_df, ["fas_asgn_nm"]
    ).agg(
        total("count", "bigint").alias("examples"),
        safe_divide(correct_count, F.sum("count")).alias("accuracy"),
    )
    log.info(
        "Rank model on held-out names: %s",
        write_report(accuracy_df, f"{folder}/rank_model_accuracy").first(),
    )
    return lookup_join(
        assignments_df.select(*APPOINTMENT_KEY, "fas_asgn_nm", "held_out").distinct(),
        ranks_df,
        ["fas_asgn_nm"],
    )


def _extract_name_features() -> Column:
    """Extract word unigrams and bigrams, plus character trigrams to handle abbreviations and typos."""
    name = lower("fas_asgn_nm")
    patterns = (
        r"(\p{L}+)",
        r"(?<!\p{L})(?=(\p{L}++\P{L}++\p{L}++))",
        r"(?=(\p{L}{3}))",
    )
    return concat(*(regexp_extract_all(name, lit(pattern)) for pattern in patterns))
