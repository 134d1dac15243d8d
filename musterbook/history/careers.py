"""Longitudinal analysis of people across censuses. Each job first deduplicates to one record per person and year."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from musterbook import codes
from musterbook.functions.logic import all_of
from musterbook.functions.measures import sum_if
from musterbook.operators.reshape import unpivot_groups
from musterbook.plans.census import Census
from musterbook.publishing.publication import open_census
from musterbook.sources.schemas import PERSON_KEY
from musterbook.sources.scratch import materialize

ABSENT = "Absent"


def workforce_flow(spark: SparkSession, source: str) -> DataFrame:
    """Count officially reported people by category transition between censuses; 'Absent' marks entries and exits."""
    reported_df = (
        open_census(spark, source)
        .person_position_job(*PERSON_KEY, "employee_category", "ipeds_flag")
        .filter(col("ipeds_flag") == "Y")
        .groupBy(*PERSON_KEY)
        .agg(F.min("employee_category").alias("category"))
    )
    null_string = lit(None).cast("string")
    columns_by_offset = {
        0: {"origin": null_string, "destination": "category"},
        1: {"origin": "category", "destination": null_string},
    }
    flows_df = (
        unpivot_groups(reported_df, PERSON_KEY, "years_later", columns_by_offset)
        .groupBy((col("cyear") + col("years_later")).alias("cyear"), "pers_id")
        .agg(
            F.max("origin").alias("from_category"),
            F.max("destination").alias("to_category"),
        )
        .groupBy("cyear", "from_category", "to_category")
        .agg(count("*").alias("people"))
    )
    has_both_censuses = all_of(
        count(column).over(Window.partitionBy("cyear")) > 0
        for column in ("from_category", "to_category")
    )
    return (
        flows_df.withColumn("observed", has_both_censuses)
        .filter("observed")
        .drop("observed")
        .fillna(ABSENT)
    )


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute retention per entry cohort and census year, counting people present and continuously present.

    People with the same entry class and years of presence are pre-aggregated before exploding to one row per year.
    """
    first_record = F.min(struct("cyear", "emp_cat_cd_1"))
    careers_df = (
        Census(spark, source)
        .population()
        .dropna(subset="pers_id")
        .groupBy("pers_id")
        .agg(
            first_record["cyear"].alias("cohort_year"),
            first_record["emp_cat_cd_1"].alias("entry_class"),
            sort_array(collect_set("cyear")).alias("years"),
        )
    )
    pattern_counts_df = materialize(
        careers_df.groupBy("cohort_year", "entry_class", "years").count(), "careers"
    )
    last_year = pattern_counts_df.agg(F.max(array_max("years"))).first()[0]

    year_position = array_position("years", col("cyear"))
    expected_position = col("cyear") - col("cohort_year") + 1
    return (
        pattern_counts_df.withColumn(
            "cyear", explode(sequence("cohort_year", lit(last_year).cast("int")))
        )
        .groupBy("cohort_year", "entry_class", "cyear")
        .agg(
            F.sum("count").alias("cohort_size"),
            sum_if(year_position > 0, "count").alias("present"),
            sum_if(year_position == expected_position, "count").alias("unbroken"),
        )
        .withColumn("retention", col("present") / col("cohort_size"))
    )


def time_to_promotion(spark: SparkSession, source: str) -> DataFrame:
    """Compute the years that tenure-system faculty spend as assistant and as associate professor.

    Without a promotion, the duration is right-censored at the last census in which the person had a rank.
    """
    ranks_df = (
        open_census(spark, source)
        .person_position_job(*PERSON_KEY, "employee_category", "derived_rank_rev")
        .filter(col("employee_category") == codes.TENURE_SYSTEM)
        .dropna()
        .groupBy(*PERSON_KEY)
        .agg(F.max("derived_rank_rev").alias("rank"))
    )
    year = col("cyear")
    rank = col("rank")
    from_rank = col("from_rank")
    first_year = F.min(when(rank == from_rank, year)).over(
        Window.partitionBy("pers_id", "from_rank")
    )
    promoted_year = F.min(when((year > col("first_year")) & (rank > from_rank), year))
    return (
        ranks_df.withColumn(
            "from_rank",
            explode(lit([codes.ASSISTANT_PROFESSOR, codes.ASSOCIATE_PROFESSOR])),
        )
        .withColumn("first_year", first_year)
        .dropna(subset="first_year")
        .groupBy("pers_id", "from_rank", "first_year")
        .agg(
            promoted_year.alias("promoted_year"),
            (coalesce(promoted_year, F.max(year)) - col("first_year")).alias(
                "years_observed"
            ),
        )
    )
