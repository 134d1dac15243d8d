"""Reports on the terms, pay and retirement outlook of paid academic appointments."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, isnull, when

from musterbook import codes
from musterbook.functions import academic
from musterbook.functions.measures import MONEY_TYPE, safe_divide, total
from musterbook.operators.quantiles import exact_quantiles
from musterbook.plans.academic import ACADEMIC_FILTER_INPUTS
from musterbook.publishing.publication import open_census
from musterbook.rules import CURRENT
from musterbook.sources.scratch import materialize

CLASS_INPUTS = ("status_cd", "emp_cat_cd", "derived_rank_rev")


def academic_positions(spark: SparkSession, source: str, *columns: str) -> DataFrame:
    """Return the positions included in the academic table, with ``cyear`` and the requested columns."""
    census = open_census(spark, source)
    positions = census.class_positions(
        codes.ACADEMIC_CLASS, "cyear", *ACADEMIC_FILTER_INPUTS, *columns
    )
    return positions.filter(academic.is_paid_academic(CURRENT))


def ranked_faculty_salaries(
    spark: SparkSession, source: str, *columns: str
) -> DataFrame:
    """Return tenure-system and fixed-term faculty with a non-null ``rank_name`` and full-time salary (``sal_fte``)."""
    return (
        academic_positions(
            spark, source, "employee_category", "rank_name", "cul", *columns
        )
        .filter(academic.is_ranked_faculty())
        .withColumn("sal_fte", academic.full_time_salary())
        .dropna(subset=["rank_name", "sal_fte"])
    )


def academic_appointment_terms(spark: SparkSession, source: str) -> DataFrame:
    """Return each academic appointment's working time, duration, basis, full-time salary and fixed-term dates."""
    positions = academic_positions(
        spark,
        source,
        "pers_id",
        "pers_nbr",
        "cul",
        "start_date",
        "end_date",
        "prim_asgn_end_date",
        "status_cd",
    )
    term_cols = academic.appointment_terms()
    return positions.withColumns(term_cols).select(
        "cyear", "pers_id", "pers_nbr", *term_cols
    )


def academic_appointment_classes(spark: SparkSession, source: str) -> DataFrame:
    """Return the academic appointment count, headcount and total salary by year and appointment class."""
    positions = academic_positions(spark, source, "pers_id", *CLASS_INPUTS)
    return positions.groupBy("cyear", academic.appointment_class().alias("statc")).agg(
        count("*").alias("positions"),
        count_distinct("pers_id").alias("people"),
        total("anl_sal", MONEY_TYPE).alias("salary_total"),
    )


def rank_pay_code_salaries(spark: SparkSession, source: str) -> DataFrame:
    """Return the academic appointment count and mean full-time salary by year and rank pay code."""
    return (
        academic_positions(spark, source, "job_ttl", "cul", *CLASS_INPUTS)
        .withColumn("statc", academic.appointment_class())
        .groupBy("cyear", academic.rank_pay_code(col("statc"), CURRENT).alias("rankpc"))
        .agg(
            count("*").alias("positions"),
            avg(academic.full_time_salary()).alias("mean_sal_fte"),
        )
    )


def retirement_outlook(spark: SparkSession, source: str) -> DataFrame:
    """Count academic appointments per major unit by age band, and those retirement-eligible or expiring by next July."""
    positions = academic_positions(
        spark, source, "mau_code", "vstd_date", "prim_asgn_end_date", "age"
    )
    flags = academic.outlook_flags(CURRENT)
    return positions.groupBy("cyear", "mau_code").agg(
        count("*").alias("positions"),
        *(F.sum(flag).alias(name) for name, flag in flags.items())
    )


def faculty_pay_by_gender(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact full-time salary quartiles by rank and gender, and each median's ratio to the rank median."""
    rank_key = ["cyear", "rpname"]
    salaries = ranked_faculty_salaries(spark, source, "gender").withColumnRenamed(
        "rank_name", "rpname"
    )
    by_rank = [*rank_key, "sal_fte"]
    by_gender = [*rank_key, "sal_fte", "gender"]
    salary_counts = materialize(
        salaries.groupingSets([by_rank, by_gender], *by_gender).count(), "salaries"
    )
    quartiles = exact_quantiles(
        salary_counts,
        [*rank_key, "gender"],
        "sal_fte",
        {"p25": 0.25, "p50": 0.5, "p75": 0.75},
    )
    rank_median = F.max(when(isnull("gender"), col("p50"))).over(
        Window.partitionBy(*rank_key)
    )
    return (
        quartiles.withColumn("median_ratio", safe_divide("p50", rank_median))
        .dropna(subset="gender")
        .withColumnRenamed("size", "positions")
    )
