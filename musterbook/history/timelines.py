"""Assignment, pay and leave timelines for each appointment."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    desc,
    first,
    lag,
    last,
    lit,
    nullif,
    struct,
)

from musterbook import codes
from musterbook.functions.appointments import is_salaried
from musterbook.functions.dates import days_inclusive, in_census_year
from musterbook.functions.logic import null_to_false
from musterbook.functions.measures import safe_divide
from musterbook.operators.intervals import merge_ranges, overlap_join
from musterbook.operators.joins import splittable_join
from musterbook.operators.selection import union_all
from musterbook.sources.extracts import Extracts, filter_base_salaries
from musterbook.sources.schemas import APPOINTMENT_KEY, VALIDITY_COLUMNS


def assignment_pay_timeline(spark: SparkSession, source: str) -> DataFrame:
    """Return the periods in which both an assignment and a base salary were effective, for point-in-time lookups."""
    extracts = Extracts(spark, source)
    date_cols = ["start_date", "end_date"]
    job_cols = ["job_cd", "org_cd"]
    pay_cols = ["capc_util_lvl", "anl_sal"]
    assignments = extracts.table("primary_assignment").select(
        *APPOINTMENT_KEY, *date_cols, *job_cols
    )
    pay = filter_base_salaries(extracts.table("base_pay")).select(
        *APPOINTMENT_KEY, *VALIDITY_COLUMNS["base_pay"], *pay_cols
    )
    return (
        overlap_join(
            assignments.distinct(),
            pay.toDF(*APPOINTMENT_KEY, *date_cols, *pay_cols).distinct(),
            APPOINTMENT_KEY,
        )
        .withColumnsRenamed({"start_date": "valid_from", "end_date": "valid_to"})
        .distinct()
    )


def leave_spells(spark: SparkSession, source: str) -> DataFrame:
    """Return continuous leave spells with their duration (null if open-ended) and a long-term disability flag."""
    leaves = (
        Extracts(spark, source)
        .table("personnel_action")
        .filter(col("emp_status_cd") == codes.ON_LEAVE)
        .withColumn(
            "disability",
            null_to_false(col("cust_status_cd").isin(*codes.DISABILITY_REASONS)),
        )
    )
    spell_end = nullif("end_date", lit(codes.OPEN_END))
    return merge_ranges(leaves, APPOINTMENT_KEY, ["disability"]).select(
        *APPOINTMENT_KEY,
        col("start_date").alias("spell_start"),
        spell_end.alias("spell_end"),
        days_inclusive("start_date", spell_end).alias("day_count"),
        col("starts").alias("action_starts"),
        "disability",
    )


def promotion_pay_change(spark: SparkSession, source: str) -> DataFrame:
    """Return the salary before and after each promotion in the census year, and the raise amount.

    Compares the last salary starting before the promotion date with the first starting on or after it.
    Promotions and salaries are aggregated to one row per appointment and day, which bounds the window partition size.
    """
    extracts = Extracts(spark, source)
    promotions = (
        extracts.table("personnel_action")
        .filter(
            (col("actn_typ_cd") == codes.PROMOTION_ACTION)
            & in_census_year("start_date")
        )
        .select(
            *APPOINTMENT_KEY,
            col("start_date").alias("action_date"),
            lit(True).alias("promoted"),
        )
    )
    promoted_keys = promotions.select(*APPOINTMENT_KEY).distinct()
    salaries = splittable_join(
        filter_base_salaries(extracts.table("base_pay")),
        promoted_keys,
        APPOINTMENT_KEY,
        "left_semi",
    ).select(
        *APPOINTMENT_KEY, col("base_pay_start_date").alias("action_date"), "anl_sal"
    )
    appointment_window = Window.partitionBy(*APPOINTMENT_KEY)
    before_window = appointment_window.orderBy("action_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    on_or_after_window = appointment_window.orderBy(desc("action_date")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    nearest_salary = last("anl_sal", ignorenulls=True)
    return (
        union_all([promotions, salaries])
        .groupBy(*APPOINTMENT_KEY, "action_date")
        .agg(bool_or("promoted").alias("promoted"), F.max("anl_sal").alias("anl_sal"))
        .withColumn("salary_before", nearest_salary.over(before_window))
        .withColumn("salary_after", nearest_salary.over(on_or_after_window))
        .filter("promoted")
        .withColumn("raise_amount", col("salary_after") - col("salary_before"))
        .drop("promoted", "anl_sal")
    )


def salary_growth(spark: SparkSession, source: str) -> DataFrame:
    """Return each appointment's FTE salary per census, with growth factors.

    Growth is annualized since the appointment's previous census, and cumulative since its first.
    """
    latest_pay = F.max(struct("base_pay_start_date", "anl_sal", "capc_util_lvl"))
    by_year = Window.partitionBy("pers_nbr").orderBy("cyear")
    previous_year = lag("cyear").over(by_year)
    salary = col("fte_salary")
    return (
        filter_base_salaries(Extracts(spark, source).snapshot("base_pay"))
        .filter(is_salaried() & (col("capc_util_lvl") > 0))
        .groupBy(*APPOINTMENT_KEY)
        .agg(
            (
                safe_divide(latest_pay["anl_sal"], latest_pay["capc_util_lvl"]) * 100
            ).alias("fte_salary")
        )
        .withColumns(
            {
                "previous_cyear": previous_year,
                "yearly_factor": (salary / lag(salary).over(by_year))
                ** (1 / (col("cyear") - previous_year)),
                "factor_since_first": salary / first(salary).over(by_year),
            }
        )
    )
