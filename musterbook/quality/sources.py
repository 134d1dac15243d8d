"""Data quality checks for extract issues that drop, duplicate or corrupt rows in the published tables."""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    first,
    isnull,
    least,
    lit,
    when,
)

from musterbook import codes
from musterbook.functions.appointments import is_salaried
from musterbook.functions.dates import MonthDay, days_inclusive, extract_year_date
from musterbook.functions.logic import first_match, null_to_false, recode
from musterbook.functions.measures import PERCENT_TYPE, total, sum_if
from musterbook.operators import compare
from musterbook.operators.intervals import is_valid_range, with_max_prior_end
from musterbook.operators.joins import lookup_join, splittable_join
from musterbook.operators.selection import union_all
from musterbook.plans.hierarchy import get_level_placements, get_master_units
from musterbook.plans.steps import reporting_line_entries
from musterbook.sources.extracts import (
    Extracts,
    filter_base_salaries,
    filter_booked_costs,
)
from musterbook.sources.layout import quoted
from musterbook.sources.schemas import APPOINTMENT_KEY, PERSON_KEY, SOURCE_LAYOUTS


def duplicate_key_report(spark: SparkSession, source: str) -> DataFrame:
    """Return source keys that are duplicated on the census date, with their total and distinct row counts."""
    extracts = Extracts(spark, source, as_stored=True)
    join_inputs = {
        "primary_assignment": (extracts.snapshot("primary_assignment"), "pers_nbr"),
        "base_pay": (filter_base_salaries(extracts.snapshot("base_pay")), "pers_nbr"),
        "fas_assignment": (extracts.snapshot("fas_assignment"), "pers_nbr"),
        "crosswalk": (extracts.snapshot("crosswalk"), "pers_nbr"),
        "person": (extracts.snapshot("person"), "pers_id"),
        "job_catalog": (extracts.snapshot("job_catalog"), "job_cd"),
        "fund_master": (extracts.snapshot("fund_master"), "fund"),
        "org_level": (get_level_placements(extracts.snapshot("org_level")), "org_code"),
    }
    row_counts = union_all(
        df.groupBy(*map(quoted, df.columns))
        .count()
        .select(
            lit(table).alias("table_name"),
            "cyear",
            col(join_key).cast("string").alias("key_value"),
            "count",
        )
        for table, (df, join_key) in join_inputs.items()
    )
    return (
        row_counts.groupBy("table_name", "cyear", "key_value")
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows"))
        .filter(col("row_count") > 1)
    )


def orphan_reference_report(spark: SparkSession, source: str) -> DataFrame:
    """Return effective assignments with no matching crosswalk, person, job, pay, action or hierarchy record.

    Presence flags from every source are unioned and then checked in a single aggregation by appointment.
    """
    extracts = Extracts(spark, source)

    def select_with_flag(df: DataFrame, flag_name: str, *columns: str) -> DataFrame:
        return df.select(*columns, lit(True).alias(flag_name))

    jobs = select_with_flag(
        extracts.snapshot("job_catalog"), "job", "cyear", "job_cd"
    ).distinct()
    placements = union_all(
        [
            get_level_placements(extracts.table("org_level")),
            get_master_units(extracts.table("org_master")),
        ]
    )
    orgs = select_with_flag(
        placements.withColumnRenamed("org_code", "org_cd"), "org", "cyear", "org_cd"
    ).distinct()
    assignments = select_with_flag(
        extracts.snapshot("primary_assignment"),
        "assignment",
        *APPOINTMENT_KEY,
        "job_cd",
        "org_cd"
    )
    crosswalk = select_with_flag(
        extracts.snapshot("crosswalk"), "crosswalk", *APPOINTMENT_KEY, "pers_id"
    )
    presence_flags = union_all(
        [
            lookup_join(
                lookup_join(assignments, jobs, ["cyear", "job_cd"]),
                orgs,
                ["cyear", "org_cd"],
            ),
            splittable_join(
                crosswalk,
                select_with_flag(
                    extracts.snapshot("person"), "person", *PERSON_KEY
                ).distinct(),
                PERSON_KEY,
                "left",
            ),
            select_with_flag(
                filter_base_salaries(extracts.snapshot("base_pay")),
                "pay",
                *APPOINTMENT_KEY
            ),
            select_with_flag(
                extracts.snapshot("personnel_action"), "action", *APPOINTMENT_KEY
            ),
        ]
    )
    assignment_count = F.count("assignment")
    orphan_counts = {
        "crosswalk": when(F.count("crosswalk") == 0, assignment_count),
        "person": when(
            (F.count("crosswalk") > 0) & (F.count("person") == 0), assignment_count
        ),
        "job": assignment_count - F.count("job"),
        "pay": when(F.count("pay") == 0, assignment_count),
        "action": when(F.count("action") == 0, assignment_count),
        "org": assignment_count - F.count("org"),
    }
    return (
        presence_flags.groupBy(*APPOINTMENT_KEY)
        .agg(*(count.alias(reference) for reference, count in orphan_counts.items()))
        .unpivot(list(APPOINTMENT_KEY), list(orphan_counts), "missing", "row_count")
        .filter(col("row_count") > 0)
    )


def org_source_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Report for each org whether the two hierarchy sources agree, conflict, or only one of them contains it."""
    extracts = Extracts(spark, source)
    level_df = get_level_placements(extracts.table("org_level"))
    master_df = get_master_units(extracts.table("org_master"))
    outcome_labels = {
        compare.ONLY_NEW: "level_only",
        compare.ONLY_OLD: "master_only",
        compare.EQUAL: "agree",
        compare.DIFFERS: "conflict",
    }
    return compare.compare_sets(
        level_df, master_df, ["cyear", "org_code"], ["mau_code", "dept_code"]
    ).select(
        "cyear",
        "org_code",
        recode("outcome", outcome_labels).alias("outcome"),
        col("new_size").alias("level_placements"),
        col("old_size").alias("master_placements"),
        col("union_size").alias("all_placements"),
    )


def unmatched_assignment_orgs(
    spark: SparkSession, source: str, day: MonthDay = codes.CENSUS_DAY
) -> DataFrame:
    """Return current and future additional assignments whose org has no major unit in the reporting lines.

    Assignments that ended before ``day`` in their extract year are excluded.
    """
    return (
        reporting_line_entries(Extracts(spark, source))
        .filter(isnull("mau_code") & (col("end_date") >= extract_year_date(*day)))
        .drop("asgngrp", "seq", "mau_code")
    )


def extract_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile row, null and distinct counts per column and extract, flagging drift to or from all-null.

    Every column in the files is profiled, even if undeclared, so new or renamed columns are included. Columns of
    the same data type are unpivoted and counted together, so each is read once and no values are cast.
    """
    extracts = Extracts(spark, source, as_stored=True)
    unpivoted_by_type = defaultdict(list)
    for table in SOURCE_LAYOUTS:
        df = extracts.table(table)
        labelled_df, dtypes = df.withColumn("table_name", lit(table)), dict(
            df.drop("cyear").dtypes
        )
        for data_type in dict.fromkeys(dtypes.values()):
            columns = [quoted(name) for name in dtypes if dtypes[name] == data_type]
            unpivoted_by_type[data_type].append(
                labelled_df.unpivot(
                    ["table_name", "cyear"], columns, "column_name", "value"
                )
            )

    group_cols = ["table_name", "cyear", "column_name"]
    value_counts = union_all(
        union_all(dfs)
        .groupBy(*group_cols, "value")
        .count()
        .select(*group_cols, isnull("value").alias("is_null"), "count")
        for dfs in unpivoted_by_type.values()
    )
    prev_year_window = (
        Window.partitionBy("table_name", "column_name")
        .orderBy("cyear")
        .rangeBetween(-1, -1)
    )
    return (
        value_counts.groupBy(*group_cols)
        .agg(
            F.sum("count").alias("row_count"),
            sum_if(col("is_null"), "count").alias("null_count"),
            count_if(~col("is_null")).alias("distinct_count"),
        )
        .withColumn("all_null", col("distinct_count") == 0)
        .withColumn(
            "drifted",
            null_to_false(first("all_null").over(prev_year_window) != col("all_null")),
        )
    )


def version_gaps_overlaps(spark: SparkSession, source: str) -> DataFrame:
    """Return assignment versions with an inverted date range, an overlap or a preceding gap, with day counts."""
    gap_days = datediff("start_date", "reach") - 1
    overlap_days = days_inclusive("start_date", least("end_date", "reach"))
    finding = first_match(
        [
            (~is_valid_range(), "inverted"),
            (gap_days < 0, "overlap"),
            (gap_days > 0, "gap"),
        ]
    )
    return (
        with_max_prior_end(
            Extracts(spark, source).table("primary_assignment"), APPOINTMENT_KEY
        )
        .withColumns(
            {
                "finding": finding,
                "day_count": when(gap_days < 0, overlap_days).otherwise(gap_days),
            }
        )
        .dropna(subset="finding")
        .drop("reach")
    )


def funding_percent_audit(spark: SparkSession, source: str) -> DataFrame:
    """Return appointments that are salaried but unfunded, funded but unsalaried, or not exactly 100 percent funded."""
    extracts = Extracts(spark, source)
    cost_lines = filter_booked_costs(extracts.snapshot("cost_distribution")).select(
        *APPOINTMENT_KEY, "wt_pct", lit(1).alias("line")
    )
    salaries = (
        filter_base_salaries(extracts.snapshot("base_pay"))
        .filter(is_salaried())
        .select(*APPOINTMENT_KEY, "anl_sal")
    )
    line_count = F.count("line")
    total_pct = total("wt_pct", PERCENT_TYPE)
    finding = first_match(
        [
            (line_count == 0, "unfunded"),
            (F.count("anl_sal") == 0, "unsalaried"),
            (total_pct > 100, "over"),
            (total_pct < 100, "under"),
        ]
    )
    return (
        union_all([cost_lines, salaries])
        .groupBy(*APPOINTMENT_KEY)
        .agg(
            finding.alias("finding"),
            line_count.alias("line_count"),
            total_pct.alias("total_pct"),
        )
        .dropna(subset="finding")
    )
