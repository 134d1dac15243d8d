"""Data quality checks on the position table before it is delivered downstream."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    least,
    length,
    lit,
    sha2,
)

from musterbook.operators.reshape import unpivot_groups
from musterbook.operators.selection import top_per_group
from musterbook.publishing.publication import open_census
from musterbook.sources.database import (
    TEXT_WIDTH,
    exceeds_column_limits,
    build_overflow_checks,
)
from musterbook.sources.scratch import materialize, resolve_output_folder
from musterbook.sources.yearly_table import write_report

_CODED_COLUMNS = (
    "employee_category",
    "rank_name",
    "emp_status_cd",
    "ltd",
    "temp_on_call",
    "deterfac",
    "ipeds_flag",
    "gender",
    "ethnic",
    "citizen",
    "degree",
)


def check_widths(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find values that would overflow a database's varchar and 32-bit integer columns.

    Returns the maximum length or value and the overflow count per year and column, and the rows that overflow.
    """
    layout = dict(df.dtypes)
    checks = {}
    aggregates = []
    for idx, (name, is_overflow) in enumerate(build_overflow_checks(layout).items()):
        if layout[name] == "string":
            size = length(name).cast("bigint")
            target_type = f"varchar({TEXT_WIDTH})"
        else:
            size, target_type = col(name), "int"
        aggregates += [
            F.max(size).alias(f"largest_{idx}"),
            count_if(is_overflow).alias(f"misfits_{idx}"),
        ]
        checks[name] = {
            "target_type": lit(target_type),
            "largest": f"largest_{idx}",
            "misfits": f"misfits_{idx}",
        }
    summary_df = unpivot_groups(
        df.groupBy("cyear").agg(*aggregates), ["cyear"], "column_name", checks
    )
    return summary_df, df.filter(exceeds_column_limits(layout))


def publish_width_check(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Summarize position table values that exceed the target database's column limits, per year and column.

    The affected rows are written to ``width_misfits`` in ``target`` without truncation.
    """
    census = open_census(spark, source)
    positions_df = census.person_position_job()
    if "person_position_job" not in census.stored:
        positions_df = materialize(positions_df, "checked_positions")
    summary_df, overflow_df = check_widths(positions_df)
    write_report(overflow_df, f"{resolve_output_folder(spark, target)}/width_misfits")
    return summary_df


def position_value_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count each derived code per year, including nulls. A sudden shift in a code's share indicates a source change."""
    positions_df = open_census(spark, source).person_position_job(
        "cyear", *_CODED_COLUMNS
    )
    return (
        positions_df.unpivot("cyear", list(_CODED_COLUMNS), "column_name", "code")
        .groupBy("cyear", "column_name", "code")
        .agg(count("*").alias("positions"))
        .withColumn(
            "share",
            col("positions")
            / F.sum("positions").over(Window.partitionBy("cyear", "column_name")),
        )
    )


def audit_sample(spark: SparkSession, source: str, size: int = 25) -> DataFrame:
    """Return a sample of appointments stratified by year and employee category, with sampling weights.

    Appointments are selected in order of a hash of year and appointment number, so the sample is deterministic.
    """
    stratum_keys = ["cyear", "employee_category"]
    population_df = materialize(
        open_census(spark, source)
        .person_position_job(*stratum_keys, "pers_nbr")
        .distinct(),
        "members",
    )
    sampling_hash = sha2(concat_ws(":", "cyear", "pers_nbr"), 256)
    stratum_sizes_df = population_df.groupBy(*stratum_keys).agg(
        count("*").alias("stratum_size")
    )
    return (
        top_per_group(
            population_df.withColumn("lot", sampling_hash),
            stratum_keys,
            ["lot", "pers_nbr"],
            size,
        )
        .drop("lot")
        .join(stratum_sizes_df, stratum_keys)
        .withColumn(
            "sample_weight", col("stratum_size") / least("stratum_size", lit(size))
        )
    )
