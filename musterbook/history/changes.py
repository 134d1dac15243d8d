"""Change detection between consecutive yearly extracts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from musterbook import codes
from musterbook.functions.dates import census_date, is_effective_on
from musterbook.functions.logic import is_null_or_not_in, recode
from musterbook.operators.compare import (
    DIFFERS,
    EQUAL,
    ONLY_NEW,
    ONLY_OLD,
    compare_sets,
)
from musterbook.sources.extracts import Extracts
from musterbook.sources.layout import quoted
from musterbook.sources.schemas import APPOINTMENT_KEY


def extract_change_feed(spark: SparkSession, source: str) -> DataFrame:
    """Return the pay versions inserted, updated or deleted by each extract, with the old and new salary.

    A change in any source column counts as an update, even if the column is not in the declared schema.
    """
    extracts = Extracts(spark, source, as_stored=True)
    earlier, later = _split_consecutive_extracts(extracts, "base_pay")
    version_key = [*APPOINTMENT_KEY, "src_stype", "base_pay_start_date"]
    return _diff_snapshots(
        later,
        earlier.withColumn("cyear", col("cyear") + 1),
        version_key,
        content=[quoted(name) for name in later.columns if name not in version_key],
        names=("insert", "update", "delete"),
        old_anl_sal=F.max(when(col("in_old"), col("anl_sal"))),
        new_anl_sal=F.max(when(col("in_new"), col("anl_sal"))),
    )


def census_restatement(spark: SparkSession, source: str) -> DataFrame:
    """Return appointments whose job, org or position as of a census date is restated in the next year's extract."""
    earlier, later = _split_consecutive_extracts(
        Extracts(spark, source), "primary_assignment"
    )
    in_census = is_effective_on(census_date()) & is_null_or_not_in(
        "pos_nbr", [codes.NO_POSITION]
    )
    return _diff_snapshots(
        later.withColumn("cyear", col("cyear") - 1).filter(in_census),
        earlier.filter(in_census),
        APPOINTMENT_KEY,
        content=["job_cd", "org_cd", "pos_nbr"],
        names=("added", "changed", "removed"),
        org_cd_first=F.min(when(col("in_old"), col("org_cd"))),
        org_cd_later=F.min(when(col("in_new"), col("org_cd"))),
    )


def _split_consecutive_extracts(
    extracts: Extracts, table: str
) -> tuple[DataFrame, DataFrame]:
    """Return the earlier-year rows and the later-year rows for all pairs of consecutive extracts."""
    years = extracts.years_in(table)
    df = extracts.table(table)
    base_years = [year for year in years if year + 1 in years]
    return df.filter(col("cyear").isin(base_years)), df.filter(
        col("cyear").isin([year + 1 for year in base_years])
    )


def _diff_snapshots(
    new: DataFrame,
    old: DataFrame,
    key: Sequence[str],
    content: Sequence[str],
    names: tuple[str, str, str],
    **aggregations: Column,
) -> DataFrame:
    """Return the added, changed and removed keys. ``names`` gives their ``change_type`` labels, in that order."""
    change_type = recode(
        "outcome", dict(zip((ONLY_NEW, DIFFERS, ONLY_OLD), names, strict=True))
    )
    diff = compare_sets(new, old, key, content, **aggregations)
    return diff.filter(col("outcome") != EQUAL).select(
        *key, change_type.alias("change_type"), *aggregations
    )
