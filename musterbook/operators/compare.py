"""Compare two versions of a table.

Totals and sets are compared by unioning both sides and aggregating. This replaces a full outer
join, allows partial aggregation before the shuffle, and lets null keys match each other.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    isnull,
    least,
    lit,
    nullif,
    when,
)

from musterbook.functions.logic import any_of, first_match, null_to_false
from musterbook.operators.joins import splittable_join
from musterbook.sources.layout import quoted

ONLY_NEW = "only_new"
ONLY_OLD = "only_old"
DIFFERS = "differs"
EQUAL = "equal"


def join_old_rows(
    new: DataFrame, old: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Join each new row to every distinct old row with the same key, adding ``<column>_old`` columns.

    Unmatched new rows are flagged as ``missing``. Old rows are deduplicated, with their count in ``old_rows``.
    Matching uses an inner join because, unlike a left join, it can split a skewed key on either side.
    """
    grouped_old = old.groupBy(
        *key, *(col(name).alias(f"{name}_old") for name in columns)
    )
    matched_df = splittable_join(
        new, grouped_old.agg(count("*").alias("old_rows")), key
    )
    unmatched_df = splittable_join(new, old.select(*key).distinct(), key, "left_anti")
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True).withColumn(
        "missing", isnull("old_rows")
    )


def differs(column: str, tolerance: float | None = None) -> Column:
    """Check whether ``column`` differs from ``<column>_old``. Two nulls are equal; null differs from any value."""
    new, old = col(column), col(f"{column}_old")
    unequal = ~new.eqNullSafe(old)
    return (
        unequal
        if tolerance is None
        else unequal & ~null_to_false(F.abs(new - old) <= tolerance)
    )


def matched_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, or null if none are."""
    names = concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
    return nullif(names, lit(""))


def compare_totals(
    new: DataFrame, old: DataFrame, key: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return the ``outcome`` and the sums ``<measure>_new`` and ``<measure>_old`` for each key in either table.

    Null measures are treated as 0. A sum is null only when the key is missing from that side.
    """
    side_filters = {"new": col("is_new"), "old": ~col("is_new")}
    sums = (
        F.sum(when(condition, coalesce(measure, lit(0)))).alias(f"{measure}_{side}")
        for measure in measures
        for side, condition in side_filters.items()
    )
    totals_df = _union_new_and_old(new, old, [*key, *measures]).groupBy(*key).agg(*sums)
    outcome = _classify_outcome(
        lacks_old=isnull(f"{measures[0]}_old"),
        lacks_new=isnull(f"{measures[0]}_new"),
        unequal=any_of(
            col(f"{measure}_new") != col(f"{measure}_old") for measure in measures
        ),
    )
    return totals_df.withColumn("outcome", outcome)


def compare_sets(
    new: DataFrame,
    old: DataFrame,
    key: Sequence[str],
    content: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Compare the sets of distinct ``content`` values for each key in either table.

    Returns the ``outcome``, the set sizes ``new_size``, ``old_size`` and ``union_size``, and any extra
    ``aggregates``. These are computed over the set members, which are flagged ``in_new`` and ``in_old``.
    """
    members_df = (
        _union_new_and_old(new, old, [*key, *content])
        .groupBy(*key, *content)
        .agg(bool_or("is_new").alias("in_new"), bool_or(~col("is_new")).alias("in_old"))
    )
    sizes_df = members_df.groupBy(*key).agg(
        count_if("in_new").alias("new_size"),
        count_if("in_old").alias("old_size"),
        count("*").alias("union_size"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    outcome = _classify_outcome(
        lacks_old=col("old_size") == 0,
        lacks_new=col("new_size") == 0,
        unequal=least("new_size", "old_size") < col("union_size"),
    )
    return sizes_df.withColumn("outcome", outcome)


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of a row's scalar values that distinguishes null from empty and is position-sensitive."""
    hash_args = (f"{name} IS NULL, {name}" for name in map(quoted, columns))
    return F.expr(f"xxhash64({seed}, {', '.join(hash_args)})")


def compare_multisets(
    new: DataFrame, old: DataFrame, label_cols: Sequence[str]
) -> DataFrame:
    """Count the occurrences of each distinct row in two tables with the same schema.

    Returns ``row_hash``, the ``label_cols`` columns, and the counts ``new_rows`` and ``old_rows``.

    Rows are identified by two hashes totalling 128 bits, which protects against accidental but not deliberate
    collisions. Only hashes and labels are shuffled, regardless of row width, and duplicates are aggregated first.
    """
    hashes = row_hash(new.columns).alias("row_hash"), row_hash(
        new.columns[::-1], seed=1
    ).alias("second_hash")
    hashed_dfs = (df.select(*label_cols, *hashes) for df in (new, old))
    counts = count_if("is_new").alias("new_rows"), count_if(~col("is_new")).alias(
        "old_rows"
    )
    key = [*label_cols, "row_hash", "second_hash"]
    return (
        _union_new_and_old(*hashed_dfs, key)
        .groupBy(*key)
        .agg(*counts)
        .drop("second_hash")
    )


def _union_new_and_old(
    new: DataFrame, old: DataFrame, columns: Sequence[str]
) -> DataFrame:
    return new.select(*columns, lit(True).alias("is_new")).unionByName(
        old.select(*columns, lit(False).alias("is_new"))
    )


def _classify_outcome(lacks_old: Column, lacks_new: Column, unequal: Column) -> Column:
    return first_match(
        [(lacks_old, ONLY_NEW), (lacks_new, ONLY_OLD), (unequal, DIFFERS)], EQUAL
    )
