"""Rank and select rows within groups."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    isnotnull,
    max_by,
    min_by,
    struct,
    when,
)

from musterbook.functions.logic import first_match
from musterbook.operators.joins import splittable_join


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def prioritised_union(
    sources: Sequence[DataFrame], key_cols: Sequence[str]
) -> DataFrame:
    """For each key, return all rows from the first source that contains it."""
    return reduce(
        lambda acc, df: acc.unionByName(df.join(acc, list(key_cols), "left_anti")),
        sources,
    )


def filter_to_group_min(
    df: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Keep all rows tied for their group's minimum ``order_col`` value, with their count in ``ties``."""
    value_counts = df.groupBy(*group_cols, order_col).count()
    group_mins = value_counts.groupBy(*group_cols).agg(
        F.min(order_col).alias(order_col), min_by("count", order_col).alias("ties")
    )
    return splittable_join(df, group_mins, [*group_cols, order_col])


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a one-based row number in ``place``.

    Spark also applies a ``row_number`` limit before the shuffle, so each input task
    shuffles at most ``limit`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


@dataclass(frozen=True)
class Criterion:
    """A ranking criterion for ``cascade_select`` that prefers the highest or lowest value. Null never wins."""

    name: str
    value: Column
    lowest_wins: bool = False


def cascade_select(
    df: DataFrame, group_cols: Sequence[str], criteria: Sequence[Criterion], id_col: str
) -> DataFrame:
    """Select the best row in each group, applying the criteria in order as tie-breakers.

    Returns one row per group with:

    - ``contested``: whether the group had multiple rows. A single row wins without applying any criteria.
    - ``winner``: the ``id_col`` value of the selected row; remaining ties go to the lowest ID.
      Null if all remaining rows had a null value at some step.
    - ``decided_by``: the name of the last criterion applied, if there is a winner.

    Filtering by each criterion in turn is equivalent to sorting by all of them, and it stops at the first
    criterion where the best row differs from the runner-up, so only two rows per group are shuffled.
    """
    score_cols = {
        f"_score_{index}": criterion for index, criterion in enumerate(criteria)
    }
    order_by = [
        (
            asc_nulls_last(score_col)
            if criterion.lowest_wins
            else desc_nulls_last(score_col)
        )
        for score_col, criterion in score_cols.items()
    ]
    scored_df = df.select(
        *group_cols,
        id_col,
        *(
            criterion.value.alias(score_col)
            for score_col, criterion in score_cols.items()
        ),
    )
    candidate = struct(id_col, *score_cols)
    top_two_df = (
        top_per_group(scored_df, group_cols, [*order_by, id_col], 2)
        .groupBy(*group_cols)
        .agg(
            min_by(candidate, "place").alias("best"),
            max_by(candidate, "place").alias("rival"),
            (count("*") > 1).alias("contested"),
        )
    )
    decision_cases = []
    for score_col, criterion in score_cols.items():
        best_score = col(f"best.{score_col}")
        runner_up_score = col(f"rival.{score_col}")
        decision_cases += [
            (best_score.isNull(), None),
            (~best_score.eqNullSafe(runner_up_score), criterion.name),
        ]
    decisions_df = top_two_df.withColumn(
        "decided_by",
        when(col("contested"), first_match(decision_cases, criteria[-1].name)),
    )
    winner_id = when(~col("contested") | isnotnull("decided_by"), col(f"best.{id_col}"))
    return decisions_df.select(
        *group_cols, "contested", winner_id.alias("winner"), "decided_by"
    )
