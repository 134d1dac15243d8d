"""Reshape between wide and long formats. Unpivoting is a per-row operation and needs no shuffle."""

import re
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)

from musterbook.functions.logic import as_column, yes_no_flag

_SLOT_COLUMN = re.compile(r"(\w+)_(\d)")

COPIES_AT_ONCE = 1 << 16


def split_slot_name(column: str) -> tuple[str, int] | tuple[None, None]:
    """Split a column name such as ``fas_rnk_cd_2`` into its family (prefix) and single-digit slot number."""
    match = _SLOT_COLUMN.fullmatch(column)
    return (match[1], int(match[2])) if match else (None, None)


def unpivot_groups(
    df: DataFrame,
    id_cols: Sequence[str],
    label: str,
    groups: Mapping[Any, Mapping[str, Column | str]],
) -> DataFrame:
    """Unpivot to one row per input row and group, with the group's key in ``label`` and a column per value.

    Unlike ``DataFrame.unpivot``, this supports multiple values per group. All groups must use the same value names.
    """
    structs = (
        struct(
            lit(key).alias(label),
            *(as_column(value).alias(name) for name, value in values.items()),
        )
        for key, values in groups.items()
    )
    return df.select(*id_cols, inline(array(*structs)))


def unpivot_families(
    df: DataFrame, id_cols: Sequence[str], columns: Iterable[str]
) -> DataFrame:
    """Unpivot ``<family>_<slot>`` string columns to one row per non-empty slot (``seq``) and one column per family."""
    by_family_slot = {
        split_slot_name(column): column
        for column in columns
        if _SLOT_COLUMN.fullmatch(column)
    }
    families = list(dict.fromkeys(family for family, _ in by_family_slot))
    null_string = lit(None).cast("string")
    slots = {
        slot: {
            family: by_family_slot.get((family, slot), null_string)
            for family in families
        }
        for slot in sorted({slot for _, slot in by_family_slot})
    }
    return unpivot_groups(df, id_cols, "seq", slots).dropna(how="all", subset=families)


def pivot_measures(
    pivot_col: str, prefixes: Iterable[str], measures: Iterable[str]
) -> dict[str, Column]:
    """Build ``<prefix><measure>`` columns holding the measure where ``pivot_col`` equals the prefix, otherwise 0."""
    conditions = {prefix: col(pivot_col) == prefix for prefix in prefixes}
    return {
        f"{prefix}{measure}": when(condition, col(measure)).otherwise(0)
        for measure in measures
        for prefix, condition in conditions.items()
    }


def pivot_role_flags(
    entries: DataFrame, key: Sequence[str], roles: Iterable[str], **aggregates: Column
) -> DataFrame:
    """Pivot to one row per key, with a 'Y'/'N' column per role indicating whether any entry has that ``role``."""
    flags = {role: yes_no_flag(bool_or(col("role") == role)) for role in roles}
    return entries.groupBy(*key).agg(
        *(expr.alias(name) for name, expr in (flags | aggregates).items())
    )


def replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by its value in ``count_col``, which must be positive, and drop that column.

    Large counts are split into chunks of ``COPIES_AT_ONCE``, which are repartitioned before being exploded.
    """

    def split_into_chunks(input_df: DataFrame, chunk_size: int) -> DataFrame:
        chunks = input_df.withColumn(
            "_done", explode(sequence(lit(0), col(count_col) - 1, lit(chunk_size)))
        )
        return chunks.withColumn(
            count_col, least(col(count_col) - col("_done"), lit(chunk_size))
        )

    chunks = split_into_chunks(split_into_chunks(df, COPIES_AT_ONCE**2), COPIES_AT_ONCE)
    return split_into_chunks(chunks.repartition(*chunks.columns), 1).drop(
        count_col, "_done"
    )
