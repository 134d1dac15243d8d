"""Pseudonymization and k-anonymity to protect released tables against re-identification."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    sha2,
    struct,
    substring,
    unhex,
    when,
)

from musterbook.operators.joins import lookup_join
from musterbook.sources.scratch import materialize

# The SHA-256 block size and the HMAC inner and outer pads from RFC 2104.
_BLOCK_BYTES = 64
_INNER_PAD, _OUTER_PAD = 0x36, 0x5C


def pseudonymize(spark: SparkSession, id_col: str, secret: bytes) -> Column:
    """Return the hex-encoded HMAC-SHA256 of a string column.

    The key is passed as data rather than a literal, so it never appears in query plans or event logs.
    """
    if not secret:
        raise ValueError("Without a secret, anyone could work the pseudonyms out.")
    key = (
        hashlib.sha256(secret).digest() if len(secret) > _BLOCK_BYTES else secret
    ).ljust(_BLOCK_BYTES, b"\0")
    padded_keys = bytes(byte ^ pad for pad in (_INNER_PAD, _OUTER_PAD) for byte in key)
    pads = spark.createDataFrame([(padded_keys,)], "pads binary").coalesce(1).scalar()
    inner_hash = sha2(
        concat(substring(pads, 1, _BLOCK_BYTES), col(id_col).cast("binary")), 256
    )
    return sha2(
        concat(substring(pads, _BLOCK_BYTES + 1, _BLOCK_BYTES), unhex(inner_hash)), 256
    )


def suppress_quasi_identifiers(
    df: DataFrame, group_cols: Sequence[str], quasi_ids: Sequence[str], k: int
) -> DataFrame:
    """Null out trailing quasi-identifiers for k-anonymity and record the number retained in ``traits_shown``.

    Groups of at least ``k`` rows matching on ``group_cols`` and all ``quasi_ids`` retain every value. The remaining
    rows are regrouped without the last quasi-identifier, and so on. Rows that never reach a group of ``k`` have all
    quasi-identifiers suppressed. Null is treated as an ordinary value.

    ``df`` must be materialized. Each step operates on counts of distinct combinations rather than individual rows.
    """
    if k < 1:
        raise ValueError("A group has at least one row.")
    join_key = struct(*group_cols, *quasi_ids).alias("_combination")
    counts_df = df.groupBy(*group_cols, *quasi_ids).agg(
        count("*").alias("_rows"), lit(0).alias("traits_shown")
    )
    is_unassigned = col("traits_shown") == 0
    for prefix_len in range(len(quasi_ids), 0, -1):
        group_size = F.sum(when(is_unassigned, col("_rows"))).over(
            Window.partitionBy(*group_cols, *quasi_ids[:prefix_len])
        )
        num_retained = when(is_unassigned & (group_size >= k), prefix_len).otherwise(
            col("traits_shown")
        )
        counts_df = counts_df.withColumn("traits_shown", num_retained)
    lookup_df = materialize(counts_df.select(join_key, "traits_shown"), "combinations")
    masked_cols = {
        name: when(col("traits_shown") > index, col(name))
        for index, name in enumerate(quasi_ids)
    }
    joined_df = lookup_join(
        df.select("*", join_key), lookup_df, ["_combination"], "inner"
    )
    return joined_df.drop("_combination").withColumns(masked_cols)
