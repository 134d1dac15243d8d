"""Joins that preserve parallelism when join keys are skewed."""

from collections.abc import Collection, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_list,
    get,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from musterbook.sources import files
from musterbook.sources.layout import quoted
from musterbook.sources.scratch import materialize

SMALL_TABLE_BYTES = 8 * 1024 * 1024
SMALL_TABLE_ROWS = 250_000
HOT_KEY_ROWS = 50_000

_MAX_YEAR_TASKS = 32
_KEY_BUCKETS = 4096
_BLOOM_FILTER_WORDS = 1 << 20  # An 8 MB Bloom filter.
_BLOOM_FILTER_PROBES = 3


def splittable_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    null_matches: Collection[str] = (),
    reshuffle: bool = False,
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Join on shared column names (inner, left, semi or anti) so that Spark can split skewed partitions.

    Adaptive query execution (AQE) splits a skewed partition only if both inputs come directly from a
    shuffle. An input just aggregated by the join key does not, which would leave a hot key in a
    single task. Adding the key's hash to the join condition does not change the result, but forces
    another shuffle of that (small) input. Consecutive joins on the same key still reuse the
    partitioning unless ``reshuffle`` is set.

    Columns in ``also_on`` must also match but are not partition keys, so a join that extends the
    previous join's key needs no shuffle. They should have low cardinality per key.
    """
    right_aliases = {name: f"_right_{name}" for name in (*on, *also_on)}
    left_keys = list(map(quoted, on))
    right_keys = [quoted(right_aliases[name]) for name in on]
    operators = ("<=>" if name in null_matches else "=" for name in on)
    conditions = [
        " ".join(tokens)
        for tokens in zip(left_keys, operators, right_keys, strict=True)
    ]
    hash_func = "xxhash64" if reshuffle else "hash"
    conditions.append(
        f"{hash_func}({', '.join(left_keys)}) = {hash_func}({', '.join(right_keys)})"
    )
    # Express equality as <= and >=, because Spark partitions by every equi-join column.
    conditions += [
        f"{quoted(name)} {op} {quoted(right_aliases[name])}"
        for name in also_on
        for op in ("<=", ">=")
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(" AND ".join(conditions)), how
    ).drop(*right_aliases.values())


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table, using a broadcast join if it is small and a splittable shuffle join otherwise.

    ``lookup_df`` must be a filter, projection or aggregate of stored tables, so that their size is an upper bound.
    """
    return splittable_join(
        df, broadcast(lookup_df) if is_small(lookup_df) else lookup_df, on, how
    )


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "left",
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Perform a left or inner join that also handles skew on the right side.

    Spark splits only the left side of a left join, and neither side of a join that reuses an earlier
    join's partitioning. Hot keys on the right are guaranteed to match, so their rows go through a
    separate inner join in which both sides can be split.
    """
    join = partial(splittable_join, also_on=also_on)
    if not is_small(right) and may_have_hot_key(right, on):
        hot_keys = materialize(
            right.groupBy(*on).count().filter(col("count") > HOT_KEY_ROWS).dropna(),
            "hot_keys",
        )
        if not hot_keys.isEmpty():
            unskewed_dfs = (
                lookup_join(df, hot_keys, on, "left_anti") for df in (left, right)
            )
            skewed_dfs = (
                lookup_join(df, hot_keys, on, "left_semi") for df in (left, right)
            )
            return join(*unskewed_dfs, on, how).unionByName(
                join(*skewed_dfs, on, reshuffle=True)
            )
    return join(left, right, on, how)


def bloom_anti_join(
    df: DataFrame, exclude_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Anti-join a wide ``df`` against the stored table ``exclude_df``, minimizing the rows shuffled.

    If the keys are too many to broadcast, they are loaded into a bounded Bloom filter and only possible matches
    are joined. This costs a second scan, so it is skipped above 16 million keys, which would saturate the filter.
    """
    if (
        is_small(exclude_df)
        or (num_keys := exclude_df.count()) > 16 * _BLOOM_FILTER_WORDS
    ):
        return lookup_join(df, exclude_df, on, "left_anti")
    might_match = _bloom_might_contain(exclude_df, num_keys, on)
    return df.filter(~might_match).union(
        splittable_join(df.filter(might_match), exclude_df, on, "left_anti")
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter ``df``, without shuffling it, to keys in the stored table ``keys_df``. May keep false positives."""
    if is_small(keys_df):
        return lookup_join(df, keys_df, on, "left_semi")
    return df.filter(_bloom_might_contain(keys_df, keys_df.count(), on))


def with_year_summary(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Add aggregates computed per extract year to each row.

    A window would move a whole year into one task. The summary has one row per calendar year, so it is broadcast.
    """
    summary = df.groupBy("cyear").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return df.join(broadcast(summary), "cyear", "left")


def repartition_if_small(df: DataFrame, origin: DataFrame) -> DataFrame:
    """Repartition by year if the source table ``origin`` is small enough to be read by a single task.

    If all joins are broadcast joins, no other shuffle would parallelize the downstream work.
    """
    spark = df.sparkSession
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ) or not is_small(origin):
        return df
    return df.repartitionById(
        min(spark.sparkContext.defaultParallelism, _MAX_YEAR_TASKS), "cyear"
    )


def is_small(df: DataFrame) -> bool:
    """Return whether ``df`` is backed by files within the small-table byte and row limits."""
    input_files = df.inputFiles()
    return bool(input_files) and files.files_within_limits(
        df.sparkSession, input_files, SMALL_TABLE_BYTES, SMALL_TABLE_ROWS
    )


def may_have_hot_key(df: DataFrame, on: Sequence[str]) -> bool:
    """Return whether any hash bucket of the keys exceeds the mean bucket size by more than ``HOT_KEY_ROWS``.

    All rows are scanned, but each task shuffles only a fixed number of bucket counts, regardless of key cardinality.
    """
    bucket_counts = df.groupBy(pmod(F.hash(*on), lit(_KEY_BUCKETS))).count()
    (excess_rows,) = bucket_counts.agg(
        F.max("count") - F.sum("count") / _KEY_BUCKETS
    ).first()
    return (excess_rows or 0) > HOT_KEY_ROWS


def should_repartition_by_key(df: DataFrame, on: Sequence[str]) -> bool:
    """Return whether to repartition by key once and reuse that partitioning for all per-key steps.

    Small tables do not benefit, and hot keys must be pre-aggregated before the shuffle.
    """
    return not is_small(df) and not may_have_hot_key(df, on)


def _bloom_might_contain(
    keys_df: DataFrame, num_keys: int, on: Sequence[str]
) -> Column:
    """Build a Bloom filter predicate for the keys of a stored table of ``num_keys`` rows, with no false negatives."""
    num_words = min(_BLOOM_FILTER_WORDS, num_keys // 2 + 1)
    key_hash = xxhash64(*on)
    word_index = pmod(key_hash, lit(num_words))
    probe_bits = (
        F.expr(f"shiftleft(1L, hash({probe}, {', '.join(map(quoted, on))}))")
        for probe in range(_BLOOM_FILTER_PROBES)
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), probe_bits)
    word_masks = (
        keys_df.sparkSession.range(num_words)
        .withColumn("bits", lit(0))
        .union(keys_df.select(word_index, mask))
    )
    sorted_words = sort_array(collect_list(struct("id", "bits")))["bits"]
    bloom_df = materialize(
        word_masks.groupBy("id")
        .agg(bit_or("bits").alias("bits"))
        .agg(sorted_words.alias("words")),
        "bloom",
    )
    return get(bloom_df.scalar(), word_index.cast("int")).bitwiseAND(mask) == mask
