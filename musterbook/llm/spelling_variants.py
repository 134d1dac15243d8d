"""Map rare spellings to frequent spellings at edit distance 1.

Neighbour pairs are found by composing the vocabulary's minimal acceptor, a one-edit transducer and the same acceptor
again. A large vocabulary's acceptor does not fit in a single task, so the composition is partitioned by initial state.

Neighbours share the prefix before their edit and the suffix after it. Each *partition* covers the edits within a span
of ``width`` characters, and holds the words with the same prefix (``head``) and suffix (``tail``) around that span. Its
acceptor starts in the state reached by the prefix and accepts each word's ``middle``, which is one character longer for
an insertion. The span starts as the whole word and is bisected until the partition is small enough, so every pair
belongs to exactly one partition: the one covering the first position at which the two words differ.
"""

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    left,
    lit,
    regexp_extract_all,
    right,
    shiftright,
    size,
    struct,
    when,
)

from musterbook.llm.acceptors import MinimalAcceptor, one_edit_pairs
from musterbook.llm.documents import ascii_lower, doc_id, text_or_empty
from musterbook.llm.tasks import Batches, map_batches
from musterbook.operators.joins import lookup_join
from musterbook.operators.selection import union_all
from musterbook.sources.scratch import materialize

WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 6
MIN_COUNT = 5
DOMINANCE_RATIO = 5
MAX_PARTITION_WORDS = 4096

_MAX_WIDTH = 64
_PARTITION_KEY = ["head", "tail", "width"]
_NEIGHBOURS_SCHEMA = "head string, tail string, found array<struct<middle: string, n_near: long, near: string, near_n: long>>"
_NEIGHBOURS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "middle": pa.string(),
            "n_near": pa.int64(),
            "near": pa.string(),
            "near_n": pa.int64(),
        }
    )
)


def explode_words(docs: DataFrame, pattern: str = WORD_PATTERN) -> DataFrame:
    """Return a (``doc_id``, ``word``) row for each match of ``pattern`` in the full text, with A-Z lower-cased.

    Null and empty texts produce no rows. Input rows are not deduplicated, and extra columns are ignored.
    """
    words = docs.select(
        doc_id(),
        explode(regexp_extract_all(text_or_empty(), lit(pattern), 0)).alias("word"),
    )
    return words.withColumn("word", ascii_lower(col("word")))


def group_spellings(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    dominance: float = DOMINANCE_RATIO,
    partition_words: int = MAX_PARTITION_WORDS,
) -> DataFrame:
    """Map each word to its canonical spelling.

    Returns one row per ``word`` with at least ``min_length`` code points and a count ``n`` of at least ``min_count``.

    Two words are neighbours if they differ by one code point insertion, deletion or substitution. ``n_near`` is the
    number of neighbours. ``form`` is the most frequent neighbour, with ties going to the first in code point order,
    provided its count ``form_n`` is at least ``dominance`` times ``n``. Otherwise both are null. ``root`` is the
    canonical spelling reached by following ``form`` transitively, or the word itself if ``form`` is null.

    Null words are ignored, and long words are not truncated. All pairs are found regardless of ``partition_words``.
    Extra columns are ignored, and empty input returns an empty result.
    """
    if dominance <= 1:
        raise ValueError(
            "A form must be more frequent than its variants, or forms could lead in a circle."
        )
    counts = (
        occurrences.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    vocabulary = materialize(counts.filter(col("n") >= min_count), "vocabulary")
    neighbours = materialize(
        _neighbours(_partition_vocabulary(vocabulary, partition_words)), "neighbours"
    )
    has_dominant_neighbour = col("near_n") >= col("n") * dominance
    words = lookup_join(vocabulary, neighbours, ["word"]).select(
        "word",
        when(has_dominant_neighbour, col("near")).alias("form"),
        "n",
        coalesce("n_near", lit(0)).alias("n_near"),
        when(has_dominant_neighbour, col("near_n")).alias("form_n"),
    )
    with_forms = materialize(words, "forms")
    with_roots = lookup_join(
        with_forms, _resolve_roots(with_forms.dropna(subset="form")), ["word"]
    )
    return with_roots.select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _partition_vocabulary(vocabulary: DataFrame, max_words: int) -> DataFrame:
    """Partition the vocabulary by edit span and return the partitions with multiple ``members``.

    A single-character span cannot be split, so its partition is bounded by the alphabet size instead of ``max_words``.
    """
    length = F.length("word")
    pending = vocabulary.select(
        lit("").alias("head"),
        col("word").alias("middle"),
        lit("").alias("tail"),
        explode(array(length, length - 1)).alias("width"),
        "n",
    ).filter("width >= 0")
    member_count = col("count")
    width = col("width")
    completed_dfs = []
    is_oversized = (member_count > 1) & (
        (width > _MAX_WIDTH) | ((width > 1) & (member_count > max_words))
    )
    while True:
        bisected = materialize(_bisect_partitions(pending), "word_partitions")
        oversized = materialize(
            bisected.groupBy(*_PARTITION_KEY).count().filter(is_oversized),
            "large_partitions",
        )
        completed_dfs.append(
            lookup_join(bisected, oversized, _PARTITION_KEY, "left_anti")
        )
        if oversized.isEmpty():
            break
        pending = lookup_join(bisected, oversized, _PARTITION_KEY, "left_semi")
    partitions = (
        union_all(completed_dfs)
        .groupBy(*_PARTITION_KEY)
        .agg(collect_list(struct("middle", "n")).alias("members"))
    )
    return partitions.filter(size("members") > 1)


def _bisect_partitions(members: DataFrame) -> DataFrame:
    """Bisect each member's edit span and emit one row per half. Spans too short to split emit a single row."""
    head, middle, tail, width = (
        col(name) for name in ("head", "middle", "tail", "width")
    )
    left_width = shiftright(width, 1)
    right_width = width - left_width
    length = F.length(middle)
    left_half = struct(
        head,
        left(middle, length - right_width),
        concat(right(middle, right_width), tail),
        left_width,
    )
    right_half = struct(
        concat(head, left(middle, left_width)),
        right(middle, length - left_width),
        tail,
        right_width,
    )
    halves = (
        half.cast("struct<head: string, middle: string, tail: string, width: int>")
        for half in (right_half, left_half)
    )
    return members.select(
        inline(F.slice(array(*halves), 1, when(left_width > 0, 2).otherwise(1))), "n"
    )


def _neighbours(partitions: DataFrame) -> DataFrame:
    """Return each matched ``word`` with its neighbour count, most frequent neighbour (``near``) and its frequency."""
    matches = map_batches(
        partitions, _find_neighbours_in_batches, _NEIGHBOURS_SCHEMA
    ).select("head", "tail", inline("found"))
    top_neighbour = F.min(
        struct(
            (-col("near_n")).alias("rarity"),
            concat("head", "near", "tail").alias("word"),
        )
    )
    return matches.groupBy(concat("head", "middle", "tail").alias("word")).agg(
        F.sum("n_near").alias("n_near"),
        top_neighbour["word"].alias("near"),
        F.max("near_n").alias("near_n"),
    )


def _find_neighbours_in_batches(batches: Batches) -> Batches:
    for batch in batches:
        partitions = (
            batch.slice(index, 1).to_pylist()[0] for index in range(len(batch))
        )
        neighbours = pa.array(
            [_find_partition_neighbours(**partition) for partition in partitions],
            _NEIGHBOURS_ARROW_TYPE,
        )
        yield batch.select(["head", "tail"]).append_column("found", neighbours)


def _find_partition_neighbours(
    head: str, tail: str, width: int, members: list[dict]
) -> list[tuple[str, int, str, int]]:
    """Aggregate a partition's neighbour pairs incrementally, returning one entry per ``middle`` that has neighbours."""
    counts = {member["middle"]: member["n"] for member in members}
    middles = sorted(counts)
    acceptor = MinimalAcceptor()
    input_state = acceptor.state_for(
        [middle for middle in middles if len(middle) == width]
    )
    neighbour_counts, top_neighbours = Counter(), {}
    for first, second in one_edit_pairs(
        acceptor, input_state, acceptor.state_for(middles)
    ):
        if tail and second.startswith(first):
            continue  # These words first differ in the tail, so another partition covers the pair.
        for middle, neighbour in ((first, second), (second, first)):
            neighbour_counts[middle] += 1
            sort_key = -counts[neighbour], neighbour
            top_neighbours[middle] = min(top_neighbours.get(middle, sort_key), sort_key)
    return [
        (middle, neighbour_counts[middle], neighbour, counts[neighbour])
        for middle, (_, neighbour) in top_neighbours.items()
    ]


def _resolve_roots(variants: DataFrame) -> DataFrame:
    """Resolve each variant's ``root`` by pointer jumping, doubling the number of hops on each iteration.

    Word frequency increases with every hop, so there are no cycles.
    """
    roots = materialize(variants.select("word", col("form").alias("root")), "roots")
    while True:
        next_hops = lookup_join(roots, roots.toDF("root", "further"), ["root"])
        if next_hops.dropna(subset="further").isEmpty():
            return roots
        roots = materialize(
            next_hops.select("word", coalesce("further", "root").alias("root")), "roots"
        )
