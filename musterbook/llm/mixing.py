"""Curriculum-based source mixing with weights that change over training, using only built-in Spark functions.

A source's *schedule* gives its weight at evenly spaced points from the start of training (0) to the end (1), with
linear interpolation in between. The schedule's integral is the source's overall weight, which sets its target word
count. The normalized integral up to a point is its CDF. A source's documents are concatenated in a seeded random order
and repeated as needed to reach the target, and the inverse CDF maps each copy to its training position. The last pass
stops before the document that would exceed the target, and a few of the remaining documents backfill the gap.

Words are counted once. All sampling decisions and the final range boundaries use materialized rows without text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count_if,
    element_at,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    map_from_entries,
    min_by,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from musterbook.llm.documents import doc_id, row_key, text_or_empty
from musterbook.llm.prefix_sums import exclusive_prefix_sum, with_running_totals
from musterbook.operators.joins import lookup_join, splittable_join
from musterbook.sources.scratch import materialize

_SLICES_PER_PARTITION = 4
_SIZE_CLASSES_PER_DOUBLING = 8
_MIN_WORDS_PER_RANGE = 2_000_000


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign ``schedules`` round-robin to each distinct ``source``, in code point order with nulls last."""
    sources = materialize(
        docs.select(_source_column()).distinct().withColumn("sources", lit(1)),
        "sources",
    )
    ranked_sources = with_running_totals(
        sources, [asc_nulls_last("source")], ["sources"]
    )
    schedule_array = array(
        *(lit([float(weight) for weight in schedule]) for schedule in schedules)
    )
    schedule_index = (col("sources_before") % len(schedules)).cast("int")
    return ranked_sources.select(
        "source", get(schedule_array, schedule_index).alias("schedule")
    )


def mix_sources(
    docs: DataFrame,
    schedules: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    columns: Sequence[str] = ("doc_id", "source"),
) -> DataFrame:
    """Compute how often and when each document appears in training. ``schedules`` maps ``source`` to ``schedule``.

    A budget of ``share`` of all words is split across sources by weight. Each target is capped at ``max_repeats`` times
    its source's size, and the excess is redistributed by weight. Documents are never split, so a source can miss its
    target by at most half of one document, and by far less when the remaining documents vary in size. The result
    depends on the rows and the ``seed``, not on partitioning.

    Returns per input row: its ``columns`` as a ``document`` struct, ``size`` (words split on ASCII whitespace),
    ``source_size``, ``target``, ``taken`` (sampled words, including repeats) and the ``positions`` of its copies. Text
    is materialized and shuffled only if listed in ``columns``; ``build_training_order`` joins it back on ``origin``.

    A null source is treated like any other source. A document is never sampled if it has no words, or if its source has
    no schedule or only null or negative weights. If a source has several schedules, the greatest is used. Rows with
    the same id and text are adjacent in the random order. Input columns are nested, so their names cannot collide
    with output columns. Empty input gives empty output.
    """
    # Split each source into slices of its random order, so that no window partition holds a whole source.
    random_key = xxhash64(lit(seed), doc_id(), text_or_empty())
    slice_id = shiftright(
        random_key,
        64 - (_get_shuffle_partitions(docs) * _SLICES_PER_PARTITION).bit_length(),
    )
    projected_df = docs.select(
        struct(*columns).alias("document"),
        struct(_source_column(), slice_id.alias("part")).alias("slice"),
        random_key.alias("draw"),
        _origin_key(),
        regexp_count(text_or_empty(), lit(r"[^\x20\x09-\x0D]+"))
        .cast("long")
        .alias("size"),
    )
    doc_sizes = materialize(projected_df, "sizes")
    slice_totals = materialize(
        doc_sizes.groupBy("slice").agg(F.sum("size").alias("words")), "slices"
    )
    slices = slice_totals.withColumn("source", col("slice.source")).withColumn(
        "slice_start",
        exclusive_prefix_sum(
            "words", Window.partitionBy("source").orderBy("slice.part")
        ),
    )
    targets = _compute_source_targets(slices, schedules, share, max_repeats)
    slice_plan = materialize(
        splittable_join(slices, targets, ["source"], null_matches=["source"]),
        "planned_slices",
    )
    fillers = _backfill_last_pass(_with_word_offsets(doc_sizes, slice_plan))
    backfilled_plan = materialize(
        splittable_join(
            slice_plan, fillers, ["source"], "left", null_matches=["source"]
        ),
        "fillers",
    )

    positions = transform(
        _copy_midpoints(max_repeats),
        lambda midpoint: _invert_schedule_cdf(midpoint / col("target")),
    )
    positioned_df = _with_word_offsets(doc_sizes, backfilled_plan).withColumn(
        "positions", positions
    )
    sampled_words = (col("size") * size("positions")).alias("taken")
    return positioned_df.select(
        "document",
        "size",
        "source_size",
        "target",
        sampled_words,
        "positions",
        "draw",
        "origin",
    )


def build_training_order(docs: DataFrame, mixed_df: DataFrame) -> DataFrame:
    """Return one row per copy sampled by ``mix_sources``, with its ``position`` and full ``document``, range-sorted.

    Range boundaries come from the positions alone, so computing them reads no text and unselected text is not sorted.
    Rows with the same source, id and text are assigned their positions in the order of their other columns.
    """
    plan = materialize(mixed_df.select("origin", "draw", "taken", "positions"), "plan")
    duplicate_keys = materialize(
        plan.groupBy("origin").count().filter("count > 1"), "repeated"
    )
    copies = _explode_copies_with_ranges(
        _with_occurrence_number(plan, duplicate_keys, col("positions"))
    )
    num_ranges = (copies.agg(F.max("range")).first()[0] or 0) + 1

    keyed_docs = _with_occurrence_number(
        docs.select(struct("*").alias("document"), _origin_key()),
        duplicate_keys,
        to_json("document"),
    )
    positioned_df = lookup_join(keyed_docs, copies, ["origin", "turn"], "inner").select(
        "range", "position", "draw", "document"
    )
    return (
        positioned_df.repartitionById(num_ranges, "range")
        .sortWithinPartitions("position", "draw")
        .drop("range", "draw")
    )


def _source_column() -> Column:
    return col("source").cast("string").alias("source")


def _origin_key() -> Column:
    return struct(_source_column(), row_key()).alias("origin")


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _with_occurrence_number(
    df: DataFrame, duplicate_keys: DataFrame, order_by: Column
) -> DataFrame:
    """Add ``turn``, the row number within each ``origin``. Only rows matching ``duplicate_keys`` go through a window."""
    if duplicate_keys.isEmpty():
        return df.withColumn("turn", lit(1))
    unique_df, duplicate_df = (
        lookup_join(df, duplicate_keys, ["origin"], how)
        for how in ("left_anti", "left_semi")
    )
    occurrence = row_number().over(Window.partitionBy("origin").orderBy(order_by))
    return unique_df.withColumn("turn", lit(1)).union(
        duplicate_df.withColumn("turn", occurrence)
    )


def _explode_copies_with_ranges(plan: DataFrame) -> DataFrame:
    """Materialize one row per copy with its position's ``range``. Small mixes use fewer ranges than shuffle partitions."""
    ranges_by_size = (plan.agg(F.sum("taken")).first()[0] or 0) // _MIN_WORDS_PER_RANGE
    num_ranges = min(
        max(ranges_by_size, plan.sparkSession.sparkContext.defaultParallelism),
        _get_shuffle_partitions(plan),
    )
    copies = plan.select(
        "origin", "turn", "draw", explode("positions").alias("position")
    )
    partitioned_df = copies.repartitionByRange(
        num_ranges, "position", "draw"
    ).withColumn("range", spark_partition_id())
    return materialize(partitioned_df, "copies")


def _with_word_offsets(doc_sizes: DataFrame, slice_plan: DataFrame) -> DataFrame:
    """Join each row to its slice's plan and add ``start``, its word offset in its source's random order."""
    offset_in_slice = exclusive_prefix_sum(
        "size", Window.partitionBy("slice").orderBy("draw", "size")
    )
    return doc_sizes.join(slice_plan, "slice").withColumn(
        "start", col("slice_start") + offset_in_slice
    )


def _fits_last_pass() -> Column:
    return col("start") + col("size") <= col("last_pass")


def _backfill_last_pass(doc_offsets: DataFrame) -> DataFrame:
    """Build a ``fillers`` map per source, from each backfill document's ``start`` to its new offset in the last pass.

    Among the documents that do not fit in the last pass, the first of each size class is a candidate, giving a few
    hundred at most. Candidates are selected greedily, largest first. One that overshoots is selected only if
    ending with it gets closer to the target than continuing would.
    """
    remaining_docs = doc_offsets.filter((col("size") > 0) & ~_fits_last_pass())
    size_class = floor(log2("size") * _SIZE_CLASSES_PER_DOUBLING)
    first_per_class = remaining_docs.groupBy("source", "last_pass", size_class).agg(
        min_by("size", "start").alias("size"), F.min("start").alias("start")
    )
    candidates = first_per_class.groupBy("source", "last_pass").agg(
        sort_array(collect_list(struct("size", "start")), asc=False).alias("offers"),
        F.min("start").alias("reached"),
    )

    def make_selection(end: Column, entries: Column) -> Column:
        return struct(
            F.abs(col("last_pass") - end).alias("miss"),
            end.alias("end"),
            entries.alias("picks"),
        )

    def make_state(current: Column, best: Column) -> Column:
        return struct(current.alias("fitting"), best.alias("best"))

    def try_candidate(acc: Column, candidate: Column) -> Column:
        current = acc["fitting"]
        entry = struct(
            candidate["start"].alias("start"), current["end"].alias("moved_to")
        )
        extended = make_selection(
            current["end"] + candidate["size"], array_append(current["picks"], entry)
        )
        fits = extended["end"] <= col("last_pass")
        return make_state(
            when(fits, extended).otherwise(current), least(acc["best"], extended)
        )

    empty_selection = make_selection(
        col("reached"), array().cast("array<struct<start: long, moved_to: long>>")
    )
    best = aggregate(
        "offers", make_state(empty_selection, empty_selection), try_candidate
    )["best"]
    return candidates.select("source", map_from_entries(best["picks"]).alias("fillers"))


def _copy_midpoints(max_repeats: int) -> Column:
    """Return the midpoint of each sampled copy of a document, as an offset into its source's sampled words."""
    start = col("start")
    full_passes = col("whole_passes")
    last_pass_start = when(_fits_last_pass(), start).otherwise(
        try_element_at("fillers", start)
    )
    midpoints = (
        when(full_passes > pass_index, start).when(
            full_passes == pass_index, last_pass_start
        )
        + col("source_size") * pass_index
        + col("size") / 2
        for pass_index in range(max_repeats)
    )
    return F.filter(
        array(*midpoints), lambda midpoint: (col("size") > 0) & midpoint.isNotNull()
    )


def _compute_source_targets(
    slices: DataFrame, schedules: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Compute each source's size, target, schedule, and cumulative ``areas`` under the schedule at each of its points.

    The target is also expressed as a number of ``whole_passes`` over the source plus a ``last_pass`` word count.
    """
    source_schedules = schedules.groupBy(_source_column()).agg(
        F.max(col("schedule").cast("array<double>")).alias("schedule")
    )
    source_sizes = slices.groupBy("source").agg(F.sum("words").alias("source_size"))
    weights = transform("schedule", lambda weight: greatest(weight, lit(0.0)))
    constant_schedule = array_repeat(coalesce(get(weights, 0), lit(0.0)), 2)

    def add_trapezoid(areas: Column, segment: Column) -> Column:
        return array_append(
            areas,
            areas[segment - 1]
            + (col("schedule")[segment - 1] + col("schedule")[segment]) / 2,
        )

    num_segments = size("schedule") - 1
    sources = materialize(
        splittable_join(
            source_sizes, source_schedules, ["source"], "left", null_matches=["source"]
        )
        .withColumn(
            "schedule", when(size("schedule") > 1, weights).otherwise(constant_schedule)
        )
        .withColumn(
            "areas",
            aggregate(sequence(lit(1), num_segments), lit([0.0]), add_trapezoid),
        )
        .withColumn("weight", element_at("areas", -1) / num_segments)
        .withColumn("cap", col("source_size") * max_repeats),
        "sources",
    )
    target = least(
        col("cap").cast("double"),
        col("weight") * _solve_words_per_weight(sources, share),
    )
    full_passes = floor(target / greatest("source_size", lit(1)))
    target_cols = {
        "target": target,
        "whole_passes": full_passes,
        "last_pass": target - full_passes * col("source_size"),
    }
    return sources.select(
        "source",
        "source_size",
        "schedule",
        "areas",
        *(target_cols[name].alias(name) for name in target_cols),
    )


def _solve_words_per_weight(sources: DataFrame, share: float) -> float:
    """Redistribute capped sources' excess until no more hit their cap (water-filling). Each iteration collects one row."""
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = col("cap") <= col("weight") * words_per_weight
        num_capped, total_words, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size"),
            F.sum(when(is_capped, col("cap")).otherwise(0)),
            F.sum(
                when(~is_capped, col("weight")).cast("decimal(38,18)")
            ),  # Decimal sums do not depend on row order.
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = max(
            words_per_weight,
            (share * total_words - capped_words) / float(uncapped_weight),
        )
        prev_num_capped = num_capped


def _invert_schedule_cdf(fraction: Column) -> Column:
    """Return the training position at which a source reaches ``fraction`` of its target, for 0 < ``fraction`` < 1."""
    schedule = col("schedule")
    areas = col("areas")
    target_area = fraction * element_at(areas, -1)
    segment = size(F.filter(areas, lambda area: area < target_area)) - 1
    remaining_area = target_area - areas[segment]
    weight = schedule[segment]
    slope = schedule[segment + 1] - schedule[segment]
    # Solve weight * x + slope * x^2 / 2 = remaining_area, using the form that is also valid for a zero slope.
    offset_in_segment = (
        2
        * remaining_area
        / (
            weight
            + sqrt(greatest(weight * weight + 2 * slope * remaining_area, lit(0.0)))
        )
    )
    return (segment + offset_in_segment) / (size(schedule) - 1)
