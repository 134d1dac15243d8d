"""Test source targets, repeat counts and training positions in curriculum mixing."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from musterbook.llm.mixing import (
    mix_sources,
    assign_schedules_round_robin,
    build_training_order,
)
from musterbook.operators import joins
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    get_physical_plan,
    prose,
)


def reference_targets(sizes, weights):
    targets, remaining = {}, sum(sizes.values())
    while True:
        uncapped = [source for source in sizes if source not in targets]
        shares = {
            source: remaining * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if shares[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | shares
        targets |= capped
        remaining -= sum(capped.values())


def test_sources_meet_capped_targets_regardless_of_partitioning(spark):
    counts = {
        "B": 500,
        "a": 2,
        "tiny": 1,
        "wordless": 3,
        "é": 90,
        "𝒳": 160,
        "\uffff": 300,
    }
    rows = [
        (
            len(source) * 1000 + n,
            prose(n, 0 if source == "wordless" else 40 + n % 50),
            source,
        )
        for source, count in counts.items()
        for n in range(count)
    ]
    rows += [(*row, None) for row in make_edge_case_rows()]
    docs = make_documents_df(spark, rows)
    schedules = assign_schedules_round_robin(docs, [(1, 1), (1, 3), (1, 5)])
    mixed_df = mix_sources(docs, schedules, columns=["*"])
    actual = mixed_df.collect()

    def count_words(text):
        return len((text or "").encode().split())

    assert Counter((*row.document[:3], row.size) for row in actual) == Counter(
        (*row, count_words(row[1])) for row in rows
    )
    by_source = defaultdict(list)
    for row in actual:
        by_source[row.document.source].append(row)
    sizes = {
        source: sum(row.size for row in group) for source, group in by_source.items()
    }
    targets = reference_targets(
        sizes, {source: 1 + i % 3 for i, source in enumerate([*sorted(counts), None])}
    )
    assert sum(targets[source] == 3 * sizes[source] > 0 for source in sizes) >= 2
    for source, group in by_source.items():
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(targets[source]))
            for row in group
        )
        assert (
            abs(sum(row.taken for row in group) - targets[source])
            <= max(row.size for row in group) / 2
        )
        repeats = {row.taken / row.size for row in group if row.size}
        assert repeats <= {0, 1, 2, 3} and len(repeats) <= 2

    def count_assignments(mixed_rows):
        return Counter(
            (row.document.doc_id, tuple(row.positions)) for row in mixed_rows
        )

    assert count_assignments(
        mix_sources(make_documents_df(spark, reversed(rows), 1), schedules).collect()
    ) == count_assignments(actual)
    assert not re.search(
        "Python|Arrow|Pandas|SinglePartition", get_physical_plan(mixed_df)
    )


@pytest.mark.parametrize("share", [0.5, 1.5, 2.5])
def test_shorter_documents_replace_one_that_would_exceed_target(spark, share):
    sizes = [2**power for power in range(10)] + [1023]
    rows = [
        (100 * source + n, "word " * size, f"s{source}")
        for source in range(8)
        for n, size in enumerate(sizes)
    ]
    docs = make_documents_df(spark, rows)
    actual = mix_sources(
        docs, assign_schedules_round_robin(docs, [(1, 1)]), share
    ).collect()

    for source in {row.document.source for row in actual}:
        group = [row for row in actual if row.document.source == source]
        copies = sorted(
            (position, row.size) for row in group for position in row.positions
        )
        positions, lengths = np.array(copies).T
        assert lengths.sum() == pytest.approx(share * sum(sizes), rel=0.05)
        assert positions * share * sum(sizes) == pytest.approx(
            np.cumsum(lengths) - lengths / 2
        )


def test_training_order_follows_each_schedule(spark):
    specs = {
        "rising": [0.0, 2.0],
        "steady": [1.0],
        "late": [None, -1.0, 0.0, 3.0, 2.0],
        "never": [0.0],
        "bare": [],
    }
    rows = [
        (1000 * i + n, "one two", source)
        for i, source in enumerate([*specs, "other"])
        for n in range(400)
    ]
    schedules = spark.createDataFrame(
        list(specs.items()), "source string, schedule array<double>"
    )
    docs = make_documents_df(spark, rows)
    ordered_rows = build_training_order(docs, mix_sources(docs, schedules)).collect()
    assert [row.position for row in ordered_rows] == sorted(
        row.position for row in ordered_rows
    )
    assert Counter(row.document.source for row in ordered_rows) == {
        "rising": 800,
        "steady": 800,
        "late": 800,
    }

    progress = np.linspace(0, 1, 20_001)
    for source, weights in {
        "rising": [0, 2],
        "steady": [1, 1],
        "late": [0, 0, 0, 3, 2],
    }.items():
        cum_weights = np.cumsum(
            np.interp(progress, np.linspace(0, 1, len(weights)), weights)
        )
        cum_counts = np.searchsorted(
            [row.position for row in ordered_rows if row.document.source == source],
            progress,
        )
        assert np.abs(cum_counts - 800 * cum_weights / cum_weights[-1]).max() < 1


@pytest.mark.parametrize("broadcast_rows", [joins.SMALL_TABLE_ROWS, 0])
def test_training_order_replicates_each_row_without_recounting_words(
    spark, large_data, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "SMALL_TABLE_ROWS", broadcast_rows)
    rows = [(n, prose(n, 20 + n % 30), "ab"[n % 2], "once") for n in range(60)]
    rows += [
        (key, prose(7, 25), source, f"note {n}")
        for key, source in ((7, "a"), (None, None))
        for n in range(9)
    ]
    rows += [(7, prose(7, 25), "b", "other source"), (8, None, "a", "no text")]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, source string, origin string"
    )
    mixed_df = mix_sources(
        docs,
        assign_schedules_round_robin(docs, [(1, 1), (1, 3)]),
        share=1.5,
        columns=["*"],
    )
    ordered_df = build_training_order(docs, mixed_df)

    mixed_rows = mixed_df.collect()
    actual = ordered_df.collect()
    expected = sorted(
        (position, row.draw, row.document[:3])
        for row in mixed_rows
        for position in row.positions
    )
    assert [(row.position, row.document[:3]) for row in actual] == [
        (position, row) for position, _, row in expected
    ]
    copy_counts = Counter(row.document for row in actual)
    assert Counter(copy_counts.values()) == Counter(
        len(row.positions) for row in mixed_rows if row.positions
    )
    assert not re.search(
        "regexp|rangepartitioning|Python|Arrow|Pandas", get_physical_plan(ordered_df)
    )
    assert ("Broadcast" in get_physical_plan(ordered_df)) == bool(broadcast_rows)
