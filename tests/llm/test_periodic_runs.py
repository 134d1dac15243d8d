"""Test periodic run detection against a brute-force search over all periods and positions."""

import hashlib
import itertools
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from musterbook.llm import suffix_arrays
from musterbook.llm.periodic_runs import find_periodic_runs
from musterbook.llm.queries import build_periodic_run_report
from musterbook.llm.suffix_arrays import find_all_runs
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    get_physical_plan,
    reference_words,
    prose,
)
from tests.support import values


def reference_runs(items, min_length=2, min_repeats=2):
    symbol_ids = {item: i for i, item in enumerate(items)}
    symbols = np.array([symbol_ids[item] for item in items])
    periods = {}
    for period in range(1, len(items) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(symbols[:-period] == symbols[period:], prepend=False, append=False)
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        is_long_enough = lengths >= max(min_length, min_repeats * period)
        for span in zip(
            starts[is_long_enough].tolist(),
            lengths[is_long_enough].tolist(),
            strict=True,
        ):
            periods.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_report(doc_id, words):
    runs = reference_runs(words, 6, 4)
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    collapsed = " ".join(
        word for i, word in enumerate(words) if i not in dropped_indices
    )
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    runs_csv = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
    digests = (
        hashlib.sha256(text.encode()).hexdigest() for text in (runs_csv, collapsed)
    )
    return (
        doc_id,
        len(runs),
        *((*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4),
        *digests,
    )


def compute_runs(items):
    return list(map(tuple, find_all_runs(np.array(items, np.int32)).tolist()))


def fibonacci_word(length):
    previous, word = [0], [0, 1]
    while len(word) < length:
        previous, word = word, word + previous
    return word[:length]


def test_runs_match_reference_on_all_short_binary_sequences():
    for length in range(11):
        for items in itertools.product((0, 1), repeat=length):
            assert compute_runs(items) == reference_runs(items)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 3), max_size=6), st.integers(1, 6)),
        max_size=6,
    ),
    st.integers(1, 5),
)
def test_runs_match_reference_on_nested_repeats(segments, outer_repeats):
    items = [
        item for pattern, repeats in segments for item in pattern * repeats
    ] * outer_repeats
    assert compute_runs(items) == reference_runs(items)


def test_batch_size_does_not_change_runs(monkeypatch):
    monkeypatch.setattr(suffix_arrays, "_CHECKS_AT_ONCE", 7)
    for items in (fibonacci_word(700), random.Random(0).choices(range(3), k=700)):
        assert compute_runs(items) == reference_runs(items)


def test_highly_repetitive_sequences_avoid_quadratic_runtime():
    size = 200_000
    assert compute_runs([0] * size + [1] + [0] * size) == [
        (0, size, 1),
        (size + 1, size, 1),
    ]
    assert compute_runs(list(range(size // 4)) * 4) == [(0, size, size // 4)]
    # A Fibonacci word of length F(n) has 2 F(n - 2) - 3 runs.
    assert len(compute_runs(fibonacci_word(196_418))) == 2 * 75_025 - 3


def test_finds_and_collapses_runs_in_example_text(spark):
    docs = make_documents_df(
        spark,
        [(1, "So  no\tno no no no no, " + "ha " * 6 + "\nand on " * 4 + "and off")],
    )
    assert values(
        find_periodic_runs(docs).selectExpr("n_words", "collapsed", "inline(runs)")
    ) == {
        (23, "So no no no no no no, ha and on off", *run): 1
        for run in [(7, 6, 1), (13, 9, 2)]
    }
    assert values(
        find_periodic_runs(docs, min_words=2, min_repeats=2), "collapsed"
    ) == {"So no no, ha and on off": 1}
    assert "Exchange" not in get_physical_plan(find_periodic_runs(docs))
    with pytest.raises(ValueError, match="twice"):
        find_periodic_runs(docs, min_repeats=1)


def test_report_matches_reference_on_repeats_ties_and_edge_cases(spark):
    rng = random.Random(1)
    rows = [
        *make_edge_case_rows(),
        (1, "a " * 6 + "b c " * 6),
        (2, "x " * 5),
        (3, "x " * 5),
        (4, ("la " * 7 + "di ") * 5),
    ]
    rows += [
        (5, "a\x1cb a\x85b " * 4),
        *((doc_id, " ".join(rng.choices("aab", k=300))) for doc_id in range(10, 40)),
    ]
    rows += [
        (n, prose(n, 40) + f" {prose(n, n % 9)}" * (n % 7) + prose(n, 5))
        for n in range(40, 140)
    ]
    expected = Counter(
        reference_report(doc_id, reference_words(text)) for doc_id, text in rows
    )
    assert sum(row[1] > 0 for row in expected) > 50
    assert (
        values(
            build_periodic_run_report(
                find_periodic_runs(make_documents_df(spark, rows))
            )
        )
        == expected
    )
