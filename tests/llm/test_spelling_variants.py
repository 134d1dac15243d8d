"""Test spelling variant grouping against brute-force pairwise comparison. All misspellings are synthetic."""

import itertools
import random
import re
from collections import Counter
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import explode, lit, sequence, size

from musterbook.llm import spelling_variants
from musterbook.llm.acceptors import MinimalAcceptor, one_edit_pairs
from musterbook.llm.spelling_variants import group_spellings, explode_words
from musterbook.operators import joins
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    add_conflicting_columns,
)
from tests.support import values


def is_within_one_edit(first, second):
    prefix_length = len(commonprefix([first, second]))
    first = first[prefix_length:]
    second = second[prefix_length:]
    return first != second and (
        first[1:] == second[1:] or first == second[1:] or first[1:] == second
    )


def reference_letter_runs(text):
    return [
        run.encode().lower().decode() for run in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def reference_groups(occurrences, min_length=6, min_count=5):
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if len(word) >= min_length and n >= min_count
    }
    neighbours = {word: [] for word in counts}
    for first, second in itertools.combinations(counts, 2):
        if abs(len(first) - len(second)) < 2 and is_within_one_edit(first, second):
            neighbours[first].append(second)
            neighbours[second].append(first)
    top_neighbours = {
        word: max(sorted(others), key=counts.get)
        for word, others in neighbours.items()
        if others
    }
    corrections = {
        word: candidate
        for word, candidate in top_neighbours.items()
        if counts[candidate] >= 5 * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return Counter(
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in counts.items()
    )


def make_occurrences_df(spark, counts):
    counts_df = spark.createDataFrame(
        pa.table({"word": list(counts), "n": pa.array(counts.values(), pa.int32())})
    )
    return add_conflicting_columns(
        counts_df.withColumn("n", explode(sequence(lit(1), "n")))
    )


def test_acceptor_shares_states_for_common_suffixes():
    acceptor = MinimalAcceptor()
    start = acceptor.state_for(["tap", "taps", "top", "tops"])
    assert len(acceptor.arcs) == 5
    assert acceptor.state_for(["ap", "aps", "op", "ops"]) == acceptor.arcs[start]["t"]


@given(st.sets(st.text("abé", max_size=5), max_size=60))
def test_one_edit_pairs_returns_each_pair_once(words):
    acceptor = MinimalAcceptor()
    start = acceptor.state_for(sorted(words))
    expected = [
        pair
        for pair in itertools.combinations(sorted(words), 2)
        if is_within_one_edit(*pair)
    ]
    assert (
        sorted(tuple(sorted(pair)) for pair in one_edit_pairs(acceptor, start, start))
        == expected
    )


def test_groups_spellings_in_example_vocabulary(spark):
    counts = {
        "separate": 625,
        "seperate": 125,
        "seperte": 25,
        "sepert": 5,
        "seprate": 126,
        "separat": 4,
        "seper": 900,
        "batter": 30,
        "butter": 30,
        "bítter": 30,
        "bktter": 6,
        None: 9,
    }
    assert set(values(group_spellings(make_occurrences_df(spark, counts)))) == {
        ("separate", None, "separate", 625, 2, None),
        ("seperate", "separate", "separate", 125, 3, 625),
        ("seperte", "seperate", "separate", 25, 2, 125),
        ("sepert", "seperte", "separate", 5, 1, 25),
        ("seprate", None, "seprate", 126, 2, None),
        *((word, None, word, 30, 3, None) for word in ("batter", "butter", "bítter")),
        ("bktter", "batter", "batter", 6, 3, 30),
    }
    with pytest.raises(ValueError, match="circle"):
        group_spellings(make_occurrences_df(spark, counts), dominance=1)


def test_skewed_prefixes_and_long_words_are_partitioned_without_losing_pairs(
    spark, monkeypatch
):
    rng = random.Random(0)
    partition_sizes = []
    original_neighbours = spelling_variants._neighbours
    stems = ["".join(rng.choices("abÉ", k=rng.randrange(8))) for _ in range(500)]
    long_word = "".join(rng.choices("ab", k=300))
    words = {
        *stems,
        *(f"intercontinental{stem}ly" for stem in stems),
        long_word,
        "z" * 100_000,
    }
    words |= {
        long_word[:i] + letter + long_word[i + 1 :]
        for i in (0, 150, 299)
        for letter in ("", "c")
    }
    counts = {word: rng.choice([1, 1, 2, 5, 26, 140]) for word in sorted(words)}

    def neighbours_spy(partitions):
        partition_sizes.extend(values(partitions.select(size("members"))))
        return original_neighbours(partitions)

    monkeypatch.setattr(spelling_variants, "_neighbours", neighbours_spy)
    monkeypatch.setattr(joins, "SMALL_TABLE_BYTES", 0)
    result_df = group_spellings(
        make_occurrences_df(spark, counts),
        min_length=0,
        min_count=1,
        partition_words=12,
    )
    assert values(result_df) == reference_groups(counts, min_length=0, min_count=1)
    assert max(partition_sizes) <= 12


def test_extracts_and_groups_words_from_edge_case_documents(spark):
    rows = [(doc_id, text and text[:60_000]) for doc_id, text in make_edge_case_rows()]
    rows += [(1, "ÉCOLES Écoles écoles, 3×4÷two×three straße_STRASSE Ābcdefg " * 5)]
    words = [word for _, text in rows for word in reference_letter_runs(text)]
    occurrences_df = explode_words(make_documents_df(spark, rows))
    assert values(occurrences_df, "word") == Counter(words)
    assert values(group_spellings(occurrences_df)) == reference_groups(words)
