"""Test the pairwise quality model against known weights, held-out labels and a sort-based reference."""

import numpy as np
import pytest

from musterbook.llm.quality import (
    classify_quality,
    drop_low_quality,
    minimise_pairwise_loss,
    pairs_from_labels,
)
from musterbook.llm.text_features import text_features
from tests.llm.support import make_documents_df, junk, make_edge_case_rows, prose
from tests.support import values

ROWS = [
    (doc_id, (prose if doc_id % 5 else junk)(doc_id, 12 + doc_id % 200))
    for doc_id in range(400)
]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture
def half_labelled(spark):
    edge_cases = [
        (None, 1),
        (300, None),
        (301, 0),
        (301, 1),
        (5, 0),
        (777, 0),
        (302, 2),
    ]
    return make_labels_df(
        spark, [*((doc_id, int(doc_id % 5 > 0)) for doc_id in range(200)), *edge_cases]
    )


def test_weights_are_recovered_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(40_000, 3))
    first_wins = rng.random(40_000) < 1 / (1 + np.exp(-differences @ true_weights))
    fitted_weights = minimise_pairwise_loss(
        np.where(first_wins[:, None], differences, -differences)
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.06)


def test_held_out_documents_are_classified_by_text_only(spark, half_labelled):
    rows = [*ROWS, *make_edge_case_rows(), (1000, ROWS[5][1])]
    scored = classify_quality(make_documents_df(spark, rows), half_labelled).collect()
    assert len(scored) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    by_id = {row.doc_id: row for row in scored}
    assert (
        np.mean(
            [by_id[doc_id].predicted == (doc_id % 5 > 0) for doc_id in range(200, 400)]
        )
        >= 0.98
    )
    assert (
        by_id[1000].score == by_id[5].score and by_id[9001].score == by_id[9002].score
    )


def test_reject_share_rejects_exact_fraction(spark, half_labelled):
    scored = classify_quality(
        make_documents_df(spark, ROWS), half_labelled, reject_share=0.3, max_pairs=100
    ).collect()
    assert [row.predicted for row in sorted(scored, key=lambda row: row.strength)] == [
        0
    ] * 120 + [1] * 280


def test_scores_match_reference_fit_with_optimal_threshold(spark):
    labels = {
        doc_id: int((doc_id % 5 > 0) != (doc_id % 23 == 0)) for doc_id in range(200)
    }
    noisy_labels_df = make_labels_df(spark, list(labels.items()))
    features = np.array([text_features(text.encode()) for _, text in ROWS], np.float64)
    winners, losers = np.array(
        sorted(set(pairs_from_labels(noisy_labels_df, 500).collect()))
    ).T
    differences, weights, lookahead = features[winners] - features[losers], *np.zeros(
        (2, features.shape[1])
    )
    for _ in range(20_000):  # Gradient descent with Nesterov momentum.
        gradient = 1e-4 * lookahead - differences.T @ (
            1 / (1 + np.exp(differences @ lookahead))
        ) / len(differences)
        weights, lookahead = lookahead - gradient, lookahead - gradient + 0.98 * (
            lookahead - gradient - weights
        )
    strengths = features @ weights

    def count_errors(threshold):
        return sum(
            (strengths[doc_id] >= threshold) != label
            for doc_id, label in labels.items()
        )

    scored = (
        classify_quality(make_documents_df(spark, ROWS), noisy_labels_df, max_pairs=500)
        .toArrow()
        .sort_by("doc_id")
    )
    is_accepted = scored["predicted"].to_numpy() == 1
    threshold = (strengths[~is_accepted].max() + strengths[is_accepted].min()) / 2
    assert 0 < count_errors(threshold) == min(map(count_errors, [*strengths, np.inf]))
    assert scored["score"].to_numpy() == pytest.approx(
        1 / (1 + np.exp(threshold - strengths)), abs=1e-5
    )


def test_ties_at_quantile_threshold_are_kept(spark, half_labelled):
    rows = [*ROWS[:200], *((1000 + i, ROWS[1][1]) for i in range(400))]
    scored = classify_quality(
        make_documents_df(spark, rows), half_labelled, reject_share=0.5
    ).collect()
    (tied_strength,) = {row.strength for row in scored if row.doc_id >= 1000}
    assert all(row.predicted == (row.strength >= tied_strength) for row in scored)


def test_drops_rejected_rows_and_leaves_others_unchanged(spark, half_labelled):
    extra = [
        (None, prose(1, 90)),
        (None, junk(1, 90)),
        (1001, prose(2, 90)),
        (1001, prose(2, 90)),
        (1001, junk(2, 90)),
    ]
    docs = make_documents_df(spark, ROWS[:200] + extra)
    filtered_df = drop_low_quality(docs, half_labelled)
    assert filtered_df.dtypes == docs.dtypes
    clean_rows = [row for row in ROWS[:200] if row[0] % 5]
    assert values(filtered_df, "doc_id", "text") == {
        **dict.fromkeys(clean_rows, 1),
        extra[0]: 1,
        extra[2]: 2,
    }


def test_keeps_all_rows_when_a_label_class_is_missing(spark):
    scored = classify_quality(
        make_documents_df(spark, ROWS[:20]), make_labels_df(spark, [(1, 1), (777, 0)])
    )
    assert values(scored, "predicted") == {1: 20}
