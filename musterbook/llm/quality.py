"""Document quality classifier trained on pairwise preferences (Bradley and Terry, 1952).

A document's Bradley-Terry *strength* is a weighted sum of its text features. The probability that one document is
preferred to another is the logistic function of their strength difference, and the weights minimise the pairwise
logistic loss. Pairwise differences do not determine an intercept, so the decision threshold is a strength quantile.

The features are surface statistics that do not depend on vocabulary. The classifier therefore transfers across
languages, but cannot distinguish real prose from gibberish formatted like prose.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    exp,
    explode,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from musterbook.llm.documents import doc_id, row_key, text_or_empty, exclude_by_row_key
from musterbook.llm.prefix_sums import with_running_totals
from musterbook.llm.tasks import Batches, map_batches
from musterbook.llm.text_features import FEATURE_COUNT, text_features
from musterbook.operators.joins import lookup_join
from musterbook.sources.scratch import materialize

MAX_PAIRS = 50_000

_PAIRS_PER_DOCUMENT = 5
_L2_PENALTY = 1e-4
_TOLERANCE = 1e-10


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_pairs: int = MAX_PAIRS,
) -> DataFrame:
    """Train on ``labels``, where ``quality`` 1 is preferred to 0, and score every document.

    Returns one row per input row: ``doc_id``, ``strength``, ``score`` (the probability of being preferred to a document
    at the threshold), ``predicted`` (1 if the score is at least 0.5) and ``row_key``. Identical texts score the same.

    The weights are fitted on at most ``max_pairs`` pairs. The threshold is the exact ``reject_share`` quantile of all
    document strengths, and defaults to the quantile that misclassifies the fewest labelled documents. Documents with
    equal strength always get the same prediction: ties that span the quantile are kept.

    Null, conflicting and unmatched labels are ignored. Unless both classes remain, every document is kept. Null and
    empty texts are scored normally, long texts are not truncated, and duplicate rows are counted separately. Extra
    columns are ignored, and empty input returns an empty result.
    """
    features_df = extract_document_features(docs)
    valid_labels = materialize(
        _drop_conflicting_labels(labels).join(
            features_df.select("doc_id").distinct(), "doc_id"
        ),
        "labels",
    )
    weights = fit_feature_weights(
        features_df, pairs_from_labels(valid_labels, max_pairs), max_pairs
    )
    strengths_df = features_df.select("doc_id", "row_key", strength(weights))
    distribution = strength_distribution(
        lookup_join(strengths_df, valid_labels, ["doc_id"])
    )
    if reject_share is None:
        reject_share = _best_reject_share(distribution) if weights.any() else 0.0
    score = 1 / (
        1 + exp(strength_quantile(distribution, reject_share) - col("strength"))
    )
    predicted = (score >= 0.5).cast("int")
    return strengths_df.select(
        "doc_id",
        "strength",
        score.alias("score"),
        predicted.alias("predicted"),
        "row_key",
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, reject_share: float | None = None
) -> DataFrame:
    """Filter out the documents that ``classify_quality`` rejects."""
    return exclude_by_row_key(
        docs, classify_quality(docs, labels, reject_share).filter(col("predicted") == 0)
    )


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Return a materialized DataFrame with each row's ``doc_id``, ``row_key`` and text ``features``."""
    texts = docs.select(
        doc_id(), row_key(), text_or_empty().cast("binary").alias("text")
    )
    schema = "doc_id long, row_key struct<doc_id: long, text_hash: long>, features array<float>"
    return materialize(map_batches(texts, _featurize_batches, schema), "features")


def pairs_from_labels(labels: DataFrame, max_pairs: int = MAX_PAIRS) -> DataFrame:
    """Deterministically sample up to ``max_pairs`` pairs of a ``winner`` (``quality`` 1) and a ``loser`` (0)."""
    per_class = max(1, max_pairs // _PAIRS_PER_DOCUMENT)
    class_dfs = (
        labels.filter(col("quality") == label).orderBy(xxhash64("doc_id"), "doc_id")
        for label in (1, 0)
    )
    positive_ids, negative_ids = (
        df.limit(per_class).select(doc_id()).toArrow()["doc_id"].to_numpy()
        for df in class_dfs
    )
    n_pairs = min(max_pairs, len(positive_ids) * len(negative_ids))
    rng = np.random.default_rng(0)
    pairs = {
        "winner": np.resize(positive_ids, n_pairs),
        "loser": rng.permutation(np.resize(negative_ids, n_pairs)),
    }
    return labels.sparkSession.createDataFrame(pa.table(pairs))


def fit_feature_weights(
    features_df: DataFrame, pairs: DataFrame, max_pairs: int = MAX_PAIRS
) -> np.ndarray:
    """Fit feature weights to ``pairs`` of ``winner`` and ``loser`` ids, returning zeros if there are no pairs.

    At most ``max_pairs`` distinct pairs are sampled, which bounds the data collected to the driver.
    """
    pair_columns = ["winner", "loser"]
    sample = (
        pairs.select(*pair_columns)
        .dropna()
        .distinct()
        .orderBy(xxhash64(*pair_columns), *pair_columns)
        .limit(max_pairs)
    )
    sample = materialize(sample, "pairs")
    sampled_ids = sample.select(explode(array(*pair_columns)).alias("doc_id"))
    sampled_features = (
        features_df.join(broadcast(sampled_ids), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min("features"))
    )
    ids, features = sampled_features.toArrow().sort_by("doc_id").columns
    ids = ids.to_numpy()
    features = features.combine_chunks().flatten().to_numpy().reshape(-1, FEATURE_COUNT)

    id_pairs = np.column_stack(
        sample.toArrow()
        .sort_by([(column, "ascending") for column in pair_columns])
        .columns
    )
    winners, losers = np.searchsorted(
        ids, id_pairs[np.isin(id_pairs, ids).all(axis=1)]
    ).T
    return minimise_pairwise_loss(
        features[winners].astype(np.float64) - features[losers]
    )


def minimise_pairwise_loss(differences: np.ndarray) -> np.ndarray:
    """Return the weights that minimise the L2-regularised mean logistic loss on winner-minus-loser features.

    The loss is strictly convex, so Newton's method with step halving runs until the loss converges.
    """
    n_pairs, n_features = differences.shape
    weights = np.zeros(n_features)

    def loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, -differences @ candidate).mean()
            + _L2_PENALTY / 2 * candidate @ candidate
        )

    while n_pairs:
        error_prob = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = _L2_PENALTY * weights - error_prob @ differences / n_pairs
        hessian = (
            _L2_PENALTY * np.eye(n_features)
            + (differences.T * (error_prob * (1 - error_prob))) @ differences / n_pairs
        )
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
        if current_loss - loss(weights) < _TOLERANCE:
            break
    return weights


def strength(weights: np.ndarray) -> Column:
    """Build the ``strength`` column, a weighted sum of the features from ``extract_document_features``."""
    terms = (
        col("features")[index] * weight for index, weight in enumerate(weights.tolist())
    )
    return sum(terms, lit(0.0)).alias("strength")


def strength_distribution(strengths_df: DataFrame) -> DataFrame:
    """Count ``documents``, ``good`` and ``bad`` rows per ``strength``, with running totals over lower strengths."""
    quality = col("quality") if "quality" in strengths_df.columns else lit(None)
    counts = {
        "documents": F.count("*"),
        "good": count_if(quality == 1),
        "bad": count_if(quality == 0),
    }
    histogram = strengths_df.groupBy("strength").agg(
        *(count.alias(name) for name, count in counts.items())
    )
    return materialize(
        with_running_totals(histogram, ["strength"], list(counts)), "strengths"
    )


def strength_quantile(distribution: DataFrame, share: float) -> float:
    """Return the threshold with as many documents below it as possible, up to ``share`` of the total (rounded).

    The threshold is the midpoint of the strengths on either side.
    """
    if not 0 <= share <= 1:
        raise ValueError("A share lies between 0 and 1.")
    total = distribution.agg(F.sum("documents")).first()[0] or 0
    is_below = col("documents_before") + col("documents") <= round(share * total)
    max_below, min_above = distribution.agg(
        F.max(when(is_below, col("strength"))), F.min(when(~is_below, col("strength")))
    ).first()
    if max_below is None:
        return (min_above or 0.0) - 1
    return max_below + 1 if min_above is None else (max_below + min_above) / 2


def _best_reject_share(distribution: DataFrame) -> float:
    """Return the fraction of documents below the midpoint of the threshold range with the fewest misclassifications."""
    # Change in error count relative to rejecting nothing, for thresholds just below and just above each strength.
    error_delta_below = col("good_before") - col("bad_before")
    error_delta_above = error_delta_below + col("good") - col("bad")
    min_error_delta, lower_bound, upper_bound = distribution.agg(
        F.min(error_delta_above),
        min_by("strength", struct(error_delta_above, col("strength"))),
        min_by("strength", struct(error_delta_below, -col("strength"))),
    ).first()
    if min_error_delta >= 0:
        return 0.0
    rejected_count = when(
        col("strength") <= max(lower_bound, (lower_bound + upper_bound) / 2),
        col("documents"),
    )
    return distribution.agg(F.sum(rejected_count) / F.sum("documents")).first()[0]


def _drop_conflicting_labels(labels: DataFrame) -> DataFrame:
    binary_labels = labels.select(
        doc_id(), col("quality").cast("int").alias("quality")
    ).filter(col("quality").isin(0, 1))
    per_document = binary_labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("quality").alias("highest")
    )
    return per_document.filter(col("quality") == col("highest")).drop("highest")


def _featurize_batches(batches: Batches) -> Batches:
    for batch in batches:
        features = pa.array(
            [text_features(text.as_py()) for text in batch["text"]],
            pa.list_(pa.float32()),
        )
        yield batch.drop_columns("text").append_column("features", features)
