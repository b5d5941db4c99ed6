"""Test fitted models on held-out data or against brute-force reference implementations."""

import numpy as np
import pandas as pd
import pytest

from cartcast.learning import calibration
from tests.compare import expected
from tests.shop import create_df, rows_of

MANIFEST = ("ui_cart", "ui_cart_hours", "u_view", "i_view", "c_view", "uc_view")
LABELLED_SCHEMA = "user_id BIGINT, item_id BIGINT, features ARRAY<FLOAT>, label INT"


def make_labelled_day(spark, seed, count=3000):
    """Generate labelled rows where a purchase is likely if feature 0 is high and feature 1 is non-null. Other features are noise."""
    rng = np.random.default_rng(seed)
    features = rng.random((count, len(MANIFEST)))
    missing_mask = rng.random(count) < 0.5
    labels = rng.random(count) < np.where(
        (features[:, 0] > 0.7) & ~missing_mask, 0.6, 0.01
    )
    vectors = [
        [first, None if is_missing else second, *rest]
        for (first, second, *rest), is_missing in zip(features, missing_mask)
    ]
    return create_df(
        spark,
        [(user, 1, vectors[user], int(labels[user])) for user in range(count)],
        LABELLED_SCHEMA,
    )


def roc_auc(scores, labels):
    num_positives = labels.sum()
    return (
        scores.rank()[labels == 1].sum() - num_positives * (num_positives + 1) / 2
    ) / (num_positives * (len(labels) - num_positives))


def reference_isotonic_regression(points):
    """Fit isotonic regression by the max-min formula: fit[i] = max over s <= i of min over e >= i of the mean label on [s, e]."""
    label_stats = points.groupby("score").label.agg(["sum", "count"])
    cum_positives, cum_counts = (
        np.concatenate([[0], label_stats[name].cumsum()]) for name in ("sum", "count")
    )
    fitted = [
        (
            (cum_positives[end:] - cum_positives[:end, None])
            / (cum_counts[end:] - cum_counts[:end, None])
        )
        .min(axis=1)
        .max()
        for end in range(1, len(label_stats) + 1)
    ]
    return label_stats.index.to_numpy(), np.array(fitted)


def test_calibration_matches_reference_isotonic_regression(spark, as_if_large):
    rng = np.random.default_rng(4)
    scores = rng.integers(0, 80, 600) / 16
    points = pd.DataFrame(
        {"score": scores, "label": (rng.random(600) < scores / 5).astype(int)}
    )
    mapping = calibration.fit_calibration(
        create_df(
            spark, list(points.itertuples(index=False)), "score DOUBLE, label INT"
        )
    )
    test_scores = np.arange(-8, 200) / 32
    calibrated_df = calibration.apply_calibration(
        create_df(spark, [(score,) for score in test_scores], "score DOUBLE"), mapping
    )
    train_scores, fitted = reference_isotonic_regression(points)
    expected_probabilities = fitted[
        np.maximum(np.searchsorted(train_scores, test_scores, side="right") - 1, 0)
    ]
    np.testing.assert_allclose(
        [probability for _, probability in rows_of(calibrated_df)],
        expected_probabilities,
        atol=1e-12,
    )


def test_calibration_returns_null_probability_without_training_data(spark):
    mapping = calibration.fit_calibration(
        create_df(spark, [], "score DOUBLE, label INT")
    )
    assert rows_of(
        calibration.apply_calibration(
            create_df(spark, [(2.0,)], "score DOUBLE"), mapping
        )
    ) == [(2.0, None)]
