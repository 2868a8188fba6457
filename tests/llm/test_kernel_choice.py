"""Tests for the quality classifier's cross-validated kernel bandwidth selection."""

import numpy as np
import pytest

from furrow.llm.quality import (
    select_within_one_standard_error,
    fit_quality_model,
    fold_errors,
)
from furrow.llm.text_statistics import STATISTIC_NAMES


def test_fold_errors_from_gram_matrices_match_row_level_errors():
    rng, ridge = np.random.default_rng(0), 0.3
    folds = [
        np.column_stack([rng.normal(size=(size, 3)), np.ones(size), rng.random(size)])
        for size in (9, 20, 14)
    ]
    expected = []
    for index, validation in enumerate(folds):
        train = np.vstack(folds[:index] + folds[index + 1 :])
        features, targets = train[:, :-1], train[:, -1]
        weights = np.linalg.solve(
            features.T @ features + np.diag([ridge] * 3 + [0]), features.T @ targets
        )
        expected.append(
            np.mean((validation[:, :-1] @ weights - validation[:, -1]) ** 2)
        )
    assert fold_errors(
        np.array([fold.T @ fold for fold in folds]), ridge
    ) == pytest.approx(expected)


def test_selects_first_kernel_within_one_standard_error():
    best_errors = [0.1, 0.2, 0.3]
    assert (
        select_within_one_standard_error(np.array([[0.5] * 3, [0.22] * 3, best_errors]))
        == 1
    )
    assert (
        select_within_one_standard_error(np.array([[0.5] * 3, [0.4] * 3, best_errors]))
        == 2
    )


def test_selects_small_bandwidth_for_narrow_label_bands(table):
    labels = [doc_id // 100 % 2 for doc_id in range(600)]
    rows = [
        (doc_id, [float(doc_id)] + [0.0] * (len(STATISTIC_NAMES) - 1))
        for doc_id in range(600)
    ]
    stats_df = table("doc_id long, statistics array<double>", rows)
    model = fit_quality_model(
        stats_df,
        table("doc_id long, quality int", list(enumerate(labels))),
        bandwidths=(0.2, 16),
    )
    scores = stats_df.select("doc_id", model.score("statistics")).collect()
    assert np.mean([round(score) == labels[doc_id] for doc_id, score in scores]) > 0.95


@pytest.mark.parametrize("bandwidths", [(), (0, 1)])
def test_rejects_invalid_bandwidths(table, bandwidths):
    stats_df = table("doc_id long, statistics array<double>", [])
    labels_df = table("doc_id long, quality int", [])
    with pytest.raises(ValueError, match="bandwidth"):
        fit_quality_model(stats_df, labels_df, bandwidths=bandwidths)
