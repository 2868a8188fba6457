"""Tests for the quality classifier, including evaluation on held-out labels."""

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import parquet

from furrow.llm.quality import (
    FourierFeatures,
    compute_document_statistics,
    drop_low_quality,
    fit_quality_model,
    fit_isotonic,
)
from furrow.llm.queries import quality_scores
from tests.llm.corpus import generate_prose, collect_rows, generate_words

LABELS_SCHEMA = "doc_id long, quality int"


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).standard_normal((20, 3))
    features = FourierFeatures.draw(np.zeros(3), np.ones(3), 20_000, 2.0, 0)(
        pa.array(points.tolist())
    )[:, :-1]
    squared_distances = ((points[:, None] - points[None]) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 8), abs=0.03
    )


def test_isotonic_calibration_pools_adjacent_violators_by_weight():
    knots, values = fit_isotonic(
        np.array([0.0, 1, 2, 3]), np.array([0.0, 1, 0, 1]), np.array([1.0, 3, 1, 1])
    )
    assert (knots.tolist(), values.tolist()) == ([0, 1.25, 3], [0, 0.75, 1])


def test_predicts_held_out_labels(spark, medium_dir):
    labels = {
        row["doc_id"]: row["quality"]
        for row in parquet.read_table(f"{medium_dir}/labels.parquet").to_pylist()
    }
    rows = collect_rows(quality_scores(spark, medium_dir))
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        for row in rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row["predicted"] == label
                    for row in rows
                    if row["held_out"] and labels.get(row["doc_id"]) == label
                ]
            )
            > 0.9
        )


def test_scores_edge_case_rows_and_drops_low_quality_documents(table):
    # Simulate low-quality documents with uppercase words separated by exclamation marks.
    texts = [
        (
            generate_prose(seed, 20 + seed)
            if seed % 3
            else "!! ".join(generate_words(seed, 20 + seed)).upper()
        )
        for seed in range(150)
    ]
    labels = [(seed, int(seed % 3 > 0)) for seed in range(120)] + [
        (None, 0),
        (1, None),
        (2, 1),
        (4, 7),
        (999, 0),
    ]
    edge_cases = [
        (None, generate_prose(1)),
        (7, texts[7]),
        (200, None),
        (201, ""),
        (202, generate_prose(2, 50_000)),
    ]
    docs_df = table(
        "doc_id long, text string, statistics string, score string",
        [*enumerate(texts), *edge_cases],
    )
    stats_df = compute_document_statistics(docs_df)
    model = fit_quality_model(stats_df, table(LABELS_SCHEMA, labels))
    scores = dict(stats_df.select("doc_id", model.score("statistics")).collect())
    assert scores[200] == scores[201] and all(
        0 <= score <= 1 for score in scores.values()
    )
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert sorted(
        row.doc_id for row in filtered_df.filter("doc_id < 200").collect()
    ) == sorted([7, *(seed for seed in range(150) if seed % 3)])


@pytest.mark.parametrize(
    "labels, expected", [([], 1), ([(1, 0)], 0), ([(1, 1), (2, 1)], 1)]
)
def test_score_is_constant_with_fewer_than_two_classes(table, labels, expected):
    stats_df = compute_document_statistics(
        table("doc_id long, text string", [(1, generate_prose(1)), (2, None), (3, "x")])
    )
    model = fit_quality_model(stats_df, table(LABELS_SCHEMA, labels))
    assert [row[0] for row in stats_df.select(model.score("statistics")).collect()] == [
        expected
    ] * 3
