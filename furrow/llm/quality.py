"""Quality classifier: kernel ridge regression on document statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel. Each partition computes
partial sums of the normal equations, so the fit uses all labelled rows while the linear system has a fixed
size. The sums are grouped by fold, so they also give the cross-validation error used to select the bandwidth.
Isotonic regression on out-of-fold scores then converts ridge scores to probabilities.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.llm.rows import store
from furrow.llm.text_statistics import STATISTIC_NAMES, text_statistics

QUALITY_THRESHOLD = 0.7

_FOLDS = 5
_CALIBRATION_BINS = 200
_ROWS_PER_TASK = 50_000


@dataclass(frozen=True)
class FourierFeatures:
    """Maps statistics to features whose inner products approximate a Gaussian kernel, plus an intercept term."""

    centre: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls,
        mean: np.ndarray,
        stddev: np.ndarray,
        n_features: int,
        bandwidth: float,
        seed: int,
    ) -> FourierFeatures:
        directions = np.random.default_rng(seed).standard_normal(
            (len(mean), n_features // 2)
        )
        scale = np.divide(
            1, stddev * bandwidth, out=np.zeros(len(stddev)), where=stddev > 1e-9
        )
        return cls(mean, directions * scale[:, None])

    @property
    def width(self) -> int:
        return 2 * self.frequencies.shape[1] + 1

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        values = statistics.flatten().to_numpy().reshape(-1, len(self.centre))
        angles = (values - self.centre) @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / math.sqrt(
            angles.shape[1]
        )
        return np.hstack([features, np.ones((len(features), 1))])


@dataclass(frozen=True)
class QualityModel:
    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: Column | str) -> Column:
        """Return the probability of label 1, in [0, 1], for a :func:`text_statistics` column."""

        @F.arrow_udf("double")
        def predict_proba(values: pa.Array) -> pa.Array:
            # Floating-point error depends on the row's position in the batch. Round so identical texts score the same.
            return pa.array(
                np.interp(
                    self.features(values) @ self.weights, self.knots, self.probabilities
                ).round(9)
            )

        return predict_proba(statistics)


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Materialize ``doc_id`` and ``statistics`` for each row, so fitting and scoring share one pass over the text."""
    return store(docs.select("doc_id", text_statistics("text").alias("statistics")))


def fit_quality_model(
    doc_stats: DataFrame,
    labels: DataFrame,
    *,
    n_features: int = 256,
    bandwidths: Sequence[float] = (2.0, 4.0, 8.0, 16.0),
    reg_param: float = 0.3,
    seed: int = 0,
) -> QualityModel:
    """Fit a model that predicts ``labels.quality`` (0 or 1) from document statistics, joined on ``doc_id``.

    ``bandwidths`` are the candidate kernel bandwidths, in standard deviations. Bandwidth selection uses only the
    supplied labels.

    Labels that are null, not 0 or 1, or missing an id are ignored, and multiple labels for one id are averaged.
    Duplicate documents count once per occurrence. Null text is treated as empty text and scored normally.
    If all labels have the same class, every score equals that class. With no labels, every score is 1, so nothing
    is rejected without evidence. Other columns in both inputs are ignored.
    """
    if min(bandwidths, default=0) <= 0:
        raise ValueError(
            "there must be at least one bandwidth, and all must be positive"
        )
    quality = F.col("quality").cast("double")
    targets = (
        labels.filter(quality.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(quality).alias("target"))
    )
    fold = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(_FOLDS)).alias("fold")
    labelled = doc_stats.select("doc_id", "statistics").join(targets, "doc_id")
    examples = store(labelled.select("statistics", "target", fold))

    stat_cols = [F.col("statistics")[index] for index in range(len(STATISTIC_NAMES))]
    moments = [
        F.array(*(F.zeroifnull(moment(col)) for col in stat_cols))
        for moment in (F.avg, F.stddev_pop)
    ]
    n_examples, mean, stddev = examples.agg(F.count("*"), *moments).first()
    bandwidths_desc = sorted(bandwidths, reverse=True)
    feature_maps = [
        FourierFeatures.draw(np.array(mean), np.array(stddev), n_features, bw, seed)
        for bw in bandwidths_desc
    ]
    if not n_examples:
        return QualityModel(
            feature_maps[0], np.zeros(feature_maps[0].width), np.zeros(1), np.ones(1)
        )

    equations = _normal_equations(
        examples.repartition(math.ceil(n_examples / _ROWS_PER_TASK)), feature_maps
    )
    best_index = select_within_one_standard_error(
        np.array([fold_errors(fold_grams, reg_param) for fold_grams in equations])
    )
    feature_map = feature_maps[best_index]
    fold_grams = equations[best_index]
    calibration = fit_isotonic(
        *_score_histogram(
            examples, feature_map, _fit_fold_models(fold_grams, reg_param)
        )
    )
    return QualityModel(
        feature_map, _solve_ridge(fold_grams.sum(axis=0), reg_param), *calibration
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep rows whose text scores at least ``threshold``. Preserves all columns and does not shuffle."""
    return docs.filter(model.score(text_statistics("text")) >= threshold)


def _normal_equations(
    examples: DataFrame, feature_maps: Sequence[FourierFeatures]
) -> np.ndarray:
    """Compute the Gram matrix for each feature map and fold, with the target in the last row and column."""
    size = feature_maps[0].width + 1
    shape = len(feature_maps), _FOLDS, size, size

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        grams = np.zeros(shape)
        for batch in batches:
            for feature_map, fold_grams in zip(feature_maps, grams):
                rows = np.column_stack(
                    [feature_map(batch["statistics"]), batch["target"].to_numpy()]
                )
                for fold in range(_FOLDS):
                    fold_rows = rows[batch["fold"].to_numpy() == fold]
                    fold_grams[fold] += fold_rows.T @ fold_rows
        cells = np.flatnonzero(np.triu(grams))
        yield pa.record_batch({"cell": cells, "total": grams.ravel()[cells]})

    partial_sums = examples.mapInArrow(compute_partial_sums, "cell long, total double")
    totals = partial_sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    upper = np.zeros(shape)
    upper.flat[totals["cell"].to_numpy()] = totals["total"].to_numpy()
    return upper + np.triu(upper, 1).swapaxes(-1, -2)


def _solve_ridge(gram: np.ndarray, reg_param: float) -> np.ndarray:
    penalty = np.full(len(gram) - 1, reg_param)
    penalty[-1] = 1e-9
    return np.linalg.solve(gram[:-1, :-1] + np.diag(penalty), gram[:-1, -1])


def _fit_fold_models(fold_grams: np.ndarray, reg_param: float) -> np.ndarray:
    total_gram = fold_grams.sum(axis=0)
    return np.array(
        [_solve_ridge(total_gram - fold_gram, reg_param) for fold_gram in fold_grams]
    )


def fold_errors(fold_grams: np.ndarray, reg_param: float) -> np.ndarray:
    """Compute each fold's held-out mean squared error using only the normal equations."""
    coefs = np.column_stack(
        [_fit_fold_models(fold_grams, reg_param), -np.ones(len(fold_grams))]
    )
    # The last feature is the intercept (constant 1), so its sum of squares is the row count.
    return np.einsum("fi,fij,fj->f", coefs, fold_grams, coefs) / np.maximum(
        fold_grams[:, -2, -2], 1
    )


def select_within_one_standard_error(errors: np.ndarray) -> int:
    """Return the index of the first row whose mean fold error is within one standard error of the minimum.

    Among statistically indistinguishable kernels, the widest gives the most stable scores on unfamiliar text.
    """
    means = errors.mean(axis=1)
    best_errors = errors[means.argmin()]
    return int(
        np.argmax(
            means <= means.min() + best_errors.std(ddof=1) / math.sqrt(len(best_errors))
        )
    )


def _score_histogram(
    examples: DataFrame, feature_map: FourierFeatures, fold_weights: np.ndarray
) -> np.ndarray:
    """Bin the out-of-fold scores and return each bin's mean score, mean target and row count."""

    @F.arrow_udf("double")
    def score_out_of_fold(statistics: pa.Array, fold: pa.Array) -> pa.Array:
        return pa.array(
            (feature_map(statistics) * fold_weights[fold.to_numpy()]).sum(axis=1)
        )

    scored = examples.select(
        score_out_of_fold("statistics", "fold").alias("score"), "target"
    )
    bins = scored.groupBy(
        F.width_bucket("score", F.lit(-0.5), F.lit(1.5), F.lit(_CALIBRATION_BINS))
    )
    return np.array(
        sorted(bins.agg(F.avg("score"), F.avg("target"), F.count("*")).collect())
    ).T[1:]


def fit_isotonic(
    scores: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators over ascending scores, and return the mean score and target of each pool."""
    pools: list[np.ndarray] = []
    for score, target, weight in zip(scores, targets, weights):
        pool = np.array([score, target, 1.0]) * weight
        while pools and pools[-1][1] / pools[-1][2] > pool[1] / pool[2]:
            pool += pools.pop()
        pools.append(pool)
    score_sums, target_sums, weight_sums = np.array(pools).T
    return score_sums / weight_sums, np.clip(target_sums / weight_sums, 0, 1)
