"""Importance of soil, weather and derived features for predicting each commodity's price.

Each commodity gets a ridge regression of its log price on the ten features. For a linear model,
both the fit and the test error can be derived from Gram matrices, which Spark computes in one pass.
Permutation and drop-column importance therefore need no further scans.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.plans.dataset.features import CONDITION_FEATURES, DERIVED_CONDITIONS
from furrow.plans.models.backtest import DEFAULT_CUTOFF, split_by_date
from furrow.plans.models.limits import TrainingLimits
from furrow.plans.models.prices import build_priced_examples
from furrow.plans.models.tabular import FeatureScaler, scaled
from furrow.plans.observations import PRICE
from furrow.sources.lookups import Lookups
from furrow.sources.tables import Tables

_RIDGE_PENALTY = 0.01
# Minimum relative increase in test error on dropping a feature for it to count as useful.
_MIN_GAIN = 0.001
_IMPORTANCE_SCHEMA = (
    "commodity string, feature string, is_derived boolean, training_rows long, held_out_rows long, "
    "effect_per_stddev double, shuffle_loss double, drop_loss double, rank_no int, earns_place boolean"
)


def compute_feature_importance(
    observations: DataFrame,
    lookups: Lookups,
    cutoff: str = DEFAULT_CUTOFF,
    limits: TrainingLimits = TrainingLimits(),
) -> DataFrame:
    """Return importance metrics with one row per commodity and feature.

    ``effect_per_stddev`` is the change in log price per standard deviation of the feature.
    ``shuffle_loss`` is the relative increase in test MSE when the feature is permuted, and determines
    ``rank_no``. ``drop_loss`` is the relative increase when the model is refitted without the feature,
    and determines ``earns_place``. All are null for a commodity with too few rows.
    The price-to-cost ratio is excluded because it is derived from the price and would leak the target.
    """
    examples = build_priced_examples(observations, lookups).withColumn(
        "log_price", F.log(PRICE)
    )
    features = [feature.lower() for feature in CONDITION_FEATURES]
    train_df, _ = split_by_date(examples, cutoff)
    standardized_df = (
        FeatureScaler.fit(train_df, features)
        .transformer(limits.standard_score)
        .transform(examples)
    )

    terms = ["1D", *map(scaled, features), "log_price"]
    products = ", ".join(
        f"sum({left} * {right})"
        for left, right in combinations_with_replacement(terms, 2)
    )
    return (
        standardized_df.groupBy(
            "commodity", (F.col("obs_date") < cutoff).alias("is_training")
        )
        .agg(F.expr(f"array({products})").alias("products"))
        .groupBy("commodity")
        .applyInPandas(
            lambda sums: _compute_commodity_importance(sums, limits.rows_per_commodity),
            _IMPORTANCE_SCHEMA,
        )
    )


def _build_gram_matrix(sums: pd.DataFrame) -> np.ndarray:
    """Build the symmetric Gram matrix of the intercept, the features and the log price."""
    size = len(CONDITION_FEATURES) + 2
    matrix = np.zeros((size, size))
    for products in sums["products"]:
        matrix[np.triu_indices(size)] = products
    return matrix + np.triu(matrix, 1).T


def _fit_residual_weights(
    train_gram: np.ndarray, feature_indices: list[int]
) -> np.ndarray:
    """Fit a ridge regression on the given features and return weights that map a row of terms to its residual."""
    term_indices = [0, *feature_indices]
    penalty = np.diag(
        [0.0] + [_RIDGE_PENALTY * train_gram[0, 0]] * len(feature_indices)
    )
    weights = np.zeros(len(train_gram))
    weights[term_indices], weights[-1] = (
        -np.linalg.solve(
            train_gram[np.ix_(term_indices, term_indices)] + penalty,
            train_gram[term_indices, -1],
        ),
        1.0,
    )
    return weights


def _compute_feature_losses(
    train_gram: np.ndarray, test_gram: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each feature's coefficient and the relative increases in test MSE from permuting and dropping it."""
    feature_indices = list(range(1, len(train_gram) - 1))
    moments = test_gram / test_gram[0, 0]
    covariance = moments - np.outer(moments[0], moments[0])
    weights = _fit_residual_weights(train_gram, feature_indices)
    baseline_mse = max(weights @ moments @ weights, np.finfo(float).eps)

    coefs = -weights[feature_indices]
    permutation_increase = (
        2
        * coefs
        * (
            coefs * covariance.diagonal()[feature_indices]
            + (covariance @ weights)[feature_indices]
        )
    )
    refits = [
        _fit_residual_weights(
            train_gram, [idx for idx in feature_indices if idx != dropped_idx]
        )
        for dropped_idx in feature_indices
    ]
    drop_increase = (
        np.array([refit @ moments @ refit for refit in refits])
        - weights @ moments @ weights
    )
    return coefs, permutation_increase / baseline_mse, drop_increase / baseline_mse


def _compute_commodity_importance(sums: pd.DataFrame, min_rows: int) -> pd.DataFrame:
    train_gram = _build_gram_matrix(sums[sums["is_training"]])
    test_gram = _build_gram_matrix(sums[~sums["is_training"]])
    has_enough_rows = min(train_gram[0, 0], test_gram[0, 0]) >= max(min_rows, 1)
    coefs, permutation_loss, drop_loss = (
        _compute_feature_losses(train_gram, test_gram)
        if has_enough_rows
        else (np.nan, np.nan, np.nan)
    )
    report = pd.DataFrame(
        {
            "commodity": sums["commodity"].iat[0],
            "feature": CONDITION_FEATURES,
            "is_derived": [
                feature in DERIVED_CONDITIONS for feature in CONDITION_FEATURES
            ],
            "training_rows": int(train_gram[0, 0]),
            "held_out_rows": int(test_gram[0, 0]),
            "effect_per_stddev": coefs,
            "shuffle_loss": permutation_loss,
            "drop_loss": drop_loss,
            "earns_place": drop_loss >= _MIN_GAIN if has_enough_rows else None,
        }
    )
    return report.assign(
        rank_no=report["shuffle_loss"]
        .rank(ascending=False, method="first")
        .astype("Int32")
    )


def price_driver_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the importance of each soil, weather and derived feature for predicting each commodity's price.

    A derived feature can rank high just by being correlated with its inputs, so ``earns_place`` checks
    whether a model without it does worse on held-out weeks. See :func:`compute_feature_importance` for
    the output columns.
    """
    tables = Tables(spark, data_dir)
    return compute_feature_importance(tables.market_obs, Lookups.from_tables(tables))
