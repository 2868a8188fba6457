"""MLlib models for numeric columns that may contain nulls, NaN and outliers."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.numbers import finite

log = logging.getLogger(__name__)


def scaled(feature: str) -> str:
    return f"{feature}_scaled"


@dataclass(frozen=True)
class FeatureScaler:
    """Standardizes features using their mean and standard deviation over ``row_count`` rows.

    It fits in one pass, whereas MLlib's imputer and scaler need two, and unlike the imputer it accepts
    a feature whose values are all missing.
    """

    moments: dict[str, tuple[float, float]]
    row_count: int

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> FeatureScaler:
        features_df = df.select(
            *(finite(F.col(name).cast("double")).alias(name) for name in features)
        )
        moment_exprs = (
            F.struct(F.avg(name), F.when(F.min(name) < F.max(name), F.stddev_pop(name)))
            for name in features
        )
        row_count, *moments = features_df.agg(F.count("*"), *moment_exprs).first()
        return cls(
            {
                name: (mean or 0.0, stddev or 0.0)
                for name, (mean, stddev) in zip(features, moments)
            },
            row_count,
        )

    def transformer(self, limit: float) -> SQLTransformer:
        """Build a transformer that adds z-scores clipped to +/- ``limit``. Missing and constant features map to 0."""

        def build_z_score_sql(name: str, mean: float, stddev: float) -> str:
            z_score = f"coalesce(nanvl(try_divide(`{name}` - double('{mean}'), double('{stddev}')), 0), 0)"
            return f"greatest(-double('{limit}'), least(double('{limit}'), {z_score})) AS `{scaled(name)}`"

        z_scores = ", ".join(
            build_z_score_sql(name, *moments) for name, moments in self.moments.items()
        )
        return SQLTransformer(statement=f"SELECT *, {z_scores} FROM __THIS__")

    def stages(self, limit: float) -> list[Transformer]:
        """Return the pipeline stages that scale the raw columns and assemble the ``features`` vector."""
        assembler = VectorAssembler(
            inputCols=list(map(scaled, self.moments)), outputCol="features"
        )
        return [self.transformer(limit), assembler]


def build_ridge_regression() -> Estimator:
    """Build a single-pass ridge estimator. MLlib's ``LinearRegression`` would make a second pass for its summary."""
    return GeneralizedLinearRegression(family="gaussian", regParam=1e-4)


def fit_scaled_pipeline(
    train_df: DataFrame, features: Sequence[str], estimator: Estimator, limit: float
) -> PipelineModel:
    """Fit a pipeline of imputation, scaling and ``estimator`` to the ``label`` column.

    If the training set is empty, log a warning and return a model that always predicts 0.
    """
    scaler = FeatureScaler.fit(train_df, features)
    if scaler.row_count == 0:
        log.warning("there are no rows to train on, so the model predicts a constant")
        train_df = train_df.sparkSession.range(1).select(
            *(F.lit(0.0).alias(name) for name in (*features, "label"))
        )
    stages = scaler.stages(limit)
    examples = PipelineModel(stages).transform(train_df).select("features", "label")
    return PipelineModel([*stages, estimator.fit(examples)])


def save_and_reload(model: PipelineModel, path: str) -> PipelineModel:
    model.save(path)
    return PipelineModel.load(path)
