"""Clustering of districts into zones with similar soil and climate."""

from __future__ import annotations

import math
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.numbers import finite
from furrow.operators.medians import exact_median
from furrow.plans.models.tabular import FeatureScaler, save_and_reload
from furrow.schemas import SOIL_VALUES
from furrow.session import run_concurrently
from furrow.sources.tables import Tables
from furrow.workspace import materialize, new_scratch_path

_CLIMATE = {"median_temperature": "temperature", "median_humidity": "humidity"}
_FEATURES = (*SOIL_VALUES, *_CLIMATE)


def describe_districts(observations: DataFrame, soil: DataFrame) -> DataFrame:
    """Return each district's soil values and median weather, dropping districts with any missing value."""
    districts = soil.select(
        "district",
        *(finite(F.col(name).cast("double")).alias(name) for name in SOIL_VALUES),
    )
    for name, measure in _CLIMATE.items():
        medians = exact_median(observations, ["district"], finite(F.col(measure)), name)
        districts = districts.join(medians.select("district", name), "district")
    return districts.dropna()


def cluster_districts(
    observations: DataFrame,
    soil: DataFrame,
    model_dir: str,
    num_zones: int = 6,
    num_inits: int = 3,
) -> DataFrame:
    """Assign each district a ``zone_no`` using the best of ``num_inits`` k-means runs, and save the model.

    If all districts have identical features they form zone 0, whose centroid is the saved scaler's means.
    No model is saved if there are no districts.
    """
    districts = materialize(describe_districts(observations, soil))
    scaler = FeatureScaler.fit(districts, _FEATURES)
    if scaler.row_count == 0:
        return districts.select("district", *_CLIMATE, F.lit(0).alias("zone_no"))

    stages = scaler.stages(limit=math.inf)
    if any(stddev > 0 for _, stddev in scaler.moments.values()):
        features_df = PipelineModel(stages).transform(districts)
        estimators = [
            KMeans(k=num_zones, seed=seed, maxIter=100, predictionCol="zone_no")
            for seed in range(num_inits)
        ]
        models = run_concurrently(
            soil.sparkSession,
            *(partial(estimator.fit, features_df) for estimator in estimators),
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
    else:
        best_model = SQLTransformer(statement="SELECT *, 0 AS zone_no FROM __THIS__")
    model = save_and_reload(PipelineModel([*stages, best_model]), f"{model_dir}/zones")
    return model.transform(districts).select("district", *_CLIMATE, "zone_no")


def agro_climatic_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each district with complete features to one of six zones, and return it with its median weather.

    Nutrients, pH, temperature and humidity are standardized so that they have equal weight. The scaler
    and zone centroids are saved so that new districts can be assigned later. Zone numbering is arbitrary.
    """
    tables = Tables(spark, data_dir)
    return cluster_districts(
        tables.market_obs, tables.soil_lookup, new_scratch_path(spark, "model")
    )
