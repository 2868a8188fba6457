"""Models that predict a yard's price and whether it covers the crop's cost, without any price as input.

Both models have two stages. Group effects estimate a baseline for the row's commodity, month and
yard. An MLlib model then adjusts it for arrivals, soil, weather and crop economics.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.dates import parse_day
from furrow.functions.numbers import clamp, finite
from furrow.operators.joins import join_lookup
from furrow.operators.medians import exact_median
from furrow.plans.dataset.features import (
    CONDITION_FEATURES,
    COST,
    YIELD,
    with_growing_conditions,
    with_profitability,
)
from furrow.plans.models.backtest import (
    DEFAULT_CUTOFF,
    Backtest,
    Metrics,
    record_backtest,
    split_by_date,
)
from furrow.plans.models.effects import GroupEffects, expected_column_name
from furrow.plans.models.limits import TrainingLimits
from furrow.plans.models.tabular import fit_scaled_pipeline, build_ridge_regression
from furrow.plans.observations import (
    ARRIVAL,
    PRICE,
    first_landings,
    filter_valid_prices,
    nullify_invalid_weather,
)
from furrow.schemas import OBSERVATION_KEY, SERIES_KEY, SOIL_VALUES, WEATHER
from furrow.session import run_concurrently
from furrow.sources.lookups import Lookups
from furrow.sources.tables import Tables
from furrow.workspace import materialize, new_scratch_path, scratch_scope

_GROUPINGS = (("commodity",), ("commodity", "month"), SERIES_KEY)
_PLAIN_FEATURES = (
    "day_no",
    "log_yield_per_cost",
    *(feature.lower() for feature in CONDITION_FEATURES),
)
_FEATURES = (expected_column_name("target"), "arrival_surprise", *_PLAIN_FEATURES)


def build_model_inputs(
    observations: DataFrame, lookups: Lookups, skewed_like: DataFrame | None = None
) -> DataFrame:
    """Enrich observations with the dataset features and the market columns used by both models."""
    return _with_derived_inputs(
        _with_soil(observations, lookups, skewed_like), lookups, skewed_like
    )


def _with_soil(
    observations: DataFrame, lookups: Lookups, skewed_like: DataFrame | None
) -> DataFrame:
    return join_lookup(
        nullify_invalid_weather(observations),
        lookups.soil,
        ["district"],
        skewed_like=skewed_like,
    )


def _with_derived_inputs(
    df: DataFrame, lookups: Lookups, skewed_like: DataFrame | None
) -> DataFrame:
    with_crops = join_lookup(df, lookups.crops, ["commodity"], skewed_like=skewed_like)
    return with_profitability(with_growing_conditions(with_crops)).withColumns(
        {
            "month": F.col("obs_date").substr(6, 2),
            "day_no": F.unix_date(parse_day(F.col("obs_date"))),
            "log_arrival": F.log(ARRIVAL),
            "log_yield_per_cost": F.log(finite(F.col(YIELD))) - F.log(COST),
        }
    )


def build_priced_examples(observations: DataFrame, lookups: Lookups) -> DataFrame:
    """Build features and labels from each observation's first ingested record, if it has a valid price.

    ``breaks_even`` is null unless the crop has a positive cost and yield. The result is materialized
    because training reads it several times.
    """
    return materialize(
        _build_examples(
            _get_priced_first_observations(observations, lookups), lookups, observations
        )
    )


def _get_priced_first_observations(
    observations: DataFrame, lookups: Lookups
) -> DataFrame:
    """Return first ingested records with valid prices, pruning columns to reduce storage and shuffle cost."""
    priced_df = _with_soil(
        filter_valid_prices(first_landings(observations)), lookups, observations
    )
    return priced_df.select(*OBSERVATION_KEY, ARRIVAL, PRICE, *WEATHER, *SOIL_VALUES)


def _build_examples(
    priced_df: DataFrame, lookups: Lookups, skewed_like: DataFrame
) -> DataFrame:
    breaks_even = F.when(
        F.isnotnull("log_yield_per_cost"), F.col("price_to_cost_ratio") >= 1
    )
    inputs = _with_derived_inputs(priced_df, lookups, skewed_like).withColumn(
        "breaks_even", breaks_even
    )
    return inputs.select(
        *OBSERVATION_KEY, "month", "log_arrival", *_PLAIN_FEATURES, PRICE, "breaks_even"
    )


def _with_arrival_residual(encoded_df: DataFrame) -> DataFrame:
    """Add the residual between the log arrival quantity and its group-effects estimate."""
    return encoded_df.withColumn(
        "arrival_surprise",
        F.col("log_arrival") - F.col(expected_column_name("log_arrival")),
    )


def _fit(
    train_df: DataFrame,
    prepare_examples: Callable[[DataFrame], DataFrame],
    label: Column,
    estimator: Estimator,
    model_dir: str,
    limits: TrainingLimits,
) -> None:
    """Fit group effects to the examples' ``target`` column, then fit ``estimator`` to ``label``, and save both."""
    targets = ["target", "log_arrival"]
    # A series has only one row per date. Repartition before adding features to keep the shuffled rows narrow.
    partitioned_df = prepare_examples(train_df.repartition(*SERIES_KEY)).select(
        *SERIES_KEY, "month", *targets, *_PLAIN_FEATURES
    )
    encoded_df = GroupEffects.fit_transform(
        prepare_examples(train_df),
        targets,
        _GROUPINGS,
        f"{model_dir}/effects",
        partitioned_df,
    )
    labelled_df = _with_arrival_residual(encoded_df).select(
        *_FEATURES, label.alias("label")
    )
    fit_scaled_pipeline(labelled_df, _FEATURES, estimator, limits.standard_score).save(
        f"{model_dir}/model"
    )


def _score(inputs: DataFrame, model_dir: str) -> DataFrame:
    effects = GroupEffects.load(inputs.sparkSession, f"{model_dir}/effects")
    return PipelineModel.load(f"{model_dir}/model").transform(
        _with_arrival_residual(effects.transform(inputs))
    )


def predict_prices(inputs: DataFrame, model_dir: str) -> DataFrame:
    """Add ``predicted_price`` to the output of :func:`build_model_inputs` using a saved price model."""
    return _score(inputs, model_dir).select(
        *inputs.columns, F.exp("prediction").alias("predicted_price")
    )


def predict_break_even(inputs: DataFrame, model_dir: str) -> DataFrame:
    """Add the break-even ``probability`` to the output of :func:`build_model_inputs` using a saved classifier."""
    return _score(inputs, model_dir).select(
        *inputs.columns, vector_to_array("probability")[1].alias("probability")
    )


@scratch_scope()
def train_price_model(
    observations: DataFrame,
    lookups: Lookups,
    model_dir: str,
    cutoff: str = DEFAULT_CUTOFF,
    limits: TrainingLimits = TrainingLimits(),
) -> Backtest:
    """Fit a log-price model on the rows before ``cutoff``, and predict the price of each later row."""

    def prepare_examples(priced_df: DataFrame) -> DataFrame:
        return _build_examples(priced_df, lookups, observations).withColumn(
            "target", F.log(PRICE)
        )

    train_df, test_df = split_by_date(
        materialize(_get_priced_first_observations(observations, lookups)), cutoff
    )
    expected = F.col(expected_column_name("target"))
    label = expected + clamp(
        F.col("target") - expected, -limits.price_surprise, limits.price_surprise
    )
    _, price_counts = run_concurrently(
        observations.sparkSession,
        lambda: _fit(
            train_df,
            prepare_examples,
            label,
            build_ridge_regression(),
            model_dir,
            limits,
        ),
        lambda: materialize(train_df.groupBy("commodity", PRICE).count()),
    )
    scored_df = predict_prices(prepare_examples(test_df), model_dir)
    predictions = scored_df.select(
        *OBSERVATION_KEY, F.col(PRICE).alias("actual_price"), "predicted_price"
    )
    return record_backtest(
        predictions,
        model_dir,
        lambda saved_df: _compute_price_errors(saved_df, price_counts),
    )


def _compute_price_errors(predictions: DataFrame, price_counts: DataFrame) -> Metrics:
    """Compute the mean absolute log error of the model and the baseline (the commodity's median training price)."""
    counts = price_counts.withColumn("overall", F.lit(True))
    commodity_medians = exact_median(
        counts, ["commodity"], F.col(PRICE), "median", weight="count"
    )
    global_median = exact_median(
        counts, ["overall"], F.col(PRICE), "median", weight="count"
    ).select("median")

    def mean_abs_log_error(prediction_col: str) -> Column:
        return F.avg(F.abs(F.log(F.col(prediction_col) / F.col("actual_price"))))

    errors = (
        join_lookup(predictions, commodity_medians, ["commodity"])
        .withColumn("baseline", F.coalesce("median", global_median.scalar()))
        .agg(
            F.count("*").alias("rows"),
            mean_abs_log_error("predicted_price").alias("model_error"),
            mean_abs_log_error("baseline").alias("baseline_error"),
        )
    )
    return errors.first().asDict()


@scratch_scope()
def train_break_even_classifier(
    observations: DataFrame,
    lookups: Lookups,
    model_dir: str,
    cutoff: str = DEFAULT_CUTOFF,
    limits: TrainingLimits = TrainingLimits(),
) -> Backtest:
    """Fit on the rows before ``cutoff``, and predict the probability that revenue covers cost for each later row."""

    def prepare_examples(priced_df: DataFrame) -> DataFrame:
        labelled_df = _build_examples(priced_df, lookups, observations).filter(
            F.isnotnull("breaks_even")
        )
        return labelled_df.withColumn("target", F.col("breaks_even").cast("double"))

    train_df, test_df = split_by_date(
        materialize(_get_priced_first_observations(observations, lookups)), cutoff
    )
    estimator = LogisticRegression(family="binomial", regParam=1e-3, tol=1e-3)
    _fit(train_df, prepare_examples, F.col("target"), estimator, model_dir, limits)
    scored_df = predict_break_even(prepare_examples(test_df), model_dir)
    predictions = scored_df.select(*OBSERVATION_KEY, "breaks_even", "probability")
    return record_backtest(predictions, model_dir, _compute_roc_auc)


def _compute_roc_auc(predictions: DataFrame) -> Metrics:
    """Compute the ROC AUC, which is None unless both classes are present."""
    row_count, positive_count = predictions.agg(
        F.count("*"), F.count_if("breaks_even")
    ).first()
    labelled_df = predictions.withColumn("label", F.col("breaks_even").cast("double"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    return {
        "rows": row_count,
        "area_under_roc": (
            evaluator.evaluate(labelled_df) if 0 < positive_count < row_count else None
        ),
    }


def modal_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted price of every held-out observation.

    The model takes no price column as input, so it can also score rows with a missing quote. The model
    and commodity-median baseline errors are logged and saved in ``metrics.json`` alongside the model.
    """
    tables = Tables(spark, data_dir)
    return train_price_model(
        tables.market_obs, Lookups.from_tables(tables), new_scratch_path(spark, "model")
    ).predictions


def break_even_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the break-even label and predicted probability of every held-out observation.

    A crop breaks even if its typical yield at the day's price covers its cost. The price is not an input
    to the classifier. The ROC AUC is logged and saved in ``metrics.json`` alongside the model.
    """
    tables = Tables(spark, data_dir)
    model_dir = new_scratch_path(spark, "model")
    return train_break_even_classifier(
        tables.market_obs, Lookups.from_tables(tables), model_dir
    ).predictions
