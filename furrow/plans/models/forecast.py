"""A global autoregressive model, shared by all yards, that forecasts the next price in each series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.functions.numbers import clamp
from furrow.operators.layout import repartition_by_keys
from furrow.plans.models.backtest import (
    DEFAULT_CUTOFF,
    Backtest,
    Metrics,
    record_backtest,
    split_by_date,
)
from furrow.plans.models.limits import TrainingLimits
from furrow.plans.models.tabular import (
    fit_scaled_pipeline,
    build_ridge_regression,
    save_and_reload,
)
from furrow.plans.observations import PRICE, first_landings, filter_valid_prices
from furrow.schemas import OBSERVATION_KEY, SERIES_KEY
from furrow.sources.tables import Tables
from furrow.workspace import materialize, new_scratch_path, scratch_scope

_LAG_COLUMNS = ("lag_1", "lag_2", "lag_3", "lag_4")
_FEATURES = (*_LAG_COLUMNS, "long_run")


def _with_lag_features(prices: DataFrame, max_deviation: float) -> DataFrame:
    """Build lag features for rows with at least four preceding rows. Expects one row per series and date.

    ``anchor`` is the median log price of the four lags, which is robust to a single data entry error. The
    features and ``label`` are clipped deviations from it, so commodities at any price level share one model.
    """
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("obs_date")
    history_cols = {
        **{
            name: F.lag("log_price", offset).over(series_window)
            for offset, name in enumerate(_LAG_COLUMNS, 1)
        },
        "long_run": F.avg("log_price").over(
            series_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "previous_price": F.lag(PRICE).over(series_window),
    }
    lag_median = (
        sum(map(F.col, _LAG_COLUMNS))
        - F.greatest(*_LAG_COLUMNS)
        - F.least(*_LAG_COLUMNS)
    ) / (len(_LAG_COLUMNS) - 2)

    def clip_deviation(name: str) -> Column:
        return clamp(F.col(name) - F.col("anchor"), -max_deviation, max_deviation)

    return (
        repartition_by_keys(prices, *SERIES_KEY)
        .withColumn("log_price", F.log(PRICE))
        .withColumns(history_cols)
        .filter(F.isnotnull(_LAG_COLUMNS[-1]))
        .withColumn("anchor", lag_median)
        .select(
            *OBSERVATION_KEY,
            F.col(PRICE).alias("actual_price"),
            "previous_price",
            "anchor",
            *(clip_deviation(name).alias(name) for name in _FEATURES),
            clip_deviation("log_price").alias("label"),
        )
    )


@scratch_scope()
def train_forecaster(
    observations: DataFrame,
    model_dir: str,
    cutoff: str = DEFAULT_CUTOFF,
    limits: TrainingLimits = TrainingLimits(),
) -> Backtest:
    """Fit on the rows before ``cutoff``, and forecast each later row one step ahead."""
    examples = materialize(
        _with_lag_features(
            filter_valid_prices(first_landings(observations)), limits.price_move
        )
    )
    train_df, test_df = split_by_date(examples, cutoff)
    model = fit_scaled_pipeline(
        train_df, _FEATURES, build_ridge_regression(), limits.standard_score
    )
    scored_df = save_and_reload(model, f"{model_dir}/regression").transform(test_df)
    forecast = F.exp(F.col("anchor") + F.col("prediction")).alias("forecast_price")
    return record_backtest(
        scored_df.select(*OBSERVATION_KEY, "actual_price", "previous_price", forecast),
        model_dir,
        _compute_forecast_errors,
    )


def _compute_forecast_errors(forecasts: DataFrame) -> Metrics:
    """Compute the root mean squared log error of the model and of a naive previous-price baseline."""

    def rmsle(prediction_col: str) -> Column:
        return F.sqrt(F.avg(F.log(F.col(prediction_col) / F.col("actual_price")) ** 2))

    errors = forecasts.agg(
        F.count("*").alias("rows"),
        rmsle("forecast_price").alias("model_error"),
        rmsle("previous_price").alias("baseline_error"),
    )
    return errors.first().asDict()


def price_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest one-step-ahead price forecasts for every yard's series.

    Each held-out observation with four prior observations is forecast from those lags and the series'
    historical mean. The model and ``previous_price`` baseline errors are saved in ``metrics.json``.
    """
    return train_forecaster(
        Tables(spark, data_dir).market_obs, new_scratch_path(spark, "model")
    ).predictions
