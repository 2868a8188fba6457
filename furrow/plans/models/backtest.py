"""Time-based train/test splitting and persistence of backtest results."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow import storage

log = logging.getLogger(__name__)

# Default first date of the held-out test set.
DEFAULT_CUTOFF = "2024-10-01"

Metrics = dict[str, float | None]


@dataclass(frozen=True)
class Backtest:
    predictions: DataFrame
    metrics: Metrics


def split_by_date(examples: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Split into a training set (``obs_date < cutoff``) and a test set (``obs_date >= cutoff``)."""
    is_training = F.col("obs_date") < cutoff
    return examples.filter(is_training), examples.filter(~is_training)


def record_backtest(
    predictions: DataFrame, model_dir: str, evaluate: Callable[[DataFrame], Metrics]
) -> Backtest:
    """Write the predictions to ``model_dir``, evaluate the saved rows, then write and log the metrics."""
    spark = predictions.sparkSession
    predictions.write.parquet(f"{model_dir}/predictions")
    saved_predictions = spark.read.schema(predictions.schema).parquet(
        f"{model_dir}/predictions"
    )
    metrics = evaluate(saved_predictions)
    storage.write_text(
        spark, f"{model_dir}/metrics.json", json.dumps(metrics, indent=1)
    )
    log.info("held-out metrics of %s: %s", model_dir, metrics)
    return Backtest(saved_predictions, metrics)
