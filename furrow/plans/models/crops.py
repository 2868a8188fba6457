"""Crop recommendations based on the commodities traded under the most similar soil and weather conditions.

The standardized conditions are binned into grids from fine to coarse. The model is a lookup table of the
most traded commodities in each cell that meets a minimum row count. Recommendations come from the finest
such cell, falling back to coarser cells to fill the remaining slots. This amounts to a nearest-neighbour
vote that takes one aggregation to train and one join to score.
"""

from __future__ import annotations

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators.joins import join_lookup
from furrow.operators.layout import repartition_by_keys, short_tasks
from furrow.operators.picking import top_per_key
from furrow.plans.models.backtest import (
    DEFAULT_CUTOFF,
    Backtest,
    Metrics,
    record_backtest,
    split_by_date,
)
from furrow.plans.models.limits import TrainingLimits
from furrow.plans.models.tabular import FeatureScaler, scaled
from furrow.plans.observations import first_landings, nullify_invalid_weather
from furrow.schemas import SOIL_VALUES, WEATHER
from furrow.sources.tables import Tables
from furrow.workspace import materialize, new_scratch_path, scratch_scope

CHOICES = ("first_choice", "second_choice", "third_choice")

_DISTRICT_DAY_KEY = ("district", "obs_date")
_CONDITIONS = (*SOIL_VALUES, *WEATHER)
# Each grid's (soil, weather) cell widths, in standard deviations. None ignores that feature group.
# Widths are powers of two, so that every cell is fully contained in one cell of each coarser grid.
_GRIDS = ((0.25, 2.0), (0.25, None), (1.0, 2.0), (2.0, None), (None, 2.0), (None, None))
_TOP_CROPS_SCHEMA = "grid int, cell array<long>, commodities array<string>"


def _bin_conditions(df: DataFrame, model_dir: str) -> DataFrame:
    """Standardize each condition and replace it with the lower edge of its cell in the finest grid."""
    soil_width, weather_width = _GRIDS[0]
    widths = {
        **dict.fromkeys(SOIL_VALUES, soil_width),
        **dict.fromkeys(WEATHER, weather_width),
    }
    lower_edges = {
        name: F.floor(F.col(scaled(name)) / width) * width
        for name, width in widths.items()
    }
    return (
        SQLTransformer.load(f"{model_dir}/scaling")
        .transform(df)
        .withColumns(lower_edges)
    )


def _explode_grid_cells() -> Column:
    """Return a generator column that emits a row's ``cell`` in each ``grid``."""

    def build_cell_key(soil_width: float | None, weather_width: float | None) -> Column:
        feature_groups = ((SOIL_VALUES, soil_width), (WEATHER, weather_width))
        bin_indices = [
            F.floor(F.col(name) / width)
            for names, width in feature_groups
            if width
            for name in names
        ]
        return F.array(*bin_indices).cast("array<long>")

    return F.posexplode(F.array(*(build_cell_key(*widths) for widths in _GRIDS))).alias(
        "grid", "cell"
    )


def _fit(train_df: DataFrame, model_dir: str, limits: TrainingLimits) -> None:
    FeatureScaler.fit(train_df, _CONDITIONS).transformer(limits.standard_score).save(
        f"{model_dir}/scaling"
    )
    votes = (
        _bin_conditions(train_df, model_dir)
        .groupBy(*_CONDITIONS, "commodity")
        .count()
        .select(_explode_grid_cells(), "commodity", "count")
        .groupBy("grid", "cell", "commodity")
        .agg(F.sum("count").alias("votes"))
    )
    is_eligible = (F.col("rows") >= limits.rows_per_cell) | (F.size("cell") == 0)
    eligible_cells = (
        votes.groupBy("grid", "cell")
        .agg(F.sum("votes").alias("rows"))
        .filter(is_eligible)
    )
    top_crops = (
        top_per_key(
            votes, ["grid", "cell"], [F.desc("votes"), "commodity"], len(CHOICES)
        )
        .groupBy("grid", "cell")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank_no", "commodity")))[
                "commodity"
            ].alias("commodities")
        )
    )
    top_crops.join(eligible_cells, ["grid", "cell"], "left_semi").write.parquet(
        f"{model_dir}/favourites"
    )


def _read_top_crops(spark: SparkSession, model_dir: str) -> DataFrame:
    return spark.read.schema(_TOP_CROPS_SCHEMA).parquet(f"{model_dir}/favourites")


def suggest_crops(conditions: DataFrame, model_dir: str) -> DataFrame:
    """Recommend three distinct commodities, in rank order, from the soil and weather of each district and date."""
    # Repartition while the rows are narrow, before each expands to one row per grid with an array of commodities.
    repartitioned = repartition_by_keys(conditions, *_DISTRICT_DAY_KEY)
    cells = _bin_conditions(repartitioned, model_dir).select(
        *_DISTRICT_DAY_KEY, _explode_grid_cells()
    )
    candidates = F.when(F.isnotnull("commodities"), F.struct("grid", "commodities"))
    ranked = F.array_distinct(
        F.flatten(F.sort_array(F.collect_list(candidates))["commodities"])
    )
    return (
        join_lookup(
            cells, _read_top_crops(conditions.sparkSession, model_dir), ["grid", "cell"]
        )
        .groupBy(*_DISTRICT_DAY_KEY)
        .agg(ranked.alias("ranked"))
        .select(
            *_DISTRICT_DAY_KEY,
            *(
                F.get("ranked", rank).alias(choice)
                for rank, choice in enumerate(CHOICES)
            ),
        )
    )


@scratch_scope()
def train_recommender(
    observations: DataFrame,
    soil: DataFrame,
    model_dir: str,
    cutoff: str = DEFAULT_CUTOFF,
    limits: TrainingLimits = TrainingLimits(),
) -> Backtest:
    """Train on the rows before ``cutoff`` and recommend crops for every held-out district and date."""
    with short_tasks(observations):
        cleaned = nullify_invalid_weather(first_landings(observations))
        enriched = join_lookup(cleaned, soil, ["district"], skewed_like=observations)
        train_df, test_df = split_by_date(
            materialize(enriched.select(*_DISTRICT_DAY_KEY, "commodity", *_CONDITIONS)),
            cutoff,
        )
        _fit(train_df, model_dir, limits)

        daily_conditions = test_df.groupBy(*_DISTRICT_DAY_KEY, *SOIL_VALUES).agg(
            *(F.avg(name).alias(name) for name in WEATHER)
        )
        return record_backtest(
            suggest_crops(daily_conditions, model_dir),
            model_dir,
            lambda predictions: _compute_hit_rates(predictions, test_df, model_dir),
        )


def _compute_hit_rates(
    predictions: DataFrame, test_df: DataFrame, model_dir: str
) -> Metrics:
    """Compute the fraction of test rows whose commodity was recommended, for the model and a popularity baseline."""
    baseline = (
        _read_top_crops(test_df.sparkSession, model_dir)
        .filter(F.size("cell") == 0)
        .select("commodities")
    )

    def hit_rate(choices: Column | str) -> Column:
        return F.avg(
            F.array_contains(choices, F.col("commodity")).eqNullSafe(True).cast("int")
        )

    rates = (
        join_lookup(test_df, predictions, _DISTRICT_DAY_KEY)
        .withColumn("overall", baseline.scalar())
        .agg(
            F.count("*").alias("rows"),
            hit_rate(F.array(*CHOICES)).alias("model_hit_rate"),
            hit_rate("overall").alias("baseline_hit_rate"),
        )
    )
    return rates.first().asDict()


def crop_recommendation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three crops for every held-out district and date.

    The features are the district's soil and the day's mean weather; the district name is not a feature.
    The model's hit rate is saved to ``metrics.json``, along with that of a baseline that always recommends
    the three most traded crops.
    """
    tables = Tables(spark, data_dir)
    return train_recommender(
        tables.market_obs, tables.soil_lookup, new_scratch_path(spark, "model")
    ).predictions
