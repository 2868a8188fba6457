"""Test that the models beat their baselines on holdout weeks, with no leakage from the rows they score."""

import json
import math
from datetime import date, timedelta
from random import Random

import numpy as np
import pytest

from furrow.plans.models.backtest import DEFAULT_CUTOFF
from furrow.plans.models.crops import CHOICES, train_recommender
from furrow.plans.models.forecast import train_forecaster
from furrow.plans.models.importance import compute_feature_importance
from furrow.plans.models.prices import (
    build_model_inputs,
    predict_prices,
    train_break_even_classifier,
    train_price_model,
)
from furrow.plans.models.zones import cluster_districts
from furrow.schemas import (
    CROP_METADATA,
    MARKET_OBS,
    OBSERVATION_KEY,
    SERIES_KEY,
    SOIL_LOOKUP,
    SOIL_VALUES,
)
from furrow.sources.lookups import Lookups
from furrow.sources.tables import Tables
from tests.building import observation
from tests.comparing import run_sql, collect_sorted_tuples

KEY = list(OBSERVATION_KEY)
WEEKS = [(date(2024, 6, 2) + timedelta(weeks=week)).isoformat() for week in range(24)]


@pytest.fixture(scope="module")
def tables(spark, medium_dir):
    return Tables(spark, medium_dir)


@pytest.fixture(scope="module")
def landings(medium_dir):
    """Return the first ingested record per observation key, joined to crop metadata and computed without Spark."""
    sql = """
        SELECT *, modal_price_rs_qtl AS price FROM market_obs LEFT JOIN crop_metadata USING (commodity)
        QUALIFY row_number() OVER (PARTITION BY obs_date, district, apmc_name, commodity ORDER BY batch_id) = 1
        ORDER BY obs_date
    """
    return run_sql(medium_dir, sql).to_pandas()


def split(pdf):
    return pdf[pdf["obs_date"] < DEFAULT_CUTOFF], pdf[pdf["obs_date"] >= DEFAULT_CUTOFF]


def join_predictions(expected_pdf, predictions_df):
    """Join the expected rows to their predictions, asserting a one-to-one match."""
    joined_pdf = expected_pdf.merge(
        predictions_df.toPandas(),
        on=KEY,
        how="outer",
        validate="one_to_one",
        indicator=True,
    )
    assert set(joined_pdf["_merge"]) == {"both"}
    return joined_pdf


def make_synthetic_observations(yards: int) -> list[dict]:
    """Generate observations in which temperature is the only feature that affects price."""
    rng, rows = Random(9), []
    for yard in range(yards):
        for day in WEEKS:
            weather = {
                "temperature": rng.uniform(10, 40),
                "rainfall": rng.uniform(0, 9),
            }
            price = round(
                1000 * math.exp(0.02 * weather["temperature"] + rng.gauss(0, 0.01))
            )
            rows.append(
                observation(
                    obs_date=day,
                    price=price,
                    apmc_name=f"Yard {yard}",
                    humidity=None,
                    **weather,
                )
            )
    return rows


def test_price_model_beats_commodity_median(tables, landings, tmp_path):
    backtest = train_price_model(
        tables.market_obs, Lookups.from_tables(tables), str(tmp_path)
    )
    train_pdf, holdout_pdf = split(landings[landings["price"] > 0])
    scored_pdf = join_predictions(holdout_pdf, backtest.predictions)
    medians = (
        scored_pdf["commodity"]
        .map(train_pdf.groupby("commodity")["price"].median())
        .fillna(train_pdf["price"].median())
    )
    model_error = (
        np.log(scored_pdf["predicted_price"] / scored_pdf["price"])
        .abs()
        .mean(skipna=False)
    )
    baseline_error = np.log(medians / scored_pdf["price"]).abs().mean()

    assert (scored_pdf["actual_price"] == scored_pdf["price"]).all()
    assert model_error < 0.8 * baseline_error
    saved_metrics = json.loads((tmp_path / "metrics.json").read_text())
    assert saved_metrics == pytest.approx(
        {
            "rows": len(scored_pdf),
            "model_error": model_error,
            "baseline_error": baseline_error,
        }
    )


def test_break_even_classifier_ranks_profitable_rows_higher(tables, landings, tmp_path):
    backtest = train_break_even_classifier(
        tables.market_obs, Lookups.from_tables(tables), str(tmp_path)
    )
    eligible_pdf = landings.query(
        "price > 0 and typical_costs_rs_per_ha > 0 and average_yield_tons_per_ha > 0"
    )
    scored_pdf = join_predictions(split(eligible_pdf)[1], backtest.predictions)
    labels = (
        scored_pdf["average_yield_tons_per_ha"]
        * 10
        * scored_pdf["price"]
        / scored_pdf["typical_costs_rs_per_ha"]
        >= 1
    )
    auc = (scored_pdf["probability"].rank()[labels].mean() - (labels.sum() + 1) / 2) / (
        ~labels
    ).sum()

    assert (scored_pdf["breaks_even"] == labels).all()
    assert scored_pdf["probability"].between(0, 1).all()
    assert auc > 0.8
    assert backtest.metrics["area_under_roc"] == pytest.approx(auc, abs=0.005)


def test_forecaster_beats_previous_price_baseline(tables, landings, tmp_path):
    backtest = train_forecaster(tables.market_obs, str(tmp_path))
    priced_pdf = landings[landings["price"] > 0]
    series = priced_pdf.groupby(list(SERIES_KEY))["price"]
    scored_pdf = join_predictions(
        split(priced_pdf.assign(before=series.shift())[series.cumcount() >= 4])[1],
        backtest.predictions,
    )

    def compute_log_rmse(prediction_col):
        return math.sqrt(
            (np.log(scored_pdf[prediction_col] / scored_pdf["price"]) ** 2).mean(
                skipna=False
            )
        )

    assert (scored_pdf["previous_price"] == scored_pdf["before"]).all()
    assert compute_log_rmse("forecast_price") < 0.9 * compute_log_rmse("before")
    assert backtest.metrics["model_error"] == pytest.approx(
        compute_log_rmse("forecast_price")
    )


def test_recommender_beats_popularity_baseline(tables, landings, tmp_path):
    backtest = train_recommender(tables.market_obs, tables.soil_lookup, str(tmp_path))
    train_pdf, holdout_pdf = split(landings)
    recommendations_pdf = backtest.predictions.toPandas()
    scored_pdf = holdout_pdf.merge(
        recommendations_pdf,
        on=["district", "obs_date"],
        how="outer",
        validate="many_to_one",
    )
    hit_rate = (
        scored_pdf[list(CHOICES)].eq(scored_pdf["commodity"], axis=0).any(axis=1).mean()
    )
    baseline_hit_rate = (
        scored_pdf["commodity"]
        .isin(train_pdf["commodity"].value_counts().index[:3])
        .mean()
    )

    assert (scored_pdf[list(CHOICES)].nunique(axis=1) == 3).all()
    assert hit_rate > baseline_hit_rate + 0.05
    expected = {
        "rows": len(holdout_pdf),
        "model_hit_rate": hit_rate,
        "baseline_hit_rate": baseline_hit_rate,
    }
    assert backtest.metrics == pytest.approx(expected)


def test_zones_are_compact_and_districts_are_assigned_to_nearest_centroid(
    tables, medium_dir, tmp_path
):
    zones_df = cluster_districts(tables.market_obs, tables.soil_lookup, str(tmp_path))
    districts_pdf = zones_df.join(tables.soil_lookup, "district").toPandas()
    readings_pdf = run_sql(
        medium_dir, "SELECT district, temperature, humidity FROM market_obs"
    ).to_pandas()
    medians = readings_pdf.groupby("district").median().loc[districts_pdf["district"]]
    assert districts_pdf[
        ["median_temperature", "median_humidity"]
    ].to_numpy() == pytest.approx(medians.to_numpy())
    features = districts_pdf[[*SOIL_VALUES, "median_temperature", "median_humidity"]]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(districts_pdf["zone_no"]).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)

    assert list(centroids.index) == [0, 1, 2, 3, 4, 5]
    assert (squared_distances.argmin(axis=1) == districts_pdf["zone_no"]).all()
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.4 * (scaled_features**2).to_numpy().sum()
    )


def test_clustering_saves_model_when_all_districts_are_identical(
    spark, frame, tmp_path
):
    soil_df = frame(
        spark, SOIL_LOOKUP, [(name, "Clay", 1, 2, 3, 7.0, None) for name in "AB"]
    )
    zones_df = cluster_districts(
        frame(spark, MARKET_OBS, map(observation, "AB")), soil_df, str(tmp_path)
    )
    assert collect_sorted_tuples(zones_df, "district", "zone_no") == [
        ("A", 0),
        ("B", 0),
    ]
    assert (tmp_path / "zones/metadata").exists()


def test_holdout_labels_do_not_leak_into_classifier_or_recommender(
    spark, frame, tmp_path
):
    lookups = Lookups(
        frame(spark, SOIL_LOOKUP, []),
        frame(spark, CROP_METADATA, [("Onion", None, None, 16_000, 1.0, None)]),
    )

    def make_observations_df(**holdout_overrides):
        return frame(
            spark,
            MARKET_OBS,
            [
                row | holdout_overrides if row["obs_date"] >= DEFAULT_CUTOFF else row
                for row in make_synthetic_observations(3)
            ],
        )

    def predict_probabilities(price):
        backtest = train_break_even_classifier(
            make_observations_df(modal_price_rs_qtl=price),
            lookups,
            str(tmp_path / str(price)),
        )
        return [
            row[-1]
            for row in collect_sorted_tuples(backtest.predictions, *KEY, "probability")
        ]

    assert predict_probabilities(1) == pytest.approx(predict_probabilities(10**6))
    recommendations_df = train_recommender(
        make_observations_df(commodity="Teff"), lookups.soil, str(tmp_path / "crops")
    ).predictions
    assert set(collect_sorted_tuples(recommendations_df, *CHOICES)) == {
        ("Onion", None, None)
    }


def test_holdout_prices_do_not_leak_into_price_model(spark, frame, odd_dir, tmp_path):
    lookups = Lookups.from_tables(Tables(spark, odd_dir))
    rows = make_synthetic_observations(yards=3)
    edge_cases = [
        observation(
            "Unseen",
            "Unseen",
            WEEKS[-1],
            arrival_quantity_qtl=None,
            temperature=math.nan,
            rainfall=math.inf,
        ),
        observation(
            "Birch", "Yam", "not a date", arrival_quantity_qtl=2**62, humidity=-math.inf
        ),
    ]
    train_rows = [row for row in rows if row["obs_date"] < DEFAULT_CUTOFF]
    holdout_rows = [
        row for row in rows if row["obs_date"] >= DEFAULT_CUTOFF
    ] + edge_cases

    inflated_rows = [
        {**row, "modal_price_rs_qtl": 10 * row["modal_price_rs_qtl"]}
        for row in holdout_rows
    ]
    backtest = train_price_model(
        frame(spark, MARKET_OBS, train_rows + inflated_rows),
        lookups,
        str(tmp_path / "all"),
    )
    train_price_model(
        frame(spark, MARKET_OBS, train_rows), lookups, str(tmp_path / "earlier")
    )
    unlabeled_df = frame(
        spark, MARKET_OBS, [{**row, "modal_price_rs_qtl": None} for row in holdout_rows]
    )
    reference_df = predict_prices(
        build_model_inputs(unlabeled_df, lookups), str(tmp_path / "earlier")
    )

    expected_prices = [
        row[-1] for row in collect_sorted_tuples(reference_df, *KEY, "predicted_price")
    ]
    assert all(0 < price < math.inf for price in expected_prices)
    assert [
        row[-1]
        for row in collect_sorted_tuples(backtest.predictions, *KEY, "predicted_price")
    ] == pytest.approx(expected_prices)


def test_forecast_uses_only_earlier_dates(spark, frame, tmp_path):
    rows = [
        observation(
            apmc_name=yard,
            obs_date=day,
            price=last_price if day == WEEKS[-1] else 1000 + 7 * week,
        )
        for yard, last_price in (("Twin 1", 10), ("Twin 2", 99_999))
        for week, day in enumerate(WEEKS)
    ]
    forecasts_df = train_forecaster(
        frame(spark, MARKET_OBS, rows), str(tmp_path)
    ).predictions
    first_forecast, second_forecast = collect_sorted_tuples(
        forecasts_df.where(forecasts_df.obs_date == WEEKS[-1]), "forecast_price"
    )
    assert first_forecast == second_forecast


def test_forecast_falls_back_to_recent_median_without_training_rows(
    spark, frame, tmp_path
):
    rows = [
        observation(obs_date=day, price=price)
        for day, price in zip(WEEKS[-5:], [100, 9000, 400, 1, 777])
    ]
    forecasts_df = train_forecaster(
        frame(spark, MARKET_OBS, rows), str(tmp_path)
    ).predictions
    assert collect_sorted_tuples(
        forecasts_df, "actual_price", "previous_price", "forecast_price"
    ) == [pytest.approx((777, 1, 200))]


def test_feature_importance_identifies_predictive_feature(spark, frame, odd_dir):
    observations_df = frame(
        spark,
        MARKET_OBS,
        [*make_synthetic_observations(yards=20), observation(commodity="Rare")],
    )
    report = compute_feature_importance(
        observations_df, Lookups.from_tables(Tables(spark, odd_dir))
    ).collect()
    onion_importance = {row.feature: row for row in report if row.commodity == "Onion"}

    assert [
        feature for feature, row in onion_importance.items() if row.drop_loss > 0.1
    ] == ["temperature"]
    assert (
        onion_importance["temperature"].rank_no,
        onion_importance["temperature"].earns_place,
    ) == (1, True)
    assert onion_importance["temperature"].effect_per_stddev == pytest.approx(
        0.02 * 30 / math.sqrt(12), rel=0.1
    )
    assert (onion_importance["N"].shuffle_loss, onion_importance["N"].earns_place) == (
        0,
        False,
    )
    assert {
        (row.rank_no, row.earns_place) for row in report if row.commodity == "Rare"
    } == {(None, None)}
