"""Registry of queries by name. Each query takes a session and an input table directory, and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from furrow.plans import weekly
from furrow.plans.dataset import builds, cleansed, labels, object_store, transform
from furrow.plans.ingest import (
    collect,
    history,
    ledger_upkeep,
    lookups,
    pages,
    upsert,
    weather,
)
from furrow.plans.market import (
    heat,
    integration,
    price_index,
    profitability,
    relationships,
    rollups,
    series,
    sketches,
    snapshots,
)
from furrow.plans.models import crops, forecast, importance, prices, zones
from furrow.plans.quality import (
    blind_spots,
    cleansing,
    completeness,
    feeds,
    names,
    outliers,
    price_bands,
    profile,
    repairs,
    scraped_history,
    soil_gaps,
)
from furrow.streaming import daily, dataset, enrichment, ingest, outages, yard_prices

Query = Callable[[SparkSession, str], DataFrame]

SECTIONS: dict[str, tuple[Query, ...]] = {
    "Ingest": (
        weekly.weekly_run,
        weekly.weekly_cleansed_run,
        lookups.lookup_refresh,
        collect.pending_keys,
        collect.ingest_batch,
        collect.ingest_scraped_batch,
        collect.ingest_resume,
        collect.ingest_lost_keys,
        pages.page_latest_quote,
        pages.page_table_rows,
        weather.weather_parse,
        weather.weather_latest_by_district,
        weather.quotes_with_weather,
        history.legacy_conform,
        history.raw_batch_landing,
        history.observation_dedup,
        upsert.observation_upsert,
        ledger_upkeep.ledger_merge,
        ledger_upkeep.ledger_reconciliation,
    ),
    "Dataset": (
        transform.ml_ready_dataset,
        builds.ml_ready_backfill,
        builds.ml_ready_history,
        cleansed.ml_ready_cleansed,
        builds.analyst_flat_export,
        transform.analyst_workbook_export,
        object_store.object_store_publish,
        labels.label_dictionary,
        labels.encode_with_saved_labels,
        labels.label_dictionary_extend,
        labels.label_code_drift,
    ),
    "Data quality": (
        completeness.weekly_quality_gate,
        completeness.grid_coverage,
        cleansing.observation_validation,
        repairs.observation_repairs,
        cleansing.weather_imputation,
        names.lookup_miss_report,
        soil_gaps.soil_lookup_proposals,
        names.name_standardization,
        outliers.price_outliers,
        price_bands.robust_price_bands,
        profile.feature_profile,
        feeds.weather_feed_health,
        feeds.fallback_weather_recovery,
        feeds.scrape_outcome_report,
        feeds.quote_delay_report,
        blind_spots.quote_revision_report,
        blind_spots.main_yard_coverage,
        scraped_history.scrape_position_audit,
        scraped_history.ingest_overlap_report,
    ),
    "Markets": (
        snapshots.latest_price_per_key,
        snapshots.weekly_change_set,
        snapshots.best_markets,
        rollups.price_rollup,
        rollups.seasonal_price_index,
        profitability.crop_profitability_ranking,
        profitability.soil_crop_performance,
        series.price_trend_windows,
        series.price_series_gap_fill,
        series.price_smoothing_forecast,
        price_index.price_index_adjusted,
        integration.integrated_market_groups,
        relationships.arrival_price_elasticity,
        relationships.feature_price_correlation,
        heat.heat_stress_spells,
        sketches.approx_price_quantiles,
        sketches.approx_market_coverage,
        sketches.approx_busiest_pairs,
    ),
    "Models": (
        prices.modal_price_model,
        prices.break_even_classifier,
        forecast.price_forecast_model,
        crops.crop_recommendation_model,
        zones.agro_climatic_zones,
        importance.price_driver_importance,
    ),
    "Streams": (
        ingest.stream_ledger_ingest,
        ingest.stream_dedup_ingest,
        dataset.stream_ml_ready,
        yard_prices.stream_price_board,
        yard_prices.stream_price_jump_alerts,
        daily.stream_daily_prices,
        daily.stream_weather_daily,
        enrichment.stream_quote_weather_join,
        outages.stream_feed_outages,
    ),
}

QUERIES: dict[str, Query] = {
    query.__name__: query for section in SECTIONS.values() for query in section
}
