"""Tests for catalog queries on sample tables, edge-case tables (using large-input plans) and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from furrow.catalog import QUERIES
from furrow.schemas import OBSERVATION_KEY, PAIR_KEY
from furrow.specs import has_spec, load_spec
from tests.comparing import assert_same_rows, run_sql

# Maps each setting to its Spark session fixture and data directory fixture.
SETTINGS = {
    "sample": ("spark", "small_dir"),
    "odd_at_scale": ("spark_at_scale", "odd_dir"),
    "empty": ("spark", "empty_dir"),
}

# Key columns of queries that cannot be expressed in SQL. Their results are checked in other test modules.
KEYS = {
    "ml_ready_cleansed": ("Date", "District", "APMC_Name", "Commodity"),
    "weekly_cleansed_run": ("Date", "District", "APMC_Name", "Commodity"),
    "name_standardization": ("field", "raw_name"),
    "robust_price_bands": ("commodity", "obs_month"),
    "price_index_adjusted": ("commodity", "obs_date"),
    "approx_price_quantiles": ("commodity", "period_key"),
    "approx_market_coverage": ("period_key",),
    "approx_busiest_pairs": PAIR_KEY,
    "modal_price_model": OBSERVATION_KEY,
    "break_even_classifier": OBSERVATION_KEY,
    "price_forecast_model": OBSERVATION_KEY,
    "crop_recommendation_model": ("district", "obs_date"),
    "agro_climatic_zones": ("district",),
    "price_driver_importance": ("commodity", "feature"),
    "stream_dedup_ingest": ("quote_date", *PAIR_KEY),
}


@pytest.fixture(scope="module")
def running(request):
    """Submit the selected queries to a thread pool, since a single query on small tables leaves most cores idle."""

    def run_query(name, session, data_dir):
        return QUERIES[name](session, data_dir).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "running" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["setting"]): pool.submit(
            run_query,
            case["name"],
            *map(request.getfixturevalue, SETTINGS[case["setting"]]),
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if has_spec(name)])
@pytest.mark.parametrize("setting", SETTINGS)
def test_query_matches_sql_spec(request, running, name, setting):
    data_dir = request.getfixturevalue(SETTINGS[setting][1])
    assert_same_rows(
        running[name, setting].result(), run_sql(data_dir, load_spec(name))
    )


def test_readme_documents_every_query():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [name for name in QUERIES if f"`{name}`" not in readme] == []
