"""Test report queries on small synthetic datasets against hand-computed results for ties, boundaries and nulls."""

import math
from datetime import date, datetime

import pytest

from furrow.catalog import QUERIES
from furrow.schemas import SOIL_LOOKUP
from tests.building import (
    observation,
    build_price_table_html,
    make_quote,
    make_weather_response,
    write_tables,
)
from tests.comparing import collect_sorted_tuples


@pytest.fixture
def report(spark, tmp_path_factory):
    def run_report(name, *columns, **tables):
        rows = collect_sorted_tuples(
            QUERIES[name](spark, write_tables(tmp_path_factory.mktemp(name), **tables)),
            *columns,
        )
        return [
            tuple(
                pytest.approx(value) if isinstance(value, float) else value
                for value in row
            )
            for row in rows
        ]

    return run_report


def make_yard_observations(prices, **overrides):
    return [
        observation(price=price, apmc_name=f"Yard {index}", **overrides)
        for index, price in enumerate(prices)
    ]


def make_dated_observations(prices, **overrides):
    return [
        observation(obs_date=f"2024-{day}", price=price, **overrides)
        for day, price in prices.items()
    ]


def test_outliers_exceed_five_mads_in_groups_of_at_least_five(report):
    rows = [
        *make_yard_observations([89, 90, 98, 100, 100, 102, 102, 110, 0, None]),
        *make_yard_observations([10, 11, 12, 13, 14, 500], commodity="Even"),
        *make_yard_observations([10, 11, 12, 500], commodity="Few") * 2,
        *make_yard_observations([7, 7, 7, 7, 500], commodity="Flat"),
    ]
    actual = report(
        "price_outliers",
        "commodity",
        "modal_price_rs_qtl",
        "median_price",
        "mad",
        "score",
        market_obs=rows,
    )
    assert actual == [("Even", 500, 12.5, 1.5, 325), ("Onion", 89, 100, 2, -5.5)]


def test_best_markets_break_ties_by_name_and_average_the_whole_group(report):
    prices = {"alder": 300, "Birch": 300, "Cedar": 900, "Elm": 100, "Stateless": 999}
    rows = [observation(district, price=price) for district, price in prices.items()]
    rows += [
        observation("Cedar", price=100, batch_id="9"),
        observation("Birch", price=0, batch_id="9"),
    ]
    district_states = [
        (district, None if district == "Stateless" else "North") for district in prices
    ]
    columns = ("rank_no", "district", "yard_count", "premium_ratio")
    actual = report(
        "best_markets", *columns, market_obs=rows, target_districts=district_states
    )
    assert actual == [(1, "Birch", 4, 1.5), (2, "alder", 4, 1.5), (3, "Cedar", 4, 0.5)]


def test_trend_windows_use_27_day_lookback(report):
    rows = make_dated_observations(
        {"06-01": 100, "06-15": 0, "06-28": 200, "06-29": 50, "06-31": 999}
    )
    assert [row[3:] for row in report("price_trend_windows", market_obs=rows)] == [
        ("2024-06-01", 100, None, None, None, 1, 100, 100, 100),
        ("2024-06-28", 200, 100, 27, 2, 2, 150, 100, 200),
        ("2024-06-29", 50, 200, 1, 0.25, 2, 125, 50, 200),
    ]


def test_gap_fill_interpolates_linearly_over_weeks_starting_on_sunday(report):
    rows = make_dated_observations({"06-02": 70}) * 2 + make_dated_observations(
        {"06-08": 160, "06-23": 400, "07-07": None}
    )
    assert [row[2:] for row in report("price_series_gap_fill", market_obs=rows)] == [
        (date(2024, 6, 2), 3, 100, False),
        (date(2024, 6, 9), 0, 200, True),
        (date(2024, 6, 16), 0, 300, True),
        (date(2024, 6, 23), 1, 400, False),
    ]


def test_smoothing_updates_once_per_valid_price(report):
    # The levels are 100, 150 and 127.5, and the trends 0, 5 and 2.25.
    rows = make_dated_observations(
        {"01-07": 100, "01-14": 200, "03-03": -1, "09-01": 100}
    ) + make_dated_observations({"01-07": 7}, commodity="Teff")
    assert [row[2:] for row in report("price_smoothing_forecast", market_obs=rows)] == [
        ("Onion", "2024-09-01", 3, 127.5, 129.75),
        ("Teff", "2024-01-07", 1, 7, 7),
    ]


def test_rollup_distinguishes_null_state_from_grand_total(report):
    rows = [observation(price=100)] * 2 + [
        observation("Birch", price=400),
        observation(arrival_quantity_qtl=0),
    ]
    actual = report(
        "price_rollup", market_obs=rows, target_districts=[("Alder", "North")]
    )
    assert [(row[0], *row[3:]) for row in actual] == [
        ("all", None, None, 3, 300, 100, 400, 200),
        ("district", None, "Birch", 1, 100, 400, 400, 400),
        ("district", "North", "Alder", 2, 200, 100, 100, 100),
        ("state", None, None, 1, 100, 400, 400, 400),
        ("state", "North", None, 2, 200, 100, 100, 100),
    ]


def test_seasonal_indexes_aggregate_across_years_and_average_100(report):
    rows = [
        observation(obs_date=day, price=price)
        for day, price in (("2023-01-01", 50), ("2024-01-31", 150))
    ]
    rows += make_dated_observations({"02-01": 300}, arrival_quantity_qtl=-5)
    rows += make_dated_observations(
        {"02-01": 9}, commodity="Teff", arrival_quantity_qtl=None
    )
    assert report(
        "seasonal_price_index",
        market_obs=rows,
        crop_metadata=[{"commodity": "Onion", "season": "Rabi"}],
    ) == [
        ("Onion", 1, "Rabi", 2, 100, 50, 1),
        ("Onion", 2, "Rabi", 1, 300, 150, 0),
        ("Teff", 2, None, 1, 9, 100, None),
    ]


def test_week_without_valid_readings_ends_heat_spell(report):
    # At 100% humidity, the heat stress index equals the temperature in Fahrenheit.
    temperatures = {
        "06-08": 30,
        "06-09": 60,
        "06-10": 10,
        "06-16": 60.5,
        "06-17": math.nan,
        "06-23": 26.7,
        "06-30": 26.6,
    }
    rows = [
        observation(obs_date=f"2024-{day}", temperature=value, humidity=100)
        for day, value in temperatures.items()
    ]
    assert report("heat_stress_spells", market_obs=rows) == [
        ("Alder", date(2024, 6, 2), date(2024, 6, 9), 2, 140),
        ("Alder", date(2024, 6, 23), date(2024, 6, 23), 1, 80.06),
    ]


def test_elasticity_uses_only_within_series_variation(report):
    trades = [
        ("A", 1, 80),
        ("A", 4, 40),
        ("B", 100, 900),
        ("B", 400, 900),
        ("B", 0, 1),
        ("C", 5, 10),
        ("C", 5, 99),
    ]
    rows = [
        observation(
            apmc_name=yard,
            arrival_quantity_qtl=quantity,
            price=price,
            batch_id=str(index),
        )
        for index, (yard, quantity, price) in enumerate(trades)
    ]
    assert report("arrival_price_elasticity", market_obs=rows) == [
        ("Onion", 2, 4, -0.25)
    ]


def test_correlation_requires_three_rows_and_nonzero_variance(report):
    samples = [(1, 10, 50, 2.0), (3, 20, 60, 1.0), (2, 30, math.nan, None)]
    rows = [
        observation(
            price=price,
            temperature=temperature,
            humidity=humidity,
            rainfall=rainfall,
            batch_id=str(price),
        )
        for price, temperature, humidity, rainfall in samples
    ]
    actual = report(
        "feature_price_correlation",
        market_obs=rows,
        soil_lookup=[{"district": "Alder", "n": 5}],
    )
    stats_by_feature = {feature: stats for _, feature, *stats in actual}
    expected = {
        "temperature": [3, 0.5],
        "rainfall": [3, -0.5],
        "humidity": [2, None],
        "N": [3, None],
        "P": [0, None],
    }
    assert len(stats_by_feature) == 10
    assert {feature: stats_by_feature[feature] for feature in expected} == expected


def test_grid_coverage_includes_leading_and_trailing_gaps(report):
    rows = make_dated_observations(
        {"01-07": None, "01-21": 5}
    ) + make_dated_observations(
        {"01-07": 5, "01-14": 0, "01-28": None}, district="Birch"
    )
    targets = {
        "target_districts": [(name, None) for name in ("Alder", "Birch", "Cedar")],
        "target_commodities": [("Onion",)],
    }
    assert [
        row[2:] for row in report("grid_coverage", market_obs=rows * 2, **targets)
    ] == [
        (2, 1, 3, "2024-01-21", 2),
        (3, 1, 3, "2024-01-07", 3),
        (0, 0, 4, None, 4),
    ]


def test_quality_gate_fails_for_empty_week(report):
    rows = [
        *make_dated_observations({"06-01": 5, "06-02": 0}, batch_id="20240602_000000"),
        *make_dated_observations(
            {"06-02": None, "02-30": 5}, batch_id="20240608_235959"
        ),
        *make_dated_observations({"06-16": 5}),
        observation(batch_id="20241301_000000"),
    ]
    assert report("weekly_quality_gate", market_obs=rows) == [
        (date(2024, 6, 2), 2, 4, 3, 2, 1, True),
        (date(2024, 6, 9), 0, 0, 0, 0, 0, False),
        (date(2024, 6, 16), 1, 1, 1, 0, 0, True),
    ]


def test_label_code_drift_skips_batches_missing_the_label(report):
    districts_by_batch = {"1": "aB", "2": "aaB", "3": "B", "4": "aaB"}
    rows = [
        observation(name, batch_id=batch_id)
        for batch_id, names in districts_by_batch.items()
        for name in names
    ]
    assert report("label_code_drift", market_obs=rows) == [
        ("commodity", "Onion", 4, 0, 0, 0, 0),
        ("district", "B", 4, 0, 1, 1, 3),
        ("district", "a", 3, 0, 1, 0, 1),
    ]


def test_quote_delay_uses_earliest_quote_per_key(report):
    arrival_times = {
        "Alder": ["20T23:59", "25"],
        "Birch": ["19", "21T00:00"],
        "Cedar": ["24"],
        "Elm": ["24"],
        None: ["20"],
    }
    arrivals = [
        (district, time) for district, times in arrival_times.items() for time in times
    ]
    quotes = [
        make_quote(
            index, f"2024-12-{time}", district=district, quote_date=date(2024, 12, 20)
        )
        for index, (district, time) in enumerate(arrivals)
    ]
    assert report("quote_delay_report", market_quotes=quotes) == [
        (0, 1, 3, 0.75),
        (1, 1, 2, 0.5),
        (4, 2, 0, 0),
    ]


def test_reordered_columns_are_misparsed_only_if_prices_differ(report):
    reordered_headers = (
        "Market",
        "Variety",
        "Grade",
        "Min Price",
        "Max Price",
        "Modal Price",
        "Arrivals",
    )
    pages = [
        build_price_table_html(["Main", "Red", "Fair", "2,000", "1,500", "2,500", "9"]),
        build_price_table_html(
            ["Main", "Red", "Fair", "1,500", "2,500", "2,000", "9"],
            headers=reordered_headers,
        ),
        build_price_table_html(
            ["Main", "Red", "Fair", "700", "700", "700", "9"], headers=reordered_headers
        ),
    ]
    rows = [
        (index, datetime(2024, 12, 29), "Alder", "Onion", page)
        for index, page in enumerate(pages)
    ]
    assert report("scrape_position_audit", portal_pages=rows * 2) == [
        (date(2024, 12, 29), "Onion", 3, 2, 1, 0.75)
    ]


def test_ingest_overlap_compares_only_shared_keys(report):
    current_rows = make_dated_observations(
        {"01-07": 1000, "01-14": 1000, "01-21": 1000, "01-28": 5}
    )
    raw_prices = {"01-07": "1,000", "01-14": "4,000", "01-21": "NR", "02-04": "9"}
    legacy_rows = make_dated_observations(
        raw_prices, arrival_quantity_qtl=None, temperature_c=31.5
    )
    assert report(
        "ingest_overlap_report", market_obs=current_rows, legacy_obs=legacy_rows
    ) == [("Onion", 3, 2, 1, 2, math.log(2), 1.5)]


def test_recovery_reports_every_district_ingested_with_fallback_weather(report):
    tables = {
        "target_districts": [
            (name, None) for name in ("Alder", "Birch", "Cedar", "Elm")
        ],
        "target_commodities": [("Onion",)],
        "weather_responses": [
            make_weather_response(1, "2024-12-29T08:00"),
            make_weather_response(2, "2024-12-29T08:00", 21, "Birch"),
            make_weather_response(3, "2024-12-29T08:00", 22, "Birch", status_code=429),
            make_weather_response(
                4,
                "2024-12-29T08:00",
                district="Cedar",
                feed="legacy",
                payload='{"current":{"temp_c":23}}',
            ),
            make_weather_response(
                5, "2024-12-29T08:00", district="No target", status_code=500
            ),
        ],
    }
    actual = report(
        "fallback_weather_recovery", "district", "cause", "temperature", **tables
    )
    assert actual == [
        ("Birch", "rate_limited", 21),
        ("Cedar", "not_called", 23),
        ("Elm", "not_called", None),
    ]
    ingested_rows = report("ingest_batch", "district", "is_fallback", **tables)
    assert [district for district, is_fallback in ingested_rows if is_fallback] == [
        row[0] for row in actual
    ]


def test_main_yard_coverage_ignores_misspelled_districts(report):
    rows = [
        observation(),
        observation("ALDER", apmc_name="Alder-Market-Yard", obs_date="2024-06-09"),
    ]
    actual = report(
        "main_yard_coverage",
        "district",
        "dates_missed",
        market_obs=rows,
        target_districts=[("Alder", None)],
    )
    assert actual == [("Alder", 0)]


def test_soil_proposals_can_be_appended_to_the_lookup(report):
    soil_rows = [
        ("Alder", "Sand", 1, 10, None, 6.0, "Surplus"),
        ("Birch", "Clay", 2, 20, None, 7.5, ""),
    ]
    district_states = [
        ("Alder", "North"),
        ("Birch", "North"),
        ("Cedar", "North"),
        ("Elm", None),
    ]
    proposals = [("Cedar", "Clay", 2, 15, None, 6.75, "Surplus"), ("Elm", *[None] * 6)]
    assert (
        report(
            "soil_lookup_proposals",
            *SOIL_LOOKUP.names,
            soil_lookup=soil_rows,
            target_districts=district_states,
        )
        == proposals
    )
    assert len(report("lookup_refresh", soil_lookup=soil_rows + proposals)) == 4
    assert (
        report(
            "soil_lookup_proposals",
            soil_lookup=soil_rows + proposals,
            target_districts=district_states,
        )
        == []
    )


def test_weekly_cleansed_run_normalizes_names_repairs_prices_and_imputes_from_history(
    report,
):
    timestamp = "2024-12-29T08:00"
    actual = report(
        "weekly_cleansed_run",
        *(
            "District",
            "Modal_Price_Rs_Qtl",
            "temperature",
            "District_Encoded",
            "Soil_Type_Encoded",
        ),
        target_districts=[
            (name, None) for name in ("Alder", "Birch", "Cedar", "Unpriced")
        ],
        target_commodities=[("Onion",)],
        soil_lookup=[{"district": "Birch", "soil_type": "Clay"}],
        market_obs=[
            *make_dated_observations({"12-15": 9}, district="Birch", temperature=10.0)
            * 2,
            *make_dated_observations(
                {"12-15": 9}, district="Birch", temperature=40.0, apmc_name="East"
            ),
            *make_dated_observations({"12-22": -1}, district="Birch", temperature=5.0),
        ],
        market_quotes=[
            make_quote(
                1, timestamp, 2100, " ALDER", "Onon", apmc_name="Alder-Market-Yard"
            ),
            make_quote(
                2,
                timestamp,
                22000,
                "Birch",
                min_price_rs_qtl=2000,
                max_price_rs_qtl=2500,
            ),
            make_quote(3, timestamp, 2300, "Cedar"),
            make_quote(4, timestamp, 2400, None),
        ],
        weather_responses=[make_weather_response(1, timestamp, 31)],
    )
    assert actual == [
        ("Alder", 2100, 31, 1, 1),
        ("Birch", 2200, 20, 0, 0),
        ("Cedar", 2300, 25, 2, 1),
    ]
