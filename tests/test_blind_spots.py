"""Tests for the quote revision and main yard reports against hand-computed results."""

import pytest

from furrow.plans.quality.blind_spots import compare_main_yards, measure_revisions
from furrow.schemas import MARKET_OBS, MARKET_QUOTES
from tests.building import observation, make_quote
from tests.comparing import collect_sorted_tuples


def test_revision_is_counted_only_when_last_price_differs_from_first(spark, frame):
    quotes = [
        *[make_quote(9, "2024-12-20T08:00", 1000)] * 2,
        make_quote(2, "2024-12-20T09:00", 1250),
        make_quote(3, "2024-12-20T10:00", None),
        make_quote(4, "2024-12-20T08:00", 500, "Birch"),
        make_quote(5, "2024-12-20T08:00", 5000, "Birch"),
        make_quote(6, "2024-12-20T20:00", 500, "Birch"),
        make_quote(7, "2024-12-20T08:00", commodity="Teff"),
        make_quote(8, "2024-12-20T08:00", commodity=None),
    ]
    report_df = measure_revisions(frame(spark, MARKET_QUOTES, quotes))
    assert collect_sorted_tuples(report_df) == [
        ("Onion", 2, 1, 1, 0.25, 3600),
        ("Teff", 1, 0, 0, None, None),
    ]


def test_main_yard_is_compared_with_weighted_price_of_other_yards(spark, frame):
    rows = [
        observation(price=1),
        *[observation(price=3000, batch_id="20240609_000000")] * 2,
        observation(price=1000, apmc_name="East", arrival_quantity_qtl=300),
        observation(price=3000, apmc_name="West"),
        observation(price=9000, apmc_name="Idle", arrival_quantity_qtl=0),
        observation(obs_date="2024-06-09", apmc_name="East", arrival_quantity_qtl=500),
        observation("Birch"),
    ]
    districts_df = frame(spark, "district string", [("Alder",), ("Birch",)])
    assert collect_sorted_tuples(
        compare_main_yards(frame(spark, MARKET_OBS, rows), districts_df)
    ) == [
        ("Alder", "Onion", 2, 1, 1, 0.1, pytest.approx(2)),
        ("Birch", "Onion", 1, 0, 0, 1.0, None),
    ]
