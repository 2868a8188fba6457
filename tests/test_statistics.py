"""Check reports that cannot be expressed in SQL against brute-force implementations and error bounds."""

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from random import Random

import numpy as np
import pytest

from furrow.operators.linear_systems import conjugate_gradient
from furrow.plans.market.integration import group_markets
from furrow.plans.market.price_index import fit_price_index
from furrow.plans.market.sketches import (
    estimate_coverage,
    estimate_quantiles,
    find_frequent_pairs,
    save_coverage_summaries,
)
from furrow.plans.quality.names import get_lookup_names, build_name_mapping
from furrow.plans.quality.price_bands import find_price_bands
from furrow.schemas import EXTRACTION_LOG, MARKET_OBS, TARGET_DISTRICTS
from furrow.sources.lookups import Lookups
from furrow.sources.tables import Tables
from tests.building import observation
from tests.comparing import collect_sorted_tuples

WEEKS = [(date(2024, 1, 7) + timedelta(weeks=week)).isoformat() for week in range(41)]


def least_squares_index(rows: list[dict]) -> dict[str, float]:
    """Fit the index using a design matrix with a dummy variable for each yard and each date except the first."""
    yards = sorted({row["apmc_name"] for row in rows})
    base_date, *later_dates = sorted({row["obs_date"] for row in rows})
    design = [
        [row["obs_date"] == day for day in later_dates]
        + [row["apmc_name"] == yard for yard in yards]
        for row in rows
    ]
    effects, *_ = np.linalg.lstsq(
        np.array(design, float), np.log([row["modal_price_rs_qtl"] for row in rows])
    )
    return {base_date: 100.0, **dict(zip(later_dates, 100 * np.exp(effects)))}


@pytest.mark.parametrize("rows_per_shard", [20, 200_000])
def test_price_index_matches_least_squares_solution(spark, frame, rows_per_shard):
    rng = Random(5)
    # Each yard reports for three weeks, so distant dates are connected only through a long chain of yards.
    connected_rows = [
        observation(
            obs_date=day,
            price=rng.randrange(500, 5000),
            apmc_name=f"Yard {yard}",
            batch_id=str(batch),
        )
        for yard in range(30)
        for day in WEEKS[yard : yard + 3]
        for batch in range(rng.randrange(1, 4))
    ]
    disconnected_rows = [
        observation(obs_date=day, apmc_name="Island") for day in WEEKS[-2:]
    ]
    edge_case_rows = [
        observation(commodity="Teff"),
        observation(price=0),
        observation(price=None),
    ]
    index_df = fit_price_index(
        frame(spark, MARKET_OBS, connected_rows + disconnected_rows + edge_case_rows),
        rows_per_shard,
    )

    *onion_rows, teff_row = collect_sorted_tuples(
        index_df, "commodity", "obs_date", "yard_count", "price_index"
    )
    assert teff_row == ("Teff", "2024-06-02", 1, 100.0)
    assert [yard_count for _, _, yard_count, _ in onion_rows] == [
        1,
        2,
        *[3] * 28,
        2,
        1,
        1,
        1,
    ]
    expected = {
        day: pytest.approx(value, rel=1e-9)
        for day, value in least_squares_index(connected_rows).items()
    }
    assert {day: value for _, day, _, value in onion_rows} == {
        **expected,
        **dict.fromkeys(WEEKS[-2:]),
    }


def test_price_index_matches_least_squares_when_dates_exceed_task_limit(spark, frame):
    rng = Random(9)

    def make_observations(commodity, days):
        return [
            observation(
                "Alder",
                commodity,
                day,
                rng.randrange(500, 5000),
                apmc_name=f"Yard {yard}",
                batch_id=batch,
            )
            for yard in range(12)
            for day in days[yard % len(days) :][:3]
            for batch in "ab"[: rng.randrange(1, 3)]
        ]

    connected_groups = {
        name: make_observations(name, WEEKS[:weeks])
        for name, weeks in {"Onion": 5, "Rice": 3, "Teff": 2}.items()
    }
    disconnected_rows = [
        observation(obs_date=day, apmc_name="Island") for day in WEEKS[-2:]
    ]
    rows = [
        row
        for group in (*connected_groups.values(), disconnected_rows)
        for row in group
    ]
    index = collect_sorted_tuples(
        fit_price_index(frame(spark, MARKET_OBS, rows), dates_per_task=2)
    )

    expected = {("Onion", day): None for day in WEEKS[-2:]}
    for name, group in connected_groups.items():
        expected |= {
            (name, day): pytest.approx(value, rel=1e-9)
            for day, value in least_squares_index(group).items()
        }
    yard_counts = Counter(
        key[:2]
        for key in {
            (row["commodity"], row["obs_date"], row["apmc_name"]) for row in rows
        }
    )
    assert index == [
        (*key, yard_counts[key], expected[key]) for key in sorted(expected)
    ]


def test_price_index_over_thousands_of_chained_dates(spark, frame):
    """Each yard links only two consecutive dates, so the index is the cumulative product of the yards' price ratios."""
    days = np.datetime_as_string(np.datetime64("2010-01-01") + np.arange(3000)).tolist()
    prices = np.random.default_rng(1).integers(900, 1100, (len(days) - 1, 2))
    rows = [
        observation(
            obs_date=days[yard + offset], price=int(price), apmc_name=f"Yard {yard}"
        )
        for (yard, offset), price in np.ndenumerate(prices)
    ]
    index = collect_sorted_tuples(
        fit_price_index(frame(spark, MARKET_OBS, rows), rows_per_shard=2000),
        "obs_date",
        "price_index",
    )
    assert [value for _, value in index] == pytest.approx(
        100 * np.cumprod([1, *prices[:, 1] / prices[:, 0]]), rel=1e-8
    )


@pytest.mark.parametrize("factor", [0.0, math.nan])
def test_stalled_solver_raises(spark, frame, factor):
    equations_df = frame(
        spark,
        "system int, unknown int, target double, scale double",
        [(1, 1, 1.0, 1.0)],
    )
    with pytest.raises(ArithmeticError, match="stalled"):
        conjugate_gradient(
            equations_df,
            ["system"],
            "unknown",
            lambda df: df.withColumn("product", df.value * factor),
        )


@pytest.mark.parametrize("block_size", [3, 1024])
def test_markets_are_grouped_into_connected_components(spark, frame, block_size):
    def make_price_series(district, degrees, weeks=WEEKS):
        """Build a sinusoidal series. Log returns of two series correlate as the cosine of their phase difference."""
        log_returns = [
            0.1 * math.cos(week * math.pi / 2 + math.radians(degrees))
            for week in range(len(weeks))
        ]
        prices = 1e6 * np.exp(np.cumsum(log_returns))
        return [
            observation(district, obs_date=day, price=round(price))
            for day, price in zip(weeks, prices)
        ]

    phases = {
        "E": 0,
        "C": 40,
        "B": 80,
        "D": 120,
        "F": 160,
        "Y": 240,
        "X": 280,
        "Abroad": 0,
    }
    rows = [
        row
        for district, degrees in phases.items()
        for row in make_price_series(district, degrees)
    ]
    rows += make_price_series("Brief", 0, WEEKS[:12]) + [
        observation("Flat", obs_date=day) for day in WEEKS
    ]
    district_states = [
        (name, "South" if name == "Abroad" else "North")
        for name in (*phases, "Brief", "Flat")
    ]

    districts_df = frame(spark, TARGET_DISTRICTS, district_states)
    groups_df = group_markets(
        frame(spark, MARKET_OBS, rows), districts_df, block_size=block_size
    )
    assert collect_sorted_tuples(
        groups_df, "group_district", "group_size", "district"
    ) == [
        ("Abroad", 1, "Abroad"),
        *(("B", 5, district) for district in "BCDEF"),
        ("Brief", 1, "Brief"),
        ("Flat", 1, "Flat"),
        *(("X", 2, district) for district in "XY"),
    ]


def sigma_clipped_bounds(prices: list[int]) -> tuple:
    retained = prices
    while True:
        mean, threshold = statistics.fmean(retained), (
            3 * statistics.stdev(retained) if len(retained) > 1 else 0
        )
        inliers = [price for price in retained if abs(price - mean) <= threshold]
        if inliers == retained:
            return len(prices), len(retained), mean, mean - threshold, mean + threshold
        retained = inliers


@pytest.mark.parametrize(
    ("session", "prices_per_task"),
    [("spark", 1000), ("spark_at_scale", 10), ("spark", 1)],
)
def test_price_bands_match_reference_sigma_clipping(
    request, frame, session, prices_per_task
):
    rng = Random(6)
    groups = {
        "constant": [700] * 5,
        "layered": [rng.randrange(4990, 5010) for _ in range(200)] + [1, 5400, 10**7],
        "on the edge": [100] * 17 + [97, 103],
        "single": [9],
    }
    rows = [
        observation(commodity=name, price=price)
        for name, prices in groups.items()
        for price in [*prices, 0, None]
    ]
    observations_df = frame(
        request.getfixturevalue(session),
        MARKET_OBS,
        [*rows, observation(obs_date="2024-06")],
    )
    bands = collect_sorted_tuples(
        find_price_bands(observations_df, prices_per_task).drop("obs_month")
    )
    assert bands == [
        pytest.approx((name, *sigma_clipped_bounds(prices)))
        for name, prices in groups.items()
    ]


def test_misspelled_names_map_to_lookup_names(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    mapping_rows = build_name_mapping(
        tables.market_obs, get_lookup_names(Lookups.from_tables(tables))
    ).collect()
    matches = {
        (row.field, row.raw_name): (
            row.match_type,
            row.standard_name,
            row.candidate_count,
        )
        for row in mapping_rows
    }
    assert matches["district", "Alder"] == ("exact", "Alder", 1)
    assert matches["district", " Alder  "] == ("normalized", "Alder", 1)
    assert matches["district", "Allder"] == ("one_edit", "Alder", 1)
    assert matches["district", "Birc"] == ("one_edit", None, 2)
    assert matches["commodity", "Teff"] == ("unmatched", None, 0)
    assert sum(row.row_count for row in mapping_rows) == 2 * tables.market_obs.count()


def test_quantiles_are_observed_prices_within_one_percent_rank_error(
    either_session, frame
):
    rng = Random(7)
    samples = [
        ("Onion", rng.choice(WEEKS[:8]), round(rng.lognormvariate(9, 2)) + 1)
        for _ in range(40_000)
    ]
    samples += [("Teff", WEEKS[0], 2**62 + 1)]
    rows = [observation("Alder", *sample) for sample in samples] + [
        observation(price=0),
        observation(obs_date="soon"),
    ]
    prices = defaultdict(list)
    for commodity, obs_date, price in samples:
        prices[commodity, obs_date[:7]].append(price)
        prices[commodity, "all"].append(price)

    estimates = collect_sorted_tuples(
        estimate_quantiles(frame(either_session, MARKET_OBS, rows).repartition(5))
    )
    assert [row[:2] for row in estimates] == sorted(prices)
    for commodity, period, row_count, *quantiles in estimates:
        sorted_prices = sorted(prices[commodity, period])
        assert row_count == len(sorted_prices)
        for probability, price in zip(
            (0.05, 0.25, 0.5, 0.75, 0.95), quantiles, strict=True
        ):
            assert price in sorted_prices
            assert bisect_left(sorted_prices, price) <= (probability + 0.01) * row_count
            assert (
                bisect_right(sorted_prices, price) >= (probability - 0.01) * row_count
            )


def test_coverage_counts_distinct_values_across_months(spark, frame, tmp_path):
    rng = Random(8)
    days = ["2023-12-31", "2024-01-07", "2024-01-14", "2024-02-04"]
    keys = {
        (rng.choice(days), f"d{rng.randrange(5000)}", *rng.choices("abc", k=2))
        for _ in range(50_000)
    }
    save_coverage_summaries(
        frame(spark, EXTRACTION_LOG, [*keys, ("2024-13-01", "d", "a", "a")]),
        str(tmp_path),
    )

    estimates = collect_sorted_tuples(estimate_coverage(spark, str(tmp_path)))
    assert [row[0] for row in estimates] == [
        "2023",
        "2023-12",
        "2024",
        "2024-01",
        "2024-02",
        "all",
    ]
    for period, row_count, *distinct_counts in estimates:
        period_keys = [
            key for key in keys if period == "all" or key[0].startswith(period)
        ]
        assert row_count == len(period_keys)
        assert distinct_counts == pytest.approx(
            [len({key[1:end] for key in period_keys}) for end in (2, 3, 4)], rel=0.05
        )


def test_finds_frequent_pairs_when_cardinality_exceeds_sketch_capacity(spark, frame):
    heavy_hitters = {
        ("Alder", "Onion"): 20_000,
        ("1:a", ":b"): 121,
        ("1:a:", "b"): 130,
        ("", "🌾"): 125,
        ("🌾", ""): 140,
    }
    counts = Counter(
        {
            **heavy_hitters,
            ("Nearly", "Onion"): 59,
            **{(f"d{i}", "Teff"): 1 for i in range(39_425)},
        }
    )
    df = frame(
        spark, "district string, commodity string", counts.elements()
    ).repartition(3)

    frequent_pairs = collect_sorted_tuples(find_frequent_pairs(df))
    assert {
        (district, commodity) for district, commodity, _, _ in frequent_pairs
    } == set(heavy_hitters)
    for district, commodity, estimate, total in frequent_pairs:
        assert total == counts.total() == 60_000
        assert abs(estimate - counts[district, commodity]) <= 0.001 * total
