"""Small input tables that cover a wide range of edge cases and data quality issues.

All names, response bodies and pages are synthetic, and many are intentionally malformed. The data is
skewed: one district holds over a third of the rows, and one observation is duplicated hundreds of times.
"""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from random import Random

from furrow.schemas import MEASURES, OBSERVATION_KEY
from tests.building import (
    PAGE_HEADERS,
    RUN_DATE,
    observation,
    build_price_table_html,
    make_quote,
    make_weather_response,
)

NAN, INFINITY = math.nan, math.inf

DISTRICTS = ["Alder", "Birch", 'Çedar, "Old"', "झोर", "Elm\nEnd"]
MISSPELT_DISTRICTS = [
    "alder",
    " Alder  ",
    "Allder",
    "Birc",
    "",
    "  ",
    "\U0001f33e",
    "Ａ",
]
COMMODITIES = ["Onion", "Rye & Oats", "Teff"]
RARE_COMMODITIES = ["ONION", "Kale", "Leek", "Yam", ""]

_WEEKS = [
    date(2023, 12, 17),
    date(2023, 12, 25),
    *(date(2024, 7, 14) + timedelta(weeks=week) for week in range(16)),
]
_BAD_DATES = ["2024-02-30", "2024-1-07", " 2024-08-04", "2024-08-04T00", "", "0"]
_BAD_BATCH_IDS = ["", "0-manual/fix:1", "20240230_000000"]

_RAW_NUMBER_STRINGS = [
    "3,480",
    "1,02,500",
    "3,480.50",
    " 3480 ",
    "-2.5",
    "NR",
    "-",
    "Rs 3480",
    "3480-3630",
    "",
    "1e3",
    "३४८०",
]

_PRIMARY_BODIES = [
    '{"main":{"temp":24.45,"humidity":58},"rain":{"1h":0.25}}',
    '{"main":{"temp":"-3.15","humidity":"61"},"rain":null}',
    '\n {"other":{"main":{"temp":99}},\n  "main":{"temp":2.15e1,"humidity":40},"rain":7}',
    '{"main":{"temp":24}}',
    '{"main":{"temp":24,"humidity":true}}',
    '{"main":{"temp":"warm","humidity":50}}',
    '{"Main":{"temp":24,"humidity":50}}',
]
_LEGACY_BODIES = [
    '{"current":{"temp_c":31.05,"humidity":70,"precip_mm":1.5}}',
    '{"current":{"temp_c":[1]}}',
    "{}",
]
_NON_OBJECTS = ['{"main":{"temp":24,"hum', "", "[]", "<html>busy</html>", "{} {}", None]


def generate_edge_case_tables() -> dict[str, list]:
    """Return deterministic rows for every input table, keyed by table name."""
    rng = Random(7)
    observations = _generate_observations(rng)
    return {
        "market_obs": _add_duplicates(rng, observations) + observations[40:41] * 200,
        "legacy_obs": _add_duplicates(rng, _generate_legacy_observations(rng)),
        "extraction_log": _generate_extraction_log(rng, observations),
        "market_quotes": _add_duplicates(rng, _generate_quotes(rng)),
        "weather_responses": _add_duplicates(rng, _generate_responses(rng)),
        "portal_pages": _add_duplicates(rng, _generate_pages(rng)),
        "soil_lookup": [
            ("Alder", "Clay", 250, 40, 300, 7.2, "Balanced"),
            ("Birch", "clay", 180, 0, 0, NAN, ""),
            ("Birck", "Sand", 10, 20, 30, 6.0, " padded\r\n"),
            (DISTRICTS[2], "", None, 35, 280, 6.5, None),
            (DISTRICTS[3], None, 200, 42, 320, None, 'a "b", \\c'),
        ],
        "crop_metadata": [
            ("Onion", "Rabi", "Medium", 45000, 2.0, "High"),
            ("Rye & Oats", "Rabi", "", 30000, 3.5, None),
            ("Kale", None, "Low", 0, NAN, "Low"),
            ("Leek", "Kharif", "Low", None, None, "High"),
            ("Yam", "Kharif", None, 100, INFINITY, ""),
        ],
        "target_districts": [(name, "North") for name in DISTRICTS[:4]]
        + [(DISTRICTS[4], None), ("Silent", "")],
        "target_commodities": [(name,) for name in (*COMMODITIES, "Unsold")],
    }


def _add_duplicates(rng: Random, rows: list) -> list:
    rows_with_duplicates = rows + rng.sample(rows, len(rows) // 10)
    rng.shuffle(rows_with_duplicates)
    return rows_with_duplicates


def _maybe_edge_case(rng: Random, default, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.15 else default


def _random_timestamp(rng: Random) -> str:
    """Return an ISO timestamp on or shortly before the run date, drawn from a small set so ties are common."""
    days_back = rng.choice([0, 0, 0, 1, 2, 3, 6])
    midnight = datetime.combine(
        RUN_DATE - timedelta(days=days_back), datetime.min.time()
    )
    return (
        midnight
        + timedelta(
            hours=3 * rng.randrange(8), microseconds=_maybe_edge_case(rng, 0, 1, -1)
        )
    ).isoformat()


def _generate_observations(rng: Random) -> list[dict]:
    def make_random_observation(
        district: str, commodity: str, obs_date: str, price: int, **overrides
    ) -> dict:
        measures = {
            "arrival_quantity_qtl": _maybe_edge_case(
                rng, rng.randrange(1, 900), None, 0, -5
            ),
            "min_price_rs_qtl": _maybe_edge_case(rng, price - 200, None, 0, 9 * price),
            "max_price_rs_qtl": _maybe_edge_case(rng, price + 200, None, price - 1),
            "temperature": _maybe_edge_case(
                rng, rng.randrange(150, 340) / 10, None, NAN, INFINITY, 301.5, -50.0
            ),
            "humidity": _maybe_edge_case(
                rng, float(rng.randrange(20, 100)), None, NAN, 140.0, 100.0
            ),
            "rainfall": _maybe_edge_case(rng, rng.randrange(50) / 10, None, NAN, -1.0),
        }
        return observation(
            district, commodity, obs_date, price, **{**measures, **overrides}
        )

    rows = []
    for week in map(date.isoformat, _WEEKS):
        base_price = rng.randrange(1500, 3000)
        for commodity in COMMODITIES:
            rows += [
                make_random_observation(
                    name, commodity, week, base_price + rng.randrange(60)
                )
                for name in DISTRICTS[:3]
            ]
            rows += [
                make_random_observation(
                    name, commodity, week, rng.randrange(1500, 3000)
                )
                for name in DISTRICTS[3:]
            ]
        rows += [
            make_random_observation(
                "Alder", "Onion", week, base_price + yard, apmc_name=f"Yard {yard}"
            )
            for yard in range(12)
        ]
        for _ in range(8):
            pair_key = rng.choice(DISTRICTS[3:] + MISSPELT_DISTRICTS), rng.choice(
                COMMODITIES + RARE_COMMODITIES
            )
            modal_price = rng.choice(
                [base_price, base_price, 10 * base_price, None, 0, -1]
            )
            rows.append(
                make_random_observation(
                    *pair_key, week, base_price, modal_price_rs_qtl=modal_price
                )
            )
    for row in rng.sample(rows, 40):
        batch_id = rng.choice(
            [rows[-1]["batch_id"], "20240901_120000", *_BAD_BATCH_IDS]
        )
        rows.append(
            make_random_observation(
                row["district"],
                row["commodity"],
                row["obs_date"],
                2222,
                batch_id=batch_id,
            )
        )
    rows += [
        make_random_observation(
            "Alder", "Onion", bad_date, 1800, batch_id="20240804_000000"
        )
        for bad_date in _BAD_DATES
    ]
    return list(
        {
            tuple(row[name] for name in ("batch_id", *OBSERVATION_KEY)): row
            for row in rows
        }.values()
    )


def _generate_legacy_observations(rng: Random) -> list[dict]:
    return [
        {
            **observation(district, commodity, obs_date, batch_id=batch_id),
            "modal_price_rs_qtl": rng.choice([*_RAW_NUMBER_STRINGS, None]),
            "arrival_quantity_qtl": rng.choice([*_RAW_NUMBER_STRINGS, None]),
            "temperature_c": _maybe_edge_case(rng, 21.5, None, NAN),
            "humidity_pct": 55.0,
            "rainfall_mm": _maybe_edge_case(rng, 0.4, None, NAN),
        }
        for obs_date, batch_id in [
            ("2023-12-10", "20231210_000000"),
            ("2023-12-17", "20231217_000000"),
            ("2023-12-25", "20231224_235959"),
        ]
        for district in DISTRICTS
        for commodity in COMMODITIES
    ]


def _generate_extraction_log(rng: Random, observations: list[dict]) -> list[tuple]:
    keys = {
        tuple(row[name] for name in OBSERVATION_KEY)
        for row in observations
        if rng.random() < 0.8
    }
    orphaned_keys = [
        ("2024-12-29", "Alder", "Yard 1", "Teff"),
        ("2024-12-29", "Alder", "Yard 2", "Teff"),
        ("2024-12-29", "Birch", "Birch-Market-Yard", "Onion"),
        ("2024-12-29", "alder", "alder-Market-Yard", "Onion"),
        ("2024-12-28", "Alder", "Alder-Market-Yard", "Onion"),
    ]
    return sorted(keys) + orphaned_keys


def _generate_quotes(rng: Random) -> list[dict]:
    rows = []
    for quote_id in range(-5, 400):
        district = _maybe_edge_case(
            rng, rng.choice(["Alder", "Alder", *DISTRICTS]), None, "alder", ""
        )
        row = make_quote(
            quote_id,
            _random_timestamp(rng),
            district=district,
            commodity=rng.choice(COMMODITIES),
        )
        row.update(
            {
                name: _maybe_edge_case(
                    rng, rng.choice([1500, 1600, 2000, 2500]), None, 0, -1
                )
                for name in MEASURES
            }
        )
        shifted_dates = (
            row["quote_date"] - timedelta(days=days) for days in (1, 3, 4, -1, -365)
        )
        row["quote_date"] = _maybe_edge_case(
            rng, row["quote_date"], None, _WEEKS[-1], *shifted_dates
        )
        row["apmc_name"] = _maybe_edge_case(rng, row["apmc_name"], None, "Yard 1")
        row["commodity"] = _maybe_edge_case(rng, row["commodity"], None, "ONION")
        rows.append(row)
    return rows


def _generate_responses(rng: Random) -> list[dict]:
    rows = []
    for response_id in range(300):
        feed = _maybe_edge_case(rng, rng.choice(["primary", "legacy"]), "Primary")
        bodies = _PRIMARY_BODIES if feed == "primary" else _LEGACY_BODIES
        overrides = {
            "feed": feed,
            "status_code": rng.choice([200] * 6 + [429, 500, None]),
            "payload": _maybe_edge_case(rng, rng.choice(bodies), *_NON_OBJECTS),
        }
        district = rng.choice(["Alder", "Alder", "alder", *DISTRICTS[:4]])
        rows.append(
            make_weather_response(
                response_id, _random_timestamp(rng), district=district, **overrides
            )
        )
    return rows


def _generate_pages(rng: Random) -> list[tuple]:
    def make_cells() -> list[str]:
        return [
            "<b>Main</b>&nbsp;\n Yard",
            "Red &amp; White",
            "",
            *rng.choices(_RAW_NUMBER_STRINGS[:7], k=4),
        ]

    def make_page_html() -> str | None:
        reordered_headers = (
            *PAGE_HEADERS[:3],
            "MIN  PRICE",
            "Max Price",
            "modal price",
            "Arrivals",
        )
        return rng.choice(
            [
                build_price_table_html(
                    make_cells(), make_cells(), make_cells()[:6], make_cells()
                ),
                build_price_table_html(make_cells(), headers=reordered_headers)
                + build_price_table_html(make_cells()),
                build_price_table_html(make_cells(), headers=PAGE_HEADERS[:3]).replace(
                    "<td>", '<TD class="x">'
                ),
                build_price_table_html(make_cells()).replace(
                    "</table>", "<tfoot><tr><td>Total</td></tr></tfoot></table>"
                ),
                "<p>No Data Available means: try again</p>"
                + build_price_table_html(make_cells()),
                "<H3 id=a>Sorry: No Data Available</H3>"
                + build_price_table_html(make_cells()),
                build_price_table_html(["Closed today"], make_cells()),
                build_price_table_html(),
                "<p>Access denied</p>",
                "",
                None,
            ]
        )

    def make_capture_metadata() -> tuple:
        return (
            datetime.fromisoformat(_random_timestamp(rng)),
            rng.choice(DISTRICTS),
            rng.choice(COMMODITIES),
        )

    return [
        (capture_id, *make_capture_metadata(), make_page_html())
        for capture_id in range(150)
    ]
