"""Test parsing of weather payloads and portal pages. All inputs are synthetic, and many are deliberately malformed."""

from datetime import datetime

from furrow.plans.ingest.pages import PageLayout, parse_all_quotes, parse_latest_quotes
from furrow.plans.ingest.weather import get_latest_weather, parse_responses
from furrow.schemas import PORTAL_PAGES, WEATHER, WEATHER_RESPONSES
from tests.building import build_price_table_html, make_weather_response
from tests.comparing import get_physical_plan, collect_sorted_tuples

FALLBACK = (25.0, 50.0, 0.0)
MALFORMED = ("malformed", *FALLBACK)
CELLS = ["Main", "Red", "Fair", "2,100", "1,900", "2,400.5", "35"]


def collect_parsed_responses(spark, frame, overrides):
    responses_df = frame(
        spark,
        WEATHER_RESPONSES,
        [
            make_weather_response(index, "2024-12-29", **fields)
            for index, fields in enumerate(overrides)
        ],
    )
    return [
        row[1:]
        for row in collect_sorted_tuples(
            parse_responses(responses_df), "response_id", "outcome", *WEATHER
        )
    ]


def make_portal_pages_df(spark, frame, pages):
    rows = [
        (index, datetime(2024, 12, 29), "Alder", "Onion", page)
        for index, page in enumerate(pages)
    ]
    return frame(spark, PORTAL_PAGES, rows)


def test_status_code_takes_precedence_over_payload(spark, frame):
    outcomes = {
        None: "no_response",
        429: "rate_limited",
        500: "http_error",
        201: "http_error",
    }
    overrides = [{"status_code": code} for code in outcomes]
    assert collect_parsed_responses(spark, frame, overrides) == [
        (outcome, *FALLBACK) for outcome in outcomes.values()
    ]


def test_parses_primary_feed_payloads(spark, frame):
    expected = {
        '{"main":{"temp":24.31,"humidity":58},"rain":{"1h":0.4}}': (
            "ok",
            24.31,
            58.0,
            0.4,
        ),
        ' {"main":{"temp":"-1.5","humidity":5E1},"rain":[{"1h":3}]}\n': (
            "ok",
            -1.5,
            50.0,
            0.0,
        ),
        '{"main":{"temp":1,"humidity":2},"rain":{"1h":null}}': ("ok", 1.0, 2.0, 0.0),
        '{"m\\u0061in":{"temp":1,"humidity":2},"note":"'
        + "x" * 50_000
        + '"}': ("ok", 1.0, 2.0, 0.0),
        '{"id":1,"id":2,"main":{"temp":1e-9,"humidity":0.00000001}}': (
            "ok",
            1e-9,
            1e-8,
            0.0,
        ),
        '{"main":{"temp":1,"humidity":2,"pressure":1,"pressure":1}}': (
            "ok",
            1.0,
            2.0,
            0.0,
        ),
        '{"main":{"temp":1,"humidity":2},"current":{"a":1,"a":2}}': (
            "ok",
            1.0,
            2.0,
            0.0,
        ),
        '{"main":{"temp":1,"humidity":2,"temp":3}}': ("ok", 3.0, 2.0, 0.0),
        '{"rain":"none","current":[1,{}],"main":{"temp":1,"humidity":2}}': (
            "ok",
            1.0,
            2.0,
            0.0,
        ),
        '{"main":{"temp":1,"humidity":2},"rain":""}': ("ok", 1.0, 2.0, 0.0),
        '{"main":{"temp":1,"humidity":2},"rain":[1,}': MALFORMED,
        '{"main":{"temp":1,"humidity":2},"rain":{"1h":{"a":1}}}': MALFORMED,
        '{"main":{"temp":1,"humidity":2}}],"parts":[{"main":{"temp":7,"humidity":2}}': MALFORMED,
        '{"main":{"temp":null,"humidity":58}}': MALFORMED,
        '{"main":{"temp":"NaN","humidity":58}}': MALFORMED,
        '{"main":{"temp":1,"humidity":2},"unused":[1,}': MALFORMED,
        '{"main":{"temp":1,"humidity":2}}]}': MALFORMED,
        '{"MAIN":{"temp":1,"humidity":2}}': MALFORMED,
        '{"list":{"main":{"temp":1,"humidity":2}}}': MALFORMED,
        '{"main":{"temp":"1e1","humidity":2}}': MALFORMED,
        '{"main":{"temp":NaN,"humidity":2}}': MALFORMED,
        '{"main":{"temp":1,"humidity":2},"rain":{"1h":false}}': MALFORMED,
        '{"main":{"temp":1,"humidity":2},}': MALFORMED,
        "{'main':{'temp':1,'humidity':2}}": MALFORMED,
        '{"main":{"temp":1,"humidity":2}': MALFORMED,
        '{"main":{"temp":1,"humidity":2}} tail': MALFORMED,
        '{"main":{"temp":1,"humidity":2}},{}': MALFORMED,
        '{"main":{"temp":1,"humidity":2}}]': MALFORMED,
        '[{"main":{"temp":1,"humidity":2}}]': MALFORMED,
        "": MALFORMED,
        None: MALFORMED,
    }
    assert collect_parsed_responses(
        spark, frame, [{"payload": payload} for payload in expected]
    ) == list(expected.values())


def test_payloads_are_parsed_without_python_udfs(spark, frame):
    assert "Python" not in get_physical_plan(
        parse_responses(
            frame(spark, WEATHER_RESPONSES, [make_weather_response(1, "2024-12-29")])
        )
    )


def test_legacy_feed_uses_defaults_for_missing_measurements(spark, frame):
    expected = {
        '{"current":{"temp_c":24.3,"humidity":58,"precip_mm":0.4}}': (
            "ok",
            24.3,
            58.0,
            0.4,
        ),
        '{"current":{"humidity":"70"}}': ("ok", 25.0, 70.0, 0.0),
        '{"current":3}': ("ok", *FALLBACK),
        '{"current":{"temp_c":{}}}': MALFORMED,
        "null": MALFORMED,
    }
    assert collect_parsed_responses(
        spark, frame, [{"feed": "legacy", "payload": payload} for payload in expected]
    ) == list(expected.values())


def test_latest_weather_uses_last_valid_reading_with_decimal_rounding(spark, frame):
    responses = [
        make_weather_response(1, "2024-12-29T08:00", 10),
        make_weather_response(2, "2024-12-29T08:00", 24.45),
        make_weather_response(3, "2024-12-29T09:00", 11, status_code=429),
        make_weather_response(4, "2024-12-29T08:00", -1.15, "Birch"),
        make_weather_response(
            5, "2024-12-29T08:00", "24.44999999999999999999", "Cedar"
        ),
    ]
    districts_df = frame(
        spark, "district string", [("Alder",), ("Birch",), ("Cedar",), ("Silent",)]
    )
    weather_df = get_latest_weather(
        districts_df, frame(spark, WEATHER_RESPONSES, responses)
    )
    assert collect_sorted_tuples(
        weather_df, "district", "response_id", "temperature", "is_fallback"
    ) == [
        ("Alder", 2, 24.5, False),
        ("Birch", 4, -1.2, False),
        ("Cedar", 5, 24.4, False),
        ("Silent", None, 25.0, True),
    ]


def test_each_page_gets_first_matching_status(spark, frame):
    expected = {
        None: ("error", None, None),
        "<h3><b>No Data</b> Available</h3>"
        + build_price_table_html(CELLS): ("no_data", None, None),
        "<p>No Data Available</p><h3>no data available</h3>": ("no_table", None, None),
        "<table></table>" + build_price_table_html(CELLS): ("no_rows", None, None),
        build_price_table_html([], CELLS): ("short_row", None, None),
        build_price_table_html(CELLS[:6], CELLS): ("short_row", None, None),
        build_price_table_html(CELLS, CELLS[::-1]).upper(): ("ok", "2,100", "35"),
        build_price_table_html(CELLS).replace("<tbody>", "<tbody></tbody><tbody>"): (
            "ok",
            "2,100",
            "35",
        ),
        build_price_table_html(["", "", "", "\n Rs&nbsp;<i>21</i>00 ", "", "", " "]): (
            "ok",
            "Rs 2100",
            "",
        ),
    }
    quotes_df = parse_latest_quotes(make_portal_pages_df(spark, frame, expected))
    actual = [
        row[1:]
        for row in collect_sorted_tuples(
            quotes_df, "capture_id", "status", "modal_price_text", "arrival_text"
        )
    ]
    assert actual == list(expected.values())


def test_custom_layout_reads_configured_cells(spark, frame):
    layout = PageLayout(cells_per_quote=3, modal_price_cell=2, arrival_cell=0)
    quotes_df = parse_latest_quotes(
        make_portal_pages_df(spark, frame, [build_price_table_html(["7", "x", "900"])]),
        layout,
    )
    assert collect_sorted_tuples(
        quotes_df, "status", "modal_price_text", "arrival_text"
    ) == [("ok", "900", "7")]


def test_table_columns_are_mapped_by_header(spark, frame):
    headers = [
        "Market",
        "Variety",
        "Grade",
        "MIN PRICE",
        "Max&nbsp;Price",
        "Modal Price",
        "Reported",
    ]
    pages_df = make_portal_pages_df(
        spark,
        frame,
        [
            build_price_table_html(
                ["Notice"], CELLS, [*CELLS[:5], "NR", "1"], headers=headers
            )
        ],
    )
    assert collect_sorted_tuples(
        parse_all_quotes(pages_df),
        "row_no",
        "market",
        "min_price",
        "max_price",
        "modal_price",
        "arrival",
    ) == [
        (2, "Main", 2100.0, 1900.0, 2400.5, None),
        (3, "Main", 2100.0, 1900.0, None, None),
    ]


def test_long_and_malformed_pages_are_fully_parsed(spark, frame):
    long_page = "<p class='x'>filler</p>" * 50_000 + build_price_table_html(
        *[CELLS] * 3000
    )
    malformed_pages = [
        "<table><tbody><tr>" + "<td " * 50_000,
        '<td a="' * 50_000,
        "<" * 200_000,
        "<!--" * 50_000,
    ]
    pages_df = make_portal_pages_df(spark, frame, [long_page, *malformed_pages])
    assert parse_latest_quotes(pages_df).count() == 5
    assert collect_sorted_tuples(
        parse_all_quotes(pages_df), "capture_id", "row_no"
    ) == [(0, row_no) for row_no in range(1, 3001)]
