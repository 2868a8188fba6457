"""Tests for column expressions, using synthetic and often intentionally malformed strings."""

import html
import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from furrow.functions import dates, markup, names, numbers


@pytest.fixture
def apply(spark_at_scale, frame):
    """Return a helper that evaluates a column expression and maps each input value to its result."""

    def evaluate_expression(expression, values, data_type="string"):
        df = frame(spark_at_scale, f"value {data_type}", [(value,) for value in values])
        return dict(
            zip(
                values,
                (
                    result
                    for (result,) in df.select(expression(F.col("value"))).collect()
                ),
            )
        )

    return evaluate_expression


def test_formatted_numbers_round_half_up_without_precision_loss(apply):
    expected = {
        "3,480": 3480,
        "1,02,500": 102500,
        " 3,480.50\t": 3481,
        "-2.5": -3,
        "0.4" + "9" * 50: 0,
        "999999999999999.5": 10**15,
    }
    assert apply(numbers.printed_whole_number, expected) == expected


def test_invalid_number_strings_parse_to_null(apply):
    texts = [
        None,
        "",
        "NR",
        "-",
        "Rs 3480",
        "3480-3630",
        "1e3",
        "+5",
        ".5",
        "5.",
        "NaN",
        "३४८०",
        "1" * 16,
        "\xa05",
    ]
    assert set(apply(numbers.printed_number, texts).values()) == {None}


def test_finite_replaces_nan_and_infinity_with_null(apply):
    values = [-1.5, math.nan, math.inf, -math.inf, None]
    assert list(apply(numbers.finite, values, "double").values()) == [
        -1.5,
        None,
        None,
        None,
        None,
    ]
    assert apply(numbers.finite, [-(2**63)], "long") == {-(2**63): -(2**63)}


def test_parse_day_accepts_only_strict_iso_dates(apply):
    invalid = [
        "2023-02-29",
        "2024-2-09",
        "2024-02",
        " 2024-02-09",
        "2024-02-09\n",
        "2024-02-09T10",
        "0000-01-01",
        "",
    ]
    expected = {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid)}
    assert apply(dates.parse_day, expected) == expected


def test_landing_day_is_parsed_from_batch_id_prefix(apply):
    expected = {
        "20240229_235959": date(2024, 2, 29),
        "20240301": date(2024, 3, 1),
        "20241301_0": None,
        "202403": None,
    }
    assert apply(dates.landing_day, expected) == expected


def test_weeks_start_on_sunday(apply):
    sunday = date(2024, 12, 22)
    expected = {
        sunday: sunday,
        date(2024, 12, 28): sunday,
        date(2024, 12, 21): date(2024, 12, 15),
    }
    assert apply(dates.week_start, expected, "date") == expected


def test_hour_start_preserves_hour_in_dst_gap(apply):
    expected = {datetime(2024, 3, 10, 2, 45, 1): datetime(2024, 3, 10, 2)}
    assert apply(dates.hour_start, expected, "timestamp_ntz") == expected


def test_name_normalization_preserves_accents_and_unicode_spaces(apply):
    expected = {"  Upper\t\nÉLM ": "upper élm", "A\xa0B": "a\xa0b", " ": ""}
    assert apply(names.normal_form, expected) == expected


def test_entity_decoding_matches_html_unescape(apply):
    texts = [
        "R&amp;D &amp;amp; &lt;b&gt; &quot;x&quot; &apos;",
        "&#8377;80 &#x20B9;80 &#X1F33E; &#00065 &#150; &#0; &#xD800; &#1114112;",
        "&eacute;&Eacute;&NotEqualTilde;&notin;&notit;",
        "&nbsp3480&nbsp;&#160;x &amp",
        "A & B &; &unknown; &# &#x; &&",
    ]
    assert apply(markup.text_of, texts) == {
        text: " ".join(html.unescape(text).split()) for text in texts
    }


def test_html_comments_scripts_and_attributes_are_ignored(apply):
    expected = {
        """<TD title="a > b" data-x='</td>'>1</TD ><td\nclass=x>2</td>""": ["1", "2"],
        "<!-- <td>old</td> --><script>'<td>no</td>'</script><td>new</td>": ["new"],
        "<td>1 < 2<td><tdx>3</tdx></td>": ["1 < 2", "<tdx>3</tdx>"],
    }
    assert (
        apply(lambda page: markup.elements(markup.clean_markup(page), "td"), expected)
        == expected
    )
