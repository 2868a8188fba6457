"""Tests for PII detection and masking. All addresses, numbers, names and keys are synthetic."""

import random
import re

import numpy as np
import pytest

from furrow.llm.pii import find_pii, fit_span_classifier, mask_pii
from furrow.llm.weak_labels import estimate_accuracies
from tests.llm.corpus import generate_prose, collect_rows, uses_python_udf, sort_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
PII_CASES = [
    ("write to {} today", "kim [at] example [dot] org", "email"),
    ("call me on {}.", "(202) 555-0143", "phone"),
    ("her SSN is {}", "123-45-6789", "national_id"),
    ("pay to {} now", "DE89 3704 0044 0532 0130 00", "iban"),
    ('token = "{}"', "0123456789abcdef0123456789abcdef", "secret"),
    ("ask {} about it", "Maria Quillfeather", "name"),
    ("Dear Dr. {},", "Zorblat Quillfeather", "name"),
    ("she lives at {}.", "12 Nowhere Street", "address"),
    ("he was born on {}", "1990-02-03", "birth_date"),
]
NON_PII_TEXTS = [
    "Licensed under the Apache License, Version 2.0.",
    "released on 2021-03-04 at 12 Noon Sharp",
    "see commit 0123456789abcdef0123456789abcdef01234567",
    "order 1234567890123 has shipped",
    "about 3000000000 stars",
]


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        return (
            13 <= len(digits) <= 19
            and (
                sum(digits[::2])
                + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
            )
            % 10
            == 0
        )
    return kind == "email" or 9 <= len(digits) <= 15


def find_reference_spans(text):
    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        {"kind": kind, "start": match.start(), "end": match.end()}
        for kind, match in matches
        if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def classifier(table):
    texts = (
        [template.format(value) for template, value, _ in PII_CASES]
        + NON_PII_TEXTS
        + [None, ""]
    )
    return fit_span_classifier(table("text string", [(text,) for text in texts * 5]))


def test_strict_spans_match_reference_patterns(table, classifier):
    rng = random.Random(0)
    fragments = [
        *"..--  @@+()_1290aZ\n\x01😀é",
        "255",
        "256",
        "007",
        "1.2.3.4",
        "a@b.c",
        "4111 1111 1111 1111",
        "+1 202 555 0143",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(3000)
    ] + [None, "a@b.c_d@e.f", "1.1.1.1 " * 700]
    pii_df = find_pii(
        table("text string, spans int", [(text, 1) for text in texts]), classifier
    )
    assert not uses_python_udf(pii_df)
    for row in collect_rows(pii_df):
        assert row["sure_spans"] == find_reference_spans(row["text"])
        assert [span for span in row["spans"] if span in row["sure_spans"]] == row[
            "sure_spans"
        ]


def test_long_runs_do_not_cause_stack_overflow_or_excessive_backtracking(
    table, classifier
):
    runs = [
        "1" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + " @",
        "1.a-" * 50_000,
        "x@" + "b." * 100_000,
    ]
    pii_df = find_pii(
        table("text string", [(f"{run} kim@example.org",) for run in runs]), classifier
    )
    assert all(
        row["sure_spans"][-1]["end"] == len(row["text"]) for row in collect_rows(pii_df)
    )


def test_masks_classified_pii_and_preserves_other_text(table, classifier):
    cases = [
        (template.format(value), template.format(f"[{kind.upper()}]"))
        for template, value, kind in PII_CASES
    ]
    cases += [
        (text, text)
        for text in (*NON_PII_TEXTS, generate_prose(1), generate_prose(1), "", None)
    ]
    cases += [
        ("😀 a@1.2.3.4 é 10.0.0.1+1 202 555 0143\x01", "😀 [EMAIL] é [IP][PHONE]\x01"),
        ("1.1.1.1, " * 300, "[IP], " * 300),
    ]
    masked_df = mask_pii(table("text string, spans string", cases), classifier)
    assert not uses_python_udf(masked_df)
    assert sort_rows(map(tuple, masked_df.collect())) == sort_rows(
        (expected, expected) for _, expected in cases
    )


def test_classifier_generalizes_to_spans_where_labeling_functions_abstain(table):
    no_context_df = table("text string", [("or 2025550199",)])
    with_context_df = table(
        "text string", [(f"phone 20255501{suffix:02d}",) for suffix in range(60)]
    )
    assert (
        mask_pii(no_context_df, fit_span_classifier(table("text string", [])))
        .first()
        .text
        == "or 2025550199"
    )
    assert (
        mask_pii(no_context_df, fit_span_classifier(with_context_df)).first().text
        == "or [PHONE]"
    )


def test_expectation_maximization_recovers_labeling_function_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.8, 0.7, 0.6])
    true_labels = rng.choice([-1, 1], (40_000, 1))
    votes = np.where(
        rng.random((40_000, 4)) < accuracies, true_labels, -true_labels
    ) * (rng.random((40_000, 4)) < 0.7)
    assert estimate_accuracies(
        *np.unique(votes, axis=0, return_counts=True)
    ) == pytest.approx(accuracies, abs=0.02)
