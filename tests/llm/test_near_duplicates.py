"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from furrow.llm import near_duplicates
from furrow.llm.near_duplicates import drop_near_duplicates, find_duplicate_groups
from furrow.llm.shingle_sets import hashed_shingles, compute_signatures
from tests.llm.corpus import generate_prose, sort_rows, generate_words


def shingle_set(text, width):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_near_duplicates(docs, width, threshold):
    sets, groups = [shingle_set(text, width) for _, text in docs], list(
        range(len(docs))
    )
    for left, right in combinations(range(len(docs)), 2):
        if sets[left] and len(sets[left] & sets[right]) >= Fraction(
            str(threshold)
        ) * len(sets[left] | sets[right]):
            groups = [
                groups[left] if group == groups[right] else group for group in groups
            ]
    for (doc_id, _), shingles, group in zip(docs, sets, groups):
        ids = [
            member
            for (member, _), member_group in zip(docs, groups)
            if member_group == group and member is not None
        ]
        yield doc_id, len(shingles), min(ids, default=None)


def make_edge_case_documents():
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one ",
        "one two",
        "É b c",
        "é b c",
        "a b",
        "a\vb",
    ]
    for seed, size in enumerate((12, 40, 150)):
        for _ in range(40):
            variant = generate_words(seed, size)
            for _ in range(rng.randint(0, 4)):
                variant[rng.randrange(size)] = rng.choice(["", "x", str(rng.random())])
            texts.append(" ".join(variant))
    chain_words = generate_words(7, 260)
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 60, 8)]
    texts += [
        f"{generate_prose(8, 60)} {generate_prose(seed, 30)}" for seed in range(20, 30)
    ] + [generate_prose(9, 20_000), generate_prose(9, 19_000)]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (None, "one two"),
        (None, generate_prose(10)),
        (3, generate_prose(11)),
        (500, generate_prose(12)),
        (500, generate_prose(12)),
    ]


@settings(deadline=None)
@given(
    st.lists(st.text("abA \t\né\x1c", max_size=16), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_hashing_preserves_shingle_count(texts, width):
    offsets = hashed_shingles(pa.chunked_array([texts]), width)[1]
    assert np.diff(offsets).tolist() == [
        len(shingle_set(text, width)) for text in texts
    ]


@settings(deadline=None, max_examples=400)
@given(
    st.integers(1, 140), st.integers(0, 30), st.integers(0, 30), st.integers(0, 10_000)
)
def test_sets_at_threshold_share_signature_with_sufficient_overlap_bound(
    overlap, left_only, right_only, seed
):
    rng = np.random.default_rng(seed)
    tokens = rng.integers(0, 2**63, left_only + overlap + right_only).astype(np.uint64)
    levels = rng.integers(rng.integers(1, 4), 4, len(tokens))
    threshold = Fraction(overlap, len(tokens))
    left, right = (
        compute_signatures(tokens[part], levels[part], threshold, (1, 2))
        for part in (slice(left_only + overlap), slice(left_only, None))
    )
    assert any(
        min(left[signature], right[signature]) >= overlap
        for signature in left.keys() & right.keys()
    )


@pytest.mark.parametrize(
    "width, threshold, layout",
    [
        (3, 0.9, {}),
        (5, 0.8, {"class_levels": (1, 3), "pack_bytes": 20_000, "links_per_task": 0}),
    ],
)
def test_duplicate_groups_match_brute_force(
    table, monkeypatch, width, threshold, layout
):
    if layout:
        # Force small groups to use multiple leaders and tiles, exercising the code path for very large groups.
        monkeypatch.setattr(near_duplicates, "_TILE", 3)
        monkeypatch.setattr(near_duplicates, "_PAIRS_PER_POSTING", 0)
    docs = make_edge_case_documents()
    groups_df = find_duplicate_groups(
        table("doc_id long, text string", docs), width, threshold, **layout
    )
    actual = map(
        tuple, groups_df.select("doc_id", "n_shingles", "component_id").collect()
    )
    assert sort_rows(actual) == sort_rows(
        brute_force_near_duplicates(docs, width, threshold)
    )


def test_keeps_one_row_per_group_and_preserves_columns(table):
    expected = [
        (1, generate_prose(1), "k", 7),
        (4, None, None, None),
        (5, "", "k", 7),
        (6, generate_prose(2), "k", 7),
        (None, generate_prose(3), "k", 7),
    ]
    duplicates = [
        (2, generate_prose(1) + " more", "k", 7),
        (None, generate_prose(1), "k", 7),
        (6, generate_prose(2), "k", 7),
        (5, "", "k", 7),
    ]
    result_df = drop_near_duplicates(
        table("doc_id long, text string, key string, keeper int", duplicates + expected)
    )
    assert result_df.columns == ["doc_id", "text", "key", "keeper"]
    assert sort_rows(map(tuple, result_df.collect())) == sort_rows(expected)


def test_empty_input_returns_no_rows(table):
    assert find_duplicate_groups(table("doc_id long, text string", [])).collect() == []
