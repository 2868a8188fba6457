"""Tests for suffix array construction and substring deduplication against brute-force references."""

import random
from collections import Counter
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import parquet

from furrow.llm.queries import repeated_bytes
from furrow.llm.repeats import remove_duplicate_substrings
from furrow.llm.suffix_array import build_suffix_array
from tests.llm.corpus import generate_prose, collect_rows, sort_rows


def brute_force_remove_repeats(docs, length):
    texts = [(text or "").encode() for _, text in docs]
    counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(docs, texts):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                duplicate_mask[start : start + length] = b"\1" * length
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(text)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        removed_spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield {
            "doc_id": doc_id,
            "n_bytes": len(text),
            "removed": removed_spans,
            "kept": retained_bytes,
        }


def make_edge_case_documents(length):
    rng = random.Random(length)
    passage, at_threshold, below_threshold = generate_prose(0, 90), *(
        "".join(rng.choices("xyz", k=size)) for size in (length, length - 1)
    )
    texts = [
        None,
        "",
        "é",
        generate_prose(1, 9000),
        generate_prose(2) * 2,
        "ha " * 900,
        "a" * length,
        "b" * (length + 1),
        "\0" * 700,
    ]
    texts += [
        f"{generate_prose(seed)} {passage} {generate_prose(-seed)}"
        for seed in range(10, 22)
    ]
    texts += [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{below_threshold}>",
        f"[{below_threshold}]",
        at_threshold[: length // 2],
        at_threshold[length // 2 :],
    ]
    texts += ["".join(rng.choices("ab", k=600)), f"ä{passage}ä", f"Ĥ{passage}ö"]
    return [
        *enumerate(texts),
        (None, generate_prose(3)),
        (4, generate_prose(4)),
        (99, generate_prose(5)),
        (99, generate_prose(5)),
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(1, 3), max_size=70)
    | st.lists(st.sampled_from([1, 2**30]), max_size=40)
)
def test_suffix_array_is_lexicographically_sorted(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.int64)).tolist() == expected


@pytest.mark.parametrize(
    "length, layout",
    [
        (200, {}),
        (200, {"pack_bytes": 3000, "crowded_from": 4}),
        (13, {"pack_bytes": 9000}),
        (3, {}),
    ],
)
def test_substring_deduplication_matches_brute_force(table, length, layout):
    docs = make_edge_case_documents(length)
    conflicting_columns_df = table(
        "doc_id long, text string, kept string, pack long",
        [(*row, "x", 1) for row in docs],
    )
    assert sort_rows(
        collect_rows(
            remove_duplicate_substrings(conflicting_columns_df, length, **layout)
        )
    ) == sort_rows(brute_force_remove_repeats(docs, length))


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "")], [(1, generate_prose(1))]])
def test_documents_without_duplicate_substrings_are_unchanged(table, docs):
    assert sort_rows(
        collect_rows(
            remove_duplicate_substrings(table("doc_id long, text string", docs))
        )
    ) == list(brute_force_remove_repeats(docs, 200))


def test_repeated_bytes_query_matches_brute_force_on_sample_data(spark, small_dir):
    docs = [
        (row["doc_id"], row["text"])
        for row in parquet.read_table(f"{small_dir}/documents.parquet").to_pylist()
    ]
    expected = [
        (
            row["doc_id"],
            row["n_bytes"],
            row["n_bytes"] - len(row["kept"]),
            len(row["removed"]),
            sha256(row["kept"]).hexdigest(),
        )
        for row in brute_force_remove_repeats(docs, 200)
    ]
    assert sorted(map(tuple, repeated_bytes(spark, small_dir).collect())) == sorted(
        expected
    )
