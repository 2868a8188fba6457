"""Tests for SimHash window fingerprints, the Hamming index and benchmark contamination detection."""

import math
import random

import pytest
from pyspark.sql import functions as F

from furrow.llm.decontamination import drop_contaminated, find_contamination
from furrow.llm.simhash import build_hamming_index, window_fingerprints, explode_probes
from tests.llm.corpus import generate_prose, uses_python_udf, sort_rows, generate_words

BENCHMARK_SCHEMA = "item_id long, text string"


def test_fingerprint_is_bitwise_majority_of_word_hashes(table):
    words_df = table("words array<string>", [(generate_words(1, 50) + ["same"] * 60,)])
    hashes = words_df.select(
        F.transform("words", lambda word: F.xxhash64(word))
    ).first()[0]
    shapes = [(1, 5), (2, 3), (4, 4), (8, 6)]
    expected = set()
    for stride, runs in shapes:
        for start in range(0, len(hashes) - stride * runs + 1, stride):
            window = hashes[start : start + stride * runs]
            bits = (
                bit
                for bit in range(60)
                if 2 * sum(value >> bit & 1 for value in window) > len(window)
            )
            expected.add((stride, runs, start, sum(1 << bit for bit in bits)))
    windows_df = window_fingerprints(words_df, F.lit(0), F.col("words"), shapes)
    assert not uses_python_udf(windows_df)
    assert set(map(tuple, windows_df.drop("owner").collect())) == expected


@pytest.mark.parametrize("radius", [3, 7, 11])
def test_index_finds_all_fingerprints_within_hamming_radius(table, radius):
    rng = random.Random(radius)
    indexed = [(row_id, 2, 3, rng.getrandbits(60)) for row_id in range(300)]
    perturbed = [
        (*row[:3], row[3] ^ sum(1 << bit for bit in rng.sample(range(60), radius)))
        for row in indexed
    ]
    schema = "number int, stride int, runs int, fingerprint long"
    matches_df = build_hamming_index(table(schema, indexed), radius).join(
        explode_probes(table(schema, perturbed)), ["probe", "number"]
    )
    assert matches_df.select("number").distinct().count() == 300


def test_finds_benchmark_items_across_lengths_and_offsets(table):
    items = [
        (size, " ".join(generate_words(size, size))) for size in (*range(5, 66), 300)
    ]
    docs = [
        (
            size * 10 + offset,
            " ".join(
                [
                    *generate_words(-size - 1000, offset),
                    text.upper().replace(" ", ", "),
                    *generate_words(999, offset % 3),
                ]
            ),
        )
        for size, text in items
        for offset in range(9)
    ]
    clean_docs = [(-seed, generate_prose(seed + 5000, 200)) for seed in range(1, 40)]
    matches_df = find_contamination(
        table("doc_id long, text string", docs + clean_docs),
        table(BENCHMARK_SCHEMA, items),
    )
    assert not uses_python_udf(matches_df)
    expected = [
        (doc_id, doc_id // 10, doc_id % 10, doc_id // 10, 1.0) for doc_id, _ in docs
    ]
    assert sorted(map(tuple, matches_df.drop("key").collect())) == expected


def test_computes_exact_weighted_similarity_for_edited_passages(table):
    item = generate_words(1, 104)
    boilerplate = generate_words(2, 14)
    items = [
        (1, " ".join(item)),
        (2, " ".join(boilerplate + generate_words(3, 40))),
        (3, " ".join(boilerplate + generate_words(4, 40))),
    ]
    words_by_doc = {
        10: item[:50] + ["other"] + item[51:],
        11: item[:96],
        12: item[:70],
        13: ["other"] + boilerplate[1:] + generate_words(3, 40) + ["more"],
        14: boilerplate + generate_words(5, 40),
    }
    docs_df = table(
        "doc_id long, text string",
        [(doc_id, " ".join(words)) for doc_id, words in words_by_doc.items()],
    )
    weight = 1 / (1 + math.log(2))
    expected = {
        (10, 1): 95 / 105,
        (11, 1): 92 / 100,
        (13, 2): (40 + 9 * weight) / (41 + 10 * weight),
    }
    matches = find_contamination(
        docs_df, table(BENCHMARK_SCHEMA, items), broadcast_bytes=0
    ).collect()
    assert {
        (row.doc_id, row.item_id): row.similarity for row in matches
    } == pytest.approx(expected)


def test_filters_edge_case_rows_by_text_regardless_of_doc_id(table):
    item = "Die Straße " + generate_prose(1, 30)
    items = [
        (1, item),
        (1, item),
        (None, generate_prose(2, 20)),
        (3, None),
        (4, ""),
        (5, "too few words"),
    ]
    clean_rows = [
        (1, None, "k"),
        (2, "", "k"),
        (3, "too few words", None),
        (None, generate_prose(3), "k"),
        (4, generate_prose(4), "k"),
        (4, generate_prose(4), "k"),
    ]
    contaminated_rows = [
        (4, item.upper(), "k"),
        (None, generate_prose(2, 20), "k"),
        (5, f"{generate_prose(5, 30_000)} {item}", "k"),
        (6, item, "k"),
        (6, item, "k"),
    ]
    result_df = drop_contaminated(
        table("doc_id long, text string, key string", clean_rows + contaminated_rows),
        table(BENCHMARK_SCHEMA, items),
    )
    assert sort_rows(map(tuple, result_df.collect())) == sort_rows(clean_rows)


@pytest.mark.parametrize(
    "docs, items", [([(1, generate_prose(1))], []), ([], [(1, generate_prose(1))])]
)
def test_empty_input_returns_no_matches(table, docs, items):
    assert (
        find_contamination(
            table("doc_id long, text string", docs), table(BENCHMARK_SCHEMA, items)
        ).collect()
        == []
    )
