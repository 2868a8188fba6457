"""Tests for source mixing: capped targets, min-cost flow word allocation and document sampling."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from furrow.llm.mixing import MixConfig, mix, plan_mix
from furrow.llm.queries import source_mix
from furrow.llm.quotas import STEPS_PER_REPEAT, compute_capped_targets, allocate_words
from tests.llm.corpus import generate_prose, collect_rows, sort_rows


def test_redistributes_capped_source_excess_by_weight():
    limits = {"a": 20, "b": 1000, "c": 50, "empty": 0, "unweighted": 99}
    targets = compute_capped_targets(100, {"a": 3, "b": 1, "c": 2, "empty": 9}, limits)
    assert targets == {"a": 20, "b": 30, "c": 50, "empty": 0, "unweighted": 0}


@pytest.mark.parametrize("seed", range(20))
def test_allocation_is_min_cost_max_flow(seed):
    rng = random.Random(seed)
    sizes = {pattern: rng.randint(1, 2) for pattern in (("a",), ("a", "b"), ("b", "c"))}
    quotas = {source: rng.randint(0, 4) for source in "abc"}
    edges = [(pattern, source) for pattern in sizes for source in pattern]

    def score_allocation(amounts):
        totals = Counter()
        for (pattern, source), amount in zip(edges, amounts):
            totals.update({pattern: amount, source: amount})
        is_feasible = all(
            totals[source] <= quotas[source] for source in quotas
        ) and all(totals[source_set] <= 2 * sizes[source_set] for source_set in sizes)
        negative_cost = sum(
            -word * STEPS_PER_REPEAT // size
            for pattern, size in sizes.items()
            for word in range(1, totals[pattern] + 1)
        )
        return is_feasible, sum(amounts), negative_cost

    flows = allocate_words(sizes, quotas, 2)
    assert score_allocation(
        [flows[pattern][source] for pattern, source in edges]
    ) == max(map(score_allocation, product(range(5), repeat=len(edges))))


def test_credits_shared_documents_to_undersupplied_source(table):
    rows = [
        (
            doc_id,
            generate_prose(doc_id, 10),
            ["big"] if doc_id < 60 else ["small", "big", "big"],
        )
        for doc_id in range(80)
    ]
    docs_df = table(
        "doc_id long, text string, sources array<string>",
        [*rows, (80, "", None), (81, None, [])],
    )
    plan = collect_rows(
        plan_mix(docs_df, MixConfig({"big": 5, "small": 3}), F.col("sources"))
    )
    assert Counter(source for row in plan for source in row["credited"]) == {
        "big": 50,
        "small": 30,
    }
    assert all(
        set(row["credited"]) == {"small"} for row in plan if 60 <= row["doc_id"] < 80
    )
    assert len(plan) == 82


def test_sampled_word_counts_approximate_source_targets(spark, small_dir):
    docs_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = collect_rows(source_mix(spark, small_dir).join(docs_df, "doc_id"))
    assert all(
        row["size"] == len(row["text"].encode().split())
        and row["taken"] in (0, row["size"], 2 * row["size"])
        for row in rows
    )
    targets = {row["source"]: row["target"] for row in rows}
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(row["size"] for row in rows)
    )
    for source, target in targets.items():
        source_rows = [row for row in rows if row["source"] == source]
        assert source_rows[0]["source_size"] == sum(row["size"] for row in source_rows)
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2 + 1
        )


def test_mix_of_edge_case_rows_is_independent_of_order_and_partitioning(table):
    rows = [
        (doc_id, generate_prose(doc_id, 5 + doc_id), "web" if doc_id % 2 else None, "k")
        for doc_id in range(30)
    ]
    rows += [
        rows[1],
        rows[1],
        (None, generate_prose(99), "web", None),
        (40, None, "void", "k"),
        (41, "", "web", "k"),
        (42, generate_prose(7, 30_000), "book", "k"),
    ]
    schema = "doc_id long, text string, source string, key string"
    config = MixConfig({"web": 1, None: 1, "book": 100}, 1.9)
    first, second = (
        collect_rows(mix(table(schema, *layout), config))
        for layout in ((rows, 1), (rows[::-1], 5))
    )
    assert sort_rows(first) == sort_rows(second)
    assert list(first[0]) == ["doc_id", "text", "source", "key", "copy"]
    planned_words = plan_mix(table(schema, rows), config).agg(F.sum("taken")).first()[0]
    assert sum(len(row["text"].split()) for row in first) == planned_words
    assert {row["source"] for row in first} == {"web", None, "book"}


def test_empty_input_returns_no_rows(table):
    assert (
        plan_mix(
            table("doc_id long, text string, source string", []), MixConfig({"web": 1})
        ).collect()
        == []
    )


def test_raises_when_max_patterns_is_exceeded(table):
    with pytest.raises(ValueError, match="sets of sources"):
        plan_mix(
            table(
                "doc_id long, text string, source string",
                [(1, "a", "x"), (2, "b", "y")],
            ),
            MixConfig({}),
            max_patterns=1,
        )
