"""Test the generic operators against pure Python reference implementations, under both execution plans."""

import statistics
from collections import Counter
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from furrow.operators.columns import conform_to_schema
from furrow.operators.components import connected_components
from furrow.operators.fuzzy import match_names
from furrow.operators.joins import as_of_join, join_lookup, cross_join_values
from furrow.operators.medians import exact_median
from furrow.operators.picking import top_per_key
from furrow.operators.running import sum_before
from furrow.schemas import DOUBLE, LONG, TEXT, struct
from tests.comparing import get_physical_plan, collect_sorted_tuples


def test_conform_to_schema_renames_casts_adds_typed_nulls_and_drops_extra_columns(
    spark, frame
):
    df = frame(spark, "extra int, HUMIDITY long, day string", [(1, 58, "2024-06-02")])
    schema = struct(Date=TEXT, humidity=DOUBLE, absent=LONG)
    conformed_df = conform_to_schema(df, schema, aliases={"Date": "day"})
    assert conformed_df.schema == schema
    assert collect_sorted_tuples(conformed_df) == [("2024-06-02", 58.0, None)]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_join_lookup_handles_hot_null_and_unmatched_keys(either_session, frame, how):
    keys = ["hot"] * 200 + [None] * 100 + ["cold", "unknown"]
    lookup = {"hot": 1, "cold": 2, "unused": 3}
    df = frame(either_session, "key string", [(key,) for key in keys]).repartition(6)
    joined_df = join_lookup(
        df,
        frame(either_session, "key string, value int", [*lookup.items(), (None, 4)]),
        ["key"],
        how,
    )
    expected = [
        (key, lookup.get(key)) for key in keys if how == "left" or key in lookup
    ]
    assert Counter(collect_sorted_tuples(joined_df)) == Counter(expected)


def test_join_lookup_broadcasts_only_below_threshold(spark, spark_at_scale, frame):
    def get_join_plan(session):
        fact_df, lookup_df = (
            frame(session, f"key int, {name} int", [(1, 1)])
            for name in ("fact", "value")
        )
        return get_physical_plan(join_lookup(fact_df, lookup_df, ["key"]))

    assert "hashpartitioning" not in get_join_plan(spark)
    assert "SortMergeJoin" in get_join_plan(spark_at_scale)


def test_join_lookup_spreads_hot_key_across_partitions(spark, frame):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(0, 3200, 1, 32).select(F.lit("hot").alias("key"))
    joined_df = join_lookup(
        df, frame(session, "key string, value int", [("hot", 1)]), ["key"]
    )
    rows_per_task = Counter(
        collect_sorted_tuples(
            joined_df.select(F.spark_partition_id().alias("task"), "value")
        )
    )
    assert max(rows_per_task.values()) <= 3200 / 2


def test_join_lookup_detects_skew_without_evaluating_expensive_input(
    spark_at_scale, frame
):
    source_df, lookup_df = (
        frame(spark_at_scale, f"key int, {name} int", [(1, 1)])
        for name in ("fact", "value")
    )
    joined_df = join_lookup(
        source_df.filter(F.raise_error("computed").isNull()),
        lookup_df,
        ["key"],
        skewed_like=source_df,
    )
    assert "_salt" in get_physical_plan(joined_df)


def test_cross_join_values_returns_cartesian_product(either_session, frame):
    districts_df = frame(either_session, "district string", [("a",), ("b",)])
    joined_df = cross_join_values(
        districts_df,
        frame(either_session, "commodity string", [("x",), ("y",), ("z",)]),
    )
    assert collect_sorted_tuples(joined_df) == list(product("ab", "xyz"))
    assert cross_join_values(
        districts_df, frame(either_session, "commodity string", [])
    ).isEmpty()


def test_as_of_join_matches_brute_force_search(either_session, frame):
    rng = Random(1)
    rows, events = (
        [
            (i, rng.choice(["hot", "hot", "hot", "cold", None]), rng.randrange(40))
            for i in range(size)
        ]
        for size in (200, 25)
    )
    joined_df = as_of_join(
        frame(either_session, "row_id int, key string, asked int", rows),
        frame(either_session, "event_id int, key string, happened int", events),
        ["key"],
        ["asked", "row_id"],
        ["happened", "event_id"],
    )

    def get_latest_event_id(key, as_of):
        candidates = [
            (time, event_id)
            for event_id, event_key, time in events
            if key and event_key == key and time <= as_of
        ]
        return max(candidates, default=(None, None))[1]

    assert collect_sorted_tuples(joined_df, "row_id", "event.event_id") == [
        (row_id, get_latest_event_id(key, as_of)) for row_id, key, as_of in rows
    ]


def test_running_sums_carry_across_partitions_of_hot_key(either_session, frame):
    rows = [
        (step, [None, "hot", "hot", "hot", "cold"][step % 5], step % 7 or None)
        for step in range(300)
    ]
    df = frame(either_session, "step int, key string, value int", rows)
    expected = [
        (
            step,
            sum(value or 0 for _, other_key, value in rows[:step] if other_key == key),
        )
        for step, key, _ in rows
    ]
    assert (
        collect_sorted_tuples(
            sum_before(df, ["key"], ["step"], F.col("value"), "total"), "step", "total"
        )
        == expected
    )


def test_exact_median_of_odd_even_and_skewed_groups(either_session, frame):
    rng = Random(2)
    groups = {
        "single": [7],
        "even": [1, 2, 10, 20],
        "tied": [5, 5, 5, 9],
        "halves": [1] * 50 + [4] * 50,
        "hot": [rng.randrange(200) for _ in range(601)],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    medians_df = exact_median(
        frame(either_session, "key string, value long", rows),
        ["key"],
        F.col("value"),
        "median",
    )
    expected = sorted(
        (key, len(values), statistics.median(values)) for key, values in groups.items()
    )
    assert collect_sorted_tuples(medians_df, "key", "row_count", "median") == expected


def test_top_per_key_applies_limit_before_shuffle(spark, frame):
    top_df = top_per_key(
        frame(spark, "key int, value int", [(1, 5), (1, 9), (1, 7), (2, 1)]),
        ["key"],
        ["value"],
        2,
    )
    assert collect_sorted_tuples(top_df) == [(1, 5, 1), (1, 7, 2), (2, 1, 1)]
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


def test_connected_components_follow_long_chains_and_isolate_groups(spark, frame):
    chain = Random(3).sample(range(20), 20)
    edges = [("chain", *pair) for pair in zip(chain, chain[1:])] + [
        ("pairs", 5, 3),
        ("pairs", 8, 9),
        ("pairs", 1, 1),
    ]
    roots_df = connected_components(
        frame(spark, "graph string, node int, other int", edges), ["graph"]
    )
    assert collect_sorted_tuples(roots_df) == [
        ("chain", node, 0) for node in range(1, 20)
    ] + [("pairs", 5, 3), ("pairs", 9, 8)]


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        previous_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def test_match_names_agrees_with_brute_force_comparison(spark, frame):
    rng = Random(4)
    long_name = "abcdefghij" * 9
    standard_names = {
        "".join(rng.choices("abB é🌾", k=rng.randrange(6))) for _ in range(25)
    } | {long_name}
    names = {"".join(rng.choices("abB É🌾\t", k=rng.randrange(7))) for _ in range(500)}
    names |= {
        long_name[1:],
        long_name + "j",
        long_name.replace("c", "x", 1),
        long_name.replace("c", "x", 2),
    }

    def normalize(name):
        return " ".join(name.lower().split())

    def get_expected_match(name):
        rules = {
            "exact": lambda candidate: candidate == name,
            "normalized": lambda candidate: normalize(candidate) == normalize(name),
            "one_edit": lambda candidate: edit_distance(
                normalize(candidate), normalize(name)
            )
            == 1,
        }
        for match_type, rule in rules.items():
            if candidates := list(filter(rule, standard_names)):
                return (
                    name,
                    match_type,
                    candidates[0] if len(candidates) == 1 else None,
                    len(candidates),
                )
        return name, "unmatched", None, 0

    reference_rows = [("district", name) for name in standard_names] + [
        ("commodity", name) for name in names
    ]
    matches_df = match_names(
        frame(
            spark, "field string, name string", [("district", name) for name in names]
        ),
        frame(spark, "field string, name string", reference_rows),
        within="field",
    )
    assert collect_sorted_tuples(
        matches_df, "name", "match_type", "standard_name", "candidate_count"
    ) == sorted(map(get_expected_match, names))
