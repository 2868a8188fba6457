"""Properties of the physical plans that the jobs rely on for large inputs."""

import re
from collections import Counter

import pytest
from pyarrow import parquet
from pyspark.sql import functions as F

from furrow.operators.layout import rebalance_if_scattered, repartition_small_input
from furrow.operators.running import with_position
from furrow.operators.sizing import (
    SMALL_INPUT_SETTING,
    fits_broadcast,
    fits_single_task,
    estimate_source_bytes,
)
from furrow.plans.dataset.features import (
    EncodedLookups,
    KeyCounts,
    count_categories,
    build_dataset_rows,
    fit_label_codes,
)
from furrow.plans.ingest.collect import PAGE_COLLECTOR, QUOTE_COLLECTOR, pending_keys
from furrow.plans.ingest.history import deduplicate
from furrow.plans.observations import first_landings, last_prices, get_latest_batch
from furrow.schemas import MARKET_OBS
from furrow.sources.lookups import Lookups
from furrow.sources.tables import Tables
from furrow.workspace import materialize
from tests.building import RUN_DATE, build_arrow_table, observation
from tests.comparing import get_physical_plan, collect_sorted_tuples


def get_scanned_columns(plan: str) -> set[str]:
    return {
        name
        for schema in re.findall(r"ReadSchema: (.*)", plan)
        for name in re.findall(r"(\w+):", schema)
    }


def explode_sequence(count: int):
    return F.explode(F.sequence(F.lit(1), F.lit(count)))


def test_latest_batch_filter_is_pushed_down(spark, small_dir):
    assert "EqualTo(batch_id," in get_physical_plan(
        get_latest_batch(Tables(spark, small_dir).market_obs)
    )


def test_category_counts_scan_only_categorical_columns(spark, small_dir):
    tables = Tables(spark, small_dir)
    scanned_columns = get_scanned_columns(
        get_physical_plan(
            count_categories(tables.market_obs, Lookups.from_tables(tables))
        )
    )
    assert scanned_columns == {
        "district",
        "commodity",
        "soil_type",
        "season",
        "water_requirement",
        "export_potential",
    }


def test_dataset_rows_avoid_shuffles_and_python_udfs_with_small_lookups(
    spark, small_dir, tmp_path
):
    tables = Tables(spark, small_dir)
    lookups = Lookups.from_tables(tables)
    encoded_lookups = EncodedLookups.of(
        lookups, fit_label_codes(tables.market_obs, lookups).save(str(tmp_path))
    ).stored()
    plan = get_physical_plan(build_dataset_rows(tables.market_obs, encoded_lookups))
    assert "BroadcastHashJoin" in plan
    assert not re.search("hashpartitioning|EvalPython", plan)


@pytest.mark.parametrize(
    ("collector", "time"),
    [(QUOTE_COLLECTOR, "quote_date"), (PAGE_COLLECTOR, "captured_at")],
)
def test_ingest_pushes_down_run_date_and_avoids_cross_joins(
    either_session, small_dir, collector, time
):
    plan = get_physical_plan(
        collector.fill(
            pending_keys(either_session, small_dir),
            Tables(either_session, small_dir),
            RUN_DATE,
        )
    )
    pushed_filters = " ".join(re.findall("PushedFilters: .*", plan))
    assert all(
        f"({column}," in pushed_filters
        for column in ("date_scraped", "fetched_at", time)
    )
    assert not re.search("CartesianProduct|NestedLoop|EvalPython", plan)


def test_large_input_drops_duplicates_before_shuffle(spark_at_scale, small_dir):
    plan = get_physical_plan(
        first_landings(Tables(spark_at_scale, small_dir).market_obs)
    )
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert operators.count("Exchange") == 1
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_small_file_with_millions_of_duplicates_is_reduced_before_shuffle(
    spark, tmp_path
):
    parquet.write_table(
        build_arrow_table(MARKET_OBS, [observation()]).take([0] * 2_000_000),
        tmp_path / "market_obs.parquet",
    )
    duplicates_df = Tables(spark, str(tmp_path)).market_obs
    assert estimate_source_bytes(duplicates_df) < 1 << 20
    assert not fits_single_task(duplicates_df)
    for dedup_fn in (first_landings, last_prices, deduplicate):
        operators = re.findall(
            r"^\(\d+\) (\w+)", get_physical_plan(dedup_fn(duplicates_df)), re.MULTILINE
        )
        assert re.search(
            "Aggregate|WindowGroupLimit", operators[operators.index("Exchange") - 1]
        )


def test_only_small_inputs_are_repartitioned(spark, spark_at_scale, medium_dir):
    assert "Exchange" in get_physical_plan(
        repartition_small_input(Tables(spark, medium_dir).market_obs)
    )
    assert "Exchange" not in get_physical_plan(
        repartition_small_input(Tables(spark_at_scale, medium_dir).market_obs)
    )


def test_small_input_with_enough_files_is_not_shuffled(spark):
    single_file_df, multi_file_df = (
        materialize(
            spark.range(0, 100_000, 1, num_files).select(
                F.xxhash64("id").alias("value")
            )
        )
        for num_files in (1, spark.sparkContext.defaultParallelism)
    )
    assert "Exchange" in get_physical_plan(repartition_small_input(single_file_df))
    assert "Exchange" not in get_physical_plan(repartition_small_input(multi_file_df))


def test_small_lookups_are_encoded_with_batch_label_codes_without_shuffle(
    spark, small_dir, tmp_path
):
    tables = Tables(spark, small_dir)
    lookups = Lookups.from_tables(tables)
    counts = KeyCounts.take(tables.market_obs)
    encoded_lookups = EncodedLookups.of(
        lookups, counts.codes(lookups).save(str(tmp_path)), counts
    )
    assert not any(
        "hashpartitioning" in get_physical_plan(table)
        for table in encoded_lookups.tables.values()
    )


def test_rebalances_only_when_keys_are_scattered_across_partitions(spark_at_scale):
    df = spark_at_scale.range(0, 800, 1, 8)
    clustered_df, scattered_df = (
        df.withColumn("batch", F.expr(batch_expr))
        for batch_expr in ("id DIV 40", "id % 20")
    )
    assert "Exchange" not in get_physical_plan(
        rebalance_if_scattered(clustered_df, "batch")
    )
    assert "REBALANCE" in get_physical_plan(
        rebalance_if_scattered(scattered_df, "batch")
    )


def test_small_file_with_high_row_count_is_not_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    few_rows_df, many_rows_df = (
        materialize(session.range(0, num_rows, 1, 1).select(F.col("id") % 2))
        for num_rows in (100, 100_000)
    )
    assert fits_broadcast(few_rows_df)
    assert not fits_broadcast(many_rows_df)


def test_ranking_hot_key_is_distributed_across_tasks(spark):
    session = spark.newSession()
    session.conf.set(SMALL_INPUT_SETTING, "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    ranked_df = with_position(
        session.range(4000).withColumn("key", F.lit("hot")), ["key"], ["id"], "position"
    )
    rows = collect_sorted_tuples(
        ranked_df.withColumn("task", F.spark_partition_id()), "id", "position", "task"
    )
    assert [position for _, position, _ in rows] == list(range(4000))
    assert max(Counter(task for _, _, task in rows).values()) < 4000 * 2 / 3
