"""Check that tasks and shuffles stay small when input outgrows the session's partition count and broadcast threshold."""

from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from furrow.operators import sieve
from furrow.operators.joins import join_lookup
from furrow.operators.sizing import SMALL_INPUT_SETTING
from furrow.plans.dataset.cleansed import ml_ready_cleansed
from furrow.plans.market.series import price_smoothing_forecast, price_trend_windows
from furrow.plans.models.crops import crop_recommendation_model
from furrow.plans.models.forecast import price_forecast_model
from furrow.plans.observations import first_landings
from furrow.sources.tables import Tables
from tests.building import observation, write_tables
from tests.comparing import assert_same_rows

SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
HOT_KEYS = [f"Busy {i}" for i in range(100)]
COLD_KEYS = [f"Quiet {i}" for i in range(3000)]
DATES = [
    f"2024-{month:02}-{day:02}" for month in range(1, 13) for day in (1, 7, 13, 19, 25)
]
ROWS_PER_TASK = 1024


class ShuffleMetrics(NamedTuple):
    columns: set[str]
    rows: int
    tasks: int


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write skewed tables: a few districts report on every date and many report once. Ten observations arrive twice."""
    rows = [
        observation(name, obs_date=day, price=900 + i)
        for i, day in enumerate(DATES)
        for name in HOT_KEYS
    ]
    rows += [
        observation(name, f"Crop {i % 5}", DATES[-1])
        for i, name in enumerate(COLD_KEYS)
    ]
    duplicates = [
        {**row, "batch_id": rows[-1]["batch_id"], "modal_price_rs_qtl": 7}
        for row in rows[:10]
    ]
    return write_tables(
        tmp_path_factory.mktemp("uneven"),
        market_obs=rows + duplicates,
        soil_lookup=[
            (name, "Loam", i % 5, 40, 300, 7.0, "Even")
            for i, name in enumerate(HOT_KEYS[5:] + COLD_KEYS[:900])
        ],
        crop_metadata=[("Onion", "Rabi", "Medium", 10_000, 1.0, "High")],
    )


@pytest.fixture
def cramped(spark):
    """Return a session with too few partitions for the observations and too low a broadcast limit for the districts."""
    session = spark.newSession()
    session.conf.set(SMALL_INPUT_SETTING, "16k")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "30k")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set(SHUFFLE_PARTITIONS_CONF, "2")
    return session


def collect_shuffle_metrics(df: DataFrame) -> list[ShuffleMetrics]:
    """Execute the DataFrame and return metrics for each shuffle in its physical plan."""
    execution = df.select("*")._jdf.queryExecution()
    execution.toRdd().count()
    shuffles, nodes = [], [execution.executedPlan()]
    while nodes:
        node = nodes.pop()
        nodes += map(node.children().apply, range(node.children().size()))
        if node.nodeName() == "Exchange":
            row_count = node.metrics().apply("shuffleRecordsWritten").value()
            shuffles.append(
                ShuffleMetrics(
                    set(node.schema().fieldNames()), row_count, node.numPartitions()
                )
            )
    return shuffles


def rows_per_task(shuffles: list[ShuffleMetrics], column: str) -> float:
    """Return the highest average row count per task among shuffles that include ``column``."""
    return max(
        shuffle.rows / shuffle.tasks
        for shuffle in shuffles
        if column in shuffle.columns
    )


def count_shuffled_rows(shuffles: list[ShuffleMetrics], column: str) -> int:
    return sum(shuffle.rows for shuffle in shuffles if column in shuffle.columns)


@pytest.fixture
def written(monkeypatch, cramped):
    """Record shuffle metrics for every Parquet and CSV write in the ``cramped`` session."""
    shuffles = []

    def with_shuffle_tracking(write_fn):
        def wrapper(writer, *args, **kwargs):
            if writer._df.sparkSession is cramped:
                shuffles.extend(collect_shuffle_metrics(writer._df))
            return write_fn(writer, *args, **kwargs)

        return wrapper

    for name in ("parquet", "csv"):
        monkeypatch.setattr(
            DataFrameWriter, name, with_shuffle_tracking(getattr(DataFrameWriter, name))
        )
    return shuffles


def test_cleansing_avoids_shuffling_hot_keys_and_limits_rows_per_task(
    spark, cramped, folder, written
):
    assert_same_rows(
        ml_ready_cleansed(cramped, folder), ml_ready_cleansed(spark, folder).toArrow()
    )
    assert count_shuffled_rows(written, "modal_price_rs_qtl") < len(COLD_KEYS)
    assert rows_per_task(written, "obs_date") <= ROWS_PER_TASK
    assert cramped.conf.get(SHUFFLE_PARTITIONS_CONF) == "2"


@pytest.mark.parametrize("how", ["left", "inner"])
def test_partial_broadcast_join_matches_regular_join_for_null_missing_and_duplicate_keys(
    cramped, frame, how
):
    keys = [*range(3100), *[1, 2] * 2000, *[None, -1] * 100]
    df = frame(
        cramped,
        "key long, place long",
        [(key, position) for position, key in enumerate(keys)],
    )
    lookup_df = frame(
        cramped,
        "key long, value long",
        [*((key, key % 7) for key in range(3000)), (2, None), (None, 9)],
    )
    joined_df = join_lookup(
        df, lookup_df, ["key"], how, counted=df.groupBy("key").count()
    )
    assert_same_rows(joined_df, df.join(lookup_df, "key", how).toArrow())
    assert count_shuffled_rows(collect_shuffle_metrics(joined_df), "place") < 3000


def test_duplicate_filter_scales_with_input_size(monkeypatch, cramped, folder):
    monkeypatch.setattr(sieve, "_FILTER_WORDS", 1)
    assert (
        count_shuffled_rows(
            collect_shuffle_metrics(first_landings(Tables(cramped, folder).market_obs)),
            "batch_id",
        )
        <= 20
    )


@pytest.mark.parametrize("query", [price_trend_windows, price_smoothing_forecast])
def test_series_sort_limits_rows_per_task(spark, cramped, folder, query):
    result_df = query(cramped, folder)
    assert_same_rows(result_df, query(spark, folder).toArrow())
    assert (
        rows_per_task(collect_shuffle_metrics(result_df), "modal_price_rs_qtl")
        <= ROWS_PER_TASK
    )


def test_forecast_series_sort_limits_rows_per_task(cramped, folder, written):
    assert (
        price_forecast_model(cramped, folder).count() == len(HOT_KEYS) * len(DATES) // 4
    )
    assert rows_per_task(written, "modal_price_rs_qtl") <= ROWS_PER_TASK


def test_recommender_scoring_limits_rows_per_task_and_avoids_shuffling_list_buffers(
    spark, cramped, folder, written
):
    assert_same_rows(
        crop_recommendation_model(cramped, folder),
        crop_recommendation_model(spark, folder).toArrow(),
    )
    assert rows_per_task(written, "obs_date") <= ROWS_PER_TASK
    assert not any(shuffle.columns >= {"obs_date", "buf"} for shuffle in written)
