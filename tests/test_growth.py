"""Test what jobs shuffle, sort and store when their input exceeds the small-input threshold."""

import gzip
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from furrow.operators.sizing import SMALL_INPUT_SETTING
from furrow.plans.dataset.cleansed import build_cleansed
from furrow.plans.dataset.object_store import BatchStore
from furrow.plans.ingest.history import deduplicate, raw_batch_landing
from furrow.plans.ingest.ledger_upkeep import ledger_merge
from furrow.plans.ingest.upsert import observation_upsert
from furrow.plans.market.series import smooth_prices, compute_price_trends
from furrow.plans.market.snapshots import get_latest_prices
from furrow.plans.models.crops import train_recommender
from furrow.plans.models.forecast import train_forecaster
from furrow.plans.models.prices import train_break_even_classifier, train_price_model
from furrow.schemas import MARKET_OBS, OBSERVATION_KEY
from furrow.sources.lookups import Lookups
from furrow.sources.tables import Tables
from furrow.streaming.dataset import HistoryStream, build_stream_with_prefit_codes
from tests.building import observation, make_quote, write_tables
from tests.comparing import assert_same_rows, get_physical_plan

MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
DISTRICTS = [f"District {number}" for number in range(300)]
DATES = [f"2024-{month:02}-06" for month in range(5, 12)]
NUM_KEYS = len(DISTRICTS) * len(DATES)
SMALL_SHUFFLE_THRESHOLD = NUM_KEYS / 10


@pytest.fixture
def tables(spark, tmp_path):
    """Create small lookups and observations above the small-input threshold, with ten re-ingested at a new price."""
    session = spark.newSession()
    session.conf.set(SMALL_INPUT_SETTING, "16k")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "30k")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    rows = [
        observation(name, obs_date=day, price=900 + i)
        for day in DATES
        for i, name in enumerate(DISTRICTS)
    ]
    duplicates = [
        {**row, "batch_id": rows[-1]["batch_id"], "modal_price_rs_qtl": 7}
        for row in rows[:10]
    ]
    tables_dir = write_tables(
        tmp_path / "tables",
        market_obs=rows + duplicates,
        extraction_log=[
            tuple(row[name] for name in OBSERVATION_KEY)
            for row in rows[:-5] + duplicates
        ],
        market_quotes=[
            make_quote(i, f"{day} 08:00", district=DISTRICTS[20])
            for i, day in enumerate(DATES)
        ],
        soil_lookup=[
            (name, "Loam", i, 40, 300, 7.0, "Even")
            for i, name in enumerate(DISTRICTS[:200])
        ],
        crop_metadata=[("Onion", "Rabi", "Medium", 10_000, 1.0, "High")],
    )
    return Tables(session, tables_dir)


def collect_shuffle_metrics(df: DataFrame) -> list[tuple[set[str], int]]:
    """Execute the DataFrame and return the column names and row count of each shuffle in its plan."""
    execution = df.select("*")._jdf.queryExecution()
    execution.toRdd().count()
    shuffles, nodes = [], [execution.executedPlan()]
    while nodes:
        node = nodes.pop()
        nodes += map(node.children().apply, range(node.children().size()))
        if node.nodeName() == "Exchange":
            columns = {name.lower() for name in node.schema().fieldNames()}
            shuffles.append(
                (columns, node.metrics().apply("shuffleRecordsWritten").value())
            )
    return shuffles


def count_shuffled_rows(shuffles: list[tuple[set[str], int]], *columns: str) -> int:
    return sum(
        count
        for shuffled_columns, count in shuffles
        if shuffled_columns >= set(columns)
    )


@pytest.fixture
def writes(monkeypatch):
    """Record the ``shuffles`` and ``scan_sizes`` (maxPartitionBytes) of all Parquet writes."""
    recorded = SimpleNamespace(shuffles=[], scan_sizes=[])
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        recorded.shuffles += collect_shuffle_metrics(writer._df)
        recorded.scan_sizes.append(
            int(writer._df.sparkSession.conf.get(MAX_PARTITION_BYTES_CONF).rstrip("b"))
        )
        return original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return recorded


def test_batch_store_compresses_exports_and_uses_small_scan_partitions(
    tables, writes, tmp_path
):
    store = BatchStore(tables.spark, str(tmp_path / "store"))
    original_max_bytes = tables.spark.conf.get(MAX_PARTITION_BYTES_CONF)
    store.publish(tables.market_obs, Lookups.from_tables(tables))
    exports = [
        gzip.decompress(path.read_bytes()).splitlines()
        for path in tmp_path.rglob("*.csv.gz")
    ]
    assert all(lines[0].startswith(b"N,P,K,") for lines in exports)
    assert (
        sum(len(lines) - 1 for lines in exports)
        == store.read_export().count()
        == NUM_KEYS + 10
    )
    assert set(writes.scan_sizes) == {16 * 1024}
    assert tables.spark.conf.get(MAX_PARTITION_BYTES_CONF) == original_max_bytes


def test_price_model_shuffles_training_rows_once_without_features(
    tables, writes, tmp_path
):
    tables.spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "4600")
    backtest = train_price_model(
        tables.market_obs, Lookups.from_tables(tables), str(tmp_path / "model")
    )
    assert backtest.metrics["model_error"] < backtest.metrics["baseline_error"]
    assert count_shuffled_rows(writes.shuffles, "batch_id") < SMALL_SHUFFLE_THRESHOLD
    assert count_shuffled_rows(writes.shuffles, "npk_ratio") <= backtest.metrics["rows"]


def test_classifier_shuffles_training_rows_once_without_features(
    tables, writes, tmp_path
):
    tables.spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "4600")
    backtest = train_break_even_classifier(
        tables.market_obs, Lookups.from_tables(tables), str(tmp_path / "model")
    )
    assert backtest.metrics["area_under_roc"] > 0.99
    assert count_shuffled_rows(writes.shuffles, "batch_id") < SMALL_SHUFFLE_THRESHOLD
    assert count_shuffled_rows(writes.shuffles, "npk_ratio") <= backtest.metrics["rows"]


def test_history_stream_shuffles_new_observations_only_to_partition_keys(
    tables, writes
):
    job = build_stream_with_prefit_codes(HistoryStream, tables, "20240801")
    job.raw.land(tables.market_obs.drop("batch_id"))
    job.start(job.raw.watch()).awaitTermination()
    assert job.result().count() == NUM_KEYS
    assert count_shuffled_rows(writes.shuffles, "temperature") < SMALL_SHUFFLE_THRESHOLD
    assert count_shuffled_rows(writes.shuffles, "apmc") == count_shuffled_rows(
        writes.shuffles, "apmc", "day"
    )


def test_upsert_shuffles_unchanged_rows_only_to_partition_by_month(tables, writes):
    origin_counts_df = (
        observation_upsert(tables.spark, tables.folder).groupBy("origin").count()
    )
    assert dict(origin_counts_df.collect()) == {
        "kept": NUM_KEYS - len(DATES),
        "updated": len(DATES),
    }
    assert (
        count_shuffled_rows(writes.shuffles, "temperature")
        - count_shuffled_rows(writes.shuffles, "temperature", "part")
        < SMALL_SHUFFLE_THRESHOLD
    )


def test_cleansing_shuffles_only_duplicate_observations(tables, writes, tmp_path):
    output = build_cleansed(
        tables.market_obs, Lookups.from_tables(tables), str(tmp_path / "out")
    )
    assert output.read_dataset().filter("Modal_Price_Rs_Qtl >= 900").count() == NUM_KEYS
    assert (
        count_shuffled_rows(writes.shuffles, "batch_id", "temperature")
        < SMALL_SHUFFLE_THRESHOLD
    )


def test_ledger_merge_deduplicates_without_extra_shuffle_of_unique_keys(tables, writes):
    added_counts_df = (
        ledger_merge(tables.spark, tables.folder).groupBy("was_added").count()
    )
    assert dict(added_counts_df.collect()) == {False: NUM_KEYS - 5, True: 5}
    assert count_shuffled_rows(writes.shuffles, "hash") >= NUM_KEYS - 5
    assert writes.scan_sizes[-1] == 16 * 1024


def test_latest_prices_use_small_scan_partitions(tables, writes):
    assert get_latest_prices(tables.market_obs).filter("age_days = 0").count() == len(
        DISTRICTS
    )
    assert writes.scan_sizes == [3 * 16 * 1024]


def test_forecaster_sorts_only_duplicate_observations_by_batch(
    tables, writes, tmp_path
):
    assert train_forecaster(tables.market_obs, str(tmp_path / "model")).metrics[
        "rows"
    ] == 2 * len(DISTRICTS)
    assert count_shuffled_rows(writes.shuffles, "batch_id") < SMALL_SHUFFLE_THRESHOLD


def test_smoothing_collects_lists_after_shuffle(tables):
    smoothed_df = smooth_prices(tables.market_obs)
    operators = re.findall(
        r"^\(\d+\) (\w+)", get_physical_plan(smoothed_df), re.MULTILINE
    )
    assert "Exchange" not in operators[operators.index("ObjectHashAggregate") :]
    assert (
        count_shuffled_rows(collect_shuffle_metrics(smoothed_df), "batch_id")
        < SMALL_SHUFFLE_THRESHOLD
    )
    assert smoothed_df.filter(F.col("point_count") == len(DATES)).count() == len(
        DISTRICTS
    )


def test_trends_sort_only_duplicate_observations_by_batch(spark, tables):
    trends_df = compute_price_trends(tables.market_obs)
    assert (
        count_shuffled_rows(collect_shuffle_metrics(trends_df), "batch_id")
        < SMALL_SHUFFLE_THRESHOLD
    )
    assert_same_rows(
        trends_df,
        compute_price_trends(Tables(spark, tables.folder).market_obs).toArrow(),
    )


def test_batch_landing_uses_small_scan_partitions_and_counts_without_shuffling_keys(
    tables, writes
):
    batches_df = raw_batch_landing(tables.spark, tables.folder)
    assert batches_df.agg(F.sum("row_count"), F.sum("key_count")).first() == (
        NUM_KEYS + 10,
        NUM_KEYS + 10,
    )
    assert (
        count_shuffled_rows(collect_shuffle_metrics(batches_df), "district")
        < SMALL_SHUFFLE_THRESHOLD
    )
    assert set(writes.scan_sizes) == {16 * 1024}


def test_recommender_sorts_only_duplicate_observations_by_batch(
    tables, writes, tmp_path
):
    backtest = train_recommender(
        tables.market_obs, tables.soil_lookup, str(tmp_path / "model")
    )
    assert backtest.metrics["rows"] == 2 * len(DISTRICTS)
    assert count_shuffled_rows(writes.shuffles, "batch_id") < SMALL_SHUFFLE_THRESHOLD


def test_deduplicate_does_not_shuffle_unique_keys(spark, tables, frame):
    edge_cases = [
        observation(batch_id=None),
        observation(None),
        observation(None, price=5),
        observation("Birch", price=None),
    ]
    optimized_df, baseline_df = (
        deduplicate(
            Tables(session, tables.folder).market_obs.union(
                frame(session, MARKET_OBS, edge_cases)
            )
        )
        for session in (tables.spark, spark)
    )
    assert (
        count_shuffled_rows(collect_shuffle_metrics(optimized_df), "district")
        < SMALL_SHUFFLE_THRESHOLD
    )
    assert_same_rows(optimized_df, baseline_df.toArrow())
