"""Tests for the streaming jobs with late, duplicate and out-of-order input, and recovery from mid-batch failures."""

from datetime import date, datetime
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from furrow import storage
from furrow.schemas import MARKET_OBS, MARKET_QUOTES, WEATHER_RESPONSES
from furrow.sources.ledger import Ledger
from furrow.sources.tables import Tables
from furrow.sources.versioned_table import VersionedTable
from furrow.streaming.daily import DailyPrices, DailyWeather
from furrow.streaming.dataset import HistoryStream, build_stream_with_prefit_codes
from furrow.streaming.enrichment import QuoteWeatherJoin
from furrow.streaming.ingest import BoundedDedup, LedgerIngest, stream_dedup_ingest
from furrow.streaming.jobs import read_file_stream
from furrow.streaming.latest_rows import select_layers_to_compact
from furrow.streaming.outages import FeedOutages
from furrow.streaming.replay import build_quote_replay_source, replay
from furrow.streaming.yard_prices import PriceChangeAlerts, LatestPrices
from tests.building import (
    observation,
    make_quote,
    make_weather_response,
    write_parquet,
    write_tables,
)
from tests.comparing import run_sql, collect_sorted_tuples
from tests.failing import InjectedFailure, inject_failures


class StreamingJobHarness:
    """Writes rows to a job's input directories and runs it from its checkpoint until all input is processed."""

    def __init__(self, spark, folder, kind, *schemas):
        self.job = kind(spark, str(folder / "job"))
        self._inboxes = {
            folder / f"inbox-{index}": schema for index, schema in enumerate(schemas)
        }
        self._numbers = count()
        for input_dir in self._inboxes:
            input_dir.mkdir()

    def arrivals(self):
        return [
            read_file_stream(self.job.spark, str(input_dir), schema)
            for input_dir, schema in self._inboxes.items()
        ]

    def run(self, *input_batches):
        for (input_dir, schema), rows in zip(self._inboxes.items(), input_batches):
            write_parquet(input_dir / f"{next(self._numbers)}.parquet", schema, rows)
        query = self.job.start(*self.arrivals())
        query.awaitTermination()
        return query

    def run_into_stop(self, *input_batches):
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            self.run(*input_batches)


def test_ledger_ingest_writes_each_key_once_after_failure_and_checkpoint_loss(
    spark, tmp_path, monkeypatch
):
    harness = StreamingJobHarness(spark, tmp_path, LedgerIngest, MARKET_QUOTES)
    inject_failures(monkeypatch, Ledger, "append")
    harness.run_into_stop(
        [
            make_quote(2, "2024-12-20T08:00", apmc_name=None),
            make_quote(1, "2024-12-20T09:00"),
        ]
    )
    harness.run(
        [
            make_quote(3, "2024-12-20T10:00"),
            make_quote(4, "2024-12-29T10:00", quote_date=date(2023, 1, 1)),
        ]
    )

    replay_writer = harness.job.writer(*harness.arrivals()).option(
        "checkpointLocation", str(tmp_path / "new checkpoint")
    )
    replay_writer.trigger(availableNow=True).start().awaitTermination()
    assert collect_sorted_tuples(harness.job.result(), "quote_id", "apmc_name") == [
        (2, "Alder-Market-Yard"),
        (4, "Alder-Market-Yard"),
    ]
    assert collect_sorted_tuples(harness.job.ledger.read(), "date_scraped") == [
        ("2023-01-01",),
        ("2024-12-20",),
    ]


def test_micro_batch_file_listing_does_not_grow_with_batch_history(
    spark, tmp_path, monkeypatch
):
    harness = StreamingJobHarness(spark, tmp_path, LedgerIngest, MARKET_QUOTES)
    listed_names = []
    original_list_names = storage.list_names

    def spy_list_names(*args):
        names = original_list_names(*args)
        listed_names.extend(names)
        return names

    def count_listed_entries(num_batches, day):
        for i in range(num_batches):
            (tmp_path / f"job/raw/batch_id=20200101_{i:06d}").mkdir(exist_ok=True)
            (tmp_path / f"job/ledger/_logged_batches/batch-20200101_{i:06d}").touch()
        listed_names.clear()
        harness.run([make_quote(day, f"2024-12-{day}")])
        return len(listed_names)

    harness.run([make_quote(20, "2024-12-20")])
    monkeypatch.setattr(storage, "list_names", spy_list_names)
    assert count_listed_entries(5, 21) >= count_listed_entries(5000, 22)
    assert harness.job.ledger.read().count() == 3


def test_replay_with_skewed_timestamps_produces_three_micro_batches(spark, tmp_path):
    timestamps = ["2024-12-20", *["2024-12-21"] * 50, "2024-12-22"]
    tables = Tables(
        spark,
        write_tables(
            tmp_path,
            market_quotes=[make_quote(*args) for args in enumerate(timestamps)],
        ),
    )
    job = LedgerIngest(spark, str(tmp_path / "job"))
    replay(job, build_quote_replay_source(tables))
    assert len(job.raw.batch_ids()) == 3


def test_history_stream_resumes_and_skips_uncommitted_batch(
    spark, frame, tmp_path, monkeypatch
):
    tables = Tables(spark, write_tables(tmp_path, market_obs=[observation()]))
    job = build_stream_with_prefit_codes(HistoryStream, tables, "3")

    def write_raw_batch(*rows):
        job.raw.land(frame(spark, MARKET_OBS, rows).drop("batch_id"))

    write_raw_batch(observation(price=1), observation(price=1))
    inject_failures(monkeypatch, DataFrameWriter, "parquet", after_the_work=True)
    with pytest.raises(InjectedFailure):
        write_raw_batch(observation("Cedar"))
    inject_failures(monkeypatch, Ledger, "append")
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        job.start(job.raw.watch()).awaitTermination()
    write_raw_batch(observation(price=2), observation("Birch", price=3))
    job.start(job.raw.watch()).awaitTermination()
    assert collect_sorted_tuples(
        job.result(), "District", "Modal_Price_Rs_Qtl", "District_Encoded"
    ) == [("Alder", 1, 0), ("Birch", 3, 1)]


def test_quotes_are_finalized_when_all_weather_calls_fail(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, QuoteWeatherJoin, MARKET_QUOTES, WEATHER_RESPONSES
    )
    harness.run(
        [make_quote(1, "2024-12-20"), make_quote(2, "2024-12-21")],
        [make_weather_response(9, "2024-12-22", status_code=500)],
    )
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "job/settled")), "quote_id"
    ) == [(1,)]
    assert collect_sorted_tuples(harness.job.result(), "quote_id", "is_fallback") == [
        (1, True),
        (2, True),
    ]


def test_bounded_dedup_allows_three_days_of_lateness_then_evicts_state(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, BoundedDedup, MARKET_QUOTES)
    oldest_date = date(2024, 12, 1)
    harness.run(
        [
            make_quote(1, "2024-12-01"),
            make_quote(2, "2024-12-04"),
            make_quote(3, "2024-12-04", quote_date=date(2025, 12, 4)),
        ]
    )
    harness.run(
        [
            make_quote(4, "2024-12-04T23:59", quote_date=oldest_date),
            make_quote(5, "2024-12-04T23:59", district="Birch", quote_date=oldest_date),
            make_quote(6, "2024-12-05T00:00", district="Cedar", quote_date=oldest_date),
        ]
    )
    query = harness.run([make_quote(7, "2024-12-20")])
    assert collect_sorted_tuples(harness.job.result(), "quote_id") == [
        (1,),
        (2,),
        (5,),
        (7,),
    ]
    assert [state.numRowsTotal for state in query.lastProgress.stateOperators] == [1, 1]


def test_bounded_dedup_keeps_one_intact_quote_per_valid_key(spark_at_scale, odd_dir):
    deduplicated_df = stream_dedup_ingest(spark_at_scale, odd_dir)
    sql = f"""
        SELECT {", ".join(deduplicated_df.columns)} FROM market_quotes
        WHERE CAST(received_at AS DATE) - quote_date BETWEEN 0 AND 3 AND district IS NOT NULL AND commodity IS NOT NULL
    """
    valid_rows = {tuple(row.values()) for row in run_sql(odd_dir, sql).to_pylist()}
    actual_rows = collect_sorted_tuples(deduplicated_df)
    assert set(actual_rows) <= valid_rows
    assert [row[:3] for row in actual_rows] == sorted({row[:3] for row in valid_rows})


def test_latest_prices_apply_revisions_and_ignore_late_quotes_for_older_dates(
    either_session, tmp_path
):
    harness = StreamingJobHarness(either_session, tmp_path, LatestPrices, MARKET_QUOTES)
    harness.run(
        [
            make_quote(2, "2024-12-20T10:00"),
            make_quote(5, "2024-12-20T10:00", district="Birch"),
        ]
    )
    harness.run(
        [
            make_quote(1, "2024-12-20T09:00"),
            make_quote(3, "2024-12-25T09:00", quote_date=date(2024, 12, 19)),
            make_quote(4, "2024-12-25T09:00", quote_date=date(2024, 12, 26)),
            make_quote(6, "2024-12-20T10:00", district="Birch"),
        ]
    )
    assert collect_sorted_tuples(harness.job.result(), "district", "quote_id") == [
        ("Alder", 2),
        ("Birch", 6),
    ]


def test_small_micro_batches_do_not_rewrite_large_latest_prices_table(
    spark_at_scale, tmp_path
):
    harness = StreamingJobHarness(spark_at_scale, tmp_path, LatestPrices, MARKET_QUOTES)
    harness.run(
        [make_quote(i, "2024-12-20", district=f"District {i}") for i in range(5000)]
    )
    initial_files = set(harness.job.result().inputFiles())
    for quote_id, day in ((5001, "22"), (5002, "21"), (5003, "19")):
        harness.run([make_quote(quote_id, f"2024-12-{day}", district="District 0")])
    assert initial_files < set(harness.job.result().inputFiles())
    assert collect_sorted_tuples(harness.job.result(), "quote_id") == [
        (i,) for i in (*range(1, 5000), 5001)
    ]


def test_compaction_bounds_layer_count_and_write_amplification():
    layer_sizes, total_written = {}, 0
    for batch_id in range(4096):
        layer_sizes[str(batch_id)] = 1 + sum(
            layer_sizes.pop(name)
            for name in select_layers_to_compact(layer_sizes, small=0)
        )
        total_written += layer_sizes[str(batch_id)]
        assert len(layer_sizes) <= 13
    assert total_written <= 4096 * 12
    assert select_layers_to_compact({"old": 90, "new": 1}, small=100) == ["new", "old"]


@pytest.mark.parametrize("after_the_work", [False, True])
def test_daily_prices_count_each_quote_once_after_restart(
    spark, tmp_path, monkeypatch, after_the_work
):
    harness = StreamingJobHarness(spark, tmp_path, DailyPrices, MARKET_QUOTES)
    late_quote = make_quote(
        1,
        "2024-12-29T10:00",
        1000,
        quote_date=date(2024, 1, 7),
        arrival_quantity_qtl=300,
    )
    harness.run([late_quote])
    inject_failures(
        monkeypatch, VersionedTable, "replace", after_the_work=after_the_work
    )
    harness.run_into_stop([late_quote, *[make_quote(2, "2024-01-07T10:00", 2000)] * 2])
    harness.run()
    assert collect_sorted_tuples(harness.job.result()) == [
        (date(2024, 1, 7), "Onion", 2, 1, 400, 1000, 2000, 1250.0)
    ]


def test_daily_weather_excludes_failed_calls_from_readings(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, DailyWeather, WEATHER_RESPONSES)
    # The truncated payload is synthetic test data.
    harness.run(
        [
            make_weather_response(1, "2024-12-21T10:00", payload='{"main":'),
            make_weather_response(2, "2024-12-20T10:00", 10),
        ]
    )
    harness.run([])
    harness.run(
        [
            make_weather_response(2, "2024-12-20T10:00", 10),
            make_weather_response(3, "2024-12-20T01:00", 20),
        ]
    )
    assert collect_sorted_tuples(
        harness.job.result(), "weather_date", "calls", "readings", "mean_temperature"
    ) == [
        (date(2024, 12, 20), 2, 2, 15.0),
        (date(2024, 12, 21), 1, 0, None),
    ]


def test_daily_weather_rewrites_only_affected_day_partitions(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, DailyWeather, WEATHER_RESPONSES)
    harness.run([make_weather_response(1, "2024-12-20T10:00")])
    initial_files = set(harness.job.result().inputFiles())
    harness.run([make_weather_response(2, "2024-12-21T10:00")])
    assert initial_files < set(harness.job.result().inputFiles())


def test_price_change_alerts_restore_last_price_after_restart(
    either_session, tmp_path, monkeypatch
):
    harness = StreamingJobHarness(
        either_session, tmp_path, PriceChangeAlerts, MARKET_QUOTES
    )
    harness.run([make_quote(1, "2024-12-20", 1000), make_quote(2, "2024-12-21", 1200)])
    inject_failures(monkeypatch, PriceChangeAlerts, "apply", after_the_work=True)
    harness.run_into_stop(
        [
            *[make_quote(3, "2024-12-22", 1500)] * 2,
            make_quote(4, "2024-12-22", 9000, "Birch"),
        ]
    )
    harness.run([make_quote(5, "2024-12-23", 1126), make_quote(6, "2024-12-23", 100)])
    assert collect_sorted_tuples(
        harness.job.result(), "quote_id", "previous_quote_id"
    ) == [(3, 2), (6, 5)]


@pytest.mark.parametrize("turns", ["qqqwww", "wwwqqq", "qwwqqw"])
def test_quote_weather_join_is_independent_of_stream_interleaving(
    spark, tmp_path, turns
):
    quote_batches = [
        [make_quote(1, "2024-12-20T08:00"), make_quote(2, "2024-12-20T12:00")],
        [
            make_quote(2, "2024-12-20T12:00"),
            make_quote(3, "2024-12-21T12:00"),
            make_quote(4, "2024-12-21T12:00:00.000001"),
        ],
        [
            make_quote(5, "2024-12-25T00:00"),
            make_quote(6, "2024-12-25T00:00", district=None),
        ],
    ]
    weather_batches = [
        [
            make_weather_response(10, "2024-12-20T09:00"),
            make_weather_response(11, "2024-12-20T12:00"),
        ],
        [
            make_weather_response(12, "2024-12-20T12:00"),
            make_weather_response(13, "2024-12-24T06:00"),
        ],
        [
            make_weather_response(14, "2024-12-24T23:00", status_code=500),
            make_weather_response(15, "2024-12-25T00:00:01"),
        ],
    ]
    harness = StreamingJobHarness(
        spark, tmp_path, QuoteWeatherJoin, MARKET_QUOTES, WEATHER_RESPONSES
    )
    for source in turns:
        harness.run(
            quote_batches.pop(0) if source == "q" else [],
            weather_batches.pop(0) if source == "w" else [],
        )
    expected = [(1, None), (2, 12), (3, 12), (4, None), (5, 13), (6, None)]
    assert (
        collect_sorted_tuples(harness.job.result(), "quote_id", "response_id")
        == expected
    )


def test_late_failure_merges_adjacent_outages(spark, tmp_path):
    def make_failed_response(response_id, day_and_time, status_code=429):
        return make_weather_response(
            response_id, f"2024-12-{day_and_time}", status_code=status_code
        )

    harness = StreamingJobHarness(spark, tmp_path, FeedOutages, WEATHER_RESPONSES)
    harness.run(
        [
            make_failed_response(1, "20T20:00"),
            make_failed_response(2, "21T08:00", None),
            make_failed_response(3, "21T14:00:00.000001"),
        ]
    )
    assert harness.job.result().count() == 3
    harness.run(
        [
            make_failed_response(1, "20T20:00"),
            make_failed_response(4, "21T02:00", 503),
            make_weather_response(5, "2024-12-21T11:00"),
        ]
    )
    isolated_failure_at = datetime(2024, 12, 21, 14, 0, 0, 1)
    assert collect_sorted_tuples(harness.job.result().drop("feed", "district")) == [
        (datetime(2024, 12, 20, 20), datetime(2024, 12, 21, 8), 3, 1),
        (isolated_failure_at, isolated_failure_at, 1, 1),
    ]
