"""Test the output and failure recovery of the weekly ingest and the scheduled pipeline."""

from datetime import date

import pytest

from furrow.plans import weekly
from furrow.plans.dataset.transform import BatchTransform
from furrow.plans.ingest.collect import Ingest, pending_keys
from furrow.plans.ingest.history import append_new_batches
from furrow.plans.ingest.upsert import ObservationTable
from furrow.schemas import MARKET_OBS, MARKET_QUOTES, PAIR_KEY
from furrow.sources.batch_table import BatchTable
from furrow.sources.ledger import Ledger
from furrow.sources.tables import Tables
from tests.building import (
    RUN_DATE,
    observation,
    make_quote,
    make_weather_response,
    write_tables,
)
from tests.comparing import collect_sorted_tuples
from tests.failing import InjectedFailure, inject_failures

INGESTED_ROWS = [
    ("Alder", "Onion", 2200, 31.0),
    ("Alder", "Teff", None, 31.0),
    ("Birch", "Onion", None, 25.0),
]
ALL_PAIRS = [
    ("Alder", "Onion"),
    ("Alder", "Teff"),
    ("Birch", "Onion"),
    ("Birch", "Teff"),
]


@pytest.fixture
def tables(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path / "tables",
        target_districts=[("Alder", "North"), ("Birch", None)],
        target_commodities=[("Onion",), ("Teff",)],
        extraction_log=[
            ("2024-12-29", "Birch", "Side Yard", "Teff"),
            ("2024-12-22", "Alder", "Side Yard", "Onion"),
        ],
        market_quotes=[
            make_quote(9, "2024-12-29T08:00", 2100),
            make_quote(2, "2024-12-29T09:00", 2200),
            make_quote(3, "2024-12-29T10:00", 2300, apmc_name="Side Yard"),
            make_quote(4, "2024-12-29T10:00", 2400, quote_date=date(2024, 12, 28)),
            make_quote(5, "2024-12-29T10:00", 900, "Birch", "Teff"),
        ],
        weather_responses=[
            make_weather_response(1, "2024-12-29T23:59:59", 31),
            make_weather_response(2, "2024-12-30T00:00", 32),
            make_weather_response(3, "2024-12-29T08:00", 33, "Birch"),
            make_weather_response(4, "2024-12-29T09:00", 34, "Birch", status_code=429),
        ],
    )
    return Tables(spark, tables_dir)


def values(df):
    return collect_sorted_tuples(df, *PAIR_KEY, "modal_price_rs_qtl", "temperature")


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def test_ingest_lands_keys_missing_from_ledger_and_is_idempotent(tables, tmp_path):
    ingest = Ingest.under(str(tmp_path), tables, RUN_DATE)
    assert ingest.run().row_count == 3
    assert values(ingest.landed()) == INGESTED_ROWS
    assert collect_sorted_tuples(ingest.logged(), *PAIR_KEY) == ALL_PAIRS

    mtimes_before = get_file_mtimes(tmp_path)
    assert ingest.run() is None
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_ledger_starts_empty_without_extraction_log(tables, tmp_path):
    (tmp_path / "tables/extraction_log.parquet").unlink()
    ingest = Ingest.under(str(tmp_path), tables, RUN_DATE)
    ingest.run()
    assert (
        collect_sorted_tuples(ingest.landed(), *PAIR_KEY)
        == collect_sorted_tuples(ingest.logged(), *PAIR_KEY)
        == ALL_PAIRS
    )


def test_targets_can_be_read_from_csv(tables, tmp_path):
    (tmp_path / "tables/target_commodities.parquet").unlink()
    (tmp_path / "tables/target_commodities.csv").write_text("Commodity\nTeff\n")
    assert collect_sorted_tuples(pending_keys(tables.spark, tables.folder)) == [
        ("2024-12-29", "Alder", "Alder-Market-Yard", "Teff")
    ]


def test_logged_key_without_data_is_backfilled_once(tables, tmp_path):
    ingest = Ingest.under(str(tmp_path), tables, RUN_DATE)
    ingest.recollect(tables.market_obs)
    assert ingest.recollect(tables.market_obs) is None
    assert values(ingest.landed()) == [("Birch", "Teff", 900, 25.0)]


@pytest.mark.parametrize("after_the_work", [False, True])
def test_ledger_write_failure_is_retried_without_duplicates(
    tables, tmp_path, monkeypatch, after_the_work
):
    inject_failures(monkeypatch, Ledger, "append", after_the_work=after_the_work)
    (output,) = weekly.run_weekly_pipeline(tables, str(tmp_path), RUN_DATE).published

    ingest = Ingest.under(str(tmp_path), tables, RUN_DATE)
    assert values(output.read_dataset()) == values(ingest.landed()) == INGESTED_ROWS
    assert collect_sorted_tuples(ingest.logged(), *PAIR_KEY) == ALL_PAIRS


def test_next_run_processes_landed_but_untransformed_batch(
    tables, tmp_path, monkeypatch
):
    inject_failures(monkeypatch, BatchTransform, "batch", times=2)
    with pytest.raises(InjectedFailure):
        weekly.run_weekly_pipeline(tables, str(tmp_path), RUN_DATE)

    report = weekly.run_weekly_pipeline(tables, str(tmp_path), RUN_DATE)
    assert report.landed is None
    assert values(report.published[0].read_export()) == INGESTED_ROWS
    assert weekly.run_weekly_pipeline(
        tables, str(tmp_path), RUN_DATE
    ) == weekly.WeeklyReport(None, [])


def test_stage_failing_twice_aborts_downstream_stages(tables, tmp_path, monkeypatch):
    inject_failures(monkeypatch, weekly, "refresh_lookups", times=2)
    with pytest.raises(InjectedFailure):
        weekly.run_weekly_pipeline(tables, str(tmp_path / "base"), RUN_DATE)
    assert not (tmp_path / "base").exists()


def test_append_new_batches_never_overwrites_existing_batch(spark, frame, tmp_path):
    table = BatchTable(spark, str(tmp_path), MARKET_OBS)
    append_new_batches(table, frame(spark, MARKET_OBS, [observation(price=1)]))
    mtimes_before = get_file_mtimes(tmp_path)
    append_new_batches(table, frame(spark, MARKET_OBS, [observation(price=2)]))
    assert get_file_mtimes(tmp_path) == mtimes_before

    append_new_batches(
        table,
        frame(
            spark,
            MARKET_OBS,
            [observation(price=2), observation(obs_date="2024-06-09", price=3)],
        ),
    )
    assert collect_sorted_tuples(table.read(), "modal_price_rs_qtl") == [(1,), (3,)]


def test_merge_quotes_is_idempotent_and_ignores_stale_quotes(spark, frame, tmp_path):
    table = ObservationTable(spark, str(tmp_path))
    table.create_if_absent(
        frame(spark, MARKET_OBS, [observation(obs_date="2024-05-05"), observation()])
    )
    newer_quotes = [
        make_quote(2, "2024-06-02T10:00", 2200, arrival_quantity_qtl=None),
        make_quote(3, "2024-06-03T10:00", 2300),
    ]
    for quotes in (
        newer_quotes,
        [make_quote(1, "2024-06-02T09:00", 2100)],
        newer_quotes,
    ):
        table.merge_quotes(frame(spark, MARKET_QUOTES, quotes))
        assert collect_sorted_tuples(
            table.read(),
            "obs_date",
            "quote_id",
            "arrival_quantity_qtl",
            "temperature",
            "origin",
        ) == [
            ("2024-05-05", None, 100, 30.0, "kept"),
            ("2024-06-02", 2, None, 30.0, "updated"),
            ("2024-06-03", 3, 100, None, "inserted"),
        ]
    assert table.table.folders()["2024-05"] == table.table.folders(version=0)["2024-05"]
