"""End-to-end CLI tests on handcrafted tables."""

import pytest

from furrow.catalog import QUERIES
from furrow.cli import main
from furrow.plans.dataset.object_store import BatchStore
from furrow.schemas import CROP_METADATA, DATASET, MARKET_QUOTES, SOIL_LOOKUP
from furrow.sources.ledger import Ledger
from furrow.streaming.yard_prices import LatestPrices
from tests.building import (
    to_struct_type,
    observation,
    make_quote,
    write_parquet,
    write_tables,
)
from tests.comparing import collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("spark")


def run(command: str, *flags: str, **options) -> int:
    option_args = [
        arg
        for name, value in options.items()
        for arg in (f"--{name.replace('_', '-')}", str(value))
    ]
    return main([command, *flags, *option_args])


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("tables"),
        target_districts=[("Alder", "North"), ("Birch", "North")],
        target_commodities=[("Onion",)],
        soil_lookup=[("Alder", "Clay", 250, 40, 300, 7.2, "Balanced")],
        market_quotes=[make_quote(1, "2024-12-29T08:00", 2100)],
        market_obs=[
            observation(obs_date=f"2024-0{month}-07", price=1500)
            for month in range(1, 9)
        ],
    )


@pytest.fixture(scope="module")
def base(spark, tables, tmp_path_factory):
    """Run the weekly pipeline once and return its base directory."""
    base_dir = tmp_path_factory.mktemp("base")
    assert (
        run(
            "weekly", "--workbooks", tables=tables, base=base_dir, run_date="2024-12-29"
        )
        == 0
    )
    return base_dir


def test_weekly_publishes_dataset_in_all_formats(spark, base):
    (output_dir,) = base.glob("processed/*/build=*")
    dataset_df = spark.read.parquet(str(output_dir / "dataset"))
    assert dataset_df.schema == DATASET
    assert collect_sorted_tuples(dataset_df, "District", "Modal_Price_Rs_Qtl", "N") == [
        ("Alder", 2100, 250),
        ("Birch", None, None),
    ]
    assert list(output_dir.glob("export/*.csv")) and list(
        output_dir.glob("workbooks/*.xlsx")
    )


def test_run_without_new_keys_fails_only_with_fail_if_idle(tables, base, caplog):
    assert run("weekly", tables=tables, base=base, run_date="2024-12-29") == 0
    assert "no new keys" in caplog.text
    assert (
        run("weekly", "--fail-if-idle", tables=tables, base=base, run_date="2024-12-29")
        == 1
    )


def test_failed_command_exits_with_1(tmp_path):
    assert (
        run(
            "ingest",
            tables=tmp_path / "absent",
            raw=tmp_path / "raw",
            ledger=tmp_path / "log",
            source="pages",
        )
        == 1
    )
    assert (
        run("weekly", tables=tmp_path / "absent", base=tmp_path / "base", retry_delay=0)
        == 1
    )
    assert not list(tmp_path.iterdir())


def test_usage_error_exits_with_2():
    with pytest.raises(SystemExit, match="2"):
        run("weekly", tables="a", base="b", run_date="29.12.2024")


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit, match="0"):
        run("query", "--help")
    assert set(QUERIES) <= set(capsys.readouterr().out.split())


def test_transform_works_with_starter_lookups(spark, base, tmp_path):
    assert run("publish-lookups", output=tmp_path / "lookups") == 0
    assert (
        run(
            "transform",
            raw=base / "raw",
            lookups=tmp_path / "lookups",
            output=tmp_path / "processed",
        )
        == 0
    )
    assert (
        spark.read.parquet(str(tmp_path / "processed/*/build=*/dataset")).count() == 2
    )


def test_transform_rejects_duplicate_lookup_keys(base, tmp_path, caplog):
    (tmp_path / "soil_lookup.csv").write_text(",".join(SOIL_LOOKUP.names))
    (tmp_path / "crop_metadata.csv").write_text(
        ",".join(CROP_METADATA.names) + "\nOnion,Rabi,Low,1,1,High" * 2
    )
    assert (
        run(
            "transform",
            raw=base / "raw",
            lookups=tmp_path,
            output=tmp_path / "processed",
        )
        == 1
    )
    assert "'Onion' is listed 2 times" in caplog.text
    assert not (tmp_path / "processed").exists()


@pytest.mark.parametrize("command", ["backfill", "history"])
def test_historical_dataset_contains_every_observation(
    spark, tables, tmp_path, command
):
    assert run(command, tables=tables, output=tmp_path) == 0
    (dataset_dir,) = tmp_path.rglob("dataset")
    dates = collect_sorted_tuples(spark.read.parquet(str(dataset_dir)), "Date")
    assert dates == [(f"2024-0{month}-07",) for month in range(1, 9)]


def test_repaired_ledger_contains_each_key_once(spark, tmp_path):
    logged_keys = [("2024-06-02", "Alder", "Alder-Market-Yard", "Onion")] * 2
    tables_dir = write_tables(
        tmp_path,
        extraction_log=logged_keys,
        market_obs=[observation(), *[observation("Birch")] * 2],
    )
    for _ in range(2):
        assert run("repair-ledger", tables=tables_dir, ledger=tmp_path / "ledger") == 0
        assert collect_sorted_tuples(
            Ledger(spark, str(tmp_path / "ledger")).read(), "district"
        ) == [("Alder",), ("Birch",)]
    merged_df = QUERIES["ledger_merge"](spark, tables_dir)
    assert collect_sorted_tuples(merged_df, "district", "was_added") == [
        ("Alder", False),
        ("Birch", True),
    ]


def test_loaded_batches_are_queryable(spark, base, tmp_path):
    assert run("load", raw=base / "raw", output=tmp_path / "market_obs.parquet") == 0
    assert (
        run(
            "query",
            name="latest_price_per_key",
            tables=tmp_path,
            output=tmp_path / "result",
        )
        == 0
    )
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "result")), "district", "modal_price_rs_qtl"
    ) == [("Alder", 2100)]


def test_trained_model_predicts_prices_for_new_batch(spark, tables, base, tmp_path):
    model_dir = tmp_path / "model"
    predictions_dir = tmp_path / "scored"
    assert run("train", model="price", tables=tables, output=model_dir) == 0
    assert (
        run(
            "predict",
            target="price",
            trained=model_dir,
            raw=base / "raw",
            lookups=base / "lookups",
            output=predictions_dir,
        )
        == 0
    )
    predictions = collect_sorted_tuples(
        spark.read.parquet(str(predictions_dir)), "district", "predicted_price"
    )
    assert predictions == [
        ("Alder", pytest.approx(1500)),
        ("Birch", pytest.approx(1500)),
    ]


def test_stream_processes_available_data_and_stops(spark, tmp_path):
    write_parquet(
        tmp_path / "inbox/1.parquet", MARKET_QUOTES, [make_quote(1, "2024-12-29T08:00")]
    )
    assert (
        run(
            "stream",
            job="price-board",
            inbox=tmp_path / "inbox",
            output=tmp_path / "board",
        )
        == 0
    )
    assert collect_sorted_tuples(
        LatestPrices(spark, str(tmp_path / "board")).result(), "quote_id"
    ) == [(1,)]


def test_stream_processes_backlog_in_micro_batches(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "board"
    for quote_id in (1, 2):
        write_parquet(
            input_dir / f"{quote_id}.parquet",
            MARKET_QUOTES,
            [make_quote(quote_id, "2024-12-29T08:00")],
        )
    assert (
        run(
            "stream",
            job="price-board",
            inbox=input_dir,
            output=output_dir,
            files_per_increment=1,
        )
        == 0
    )
    assert collect_sorted_tuples(
        LatestPrices(spark, str(output_dir)).result(), "quote_id"
    ) == [(2,)]
    assert (output_dir / "checkpoint/commits/1").exists()


def test_stream_dataset_matches_weekly_output_and_adds_batch_id(spark, base, tmp_path):
    (weekly_dir,) = (base / "processed").iterdir()
    assert (
        run(
            "stream-dataset",
            raw=base / "raw",
            lookups=base / "lookups",
            labels=weekly_dir,
            output=tmp_path,
        )
        == 0
    )
    streamed_df = spark.read.parquet(str(tmp_path / "dataset"))
    assert collect_sorted_tuples(streamed_df, *DATASET.names) == collect_sorted_tuples(
        spark.read.parquet(str(weekly_dir / "build=*/dataset"))
    )
    assert collect_sorted_tuples(streamed_df.select("batch_id").distinct()) == [
        (weekly_dir.name.removeprefix("batch-"),)
    ]


def test_single_file_batches_are_logged_and_streamed_without_conversion(
    spark, tables, base, tmp_path
):
    raw_dir, (weekly_dir,) = tmp_path / "raw", (base / "processed").iterdir()
    schema = to_struct_type(
        "Date string, District string, APMC_Name string, Commodity string, Modal_Price_Rs_Qtl long"
    )
    write_parquet(
        raw_dir / "prices_20241229_060000.parquet",
        schema,
        [("2024-12-29", "Alder", "East", "Onion", 1900)],
    )

    assert (
        run(
            "stream-dataset",
            raw=raw_dir,
            lookups=base / "lookups",
            labels=weekly_dir,
            output=tmp_path / "stream",
        )
        == 0
    )
    streamed_df = spark.read.parquet(str(tmp_path / "stream/dataset"))
    assert collect_sorted_tuples(
        streamed_df, "batch_id", "Date", "Modal_Price_Rs_Qtl"
    ) == [("20241229_060000", "2024-12-29", 1900)]

    assert (
        run(
            "ingest",
            tables=tables,
            raw=raw_dir,
            ledger=tmp_path / "ledger",
            run_date="2024-12-29",
        )
        == 0
    )
    assert collect_sorted_tuples(
        spark.read.parquet(str(raw_dir / "batch_id=*")), "district"
    ) == [("Birch",)]


def test_transform_and_stream_read_mixed_schemas_in_one_batch(spark, base, tmp_path):
    raw_dir, (weekly_dir,) = tmp_path / "raw", (base / "processed").iterdir()
    schema_variants = {
        "east_20241229_060000.parquet": (
            "modal_price_rs_qtl long, humidity long",
            (1900, 61),
        ),
        "west_20241229_060000.parquet": (
            "modal_price_rs_qtl long, humidity double",
            (2000, 60.5),
        ),
        "batch_id=20241229_060000/a.parquet": (
            "modal_price_rs_qtl string, humidity_pct double",
            ("2,100", 41.5),
        ),
    }
    for relative_path, (schema_ddl, row) in schema_variants.items():
        write_parquet(raw_dir / relative_path, to_struct_type(schema_ddl), [row])
    assert (
        run(
            "transform",
            raw=raw_dir,
            lookups=base / "lookups",
            output=tmp_path / "batch",
        )
        == 0
    )
    assert (
        run(
            "stream-dataset",
            raw=raw_dir,
            lookups=base / "lookups",
            labels=weekly_dir,
            output=tmp_path / "stream",
        )
        == 0
    )
    for dataset_path in ("batch/*/build=*/dataset", "stream/dataset"):
        actual = collect_sorted_tuples(
            spark.read.parquet(str(tmp_path / dataset_path)),
            "Modal_Price_Rs_Qtl",
            "humidity",
        )
        assert actual == [(1900, 61.0), (2000, 60.5), (2100, 41.5)]


def test_weekly_and_streaming_runs_share_stable_label_codes(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path / "tables",
        target_districts=[("Alder", None), ("Birch", None)],
        target_commodities=[("Onion",)],
        market_obs=[observation("Birch"), observation("Cedar")],
        market_quotes=[make_quote(1, "2024-12-29T08:00")],
    )
    base_dir = tmp_path / "base"
    dictionary_dir = tmp_path / "codes"
    assert run("extend-labels", tables=tables_dir, output=dictionary_dir) == 0
    assert (
        run(
            "weekly",
            tables=tables_dir,
            base=base_dir,
            run_date="2024-12-22",
            dictionary=dictionary_dir,
            retry_delay=0,
        )
        == 0
    )
    assert (
        run(
            "weekly",
            "--cleanse",
            tables=tables_dir,
            base=base_dir,
            run_date="2024-12-29",
            dictionary=dictionary_dir,
            retry_delay=0,
        )
        == 0
    )
    assert (
        run(
            "stream-dataset",
            raw=base_dir / "raw",
            lookups=base_dir / "lookups",
            labels=dictionary_dir,
            output=tmp_path,
        )
        == 0
    )

    def read_district_codes(output_dir):
        return collect_sorted_tuples(
            spark.read.parquet(str(output_dir / "dataset")),
            "District",
            "District_Encoded",
        )

    uncleansed_dir, cleansed_dir = sorted(base_dir.glob("processed/*/build=*"))
    assert read_district_codes(uncleansed_dir) == [("Alder", 2), ("Birch", 0)]
    assert read_district_codes(cleansed_dir) == [("Alder", 2)]
    assert read_district_codes(tmp_path) == sorted(
        read_district_codes(uncleansed_dir) * 2
    )
    assert collect_sorted_tuples(
        spark.read.parquet(str(cleansed_dir / "quarantine")), "district", "reasons"
    ) == [("Birch", "no_price")]


def test_publish_populates_batch_store(spark, tables, tmp_path):
    assert run("publish", tables=tables, store=tmp_path) == 0
    assert BatchStore(spark, str(tmp_path)).read_export().count() == 8
