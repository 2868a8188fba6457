"""Tests for the raw folder, the ledger and other stored tables, including recovery from failed writes."""

import shutil
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import parquet
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from furrow import storage
from furrow.schemas import LEGACY_OBS, LONG, MARKET_OBS, TEXT, select_fields, struct
from furrow.sources import raw_files
from furrow.sources.append_table import AppendTable
from furrow.sources.batch_table import BatchTable
from furrow.sources.ledger import Ledger
from furrow.sources.raw_folder import RawFolder
from furrow.sources.versioned_table import VersionedTable
from furrow.workspace import materialize, new_scratch_path, scratch_scope
from tests.building import observation, write_parquet
from tests.comparing import collect_sorted_tuples
from tests.failing import InjectedFailure, inject_failures, disable_directory_renames

KEY_VALUE_SCHEMA = struct(key=TEXT, value=LONG)
BATCH_SCHEMA = struct(**select_fields(MARKET_OBS, *MARKET_OBS.names[1:]))


def with_injected_failure(df):
    """Add a filter that fails any job that evaluates the DataFrame."""
    return df.filter(F.raise_error("made to fail").isNull())


def test_raw_folder_reads_mixed_schemas_as_one_table(spark, tmp_path):
    folder = tmp_path / "raw data"
    long_humidity_schema = struct(
        **{**select_fields(BATCH_SCHEMA, *BATCH_SCHEMA.names), "humidity": LONG}
    )
    legacy_schema = struct(**select_fields(LEGACY_OBS, *LEGACY_OBS.names[1:]))
    legacy_row = observation(
        price="3,480.50", arrival_quantity_qtl="NR", humidity_pct=41.5
    )
    capitalized_schema = struct(Date=TEXT, District=TEXT, Modal_Price_Rs_Qtl=LONG)
    write_parquet(
        folder / "batch_id=20240101_000000/a.parquet", legacy_schema, [legacy_row]
    )
    write_parquet(
        folder / "batch_id=20240102_000000/a.parquet",
        BATCH_SCHEMA,
        [observation(humidity=60.5)],
    )
    write_parquet(
        folder / "batch_id=20240102_000000/b.parquet",
        long_humidity_schema,
        [observation(humidity=61)],
    )
    write_parquet(
        folder / "raw_20240103_000000.parquet",
        capitalized_schema,
        [("2024-01-03", "Alder", 7)],
    )
    (folder / "batch_id=20240102_000000/notes.txt").write_text("not data")
    (folder / "raw_20250101_000000.parquet.tmp").write_text("not data")
    (folder / "batch_id=20250101_000000").mkdir()

    raw = RawFolder(spark, str(folder))
    assert collect_sorted_tuples(
        raw.read_all(),
        "batch_id",
        "obs_date",
        "modal_price_rs_qtl",
        "humidity",
        "source_shape",
    ) == [
        ("20240101_000000", "2024-06-02", 3481, 41.5, "legacy"),
        ("20240102_000000", "2024-06-02", 2000, 60.5, "current"),
        ("20240102_000000", "2024-06-02", 2000, 61.0, "current"),
        ("20240103_000000", "2024-01-03", 7, None, "current"),
    ]
    assert raw.newest_batch_id() == "20240103_000000"
    assert raw.read_batch("20240103_000000").dtypes == raw.read_all().dtypes
    assert collect_sorted_tuples(raw.read_batch("20240102_000000"), "humidity") == [
        (60.5,),
        (61.0,),
    ]


def test_read_batch_enforces_declared_types(spark, tmp_path):
    untyped_columns = {
        "Date": ["2024-01-01"],
        "Modal_Price_Rs_Qtl": [None],
        "Min_Price_Rs_Qtl": [1900.0],
        "extra": [[1]],
    }
    parquet.write_table(
        pa.table(untyped_columns), tmp_path / "raw_20240101_000000.parquet"
    )
    parquet.write_table(
        pa.table({"humidity": [True]}), tmp_path / "raw_20240102_000000.parquet"
    )

    raw = RawFolder(spark, str(tmp_path))
    batch_df = raw.read_batch("20240101_000000")
    assert collect_sorted_tuples(
        batch_df, "obs_date", "modal_price_rs_qtl", "min_price_rs_qtl"
    ) == [("2024-01-01", None, 1900)]
    with pytest.raises(TypeError, match="humidity cannot be of type boolean"):
        raw.read_batch("20240102_000000")


def test_batch_writes_are_atomic_with_increasing_ids(spark, frame, tmp_path):
    write_parquet(
        tmp_path / "raw_29991231_235959.parquet", BATCH_SCHEMA, [observation()]
    )
    raw = RawFolder(spark, str(tmp_path))
    df = frame(spark, BATCH_SCHEMA, [observation()] * 2)
    assert raw.land(frame(spark, BATCH_SCHEMA, [])) is None
    with pytest.raises(Exception, match="made to fail"):
        raw.land(with_injected_failure(df))
    assert raw.land(df).row_count == 2
    # The batch ID of the failed write is never reused.
    assert raw.batch_ids() == ["29991231_235959", "30000101_000001"]


def test_uncommitted_batch_is_invisible_to_readers(spark, frame, tmp_path, monkeypatch):
    disable_directory_renames(monkeypatch)
    raw = RawFolder(spark, str(tmp_path / "raw"))
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    raw.land(frame(spark, BATCH_SCHEMA, [observation()]))
    inject_failures(monkeypatch, DataFrameWriter, "parquet", after_the_work=True)
    with pytest.raises(InjectedFailure):
        raw.land(frame(spark, BATCH_SCHEMA, [observation("Birch")]))
    assert len(list((tmp_path / "raw").glob("*/*.parquet"))) == 2

    ledger.catch_up(raw)
    for df in (
        raw.read_all(),
        raw.read_uniform(BATCH_SCHEMA),
        raw.read_batch(raw.newest_batch_id()),
        ledger.read(),
    ):
        assert collect_sorted_tuples(df, "district") == [("Alder",)]


def test_files_with_same_timestamp_form_one_batch(spark, tmp_path):
    for district in ("East", "West"):
        write_parquet(
            tmp_path / f"raw/{district}_20240602_000000.parquet",
            BATCH_SCHEMA,
            [observation(district)],
        )
    raw = RawFolder(spark, str(tmp_path / "raw"))
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    ledger.catch_up(raw)
    for df in (raw.read_batch("20240602_000000"), raw.read_all(), ledger.read()):
        assert collect_sorted_tuples(df, "district") == [("East",), ("West",)]


def test_ledger_deduplicates_keys_and_prunes_day_partitions(spark, frame, tmp_path):
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    initial_rows = [
        observation(),
        observation(),
        observation(obs_date="2024-06-09"),
        observation(obs_date="some/day"),
    ]
    ledger.insert_missing(frame(spark, MARKET_OBS, initial_rows), "repair")
    initial_files = set(ledger.read().inputFiles())

    # Simulate the temporary files left by a job that is killed after its tasks have finished.
    shutil.copytree(
        tmp_path / "ledger/day=2024-06-09",
        tmp_path / "ledger/_temporary/0/task_1/day=2024-06-09",
    )
    ledger.insert_missing(
        frame(spark, MARKET_OBS, [*initial_rows, observation(apmc_name="Other")]),
        "repair",
    )

    assert collect_sorted_tuples(ledger.read(), "date_scraped", "apmc") == [
        ("2024-06-02", "Alder-Market-Yard"),
        ("2024-06-02", "Other"),
        ("2024-06-09", "Alder-Market-Yard"),
        ("some/day", "Alder-Market-Yard"),
    ]
    assert initial_files < set(ledger.read().inputFiles())
    assert len(ledger.read(["2024-06-09"]).inputFiles()) == 1


def test_ledger_catches_up_with_many_batches_in_one_append(spark, tmp_path):
    legacy_schema = struct(**select_fields(LEGACY_OBS, *LEGACY_OBS.names[1:]))
    legacy_row = observation("Birch", price="NR", arrival_quantity_qtl="12")
    write_parquet(
        tmp_path / "raw/raw_20240602_000000.parquet", legacy_schema, [legacy_row]
    )
    write_parquet(
        tmp_path / "raw/raw_20240603_000000.parquet",
        BATCH_SCHEMA,
        [observation(), observation("Birch")],
    )
    write_parquet(
        tmp_path / "raw/batch_id=20240604_000000/a.parquet",
        BATCH_SCHEMA,
        [observation(), observation("Cedar")],
    )
    (tmp_path / "raw/batch_id=20240605_000000").mkdir()

    raw = RawFolder(spark, str(tmp_path / "raw"))
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    for _ in range(2):
        ledger.catch_up(raw)
        assert collect_sorted_tuples(ledger.read(), "district") == [
            ("Alder",),
            ("Birch",),
            ("Cedar",),
        ]
        assert len(list((tmp_path / "ledger/day=2024-06-02").iterdir())) == 1


def test_batch_table_overwrites_only_incoming_batches(spark, frame, tmp_path):
    schema = struct(batch_id=TEXT, value=LONG)
    table = BatchTable(spark, str(tmp_path), schema)
    table.write_batches(frame(spark, schema, [("007", 1), ("a/b=c", 2), ("", 3)]))
    table.write_batches(frame(spark, schema, [("007", 4)]))
    assert table.batch_ids() == ["", "007", "a/b=c"]
    assert collect_sorted_tuples(table.read()) == [("", 3), ("007", 4), ("a/b=c", 2)]


def test_append_is_idempotent_per_batch(spark, frame, tmp_path):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    df = frame(spark, KEY_VALUE_SCHEMA, [("a", 1)])
    with pytest.raises(Exception, match="made to fail"):
        table.append(with_injected_failure(df), 0)
    assert table.read().isEmpty()
    for batch_id in (0, 0, 1):
        table.append(df, batch_id)
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("a", 1)]


def test_versioned_table_replace_is_atomic(spark, frame, tmp_path):
    table = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, F.col("key"))
    table.replace(frame(spark, KEY_VALUE_SCHEMA, [("a", 1), ("b", 2), ("c", 3)]))
    updates_df = frame(spark, KEY_VALUE_SCHEMA, [("a", 10)])
    with pytest.raises(Exception, match="made to fail"):
        table.replace(with_injected_failure(updates_df))
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("b", 2), ("c", 3)]

    table.replace(updates_df, emptied=["c"])
    assert collect_sorted_tuples(table.read()) == [("a", 10), ("b", 2)]
    assert table.folders()["b"] == table.folders(version=0)["b"]


def test_versioned_table_vacuums_only_its_own_unreferenced_folders(
    spark, frame, tmp_path
):
    previous_run_table, table = (
        VersionedTable(
            spark, str(tmp_path), KEY_VALUE_SCHEMA, F.col("key"), kept_versions=2
        )
        for _ in range(2)
    )
    previous_run_table.replace(frame(spark, KEY_VALUE_SCHEMA, [("a", 0)]))
    for rows in ([("a", 1), ("b", 1)], [("a", 2)], [("a", 3)], [("a", 4)]):
        table.replace(frame(spark, KEY_VALUE_SCHEMA, rows))

    assert sorted(folder.name[0] for folder in (tmp_path / "data").iterdir()) == [
        "0",
        "1",
        "3",
        "4",
    ]
    assert collect_sorted_tuples(table.read(version=3)) == [("a", 3), ("b", 1)]
    assert collect_sorted_tuples(table.read()) == [("a", 4), ("b", 1)]


def test_latest_version_is_found_without_directory_listing(
    spark, tmp_path, monkeypatch
):
    table = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    monkeypatch.delattr(storage, "list_names")
    assert table.latest_version() == -1
    (tmp_path / "versions").mkdir()
    for version in range(5_000):
        (tmp_path / "versions" / f"{version:010d}.json").write_text("{}")
        if version < 10 or version in (4_095, 4_096, 4_999):
            assert table.latest_version() == version


def test_raw_folder_reads_mixed_schemas_when_only_spark_can_open_files(
    spark, tmp_path, monkeypatch
):
    original_describe_files = raw_files.describe_files
    null_schema = F.lit(None).cast("string")
    monkeypatch.setattr(
        raw_files,
        "describe_files",
        lambda *args: original_describe_files(*args).withColumn("columns", null_schema),
    )
    for i, humidity in enumerate([40, 50.5, 60]):
        parquet.write_table(
            pa.table({"humidity": [humidity]}),
            tmp_path / f"part{i}_20240101_000000.parquet",
        )
    assert collect_sorted_tuples(
        RawFolder(spark, str(tmp_path)).read_all(), "humidity"
    ) == [(40.0,), (50.5,), (60.0,)]


def test_spark_paths_resolve_to_arrow_paths(spark, tmp_path):
    folder = str(tmp_path / "crème 100% #1")
    assert storage.resolve_arrow_path(storage.qualify_path(spark, folder))[1] == folder
    assert (
        storage.to_arrow_uri("s3a://made-up-bucket/raw%20data")
        == "s3://made-up-bucket/raw%20data"
    )


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_scope_path = new_scratch_path(spark, "kept")
    spark.range(1).write.parquet(outer_scope_path)
    with scratch_scope():
        (file_uri,) = materialize(spark.range(0, 5, 1, 1)).inputFiles()
        path = Path(file_uri.removeprefix("file://"))
        assert path.exists()
        assert path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not path.exists()
    assert Path(outer_scope_path).exists()
