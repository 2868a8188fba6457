"""Tests for dataset transformation rules against hand-computed results, and for stateful builds."""

import math

import pytest

from furrow.plans.dataset import object_store
from furrow.plans.dataset.cleansed import build_cleansed
from furrow.plans.dataset.labels import StableDictionary
from furrow.plans.dataset.object_store import BatchStore
from furrow.plans.dataset.transform import BatchTransform
from furrow.plans.quality.cleansing import cleanse
from furrow.plans.quality.repairs import repair_observations
from furrow.schemas import CROP_METADATA, MARKET_OBS, SOIL_LOOKUP
from furrow.sources.lookups import Lookups
from furrow.sources.raw_folder import RawFolder
from furrow.sources.tables import Tables
from furrow.storage import UniqueFolder
from tests.building import observation
from tests.comparing import assert_same_rows, collect_sorted_tuples
from tests.failing import InjectedFailure, inject_failures, disable_directory_renames


def make_lookups(session, frame):
    return Lookups(
        frame(session, SOIL_LOOKUP, [("Alder", "Clay", 250, 40, 300, 7.2, "Balanced")]),
        frame(
            session, CROP_METADATA, [("Onion", "Rabi", "Medium", 45000, 15.0, "High")]
        ),
    )


@pytest.fixture
def lookups(spark, frame):
    return make_lookups(spark, frame)


def test_transform_logs_missing_batch_and_writes_nothing(
    spark, lookups, tmp_path, caplog
):
    assert (
        BatchTransform().newest(
            RawFolder(spark, str(tmp_path / "raw")),
            lookups,
            str(tmp_path / "processed"),
        )
        is None
    )
    assert "no raw batch" in caplog.text
    assert not list(tmp_path.iterdir())


def test_store_rebuilds_only_requested_batch(
    spark, frame, lookups, tmp_path, monkeypatch
):
    def make_batches(price):
        return frame(
            spark,
            MARKET_OBS,
            [
                observation(price=price, batch_id=batch_id)
                for batch_id in ("", "a/b", "a/b")
            ],
        )

    def read_published_rows():
        outputs = (store.read_raw(), store.read_dataset(), store.read_export())
        return [
            collect_sorted_tuples(df, "batch_id", "attempt", "modal_price_rs_qtl")
            for df in outputs
        ]

    disable_directory_renames(monkeypatch)
    store = BatchStore(spark, str(tmp_path))
    assert store.publish(make_batches(1), lookups) == ["", "a/b"]
    assert store.publish(make_batches(2), lookups) == []
    inject_failures(monkeypatch, object_store, "write_csv", after_the_work=True)
    with pytest.raises(InjectedFailure):
        store.publish(make_batches(3), lookups, redo=["a/b"])
    assert read_published_rows() == [[("", 1, 1), ("a/b", 1, 1), ("a/b", 1, 1)]] * 3
    store.publish(make_batches(4), lookups, redo=["a/b"])
    assert read_published_rows() == [[("", 1, 1), ("a/b", 4, 4), ("a/b", 4, 4)]] * 3


def test_extending_stable_dictionary_preserves_existing_codes(
    spark, frame, lookups, tmp_path
):
    first_batch = [
        observation(name, batch_id="1") for name in ("Birch", "Birch", "Alder")
    ]
    second_batch = [
        observation(name, batch_id="2")
        for name in ("Alder", "Alder", "Alder", "Elm", "Elm", "Cedar")
    ]
    dictionary = StableDictionary(spark, str(tmp_path))
    for rows in (first_batch, second_batch, first_batch + second_batch):
        dictionary.extend(frame(spark, MARKET_OBS, rows), lookups)
    assert collect_sorted_tuples(dictionary.codes().of("district")) == [
        ("Alder", 1),
        ("Birch", 0),
        ("Cedar", 3),
        ("Elm", 2),
    ]


def test_union_of_valid_and_quarantined_rows_equals_input(spark, odd_dir, tmp_path):
    observations_df = Tables(spark, odd_dir).market_obs
    valid_df, quarantine_df = cleanse(observations_df, str(tmp_path))
    assert_same_rows(
        valid_df.unionByName(quarantine_df.drop("reasons")), observations_df.toArrow()
    )


def test_prices_are_repaired_only_when_result_is_consistent(spark, frame):
    expected = {
        (90, 1000, 110): (90, 100, 110, "extra_zero"),
        (110, 100, 90): (90, 100, 110, "swapped_bounds"),
        (90, 1001, 110): (90, 1001, 110, ""),
        (90, 2000, 110): (90, 2000, 110, ""),
        (90, 1000, 1100): (90, 1000, 1100, ""),
        (110, 120, 90): (110, 120, 90, ""),
        (None, 1000, 110): (None, 1000, 110, ""),
    }
    rows = [
        observation(
            price=modal_price, min_price_rs_qtl=min_price, max_price_rs_qtl=max_price
        )
        for min_price, modal_price, max_price in expected
    ]
    repaired_df = repair_observations(frame(spark, MARKET_OBS, rows))
    actual = collect_sorted_tuples(
        repaired_df,
        "min_price_rs_qtl",
        "modal_price_rs_qtl",
        "max_price_rs_qtl",
        "repairs",
    )
    assert set(actual) == set(expected.values())


def test_cleansed_dataset(either_session, frame, tmp_path):
    rows = [
        observation(obs_date="2024-06-02", price=-1),
        observation(
            obs_date="2024-06-02",
            price=2100,
            batch_id="20240609_000000",
            temperature=28.0,
        ),
        observation(obs_date="2024-06-02", price=2150, batch_id="20240616_000000"),
        observation(
            "ALDER ", "Onon", "2024-06-09", 2200, apmc_name="Main", temperature=99.0
        ),
        observation("Allder", "Onion", "2024-06-09", 2250, apmc_name="Main"),
        *[observation("Birch", "Kale", "2024-06-09", 900, temperature=None)] * 2,
        observation(obs_date="2024-06-31"),
        observation(
            "Cedar",
            price=23000,
            min_price_rs_qtl=2000,
            max_price_rs_qtl=2500,
            temperature=300.15,
        ),
    ]
    observations_df = frame(either_session, MARKET_OBS, rows)
    lookups = make_lookups(either_session, frame)
    output = build_cleansed(observations_df, lookups, str(tmp_path))
    dataset_df = output.read_dataset()
    assert collect_sorted_tuples(
        dataset_df,
        "District",
        "Commodity",
        "Modal_Price_Rs_Qtl",
        "temperature",
        "N",
        "District_Encoded",
    ) == [
        ("Alder", "Onion", 2100, 28.0, 250, 0),
        ("Alder", "Onion", 2200, 28.0, 250, 0),
        ("Birch", "Kale", 900, 25.0, None, 1),
        ("Cedar", "Onion", 2300, 27.0, None, 2),
    ]
    quarantine_df = either_session.read.parquet(f"{output.path}/quarantine")
    assert collect_sorted_tuples(quarantine_df, "reasons") == [
        ("bad_date",),
        ("bad_price",),
    ]
