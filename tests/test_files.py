"""Round-trip tests for CSV files and workbooks, using synthetic edge-case strings."""

import csv
import math
import zipfile

import pytest
from pyspark.sql import functions as F

from furrow.schemas import DOUBLE, LONG, TEXT, struct
from furrow.sources.flat_files import read_csv, write_csv
from furrow.sources.lookups import Lookups
from furrow.sources.tables import Tables
from tests.building import build_arrow_table
from tests.comparing import assert_same_rows, collect_sorted_tuples

SCHEMA = struct(first=TEXT, whole=LONG, fraction=DOUBLE, last=TEXT)
TEXTS = [
    *(
        None,
        "",
        " ",
        " padded\t",
        "null",
        "\\N",
        "first",
        "#comment",
        "﻿marked",
        "झोर 🌾",
        "=1+1",
    ),
    *(
        "a,b",
        '"',
        '""',
        '"quoted"',
        'in"side',
        "back\\",
        '\\",',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
    ),
    *("<c/> &amp; ]]>", "_x0041_", "a b\x85c"),
]
DOUBLE_VALUES = [0.1 + 0.2, -1e-300, 1.7e308, math.nan, math.inf, -math.inf, None]
ROWS = [(text, index, 1.0, text) for index, text in enumerate(TEXTS)] + [
    *(
        ("number", -(2**63) + index, value, None)
        for index, value in enumerate(DOUBLE_VALUES)
    ),
    (None, None, None, None),
]


def test_csv_round_trip_is_exact(spark, frame, tmp_path):
    write_csv(frame(spark, SCHEMA, ROWS), str(tmp_path))
    assert_same_rows(
        read_csv(spark, str(tmp_path), SCHEMA), build_arrow_table(SCHEMA, ROWS)
    )


def test_lookup_publish_is_atomic_and_does_not_affect_existing_readers(spark, tmp_path):
    def count_rows(lookups):
        return lookups.soil.count(), lookups.crops.count()

    lookups_dir = str(tmp_path)
    starter_lookups = Lookups.starter(spark)
    starter_lookups.publish(lookups_dir)
    previous_lookups = Lookups.from_csv(spark, lookups_dir)
    with pytest.raises(Exception, match="made to fail"):
        Lookups(
            previous_lookups.soil.limit(1),
            previous_lookups.crops.filter(F.raise_error("made to fail").isNull()),
        ).publish(lookups_dir)
    assert count_rows(Lookups.from_csv(spark, lookups_dir)) == (6, 6)

    Lookups(previous_lookups.soil.limit(1), previous_lookups.crops.limit(2)).publish(
        lookups_dir
    )
    assert count_rows(Lookups.from_csv(spark, lookups_dir)) == (1, 2)
    assert count_rows(previous_lookups) == (6, 6)


def test_write_csv_respects_rows_per_file(spark, frame, tmp_path):
    df = frame(spark, SCHEMA, ROWS)
    write_csv(df, str(tmp_path), rows_per_file=10)

    texts = []
    for path in tmp_path.glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            header, *records = csv.reader(file)
        assert header == SCHEMA.names
        assert len(records) <= 10
        texts += [record[0] for record in records]
    assert sorted(texts) == sorted(row[0] or "" for row in ROWS)


def test_lookup_csv_headers_are_case_insensitive(spark, tmp_path):
    soil_csv = b"District,Soil_Type,N,P,K,ph,Nutrient_Balance\r\nAlder,Clay,1,2,,7,\r\n"
    (tmp_path / "soil_lookup.csv").write_bytes(soil_csv)
    (tmp_path / "crop_metadata.csv").write_text(
        "Season,Commodity,a,b,c,d\nRabi,Onion,Low,1,1,High\n"
    )
    lookups = Lookups.from_csv(spark, str(tmp_path))
    assert collect_sorted_tuples(lookups.soil) == [
        ("Alder", "Clay", 1, 2, None, 7.0, None)
    ]
    with pytest.raises(Exception, match="header does not conform"):
        lookups.crops.collect()


@pytest.mark.parametrize(
    ("lines", "complaint"),
    [
        ("Alder,North\nBirch,\nAlder,South\n", "'Alder' is listed 2 times"),
        ("Alder,North\n,South\n", "no district"),
    ],
)
def test_reference_table_rejects_duplicate_or_null_keys(
    spark, tmp_path, lines, complaint
):
    (tmp_path / "target_districts.csv").write_text(f"district,state_name\n{lines}")
    with pytest.raises(ValueError, match=complaint):
        Tables(spark, str(tmp_path)).target_districts.collect()
