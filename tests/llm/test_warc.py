"""Tests for WARC archive round trips, determinism and commits, using synthetic pages."""

import gzip
from base64 import b32encode
from hashlib import sha1, sha256

import pytest

from furrow.llm.warc import read_manifest, read_warc, write_warc
from tests.llm.corpus import generate_prose, collect_rows, sort_rows

PAGES_SCHEMA = "page_id long, url string, html string, page string"
ROWS = [
    (page_id, f"http://site.example/{page_id}", generate_prose(page_id % 90, 150), "x")
    for page_id in range(120)
] + [
    (200, None, None, None),
    (201, "", "", None),
    (
        202,
        "http://site.example/é \r\nWARC-Type: x",
        "a\r\n\r\nWARC/1.1\r\n\r\n😀",
        None,
    ),
    (203, "http://site.example/long", generate_prose(500, 60_000), None),
    (204, "http://site.example/twice", "twice", None),
    (204, "http://site.example/twice", "twice", None),
    (None, "http://site.example/", "twice", None),
]
SIZE_OPTIONS = {"file_bytes": 6000, "shard_bytes": 40_000}


@pytest.fixture(scope="module")
def archive(table, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive") / "with space"
    write_warc(table(PAGES_SCHEMA, ROWS), str(archive_dir), **SIZE_OPTIONS)
    return archive_dir


def read_warc_files(archive_dir):
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


def test_pages_round_trip_with_duplicates_as_revisit_records(spark, archive):
    expected, first_page_id_by_payload = [], {}
    for page_id, _, html, _ in ROWS:
        payload = (html or "").encode()
        record = (
            ("revisit", None, first_page_id_by_payload[payload])
            if payload in first_page_id_by_payload
            else ("response", payload, None)
        )
        first_page_id_by_payload.setdefault(payload, page_id)
        expected.append(
            (page_id, len(payload), b32encode(sha1(payload).digest()).decode(), *record)
        )
    records = collect_rows(read_warc(spark, str(archive)))
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "payload",
        "refers_to",
    )
    assert sort_rows(tuple(map(row.get, columns)) for row in records) == sort_rows(
        expected
    )
    records_by_id = {row["record_id"]: row for row in records}
    assert len(records_by_id) == len(ROWS)
    assert all(
        records_by_id[row["refers_to_record"]]["page_id"] == row["refers_to"]
        for row in records
        if row["payload"] is None
    )


def test_files_roll_over_in_page_order_and_match_manifest(spark, archive):
    files = read_warc_files(archive)
    manifest = collect_rows(read_manifest(spark, str(archive)))
    assert {row["file"]: (row["bytes"], row["sha256"]) for row in manifest} == {
        name: (len(content), sha256(content).hexdigest())
        for name, content in files.items()
    }
    assert all(
        row["bytes"] <= SIZE_OPTIONS["file_bytes"] or row["records"] == 1
        for row in manifest
    )
    assert 1 < len({name.split("-")[1] for name in files}) < len(files)
    lines = gzip.decompress(b"".join(files.values())).split(b"\r\n")
    page_ids = [
        int(line.split()[1]) for line in lines if line.startswith(b"WARC-Page-ID")
    ]
    assert page_ids == sorted(page_ids)
    assert not list(archive.glob(".*.open"))


def test_rerun_after_interruption_writes_identical_bytes(
    spark, table, archive, tmp_path
):
    (tmp_path / "manifest-stopped").mkdir()
    (tmp_path / next(iter(read_warc_files(archive)))).write_bytes(
        b"left by a stopped run"
    )
    with pytest.raises(FileNotFoundError):
        read_warc(spark, str(tmp_path))
    write_warc(table(PAGES_SCHEMA, ROWS[::-1], files=5), str(tmp_path), **SIZE_OPTIONS)
    assert read_warc_files(tmp_path) == read_warc_files(archive)
    with pytest.raises(FileExistsError):
        write_warc(table(PAGES_SCHEMA, ROWS), str(tmp_path))


def test_small_payloads_are_not_deduplicated_and_truncation_is_detected(
    spark, table, tmp_path
):
    write_warc(
        table(
            PAGES_SCHEMA,
            [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
        ),
        str(tmp_path),
        revisit_from=3,
    )
    records_df = read_warc(spark, str(tmp_path))
    assert [
        row.page_id for row in records_df.filter("record_type = 'revisit'").collect()
    ] == [4]
    (path,) = tmp_path.glob("*.warc.gz")
    path.write_bytes(path.read_bytes()[:-20])
    with pytest.raises(Exception, match="ends inside a record"):
        records_df.collect()


def test_empty_table_produces_empty_archive(spark, table, tmp_path):
    write_warc(table(PAGES_SCHEMA, []), str(tmp_path))
    assert read_warc(spark, str(tmp_path)).collect() == []
