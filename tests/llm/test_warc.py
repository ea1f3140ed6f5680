from __future__ import annotations

import hashlib

import pyarrow as pa
import pytest
import zstandard

from nextbuy.llm import jobs, warc
from nextbuy.llm.seekable import SeekableReader, SeekableWriter
from tests.llm.support import generate_text, read_sample_rows, with_clashing_columns
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_rows_equal,
    crash_before_commit,
)

LARGE, SMALL = "é" * 500, "é" * 499 + "e"

# Synthetic pages, including one whose payload looks like a WARC record.
PAGES = [
    *[(n, f"https://example.org/{n}", generate_text(n, 150)) for n in range(10, 60)],
    *[(n, "https://example.org/copy", LARGE) for n in (1, 3, 2, None, 3, 2)],
    *[(n, "https://example.org/é", SMALL) for n in (4, 5)],
    (6, None, None),
    (7, "https://example.org/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"),
    (0, "https://example.org/long", generate_text(0, 200_000)),
]


def pages(spark, rows):
    schema = "page_id long, url string, html string"
    return with_clashing_columns(spark.createDataFrame(rows, schema))


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive") / "with space"
    warc.write_archive(
        pages(spark, PAGES), str(archive_dir), frame_bytes=4000, bundle_bytes=10_000
    )
    return archive_dir


def test_manifest_matches_sql_on_sample_data(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    assert_matches_sql(
        jobs.web_archive(spark, data_dir), jobs.ARCHIVED_PAGES_SQL, data_dir
    )


def test_round_trip_stores_large_duplicates_as_revisits_of_highest_page_id(
    spark, archive
):
    expected_records, expected_manifest = [], []
    for page_id, url, html in PAGES:
        payload = (html or "").encode()
        is_revisit = html == LARGE and page_id != 3
        expected_records.append((page_id, url, None if is_revisit else payload))
        type_and_ref = ("revisit", 3) if is_revisit else ("response", None)
        expected_manifest.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref)
        )
    records_df = warc.read_archive(spark, str(archive))
    assert_rows_equal(records_df.select("page_id", "url", "payload"), expected_records)
    assert_rows_equal(warc.build_payload_manifest(records_df), expected_manifest)


def test_bundles_are_valid_zstandard_files(archive):
    bundles = list(archive.glob("*/bundles/*.warc.zst"))
    reader = zstandard.ZstdDecompressor().stream_reader
    contents = [
        reader(path.read_bytes(), read_across_frames=True).read() for path in bundles
    ]
    assert len(bundles) > 1 and all(
        text.startswith(b"WARC/1.1\r\n") for text in contents
    )
    assert sum(
        text.count(b"\r\nWARC-Record-ID: <urn:uuid:") for text in contents
    ) == len(PAGES)


def test_looks_up_records_by_page_id_or_record_id(spark, archive):
    by_page_df = warc.read_archive(
        spark, str(archive), spark.range(20, 22).toDF("page_id")
    )
    by_record_df = warc.read_archive(
        spark, str(archive), by_page_df.select("record_id")
    )
    expected = [(n, generate_text(n, 150).encode()) for n in (20, 21)]
    assert_rows_equal(by_record_df.select("page_id", "payload"), expected)


def test_reads_frames_independently_and_detects_corruption():
    sink = pa.BufferOutputStream()
    writer = SeekableWriter(sink, frame_bytes=8)
    positions = [
        writer.append(record)
        for record in (b"abcd", b"efgh", b"longer than a frame", b"z")
    ]
    writer.finish()
    assert positions == [(0, 0), (0, 4), (1, 0), (2, 0)]
    # The first frame is corrupted on purpose.
    reader = SeekableReader(
        pa.BufferReader(sink.getvalue().to_pybytes().replace(b"abc", b"xbc"))
    )
    assert [reader.frame(2), reader.frame(1)] == [b"z", b"longer than a frame"]
    with pytest.raises(ValueError, match="checksum"):
        reader.frame(0)
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(pa.BufferReader(b"cut"))


def test_interrupted_write_preserves_previous_archive(spark, tmp_path):
    warc.write_archive(pages(spark, []), str(tmp_path))
    new_pages_df = pages(spark, [(1, "a b\r\nWARC-Type: forged", "x")])
    with crash_before_commit("."), pytest.raises(SimulatedCrash):
        warc.write_archive(new_pages_df, str(tmp_path))
    assert warc.build_payload_manifest(
        warc.read_archive(spark, str(tmp_path))
    ).isEmpty()
    warc.write_archive(new_pages_df, str(tmp_path))
    [record] = warc.read_archive(spark, str(tmp_path)).collect()
    assert (record.url, record.record_type) == (
        "a%20b%0D%0AWARC-Type:%20forged",
        "response",
    )


def test_manifest_matches_brute_force_on_sample_data(spark, data_root):
    rows = read_sample_rows(f"{data_root}/sf0.001", "pages", "page_id", "html")
    payloads = {page_id: (html or "").encode() for page_id, html in rows}
    expected = []
    for page_id, payload in payloads.items():
        max_id = max(other_id for other_id in payloads if payloads[other_id] == payload)
        type_and_ref = (
            ("revisit", max_id)
            if page_id < max_id and len(payload) >= 1000
            else ("response", None)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref)
        )
    assert_rows_equal(jobs.web_archive(spark, f"{data_root}/sf0.001"), expected)


def test_maps_object_store_schemes_and_fails_fast_on_unknown_ones(
    spark, tmp_path, monkeypatch
):
    assert warc.to_arrow_uri("s3a://bucket/a%20b") == "s3://bucket/a%20b"
    assert (
        warc.to_arrow_uri("wasbs://box@account.example/a")
        == "abfss://box@account.example/a"
    )
    monkeypatch.setattr(warc.folders, "full_uri", lambda spark, path: f"unknown:{path}")
    fail_on_read_df = pages(spark, PAGES[:1]).filter("assert_true(page_id < 0) IS NULL")
    with pytest.raises(ValueError, match="cannot lie at unknown:"):
        warc.write_archive(fail_on_read_df, str(tmp_path))
