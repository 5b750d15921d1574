"""Tests for WARC writing and recovery, using synthetic pages, records and corruption."""

import gzip
import hashlib
from datetime import datetime

import pytest

from opsgauge.llm import sql
from opsgauge.llm.queries import archived_pages
from opsgauge.llm.warc import (
    extract_page_id,
    salvage_archives,
    scan_archives,
    scan_files,
    write_archives,
)
from tests.llm.corpus import generate_text, table
from tests.support import assert_matches_sql, values

SCHEMA = "page_id long, url string, html string, payload string"
CAPTURED_AT = datetime(2024, 1, 30)


def make_warc_record(record_number, payload=None, length=None):
    payload = payload or generate_text(record_number, 3000).encode()
    headers = (
        f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:test:{record_number}>\r\n"
        "WARC-Date:\r\n 2024-01-30T00:00:00Z\r\n"
        f"WARC-Block-Digest: sha256:{hashlib.sha256(payload).hexdigest()}\r\nContent-Length: {length or len(payload)}"
    )
    return headers.encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


def flip_bit(data):
    return data[:400] + bytes([data[400] ^ 1]) + data[401:]


def assert_records_recovered(spark, tmp_path, segments):
    """Concatenate the segments into a WARC file and assert that each is reported with the right offset and length.

    Each segment pairs its bytes with the expected record number or corruption reason.
    """
    (tmp_path / "my archive.warc").write_bytes(b"".join(data for data, _ in segments))
    records_df, gaps_df = salvage_archives(
        spark, f"{tmp_path}/*.warc", str(tmp_path / "salvaged")
    )
    actual = values(records_df, "offset", "length", "record_id") + values(
        gaps_df, "offset", "length", "damage"
    )
    expected, offset = [], 0
    for data, outcome in segments:
        expected.append(
            (
                offset,
                len(data),
                outcome if isinstance(outcome, str) else f"<urn:test:{outcome}>",
            )
        )
        offset += len(data)
    assert sorted(actual) == expected


def test_recovers_uncompressed_records_after_each_corruption_type(spark, tmp_path):
    segments = [
        (b"x" * 8188, "no version line"),
        (make_warc_record(1), 1),
        (flip_bit(make_warc_record(2)), "wrong block digest"),
        (make_warc_record(3), 3),
        (make_warc_record(4, length=30_000), "wrong length or truncated record"),
        (make_warc_record(5), 5),
        (make_warc_record(6, length="many"), "bad content length"),
        (make_warc_record(7, payload=make_warc_record(70)), 7),
        (make_warc_record(8)[:50], "malformed header"),
        (make_warc_record(9), 9),
        (b"WARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n", "missing header"),
        (make_warc_record(10), 10),
        (make_warc_record(11)[:-9], "wrong length or truncated record"),
    ]
    assert_records_recovered(spark, tmp_path, segments)


def test_recovers_gzip_members_after_each_corruption_type(spark, tmp_path):
    members = [
        gzip.compress(make_warc_record(record_number)) for record_number in range(8)
    ]
    segments = [
        (members[0], 0),
        (flip_bit(members[1]) + b"\x1f\x8b\x08\xff false start", "corrupt gzip member"),
        (members[2], 2),
        (members[3][:-8], "corrupt gzip member"),
        (members[4], 4),
        (gzip.compress(flip_bit(make_warc_record(5))), "wrong block digest"),
        (members[6], 6),
        (members[7][:500], "truncated gzip member"),
    ]
    assert_records_recovered(spark, tmp_path, segments)


def test_edge_case_pages_round_trip_with_revisit_records(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    nested_warc = make_warc_record(1).decode() + generate_text(2, 50_000)
    pages = [
        (None, large_html),
        (1, large_html),
        (1, large_html),
        (2, large_html),
        (3, small_html),
        (4, small_html),
        (5, None),
        (6, ""),
        (7, nested_warc),
    ]
    urls = {3: "http://a.example/ b\r\n"}
    pages_df = table(
        spark,
        [(page_id, urls.get(page_id), html, "mine") for page_id, html in pages],
        SCHEMA,
    )
    output_dir = str(tmp_path / "new archives")
    assert sum(
        values(
            write_archives(pages_df.repartition(2), output_dir, CAPTURED_AT), "records"
        )
    ) == len(pages)

    records_df = scan_archives(spark, output_dir)
    payload_text = records_df.payload.cast("string")
    actual = values(
        records_df.select(
            extract_page_id("record_id"),
            "record_type",
            extract_page_id("refers_to"),
            payload_text,
        )
    )
    expected_responses = [
        (page_id, "response", None, html or "") for page_id, html in pages[3:]
    ]
    assert (
        actual
        == [(page_id, "revisit", 2, "") for page_id, _ in pages[:3]]
        + expected_responses
    )
    assert set(values(records_df, "url")) == {
        "about:blank",
        "http://a.example/%20b%0D%0A",
    }
    for file in (tmp_path / "new archives").glob("*.warc.gz"):
        assert gzip.decompress(file.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: re"
        )
    with pytest.raises(FileExistsError):
        write_archives(pages_df, output_dir, CAPTURED_AT)


def test_sample_pages_with_duplicates_match_sql(spark, sample_archive, tmp_path):
    pages_df = spark.read.parquet(f"{sample_archive}/pages.parquet")
    pages_df.union(pages_df.selectExpr("page_id - 1000", "url", "html")).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert_matches_sql(
        archived_pages(spark, str(tmp_path)), sql.ARCHIVED_PAGES, str(tmp_path)
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        values(
            scan_files(
                write_archives(
                    table(spark, [], SCHEMA), str(tmp_path / "none"), CAPTURED_AT
                )
            )
        )
        == []
    )
