"""Tests for converting synthetic ARC files to WARC and reading the result back."""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib

import pytest
from pyspark.sql import functions as F

from playtrail.llm.arc_conversion import convert_arc, resolve_revisits
from playtrail.llm.archives import (
    parse_arc_records,
    archive_files,
    parse_warc_records,
    write_warc,
)
from tests.builders import collect_sorted_rows
from tests.llm.corpora import with_conflicting_columns

FILE_SCHEMA = "path string, content binary"
HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nServer: caf\xe9\r\n\r\n"
# Synthetic payload that mimics record delimiters and headers, and is not valid UTF-8.
ADVERSARIAL_PAYLOAD = b"\r\n\r\nWARC/1.1\r\n\nhttp://x 0 2001 a/b 3\n" + bytes(
    range(256)
)


def arc(version: int, *captures: tuple[str, str, bytes]) -> list[bytes]:
    v2_fields = " 200 - - 0 old.arc" * (version == 2)
    file_header = (
        "filedesc://old.arc",
        "19960923142103",
        b"%d 0 Example\nURL IP-address\n" % version,
    )
    return [
        f"{url} 192.0.2.1 {date} text/html{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
        for url, date, block in (file_header, *captures)
    ]


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def test_arc_v1_and_v2_round_trip_through_warc_with_deduplicated_payloads(
    spark, tmp_path
):
    large_payload = b"x" * (1 << 24)
    long_headers = b"HTTP/1.1 200 OK\n" + b"Padding: yes\n" * 99 + b"\n"
    plain_records = arc(
        1,
        ("http://a/with space", "19961104142103", HTTP_HEADERS + ADVERSARIAL_PAYLOAD),
        ("dns:a", "199611041421", ADVERSARIAL_PAYLOAD),
    )
    gzip_records = arc(
        2,
        ("http://b/", "19960407023000", long_headers + ADVERSARIAL_PAYLOAD),
        ("http://large/", "never", HTTP_HEADERS + large_payload),
    )
    gzip_records += arc(
        1,
        *(
            (f"http://{n}/", "20010101000000", HTTP_HEADERS + b"y" * size)
            for n, size in enumerate([0, 0, 99, 99])
        ),
    )
    (tmp_path / "old").mkdir()
    (tmp_path / "old" / "1.arc").write_bytes(b"".join(plain_records))
    (tmp_path / "old" / "2.arc.gz").write_bytes(
        b"".join(map(gzip.compress, gzip_records))
    )

    write_warc(
        convert_arc(archive_files(spark, str(tmp_path / "old"))), str(tmp_path / "new")
    )
    records_df = parse_warc_records(archive_files(spark, str(tmp_path / "new")))
    assert collect_sorted_rows(
        resolve_revisits(records_df, F.col("headers")["warc-target-uri"])
    ) == [
        (
            "dns:a",
            len(ADVERSARIAL_PAYLOAD),
            sha256(ADVERSARIAL_PAYLOAD),
            "resource",
            None,
        ),
        *(
            (f"http://{n}/", size, sha256(b"y" * size), "response", None)
            for n, size in enumerate([0, 0, 99, 99])
        ),
        (
            "http://a/with%20space",
            len(ADVERSARIAL_PAYLOAD),
            sha256(ADVERSARIAL_PAYLOAD),
            "revisit",
            "http://b/",
        ),
        (
            "http://b/",
            len(ADVERSARIAL_PAYLOAD),
            sha256(ADVERSARIAL_PAYLOAD),
            "response",
            None,
        ),
        ("http://large/", len(large_payload), sha256(large_payload), "response", None),
    ]

    records_by_url = {
        row.headers["warc-target-uri"]: row for row in records_df.collect()
    }
    assert records_by_url["http://a/with%20space"].block == HTTP_HEADERS
    dates = [
        records_by_url[url].headers["warc-date"]
        for url in ("http://b/", "dns:a", "http://large/")
    ]
    assert dates == [
        "1996-04-07T02:30:00Z",
        "1996-11-04T14:21:00Z",
        "1970-01-01T00:00:00Z",
    ]
    assert all(
        row.headers["warc-block-digest"] == f"sha256:{sha256(row.block)}"
        for row in records_by_url.values()
    )
    record_ids = {
        uuid.UUID(row.headers["warc-record-id"].strip("<>"))
        for row in records_by_url.values()
    }
    assert len(record_ids) == 8 and {record_id.version for record_id in record_ids} == {
        8
    }

    member_count = 0
    for remaining in (
        file.read_bytes() for file in (tmp_path / "new").glob("*.warc.gz")
    ):
        while remaining:
            decompressor = zlib.decompressobj(31)
            record = decompressor.decompress(remaining)
            remaining = decompressor.unused_data
            member_count = member_count + 1
            assert decompressor.eof and (
                not record
                or record.startswith(b"WARC/1.1\r\n")
                and record.endswith(b"\r\n\r\n")
            )
    assert member_count >= 8


def test_conversion_is_deterministic_with_ties_duplicate_rows_and_nulls(spark):
    content = b"".join(
        arc(2, *[("http://a/", "20010101000000", HTTP_HEADERS + b"y" * 100)] * 3)
    )
    files_df = spark.createDataFrame(
        [(None, content), (None, content), ("null", None), ("empty", b"")], FILE_SCHEMA
    )
    files_df = with_conflicting_columns(files_df, "block", "headers")

    def convert_and_collect(df):
        return collect_sorted_rows(
            convert_arc(df).selectExpr(
                "headers['WARC-Type'] kind", "headers['WARC-Record-ID'] id"
            )
        )

    records = convert_and_collect(files_df)
    assert [record_type for record_type, _ in sorted(set(records))] == [
        "response",
        "revisit",
        "revisit",
    ]
    assert len(records) == 6 and convert_and_collect(files_df.repartition(3)) == records


def test_corrupt_records_report_their_offset_and_fail_conversion(spark):
    file_header, capture = arc(1, ("http://a/", "20010101000000", b"abc"))
    # Deliberately corrupted files.
    corrupt_files = {
        "cut": file_header + capture + capture[:-3],
        "short length": file_header + capture + capture.replace(b" 3\n", b" 2\n"),
        "no length": file_header + capture + b"noise\n",
        "no description": capture,
        "version 3": file_header.replace(b"1 0 E", b"3 0 E") + capture,
        "cut gzip": gzip.compress(file_header + capture)[:-20],
    }
    files_df = spark.createDataFrame(list(corrupt_files.items()), FILE_SCHEMA)
    error_offsets = dict(
        collect_sorted_rows(
            parse_arc_records(files_df).filter("error IS NOT NULL"), "path", "offset"
        )
    )
    assert error_offsets == dict(
        zip(corrupt_files, [len(file_header + capture)] * 3 + [0] * 3)
    )
    with pytest.raises(Exception, match="cut: a record of 3 bytes"):
        convert_arc(files_df.filter("path = 'cut'"))


def test_salvage_keeps_valid_captures_and_writes_errors_as_metadata_records(
    spark, tmp_path
):
    file_header, *captures = arc(
        1,
        *(
            (f"http://{name}/", "20010101000000", HTTP_HEADERS + name.encode())
            for name in "abc"
        ),
    )
    # Deliberately truncate the second capture of one file.
    files = [
        ("cut.arc", file_header + captures[0] + captures[1][:-9]),
        ("whole.arc", file_header + captures[2]),
    ]
    write_warc(
        convert_arc(spark.createDataFrame(files, FILE_SCHEMA), salvage=True),
        str(tmp_path / "new"),
    )

    records_df = parse_warc_records(archive_files(spark, str(tmp_path / "new")))
    salvaged_df = resolve_revisits(records_df, F.col("headers")["warc-target-uri"])
    assert collect_sorted_rows(salvaged_df, "label", "payload_digest") == [
        ("http://a/", sha256(b"a")),
        ("http://c/", sha256(b"c")),
    ]
    (error_record,) = records_df.filter("headers['warc-type'] = 'metadata'").collect()
    assert error_record.headers["content-type"] == "application/warc-fields"
    assert error_record.block.decode().splitlines() == [
        "arc-file: cut.arc",
        f"arc-offset: {len(file_header + captures[0])}",
        f"error: a record of {len(HTTP_HEADERS) + 1} bytes ends after {len(HTTP_HEADERS) - 7}",
    ]


def test_empty_input_produces_empty_archive(spark, tmp_path):
    write_warc(
        convert_arc(spark.createDataFrame([], FILE_SCHEMA)), str(tmp_path / "new")
    )
    assert (
        parse_warc_records(archive_files(spark, str(tmp_path / "new"))).collect() == []
    )
