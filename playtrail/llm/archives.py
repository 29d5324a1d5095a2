"""Parse legacy ARC files and WARC files into one row per record, and write WARC files.

In both formats, each record has a header that declares its length. Each file, plain or gzipped, is parsed
record by record in a single task; archives are conventionally split into files of 100 MB to 1 GB.
"""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playtrail.llm.arrays import split_batches_by_size
from playtrail.sources.files import Location

# ARC header fields between the URL and the record length, keyed by format version.
_ARC_FIELDS = {
    1: ("ip_address", "archive_date", "content_type"),
    2: (
        "ip_address",
        "archive_date",
        "content_type",
        "result_code",
        "checksum",
        "location",
        "offset",
        "filename",
    ),
}
_RECORD_SCHEMA = (
    "path string, offset long, headers map<string, string>, block binary, error string"
)
_BATCH_BYTES = 1 << 22
_EMPTY_GZIP_MEMBER = gzip.compress(b"", mtime=0)

_Record = tuple[int, dict[str, str], bytes]


def archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``path`` and ``content`` of the files matching a path or glob pattern."""
    return spark.read.format("binaryFile").load(path).select("path", "content")


def parse_arc_records(files: DataFrame) -> DataFrame:
    """Parse ARC version 1 or 2 captures into ``path``, ``offset``, ``headers`` (keyed by field name) and ``block``.

    Offsets are in uncompressed bytes. A corrupt file yields the records parsed so far, followed by one row
    with only the path, the offset reached and an ``error``. Null and empty files yield no records.
    """
    return _parse_files(files, _parse_arc)


def parse_warc_records(files: DataFrame) -> DataFrame:
    """Parse WARC records, lowercasing header names. Otherwise behaves like ``parse_arc_records``."""
    return _parse_files(files, _parse_warc)


def write_warc(
    records: DataFrame, folder: str, level: int = 6, records_per_file: int = 20_000
) -> None:
    """Write each row's ``headers`` and ``block`` to ``.warc.gz`` files in a new folder.

    Null headers are omitted and ``Content-Length`` is added. Each record is a separate gzip member.
    Output goes through Spark's built-in writer, so task retries do not produce duplicates.
    """
    non_null_headers = "map_filter(headers, (name, value) -> value IS NOT NULL)"
    header_lines = f"transform(map_entries({non_null_headers}), header -> header.key || ': ' || header.value)"
    record_header = rf"concat_ws('\r\n', 'WARC/1.1', {header_lines}, 'Content-Length: ' || length(block), '\r\n')"
    serialized = records.selectExpr(
        rf"concat(binary({record_header}), block, binary('\r\n\r\n')) AS record"
    )
    gzip_members = serialized.mapInArrow(
        partial(_compress_batches, level), "member binary"
    )
    writer = gzip_members.selectExpr("string(member)").write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(folder, compression="none", lineSep="\0")
    for name in Location(records.sparkSession, f"{folder}/part-*.txt").matching_names():
        source, target = (
            Location(records.sparkSession, f"{folder}/{name[:-4]}{suffix}")
            for suffix in (".txt", ".warc.gz")
        )
        if not source.file_system.rename(source.path, target.path):
            raise OSError(f"could not rename {source.uri()}")


def _compress_batches(
    level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Gzip each record and drop the trailing zero byte, which the text writer restores as its line separator."""

    def compress_record(record: bytes) -> bytes:
        compressed = zlib.compress(record, level, wbits=31)
        return (compressed + _EMPTY_GZIP_MEMBER if compressed[-1] else compressed)[:-1]

    for batch in split_batches_by_size(batches, "record"):
        yield pa.record_batch(
            {
                "member": pa.array(
                    map(compress_record, batch["record"].to_pylist()), pa.binary()
                )
            }
        )


def _parse_files(
    files: DataFrame, parser: Callable[[BinaryIO], Iterator[_Record]]
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def parse_file(path: str, content: bytes) -> Iterator[dict]:
        stream = (
            gzip.open(io.BytesIO(content))
            if content.startswith(b"\x1f\x8b")
            else io.BytesIO(content)
        )
        last_valid_offset = 0
        try:
            for offset, headers, block in parser(stream):
                last_valid_offset = stream.tell()
                yield {
                    "path": path,
                    "offset": offset,
                    "headers": headers,
                    "block": block,
                }
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            yield {"path": path, "offset": last_valid_offset, "error": str(error)}

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                for row in parse_file(path.as_py(), content.as_py() or b""):
                    rows.append(row)
                    if (
                        buffered_bytes := buffered_bytes
                        + len(row.get("block", b""))
                        + 1024
                    ) > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return files.select("path", "content").mapInArrow(parse_batches, _RECORD_SCHEMA)


def _iter_header_lines(stream: BinaryIO) -> Iterator[tuple[int, str]]:
    """Yield ``(offset, line)`` for each non-blank line, resuming from the stream's current position each time."""
    while line := stream.readline():
        if line.strip():
            yield stream.tell() - len(line), line.rstrip(b"\r\n").decode(
                errors="replace"
            )


def _read_block(stream: BinaryIO, declared_length: str) -> bytes:
    if not (declared_length.isdecimal() and int(declared_length) < 1 << 31):
        raise ValueError(f"{declared_length[:40]!r} is not a record length")
    block = stream.read(int(declared_length))
    if len(block) < int(declared_length):
        raise ValueError(f"a record of {declared_length} bytes ends after {len(block)}")
    return block


def _parse_arc(stream: BinaryIO) -> Iterator[_Record]:
    """Yield the records from a stream of one or more concatenated ARC files.

    Header lines are split from the right because old crawlers left unescaped spaces in URLs.
    """
    field_names = None
    for offset, line in _iter_header_lines(stream):
        block = _read_block(stream, line.rpartition(" ")[2])
        if line.startswith("filedesc://"):
            field_names = _ARC_FIELDS.get(int(block.partition(b" ")[0]))
            continue
        if not field_names:
            raise ValueError(
                "no description of ARC version 1 or 2 comes before the first record"
            )
        url, *values, _ = line.rsplit(" ", len(field_names) + 1)
        if len(values) != len(field_names) or stream.read(1) not in (b"\n", b"\r", b""):
            raise ValueError("a record does not match its header line")
        yield offset, {"url": url, **dict(zip(field_names, values))}, block


def _parse_warc(stream: BinaryIO) -> Iterator[_Record]:
    for offset, version in _iter_header_lines(stream):
        if not version.startswith("WARC/"):
            raise ValueError("a record does not begin with a WARC version")
        headers, name = {}, ""
        while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
            if line[0] in " \t" and name:
                headers[name] += " " + line.strip(" \t")
            else:
                field, _, value = line.partition(":")
                headers[name := field.lower()] = value.strip(" \t")
        yield offset, headers, _read_block(stream, headers.get("content-length", ""))
