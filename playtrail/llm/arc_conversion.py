"""Convert legacy ARC captures to WARC records, deduplicating identical payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.functions.clock import to_utc_timestamp_ntz
from playtrail.llm.archives import parse_arc_records
from playtrail.operators.joins import lookup
from playtrail.sources.scratch import ScratchDir, materialize

# The WARC 1.1 profile for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CAPTURE_TYPES = ["response", "resource", "revisit"]


def convert_arc(
    files: DataFrame,
    order_by: Column | None = None,
    min_revisit_bytes: int = 100,
    *,
    salvage: bool = False,
) -> DataFrame:
    """Convert each ARC capture to the ``headers`` and ``block`` of a WARC record, ready for ``write_warc``.

    ``files`` must have ``path`` and ``content`` columns. HTTP responses become ``response`` records and all
    other captures become ``resource`` records. Responses with identical payloads of at least ``min_revisit_bytes``
    are deduplicated: one is kept as the original, and the rest become ``revisit`` records that reference it and
    retain only their HTTP headers. The original is the first by ``order_by``, an expression over ``url``, ``date``
    and ``http_head`` that defaults to the date. Nulls sort last, and the smallest record id breaks ties.

    Record ids are deterministic UUIDs derived from the capture's file name, offset and content, so reruns and
    duplicate input rows produce identical records. Unparseable dates default to the Unix epoch. Null files, empty
    files and empty input produce no records. Extra columns are ignored, and payloads are never truncated.

    A corrupt file fails the job with an error that includes its path. With ``salvage``, the captures before the
    corruption are converted instead, and a ``metadata`` record reports the file, the offset reached and the error.
    """
    records = parse_arc_records(files)
    captures = _prepare_captures(
        _with_error_reports(records) if salvage else _fail_on_corrupt_records(records)
    )
    sort_key = F.col("date") if order_by is None else order_by
    candidate = F.struct(
        sort_key.isNull().alias("unranked"),
        sort_key.alias("rank"),
        "record_id",
        "url",
        "date",
    )
    eligible = captures.filter(
        (F.length("http_head") > 0) & (F.length("payload") >= min_revisit_bytes)
    )
    with ScratchDir(files.sparkSession) as scratch:
        digests = scratch.keep(
            eligible.select("payload_digest", candidate.alias("own"))
        )
        originals = digests.groupBy("payload_digest").agg(
            F.min("own").alias("original"), F.count("*").alias("copies")
        )
        duplicate_groups = lookup(
            digests, originals.filter("copies > 1"), ["payload_digest"], "inner"
        )
        duplicates = duplicate_groups.filter("own.record_id != original.record_id")
        revisits = materialize(
            duplicates.select("own.record_id", "original").distinct()
        )

    is_revisit = F.col("original").isNotNull()
    is_http = F.length("http_head") > 0
    block = F.when(is_revisit, F.col("http_head")).otherwise(
        F.concat("http_head", "payload")
    )
    non_http_type = F.when(F.col("is_report"), "metadata").otherwise("resource")
    headers = {
        "WARC-Type": F.when(is_revisit, "revisit")
        .when(is_http, "response")
        .otherwise(non_http_type),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.col("url"),
        "WARC-IP-Address": F.col("ip_address"),
        "WARC-Payload-Digest": F.col("payload_digest"),
        "WARC-Block-Digest": _sha256_digest(block),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.col("original.record_id"),
        "WARC-Refers-To-Target-URI": F.col("original.url"),
        "WARC-Refers-To-Date": F.col("original.date"),
        "Content-Type": F.when(is_http, "application/http;msgtype=response").otherwise(
            F.col("content_type")
        ),
    }
    header_map = F.map_from_arrays(F.lit(list(headers)), F.array(*headers.values()))
    return lookup(captures, revisits, ["record_id"]).select(
        header_map.alias("headers"), block.alias("block")
    )


def resolve_revisits(records: DataFrame, label: Column) -> DataFrame:
    """Summarize each capture's payload in ``parse_warc_records`` output, resolving revisits to their originals.

    The result contains ``label``, an expression over ``headers`` and ``http_head``; ``payload_bytes`` and the
    SHA-256 ``payload_digest``, both computed from the payload; ``record_type``; and, for revisits, the original's
    label in ``refers_to``. If the original is missing, the size, digest and ``refers_to`` are null.
    """
    get_header = F.col("headers").getItem
    captures = split_http_response(_fail_on_corrupt_records(records)).filter(
        F.col("error").isNotNull() | get_header("warc-type").isin(_CAPTURE_TYPES)
    )
    capture_index = materialize(
        captures.select(
            label.alias("label"),
            get_header("warc-type").alias("record_type"),
            F.coalesce(
                get_header("warc-refers-to"), get_header("warc-record-id")
            ).alias("stored_in"),
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
        )
    )
    originals = capture_index.filter("record_type != 'revisit'")
    revisits = capture_index.filter("record_type = 'revisit'")
    payload_lookup = originals.selectExpr(
        "stored_in", "payload_bytes", "payload_digest", "label AS refers_to"
    ).distinct()
    resolved = lookup(
        revisits.select("label", "record_type", "stored_in"),
        payload_lookup,
        ["stored_in"],
    )
    combined = originals.unionByName(resolved, allowMissingColumns=True)
    return combined.select(
        "label", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def split_http_response(records: DataFrame) -> DataFrame:
    """Replace ``block`` with ``http_head`` (up to and including the blank line) and the remaining ``payload``.

    ``http_head`` is empty if the block is not an HTTP response.
    """

    # Latin-1 maps each byte to one character, so character lengths equal byte lengths.
    def head_length_sql(block_sql: str) -> str:
        return rf"length(regexp_extract(decode({block_sql}, 'ISO-8859-1'), r'(?s)\AHTTP/.*?\n\r?\n', 0))"

    head_length = F.expr(
        f"coalesce(nullif({head_length_sql('substring(block, 1, 512)')}, 0), {head_length_sql('block')})"
    )
    with_head_length = records.select(
        "*", F.explode(F.array(head_length)).alias("head_length")
    )
    head = F.expr("substring(block, 1, head_length)")
    payload = F.expr("substring(block, head_length + 1)")
    return with_head_length.withColumns({"http_head": head, "payload": payload}).drop(
        "block", "head_length"
    )


def _prepare_captures(records: DataFrame) -> DataFrame:
    """Derive the fields required by WARC from parsed ARC records."""
    get_header = F.col("headers").getItem
    with_digest = split_http_response(records).withColumn(
        "payload_digest", _sha256_digest(F.col("payload"))
    )
    key_columns = (
        F.substring_index("path", "/", -1),
        "offset",
        get_header("url"),
        get_header("archive_date"),
        "payload_digest",
    )
    is_error_report = F.col("error").isNotNull()
    declared_type = get_header("content_type")
    content_type = F.when(is_error_report, "application/warc-fields").when(
        declared_type.contains("/"), declared_type
    )
    return with_digest.select(
        _record_id(F.concat_ws(" ", *key_columns)).alias("record_id"),
        F.replace(
            F.replace(get_header("url"), F.lit(" "), F.lit("%20")),
            F.lit("\r"),
            F.lit("%0D"),
        ).alias("url"),
        _to_warc_date(get_header("archive_date")).alias("date"),
        F.when(
            ~get_header("ip_address").isin("-", "0", "0.0.0.0"),
            get_header("ip_address"),
        ).alias("ip_address"),
        content_type.otherwise("application/octet-stream").alias("content_type"),
        is_error_report.alias("is_report"),
        "payload_digest",
        "http_head",
        "payload",
    )


def _record_id(record_key: Column) -> Column:
    """Return a name-based version 8 UUID, formatted as a URN."""
    uuid_pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return F.regexp_replace(
        F.sha2(record_key, 256), uuid_pattern, "<urn:uuid:$1-$2-8$3-a$4-$5>"
    )


def _to_warc_date(archive_date: Column) -> Column:
    """Format an ARC date as a WARC date in UTC, regardless of the session time zone.

    Early crawlers omitted the seconds or wrote extra digits, so dates are padded or truncated to 14 digits.
    """
    timestamp = F.try_to_timestamp(
        F.concat(F.rpad(archive_date, 14, "0"), F.lit("Z")), F.lit("yyyyMMddHHmmssX")
    )
    utc_timestamp = to_utc_timestamp_ntz(
        F.coalesce(timestamp, F.timestamp_seconds(F.lit(0)))
    )
    return F.concat(
        F.replace(utc_timestamp.cast("string"), F.lit(" "), F.lit("T")), F.lit("Z")
    )


def _fail_on_corrupt_records(records: DataFrame) -> DataFrame:
    failure = F.raise_error(F.concat_ws(": ", "path", "error"))
    return records.withColumn(
        "block", F.when(F.col("error").isNull(), F.col("block")).otherwise(failure)
    )


def _with_error_reports(records: DataFrame) -> DataFrame:
    report = F.format_string(
        "arc-file: %s\r\narc-offset: %d\r\nerror: %s\r\n", "path", "offset", "error"
    )
    return records.withColumn(
        "block",
        F.when(F.col("error").isNull(), F.col("block")).otherwise(
            report.cast("binary")
        ),
    )


def _sha256_digest(content: Column) -> Column:
    return F.concat(F.lit("sha256:"), F.sha2(content, 256))
