"""I/O for the landing directory, where pollers write responses from the recent-plays feed.

Each file holds one JSON line per poll: ``page_id``, ``listener_id``, ``fetched_at`` and the
raw response as the string ``body``. A malformed response therefore never corrupts its file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.operators.ranking import with_global_row_number
from playtrail.schemas import SCHEMAS

_PAGE_SCHEMA = SCHEMAS["feed_pages"]
_READ_OPTIONS = {"timeZone": "UTC", "mode": "FAILFAST", "recursiveFileLookup": "true"}
_WRITE_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# Gzip files are not splittable, so keep them small: each is read by a single task.
_FILE_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "5000"}


def land_pages(pages: DataFrame, landing_dir: str) -> None:
    """Append pages to a landing directory, e.g. to replay an archive. Single-account pages may omit ``listener_id``."""
    columns = [name for name in _PAGE_SCHEMA.names if name in pages.columns]
    pages.select(*columns).write.options(**_WRITE_OPTIONS, **_FILE_OPTIONS).json(
        landing_dir, mode="append"
    )


def read_pages(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read all pages from a landing directory and its subdirectories."""
    return spark.read.schema(_PAGE_SCHEMA).options(**_READ_OPTIONS).json(landing_dir)


def stream_pages(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read pages from a landing directory as a stream, oldest file first."""
    reader = spark.readStream.schema(_PAGE_SCHEMA).options(**_READ_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.json(landing_dir)


def read_saved_responses(spark: SparkSession, responses_dir: str) -> DataFrame:
    """Read a single account's pages from files that contain one raw feed response per line.

    File names must sort in arrival order. Pages are numbered in that order, and each uses
    its file's modification time as ``fetched_at``.
    """
    lines = spark.read.text(responses_dir, recursiveFileLookup=True).select(
        F.col("value").alias("body"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("line"),
    )
    responses = lines.filter(F.trim("body") != "")
    numbered_df = with_global_row_number(
        responses, ["file_path", "file_block_start", "line"], "page_id"
    )
    return numbered_df.select(
        "page_id", F.lit(None).cast("long").alias("listener_id"), "fetched_at", "body"
    )
