"""Parse, validate and flatten raw feed pages into typed play items."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.functions.parsing import (
    json_sentinel,
    parse_play_time,
    parse_release_date,
    wrap_json_with_sentinels,
)

# Sort key for the order in which the feed delivered its items.
FEED_ORDER = ("page_id", "item_pos")

_ITEM_FIELD_PATHS = {
    "played_at": "item.played_at",
    "track_id": "item.track.id",
    "track_name": "item.track.name",
    "artist_id": "get(item.track.artists, 0).id",
    "artist_name": "get(item.track.artists, 0).name",
    "album_id": "item.track.album.id",
    "album_name": "item.track.album.name",
    "album_type": "item.track.album.album_type",
    "album_release_date": "item.track.album.release_date",
    "album_release_date_precision": "item.track.album.release_date_precision",
    "duration_ms": "item.track.duration_ms",
    "popularity": "item.track.popularity",
}
ITEM_COLUMNS = tuple(_ITEM_FIELD_PATHS)

FEED_SCHEMA = """
    items: ARRAY<STRUCT<
        played_at: STRING,
        track: STRUCT<
            id: STRING, name: STRING, duration_ms: BIGINT, popularity: INT,
            artists: ARRAY<STRUCT<id: STRING, name: STRING>>,
            album: STRUCT<id: STRING, name: STRING, album_type: STRING,
                          release_date: STRING, release_date_precision: STRING>>>>
"""

_TYPED_BODY_SCHEMA = f"ARRAY<STRUCT<seal: STRING, {FEED_SCHEMA}>>"
_VARIANT_BODY_SCHEMA = re.sub(r"\b(STRING|BIGINT|INT)\b", "VARIANT", _TYPED_BODY_SCHEMA)

# Match a string field whose value is neither a string nor null, or a Unicode escape that could hide a field name.
# Separate patterns with literal prefixes are much faster than a single regex with alternation.
_TEXT_FIELDS = (
    "played_at",
    "id",
    "name",
    "album_type",
    "release_date",
    "release_date_precision",
)
_VARIANT_FALLBACK_PATTERNS = (
    *(rf'"{name}"\s*+:\s*+[^"n]' for name in _TEXT_FIELDS),
    r"\\u00[5-7]",
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}

_IS_VALID_PAGE = "status IN ('ok', 'empty')"
_PAGE_COLUMNS = ("page_id", "listener_id", "fetched_at")
_VALIDATION_COLUMNS = ("copies", "status", "item_count", "newest_played_at", "body")


@dataclass(frozen=True)
class Feed:
    """Parsed pages: one row per item of a valid page, and one row per empty or rejected page.

    Pages and items are views of the same rows, so materializing ``rows`` parses the JSON once for both.
    """

    rows: DataFrame

    @property
    def items(self) -> DataFrame:
        """The items of valid pages, with their page's columns and a zero-based ``item_pos``."""
        return self.rows.filter("item_pos IS NOT NULL").drop(*_VALIDATION_COLUMNS)

    @property
    def pages(self) -> DataFrame:
        """One row per page with its ``status``. Only rejected pages retain their ``body``."""
        return self.rows.filter("coalesce(item_pos, 0) = 0").select(
            *_PAGE_COLUMNS, *_VALIDATION_COLUMNS
        )

    @property
    def bad_pages(self) -> DataFrame:
        """The rejected pages in their raw form, with the rejection ``reason``."""
        return self.pages.filter(is_rejected_page()).select(
            *_PAGE_COLUMNS, "body", F.col("status").alias("reason")
        )

    def with_item_columns(self, *columns: str) -> Feed:
        """Return the feed with only the given item columns."""
        return Feed(
            self.rows.select(*_PAGE_COLUMNS, *_VALIDATION_COLUMNS, "item_pos", *columns)
        )


def is_rejected_page() -> Column:
    """Return a predicate that is true for ``Feed`` rows representing a rejected page."""
    return F.expr(f"NOT {_IS_VALID_PAGE}")


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate pages by ``page_id``, recording the number of landed rows in ``copies``."""
    first_values = (
        F.first(name).alias(name) for name in ("listener_id", "fetched_at", "body")
    )
    return pages.groupBy("page_id").agg(*first_values, F.count("*").alias("copies"))


def parse_feed(pages: DataFrame) -> Feed:
    """Validate and flatten landed pages. A single invalid item causes its whole page to be rejected.

    A page's ``status`` is the first that applies:

    * ``malformed``: the body is not exactly one JSON object, or a known field has the wrong type;
    * ``empty``: it has no items;
    * ``bad_time``: an item has no parseable ``played_at``;
    * ``missing_id``: an item lacks the id of its track, album or first artist;
    * ``ok``.
    """
    return Feed(_flatten_pages(pages, "status = 'ok'"))


def rejected_items(pages: DataFrame) -> DataFrame:
    """Return all items, valid or not, from pages rejected for an invalid item. Unparseable values are null."""
    return Feed(_flatten_pages(pages, "status IN ('bad_time', 'missing_id')")).items


def _flatten_pages(pages: DataFrame, explode_condition: str) -> DataFrame:
    """Return one row per item for pages matching ``explode_condition``, and one row for every other page."""
    parsed = _parse_bodies(deduplicate_pages(pages))
    status_sql = """
        CASE WHEN NOT is_object THEN 'malformed'
             WHEN coalesce(array_size(items), 0) = 0 THEN 'empty'
             WHEN exists(times, instant -> instant IS NULL) THEN 'bad_time'
             WHEN exists(items.track, t -> t.id IS NULL OR t.album.id IS NULL OR get(t.artists, 0).id IS NULL)
                  THEN 'missing_id'
             ELSE 'ok' END"""
    validated = parsed.withColumn(
        "times", F.transform("items.played_at", parse_play_time)
    ).withColumn("status", F.expr(status_sql))
    page_results = validated.selectExpr(
        *_PAGE_COLUMNS,
        "copies",
        "status",
        "if(status = 'malformed', NULL, coalesce(array_size(items), 0)) AS item_count",
        "if(status = 'ok', array_max(times), NULL) AS newest_played_at",
        f"if({_IS_VALID_PAGE}, NULL, body) AS body",
        f"if({explode_condition}, zip_with(times, items.track, (played_at, track) -> struct(played_at, track)), NULL) usable",
    )
    flattened = page_results.selectExpr(
        "*", "posexplode_outer(usable) AS (item_pos, item)"
    ).selectExpr(
        *_PAGE_COLUMNS,
        *_VALIDATION_COLUMNS,
        "item_pos",
        *(f"{field_path} AS {name}" for name, field_path in _ITEM_FIELD_PATHS.items()),
        "array_distinct(array_compact(item.track.artists.id)) AS credited_artist_ids",
    )
    return flattened.withColumn(
        "album_release_date", parse_release_date(F.col("album_release_date"))
    )


def _parse_bodies(pages: DataFrame) -> DataFrame:
    """Add the parsed ``items`` and ``is_object``, which is true if the body is one object matching the feed schema.

    Spark's typed JSON parser coerces any value in a string field and rejects an integer written as ``1.0``.
    The few bodies that may be affected are reparsed as VARIANT to preserve their JSON types, then validated.
    """

    def parse_with_schema(parts_schema: str) -> Column:
        return F.from_json(
            wrap_json_with_sentinels("body", "seal"),
            f"parts {parts_schema}, unreadable STRING",
            _STRICT_JSON_OPTIONS,
        )

    needs_variant_parse = reduce(
        or_,
        map(F.col("body").rlike, _VARIANT_FALLBACK_PATTERNS),
        F.isnotnull("typed.unreadable"),
    )
    parts_sql = f"""
        CASE WHEN untyped IS NULL THEN typed.parts
             WHEN untyped.unreadable IS NULL AND {_types_match_sql("get(untyped.parts, 1).items")}
                  THEN try_cast(untyped.parts AS {_TYPED_BODY_SCHEMA}) END"""
    return (
        pages.withColumn("seal", json_sentinel("body"))
        .withColumn("typed", parse_with_schema(_TYPED_BODY_SCHEMA))
        .withColumn(
            "untyped",
            F.when(needs_variant_parse, parse_with_schema(_VARIANT_BODY_SCHEMA)),
        )
        .withColumn("parts", F.expr(parts_sql))
        .selectExpr(
            *pages.columns,
            "get(parts, 1).items AS items",
            """array_size(parts) <=> 3 AND get(parts, 1) IS NOT NULL
               AND get(parts, 0).seal <=> seal AND get(parts, 2).seal <=> seal AS is_object""",
        )
    )


def _types_match_sql(items_sql: str) -> str:
    """Build a SQL predicate checking that every known VARIANT field of the items is null or has the expected JSON type."""

    def variant_type_sql(value: str) -> str:
        return f"coalesce(substring_index(schema_of_variant({value}), '(', 1), 'VOID')"

    def all_strings_sql(values: str) -> str:
        return f"forall({values}, value -> {variant_type_sql('value')} IN ('STRING', 'VOID')) IS NOT FALSE"

    def is_integer_sql(value: str, integer_type: str) -> str:
        return f"""({variant_type_sql(value)} = 'VOID' OR {variant_type_sql(value)} IN ('BIGINT', 'DECIMAL', 'DOUBLE')
            AND (try_cast({value} AS {integer_type}) = try_cast({value} AS DECIMAL(38, 18))) IS TRUE)"""

    checks = [
        all_strings_sql(
            "array(i.played_at, i.track.id, i.track.name, i.track.album.id, i.track.album.name)"
        ),
        all_strings_sql(
            "array(i.track.album.album_type, i.track.album.release_date, i.track.album.release_date_precision)"
        ),
        all_strings_sql("concat(i.track.artists.id, i.track.artists.name)"),
        is_integer_sql("i.track.duration_ms", "BIGINT"),
        is_integer_sql("i.track.popularity", "INT"),
    ]
    return f"forall({items_sql}, i -> {' AND '.join(checks)}) IS NOT FALSE"
