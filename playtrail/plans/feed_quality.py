"""Data quality checks that detect changes in the feed before they break a load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.functions.clock import to_utc_timestamp_ntz
from playtrail.functions.parsing import json_sentinel, wrap_json_with_sentinels
from playtrail.operators.joins import lookup
from playtrail.plans.catalog import Catalog
from playtrail.plans.feed import FEED_ORDER, deduplicate_pages
from playtrail.plans.normalize import normalize, table_specs
from playtrail.session import session_settings
from playtrail.sources.scratch import materialize

# The fields read during ingestion at each nesting level of a page.
KNOWN_FIELDS = {
    "page": ("items",),
    "item": ("played_at", "track"),
    "track": ("id", "name", "duration_ms", "popularity", "artists", "album"),
    "album": ("id", "name", "album_type", "release_date", "release_date_precision"),
    "artist": ("id", "name"),
}

_ALLOW_DUPLICATE_KEYS_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}


def find_key_conflicts(items: DataFrame) -> DataFrame:
    """Return the keys that map to more than one distinct row in any of the four normalized tables."""
    specs, conflicts = table_specs(), []
    for name, table_df in normalize(items).items():
        keys = specs[name].keys
        key_text = F.concat_ws(
            ":", *(F.unix_micros(key) if key == "played_at" else key for key in keys)
        )
        key_counts = table_df.groupBy(*keys).agg(
            F.count("*").alias("versions"), F.sum("item_count").alias("item_count")
        )
        conflicts.append(
            key_counts.filter("versions > 1").select(
                F.lit(name).alias("table_name"),
                key_text.alias("key_text"),
                "versions",
                "item_count",
            )
        )
    return reduce(DataFrame.unionByName, conflicts)


def detect_catalog_drift(items: DataFrame, catalog: Catalog) -> DataFrame:
    """Return insert-only catalog values that differ from the latest feed values, both cast to strings.

    Loads never update these columns, so reports show stale values for renamed artists and for
    corrected albums and track durations.
    """
    specs, drift_dfs = table_specs(), []
    for name, stored_df in (
        ("artists", catalog.artists),
        ("albums", catalog.albums),
        ("tracks", catalog.tracks),
    ):
        spec = specs[name]
        (key,) = spec.keys
        insert_only_cols = [
            column for column in spec.columns if column not in (key, *spec.overwritten)
        ]
        latest_df = items.groupBy(key).agg(
            F.max_by(F.struct(*insert_only_cols), F.struct(*FEED_ORDER)).alias("sent")
        )
        stack_args = ", ".join(
            f"'{column}', string({column}), string(sent.{column})"
            for column in insert_only_cols
        )
        drift_dfs.append(
            stored_df.join(latest_df, key).selectExpr(
                f"'{name}' AS table_name",
                f"{key} AS id",
                f"stack({len(insert_only_cols)}, {stack_args}) AS (column_name, stored_value, sent_value)",
            )
        )
    return reduce(DataFrame.unionByName, drift_dfs).filter(
        "NOT stored_value <=> sent_value"
    )


def profile_fields(pages: DataFrame) -> DataFrame:
    """Count occurrences and nulls per JSON field and nesting level, for pages that are a single JSON object."""
    # Parsing is lazy, so materialize the counts while the duplicate-key setting is still active.
    with session_settings(pages.sparkSession, _ALLOW_DUPLICATE_KEYS_SETTINGS):
        fields = _extract_json_objects(pages).select(
            "object_level",
            "fetched_at",
            F.posexplode_outer("fields").alias("place", "field_name", "value"),
        )
        field_counts = materialize(
            fields.groupBy("object_level", "field_name").agg(
                F.expr("count_if(coalesce(place, 0) = 0) AS objects_opened"),
                F.expr("count(*) AS present_count"),
                F.expr(
                    "count_if(value IS NULL OR is_variant_null(value)) AS null_count"
                ),
                to_utc_timestamp_ntz(F.min("fetched_at")).alias("first_seen_at"),
            )
        )
    object_counts = field_counts.groupBy("object_level").agg(
        F.sum("objects_opened").alias("object_count")
    )
    known_paths = [
        f"{level}.{name}" for level, names in KNOWN_FIELDS.items() for name in names
    ]
    return lookup(
        field_counts.filter("field_name IS NOT NULL"), object_counts, ["object_level"]
    ).select(
        "object_level",
        "field_name",
        "object_count",
        "present_count",
        "null_count",
        "first_seen_at",
        F.concat_ws(".", "object_level", "field_name")
        .isin(known_paths)
        .alias("in_schema"),
    )


def _extract_json_objects(pages: DataFrame) -> DataFrame:
    """Return one row per JSON object at each of the five levels, with its ``fields`` as a map."""

    def build_array_expr(variant_col: str, field_name: str) -> str:
        return f"coalesce(try_variant_get({variant_col}, '$.{field_name}', 'array<variant>'), array())"

    is_single_value = " AND ".join(
        f"try_variant_get(sealed, '$.parts[{i}].seal', 'string') = seal" for i in (0, 2)
    )
    return (
        deduplicate_pages(pages)
        .withColumn("seal", json_sentinel("body"))
        .withColumn(
            "sealed", F.try_parse_json(wrap_json_with_sentinels("body", "seal"))
        )
        .selectExpr(
            "fetched_at",
            f"if({is_single_value}, variant_get(sealed, '$.parts[1]'), NULL) AS page",
        )
        .selectExpr("*", f"{build_array_expr('page', 'items')} AS items")
        .selectExpr(
            "*", "transform(items, item -> variant_get(item, '$.track')) AS tracks"
        )
        .selectExpr(
            "fetched_at",
            f"""stack(5, 'page', array(page), 'item', items, 'track', tracks,
                      'album', transform(tracks, track -> variant_get(track, '$.album')),
                      'artist', flatten(transform(tracks, track -> {build_array_expr("track", "artists")}))
                ) AS (object_level, values)""",
        )
        .selectExpr(
            "fetched_at",
            "object_level",
            "explode(array_compact(transform(values, v -> try_variant_get(v, '$', 'map<string,variant>')))) AS fields",
        )
    )
