"""Find plays missed during ingestion, either in rejected pages or present only in an account export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.operators.joins import lookup
from playtrail.plans.cursors import PLAY_KEY
from playtrail.plans.feed import FEED_ORDER, Feed, is_rejected_page

ITEM_ERRORS = ("bad_time", "missing_id")
EXPORT_ONLY_FINDINGS = ("behind_cursor", "not_yet_polled", "never_delivered")


def classify_rejected_items(
    rejected_items: DataFrame, accepted_items: DataFrame, plays: DataFrame
) -> DataFrame:
    """Label each item from a rejected page with the first matching ``outcome``.

    In order of precedence: ``bad_time``, ``missing_id``, ``stored`` (already in ``plays``), ``redelivered``
    (also in an accepted page), ``repeat`` (duplicate of an earlier valid item), and otherwise ``recovered``.
    """
    error_expr = """CASE WHEN played_at IS NULL THEN 'bad_time'
                    WHEN track_id IS NULL OR album_id IS NULL OR artist_id IS NULL THEN 'missing_id' END"""
    items = rejected_items.withColumns(
        {"outcome": F.expr(error_expr), "place": F.struct(*FEED_ORDER)}
    )
    valid_items = items.filter("outcome IS NULL").select(*PLAY_KEY, "place")
    occurrences = valid_items
    for source_df, flag_col in ((plays, "stored"), (accepted_items, "redelivered")):
        matched_keys = source_df.select(*PLAY_KEY).join(
            valid_items, list(PLAY_KEY), "left_semi"
        )
        occurrences = occurrences.unionByName(
            matched_keys.withColumn(flag_col, F.lit(True)), allowMissingColumns=True
        )
    key_status = occurrences.groupBy(*PLAY_KEY).agg(
        F.expr(
            "CASE WHEN any(stored) THEN 'stored' WHEN any(redelivered) THEN 'redelivered' END AS held"
        ),
        F.min("place").alias("first_place"),
    )
    outcome = F.expr(
        "coalesce(outcome, held, if(place = first_place, 'recovered', 'repeat'))"
    )
    return lookup(items, key_status, PLAY_KEY).select(
        *rejected_items.columns, outcome.alias("outcome")
    )


def reconcile_with_exports(
    polled_plays: DataFrame, exports: DataFrame, feed: Feed
) -> DataFrame:
    """Return mismatches between polled and exported plays, with the reason in ``finding``.

    Only listeners with an export are compared. A polled play is ``other_track`` if the track ids differ,
    or ``not_exported`` if the export lacks it. An export-only play is ``behind_cursor`` if a page
    delivered it, and otherwise ``not_yet_polled`` or ``never_delivered``. Duplicate plays in an export
    resolve to the smallest track id.
    """
    export_listeners = exports.select("listener_id").distinct()
    combined = (
        lookup(polled_plays, export_listeners, ["listener_id"], "left_semi")
        .selectExpr(*PLAY_KEY, "true AS polled", "track_id AS polled_track_id")
        .unionByName(
            exports.selectExpr(
                *PLAY_KEY, "true AS exported", "track_id AS exported_track_id"
            ),
            True,
        )
        .unionByName(feed.items.selectExpr(*PLAY_KEY, "true AS delivered"), True)
    )
    merged = combined.groupBy(*PLAY_KEY).agg(
        *(F.min(name).alias(name) for name in combined.columns if name not in PLAY_KEY)
    )
    mismatches = merged.filter(
        "NOT (polled <=> exported AND polled_track_id <=> exported_track_id)"
    )
    last_polls = (
        feed.pages.filter(~is_rejected_page())
        .groupBy("listener_id")
        .agg(F.max("fetched_at").alias("last_polled_at"))
    )
    finding_expr = """CASE WHEN polled AND exported THEN 'other_track'
                      WHEN polled THEN 'not_exported'
                      WHEN delivered THEN 'behind_cursor'
                      WHEN last_polled_at >= played_at THEN 'never_delivered'
                      ELSE 'not_yet_polled' END AS finding"""
    enriched = lookup(mismatches, last_polls, ["listener_id"])
    return enriched.selectExpr(
        *PLAY_KEY, finding_expr, "polled_track_id", "exported_track_id"
    )
