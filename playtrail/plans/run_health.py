"""Health checks for each listener's ingest runs, based on the load audit log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.functions.clock import epoch_hour, time_bucket, to_utc_timestamp_ntz
from playtrail.operators.joins import lookup
from playtrail.operators.ordered import running_max, with_running_aggregates
from playtrail.plans.cursors import latest_play_times
from playtrail.schemas import PER_LISTENER
from playtrail.sources.scratch import materialize

IS_RUN_START = "table_name = 'ALL' AND status = 'START'"
IS_RUN_END = "table_name = 'ALL' AND status IN ('SUCCESS', 'FAILURE')"

RUN_TIMEOUT = timedelta(minutes=10)

_IS_FAILED_WRITE = "table_name != 'ALL' AND status = 'FAILURE'"
_IS_SUCCESSFUL_PLAYS_WRITE = "table_name = 'plays' AND status = 'SUCCESS'"


def run_outcomes(audit_lines: DataFrame) -> DataFrame:
    """Return one row per run, grouping a listener's audit events from one ``START`` to just before the next.

    ``outcome`` is ``failed``, ``unfinished`` if the run has no end event, ``hidden_failure`` if it
    reported success despite a failed write, or ``ok``. Duplicate events are counted once.
    """
    relevant_events = audit_lines.filter(
        " OR ".join(
            [IS_RUN_START, IS_RUN_END, _IS_FAILED_WRITE, _IS_SUCCESSFUL_PLAYS_WRITE]
        )
    ).distinct()
    events_with_start = with_running_aggregates(
        relevant_events.drop("message").withColumn(
            "follows_start", ~F.expr(IS_RUN_START)
        ),
        PER_LISTENER,
        ["created_at", "follows_start"],
        epoch_hour("created_at"),
        started=running_max(F.expr("if(follows_start, NULL, created_at)")),
    )
    runs = (
        events_with_start.filter("started IS NOT NULL")
        .groupBy("listener_id", "started")
        .agg(
            F.expr(f"min(if({IS_RUN_END}, created_at, NULL)) AS ended"),
            F.expr(f"bool_or({IS_RUN_END} AND status = 'FAILURE') AS has_failed"),
            F.expr(f"count_if({_IS_FAILED_WRITE}) AS failed_writes"),
            F.expr(
                f"sum(if({_IS_SUCCESSFUL_PLAYS_WRITE}, row_count, 0)) AS plays_inserted"
            ),
        )
    )
    outcome = F.expr(
        """CASE WHEN has_failed THEN 'failed' WHEN ended IS NULL THEN 'unfinished'
                WHEN failed_writes > 0 THEN 'hidden_failure' ELSE 'ok' END"""
    )
    return runs.select(
        "listener_id",
        to_utc_timestamp_ntz("started").alias("started_at"),
        to_utc_timestamp_ntz("ended").alias("ended_at"),
        outcome.alias("outcome"),
        "failed_writes",
        "plays_inserted",
    )


def find_failing_listeners(
    audit_lines: DataFrame, plays: DataFrame, min_failures: int = 3
) -> DataFrame:
    """Return listeners with at least ``min_failures`` failed runs since their last successful run."""
    run_ends = audit_lines.filter(IS_RUN_END)
    last_successes = (
        run_ends.filter("status = 'SUCCESS'")
        .groupBy("listener_id")
        .agg(F.max("created_at").alias("success"))
    )
    failures = (
        lookup(run_ends.filter("status = 'FAILURE'"), last_successes, PER_LISTENER)
        .filter("success IS NULL OR created_at > success")
        .groupBy("listener_id", "success", "created_at")
        .agg(F.min("message").alias("message"))
    )
    failure_streaks = failures.groupBy("listener_id").agg(
        F.count("*").alias("failed_runs"),
        to_utc_timestamp_ntz(F.min("created_at")).alias("failing_since"),
        to_utc_timestamp_ntz(F.max("success")).alias("last_success_at"),
        F.max_by("message", "created_at").alias("last_message"),
    )
    failing_listeners = materialize(
        failure_streaks.filter(F.col("failed_runs") >= min_failures)
    )
    failing_listener_plays = lookup(
        plays, failing_listeners.select("listener_id"), PER_LISTENER, "left_semi"
    )
    with_last_play = failing_listeners.join(
        latest_play_times(failing_listener_plays), "listener_id", "left"
    )
    return with_last_play.withColumn(
        "last_played_at", to_utc_timestamp_ntz("last_played_at")
    )


def find_stalled_runs(
    audit_lines: DataFrame, timeout: timedelta = RUN_TIMEOUT
) -> DataFrame:
    """Return run starts not followed by an end event for the same listener within ``timeout``, with times in UTC.

    Events are grouped into time buckets of width ``timeout``. Only the last end event in a start's own
    bucket and the first in the next bucket matter, which avoids joining each start to every end event.
    """
    bucketed_events = audit_lines.withColumns(
        {
            "at": to_utc_timestamp_ntz("created_at"),
            "slot": time_bucket("created_at", timeout),
        }
    )
    run_ends_by_bucket = (
        bucketed_events.filter(IS_RUN_END)
        .selectExpr(
            "listener_id",
            "stack(2, slot, at, NULL, slot - 1, NULL, at) AS (slot, own, next)",
        )
        .groupBy("listener_id", "slot")
        .agg(
            F.max("own").alias("last_in_slot"), F.min("next").alias("first_after_slot")
        )
    )
    run_starts = (
        bucketed_events.filter(IS_RUN_START)
        .select("listener_id", "slot", F.col("at").alias("started_at"))
        .distinct()
    )
    return (
        lookup(run_starts, run_ends_by_bucket, ["listener_id", "slot"])
        .withColumn("deadline_at", F.col("started_at") + F.lit(timeout))
        .filter(
            "(last_in_slot >= started_at OR first_after_slot <= deadline_at) IS NOT TRUE"
        )
        .select("listener_id", "started_at", "deadline_at")
    )
