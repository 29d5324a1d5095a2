"""Queries that refresh the fact table and other derived tables and return the rows written."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playtrail.functions.clock import LOCAL_UTC_OFFSET_HOURS
from playtrail.jobs.audit import REFRESH_LOG_TABLE
from playtrail.jobs.ingest import ingest
from playtrail.jobs.refresh import (
    read_fact,
    read_fact_changes,
    refresh_fact,
    refresh_table,
    update_fact,
)
from playtrail.plans.catalog import Catalog
from playtrail.plans.fact import (
    build_fact,
    localize_to_listener_zones,
    sort_newest_first,
)
from playtrail.plans.normalize import LOAD_ORDER
from playtrail.plans.rollups import daily_artist_totals
from playtrail.queries.common import NOW, read_catalog, create_temp_warehouse
from playtrail.queries.sql import FACT_SQL, INGESTED_SQL, fact_sql
from playtrail.sources.warehouse import Warehouse, read_table


def fact_refresh(
    spark: SparkSession, data_dir: str, offset_hours: float = LOCAL_UTC_OFFSET_HOURS
) -> DataFrame:
    """Rebuild the fact table and return it."""
    warehouse = create_temp_warehouse(spark, data_dir, *LOAD_ORDER, REFRESH_LOG_TABLE)
    refresh_fact(warehouse, offset_hours)
    return read_fact(warehouse)


FACT_REFRESH_SQL = f"WITH {FACT_SQL} SELECT * FROM fact"


def full_play_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every listener's full denormalized play history, newest play first."""
    return sort_newest_first(
        build_fact(read_table(spark, data_dir, "plays"), read_catalog(spark, data_dir))
    )


FULL_PLAY_HISTORY_SQL = f"{FACT_REFRESH_SQL} ORDER BY listener_id, played_at DESC"


def fact_incremental_refresh(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Build the fact table, ingest the feed, upsert the resulting changes and return the changed rows."""
    warehouse = create_temp_warehouse(spark, data_dir, *LOAD_ORDER)
    refresh_fact(warehouse)
    ingest(warehouse, read_table(spark, data_dir, "feed_pages"), now=now)
    update_fact(warehouse)
    return read_fact_changes(warehouse)


FACT_INCREMENTAL_REFRESH_SQL = f"""
WITH {INGESTED_SQL}, {FACT_SQL}, {fact_sql("loaded_")}
SELECT c.*, if(fact.listener_id IS NULL, 'insert', 'update') AS change_type
FROM (FROM loaded_fact EXCEPT FROM fact) c
LEFT JOIN fact ON fact.listener_id = c.listener_id AND fact.played_at = c.played_at
"""


def fact_listener_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every play with its calendar columns in the listener's time zone."""
    return localize_to_listener_zones(
        read_table(spark, data_dir, "plays"), read_table(spark, data_dir, "listeners")
    )


FACT_LISTENER_ZONES_SQL = """
SELECT listener_id, played_at::TIMESTAMP AS played_at_utc, track_id, coalesce(time_zone, '+07:00') AS zone_used,
       coalesce(timezone(time_zone, played_at), played_at_utc + INTERVAL 7 HOUR) AS played_at_local,
       hour(played_at_local)::INT AS played_hour, dayofweek(played_at_local)::INT AS played_dayofweek,
       if(isodow(played_at_local) >= 6, 'Weekend', 'Weekday') AS played_daytype
FROM plays LEFT JOIN (
    FROM listeners WHERE time_zone IN (SELECT name FROM pg_timezone_names() WHERE name = 'UTC' OR name LIKE '%/%')
                     AND time_zone NOT LIKE 'SystemV/%') USING (listener_id)
"""


def _daily_totals(warehouse: Warehouse) -> DataFrame:
    return daily_artist_totals(warehouse.read("plays"), Catalog.read(warehouse.read))


def daily_rollup_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the table of daily totals per listener and artist, and return it."""
    warehouse = create_temp_warehouse(spark, data_dir, *LOAD_ORDER)
    refresh_table(warehouse, "daily_artist_totals", _daily_totals)
    return warehouse.read("daily_artist_totals")


DAILY_ROLLUP_REFRESH_SQL = f"""
WITH {FACT_SQL}
SELECT listener_id, played_at::DATE AS played_date, artist_id, count(*) AS plays,
       coalesce(sum(duration_ms), 0)::BIGINT AS listened_ms, count(DISTINCT track_id) AS track_count
FROM fact GROUP BY ALL
"""
