"""Shared CTEs and SQL fragments used to build the DuckDB equivalent of each query."""


def _json_type_check_sql(json_expr: str, expected_type: str, *paths: str) -> str:
    return " AND ".join(
        f"coalesce(json_type({json_expr}, '${path}'), 'NULL') IN ('{expected_type}', 'NULL')"
        for path in paths
    )


def _integer_check_sql(path: str, sql_type: str) -> str:
    return f"""(coalesce(json_type(j, '{path}'), 'NULL') = 'NULL'
        OR json_type(j, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           AND coalesce(try_cast(j ->> '{path}' AS {sql_type}) = try_cast(j ->> '{path}' AS DECIMAL(38, 18)), false))"""


# Defines `checked_pages` (one row per page) and `items` (one row per item of a valid page, with sequence number `seq`).
FEED_ITEMS_SQL = rf"""
landed AS (
    SELECT page_id, listener_id, fetched_at::TIMESTAMP AS fetched_at, count(*) AS copies,
           CASE WHEN json_valid(body) THEN body::JSON END AS doc
    FROM feed_pages GROUP BY page_id, listener_id, fetched_at, body),
sent AS (
    SELECT page_id, listener_id, fetched_at, unnest(list) AS j, generate_subscripts(list, 1) - 1 AS item_pos
    FROM (SELECT *, json_extract(doc, '$.items[*]') AS list FROM landed)),
typed AS (
    SELECT page_id, item_pos::INT AS item_pos, listener_id, fetched_at,
           j ->> '$.played_at' AS time_text,
           regexp_extract(time_text, '[+-]\d\d:\d\d$') AS offset_text,
           CASE WHEN time_text NOT LIKE '0000%' AND regexp_full_match(time_text,
                '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
                THEN try_cast(regexp_replace(time_text, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
                     - coalesce(try_cast(ltrim(nullif(offset_text, ''), '+') || ':00' AS INTERVAL), INTERVAL 0 HOUR)
           END AS played_at,
           j ->> '$.track.id' AS track_id, j ->> '$.track.name' AS track_name,
           j ->> '$.track.artists[0].id' AS artist_id, j ->> '$.track.artists[0].name' AS artist_name,
           j ->> '$.track.album.id' AS album_id, j ->> '$.track.album.name' AS album_name,
           j ->> '$.track.album.album_type' AS album_type,
           j ->> '$.track.album.release_date' AS date_text,
           CASE WHEN regexp_full_match(date_text, '\d{{4}}(-\d\d){{0,2}}') AND date_text NOT LIKE '0000%'
                THEN try_cast(left(date_text || '-01-01', 10) AS DATE) END AS album_release_date,
           j ->> '$.track.album.release_date_precision' AS album_release_date_precision,
           try_cast(j ->> '$.track.duration_ms' AS BIGINT) AS duration_ms,
           try_cast(j ->> '$.track.popularity' AS INT) AS popularity,
           json_extract_string(j, '$.track.artists[*].id') AS credits,
           {_json_type_check_sql("j", "OBJECT", "", ".track", ".track.album")} AND {_json_type_check_sql("j", "ARRAY", ".track.artists")}
           AND {_json_type_check_sql("j", "VARCHAR", ".played_at", ".track.id", ".track.name", ".track.album.id")}
           AND {_json_type_check_sql("j", "VARCHAR", ".track.album.name", ".track.album.album_type")}
           AND {_json_type_check_sql("j", "VARCHAR", ".track.album.release_date", ".track.album.release_date_precision")}
           AND {_integer_check_sql("$.track.duration_ms", "BIGINT")} AND {_integer_check_sql("$.track.popularity", "INT")}
           AND coalesce(list_bool_and([{_json_type_check_sql("a", "OBJECT", "")} AND {_json_type_check_sql("a", "VARCHAR", ".id", ".name")}
                                       FOR a IN json_extract(j, '$.track.artists[*]')]), true) AS fits
    FROM sent),
checked_pages AS (
    SELECT page_id, l.listener_id, l.fetched_at, copies, count(item_pos) AS sent_items,
           CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' OR NOT ({_json_type_check_sql("doc", "ARRAY", ".items")})
                     OR bool_or(NOT fits) THEN 'malformed'
                WHEN count(item_pos) = 0 THEN 'empty'
                WHEN bool_or(played_at IS NULL) THEN 'bad_time'
                WHEN bool_or(track_id IS NULL OR album_id IS NULL OR artist_id IS NULL) THEN 'missing_id'
                ELSE 'ok' END AS status
    FROM landed l LEFT JOIN typed USING (page_id) GROUP BY page_id, l.listener_id, l.fetched_at, copies, doc),
items AS (
    SELECT *, row_number() OVER (ORDER BY page_id, item_pos) AS seq
    FROM typed WHERE page_id IN (SELECT page_id FROM checked_pages WHERE status = 'ok'))"""


def fact_sql(prefix: str = "") -> str:
    """Return the ``<prefix>fact`` CTE, which joins the four tables with that prefix."""
    return f"""
{prefix}fact AS (
    SELECT *, hour(played_at)::INT AS played_hour, day(played_at)::INT AS played_day,
           dayofweek(played_at)::INT AS played_dayofweek,
           if(isodow(played_at) >= 6, 'Weekend', 'Weekday') AS played_daytype, month(played_at)::INT AS played_month
    FROM (SELECT p.listener_id, p.played_at::TIMESTAMP + INTERVAL 7 HOUR AS played_at,
                 t.* EXCLUDE (album_id), b.* EXCLUDE (album_release_date_precision, artist_id), a.*
          FROM {prefix}plays p
          LEFT JOIN {prefix}tracks t ON t.track_id = p.track_id
          LEFT JOIN {prefix}albums b ON b.album_id = t.album_id
          LEFT JOIN {prefix}artists a ON a.artist_id = b.artist_id))"""


FACT_SQL = fact_sql()

# Defines `local_plays`: plays with their original track ID and both UTC and local timestamps.
LOCAL_PLAYS_SQL = """
local_plays AS (
    SELECT listener_id, track_id, played_at::TIMESTAMP AS utc_at, utc_at + INTERVAL 7 HOUR AS local_at,
           local_at::DATE AS played_date, date_trunc('month', local_at)::DATE AS month_start
    FROM plays)"""

IN_PERIOD_SQL = "played_at::DATE BETWEEN DATE '2024-03-01' AND DATE '2024-03-15'"
IN_BOTH_PERIODS_SQL = "played_at::DATE BETWEEN DATE '2024-02-15' AND DATE '2024-03-15'"

# The nine summary measures, aggregated over fact rows. Requires a boolean `is_current` column.
MEASURES_SQL = """
    round_even(coalesce(sum(duration_ms) FILTER (is_current), 0) / 60000, 0)::BIGINT AS minutes_listened,
    round_even(coalesce(sum(duration_ms) FILTER (NOT is_current), 0) / 60000, 0)::BIGINT AS prev_minutes_listened,
    coalesce((minutes_listened - prev_minutes_listened) / nullif(prev_minutes_listened, 0), 0) AS minutes_change,
    count(DISTINCT track_id) FILTER (is_current) AS track_count,
    count(DISTINCT track_id) FILTER (NOT is_current) AS prev_track_count,
    coalesce((track_count - prev_track_count) / nullif(prev_track_count, 0), 0) AS track_change,
    count(DISTINCT artist_id) FILTER (is_current) AS artist_count,
    count(DISTINCT artist_id) FILTER (NOT is_current) AS prev_artist_count,
    coalesce((artist_count - prev_artist_count) / nullif(prev_artist_count, 0), 0) AS artist_change"""

# Requires FEED_ITEMS_SQL. Defines `latest` (last stored play time per listener) and `judged` (items with their cursor).
ITEM_CURSORS_SQL = """
latest AS (SELECT listener_id, max(played_at)::TIMESTAMP AS last_played_at FROM plays GROUP BY listener_id),
judged AS (
    SELECT items.*, coalesce(date_trunc('millisecond', last_played_at - INTERVAL 30 MINUTE),
                             TIMESTAMP '2024-03-28') AS cursor_at
    FROM items LEFT JOIN latest USING (listener_id))"""

# Requires ITEM_CURSORS_SQL and WITH RECURSIVE. Iterates over each listener's pages in order to define
# `polls` (each page with the cursor applied to it) and `passing` (the items after that cursor).
PAGE_CURSORS_SQL = """
turns AS (
    SELECT page_id, p.listener_id, p.fetched_at, max(played_at) AS newest,
           row_number() OVER (PARTITION BY p.listener_id ORDER BY page_id) AS turn
    FROM checked_pages p LEFT JOIN items USING (page_id) GROUP BY page_id, p.listener_id, p.fetched_at),
polls(listener_id, turn, page_id, cursor_at, last_played_at) AS (
    SELECT listener_id, 0::BIGINT, NULL::BIGINT, NULL::TIMESTAMP, last_played_at
    FROM turns LEFT JOIN latest USING (listener_id) WHERE turn = 1
    UNION ALL
    SELECT t.listener_id, t.turn, t.page_id,
           date_trunc('millisecond', coalesce(p.last_played_at - INTERVAL 30 MINUTE,
                                              t.fetched_at - INTERVAL 72 HOUR)) AS met,
           if(t.newest > met, greatest(t.newest, p.last_played_at), p.last_played_at)
    FROM polls p JOIN turns t ON t.listener_id = p.listener_id AND t.turn = p.turn + 1),
passing AS (SELECT items.* FROM items JOIN polls USING (page_id) WHERE played_at > cursor_at)"""

# Requires a `passing` CTE. Defines the four `loaded_*` tables: the stored tables after merging in those items.
LOADED_TABLES_SQL = """
loaded_artists AS (
    FROM artists UNION ALL
    (SELECT DISTINCT ON (artist_id) artist_id, artist_name
     FROM passing ANTI JOIN artists USING (artist_id) ORDER BY seq)),
loaded_albums AS (
    FROM albums UNION ALL
    (SELECT DISTINCT ON (album_id)
            album_id, album_name, album_type, album_release_date, album_release_date_precision, artist_id
     FROM passing ANTI JOIN albums USING (album_id) ORDER BY seq)),
last_sent AS (SELECT DISTINCT ON (track_id) track_id, track_name, popularity FROM passing ORDER BY seq DESC),
loaded_tracks AS (
    FROM tracks ANTI JOIN last_sent USING (track_id) UNION ALL
    SELECT track_id, track_name, album_id, duration_ms, popularity
    FROM last_sent JOIN (
        SELECT track_id, album_id, duration_ms FROM tracks UNION ALL
        (SELECT DISTINCT ON (track_id) track_id, album_id, duration_ms
         FROM passing ANTI JOIN tracks USING (track_id) ORDER BY seq)) USING (track_id)),
stored_plays AS (SELECT listener_id, played_at::TIMESTAMP AS played_at, track_id FROM plays),
loaded_plays AS (
    SELECT *, false AS is_new FROM stored_plays UNION ALL
    (SELECT DISTINCT ON (listener_id, played_at) listener_id, played_at, track_id, true
     FROM passing ANTI JOIN stored_plays USING (listener_id, played_at) ORDER BY seq))"""

# Define `passing` and the `loaded_*` tables for an incremental ingest at NOW and for a backfill, respectively.
INGESTED_SQL = f"""{FEED_ITEMS_SQL}, {ITEM_CURSORS_SQL},
passing AS (FROM judged WHERE played_at > cursor_at), {LOADED_TABLES_SQL}"""
BACKFILLED_SQL = f"{FEED_ITEMS_SQL}, passing AS (FROM items), {LOADED_TABLES_SQL}"
