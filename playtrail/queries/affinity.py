"""Artist relationship and listener similarity queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playtrail.plans import affinity, credits
from playtrail.queries.common import read_catalog, read_items
from playtrail.queries.sql import FACT_SQL, FEED_ITEMS_SQL
from playtrail.sources.warehouse import read_table


def artist_credit_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare play counts attributed by album artist with those attributed by lead and guest track credits."""
    return credits.compare_artist_credits(read_items(spark, data_dir))


ARTIST_CREDIT_COMPARISON_SQL = f"""
WITH {FEED_ITEMS_SQL},
played AS (
    SELECT DISTINCT ON (listener_id, played_at) artist_id, credits,
           first(artist_id) OVER (PARTITION BY album_id ORDER BY seq) AS album_artist_id
    FROM items ORDER BY seq)
SELECT artist_id, count(*) FILTER (role = 'lead') AS lead_plays, count(*) FILTER (role = 'credited') AS credited_plays,
       count(*) FILTER (role = 'album') AS album_plays
FROM (SELECT artist_id, 'lead' AS role FROM played
      UNION ALL SELECT unnest(list_distinct(credits)), 'credited' FROM played
      UNION ALL SELECT album_artist_id, 'album' FROM played)
GROUP BY artist_id
"""


def artist_collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artists into connected components linked by shared track credits."""
    return credits.collaboration_groups(read_items(spark, data_dir))


ARTIST_COLLABORATION_GROUPS_SQL = f"""
WITH RECURSIVE {FEED_ITEMS_SQL},
credited AS (SELECT seq, unnest(list_distinct(credits)) AS artist_id FROM items),
links AS (SELECT DISTINCT a.artist_id, b.artist_id AS partner_id FROM credited a JOIN credited b USING (seq)),
reached(artist_id, origin) AS (
    SELECT artist_id, artist_id FROM links GROUP BY artist_id HAVING min(partner_id) = artist_id
    UNION SELECT partner_id, origin FROM reached JOIN links USING (artist_id) WHERE partner_id > origin)
SELECT artist_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, partner_count
FROM (SELECT artist_id, min(origin) AS group_id FROM reached GROUP BY artist_id)
JOIN (SELECT artist_id, count(*) - 1 AS partner_count FROM links GROUP BY artist_id) USING (artist_id)
"""


def related_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's top five related artists, ranked by Jaccard similarity of their listeners."""
    return affinity.related_artists(
        read_table(spark, data_dir, "plays"), read_catalog(spark, data_dir)
    )


RELATED_ARTISTS_SQL = f"""
WITH {FACT_SQL},
audience AS (
    SELECT artist_id, listener_id, count(*) OVER (PARTITION BY artist_id) AS size
    FROM fact WHERE artist_id IS NOT NULL GROUP BY artist_id, listener_id)
SELECT artist_id,
       row_number() OVER (PARTITION BY artist_id ORDER BY similarity DESC, related_artist_id)::INT AS rank_no,
       related_artist_id, shared_listeners, similarity
FROM (SELECT a.artist_id, b.artist_id AS related_artist_id, count(*) AS shared_listeners,
             count(*) / (a.size + b.size - count(*)) AS similarity
      FROM audience a JOIN audience b USING (listener_id) WHERE a.artist_id <> b.artist_id
      GROUP BY a.artist_id, b.artist_id, a.size, b.size HAVING count(*) >= 2)
QUALIFY rank_no <= 5
"""


def approx_similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listener pairs that share at least half of their combined tracks, without an all-pairs comparison."""
    return affinity.similar_listeners(read_table(spark, data_dir, "plays"))
