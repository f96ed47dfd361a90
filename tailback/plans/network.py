"""Congestion and travel time analysis on the road network graph."""

from pyspark.sql import DataFrame, SparkSession

from tailback.operators import jams, routes
from tailback.operators.grading import warned_windows
from tailback.operators.spillback import compute_spillback
from tailback.plans.common_sql import ARCHIVED_WINDOW_CTES
from tailback.sources.tables import ROAD_LINKS, ROAD_SEGMENTS, SEGMENT_READINGS

_LOCATED = f"""{ARCHIVED_WINDOW_CTES},
located AS MATERIALIZED (
    SELECT window_start, segment_id, level, from_intersection_id AS a, to_intersection_id AS b,
        length_m
    FROM warned LEFT JOIN road_links USING (segment_id))"""


def jam_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each window's congested segments into connected components, with size and length."""
    congested_df = warned_windows(SEGMENT_READINGS.load(spark, data_dir))
    return jams.jam_clusters(congested_df, ROAD_LINKS.load(spark, data_dir))


JAM_CLUSTERS_SQL = f"""WITH RECURSIVE {_LOCATED},
touches AS MATERIALIZED (
    SELECT window_start, x.segment_id AS one, y.segment_id AS other
    FROM located x JOIN located y USING (window_start)
    WHERE x.a IN (y.a, y.b) OR x.b IN (y.a, y.b)),
reach (window_start, segment_id, one) AS (
    SELECT window_start, segment_id, segment_id FROM located
    UNION
    SELECT window_start, segment_id, other FROM reach JOIN touches USING (window_start, one)),
named AS (SELECT window_start, segment_id, min(one) AS jam_id FROM reach GROUP BY ALL)
SELECT window_start, segment_id, jam_id, count(*) OVER jam AS jam_segments,
    count(*) FILTER (level = 'severe') OVER jam AS jam_severe,
    (sum(greatest(length_m, 0)) OVER jam)::BIGINT AS jam_length_m
FROM named JOIN located USING (window_start, segment_id)
WINDOW jam AS (PARTITION BY window_start, jam_id)"""


def jam_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each congested segment downstream to the head of its queue."""
    congested_df = warned_windows(SEGMENT_READINGS.load(spark, data_dir))
    return jams.jam_heads(congested_df, ROAD_LINKS.load(spark, data_dir))


JAM_HEADS_SQL = f"""WITH RECURSIVE {_LOCATED},
continues AS MATERIALIZED (
    SELECT window_start, x.segment_id, y.segment_id AS ahead
    FROM located x JOIN located y USING (window_start) WHERE y.a = x.b AND y.b <> x.a),
traced (window_start, segment_id, head_segment_id, hops) USING KEY (window_start, segment_id) AS (
    SELECT window_start, segment_id, segment_id, 0
    FROM located ANTI JOIN continues USING (window_start, segment_id)
    UNION ALL
    SELECT c.window_start, c.segment_id, min(t.head_segment_id), min(t.hops) + 1
    FROM traced t JOIN continues c ON c.window_start = t.window_start AND c.ahead = t.segment_id
    ANTI JOIN recurring.traced done
        ON done.window_start = c.window_start AND done.segment_id = c.segment_id
    GROUP BY c.window_start, c.segment_id)
SELECT window_start, segment_id, head_segment_id, hops
FROM located LEFT JOIN traced USING (window_start, segment_id)"""


def congestion_spillback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and how fast a new jam propagates to each adjacent upstream segment."""
    return compute_spillback(
        SEGMENT_READINGS.load(spark, data_dir), ROAD_LINKS.load(spark, data_dir)
    )


CONGESTION_SPILLBACK_SQL = f"""WITH {ARCHIVED_WINDOW_CTES},
placed AS MATERIALIZED (
    SELECT segment_id, window_start, level, from_intersection_id AS a, to_intersection_id AS b
    FROM windows JOIN road_links USING (segment_id)),
onsets AS MATERIALIZED (
    SELECT w.* FROM placed w JOIN placed p USING (segment_id)
    WHERE p.window_start = w.window_start - 10000 AND w.level <> 'normal' AND p.level = 'normal'),
exposed AS (
    SELECT up.segment_id AS upstream_id, down.segment_id AS downstream_id, (
        SELECT min(o.window_start - up.window_start) FROM onsets o
        WHERE o.segment_id = up.segment_id
            AND o.window_start - up.window_start BETWEEN 10000 AND 60000) AS lag_ms
    FROM onsets down JOIN placed up USING (window_start)
    WHERE up.level = 'normal' AND down.a = up.b AND down.b <> up.a)
SELECT upstream_id, downstream_id, count(*) AS exposures, count(lag_ms) AS spreads,
    spreads / exposures AS spread_share, avg(lag_ms) AS mean_lag_ms
FROM exposed GROUP BY upstream_id, downstream_id"""


def travel_times(
    spark: SparkSession, data_dir: str, origin: int | None = None
) -> DataFrame:
    """Compute the shortest travel time from ``origin`` to every reachable intersection.

    ``origin`` defaults to the intersection with the lowest ID.
    """
    link_times_df = routes.link_times(
        ROAD_LINKS.load(spark, data_dir),
        ROAD_SEGMENTS.load(spark, data_dir),
        SEGMENT_READINGS.load(spark, data_dir),
    )
    return routes.travel_times(link_times_df, origin)


TRAVEL_TIMES_SQL = """
WITH RECURSIVE measured AS (
    SELECT segment_id, avg(v) AS speed FROM segment_readings WHERE v > 0 AND v < 255 GROUP BY ALL),
usable AS MATERIALIZED (
    SELECT from_intersection_id AS a, to_intersection_id AS b,
        3.6::DOUBLE * length_m / coalesce(speed, if(v_free > 0, v_free, NULL)) AS seconds
    FROM road_links LEFT JOIN measured USING (segment_id) LEFT JOIN road_segments USING (segment_id)
    WHERE a IS NOT NULL AND b IS NOT NULL AND length_m >= 0 AND seconds IS NOT NULL),
best (intersection_id, travel_seconds) USING KEY (intersection_id) AS (
    SELECT min(a), 0::DOUBLE FROM usable HAVING count(*) > 0
    UNION ALL
    SELECT b, min(best.travel_seconds + seconds)
    FROM best JOIN usable ON a = best.intersection_id
    LEFT JOIN recurring.best known ON known.intersection_id = b
    WHERE known.travel_seconds IS NULL OR best.travel_seconds + seconds < known.travel_seconds
    GROUP BY b)
SELECT * FROM best"""
