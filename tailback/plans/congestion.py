"""Congestion queries over the archived readings."""

from pyspark.sql import DataFrame, SparkSession

from tailback.jobs import warning_jobs
from tailback.operators import episodes, grading, tuning
from tailback.plans.common_sql import (
    ARCHIVED_CTES,
    ARCHIVED_WINDOW_CTES,
    SPEED_DROPPED,
    level,
    to_micros,
)
from tailback.sources.folders import new_work_dir
from tailback.sources.tables import (
    INTERSECTION_READINGS,
    ROAD_SEGMENTS,
    SEGMENT_READINGS,
)


def segment_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each segment's severe and risky ten-second windows to a table and return it."""
    archive_path = SEGMENT_READINGS.path_in(data_dir)
    output_path = new_work_dir(spark, "segment-warnings")
    return warning_jobs.write_segment_warnings(spark, archive_path, output_path)


SEGMENT_WARNINGS_SQL = f"WITH {ARCHIVED_WINDOW_CTES} SELECT * FROM segment_alarms"


def intersection_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write low-speed, high-volume ten-second intersection windows to a table and return it."""
    archive_path = INTERSECTION_READINGS.path_in(data_dir)
    output_path = new_work_dir(spark, "intersection-warnings")
    return warning_jobs.write_intersection_warnings(spark, archive_path, output_path)


INTERSECTION_WARNINGS_SQL = f"WITH {ARCHIVED_WINDOW_CTES} SELECT * FROM crossing_alarms"


def classify_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every segment window with its statistics, previous speed, level and matched rule."""
    return grading.classify_windows(SEGMENT_READINGS.load(spark, data_dir))


CLASSIFIED_COLUMNS = """segment_id, window_start, window_end, grade, n AS readings, avg_speed,
    total_vehicles, prev_speed, level,
    CASE WHEN level = 'severe' THEN if(sv < 20000000 * n, 'low_speed', 'high_volume')
         WHEN level = 'risky' THEN if(sv < 30000000 * n, 'slow', 'speed_drop') END AS rule_name"""
CLASSIFY_WINDOWS_SQL = (
    f"WITH {ARCHIVED_WINDOW_CTES} SELECT {CLASSIFIED_COLUMNS} FROM windows"
)


def intersection_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean speed and vehicle count for every intersection window, congested or not."""
    return grading.intersection_window_stats(
        INTERSECTION_READINGS.load(spark, data_dir)
    )


INTERSECTION_WINDOW_STATS_SQL = f"""WITH {ARCHIVED_WINDOW_CTES}
SELECT intersection_id, window_start, window_start + 10000 AS window_end, n AS readings,
    sv / (n * 1e6) AS avg_speed, vehicle_count
FROM crossing_windows"""


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize warning windows into episodes with their duration, severity and escalation time."""
    return episodes.congestion_episodes(SEGMENT_READINGS.load(spark, data_dir))


CONGESTION_EPISODES_SQL = f"""WITH {ARCHIVED_WINDOW_CTES},
marked AS (
    SELECT *, coalesce(window_start - lag(window_start) OVER w > 20000, true) AS opens
    FROM warned WINDOW w AS (PARTITION BY segment_id ORDER BY window_start)),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY segment_id ORDER BY window_start) AS episode
    FROM marked)
SELECT segment_id, min(window_start) AS episode_start, max(window_end) AS episode_end,
    count(*) AS warned_windows, count(*) FILTER (level = 'severe') AS severe_windows,
    min(avg_speed) AS min_speed, sum(sq) / 3.6e9 AS total_vehicles,
    min(window_start) FILTER (level = 'severe') AS first_severe_start
FROM numbered GROUP BY segment_id, episode"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the warnings that each of 27 threshold combinations would raise."""
    return tuning.threshold_sweep(SEGMENT_READINGS.load(spark, data_dir))


THRESHOLD_SWEEP_SQL = f"""WITH {ARCHIVED_WINDOW_CTES},
variants AS (
    SELECT * FROM unnest([25, 30, 35]) a(slow_speed), unnest([3, 5, 8]) b(min_vehicles),
        unnest([60, 70, 80]) c(drop_percent)),
levels AS (
    SELECT variants.*, segment_id,
        CASE WHEN sv < 20000000 * n OR (sv < slow_speed * n * 1000000 AND sq > 36000000000)
             THEN 'severe'
             WHEN sv < slow_speed * n * 1000000 OR (prev_sv > 30000000 * prev_n
                AND sv > 20000000 * n AND 100 * sv * prev_n < drop_percent * prev_sv * n)
             THEN 'risky' END AS outcome
    FROM variants LEFT JOIN windows ON sq > min_vehicles * 3600000000)
SELECT slow_speed, min_vehicles, drop_percent, count(*) FILTER (outcome = 'severe') AS severe,
    count(*) FILTER (outcome = 'risky') AS risky,
    count(DISTINCT segment_id) FILTER (outcome IS NOT NULL) AS warned_segments
FROM levels GROUP BY ALL"""


def window_length_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the warnings that window lengths of 5, 10, 30 and 60 seconds would raise."""
    return tuning.window_length_sweep(SEGMENT_READINGS.load(spark, data_dir))


WINDOW_LENGTH_SWEEP_SQL = f"""WITH {ARCHIVED_CTES},
lengths AS (SELECT unnest([5, 10, 30, 60]) AS window_s),
sums AS (
    SELECT window_s, segment_id, event_ms // (window_s * 1000) * window_s AS start_s,
        count(*) AS n, sum({to_micros("v")}) AS sv, sum({to_micros("q")}) AS sq
    FROM readings, lengths GROUP BY ALL),
pairs AS (
    SELECT *, lag(n) OVER w AS prev_n,
        CASE WHEN start_s - lag(start_s + window_s) OVER w <= 10 THEN lag(sv) OVER w END AS prev_sv
    FROM sums WINDOW w AS (PARTITION BY window_s, segment_id ORDER BY start_s)),
levels AS (
    SELECT *,
        {level("sv < {} * 1000000 * n", "10 * sq > {} * 3600000000 * window_s", SPEED_DROPPED)}
        AS level
    FROM pairs)
SELECT window_s, count(level) AS windows, count(*) FILTER (level = 'severe') AS severe,
    count(*) FILTER (level = 'risky') AS risky,
    count(DISTINCT segment_id) FILTER (level <> 'normal') AS warned_segments
FROM lengths LEFT JOIN levels USING (window_s) GROUP BY window_s"""


def grade_relative_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare warning levels under standard thresholds and thresholds scaled by free-flow speed."""
    readings = SEGMENT_READINGS.load(spark, data_dir)
    road_segments = ROAD_SEGMENTS.load(spark, data_dir)
    return tuning.relative_warnings(readings, road_segments)


GRADE_RELATIVE_WARNINGS_SQL = f"""WITH {ARCHIVED_WINDOW_CTES},
scaled AS (
    SELECT windows.*, if(v_free > 0, v_free, 60)::HUGEINT AS f
    FROM windows LEFT JOIN road_segments USING (segment_id))
SELECT segment_id, window_start, avg_speed, total_vehicles,
    {level("60 * sv < {} * f * 1000000 * n", "60 * sq > {} * f * 3600000000", SPEED_DROPPED)}
        AS relative_level,
    level AS standard_level
FROM scaled WHERE relative_level <> 'normal' OR level <> 'normal'"""
