"""Time series and statistics over archived traffic readings."""

from pyspark.sql import DataFrame, SparkSession

from tailback.jobs import hourly_totals
from tailback.operators import series, sketches, traffic_reports
from tailback.plans.common_sql import (
    ARCHIVED_CTES,
    ARCHIVED_WINDOW_CTES,
    VALID_TIME,
    to_micros,
)
from tailback.plans.roads import SEGMENT_DIMENSION_SQL
from tailback.sources.folders import new_work_dir
from tailback.sources.tables import (
    INTERSECTION_READINGS,
    ROAD_LINKS,
    ROAD_SEGMENTS,
    SEGMENT_READINGS,
    write_table,
)


def fill_window_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's window speeds, linearly interpolating gaps of up to one minute."""
    return series.fill_gaps(SEGMENT_READINGS.load(spark, data_dir))


FILL_WINDOW_GAPS_SQL = f"""WITH {ARCHIVED_WINDOW_CTES},
gaps AS (
    SELECT *, (lead(window_start) OVER w - window_start) // 10000 - 1 AS gap,
        lead(avg_speed) OVER w AS next_speed
    FROM windows WINDOW w AS (PARTITION BY segment_id ORDER BY window_start))
SELECT segment_id, window_start, avg_speed AS speed, false AS is_filled, 0 AS gap_windows
FROM windows
UNION ALL
SELECT segment_id, window_start + step * 10000,
    avg_speed + (next_speed - avg_speed) * step / (gap + 1), true, gap::INT
FROM gaps JOIN range(1, 7) steps(step) ON step <= gap WHERE gap <= 6"""


def smoothed_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing to each segment's window speeds for a more stable baseline."""
    return series.smooth(SEGMENT_READINGS.load(spark, data_dir))


SMOOTHED_SPEED_SQL = f"""WITH RECURSIVE {ARCHIVED_WINDOW_CTES},
linked AS MATERIALIZED (
    SELECT segment_id, window_start, avg_speed, prev_n,
        lag(window_start) OVER (PARTITION BY segment_id ORDER BY window_start) AS earlier
    FROM windows),
chains AS (
    SELECT segment_id, window_start, avg_speed, avg_speed AS smoothed, 1::BIGINT AS chain_step
    FROM linked WHERE prev_n IS NULL
    UNION ALL
    SELECT l.segment_id, l.window_start, l.avg_speed, 0.3 * l.avg_speed + 0.7 * smoothed,
        chain_step + 1
    FROM chains c JOIN linked l ON l.segment_id = c.segment_id AND l.earlier = c.window_start
    WHERE prev_n IS NOT NULL)
SELECT * FROM chains"""


def traffic_rollup_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly segment totals incrementally from daily loads that may contain late readings."""
    archive_path = SEGMENT_READINGS.path_in(data_dir)
    output_dir = new_work_dir(spark, "hourly-totals")
    return hourly_totals.load_archive(spark, archive_path, output_dir)


TRAFFIC_ROLLUP_INCREMENTAL_SQL = f"""WITH {ARCHIVED_CTES}
SELECT segment_id, event_ms // 3600000 * 3600000 AS hour_start, count(*) AS readings,
    sum({to_micros("v")}) / (count(*) * 1e6) AS avg_speed, min({to_micros("v")}) / 1e6 AS min_speed,
    sum({to_micros("q")}) / 3.6e9 AS total_vehicles,
    count(DISTINCT make_timestamp(epoch_us(received_at))::DATE) AS loads
FROM readings GROUP BY ALL"""


def level_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count congestion level transitions between consecutive windows, per road grade."""
    readings_df = SEGMENT_READINGS.load(spark, data_dir)
    segments_df = ROAD_SEGMENTS.load(spark, data_dir)
    return traffic_reports.level_transitions(readings_df, segments_df)


LEVEL_TRANSITIONS_SQL = f"""WITH {ARCHIVED_WINDOW_CTES}
SELECT s.grade, a.level AS from_level, b.level AS to_level, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY s.grade, a.level) AS share
FROM windows a JOIN windows b ON b.segment_id = a.segment_id AND b.window_start = a.window_end
JOIN road_segments s ON s.segment_id = a.segment_id
GROUP BY s.grade, a.level, b.level"""


def network_congestion_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute network-wide congestion relative to free flow, per minute and road grade."""
    readings_df = SEGMENT_READINGS.load(spark, data_dir)
    segments_df = ROAD_SEGMENTS.load(spark, data_dir)
    return traffic_reports.congestion_index(readings_df, segments_df)


NETWORK_CONGESTION_INDEX_SQL = f"""WITH {ARCHIVED_WINDOW_CTES}
SELECT window_start // 60000 * 60000 AS minute_start, s.grade, count(*) AS windows,
    count(DISTINCT segment_id) AS segments, avg((level <> 'normal')::INT) AS warned_share,
    avg((level = 'severe')::INT) AS severe_share, avg(avg_speed / v_free) AS speed_ratio
FROM windows JOIN road_segments s USING (segment_id) WHERE v_free > 0 GROUP BY ALL"""


def congestion_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vehicle-hours lost to congestion relative to free flow, per segment and day."""
    readings_df = SEGMENT_READINGS.load(spark, data_dir)
    segments_df = ROAD_SEGMENTS.load(spark, data_dir)
    return traffic_reports.congestion_delay(
        readings_df, segments_df, ROAD_LINKS.load(spark, data_dir)
    )


CONGESTION_DELAY_SQL = f"""WITH {ARCHIVED_WINDOW_CTES}
SELECT segment_id, epoch_ms(window_start)::DATE AS window_date, count(*) AS warned_windows,
    sum(total_vehicles * length_m) / 1000 AS vehicle_km,
    sum(total_vehicles * length_m * greatest(1 / greatest(avg_speed, 5) - 1 / v_free, 0)) / 1000
        AS lost_vehicle_hours
FROM warned JOIN ({SEGMENT_DIMENSION_SQL}) USING (segment_id) JOIN road_links USING (segment_id)
WHERE v_free > 0 AND length_m > 0 GROUP BY ALL"""


def speed_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact speed percentiles and the planning time index for each segment."""
    readings_df = SEGMENT_READINGS.load(spark, data_dir)
    segments_df = ROAD_SEGMENTS.load(spark, data_dir)
    return traffic_reports.speed_reliability(readings_df, segments_df)


SPEED_RELIABILITY_SQL = """
WITH sorted AS (
    SELECT segment_id, count(*) AS n, list(v ORDER BY v) AS speeds FROM segment_readings
    WHERE segment_id IS NOT NULL AND v >= 0 AND v < 255 GROUP BY ALL)
SELECT segment_id, n AS readings, speeds[(n * 5 + 99) // 100] AS p5_speed,
    speeds[(n * 15 + 99) // 100] AS p15_speed, speeds[(n * 50 + 99) // 100] AS p50_speed,
    speeds[(n * 85 + 99) // 100] AS p85_speed,
    CASE WHEN v_free > 0 AND p5_speed > 0 THEN v_free / p5_speed END AS planning_index
FROM sorted LEFT JOIN road_segments USING (segment_id)"""


def intersection_peak_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 60-second period with the highest vehicle count per intersection and day."""
    return traffic_reports.intersection_peaks(
        INTERSECTION_READINGS.load(spark, data_dir)
    )


INTERSECTION_PEAK_PERIODS_SQL = f"""
WITH totals AS (
    SELECT intersection_id, epoch_ms(event_ms)::DATE AS reading_date,
        event_ms // 10000 * 10000 AS start, sum(vehicle_count) AS vehicles
    FROM intersection_readings
    WHERE intersection_id IS NOT NULL AND event_ms {VALID_TIME}
        AND vehicle_count BETWEEN 0 AND 2147483646
    GROUP BY ALL),
spans AS (
    SELECT intersection_id, reading_date, a.start, a.vehicles, sum(b.vehicles) AS in_span
    FROM totals a JOIN totals b USING (intersection_id, reading_date)
    WHERE b.start - a.start BETWEEN 0 AND 59999 GROUP BY ALL)
SELECT intersection_id, reading_date, sum(vehicles)::BIGINT AS day_vehicles,
    first(start ORDER BY in_span DESC, start) AS peak_start, max(in_span)::BIGINT AS peak_vehicles
FROM spans GROUP BY ALL"""


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and overall speed quantiles per road grade from persisted sketches."""
    sketches_df = sketches.daily_speed_summaries(SEGMENT_READINGS.load(spark, data_dir))
    return sketches.speed_quantiles(
        write_table(sketches_df, new_work_dir(spark, "speed-sketches"))
    )
