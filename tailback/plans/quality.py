"""Data quality checks for the completeness, timeliness and plausibility of readings."""

from pyspark.sql import DataFrame, SparkSession

from tailback.operators import lateness, quality, sketches, stuck
from tailback.plans.common_sql import (
    ARCHIVED_CTES,
    IS_VALID_READING,
    VALID_TIME,
    graded_windows_cte,
    to_micros,
)
from tailback.sources.tables import DENSITY_SAMPLES, ROAD_SEGMENTS, SEGMENT_READINGS

_CLOCKED = f"""{ARCHIVED_CTES},
clocked AS (
    SELECT *, event_ms // 10000 * 10000 AS opened,
        max(event_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM readings)"""


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that a record-at-a-time streaming job would drop as late."""
    return lateness.late_readings(SEGMENT_READINGS.load(spark, data_dir))


LATE_READINGS_SQL = f"""WITH {_CLOCKED}
SELECT seq, segment_id, event_ms, opened AS window_start, clock - event_ms AS behind_ms
FROM clocked WHERE clock >= opened + 15000"""


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings that would be dropped at each candidate watermark delay."""
    return lateness.delay_sweep(SEGMENT_READINGS.load(spark, data_dir))


WATERMARK_DELAY_SWEEP_SQL = f"""WITH {_CLOCKED}
SELECT delay_s, count(seq) AS late_readings,
    count(seq) / (SELECT nullif(count(*), 0) FROM readings) AS late_share,
    count(DISTINCT (segment_id, opened)) FILTER (seq IS NOT NULL) AS windows_hit
FROM unnest([0, 1, 2, 5, 10, 30, 60]) delays(delay_s)
LEFT JOIN clocked ON clock - opened - 10000 >= delay_s * 1000
GROUP BY delay_s"""


def late_data_warning_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missed warnings, false alarms and level changes caused by dropping late data."""
    return lateness.warning_changes(SEGMENT_READINGS.load(spark, data_dir))


LATE_DATA_WARNING_CHANGES_SQL = f"""WITH {_CLOCKED},
punctual AS (SELECT * FROM clocked WHERE clock IS NULL OR clock < opened + 15000),
{graded_windows_cte("complete", "readings")},
{graded_windows_cte("live", "punctual")}
SELECT segment_id, window_start, complete.level AS full_level,
    coalesce(live.level, 'normal') AS live_level, complete.n AS full_readings,
    coalesce(live.n, 0) AS live_readings,
    CASE WHEN live_level = 'normal' THEN 'missed' WHEN full_level = 'normal' THEN 'false_alarm'
         ELSE 'regraded' END AS change_kind
FROM complete LEFT JOIN live USING (segment_id, window_start) WHERE full_level <> live_level"""


def detector_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, duplicate, faulty and delayed readings per segment."""
    readings_df = SEGMENT_READINGS.load(spark, data_dir)
    segments_df = ROAD_SEGMENTS.load(spark, data_dir)
    return quality.detector_quality(readings_df, segments_df)


DETECTOR_QUALITY_SQL = f"""
WITH sent AS (SELECT *, coalesce({IS_VALID_READING}, false) AS valid FROM segment_readings)
SELECT segment_id, count(s.segment_id) > 0 AS registered, count(seq) AS all_rows,
    count(*) FILTER (NOT valid) AS invalid_rows,
    count(*) FILTER (valid) - count(DISTINCT (event_ms, sent.grade, q, v, k)) FILTER (valid)
        AS repeated_rows,
    count(*) FILTER (valid AND (least(q, v, k) < 0 OR v >= 255 OR k >= 999)) AS fault_rows,
    count(*) FILTER (valid AND epoch_us(received_at) - event_ms::HUGEINT * 1000 > 5000000)
        AS delayed_rows,
    count(DISTINCT event_ms // 1000) FILTER (valid) AS covered_seconds
FROM sent FULL JOIN road_segments s USING (segment_id)
WHERE segment_id IS NOT NULL GROUP BY ALL"""


def stuck_detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs in which a segment reported identical values at 10 or more distinct timestamps."""
    return stuck.find_stuck_runs(SEGMENT_READINGS.load(spark, data_dir))


STUCK_DETECTORS_SQL = f"""WITH {ARCHIVED_CTES},
marked AS (
    SELECT *, (q, v, k) IS DISTINCT FROM lag((q, v, k)) OVER w AS changed
    FROM readings WINDOW w AS (PARTITION BY segment_id ORDER BY event_ms, seq)),
numbered AS (
    SELECT *, sum(changed::INT) OVER (PARTITION BY segment_id ORDER BY event_ms, seq) AS stretch
    FROM marked)
SELECT segment_id, min(event_ms) AS start_ms, max(event_ms) AS end_ms, count(*) AS readings,
    min(q) AS q, min(v) AS v, min(k) AS k
FROM numbered GROUP BY segment_id, stretch HAVING count(DISTINCT event_ms) >= 10"""


def density_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return density samples that are outliers for their segment and hour of day."""
    return quality.density_anomalies(DENSITY_SAMPLES.load(spark, data_dir))


DENSITY_ANOMALIES_SQL = f"""
WITH usable AS (
    SELECT DISTINCT segment_id, event_ms, k FROM density_samples
    WHERE segment_id IS NOT NULL AND event_ms {VALID_TIME} AND k >= 0 AND k < 999),
whole AS (SELECT *, event_ms // 3600000 % 24 AS hour, {to_micros("k")}::DOUBLE AS km FROM usable),
centred AS (
    SELECT *, median(km) OVER w AS usual, count(*) OVER w AS n
    FROM whole WINDOW w AS (PARTITION BY segment_id, hour)),
scaled AS (
    SELECT *, median(abs(km - usual)) OVER (PARTITION BY segment_id, hour) AS deviation
    FROM centred)
SELECT segment_id, event_ms, k, usual / 1e6 AS usual_k, deviation / 1e6 AS spread,
    (km - usual) / deviation AS score
FROM scaled WHERE n >= 5 AND deviation > 0 AND abs(km - usual) > 5 * deviation"""


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: segments with at least 0.5% of all rows, which inflates their totals."""
    return sketches.heavy_senders(SEGMENT_READINGS.load(spark, data_dir))
