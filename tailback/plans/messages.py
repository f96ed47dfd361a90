"""Batch parsing, validation, publishing and replay of raw and warning messages."""

from pyspark.sql import DataFrame, SparkSession

from tailback.jobs import message_jobs, warning_jobs
from tailback.operators import dashboard, reading_messages, warning_messages
from tailback.plans import common_sql as sql
from tailback.scaling.lineage import materialize
from tailback.sources import tables
from tailback.sources.channels import TableChannel
from tailback.sources.folders import new_work_dir


def raw_log(data_dir: str) -> TableChannel:
    """Return a channel for the raw reading messages in ``data_dir``."""
    return TableChannel(tables.READING_MESSAGES.path_in(data_dir))


def warning_log(data_dir: str) -> TableChannel:
    """Return a channel for the warning messages in ``data_dir``."""
    return TableChannel(tables.WARNING_MESSAGES.path_in(data_dir))


def parse_segment_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw messages into typed segment readings, keeping only valid ones."""
    return reading_messages.parse_segment_readings(raw_log(data_dir).read(spark))


PARSE_SEGMENT_READINGS_SQL = f"""WITH {sql.PARSED_CTES}
SELECT seq, segment_id, grade, q, v, k, event_ms, q / 3600 AS vehicles_per_second FROM readings"""


def parse_intersection_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw messages into typed intersection readings, keeping only valid ones."""
    return reading_messages.parse_intersection_readings(raw_log(data_dir).read(spark))


PARSE_INTERSECTION_READINGS_SQL = f"""WITH {sql.PARSED_CTES}
SELECT seq, intersection_id, avg_speed, vehicle_count, event_ms FROM crossings"""


def quarantine_reading_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw messages rejected by both warning jobs to a quarantine table, with the reason."""
    return message_jobs.write_quarantine(
        spark, raw_log(data_dir), new_work_dir(spark, "quarantine")
    )


QUARANTINE_READING_MESSAGES_SQL = f"""WITH {sql.PARSED_CTES}
SELECT seq, make_timestamp(epoch_us(received_at)) AS received_at,
    coalesce(defect, if({sql.has_keys("segmentId", "grade", "q", "v", "k", "timestamp")}
        OR {sql.has_keys("intersectionId", "avgSpeed", "vehicleCount", "timestamp")},
        'bad_value', 'missing_key')) AS reason,
    payload
FROM rejects"""


def publish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both archives as raw JSON messages for the streaming jobs and read them back."""
    return message_jobs.publish_archives(
        spark,
        tables.SEGMENT_READINGS.path_in(data_dir),
        tables.INTERSECTION_READINGS.path_in(data_dir),
        new_work_dir(spark, "published-readings"),
    )


PUBLISH_READINGS_SQL = """
SELECT 'segment' AS kind, segment_id AS source_id, event_ms, grade, v_free,
    if(isfinite(q), q, NULL) AS q, if(isfinite(v), v, NULL) AS v, if(isfinite(k), k, NULL) AS k,
    k_jam
FROM segment_readings
UNION ALL BY NAME
SELECT 'intersection' AS kind, intersection_id AS source_id, event_ms,
    if(isfinite(avg_speed), avg_speed, NULL) AS avg_speed, vehicle_count
FROM intersection_readings"""


def replay_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full raw log through both warning jobs and read back their JSON Lines output."""
    return warning_jobs.replay_log(
        spark, raw_log(data_dir), new_work_dir(spark, "replayed-warnings")
    )


REPLAY_RAW_MESSAGES_SQL = f"""WITH {sql.PARSED_WINDOW_CTES}
SELECT 'segment' AS kind, segment_id AS source_id, window_start, window_end, grade, avg_speed,
    total_vehicles AS vehicles, level
FROM segment_alarms
UNION ALL
SELECT 'intersection', intersection_id, window_start, window_end, NULL, avg_speed, vehicle_count,
    NULL
FROM crossing_alarms"""


def validate_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each warning is skipped, rejected by the history table or stored, and why."""
    validated_df = warning_messages.validate_messages(warning_log(data_dir).read(spark))
    return validated_df.select("seq", "outcome", "bad_field", "accepted")


_FAULTS = [
    *(("missing_key", key, f"j['{key}'] IS NULL") for key in sql.WARNING_FIELD_TYPES),
    *(
        ("null_value", key, f"j['{key}'].kind = 'NULL'")
        for key in ("segmentId", "grade")
    ),
    *(
        (
            "wrong_type",
            key,
            f"j['{key}'].kind <> 'NULL' AND {sql.json_value(key, dtype)} IS NULL",
        )
        for key, dtype in sql.WARNING_FIELD_TYPES.items()
    ),
    *(("too_long", key, f"length(j['{key}'].text) > 20") for key in ("grade", "level")),
    *(
        ("overflow", key, f"abs({sql.json_value(key, 'DOUBLE')}) >= 99999999.995")
        for key in ("avgSpeed", "totalVehicles")
    ),
]
VERDICTS = f"""{sql.ACCEPTED_CTES},
verdicts AS (
    SELECT seq, CASE WHEN defect IS NOT NULL THEN [defect]
        {" ".join(f"WHEN {condition} THEN ['{outcome}', '{key}']" for outcome, key, condition in _FAULTS)}
        ELSE ['stored'] END AS verdict
    FROM objects)"""
VALIDATE_WARNINGS_SQL = f"""WITH {VERDICTS}
SELECT seq, verdict[1] AS outcome, verdict[2] AS bad_field,
    verdict[1] NOT IN ('blank', 'not_object', 'missing_key') AS accepted
FROM verdicts"""


def recent_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 latest accepted warnings, oldest first."""
    return dashboard.recent_warnings(_read_accepted_warnings(spark, data_dir))


RECENT_WARNINGS_SQL = f"""WITH {sql.ACCEPTED_CTES}
SELECT (row_number() OVER (ORDER BY seq))::INT AS list_position, * EXCLUDE (received_at, j)
FROM (SELECT * FROM accepted ORDER BY seq DESC LIMIT 20)"""


def warning_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the dashboard feed in batch from the warning log."""
    return dashboard.build_feed(_read_accepted_warnings(spark, data_dir)).select(
        *dashboard.FEED_COLUMNS
    )


WARNING_FEED_SQL = f"""WITH {sql.ACCEPTED_CTES},
newest AS (
    SELECT (row_number() OVER (ORDER BY seq DESC))::INT AS list_position, seq,
        upper(replace(level, 'ß', 'SS')) AS level_label,
        if(level = 'severe', 'severe', 'risky') AS display_class,
        segment_id, grade, avg_speed, total_vehicles,
        CASE WHEN window_start {sql.VALID_TIME}
             THEN strftime(epoch_ms(window_start), '%H:%M:%S') END AS window_clock
    FROM accepted WHERE level IS NOT NULL ORDER BY seq DESC LIMIT 20)
SELECT *, printf('[%s] segment %s (%s): %s km/h, %s vehicles at %s', level_label,
    coalesce(segment_id::VARCHAR, '?'), coalesce(grade, '?'),
    coalesce(try_cast(avg_speed::VARCHAR AS DECIMAL(18, 2))::VARCHAR, '?'),
    coalesce(try_cast(total_vehicles::VARCHAR AS DECIMAL(18, 2))::VARCHAR, '?'),
    coalesce(window_clock, '?')) AS display_line
FROM newest"""


def warning_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the dashboard's per-minute trend and chart in batch from the warning log."""
    counts_df = materialize(
        dashboard.minute_counts(_read_accepted_warnings(spark, data_dir))
    )
    return dashboard.with_chart_positions(counts_df, dashboard.chart(counts_df))


WARNING_TREND_SQL = f"""WITH {sql.ACCEPTED_CTES},
minutes AS (
    SELECT date_trunc('minute', make_timestamp(epoch_us(received_at))) AS minute_start,
        count(*) FILTER (level = 'severe') AS severe, count(*) FILTER (level = 'risky') AS risky
    FROM accepted WHERE level IS NOT NULL GROUP BY ALL),
chart AS (
    SELECT minute_start, (row_number() OVER (ORDER BY minute_start))::INT AS chart_position
    FROM (SELECT * FROM minutes ORDER BY minute_start DESC LIMIT 10))
SELECT minute_start, hour(minute_start) || ':' || minute(minute_start) AS minute_label, severe,
    risky, chart_position
FROM minutes LEFT JOIN chart USING (minute_start)"""


def _read_accepted_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    return warning_messages.accepted_warnings(warning_log(data_dir).read(spark))
