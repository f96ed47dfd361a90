"""Streaming jobs on raw readings, each run until it has consumed the stored message log.

The log is processed as a single batch, so no reading is late. The watermark never passes the
final windows, so they emit no rows.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tailback.config import DEFAULT_SETTINGS, Settings
from tailback.functions import formats
from tailback.functions.formats import MessageFormat
from tailback.models import next_window
from tailback.models.linear import LinearModel
from tailback.plans.common_sql import (
    PARSED_CTES,
    PARSED_WINDOW_CTES,
    WATERMARK,
    to_micros,
)
from tailback.plans.congestion import CLASSIFIED_COLUMNS
from tailback.plans.messages import raw_log
from tailback.sources.channels import LinesChannel
from tailback.sources.folders import new_work_dir
from tailback.sources.tables import ROAD_SEGMENTS, SEGMENT_READINGS
from tailback.streaming import monitors, warning_jobs
from tailback.streaming.archive import Archive
from tailback.streaming.consumer import Consumer
from tailback.streaming.deduplicated import DeduplicatedWindows
from tailback.streaming.forecast import SpeedForecasts
from tailback.streaming.runner import DROP_LATE_ROWS_OPTIONS, Run, start_append_job
from tailback.streaming.status import SegmentStatus
from tailback.streaming.system import run_system


def stream_segment_warnings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the streaming segment job and return the warnings it publishes as JSON."""
    start_job = partial(warning_jobs.start_segment_job, settings=settings)
    return _publish_and_read_back(spark, data_dir, start_job, formats.SEGMENT_WARNING)


STREAM_SEGMENT_WARNINGS_SQL = f"""WITH {PARSED_WINDOW_CTES}
SELECT * FROM segment_alarms WHERE window_end <= {WATERMARK}"""


def stream_intersection_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming intersection job and return the warnings it publishes as JSON."""
    start_job = warning_jobs.start_intersection_job
    return _publish_and_read_back(
        spark, data_dir, start_job, formats.INTERSECTION_WARNING
    )


STREAM_INTERSECTION_WARNINGS_SQL = f"""WITH {PARSED_WINDOW_CTES}
SELECT * FROM crossing_alarms WHERE window_end <= (SELECT max(event_ms) - 5000 FROM crossings)"""


def stream_readings_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both warning jobs and their consumer together and return the warning history."""
    work_dir = new_work_dir(spark, "system")
    consumer = Consumer.in_folder(spark, work_dir)
    run = Run(raw_log(data_dir), f"{work_dir}/progress")
    run_system(spark, run, LinesChannel(f"{work_dir}/warnings"), consumer)
    return consumer.history.read().drop("seq", "warning_time", "warning_date")


def stream_archive_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the raw stream to two typed archives and a quarantine, and return per-minute counts."""
    work_dir = new_work_dir(spark, "archive")
    archive = Archive(spark, work_dir)
    archive.start(Run(raw_log(data_dir), f"{work_dir}/progress")).awaitTermination()
    return archive.counts_per_minute()


STREAM_ARCHIVE_READINGS_SQL = f"""WITH {PARSED_CTES},
routed AS (
    SELECT 'segment' AS destination, seq, received_at, segment_id AS source_id FROM readings
    UNION ALL SELECT 'intersection', seq, received_at, intersection_id FROM crossings
    UNION ALL SELECT 'quarantine', seq, received_at, NULL FROM rejects)
SELECT destination, date_trunc('minute', make_timestamp(epoch_us(received_at))) AS minute_start,
    count(*) AS messages, count(DISTINCT source_id) AS sources, min(seq) AS first_seq,
    max(seq) AS last_seq
FROM routed GROUP BY ALL"""


def stream_segment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's latest level and speed, excluding segments inactive for 30 seconds."""
    work_dir = new_work_dir(spark, "segment-status")
    status = SegmentStatus(spark, f"{work_dir}/status")
    status.start(Run(raw_log(data_dir), f"{work_dir}/progress")).awaitTermination()
    return status.read()


STREAM_SEGMENT_STATUS_SQL = f"""WITH {PARSED_WINDOW_CTES}
SELECT segment_id, window_end, avg_speed, total_vehicles, prev_speed, level FROM windows
WHERE {WATERMARK} - window_end BETWEEN 0 AND 29999
QUALIFY window_end = max(window_end) OVER (PARTITION BY segment_id)"""


def stream_classify_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each closed segment window with its previous speed, level and matched rule."""
    work_dir = new_work_dir(spark, "live-windows")
    window_table = warning_jobs.ClosedWindowTable(spark, f"{work_dir}/windows")
    window_table.start(
        Run(raw_log(data_dir), f"{work_dir}/progress")
    ).awaitTermination()
    return window_table.read().drop("prev_expired")


STREAM_CLASSIFY_WINDOWS_SQL = f"""WITH {PARSED_WINDOW_CTES}
SELECT {CLASSIFIED_COLUMNS} FROM windows WHERE window_end <= {WATERMARK}"""


def stream_dedup_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming window statistics over deduplicated readings."""
    work_dir = new_work_dir(spark, "deduplicated-windows")
    windows = DeduplicatedWindows(spark, f"{work_dir}/windows")
    windows.start(Run(raw_log(data_dir), f"{work_dir}/progress")).awaitTermination()
    return windows.read()


STREAM_DEDUP_WINDOW_STATS_SQL = f"""WITH {PARSED_CTES}
SELECT segment_id, event_ms // 10000 * 10000 AS window_start, count(*) AS readings,
    sum({to_micros("v")}) / (count(*) * 1e6) AS avg_speed, sum({to_micros("q")}) / 3.6e9 AS total_vehicles
FROM (SELECT DISTINCT segment_id, event_ms, grade, q, v, k FROM readings)
WHERE window_start + 10000 <= {WATERMARK} GROUP BY ALL"""


def stream_silent_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a segment sends no valid reading for 30 seconds."""
    return _append_and_read_back(
        spark, data_dir, monitors.silences, monitors.SILENCE_OPTIONS
    )


STREAM_SILENT_SEGMENTS_SQL = f"""WITH {PARSED_CTES},
marked AS (
    SELECT *, event_ms - lag(event_ms) OVER (PARTITION BY segment_id ORDER BY event_ms) AS gap
    FROM readings),
numbered AS (
    SELECT *,
        count(*) FILTER (gap > 30000) OVER (PARTITION BY segment_id ORDER BY event_ms) AS spell
    FROM marked)
SELECT segment_id, max(event_ms) AS last_ms, min(event_ms) AS first_ms, count(*) AS readings
FROM numbered GROUP BY segment_id, spell HAVING last_ms + 30000 <= {WATERMARK}"""


def stream_grade_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute speed relative to free flow per road grade, in 60s windows sliding every 10s."""
    segments_df = ROAD_SEGMENTS.load(spark, data_dir)
    compute_speeds = partial(monitors.grade_speeds, register=segments_df)
    return _append_and_read_back(
        spark, data_dir, compute_speeds, DROP_LATE_ROWS_OPTIONS
    )


STREAM_GRADE_SPEED_SQL = f"""WITH {PARSED_CTES},
counted AS (
    SELECT s.grade, event_ms, v, v_free FROM readings JOIN road_segments s USING (segment_id)
    WHERE v >= 0 AND v < 255 AND v_free > 0)
SELECT grade, (event_ms // 10000 - back) * 10000 AS span_start, count(*) AS readings,
    avg(v) AS avg_speed, avg(v / v_free) AS speed_ratio
FROM counted, range(6) steps(back)
WHERE span_start + 65000 <= (SELECT max(event_ms) FROM counted) GROUP BY ALL"""


def stream_speed_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-window speed for each closed window with a model trained on the archive."""
    work_dir = new_work_dir(spark, "speed-forecast")
    model_path = f"{work_dir}/model.json"
    next_window.train_on_archive(SEGMENT_READINGS.load(spark, data_dir)).save(
        spark, model_path
    )
    forecasts = SpeedForecasts(
        spark, f"{work_dir}/forecasts", LinearModel.load(spark, model_path)
    )
    forecasts.start(Run(raw_log(data_dir), f"{work_dir}/progress")).awaitTermination()
    return forecasts.read()


def _publish_and_read_back(
    spark: SparkSession, data_dir: str, start: Callable, message: MessageFormat
) -> DataFrame:
    """Run a warning job with a warning sink and a log sink, and read back the warning sink."""
    work_dir = new_work_dir(spark, "live-warnings")
    warning_sink = LinesChannel(f"{work_dir}/warnings").create(spark)
    log_sink = LinesChannel(f"{work_dir}/log")
    start(
        spark, Run(raw_log(data_dir), f"{work_dir}/progress"), [warning_sink, log_sink]
    ).awaitTermination()
    return message.read_back(spark, warning_sink.path).drop("emitted_at")


def _append_and_read_back(
    spark: SparkSession,
    data_dir: str,
    view: Callable[[DataFrame], DataFrame],
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Apply ``view`` to the segment stream, append the result to a table and read it back."""
    work_dir = new_work_dir(spark, "live-view")
    run = Run(raw_log(data_dir), f"{work_dir}/progress")
    stream_df = view(warning_jobs.segment_readings(spark, run))
    start_append_job(stream_df, run, f"{work_dir}/table", options).awaitTermination()
    return spark.read.schema(stream_df.schema).parquet(f"{work_dir}/table")
