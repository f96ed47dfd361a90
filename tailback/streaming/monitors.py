"""Streaming aggregations of segment readings, appended to tables as the watermark finalizes them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, unix_millis, window

from tailback.config import DEFAULT_SETTINGS, Windowing
from tailback.functions.times import MINUTE_MS, interval
from tailback.functions.validity import is_plausible_speed
from tailback.operators.roads import with_free_flow_speed
from tailback.operators.windows import with_watermark
from tailback.scaling.lookup import join_dimension
from tailback.streaming.runner import DROP_LATE_ROWS_OPTIONS

# Merge sessions within each partition first, so a high-volume segment shuffles only a few rows.
SILENCE_OPTIONS = DROP_LATE_ROWS_OPTIONS | {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def silences(
    readings: DataFrame,
    silence_ms: int = 30_000,
    windowing: Windowing = DEFAULT_SETTINGS.window,
) -> DataFrame:
    """Return each session of a segment's readings followed by a gap longer than ``silence_ms``.

    Other segments advance the watermark, so a session is emitted without waiting for its segment to
    resume reporting. Start the query with ``SILENCE_OPTIONS``.
    """
    session_window = F.session_window("event_time", interval(silence_ms))
    watermarked = with_watermark(readings.select("segment_id", "event_ms"), windowing)
    return (
        watermarked.groupBy("segment_id", session_window)
        .agg(
            F.max("event_ms").alias("last_ms"),
            F.min("event_ms").alias("first_ms"),
            count("*").alias("readings"),
        )
        .drop("session_window")
    )


def grade_speeds(
    readings: DataFrame,
    register: DataFrame,
    span_ms: int = MINUTE_MS,
    windowing: Windowing = DEFAULT_SETTINGS.window,
) -> DataFrame:
    """Aggregate speed per registered road grade over ``span_ms``, sliding by the window length."""
    valid_readings = readings.where(is_plausible_speed()).select(
        "seq", "segment_id", "event_ms", "v"
    )
    enriched = join_dimension(
        valid_readings, with_free_flow_speed(register), ["segment_id"]
    )
    sliding_window = window(
        "event_time", interval(span_ms), interval(windowing.length_ms)
    )
    metrics = {
        "readings": count("*"),
        "avg_speed": avg("v"),
        "speed_ratio": avg(col("v") / col("v_free")),
    }
    return (
        with_watermark(enriched, windowing)
        .groupBy("grade", sliding_window)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select("grade", unix_millis("window.start").alias("span_start"), *metrics)
    )
