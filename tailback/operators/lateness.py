"""Measure the late data a streaming job would drop, using the archive's arrival order.

A reading's *stream time* (``clock_ms``) is the maximum event time of all valid readings, across
segments, that arrived before it. The reading is late if the watermark (stream time minus the
allowed delay) has reached the end of its window.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    last,
    lit,
    struct,
    when,
)

from tailback.config import DEFAULT_SETTINGS, Settings, Windowing
from tailback.functions.exact import exact_sum, to_micros
from tailback.functions.rules import NORMAL, Measures, segment_level
from tailback.functions.times import SECOND_MS
from tailback.functions.validity import valid_segment_reading
from tailback.operators.windows import (
    assign_windows,
    segment_totals,
    with_previous_speed,
)
from tailback.scaling import blocks
from tailback.scaling.ordering import with_preceding_max

DELAYS_S = (0, 1, 2, 5, 10, 30, 60)


def late_readings(
    readings: DataFrame, windowing: Windowing = DEFAULT_SETTINGS.window
) -> DataFrame:
    """Return readings that arrived after their window closed, with their lag behind stream time."""
    late_df = _with_stream_clock(readings, windowing).where(
        col("overdue_ms") >= windowing.delay_ms
    )
    lag_ms = (col("clock_ms") - col("event_ms")).alias("behind_ms")
    return late_df.select("seq", "segment_id", "event_ms", "window_start", lag_ms)


def delay_sweep(
    readings: DataFrame,
    delays_s: Sequence[int] = DELAYS_S,
    windowing: Windowing = DEFAULT_SETTINGS.window,
) -> DataFrame:
    """Count the dropped readings and affected windows for each candidate watermark delay."""
    overdue_ms = col("overdue_ms")
    # On-time readings are only counted, so they share a null key that each task pre-aggregates.
    late_window_key = [
        when(overdue_ms >= min(delays_s) * SECOND_MS, col(name))
        for name in ("segment_id", "window_start")
    ]
    late_columns = {delay: f"late_{index}" for index, delay in enumerate(delays_s)}
    counts = [
        count_if(overdue_ms >= delay * SECOND_MS).alias(name)
        for delay, name in late_columns.items()
    ]
    grouped = _with_stream_clock(readings, windowing).groupBy(*late_window_key)
    delay_metrics = [
        struct(
            lit(delay).alias("delay_s"),
            coalesce(F.sum(name), lit(0)).alias("late_readings"),
            (F.sum(name) / F.sum("readings")).alias("late_share"),
            count_if(col(name) > 0).alias("windows_hit"),
        )
        for delay, name in late_columns.items()
    ]
    window_counts = grouped.agg(count("*").alias("readings"), *counts)
    return window_counts.agg(array(*delay_metrics).alias("outcomes")).select(
        inline("outcomes")
    )


def warning_changes(
    readings: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the windows whose level changes when late readings are dropped.

    The full and live (on-time only) views each take previous speeds from their own windows, so a
    window can change level without losing a reading. Both views are aggregated in a single pass.
    """
    lookback_ms = settings.window.reach_ms
    is_on_time = coalesce(col("overdue_ms") < settings.window.delay_ms, lit(True))
    live_aggregates = [
        count_if(is_on_time).alias("live_readings"),
        exact_sum(when(is_on_time, to_micros(col("v")))).alias("live_speed_sum"),
        exact_sum(when(is_on_time, to_micros(col("q")))).alias("live_flow_sum"),
    ]
    totals = segment_totals(
        _with_stream_clock(readings, settings.window), live_aggregates
    )

    lookback_spec = blocks.block_window_spec().rangeBetween(-lookback_ms, -1)
    live_prev_columns = {
        f"live_prev_{name}": last(
            when(col("live_readings") > 0, col(f"live_{name}")), ignorenulls=True
        ).over(lookback_spec)
        for name in ("readings", "speed_sum")
    }
    windows = with_previous_speed(blocks.with_margins(totals, lookback_ms), lookback_ms)
    graded = blocks.without_margins(windows.withColumns(live_prev_columns)).select(
        "segment_id",
        "window_start",
        segment_level(Measures.of_window(), settings.segment).alias("full_level"),
        segment_level(Measures.of_window("live_"), settings.segment).alias(
            "live_level"
        ),
        col("readings").alias("full_readings"),
        "live_readings",
    )
    full_level = col("full_level")
    live_level = col("live_level")
    change_kind = when(live_level == NORMAL, "missed").when(
        full_level == NORMAL, "false_alarm"
    )
    return graded.where(full_level != live_level).withColumn(
        "change_kind", change_kind.otherwise("regraded")
    )


def _with_stream_clock(readings: DataFrame, windowing: Windowing) -> DataFrame:
    """Return valid readings with ``clock_ms`` and ``overdue_ms`` (stream time minus window end)."""
    valid_df = readings.where(valid_segment_reading())
    windowed = assign_windows(
        with_preceding_max(valid_df, "seq", "event_ms", "clock_ms"), windowing
    )
    return windowed.withColumn("overdue_ms", col("clock_ms") - col("window_end"))
