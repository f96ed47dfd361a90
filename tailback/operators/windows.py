"""Batch and streaming aggregation of readings by road and event-time window.

``speed_sum`` and ``flow_sum`` are exact fixed-point sums in millionths; ``functions.rules`` derives
means and levels from them. Streams emit each window once, when the watermark closes it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    min_by,
    struct,
    timestamp_millis,
    unix_millis,
    when,
)

from tailback.config import DEFAULT_SETTINGS, Windowing
from tailback.functions.exact import exact_sum, to_micros
from tailback.functions.times import interval, period_start
from tailback.functions.validity import (
    valid_intersection_reading,
    valid_segment_reading,
)
from tailback.scaling import blocks


def segment_windows(
    readings: DataFrame,
    windowing: Windowing = DEFAULT_SETTINGS.window,
    with_grade: bool = False,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate valid batch readings into one row per segment and non-empty window.

    Each row also has ``prev_readings`` and ``prev_speed_sum`` from the segment's previous window,
    or null if that window is outside the ``reach_ms`` lookback. Optionally includes either the
    ``grade`` of the first reading by ``seq`` or ``extra`` aggregates, but not both.
    """
    if with_grade and extra:
        raise ValueError("ask for the grade or for extra aggregates, not for both")
    readings = readings.where(valid_segment_reading())
    if with_grade:
        return windows_from_partial_totals(
            partial_totals_by_grade(readings, windowing), windowing
        )
    totals = segment_totals(assign_windows(readings, windowing), extra)
    windows = blocks.with_margins(totals, windowing.reach_ms)
    return blocks.without_margins(with_previous_speed(windows, windowing.reach_ms))


def partial_totals_by_grade(readings: DataFrame, windowing: Windowing) -> DataFrame:
    """Aggregate valid readings by segment, window and grade, keeping the minimum ``seq``.

    Aggregating the grade string would force a sort aggregate over all readings; using it as a
    grouping key allows a hash aggregate.
    """
    return segment_totals(
        assign_windows(readings, windowing), [F.min("seq").alias("seq")], ["grade"]
    )


def windows_from_partial_totals(
    partial_totals: DataFrame, windowing: Windowing
) -> DataFrame:
    """Merge ``partial_totals_by_grade`` output into ``segment_windows`` rows with a ``grade``."""
    first_grade = min_by("grade", "seq").alias("grade")
    windows = merge_partial_totals(
        partial_totals, windowing.reach_ms, extra=[first_grade]
    )
    return blocks.without_margins(with_previous_speed(windows, windowing.reach_ms))


def closed_segment_windows(
    readings: DataFrame, windowing: Windowing, extra: Sequence[Column] = ()
) -> DataFrame:
    """Compute streaming segment windows with grade or ``extra`` aggregates in one stateful step."""
    windowed = assign_windows(readings.where(valid_segment_reading()), windowing)
    return segment_totals(windowed, extra or [_first_grade()]).drop("window")


def closed_windows_and_ticks(
    readings: DataFrame, windowing: Windowing, tick_delay_ms: int
) -> DataFrame:
    """Emit streaming segment windows, plus a tick when the watermark is ``tick_delay_ms`` past one.

    A tick is a heartbeat row with a null ``segment_id``. It signals event-time progress even if its
    window has no readings. ``tick_delay_ms`` must be a positive multiple of the window length.
    """
    length_ms = windowing.length_ms
    sliding_window = F.window(
        "event_time", interval(length_ms + tick_delay_ms), interval(length_ms)
    )
    stream = with_watermark(readings.where(valid_segment_reading()), windowing)
    age_ms = (
        unix_millis("window.end") - period_start(col("event_ms"), length_ms) - length_ms
    )
    windowed = stream.select("segment_id", "event_ms", "q", "v", sliding_window).where(
        age_ms.isin(0, tick_delay_ms)
    )
    keyed = windowed.withColumn("segment_id", when(age_ms == 0, col("segment_id")))
    totals = segment_totals(keyed).drop("window")
    return totals.withColumn("window_start", col("window_end") - length_ms)


def intersection_windows(
    readings: DataFrame, windowing: Windowing = DEFAULT_SETTINGS.window
) -> DataFrame:
    """Aggregate valid readings into one row per intersection and non-empty window."""
    windowed = assign_windows(readings.where(valid_intersection_reading()), windowing)
    sums = [
        exact_sum(to_micros(col("avg_speed"))).alias("speed_sum"),
        F.sum("vehicle_count").alias("vehicle_count"),
    ]
    return _aggregate_windows(windowed, ["intersection_id"], sums)


def with_watermark(readings: DataFrame, windowing: Windowing) -> DataFrame:
    """Set a watermark that trails the latest ``event_ms`` across all roads by the allowed delay."""
    timestamped = readings.withColumn("event_time", timestamp_millis("event_ms"))
    return timestamped.withWatermark("event_time", interval(windowing.delay_ms))


def assign_windows(
    readings: DataFrame, windowing: Windowing = DEFAULT_SETTINGS.window
) -> DataFrame:
    """Assign tumbling windows: epoch-ms bounds for batch, a watermarked ``window`` for streaming."""
    if readings.isStreaming:
        window = F.window("event_time", interval(windowing.length_ms))
        return with_watermark(readings, windowing).select(*readings.columns, window)
    start = period_start(col("event_ms"), windowing.length_ms)
    return readings.withColumns(
        {"window_start": start, "window_end": start + windowing.length_ms}
    )


def segment_totals(
    windowed: DataFrame, extra: Sequence[Column] = (), by: Sequence[str] = ()
) -> DataFrame:
    """Count and sum valid readings per segment and window, given ``assign_windows`` output."""
    sums = [
        exact_sum(to_micros(col("v"))).alias("speed_sum"),
        exact_sum(to_micros(col("q"))).alias("flow_sum"),
    ]
    return _aggregate_windows(windowed, ["segment_id", *by], [*sums, *extra])


def merge_partial_totals(
    partial_totals: DataFrame,
    reach_ms: Column | int,
    by: Sequence[str] = (),
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Merge partial totals into full windows with block margins, sharing a shuffle with ``lag``."""
    partition_keys = ["segment_id", *by, "block"]
    sums = [F.sum(name).alias(name) for name in ("readings", "speed_sum", "flow_sum")]
    repartitioned = blocks.with_margins(partial_totals, reach_ms).repartition(
        *partition_keys
    )
    return repartitioned.groupBy(*partition_keys, "window_start", "window_end").agg(
        *sums, *extra
    )


def with_previous_speed(
    windows: DataFrame, reach_ms: Column | int, *by: str
) -> DataFrame:
    """Add the previous window's reading count and speed sum. Input must include block margins."""
    return windows.withColumns(
        {
            f"prev_{name}": blocks.lag_within(name, reach_ms, *by)
            for name in ("readings", "speed_sum")
        }
    )


def _first_grade() -> Column:
    return min_by("grade", struct("seq", "event_ms")).alias("grade")


def _aggregate_windows(
    windowed: DataFrame, keys: list[str], aggregates: list[Column]
) -> DataFrame:
    aggregates = [count("*").alias("readings"), *aggregates]
    if not windowed.isStreaming:
        return windowed.groupBy(*keys, "window_start", "window_end").agg(*aggregates)
    bounds = {
        f"window_{bound}": unix_millis(f"window.{bound}") for bound in ("start", "end")
    }
    return windowed.groupBy(*keys, "window").agg(*aggregates).withColumns(bounds)
