"""Sessionize warned windows into congestion episodes.

A *span* is a row with the start times of its ``first_window`` and ``last_window``, plus aggregates.
Single windows and episodes are both spans, so spans can be merged in stages.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tailback.config import DEFAULT_SETTINGS, Settings
from tailback.functions.rules import SEVERE, total_vehicles
from tailback.operators.grading import warned_windows
from tailback.scaling.blocks import block_number

# Maximum gap between window starts in an episode: allows one window without a warning, but not two.
EPISODE_GAP_MS = 20_000

Aggregations = Mapping[str, Callable[[str], Column]]
WINDOW_COUNT_AGGREGATIONS: Aggregations = {
    "warned_windows": F.sum,
    "severe_windows": F.sum,
}


def congestion_episodes(
    readings: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    gap_ms: int = EPISODE_GAP_MS,
) -> DataFrame:
    """Return each episode's time range, severity, vehicle total and first severe window."""
    start = col("window_start")
    is_severe = col("level") == SEVERE
    spans = warned_windows(readings, settings).withColumns(
        {
            "first_window": start,
            "last_window": start,
            "warned_windows": lit(1),
            "severe_windows": is_severe.cast("int"),
            "min_speed": col("avg_speed"),
            "first_severe_start": when(is_severe, start),
        }
    )
    aggregations = {
        **WINDOW_COUNT_AGGREGATIONS,
        "min_speed": F.min,
        "flow_sum": F.sum,
        "first_severe_start": F.min,
    }
    block_spans = merge_spans(spans, ["segment_id", "block"], gap_ms, aggregations)

    # Only spans at a block boundary (at most two per hour) are shuffled into one group per segment.
    lower = col("first_window") - gap_ms
    upper = col("last_window") + gap_ms
    inner_block = when(block_number(lower) == block_number(upper), col("block"))
    regrouped = block_spans.withColumn("block", inner_block)
    return merge_spans(regrouped, ["segment_id", "block"], gap_ms, aggregations).select(
        "segment_id",
        col("first_window").alias("episode_start"),
        (col("last_window") + settings.window.length_ms).alias("episode_end"),
        *WINDOW_COUNT_AGGREGATIONS,
        "min_speed",
        total_vehicles().unrounded().alias("total_vehicles"),
        "first_severe_start",
    )


def merge_spans(
    spans: DataFrame, keys: list[str], gap_ms: int, aggregations: Aggregations
) -> DataFrame:
    """Within each group, merge spans that overlap or are at most ``gap_ms`` apart."""
    start = col("first_window")
    window_spec = Window.partitionBy(*keys).orderBy(start)
    prev_max_end = F.max("last_window").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_start = when(prev_max_end.isNull() | (start - prev_max_end > gap_ms), start)
    return (
        spans.withColumn("opening", merged_start)
        .withColumn("opening", F.max("opening").over(window_spec))
        .groupBy(*keys, col("opening").alias("first_window"))
        .agg(
            F.max("last_window").alias("last_window"),
            *(agg_func(name).alias(name) for name, agg_func in aggregations.items()),
        )
    )
