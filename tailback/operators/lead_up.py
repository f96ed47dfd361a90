"""Summarize traffic in the lead-up interval before each stored warning.

This is logically a range join, but it never materializes reading-warning pairs. Time is split into
slices of the lead-up length, so each interval is a suffix of one slice plus a prefix of the next.
Forward and backward running aggregates then cover any number of warnings in one pass per slice.
"""

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    desc,
    desc_nulls_last,
    explode,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tailback.config import DEFAULT_SETTINGS
from tailback.functions.times import MINUTE_MS, period_number, period_start
from tailback.functions.validity import TIME_LIMIT_MS, is_plausible_speed, is_valid_time

_WINDOW_KEY = ["segment_id", "window_start"]
_SLICE_KEY = ["segment_id", "slice"]


def summarize_lead_up(
    history: DataFrame, readings: DataFrame, length_ms: int = MINUTE_MS
) -> DataFrame:
    """Compute reading count and mean, first and last speed in the ``length_ms`` before each warning.

    Warnings with no readings in that interval are omitted.
    """
    can_have_readings = col("window_start").between(1, TIME_LIMIT_MS + length_ms)
    warnings = history.where(can_have_readings).select("warning_id", *_WINDOW_KEY)
    bounds = _lead_up_bounds(warnings, length_ms)
    buckets = _aggregate_into_buckets(readings, bounds, length_ms)

    # A bound sorts before a bucket with the same timestamp, which makes the lower bound inclusive.
    slice_spec = Window.partitionBy(*_SLICE_KEY).rowsBetween(
        Window.unboundedPreceding, 0
    )
    forward_spec = slice_spec.orderBy("event_ms", asc_nulls_first("readings"))
    backward_spec = slice_spec.orderBy(desc("event_ms"), desc_nulls_last("readings"))
    partial_aggregates = {
        name: when(col("is_lower"), expr.over(backward_spec)).otherwise(
            expr.over(forward_spec)
        )
        for name, expr in _merge_aggregates().items()
    }
    lead_ups = (
        buckets.unionByName(bounds, allowMissingColumns=True)
        .withColumns(partial_aggregates)
        .where(isnotnull("window_start") & isnotnull("readings"))
        .groupBy(*_WINDOW_KEY)
        .agg(*(expr.alias(name) for name, expr in _merge_aggregates().items()))
    )
    return warnings.join(lead_ups, _WINDOW_KEY).select(
        *warnings.columns,
        "readings",
        (col("speed_sum") / col("readings")).alias("mean_speed"),
        col("first.v").alias("first_speed"),
        col("last.v").alias("last_speed"),
    )


def _merge_aggregates() -> dict[str, Column]:
    """Return the expressions that merge partial aggregates, keyed by column name."""
    return {
        "readings": F.sum("readings"),
        "speed_sum": F.sum("speed_sum"),
        "first": F.min("first"),
        "last": F.max("last"),
    }


def _lead_up_bounds(warnings: DataFrame, length_ms: int) -> DataFrame:
    """Return the lower and upper bound of each distinct lead-up interval, with their slices."""
    bounds = warnings.select(*_WINDOW_KEY).distinct()
    bounds = bounds.withColumn("is_lower", explode(lit([True, False])))
    bound_ms = col("window_start") - when(col("is_lower"), length_ms).otherwise(0)
    return bounds.withColumns(
        {"event_ms": bound_ms, "slice": period_number(bound_ms, length_ms)}
    )


def _aggregate_into_buckets(
    readings: DataFrame, bounds: DataFrame, length_ms: int
) -> DataFrame:
    """Pre-aggregate readings in the relevant slices into time buckets that never cross a bound.

    A bucket is one window long, or one millisecond in the rare slice with a bound inside a window.
    Either way, the row count per slice is bounded by its length regardless of reading volume.
    """
    event_ms = col("event_ms")
    window_ms = math.gcd(DEFAULT_SETTINGS.window.length_ms, length_ms)
    bucket_ms = F.min(when(event_ms % window_ms == 0, window_ms).otherwise(1)).alias(
        "cell_ms"
    )
    valid_df = readings.where(is_valid_time() & is_plausible_speed())
    sliced = valid_df.withColumn("slice", period_number(event_ms, length_ms))
    matched = sliced.join(bounds.groupBy(*_SLICE_KEY).agg(bucket_ms), _SLICE_KEY)

    # Pack event time and seq into one numeric key, since a struct would force a sort aggregation.
    sort_key = event_ms.cast("decimal(13,0)") * lit(Decimal(2**64)) + col("seq")
    bucketed = matched.withColumns(
        {"place": sort_key, "event_ms": period_start(event_ms, col("cell_ms"))}
    )
    # Leaving the slice out of the grouping key lets Spark split a skewed join key.
    return bucketed.groupBy("segment_id", "event_ms").agg(
        period_number(event_ms, length_ms).alias("slice"),
        count("*").alias("readings"),
        F.sum("v").alias("speed_sum"),
        struct("event_ms", min_by("v", "place").alias("v")).alias("first"),
        struct("event_ms", max_by("v", "place").alias("v")).alias("last"),
    )
