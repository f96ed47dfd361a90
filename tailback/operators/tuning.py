"""Evaluate alternative warning thresholds and window lengths, each in one scan of the readings."""

import math
from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    inline,
    lit,
    struct,
    when,
)

from tailback.config import DEFAULT_SETTINGS, Settings
from tailback.functions.exact import Ratio
from tailback.functions.flow_model import ARTERIAL
from tailback.functions.once import with_column_no_inline
from tailback.functions.rules import (
    Measures,
    Signs,
    is_warning_level,
    level_counts,
    segment_level,
)
from tailback.functions.times import SECOND_MS, period_start
from tailback.functions.validity import positive_or_null, valid_segment_reading
from tailback.operators import windows
from tailback.operators.grading import graded_windows
from tailback.scaling import blocks


def threshold_sweep(
    readings: DataFrame,
    slow_speeds: Sequence[int] = (25, 30, 35),
    min_vehicles: Sequence[int] = (3, 5, 8),
    drop_percents: Sequence[int] = (60, 70, 80),
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count warnings and warned segments for every combination of the three thresholds."""
    measures = Measures.of_window()
    base_thresholds = settings.segment

    def build_signs(**overrides: float) -> Signs:
        return Signs.of(measures, replace(base_thresholds, **overrides))

    def build_sign_array(sign: str, signs_by_threshold: dict[int, Signs]) -> Column:
        pairs = [
            struct(lit(threshold), getattr(signs, sign).alias(sign))
            for threshold, signs in signs_by_threshold.items()
        ]
        return array(*pairs).alias(f"{sign}_by_value")

    # Each threshold affects one predicate, so evaluate it once per window, not per combination.
    base_signs = build_signs()
    flagged = windows.segment_windows(readings, settings.window).select(
        "segment_id",
        base_signs.is_heavy.alias("is_heavy"),
        base_signs.is_crawling.alias("is_crawling"),
        build_sign_array(
            "is_slow", {speed: build_signs(slow_speed=speed) for speed in slow_speeds}
        ),
        build_sign_array(
            "is_busy",
            {count: build_signs(min_vehicles=count) for count in min_vehicles},
        ),
        build_sign_array(
            "has_slowed_down",
            {pct: build_signs(drop_ratio=pct / 100) for pct in drop_percents},
        ),
    )
    param_names = ("slow_speed", "min_vehicles", "drop_percent")
    for name, sign in zip(param_names, ("is_slow", "is_busy", "has_slowed_down")):
        flagged = flagged.select("*", inline(f"{sign}_by_value").alias(name, sign))
    graded = flagged.withColumn("level", Signs(*map(col, Signs._fields)).level()).where(
        is_warning_level()
    )
    variants = _explode_variants(
        param_names, list(product(slow_speeds, min_vehicles, drop_percents))
    )
    return _counts_per_variant(graded, variants, param_names).drop("windows")


def window_length_sweep(
    readings: DataFrame,
    lengths_s: Sequence[int] = (5, 10, 30, 60),
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count windows, warnings and warned segments for each window length.

    Vehicle totals are normalized to the standard window length to keep thresholds comparable.
    """
    base_windowing = settings.window
    variants = _explode_variants(
        ("window_s", "reach_ms"),
        [
            (secs, replace(base_windowing, length_ms=secs * SECOND_MS).reach_ms)
            for secs in lengths_s
        ],
    )
    gcd_windowing = replace(base_windowing, length_ms=math.gcd(*lengths_s) * SECOND_MS)
    valid = readings.where(valid_segment_reading())
    partial_totals = windows.segment_totals(
        windows.assign_windows(valid, gcd_windowing)
    ).select("*", variants)

    length_ms = col("window_s") * SECOND_MS
    reach_ms = col("reach_ms")
    start = period_start(col("window_start"), length_ms)
    partial_totals = partial_totals.withColumns(
        {"window_start": start, "window_end": start + length_ms}
    )
    totals = windows.merge_partial_totals(
        partial_totals, reach_ms, by=["window_s", "reach_ms"]
    )
    totals = windows.with_previous_speed(totals, reach_ms, "window_s", "reach_ms")

    measures = Measures.of_window().scaled(
        1, Ratio.of(base_windowing.length_ms, length_ms)
    )
    level = segment_level(measures, settings.segment)
    graded = blocks.without_margins(totals).withColumn("level", level)
    return _counts_per_variant(graded, variants, ["window_s"])


def relative_warnings(
    readings: DataFrame, register: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return windows that trigger a warning under the standard or road-relative thresholds.

    The standard thresholds assume an arterial road. Relative thresholds scale them by the ratio of
    the segment's free-flow speed to an arterial's, or by 1 if ``register`` has no valid speed.
    """
    v_free = coalesce(positive_or_null("v_free"), lit(ARTERIAL.v_free))
    arterial_ratio = Ratio.of(ARTERIAL.v_free, v_free)
    standard_measures = Measures.of_window()
    relative_measures = standard_measures.scaled(arterial_ratio, arterial_ratio)
    levels = struct(
        segment_level(relative_measures, settings.segment).alias("relative_level"),
        segment_level(standard_measures, settings.segment).alias("standard_level"),
    )
    free_flow_speeds = register.select("segment_id", "v_free")
    joined = graded_windows(readings, settings).join(
        free_flow_speeds, "segment_id", "left"
    )
    return (
        with_column_no_inline(joined, "levels", levels)
        .select("segment_id", "window_start", "avg_speed", "total_vehicles", "levels.*")
        .where(is_warning_level("relative_level") | is_warning_level("standard_level"))
    )


def _explode_variants(
    param_names: Sequence[str], param_values: Sequence[tuple[int, ...]]
) -> Column:
    """Build a generator expression that explodes each row into one row per distinct variant."""
    fields = ", ".join(f"{name} int" for name in param_names)
    structs = [struct(*map(lit, variant)) for variant in dict.fromkeys(param_values)]
    return inline(array(*structs).cast(f"array<struct<{fields}>>"))


def _counts_per_variant(
    graded: DataFrame, variants: Column, param_names: Sequence[str]
) -> DataFrame:
    """Aggregate counts per variant, using placeholder rows so that empty variants report zeros."""
    placeholders = graded.sparkSession.range(1).select(variants).select(*param_names)
    window_levels = graded.select(*param_names, "segment_id", "level")
    return (
        window_levels.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(*param_names)
        .agg(
            F.count("level").alias("windows"),
            *level_counts(),
            count_distinct(when(is_warning_level(), col("segment_id"))).alias(
                "warned_segments"
            ),
        )
    )
