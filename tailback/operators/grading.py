"""Derive graded windows and warnings from readings, for both batch and streaming jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tailback.config import (
    DEFAULT_SETTINGS,
    IntersectionThresholds,
    SegmentThresholds,
    Settings,
)
from tailback.functions import rules
from tailback.functions.once import with_column_no_inline
from tailback.functions.rules import Measures
from tailback.operators.windows import intersection_windows, segment_windows


def with_levels(
    windows: DataFrame, thresholds: SegmentThresholds = DEFAULT_SETTINGS.segment
) -> DataFrame:
    """Add unrounded measures and the ``level`` to rows of ``segment_windows``."""
    measures = Measures.of_window()
    return windows.withColumns(
        {
            "avg_speed": measures.speed.unrounded(),
            "total_vehicles": measures.vehicles.unrounded(),
            "prev_speed": measures.previous_speed.unrounded(),
            "level": rules.segment_level(measures, thresholds),
        }
    )


def graded_windows(
    readings: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return every segment window with its measures and level. Most analyses build on this."""
    return with_levels(segment_windows(readings, settings.window), settings.segment)


def warned_windows(
    readings: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the severe and risky rows of ``graded_windows``."""
    return graded_windows(readings, settings).where(rules.is_warning_level())


def classify_windows(
    readings: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return all segment windows, including normal ones, with their road grade and matched rule."""
    windows = segment_windows(readings, settings.window, with_grade=True)
    return apply_classification_rules(windows, settings.segment)


def apply_classification_rules(
    windows: DataFrame, thresholds: SegmentThresholds, *extra_columns: str
) -> DataFrame:
    """Classify windows that include a road grade, passing ``extra_columns`` through."""
    return with_levels(windows, thresholds).select(
        "segment_id",
        "window_start",
        "window_end",
        "grade",
        "readings",
        "avg_speed",
        "total_vehicles",
        "prev_speed",
        "level",
        rules.Signs.of(Measures.of_window(), thresholds).rule_name().alias("rule_name"),
        *extra_columns,
    )


def segment_warnings(
    readings: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one warning per severe or risky segment window."""
    windows = segment_windows(readings, settings.window, with_grade=True)
    return warnings_from_windows(windows, settings.segment)


def warnings_from_windows(
    windows: DataFrame, thresholds: SegmentThresholds
) -> DataFrame:
    """Build warnings from windows with a road grade. Measures are rounded after rule evaluation."""
    measures = Measures.of_window()
    graded = with_column_no_inline(
        windows, "level", rules.segment_level(measures, thresholds)
    )
    return graded.where(rules.is_warning_level()).select(
        "segment_id",
        "grade",
        measures.speed.rounded().alias("avg_speed"),
        measures.vehicles.rounded().alias("total_vehicles"),
        "window_start",
        "window_end",
        "level",
    )


def intersection_window_stats(
    readings: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return every intersection window with its unweighted mean speed and vehicle count."""
    return intersection_windows(readings, settings.window).select(
        "intersection_id",
        "window_start",
        "window_end",
        "readings",
        rules.mean_speed().unrounded().alias("avg_speed"),
        "vehicle_count",
    )


def intersection_warnings(
    readings: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one warning per intersection window with both low speed and high volume."""
    windows = intersection_windows(readings, settings.window)
    return congested_intersections(windows, settings.intersection)


def congested_intersections(
    windows: DataFrame, thresholds: IntersectionThresholds
) -> DataFrame:
    """Return warnings for the congested rows of ``intersection_windows``."""
    return windows.where(rules.intersection_is_congested(thresholds)).select(
        "intersection_id",
        rules.mean_speed().rounded().alias("avg_speed"),
        "vehicle_count",
        "window_start",
        "window_end",
        lit(rules.INTERSECTION_WARNING_TEXT).alias("warning"),
    )
