"""Next-window forecasting: predict the mean speed and the onset of a warning.

A window's features depend only on its own readings and the previous window, and are identical in
batch and streaming. The most predictive feature is the difference between the window's closing
speed and its mean speed. Fault codes are excluded from both features and targets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, exp, lit, log1p, stddev_pop, when

from tailback.config import DEFAULT_SETTINGS
from tailback.functions.rules import NORMAL, is_warning_level
from tailback.functions.times import HOUR_MS
from tailback.functions.validity import (
    SPEED_FAULT_CODE,
    is_plausible_density,
    is_plausible_speed,
)
from tailback.models.linear import LinearModel, clamp, fit_classifier, fit_regression
from tailback.operators.grading import with_levels
from tailback.operators.windows import segment_windows
from tailback.scaling import blocks
from tailback.scaling.lineage import materialize

HOLD_OUT_MS = 48 * HOUR_MS
SPEED_FEATURES = ("speed", "closing_trend", "change", "spread", "density")
ONSET_FEATURES = (
    "speed_margin",
    "shortfall",
    "is_busy",
    "closing_trend",
    "change",
    "spread",
)

# Decay constant for the closing speed: a reading's weight falls to 1/e over this interval.
_CLOSING_MS = 2_000


def feature_aggregates() -> list[Column]:
    """Return the aggregates needed for features, in addition to the window totals."""
    valid_speed = when(is_plausible_speed(), col("v"))
    weight = exp(col("event_ms") % DEFAULT_SETTINGS.window.length_ms / _CLOSING_MS)
    return [
        avg(valid_speed).alias("speed"),
        (F.sum(valid_speed * weight) / F.sum(when(is_plausible_speed(), weight))).alias(
            "closing_speed"
        ),
        coalesce(stddev_pop(valid_speed), lit(0.0)).alias("spread"),
        coalesce(avg(when(is_plausible_density(), col("k"))), lit(0.0)).alias(
            "density"
        ),
    ]


def window_features(readings: DataFrame) -> DataFrame:
    """Return graded windows with features. ``speed`` is null if every reading was a fault code."""
    return _derive_features(segment_windows(readings, extra=feature_aggregates()))


def _derive_features(windows: DataFrame) -> DataFrame:
    speed = col("speed")
    prev_speed = col("prev_speed")
    change = when(prev_speed.between(0, SPEED_FAULT_CODE), speed - prev_speed)
    return with_levels(windows).select(
        *("segment_id", "window_start", "avg_speed", "total_vehicles", "level"),
        *("speed", "spread", "density"),
        coalesce(col("closing_speed") - speed, lit(0.0)).alias("closing_trend"),
        coalesce(change, lit(0.0)).alias("change"),
    )


def with_next_window_labels(features: DataFrame) -> DataFrame:
    """Add ``next_speed``, ``next_avg_speed`` and ``next_level`` from the adjacent window, if any."""
    length_ms = DEFAULT_SETTINGS.window.length_ms
    names = ("speed", "avg_speed", "level")
    labels = {f"next_{name}": blocks.lead_within(name, length_ms) for name in names}
    padded = blocks.with_margins(features, back_ms=0, ahead_ms=length_ms)
    return blocks.without_margins(padded.withColumns(labels))


def train_speed_model(examples: DataFrame) -> LinearModel:
    """Fit a speed-change model to ``with_next_window_labels`` rows; empty if none has a label."""
    target = col("next_speed") - col("speed")
    labelled = examples.where(target.isNotNull())
    return (
        LinearModel()
        if labelled.isEmpty()
        else fit_regression(labelled, SPEED_FEATURES, target)
    )


def train_on_archive(readings: DataFrame) -> LinearModel:
    """Train a speed model on the full archive, to be saved for streaming inference."""
    examples = with_next_window_labels(window_features(readings)).select(
        *SPEED_FEATURES, "next_speed"
    )
    return train_speed_model(materialize(examples))


def predicted_speed(model: LinearModel) -> Column:
    """Score a ``window_features`` row, using ``avg_speed`` if the speed or weights are missing."""
    speed = col("speed")
    baseline = col("avg_speed")
    forecast = when(
        speed.isNotNull(), clamp(speed + model.score(), 0, SPEED_FAULT_CODE)
    )
    return (forecast.otherwise(baseline) if model.weights else baseline).alias(
        "predicted_speed"
    )


def forecast_speeds(windows: DataFrame, model: LinearModel) -> DataFrame:
    """Forecast the next window's speed for segment windows that include ``feature_aggregates``."""
    forecast = predicted_speed(model)
    return _derive_features(windows).select(
        "segment_id", "window_start", "avg_speed", forecast
    )


def backtest_speeds(readings: DataFrame, hold_out_ms: int = HOLD_OUT_MS) -> DataFrame:
    """Train on older windows; return predicted and actual speeds for the last ``hold_out_ms``."""
    train_df, test_df = _train_test_split(readings, hold_out_ms)
    return test_df.select(
        "segment_id",
        "window_start",
        "avg_speed",
        col("next_avg_speed").alias("next_speed"),
        predicted_speed(train_speed_model(train_df)),
    )


def backtest_onsets(readings: DataFrame, hold_out_ms: int = HOLD_OUT_MS) -> DataFrame:
    """Predict next-window warning probability for normal windows in the last ``hold_out_ms``."""
    train_df, test_df = map(
        _build_onset_examples, _train_test_split(readings, hold_out_ms)
    )
    probability = fit_classifier(
        train_df, ONSET_FEATURES, col("warned_next"), [False, True]
    )[True]
    return test_df.select(
        "segment_id", "window_start", "warned_next", probability.alias("probability")
    )


def _build_onset_examples(examples: DataFrame) -> DataFrame:
    """Label normal windows and add features for their distance from the warning thresholds."""
    thresholds = DEFAULT_SETTINGS.segment
    vehicles = col("total_vehicles")
    margin = (
        coalesce("speed", "avg_speed") + col("closing_trend") - thresholds.slow_speed
    )
    return examples.where(col("level") == NORMAL).withColumns(
        {
            "speed_margin": log1p(clamp(margin, 0, SPEED_FAULT_CODE)),
            "shortfall": clamp(
                thresholds.min_vehicles - vehicles, 0, thresholds.min_vehicles
            ),
            "is_busy": (vehicles > thresholds.min_vehicles).cast("double"),
            "warned_next": is_warning_level("next_level"),
        }
    )


def _train_test_split(
    readings: DataFrame, hold_out_ms: int
) -> tuple[DataFrame, DataFrame]:
    """Split at a time cutoff, training only on rows whose next window also starts before it."""
    examples = materialize(with_next_window_labels(window_features(readings)))
    cutoff = (examples.agg(F.max("window_start")).first()[0] or 0) - hold_out_ms
    start = col("window_start")
    return examples.where(
        start + DEFAULT_SETTINGS.window.length_ms < cutoff
    ), examples.where(start >= cutoff)
