"""Classify the cause of a warning: a sudden incident, recurring congestion or a detector fault.

A logistic regression is trained on features from the readings, history and network, using operator
reports as labels. It then scores every warned window with a probability for each cause. Reports for
a quarter of the segments are held out to measure how well it generalizes to unseen roads.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    avg,
    coalesce,
    col,
    collect_list,
    greatest,
    lag,
    lit,
    log1p,
    max_by,
    percentile,
    pmod,
    size,
    stddev_pop,
    struct,
    trim,
    try_divide,
    when,
    xxhash64,
)

from tailback.functions import times
from tailback.functions.rules import is_warning_level
from tailback.functions.validity import has_plausible_measures
from tailback.models.linear import clamp, fit_classifier
from tailback.operators.episodes import EPISODE_GAP_MS
from tailback.operators.grading import with_levels
from tailback.operators.history import WINDOW_KEY
from tailback.operators.history_reports import warned_hours
from tailback.operators.jams import with_head_flag, with_links
from tailback.operators.windows import segment_windows
from tailback.scaling import blocks
from tailback.scaling.lineage import materialize

RECURRING = "recurring"
INCIDENT = "incident"
DETECTOR_FAULT = "detector_fault"
CAUSES = (RECURRING, INCIDENT, DETECTOR_FAULT)

FEATURES = (
    "sharpest_drop",
    "dip",
    "recurrence",
    "is_head",
    "fault_share",
    "is_frozen",
    "unrest",
    "pace",
    "crowding",
)
_FROZEN_THRESHOLD_MS = 5_000
_BASELINE_RADIUS_MS = 2 * times.MINUTE_MS


def explain_warnings(
    readings: DataFrame, history: DataFrame, links: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return each warned window with its predicted ``cause``, class probabilities and key features.

    ``reported_cause`` comes from the latest operator report, if any. It is excluded from training
    where ``held_out`` is true.
    """
    dataset = _build_features(readings, history, links).join(
        _verdicts(reports), WINDOW_KEY, "left"
    )
    dataset = materialize(
        dataset.withColumn("held_out", pmod(xxhash64("segment_id"), lit(4)) == 0)
    )
    label = when(~col("held_out"), col("reported_cause"))
    probabilities = fit_classifier(dataset, FEATURES, label, CAUSES)
    probability_cols = {cause: f"{cause}_probability" for cause in CAUSES}
    candidates = [
        struct(col(name).alias("chance"), lit(cause).alias("cause"))
        for cause, name in probability_cols.items()
    ]
    return dataset.withColumns(
        {probability_cols[cause]: probabilities[cause] for cause in CAUSES}
    ).select(
        *WINDOW_KEY,
        "level",
        greatest(*candidates)["cause"].alias("cause"),
        *probability_cols.values(),
        "reported_cause",
        "held_out",
        "sharpest_drop",
        "other_warned_days",
    )


def _verdicts(reports: DataFrame) -> DataFrame:
    """Return the latest reported cause per window, ignoring reports without a known cause."""
    cause = F.lower(trim("cause"))
    latest_cause = max_by(cause, struct("reported_at", "report_id")).alias(
        "reported_cause"
    )
    return reports.where(cause.isin(*CAUSES)).groupBy(*WINDOW_KEY).agg(latest_cause)


def _build_features(
    readings: DataFrame, history: DataFrame, links: DataFrame
) -> DataFrame:
    warned_windows = _with_sharpest_drop(_warned_windows_with_features(readings))
    linked_windows = with_head_flag(materialize(with_links(warned_windows, links)))
    window_start = col("window_start")
    with_time_cols = linked_windows.withColumns(
        {
            "hour_of_day": times.utc_hour(window_start),
            "window_date": times.utc_date(window_start),
        }
    )
    # Exclude the window's own date so that an incident does not count towards its own recurrence.
    warned_dates = coalesce("warned_dates", array().cast("array<date>"))
    n_other_days = size(array_remove(warned_dates, col("window_date")))
    warning_history = warned_hours(history).groupBy("segment_id", "hour_of_day")
    warning_history = warning_history.agg(
        collect_list("window_date").alias("warned_dates")
    )
    return (
        with_time_cols.join(warning_history, ["segment_id", "hour_of_day"], "left")
        .withColumns(
            {"other_warned_days": n_other_days, "recurrence": log1p(n_other_days)}
        )
        .withColumn("is_head", col("is_head").cast("double"))
        .select(*WINDOW_KEY, "level", "other_warned_days", *FEATURES)
    )


def _warned_windows_with_features(readings: DataFrame) -> DataFrame:
    """Compute per-window features from the readings and keep only the warned windows.

    ``drop`` is the fractional speed decrease from the previous window. ``dip`` is how far ``pace``
    (log mean speed) falls below the rolling median of the surrounding minutes: recurring congestion
    is slow throughout, while traffic flows before and after a sudden stop.
    """

    def null_if_implausible(name: str) -> Column:
        return when(has_plausible_measures(), col(name))

    is_constant = (F.min("v") == F.max("v")) & (F.min("q") == F.max("q"))
    meets_min_duration = F.max("event_ms") - F.min("event_ms") >= _FROZEN_THRESHOLD_MS
    feature_exprs = {
        "fault_share": avg((~has_plausible_measures()).cast("int")),
        "is_frozen": (is_constant & meets_min_duration).cast("double"),
        "unrest": log1p(stddev_pop(null_if_implausible("v"))),
        "pace": log1p(avg(null_if_implausible("v"))),
        "crowding": log1p(avg(null_if_implausible("k"))),
    }
    feature_aggs = [
        coalesce(expr, lit(0.0)).alias(name) for name, expr in feature_exprs.items()
    ]
    speed_ratio = try_divide("avg_speed", "prev_speed")
    drop = clamp(coalesce(1 - speed_ratio, lit(0.0)), 0, 1)
    windows = with_levels(segment_windows(readings, extra=feature_aggs))
    windows = windows.select(*WINDOW_KEY, "level", *feature_exprs, drop.alias("drop"))
    baseline_spec = blocks.block_window_spec().rangeBetween(
        -_BASELINE_RADIUS_MS, _BASELINE_RADIUS_MS
    )
    dip = clamp(percentile("pace", 0.5).over(baseline_spec) - col("pace"), 0, 0.5)
    with_dip = blocks.with_margins(
        windows, _BASELINE_RADIUS_MS, _BASELINE_RADIUS_MS
    ).withColumn("dip", dip)
    return blocks.without_margins(with_dip).where(is_warning_level())


def _with_sharpest_drop(warned_windows: DataFrame) -> DataFrame:
    """Add the running maximum of ``drop`` since the start of the episode, with no lookback limit.

    Episodes are first sessionized into pieces within hourly blocks. Only pieces near a block
    boundary (at most two per hour) are then partitioned by segment to carry the maximum forward.
    """
    window_start = col("window_start")
    piece_start = col("piece")
    is_piece_start = blocks.lag_within("window_start", EPISODE_GAP_MS).isNull()
    sessionized = materialize(
        warned_windows.withColumn("piece", when(is_piece_start, window_start))
        .withColumn("piece", F.max(piece_start).over(blocks.block_window_spec()))
        .withColumn("drop", F.max("drop").over(blocks.block_window_spec("piece")))
    )
    pieces = sessionized.groupBy("segment_id", "piece").agg(
        F.max(window_start).alias("last"), F.max("drop").alias("drop")
    )
    lower = piece_start - EPISODE_GAP_MS
    upper = col("last") + EPISODE_GAP_MS
    segment_spec = Window.partitionBy("segment_id").orderBy(piece_start)
    continues_episode = piece_start - lag("last").over(segment_spec) <= EPISODE_GAP_MS
    preceding_spec = segment_spec.partitionBy("segment_id", "onset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried_drops = (
        pieces.where(blocks.block_number(lower) != blocks.block_number(upper))
        .withColumn("onset", when(continues_episode, None).otherwise(piece_start))
        .withColumn("onset", F.max("onset").over(segment_spec))
        .select(
            "segment_id", "piece", F.max("drop").over(preceding_spec).alias("carried")
        )
    )
    joined = sessionized.join(carried_drops, ["segment_id", "piece"], "left")
    return joined.withColumn("sharpest_drop", greatest("drop", "carried"))
