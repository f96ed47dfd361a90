"""Gap filling and exponential smoothing for each segment's time series of window speeds."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from tailback.config import DEFAULT_SETTINGS, Windowing
from tailback.functions.rules import mean_speed
from tailback.functions.validity import valid_segment_reading
from tailback.operators.windows import assign_windows, segment_totals, segment_windows
from tailback.scaling import blocks

# Above this value, the weights within one block would exceed the range of a double.
MAX_SMOOTHING_WEIGHT = 0.8


def fill_gaps(
    readings: DataFrame,
    max_gap_windows: int = 6,
    windowing: Windowing = DEFAULT_SETTINGS.window,
) -> DataFrame:
    """Return window speeds, linearly interpolating gaps of up to ``max_gap_windows`` windows."""
    length_ms = windowing.length_ms
    lookback_ms = (max_gap_windows + 1) * length_ms
    totals = segment_totals(
        assign_windows(readings.where(valid_segment_reading()), windowing)
    )
    speeds = totals.select(
        "segment_id", "window_start", mean_speed().unrounded().alias("speed")
    )

    elapsed_ms = col("window_start") - blocks.lag_within("window_start", lookback_ms)
    with_gaps = blocks.with_margins(speeds, lookback_ms).withColumns(
        {
            "gap": coalesce((elapsed_ms / length_ms).cast("int") - 1, lit(0)),
            "earlier_speed": blocks.lag_within("speed", lookback_ms),
        }
    )
    gap = col("gap")
    offset = col("back")
    speed = col("speed")
    interpolated_speed = speed + (col("earlier_speed") - speed) * offset / (gap + 1)
    exploded = blocks.without_margins(with_gaps).withColumn(
        "back", explode(sequence(lit(0), gap))
    )
    return exploded.select(
        "segment_id",
        (col("window_start") - offset.cast("long") * length_ms).alias("window_start"),
        when(offset > 0, interpolated_speed).otherwise(speed).alias("speed"),
        (offset > 0).alias("is_filled"),
        when(offset > 0, gap).otherwise(0).alias("gap_windows"),
    )


def smooth(readings: DataFrame, weight: float = 0.3) -> DataFrame:
    """Exponentially smooth window speeds, applying ``weight`` to the latest window.

    Each window with no previous window starts a new smoothing chain of unbounded length. The
    recurrence is linear, so each block is smoothed independently from a zero initial state. The
    state carried over from earlier blocks is then added, decayed by the number of elapsed steps.
    """
    if not 0 < weight <= MAX_SMOOTHING_WEIGHT:
        raise ValueError(f"weight must be above 0 and at most {MAX_SMOOTHING_WEIGHT}")
    decay = 1 - weight
    partials = _smooth_within_blocks(readings, weight)
    joined = partials.join(
        _compute_block_start_states(partials, decay), ["segment_id", "block"], "left"
    )

    start_state = when(col("chain_start").isNull(), col("carried"))
    carryover = coalesce(start_state["smoothed"] * F.pow(lit(decay), "step"), lit(0.0))
    # Clamp the result so that rounding error cannot push it outside the range of the input speeds.
    min_speed = least("lowest", start_state["lowest"])
    max_speed = greatest("highest", start_state["highest"])
    return joined.select(
        "segment_id",
        "window_start",
        "avg_speed",
        least(greatest(col("partial") + carryover, min_speed), max_speed).alias(
            "smoothed"
        ),
        (col("step") + coalesce(start_state["steps"], lit(0))).alias("chain_step"),
    )


def _smooth_within_blocks(readings: DataFrame, weight: float) -> DataFrame:
    """Smooth each block independently.

    ``chain_start`` is null for rows that continue a chain from the previous block.
    """
    speed = col("avg_speed")
    is_chain_start = col("prev_readings").isNull()
    windows = segment_windows(readings).withColumns(
        {
            "avg_speed": mean_speed().unrounded(),
            "chain_start": F.max(when(is_chain_start, col("window_start"))).over(
                blocks.block_window_spec()
            ),
            "ends_block": lead("window_start")
            .over(blocks.block_window_spec())
            .isNull(),
        }
    )
    running_spec = blocks.block_window_spec("chain_start").rowsBetween(
        Window.unboundedPreceding, 0
    )
    decay_factor = F.pow(lit(1 - weight), "step")
    term = when(is_chain_start, speed).otherwise(speed * weight) / decay_factor
    return windows.withColumn("step", row_number().over(running_spec)).withColumns(
        {
            "partial": F.sum(term).over(running_spec) * decay_factor,
            "lowest": F.min(speed).over(running_spec),
            "highest": F.max(speed).over(running_spec),
        }
    )


def _compute_block_start_states(partials: DataFrame, decay: float) -> DataFrame:
    """Compute each block's initial smoothing state from the last rows of the preceding blocks."""
    segment_spec = Window.partitionBy("segment_id").orderBy("block")
    block_ends = partials.where("ends_block").withColumn(
        "chain", F.max("chain_start").over(segment_spec)
    )
    chain_spec = Window.partitionBy("segment_id", "chain").orderBy("block")

    # Limit the lookback, since the weight of any older block underflows to zero in a double.
    min_steps_per_block = blocks.BLOCK_MS // DEFAULT_SETTINGS.window.reach_ms
    lookback_blocks = math.ceil(math.log(math.ulp(0.0), decay) / min_steps_per_block)
    recent_ends = collect_list(struct("step", "partial")).over(
        chain_spec.rowsBetween(-lookback_blocks, 0)
    )
    smoothed = aggregate(
        "recent",
        lit(0.0),
        lambda acc, block_end: acc * F.pow(lit(decay), block_end["step"])
        + block_end["partial"],
    )
    end_state = struct(
        smoothed.alias("smoothed"),
        F.sum("step").over(chain_spec).alias("steps"),
        F.min("lowest").over(chain_spec).alias("lowest"),
        F.max("highest").over(chain_spec).alias("highest"),
    )
    states = block_ends.withColumn("recent", recent_ends).withColumn(
        "carried", end_state
    )
    return states.select("segment_id", (col("block") + 1).alias("block"), "carried")
