"""Lag and lead over time windows without sorting a segment's entire series in one task.

Each series is partitioned into one-hour blocks. Windows near a boundary are replicated into the
adjacent block so that ``lag`` and ``lead`` work across it, and the replicas are dropped afterwards.
Each partition therefore holds one hour of windows plus the overlap margins, regardless of segment
volume or archive length.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, explode, lag, lead, sequence, when

from tailback.functions.times import HOUR_MS, period_number

BLOCK_MS = HOUR_MS


def block_number(epoch_ms: Column) -> Column:
    return period_number(epoch_ms, BLOCK_MS)


def with_margins(
    windows_df: DataFrame, back_ms: Column | int, ahead_ms: int = 0
) -> DataFrame:
    """Add ``block``, replicating rows across blocks to cover the given lookback and lookahead."""
    window_start = col("window_start")
    blocks = sequence(
        block_number(window_start - ahead_ms), block_number(window_start + back_ms)
    )
    return windows_df.withColumn("block", explode(blocks))


def without_margins(windows_df: DataFrame) -> DataFrame:
    """Drop the replicated rows. Keep ``block`` so that grouping by it avoids another shuffle."""
    return windows_df.where(col("block") == block_number(col("window_start")))


def block_window_spec(*extra_keys: str) -> WindowSpec:
    """Return a time-ordered window spec partitioned by segment, ``extra_keys`` and block."""
    return Window.partitionBy("segment_id", *extra_keys, "block").orderBy(
        "window_start"
    )


def lag_within(col_name: str, max_gap_ms: Column | int, *extra_keys: str) -> Column:
    """Return the previous window's value, or null if it starts more than ``max_gap_ms`` earlier."""
    window_spec = block_window_spec(*extra_keys)
    gap_ms = col("window_start") - lag("window_start").over(window_spec)
    return when(gap_ms <= max_gap_ms, lag(col_name).over(window_spec))


def lead_within(col_name: str, max_gap_ms: int) -> Column:
    """Return the next window's value, or null if it starts more than ``max_gap_ms`` later."""
    gap_ms = lead("window_start").over(block_window_spec()) - col("window_start")
    return when(gap_ms <= max_gap_ms, lead(col_name).over(block_window_spec()))
