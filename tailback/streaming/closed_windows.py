"""Emit each closed segment window once, enriched with the previous window's speed."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    unix_millis,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tailback.config import Windowing
from tailback.operators.windows import with_previous_speed
from tailback.scaling import blocks
from tailback.sources.stores import VersionedTable
from tailback.streaming.runner import DROP_LATE_ROWS_OPTIONS, MicroBatch, Run, start_job


def start_window_job(
    closed_windows: DataFrame,
    run: Run,
    windowing: Windowing,
    handler: Callable[[MicroBatch], None],
    clock: Callable[[], Column] = current_timestamp,
) -> StreamingQuery:
    """Stream closed windows to ``handler`` with previous speeds, as in ``segment_windows``.

    Spark's state holds only open windows. Recently closed ones are stored in a small table under
    the job's progress directory. ``prev_expired`` marks rows whose previous speed was discarded
    because that window reached the wall-clock expiry, as measured by ``clock``.
    """
    # The micro-batch timestamp is checkpointed with its offsets, so a retry sees the same time.
    closed_windows = closed_windows.withColumn("closed_ms", unix_millis(clock()))
    schema = closed_windows.schema.toNullable().toDDL()
    state_table = VersionedTable(
        closed_windows.sparkSession, f"{run.progress}/closed-windows", schema
    )

    def process_batch(batch: MicroBatch) -> None:
        # State is committed last, so any batch in the state table has been fully processed.
        if state_table.has(batch.name):
            return
        previous = state_table.read().withColumn("is_new", lit(False))
        windows = batch.rows.withColumn("is_new", lit(True)).unionByName(previous)
        handler(
            MicroBatch(_new_windows_with_prev_speed(windows, windowing), batch.name)
        )
        latest_start = batch.rows.agg(F.max("window_start")).first()[0]
        in_lookback = col("window_start") > latest_start - windowing.reach_ms
        state_table.replace(windows.where(in_lookback), batch.name)

    return start_job(closed_windows, run, process_batch, options=DROP_LATE_ROWS_OPTIONS)


def _new_windows_with_prev_speed(windows: DataFrame, windowing: Windowing) -> DataFrame:
    lookback_ms = windowing.reach_ms
    prev_expired = col("prev_expired")
    age_ms = col("closed_ms") - blocks.lag_within("closed_ms", lookback_ms)
    is_expired = coalesce(age_ms >= lit(windowing.wall_clock_expiry_ms), lit(False))
    with_prev = with_previous_speed(
        blocks.with_margins(windows, lookback_ms), lookback_ms
    )
    prev_cols = {
        name: when(~prev_expired, col(name))
        for name in ("prev_readings", "prev_speed_sum")
    }
    with_expiry = with_prev.withColumn("prev_expired", is_expired).withColumns(
        prev_cols
    )
    return blocks.without_margins(with_expiry).where("is_new")
