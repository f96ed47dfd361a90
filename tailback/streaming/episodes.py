"""Maintain congestion episodes from the warning stream, including arbitrarily late warnings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, isnull, when
from pyspark.sql.streaming import StreamingQuery

from tailback.config import DEFAULT_SETTINGS
from tailback.functions.rules import SEVERE
from tailback.functions.times import HOUR_MS, period_number
from tailback.operators.episodes import (
    EPISODE_GAP_MS,
    WINDOW_COUNT_AGGREGATIONS,
    merge_spans,
)
from tailback.operators.warning_messages import segment_warning_events
from tailback.scaling.blocks import block_number
from tailback.scaling.lineage import cached
from tailback.sources.stores import VersionedTable
from tailback.streaming.runner import MicroBatch, Run, start_job

_WINDOW_SCHEMA = "segment_id bigint, window_start bigint, is_severe boolean"
_EPISODE_SCHEMA = (
    "segment_id bigint, first_window bigint, last_window bigint, warned_windows bigint,"
    " severe_windows bigint"
)
# Episodes are partitioned by start period. Those lasting about a full period or more go here.
_LONG_EPISODE_PARTITION = -1


class Episodes:
    """Writes episodes to ``episodes`` and tracks the warning windows already counted in ``windows``.

    The ``windows`` table distinguishes new windows and escalations to severe from duplicates. A
    batch reads and rewrites only the partitions around its own windows, never the full tables.
    ``period_ms`` must not change for an existing output directory.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, period_ms: int = 6 * HOUR_MS
    ):
        first = col("first_window")
        last = col("last_window")
        is_long = last - first > period_ms - EPISODE_GAP_MS
        episode_period = when(is_long, _LONG_EPISODE_PARTITION).otherwise(
            period_number(first, period_ms)
        )
        window_period = period_number(col("window_start"), period_ms)
        self._spark = spark
        self._windows = VersionedTable(
            spark, f"{output_dir}/windows", _WINDOW_SCHEMA, window_period
        )
        self._episodes = VersionedTable(
            spark, f"{output_dir}/episodes", _EPISODE_SCHEMA, episode_period
        )

    def start(self, run: Run) -> StreamingQuery:
        warnings = segment_warning_events(run.messages(self._spark))
        is_severe = (col("level") == SEVERE).alias("is_severe")
        warning_windows = warnings.select("segment_id", "window_start", is_severe)
        return start_job(warning_windows, run, self._update)

    def read(self) -> DataFrame:
        return self._episodes.read().select(
            "segment_id",
            col("first_window").alias("episode_start"),
            (col("last_window") + DEFAULT_SETTINGS.window.length_ms).alias(
                "episode_end"
            ),
            *WINDOW_COUNT_AGGREGATIONS,
        )

    def _update(self, batch: MicroBatch) -> None:
        periods = self._windows.periods_of(batch.rows)
        episode_periods = {
            period + offset for period in periods for offset in (-1, 0, 1)
        } | {_LONG_EPISODE_PARTITION}
        existing = self._windows.read(periods).withColumn(
            "was_severe", col("is_severe")
        )
        windows = (
            existing.unionByName(batch.rows, allowMissingColumns=True)
            .groupBy("segment_id", "window_start")
            .agg(*(bool_or(name).alias(name) for name in ("is_severe", "was_severe")))
        )
        with cached(windows):
            spans = self._episodes.read(episode_periods).unionByName(
                _compute_episode_deltas(windows)
            )
            merged = merge_spans(
                spans, ["segment_id"], EPISODE_GAP_MS, WINDOW_COUNT_AGGREGATIONS
            )
            # Commit the windows last so a retry before that commit produces the same deltas.
            self._episodes.replace(merged, batch.name, episode_periods)
            self._windows.replace(windows, batch.name, periods)


def _compute_episode_deltas(windows: DataFrame) -> DataFrame:
    """Build spans from new or newly severe windows; ``was_severe`` is null for a new window."""
    start = col("window_start")
    is_new = isnull("was_severe")
    became_severe = col("is_severe") & ~col("was_severe").eqNullSafe(True)
    spans = windows.where(is_new | became_severe).withColumns(
        {
            "block": block_number(start),
            "first_window": start,
            "last_window": start,
            "warned_windows": is_new.cast("long"),
            "severe_windows": became_severe.cast("long"),
        }
    )
    return merge_spans(
        spans, ["segment_id", "block"], EPISODE_GAP_MS, WINDOW_COUNT_AGGREGATIONS
    ).drop("block")
