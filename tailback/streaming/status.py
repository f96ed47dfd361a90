"""A continuously updated table of the latest closed window for each active segment."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from tailback.config import DEFAULT_SETTINGS, Settings
from tailback.operators.grading import with_levels
from tailback.operators.windows import closed_windows_and_ticks
from tailback.sources.stores import VersionedTable
from tailback.streaming.closed_windows import start_window_job
from tailback.streaming.runner import MicroBatch, Run
from tailback.streaming.warning_jobs import segment_readings

_VALUE_COLUMNS = ("window_end", "avg_speed", "total_vehicles", "prev_speed", "level")
_SCHEMA = (
    "segment_id bigint, window_end bigint, avg_speed double, total_vehicles double,"
    " prev_speed double, level string"
)


class SegmentStatus:
    """One row per segment, evicted once the watermark is ``expiry_ms`` past its window end.

    Stream events drive both upserts and evictions, so the job needs no timers of its own. The
    expiry is rounded up to a multiple of the window length.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: Settings = DEFAULT_SETTINGS,
        expiry_ms: int = 30_000,
    ):
        if expiry_ms <= 0:
            raise ValueError("the expiry must be positive")
        length_ms = settings.window.length_ms
        self._spark = spark
        self._table = VersionedTable(spark, path, _SCHEMA)
        self._settings = settings
        self._expiry_ms = math.ceil(expiry_ms / length_ms) * length_ms

    def start(self, run: Run) -> StreamingQuery:
        readings = segment_readings(self._spark, run)
        window_config = self._settings.window
        windows_df = closed_windows_and_ticks(readings, window_config, self._expiry_ms)
        return start_window_job(windows_df, run, window_config, self._apply)

    def read(self) -> DataFrame:
        return self._table.read()

    def _apply(self, batch: MicroBatch) -> None:
        """Upsert each segment's latest window and evict rows expired as of the newest window or tick."""
        now_ms = batch.rows.agg(F.max("window_end")).first()[0]
        graded_df = with_levels(
            batch.rows.where(isnotnull("segment_id")), self._settings.segment
        )
        combined_df = self._table.read().unionByName(
            graded_df.select("segment_id", *_VALUE_COLUMNS)
        )
        unexpired_df = combined_df.where(col("window_end") > now_ms - self._expiry_ms)
        latest_values = max_by(struct(*_VALUE_COLUMNS), "window_end").alias("last")
        latest_df = (
            unexpired_df.groupBy("segment_id")
            .agg(latest_values)
            .select("segment_id", "last.*")
        )
        self._table.replace(latest_df, batch.name)
