"""Streaming window aggregates over deduplicated readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tailback.config import DEFAULT_SETTINGS, Windowing
from tailback.functions.rules import mean_speed, total_vehicles
from tailback.operators.windows import assign_windows, segment_totals
from tailback.sources.stores import AppendTable
from tailback.streaming.runner import DROP_LATE_ROWS_OPTIONS, MicroBatch, Run, start_job
from tailback.streaming.warning_jobs import segment_readings

_DEDUP_KEYS = ("segment_id", "event_ms", "grade", "q", "v", "k")
_SCHEMA = (
    "segment_id bigint, window_start bigint, readings bigint, avg_speed double,"
    " total_vehicles double"
)


class DeduplicatedWindows:
    """Writes each closed window once, aggregated over its distinct readings.

    Deduplication uses ``groupBy`` rather than ``dropDuplicates``, so each task pre-aggregates its
    duplicates before the shuffle. The window is part of the grouping key, so readings stay in state
    exactly as long as it is open and are all emitted in the micro-batch that closes it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        windowing: Windowing = DEFAULT_SETTINGS.window,
    ):
        self._spark = spark
        self._table = AppendTable(spark, path, _SCHEMA)
        self._windowing = windowing

    def start(self, run: Run) -> StreamingQuery:
        readings = segment_readings(self._spark, run).select(*_DEDUP_KEYS)
        windowed = assign_windows(readings, self._windowing)
        deduplicated = windowed.groupBy(*windowed.columns).count()
        return start_job(
            deduplicated, run, self._append, options=DROP_LATE_ROWS_OPTIONS
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _append(self, batch: MicroBatch) -> None:
        totals = segment_totals(assign_windows(batch.rows, self._windowing))
        metrics = {
            "avg_speed": mean_speed().unrounded(),
            "total_vehicles": total_vehicles().unrounded(),
        }
        self._table.append(totals.withColumns(metrics), batch.name)
