"""Streaming jobs that turn raw segment and intersection readings into JSON warnings.

A window closes when a reading from any road has an event time ``delay_ms`` past the window end.
Its warning is then published once, and late readings for that window are dropped.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from tailback.config import DEFAULT_SETTINGS, Settings
from tailback.functions import formats
from tailback.functions.formats import MessageFormat
from tailback.operators import grading, reading_messages
from tailback.operators.warning_messages import encode_warnings
from tailback.operators.windows import closed_segment_windows
from tailback.scaling.lineage import cached
from tailback.sources.channels import Sink
from tailback.sources.stores import AppendTable
from tailback.streaming.closed_windows import start_window_job
from tailback.streaming.runner import DROP_LATE_ROWS_OPTIONS, MicroBatch, Run, start_job

_RECORD_SCHEMA = (
    "segment_id bigint, window_start bigint, window_end bigint, grade string, readings bigint,"
    " avg_speed double, total_vehicles double, prev_speed double, level string, rule_name string,"
    " prev_expired boolean"
)


def segment_readings(spark: SparkSession, run: Run) -> DataFrame:
    """Read the raw message stream and return its valid segment readings.

    Their count is reported in the query progress as ``valid_readings``, for comparison with the
    input row count.
    """
    return _observe_valid_count(
        reading_messages.parse_segment_readings(run.messages(spark))
    )


def start_segment_job(
    spark: SparkSession,
    run: Run,
    outputs: Sequence[Sink],
    settings: Settings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Start a query that publishes severe and risky segment windows to every sink."""

    def publish(batch: MicroBatch) -> None:
        warnings = grading.warnings_from_windows(batch.rows, settings.segment)
        _publish_warnings(
            formats.SEGMENT_WARNING, outputs, replace(batch, rows=warnings)
        )

    windows_df = closed_segment_windows(segment_readings(spark, run), settings.window)
    return start_window_job(windows_df, run, settings.window, publish)


def start_intersection_job(
    spark: SparkSession,
    run: Run,
    outputs: Sequence[Sink],
    settings: Settings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Start a query that publishes congested intersection windows to every sink."""
    readings = _observe_valid_count(
        reading_messages.parse_intersection_readings(run.messages(spark))
    )
    warnings = grading.intersection_warnings(readings, settings)
    publish = partial(_publish_warnings, formats.INTERSECTION_WARNING, outputs)
    return start_job(warnings, run, publish, options=DROP_LATE_ROWS_OPTIONS)


class ClosedWindowTable:
    """All closed segment windows, with or without a warning, plus previous speed and matched rule."""

    def __init__(
        self, spark: SparkSession, path: str, settings: Settings = DEFAULT_SETTINGS
    ):
        self._spark = spark
        self._table = AppendTable(spark, path, _RECORD_SCHEMA)
        self._settings = settings

    def start(
        self, run: Run, clock: Callable[[], Column] = current_timestamp
    ) -> StreamingQuery:
        windows_df = closed_segment_windows(
            segment_readings(self._spark, run), self._settings.window
        )
        return start_window_job(
            windows_df, run, self._settings.window, self._append, clock
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _append(self, batch: MicroBatch) -> None:
        graded_df = grading.apply_classification_rules(
            batch.rows, self._settings.segment, "prev_expired"
        )
        self._table.append(graded_df, batch.name)


def _observe_valid_count(readings: DataFrame) -> DataFrame:
    return readings.observe("valid_readings", count("*").alias("rows"))


def _publish_warnings(
    message: MessageFormat, outputs: Sequence[Sink], warnings: MicroBatch
) -> None:
    """Publish warnings to every sink, ordered by window start and then by road id."""
    with cached(warnings.rows) as warnings_df:
        if not warnings_df.count():
            return
        sorted_df = warnings_df.orderBy("window_start", message.fields[0].column)
        with cached(encode_warnings(sorted_df, message)) as payloads:
            for sink in outputs:
                sink.publish(payloads, warnings.name)
