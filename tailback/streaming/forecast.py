"""Streaming speed forecasts for each segment's next window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tailback.config import DEFAULT_SETTINGS
from tailback.models.linear import LinearModel
from tailback.models.next_window import feature_aggregates, forecast_speeds
from tailback.operators.windows import closed_segment_windows
from tailback.sources.stores import AppendTable
from tailback.streaming.closed_windows import start_window_job
from tailback.streaming.runner import MicroBatch, Run
from tailback.streaming.warning_jobs import segment_readings

_SCHEMA = (
    "segment_id bigint, window_start bigint, avg_speed double, predicted_speed double"
)


class SpeedForecasts:
    """Writes each closed window once, with the model's predicted speed for the next window."""

    def __init__(self, spark: SparkSession, path: str, model: LinearModel):
        self._spark = spark
        self._table = AppendTable(spark, path, _SCHEMA)
        self._model = model

    def start(self, run: Run) -> StreamingQuery:
        readings = segment_readings(self._spark, run)
        closed_windows = closed_segment_windows(
            readings, DEFAULT_SETTINGS.window, feature_aggregates()
        )
        return start_window_job(
            closed_windows, run, DEFAULT_SETTINGS.window, self._append
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _append(self, batch: MicroBatch) -> None:
        self._table.append(forecast_speeds(batch.rows, self._model), batch.name)
