"""Maintenance jobs for the warning history.

Each job reads a history from a plain table or a ``HistoryTable`` and atomically updates the
``HistoryTable`` at ``output_path``, which may be the input directory. Jobs are idempotent: an
interrupted run changes nothing, and a repeated run writes nothing.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tailback.config import DEFAULT_SETTINGS, Settings
from tailback.operators.history import compact, merge_backfill
from tailback.scaling.lineage import materialize
from tailback.sources.history_store import HistoryTable, read_history
from tailback.sources.tables import SEGMENT_READINGS
from tailback.streaming.consumer import Consumer
from tailback.streaming.runner import Run


def compact_history(
    spark: SparkSession, history_path: str, output_path: str
) -> DataFrame:
    """Write the history deduplicated by segment and window; return the rows with copy counts."""
    return _write_history(
        compact(read_history(spark, history_path)), HistoryTable(spark, output_path)
    )


def backfill_history(
    spark: SparkSession,
    history_path: str,
    archive_path: str,
    output_path: str,
    settings: Settings = DEFAULT_SETTINGS,
    inserted_at: datetime | None = None,
) -> DataFrame:
    """Write the history backfilled from an archive; return each row with its merge outcome."""
    history = read_history(spark, history_path)
    readings = SEGMENT_READINGS.read(spark, archive_path)
    last_id = HistoryTable(spark, history_path).last_id()
    merged = merge_backfill(history, readings, settings, inserted_at, last_id)
    return _write_history(merged, HistoryTable(spark, output_path))


def run_daily_maintenance(
    spark: SparkSession,
    consumer: Consumer,
    run_config: Run,
    archive_path: str,
    settings: Settings = DEFAULT_SETTINGS,
    inserted_at: datetime | None = None,
) -> None:
    """Ingest new warnings, backfill the history from the archive, and compact it."""
    if run_config.interval:
        raise ValueError("upkeep needs a consumer that ends once it has caught up")
    consumer.start(spark, run_config).awaitTermination()
    history_path = consumer.history.path
    backfill_history(
        spark, history_path, archive_path, history_path, settings, inserted_at
    )
    compact_history(spark, history_path, history_path)


def _write_history(df: DataFrame, table: HistoryTable) -> DataFrame:
    df = materialize(df)
    table.update_to(df)
    return df.drop("seq")
