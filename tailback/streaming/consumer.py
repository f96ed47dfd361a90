"""Validate the warning stream once and write it to the history and dashboard tables."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tailback.operators.history import to_history_rows
from tailback.operators.warning_messages import STORED, validate_messages
from tailback.sources.history_store import JdbcHistoryTable, HistoryTable
from tailback.sources.stores import AppendTable
from tailback.sources.tables import MESSAGE_SCHEMA
from tailback.streaming.dashboard import (
    DashboardTable,
    WarningFeed,
    RecentWarnings,
    WarningTrend,
)
from tailback.streaming.runner import MicroBatch, Run, start_job

logger = logging.getLogger(__name__)

SKIPPED_SCHEMA = f"{MESSAGE_SCHEMA}, outcome string, bad_field string"


@dataclass(frozen=True)
class Consumer:
    """Writes consumed warnings to the configured sinks.

    ``skipped`` records every message not written to the history, with the reason. ``database``
    receives a copy of each row after the history write, with an id above its current maximum.
    """

    history: HistoryTable
    skipped: AppendTable | None = None
    dashboard: Sequence[DashboardTable] = ()
    database: JdbcHistoryTable | None = None

    @classmethod
    def in_folder(cls, spark: SparkSession, output_dir: str) -> "Consumer":
        """Create a consumer with history, skipped, feed, recent and trend tables in one directory."""
        dashboard_classes = {
            "feed": WarningFeed,
            "recent": RecentWarnings,
            "trend": WarningTrend,
        }
        return cls(
            HistoryTable(spark, f"{output_dir}/history"),
            AppendTable(spark, f"{output_dir}/skipped", SKIPPED_SCHEMA),
            [
                table_cls(spark, f"{output_dir}/{name}")
                for name, table_cls in dashboard_classes.items()
            ],
        )

    def start(self, spark: SparkSession, run: Run) -> StreamingQuery:
        return start_job(
            validate_messages(run.messages(spark)), run, self._store, self._show
        )

    def _store(self, batch: MicroBatch) -> None:
        outcome_counts = dict(batch.rows.groupBy("outcome").count().collect())
        stored_count = outcome_counts.pop(STORED, 0)
        if outcome_counts:
            logger.warning(
                "Messages of delivery %s not stored: %s", batch.name, outcome_counts
            )
        if outcome_counts and self.skipped:
            self.skipped.append(batch.rows.where(col("outcome") != STORED), batch.name)
        if not stored_count:
            return
        max_db_id = (
            self.database.last_id(batch.rows.sparkSession) if self.database else 0
        )
        self.history.append(
            to_history_rows(batch.rows), batch.name, stored_count, above=max_db_id
        )
        if self.database:
            self.database.copy(self.history.read(batch.name))

    def _show(self, batch: MicroBatch) -> None:
        accepted_batch = replace(batch, rows=batch.rows.where("accepted"))
        for table in self.dashboard:
            table.update(accepted_batch)
