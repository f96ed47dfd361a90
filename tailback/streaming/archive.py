"""Parse each raw message once and route it to typed archive tables or a quarantine table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit
from pyspark.sql.streaming import StreamingQuery

from tailback.operators import reading_messages
from tailback.operators.dashboard import minute_of_receipt
from tailback.operators.reading_messages import (
    INTERSECTION,
    SEGMENT,
    extract_valid_readings,
)
from tailback.sources.stores import AppendTable
from tailback.sources.tables import INTERSECTION_READINGS
from tailback.streaming.runner import MicroBatch, Run, start_job

_ENVELOPE_SCHEMA = "seq bigint, received_at timestamp"
_SEGMENT_SCHEMA = (
    "segment_id bigint, grade string, q double, v double, k double, event_ms bigint"
)


class Archive:
    """Maintains the ``segment``, ``intersection`` and ``quarantine`` tables in one directory."""

    def __init__(self, spark: SparkSession, output_dir: str):
        def make_table(name: str, schema: str) -> AppendTable:
            return AppendTable(
                spark, f"{output_dir}/{name}", f"{_ENVELOPE_SCHEMA}, {schema}"
            )

        self._spark = spark
        self.segment = make_table("segment", _SEGMENT_SCHEMA)
        self.intersection = make_table("intersection", INTERSECTION_READINGS.schema)
        self.quarantine = make_table("quarantine", "reason string, payload string")

    def start(self, run: Run) -> StreamingQuery:
        """Write every message, including late and duplicate ones, to each applicable table."""
        decoded = reading_messages.decode(
            run.messages(self._spark), SEGMENT, INTERSECTION
        )
        return start_job(
            reading_messages.without_valid_payloads(decoded), run, self._store
        )

    def counts_per_minute(self) -> DataFrame:
        """Count messages by table and minute of receipt, for reconciliation with the producer."""

        def read_labeled(
            table: AppendTable, destination: str, source_id: Column
        ) -> DataFrame:
            labels = (
                lit(destination).alias("destination"),
                source_id.alias("source_id"),
            )
            return table.read().select(*labels, "received_at", "seq")

        archived = (
            read_labeled(self.segment, "segment", col("segment_id"))
            .union(
                read_labeled(self.intersection, "intersection", col("intersection_id"))
            )
            .union(read_labeled(self.quarantine, "quarantine", lit(None)))
        )
        return archived.groupBy("destination", minute_of_receipt()).agg(
            count("*").alias("messages"),
            count_distinct("source_id").alias("sources"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )

    def _store(self, batch: MicroBatch) -> None:
        self.segment.append(extract_valid_readings(batch.rows, SEGMENT), batch.name)
        self.intersection.append(
            extract_valid_readings(batch.rows, INTERSECTION), batch.name
        )
        self.quarantine.append(
            reading_messages.extract_rejected_messages(batch.rows), batch.name
        )
