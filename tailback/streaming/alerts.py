"""Generate operator alerts from the warning stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.streaming import StreamingQuery

from tailback.functions.times import MINUTE_MS
from tailback.operators import alerts
from tailback.operators.warning_messages import segment_warning_events
from tailback.scaling.lineage import cached
from tailback.sources.stores import AppendTable, VersionedTable
from tailback.streaming.runner import MicroBatch, Run, start_job

_STATE_BUCKETS = 16


class Alerts:
    """Writes alerts to ``alerts`` and each segment's last alert to the ``memory`` state table.

    State is stored in a table rather than in Spark's group state, which would send all of a
    segment's warnings to one task without sorting or pre-aggregation.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, cooldown_ms: int = MINUTE_MS
    ):
        self._spark = spark
        self._alerts = AppendTable(spark, f"{output_dir}/alerts", alerts.ALERT_SCHEMA)
        bucket = pmod(F.hash("segment_id"), lit(_STATE_BUCKETS))
        self._memory = VersionedTable(
            spark, f"{output_dir}/memory", alerts.STATE_SCHEMA, bucket
        )
        self._cooldown_ms = cooldown_ms

    def start(self, run: Run) -> StreamingQuery:
        return start_job(
            segment_warning_events(run.messages(self._spark)), run, self._update
        )

    def read(self) -> DataFrame:
        return self._alerts.read()

    def _update(self, batch: MicroBatch) -> None:
        """Scan only the segments in this batch and rewrite only their state buckets."""
        buckets = self._memory.periods_of(batch.rows)
        state = self._memory.read(buckets)
        segment_ids = batch.rows.select("segment_id").distinct()
        affected, unchanged = (
            state.join(segment_ids, "segment_id", how) for how in ("semi", "anti")
        )
        with cached(
            alerts.scan_warnings(batch.rows, affected, self._cooldown_ms)
        ) as scanned:
            # Commit state last so a batch that fails between the writes retries from the old state.
            self._alerts.append(alerts.extract_alerts(scanned), batch.name)
            new_state = unchanged.unionByName(alerts.extract_state(scanned))
            self._memory.replace(new_state, batch.name, buckets)
