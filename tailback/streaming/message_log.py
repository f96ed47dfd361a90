"""Record any channel to a message log, with sequence numbers in arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tailback.scaling.ordering import with_row_numbers
from tailback.sources.stores import AppendTable
from tailback.sources.tables import MESSAGE_SCHEMA
from tailback.streaming.runner import MicroBatch, Run, start_job


class MessageLog:
    """A message log readable by ``TableChannel``, with a gapless ``seq`` starting at 1.

    Each batch name is prefixed with its offset (the number of preceding messages), so the total
    count can be recovered from the last batch alone. Only one job may write to a log at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = AppendTable(spark, path, MESSAGE_SCHEMA)
        self._last: str | None = None

    def start(self, run: Run) -> StreamingQuery:
        self._last = max(self._table.deliveries(), default=None)
        messages = run.source.arrivals(self._spark, run.start, run.progress)
        return start_job(messages, run, self._record)

    def read(self) -> DataFrame:
        return self._table.read()

    def _record(self, batch: MicroBatch) -> None:
        offset = 0
        if self._last:
            last_offset, _, last_batch_name = self._last.partition("-")
            if last_batch_name == batch.name:
                return
            offset = int(last_offset) + self._table.read(self._last).count()
        numbered = with_row_numbers(batch.rows.drop("seq"), ["position"], "seq")
        partition_name = f"{offset:020d}-{batch.name}"
        self._table.append(
            numbered.withColumn("seq", col("seq") + offset), partition_name
        )
        self._last = partition_name
