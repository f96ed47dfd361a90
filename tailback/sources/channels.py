"""JSON message channels backed by a Parquet log, a JSON Lines directory or a Kafka topic.

Every channel is read as ``seq``, ``received_at`` and ``payload``, in batch or streaming mode, and
is written from a single ``payload`` column. Its ``options`` are passed to Spark's streaming source,
for example ``maxFilesPerTrigger`` or ``maxOffsetsPerTrigger`` to limit the micro-batch size.

If a source has no ``seq``, it is derived from the arrival time in milliseconds and a tiebreaker.
It must fit in 64 bits. The ``position`` column from ``arrivals`` has no such limit, and
``MessageLog`` uses it to assign sequence numbers.
"""

import time
from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import StrEnum
from typing import Protocol

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    shiftleft,
    struct,
    unix_millis,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from tailback.scaling.lookup import join_dimension
from tailback.scaling.ordering import ROW_BITS, row_index_in_partition, with_row_numbers
from tailback.scaling.runs import with_index_in_run
from tailback.scaling.tasks import has_too_few_row_groups, repartition_across_cores
from tailback.sources.folders import Location
from tailback.sources.stores import drafting
from tailback.sources.tables import MESSAGE_SCHEMA, overwrite_output

# With this many tiebreaker bits, a signed seq covers timestamps from 1961 to 2100.
_POSITION_BITS = 22
_MIDPOINT_MS = 1_920_000_000_000
_OFFSET_BITS = 14

Reader = DataFrameReader | DataStreamReader


class StartPosition(StrEnum):
    """Where a job starts reading when it has no checkpoint."""

    OLDEST = "oldest"
    NEWEST = "newest"


class Source(Protocol):
    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages as a batch DataFrame."""

    def stream(
        self, spark: SparkSession, start: StartPosition, checkpoint_dir: str
    ) -> DataFrame:
        """Read messages as a stream. ``checkpoint_dir`` belongs to the consuming job."""
        return self.arrivals(spark, start, checkpoint_dir).drop("position")

    def arrivals(
        self, spark: SparkSession, start: StartPosition, checkpoint_dir: str
    ) -> DataFrame:
        """Return the stream with a ``position`` column that sorts in exact arrival order."""

    def is_small(self, spark: SparkSession) -> bool:
        """Return whether reading the channel's current contents would leave cores idle."""
        return False


class Sink(Protocol):
    def publish(self, payloads: DataFrame, batch_id: str) -> None:
        """Publish one batch of messages."""


@dataclass(frozen=True)
class TableChannel(Source):
    """A Parquet file or directory of messages stored with their envelope columns."""

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        messages = self._load(spark.read)
        return repartition_across_cores(messages) if self.is_small(spark) else messages

    def arrivals(
        self, spark: SparkSession, start: StartPosition, checkpoint_dir: str
    ) -> DataFrame:
        messages = self._load(spark.readStream.options(**self.options))
        if start == StartPosition.NEWEST:
            messages = _skip_initial_backlog(
                messages, self._load(spark.read), col("seq"), checkpoint_dir
            )
        return messages.withColumn("position", col("seq"))

    def is_small(self, spark: SparkSession) -> bool:
        return has_too_few_row_groups(spark, self.path)

    def _load(self, reader: Reader) -> DataFrame:
        typed_reader = reader.schema(MESSAGE_SCHEMA)
        return typed_reader.parquet(self.path, recursiveFileLookup=True)


@dataclass(frozen=True)
class LinesChannel(Source):
    """A directory of JSON Lines files, with the file modification time as ``received_at``.

    ``seq`` is ordered by modification time, then by line. Batch reads order files from the same
    millisecond by name. Streaming reads interleave their lines, so ``publish`` gives every file a
    distinct timestamp.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        split_keys = ["file_modification_time", "file_path", "file_block_start"]
        lines = self._lines(spark.read).select(
            "payload", *(f"_metadata.{name}" for name in split_keys)
        )
        splits = with_row_numbers(
            lines.select(*split_keys).distinct(), split_keys, "split"
        )
        numbered = join_dimension(
            lines.withColumn("line", row_index_in_partition()), splits, split_keys
        )
        return numbered.select(
            (shiftleft("split", ROW_BITS) + col("line")).alias("seq"),
            col("file_modification_time").alias("received_at"),
            "payload",
        )

    def arrivals(
        self, spark: SparkSession, start: StartPosition, checkpoint_dir: str
    ) -> DataFrame:
        self.create(spark)
        lines = self._with_origin(spark.readStream.options(**self.options))
        if start == StartPosition.NEWEST:
            modified_ms = unix_millis("received_at")
            lines = _skip_initial_backlog(
                lines, self._with_origin(spark.read), modified_ms, checkpoint_dir
            )
        numbered = with_index_in_run(lines, "split", "line")
        # A split has fewer lines than bytes, so this increases monotonically across the file.
        tiebreaker = col("first_byte") + col("line")
        position = struct("received_at", "file", tiebreaker.alias("place")).alias(
            "position"
        )
        seq = _seq(col("received_at"), tiebreaker)
        return numbered.select(seq, "received_at", "payload", position)

    def create(self, spark: SparkSession) -> "LinesChannel":
        """Create the directory so it can be read before anything is published."""
        Location(spark, self.path).make_folder()
        return self

    def publish(self, payloads: DataFrame, batch_id: str) -> None:
        """Write a batch exactly once, spacing file timestamps so ``seq`` ranges do not overlap."""
        root = Location(payloads.sparkSession, self.path)
        name = f"delivery={batch_id}"
        if (root / name).exists():
            return
        with drafting(root, name) as staging:
            payloads.write.text(staging.path)
            epoch_ms = time.time_ns() // 1_000_000
            for file in (
                staging / entry
                for entry in staging.names()
                if entry.startswith("part-")
            ):
                file.set_time(epoch_ms)
                epoch_ms += 1 + (file.files_and_bytes()[1] >> _POSITION_BITS)
            time.sleep(max(epoch_ms / 1000 - time.time(), 0))

    def replace(self, payloads: DataFrame) -> None:
        """Overwrite the output of a previous batch run with these messages."""
        overwrite_output(payloads, self.path, "text")

    def _lines(self, reader: Reader) -> DataFrame:
        return reader.schema("payload string").text(self.path, recursiveFileLookup=True)

    def _with_origin(self, reader: Reader) -> DataFrame:
        file = col("_metadata.file_path")
        first_byte = col("_metadata.file_block_start")
        return self._lines(reader).select(
            col("_metadata.file_modification_time").alias("received_at"),
            "payload",
            file.alias("file"),
            first_byte.alias("first_byte"),
            xxhash64(file, first_byte).alias("split"),
        )


@dataclass(frozen=True)
class KafkaChannel(Source):
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    Records are ordered by timestamp, partition and offset. ``seq`` keeps the low 8 bits of the
    partition and the low 14 bits of the offset, which only matters within a millisecond. Spark's
    Kafka writes are at-least-once, so a batch replayed after a crash is sent again.
    """

    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._load(spark.read).drop("position")

    def arrivals(
        self, spark: SparkSession, start: StartPosition, checkpoint_dir: str
    ) -> DataFrame:
        offsets = "latest" if start == StartPosition.NEWEST else "earliest"
        return self._load(spark.readStream.option("startingOffsets", offsets))

    def publish(self, payloads: DataFrame, batch_id: str) -> None:
        records = payloads.select(col("payload").alias("value"))
        records.write.save(
            format="kafka", mode="append", topic=self.topic, **self._connection()
        )

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _load(self, reader: Reader) -> DataFrame:
        records = reader.load(
            format="kafka", subscribe=self.topic, **self._connection()
        )
        return kafka_records_to_messages(records)


@dataclass(frozen=True)
class ConsoleChannel:
    """A sink that prints the first ``most`` messages of each batch to the driver's stdout."""

    most: int = 1000

    def publish(self, payloads: DataFrame, batch_id: str) -> None:
        preview = payloads.take(self.most)
        for message in preview:
            print(message.payload, flush=True)
        if len(preview) == self.most and (num_omitted := payloads.count() - self.most):
            print(f"... and {num_omitted} more in delivery {batch_id}", flush=True)


def kafka_records_to_messages(records: DataFrame) -> DataFrame:
    """Map ``timestamp``, ``partition``, ``offset`` and ``value`` to the ``arrivals`` schema."""
    partition = pmod("partition", lit(2 ** (_POSITION_BITS - _OFFSET_BITS)))
    tiebreaker = shiftleft(partition, _OFFSET_BITS) + pmod(
        "offset", lit(2**_OFFSET_BITS)
    )
    return records.select(
        _seq(col("timestamp"), tiebreaker),
        col("timestamp").alias("received_at"),
        col("value").cast("string").alias("payload"),
        struct("timestamp", "partition", "offset").alias("position"),
    )


def _seq(received_at: Column, tiebreaker: Column) -> Column:
    return (
        shiftleft(unix_millis(received_at) - _MIDPOINT_MS, _POSITION_BITS) + tiebreaker
    ).alias("seq")


def _skip_initial_backlog(
    messages: DataFrame, backlog: DataFrame, order_col: Column, checkpoint_dir: str
) -> DataFrame:
    """Skip messages that predate the job's first start, persisting the cutoff for restarts."""
    cutoff_file = Location(messages.sparkSession, checkpoint_dir) / "started_after"
    if not cutoff_file.exists():
        max_value = backlog.agg(F.max(order_col)).first()[0]
        cutoff_file.create_text("" if max_value is None else str(max_value))
    cutoff = cutoff_file.read_text()
    return messages.where(order_col > int(cutoff)) if cutoff else messages
