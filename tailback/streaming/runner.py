"""Start streaming queries and pass their micro-batches, with stable names, to handlers."""

import threading
from collections.abc import Callable, Iterable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tailback.scaling.lineage import cached
from tailback.scaling.tasks import repartition_across_cores
from tailback.session import configured
from tailback.sources.channels import Source, StartPosition
from tailback.sources.folders import Location

# By default Spark filters late rows using the previous micro-batch's watermark, so that stateful
# operators can be chained. A query with a single stateful operator can use the current watermark.
DROP_LATE_ROWS_OPTIONS = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}

# Keep state on executor disks instead of the JVM heap, and checkpoint only the changelog.
_CLUSTER_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# The default checkpoint file manager spawns several processes per file rename on a local disk.
_LOCAL_DISK_OPTIONS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}
# Start queries one at a time so that one query's session config cannot leak into another.
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Run:
    """The source, checkpoint directory and trigger of a streaming job.

    With a trigger ``interval`` such as ``"2 seconds"``, the job runs until stopped. Without one, it
    processes the available data and exits, and can resume from the same ``progress`` directory.
    """

    source: Source
    progress: str
    start: StartPosition = StartPosition.OLDEST
    interval: str | None = None

    def messages(self, spark: SparkSession) -> DataFrame:
        messages = self.source.stream(spark, self.start, self.progress)
        # Only a bounded run can know in advance that its input will stay small.
        is_small = not self.interval and self.source.is_small(spark)
        return repartition_across_cores(messages) if is_small else messages

    def part(self, name: str) -> "Run":
        """Return a copy with its own progress subdirectory, for use by one of several jobs."""
        return replace(self, progress=f"{self.progress}/{name}")


@dataclass(frozen=True)
class MicroBatch:
    """A non-empty micro-batch. Its ``name`` is stable when it is replayed after a failure."""

    rows: DataFrame
    name: str


def start_job(
    stream: DataFrame,
    run: Run,
    *handlers: Callable[[MicroBatch], None],
    options: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that computes each micro-batch once and passes it to every handler in order.

    ``options`` are Spark config overrides that apply only to this query.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query id comes from the checkpoint, so batch names are unique across jobs sharing a sink.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with cached(batch_df):
            # count() evaluates the whole batch, which state updates need even if all handlers skip it.
            if batch_df.count():
                for handler in handlers:
                    handler(MicroBatch(batch_df, f"{query_id}-{batch_id:010d}"))

    return _start_query(
        stream, stream.writeStream.foreachBatch(process_batch), run, options
    )


def start_append_job(
    stream: DataFrame, run: Run, path: str, options: Mapping[str, str] | None = None
) -> StreamingQuery:
    """Start a query that appends each row exactly once to a Parquet table with no other writers."""
    return _start_query(
        stream, stream.writeStream.format("parquet").option("path", path), run, options
    )


def await_queries(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    with ExitStack() as cleanup:
        running = []
        for query in queries:
            cleanup.callback(query.stop)
            running.append(query)
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]


def _start_query(
    stream: DataFrame,
    writer: DataStreamWriter,
    run: Run,
    options: Mapping[str, str] | None,
) -> StreamingQuery:
    spark = stream.sparkSession
    trigger = (
        {"processingTime": run.interval} if run.interval else {"availableNow": True}
    )
    with _QUERY_START_LOCK, configured(
        spark, {**_default_state_options(spark, run), **(options or {})}
    ):
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{run.progress}/checkpoint"
        )


def _default_state_options(spark: SparkSession, run: Run) -> dict[str, str]:
    """Return state store and checkpoint defaults for the config keys the session has not set."""
    sc = spark.sparkContext
    local_mode_options = {"spark.sql.shuffle.partitions": str(sc.defaultParallelism)}
    defaults = local_mode_options if sc.master.startswith("local") else _CLUSTER_OPTIONS
    if Location(spark, run.progress).is_on_local_file_system():
        defaults = defaults | _LOCAL_DISK_OPTIONS
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
