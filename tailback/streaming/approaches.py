"""Join streaming intersection warnings to warnings on their inbound segments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
)
from pyspark.sql.streaming import StreamingQuery

from tailback.functions.times import HOUR_MS, period_number
from tailback.operators.warning_messages import (
    intersection_warning_events,
    segment_warning_events,
)
from tailback.scaling.lineage import cached
from tailback.scaling.lookup import join_dimension
from tailback.sources.stores import AppendTable, VersionedTable
from tailback.streaming.runner import MicroBatch, Run, start_job

# segment_id is null for intersection warnings.
_WARNED_WINDOW_SCHEMA = "intersection_id bigint, segment_id bigint, window_start bigint"
_MATCH_SCHEMA = (
    "intersection_id bigint, intersection_start bigint, segment_id bigint, segment_start bigint,"
    " lead_ms bigint"
)
_PERIOD_MS = 6 * HOUR_MS


class ApproachMatches:
    """Writes warning pairs whose windows start at most ``within_ms`` apart to ``matches``.

    The ``warned`` table stores distinct intersection and segment warning windows by period, so
    arbitrarily late warnings still match and a batch reads only its own and adjacent partitions.
    """

    def __init__(self, spark: SparkSession, output_dir: str, within_ms: int = 30_000):
        if not 0 <= within_ms <= _PERIOD_MS:
            raise ValueError(f"warnings can be matched over at most {_PERIOD_MS} ms")
        period = period_number(col("window_start"), _PERIOD_MS)
        self._spark = spark
        self._warned = VersionedTable(
            spark, f"{output_dir}/warned", _WARNED_WINDOW_SCHEMA, period
        )
        self._matches = AppendTable(spark, f"{output_dir}/matches", _MATCH_SCHEMA)
        self._within_ms = within_ms

    def start(self, run: Run, links: DataFrame) -> StreamingQuery:
        messages = run.messages(self._spark)
        endpoints = links.select(
            "segment_id", col("to_intersection_id").alias("intersection_id")
        )
        inbound = join_dimension(
            segment_warning_events(messages), endpoints.dropna(), ["segment_id"]
        )
        warnings = inbound.unionByName(
            intersection_warning_events(messages), allowMissingColumns=True
        )
        warning_windows = warnings.select(
            "intersection_id", "segment_id", "window_start"
        )
        return start_job(warning_windows, run, self._update)

    def read(self) -> DataFrame:
        return self._matches.read()

    def _update(self, batch: MicroBatch) -> None:
        periods = self._warned.periods_of(batch.rows)
        existing = self._warned.read(
            {period + offset for period in periods for offset in (-1, 0, 1)}
        )
        windows = (
            batch.rows.withColumn("is_new", lit(True))
            .unionByName(existing.withColumn("is_new", lit(False)))
            .groupBy(*existing.columns)
            .agg(bool_and("is_new").alias("is_new"))
        )
        with cached(windows):
            # Commit the windows last so a retry before that commit produces the same matches.
            self._matches.append(
                _find_new_matches(windows, self._within_ms), batch.name
            )
            affected = windows.where(self._warned.period.isin(*periods))
            self._warned.replace(affected, batch.name, periods)


def _find_new_matches(windows: DataFrame, within_ms: int) -> DataFrame:
    """Find matches involving a new window. A time bucket in the join key reduces skew."""
    bucket_ms = 2 * within_ms + 1
    start = col("window_start")
    first, last = (
        period_number(start + offset, bucket_ms) for offset in (-within_ms, within_ms)
    )
    intersections = windows.where(isnull("segment_id")).select(
        "intersection_id",
        start.alias("intersection_start"),
        col("is_new").alias("is_new_intersection"),
        explode(sequence(first, last)).alias("slot"),
    )
    segments = windows.where(isnotnull("segment_id")).withColumns(
        {"segment_start": start, "slot": period_number(start, bucket_ms)}
    )
    return (
        intersections.join(segments, ["intersection_id", "slot"])
        .withColumn("lead_ms", col("intersection_start") - col("segment_start"))
        .where(
            (F.abs("lead_ms") <= within_ms)
            & (col("is_new") | col("is_new_intersection"))
        )
    )
