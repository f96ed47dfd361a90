"""Lookup, maintenance and reporting queries for the warning history table."""

from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros, when

from tailback.jobs import history_jobs
from tailback.operators import history_reports, sketches
from tailback.operators.lead_up import summarize_lead_up
from tailback.plans.common_sql import (
    ARCHIVED_WINDOW_CTES,
    HISTORY_COLUMNS,
    VALID_TIME,
    WARNING_DATE,
)
from tailback.plans.messages import warning_log
from tailback.sources.folders import new_work_dir
from tailback.sources.history_store import BucketedHistoryTable, HistoryTable
from tailback.sources.tables import SEGMENT_READINGS, WARNING_HISTORY, write_table
from tailback.streaming.consumer import Consumer
from tailback.streaming.runner import Run

_WARNED_ROWS = f"""
counted AS (
    SELECT *, epoch_ms(window_start) AS started FROM warning_history
    WHERE warning_level IN ('severe', 'risky') AND window_start {VALID_TIME})"""


def history_by_segment(
    spark: SparkSession, data_dir: str, segment_id: int | None = None
) -> DataFrame:
    """Return one segment's warnings, oldest first, from a history table bucketed by segment.

    ``segment_id`` defaults to the lowest segment ID in the history.
    """
    history = WARNING_HISTORY.load(spark, data_dir)
    table = BucketedHistoryTable(spark, new_work_dir(spark, "history-by-segment"))
    table.rebuild(history)
    if segment_id is None:
        segment_id = history.agg(F.min("segment_id")).first()[0] or 0
    return table.list_of(segment_id)


HISTORY_BY_SEGMENT_SQL = f"""
SELECT {HISTORY_COLUMNS}, row_number() OVER (ORDER BY warning_time, warning_id) AS list_position
FROM warning_history WHERE segment_id = (SELECT min(segment_id) FROM warning_history)"""


def history_by_time(
    spark: SparkSession,
    data_dir: str,
    after: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Return the warnings in a time range from a history table partitioned by date.

    ``until`` defaults to the latest warning time, and ``after`` to 24 hours before ``until``.
    """
    history = WARNING_HISTORY.load(spark, data_dir)
    table = HistoryTable(spark, new_work_dir(spark, "history"))
    table.take_over(history)
    if until is None:
        latest_micros = history.agg(unix_micros(F.max("warning_time"))).first()[0] or 0
        until = datetime.fromtimestamp(0, UTC) + timedelta(microseconds=latest_micros)
    return table.between(after or until - timedelta(hours=24), until).drop("seq")


HISTORY_BY_TIME_SQL = f"""
SELECT {HISTORY_COLUMNS}, {WARNING_DATE} AS warning_date FROM warning_history
WHERE epoch_us(warning_time)
    > (SELECT epoch_us(max(warning_time)) - 86400000000 FROM warning_history)"""


def history_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the history from the full archive by updating, deleting and inserting warnings."""
    history_path = WARNING_HISTORY.path_in(data_dir)
    archive_path = SEGMENT_READINGS.path_in(data_dir)
    output_path = new_work_dir(spark, "merged-history")
    merged = history_jobs.backfill_history(
        spark, history_path, archive_path, output_path
    ).drop("warning_time")
    id_columns = ["warning_id", "stored_id"]
    return merged.select(*id_columns, *merged.drop(*id_columns).columns)


HISTORY_BACKFILL_MERGE_SQL = f"""WITH {ARCHIVED_WINDOW_CTES},
storable AS (
    SELECT segment_id, grade, avg_speed::DECIMAL(10, 2) AS avg_speed,
        total_vehicles::DECIMAL(10, 2) AS total_vehicles, window_start, window_end,
        level AS warning_level
    FROM segment_alarms
    WHERE length(grade) <= 20 AND abs(avg_speed) < 1e8 AND abs(total_vehicles) < 1e8),
decided AS (
    SELECT segment_id, window_start FROM storable
    UNION ALL SELECT segment_id, window_start FROM windows WHERE level = 'normal')
SELECT warning_id, warning_id AS stored_id, storable.*, 'updated' AS merge_action
FROM storable JOIN warning_history USING (segment_id, window_start)
UNION ALL
SELECT warning_id, * EXCLUDE (warning_time), 'kept'
FROM warning_history ANTI JOIN decided USING (segment_id, window_start)
UNION ALL
SELECT (SELECT greatest(max(warning_id), 0) FROM warning_history)
    + row_number() OVER (ORDER BY window_start, segment_id), NULL, *, 'inserted'
FROM storable ANTI JOIN warning_history USING (segment_id, window_start)"""


def history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated history, keeping the latest row per segment and window."""
    history_path = WARNING_HISTORY.path_in(data_dir)
    output_path = new_work_dir(spark, "compacted-history")
    return history_jobs.compact_history(spark, history_path, output_path)


HISTORY_COMPACTION_SQL = f"""
SELECT {HISTORY_COLUMNS}, count(*) OVER copy AS copies,
    make_timestamp(min(epoch_us(warning_time)) OVER copy) AS first_warning_time
FROM warning_history
WINDOW copy AS (PARTITION BY segment_id, window_start, if(window_start IS NULL, warning_id, 0))
QUALIFY row_number() OVER (copy ORDER BY warning_time DESC, warning_id DESC) = 1"""


def history_upkeep(
    spark: SparkSession,
    data_dir: str,
    inserted_at: datetime = datetime(2025, 4, 2, tzinfo=UTC),
) -> DataFrame:
    """Return the history after ingesting new warnings, backfilling from the archive and compacting.

    ``stored_id`` is the row's ID in the initial history, or null for a newly inserted row.
    """
    work_dir = new_work_dir(spark, "upkeep")
    initial_history = WARNING_HISTORY.load(spark, data_dir)
    consumer = replace(Consumer.in_folder(spark, work_dir), dashboard=())
    consumer.history.take_over(initial_history)
    stored_id = when(col("warning_id") <= consumer.history.last_id(), col("warning_id"))
    run = Run(warning_log(data_dir), f"{work_dir}/progress")
    archive_path = SEGMENT_READINGS.path_in(data_dir)
    history_jobs.run_daily_maintenance(
        spark, consumer, run, archive_path, inserted_at=inserted_at
    )
    value_columns = initial_history.drop("warning_id").columns
    return consumer.history.read().select(
        "warning_id", stored_id.alias("stored_id"), *value_columns
    )


def warning_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stored warnings by day and road grade, with subtotals and a grand total."""
    return history_reports.rollup_warnings(WARNING_HISTORY.load(spark, data_dir))


WARNING_ROLLUP_SQL = f"""
SELECT ['date_grade', 'date', 'grade', 'all'][grouping(warning_date, grade) + 1] AS scope,
    warning_date, grade, count(*) AS warnings,
    count(*) FILTER (warning_level = 'severe') AS severe,
    count(*) FILTER (warning_level = 'risky') AS risky,
    count(DISTINCT segment_id) AS segments, sum(avg_speed)::DOUBLE / count(avg_speed) AS mean_speed
FROM (SELECT *, {WARNING_DATE} AS warning_date FROM warning_history)
GROUP BY CUBE (warning_date, grade)"""


def worst_segments_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most congested segments for each day."""
    return history_reports.worst_segments(WARNING_HISTORY.load(spark, data_dir))


WORST_SEGMENTS_DAILY_SQL = f"""WITH {_WARNED_ROWS},
days AS (
    SELECT started::DATE AS window_date, segment_id,
        count(DISTINCT window_start) FILTER (warning_level = 'severe') AS severe_windows,
        count(DISTINCT window_start) AS warned_windows
    FROM counted GROUP BY ALL)
SELECT window_date, (row_number() OVER (
        PARTITION BY window_date ORDER BY severe_windows DESC, warned_windows DESC, segment_id
    ))::INT AS day_rank, segment_id, severe_windows, warned_windows
FROM days QUALIFY day_rank <= 10"""


def recurring_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find segments that are congested at the same hour on four or more weekdays."""
    return history_reports.recurring_bottlenecks(WARNING_HISTORY.load(spark, data_dir))


RECURRING_BOTTLENECKS_SQL = f"""WITH {_WARNED_ROWS},
working AS (SELECT *, started::DATE AS day FROM counted WHERE isodow(started) <= 5)
SELECT segment_id, hour(started)::INT AS hour_of_day, count(DISTINCT day) AS warned_days,
    count(DISTINCT window_start) AS warned_windows, min(day) AS first_date, max(day) AS last_date,
    count(DISTINCT day) / (SELECT count(DISTINCT day) FROM working) AS day_share
FROM working GROUP BY segment_id, hour_of_day HAVING warned_days >= 4"""


def warning_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily percentiles of the latency from window end to insertion into the history."""
    return history_reports.daily_latency_percentiles(
        WARNING_HISTORY.load(spark, data_dir)
    )


WARNING_LATENCY_SQL = f"""
WITH days AS (
    SELECT {WARNING_DATE} AS warning_date, count(*) AS n,
        list_sort(list(epoch_ms(warning_time) - window_end)) AS delays
    FROM warning_history WHERE window_end {VALID_TIME} GROUP BY ALL)
SELECT warning_date, n AS warnings, delays[(n * 50 + 99) // 100] AS p50_ms,
    delays[(n * 95 + 99) // 100] AS p95_ms, delays[(n * 99 + 99) // 100] AS p99_ms,
    delays[n] AS max_ms, len([delay FOR delay IN delays IF delay > 15000]) AS slow_warnings
FROM days"""


def warning_lead_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the segment's readings in the minute before each stored warning's window."""
    return summarize_lead_up(
        WARNING_HISTORY.load(spark, data_dir), SEGMENT_READINGS.load(spark, data_dir)
    )


WARNING_LEAD_UP_SQL = f"""
SELECT warning_id, h.segment_id, window_start, count(*) AS readings, avg(v) AS mean_speed,
    first(v ORDER BY event_ms, seq) AS first_speed, last(v ORDER BY event_ms, seq) AS last_speed
FROM warning_history h JOIN segment_readings r ON r.segment_id = h.segment_id
    AND event_ms >= window_start::HUGEINT - 60000 AND event_ms < window_start
WHERE event_ms {VALID_TIME} AND v >= 0 AND v < 255
GROUP BY ALL"""


def approx_warned_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and weekly distinct counts of warned segments from persisted sketches."""
    summaries = sketches.daily_segment_summaries(WARNING_HISTORY.load(spark, data_dir))
    stored_summaries = write_table(
        summaries, new_work_dir(spark, "warned-segment-sketches")
    )
    return sketches.warned_segment_counts(stored_summaries)
