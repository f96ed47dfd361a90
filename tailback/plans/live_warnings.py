"""Streaming jobs on warning messages, each run until it has consumed the stored message log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from tailback.plans.common_sql import ACCEPTED_CTES, VALID_TIME, json_value
from tailback.plans.messages import (
    RECENT_WARNINGS_SQL,
    VERDICTS,
    WARNING_FEED_SQL,
    WARNING_TREND_SQL,
    warning_log,
)
from tailback.sources.folders import new_work_dir
from tailback.sources.history_store import HistoryTable
from tailback.sources.stores import AppendTable
from tailback.sources.tables import ROAD_LINKS, WARNING_HISTORY
from tailback.streaming.alerts import Alerts
from tailback.streaming.approaches import ApproachMatches
from tailback.streaming.consumer import SKIPPED_SCHEMA, Consumer
from tailback.streaming.dashboard import (
    WarningFeed,
    RecentWarnings,
    WarningTrend,
    start_dashboard_job,
)
from tailback.streaming.episodes import Episodes
from tailback.streaming.runner import Run


def stream_warning_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows the consumer appends to a copy of the history, with new IDs and times."""
    work_dir, run = _new_run(spark, data_dir, "consumer")
    history_table = HistoryTable(spark, f"{work_dir}/history")
    history_table.take_over(WARNING_HISTORY.load(spark, data_dir))
    skipped_table = AppendTable(spark, f"{work_dir}/skipped", SKIPPED_SCHEMA)
    Consumer(history_table, skipped_table).start(spark, run).awaitTermination()
    return history_table.read().where(isnotnull("seq")).drop("warning_date")


# Excludes warning_id, which may have gaps.
APPENDED_HISTORY_VALUES_SQL = f"""WITH {VERDICTS}
SELECT seq, segment_id, grade, {json_value("avgSpeed", "DECIMAL(10, 2)")} AS avg_speed,
    {json_value("totalVehicles", "DECIMAL(10, 2)")} AS total_vehicles, window_start, window_end,
    level AS warning_level,
    date_trunc('second', make_timestamp(epoch_us(received_at))) AS warning_time
FROM accepted JOIN verdicts USING (seq) WHERE verdict[1] = 'stored'"""


def stream_dashboard_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the persisted feed of the 20 latest warnings, formatted for display."""
    work_dir, run = _new_run(spark, data_dir, "dashboard")
    feed = WarningFeed(spark, f"{work_dir}/feed")
    start_dashboard_job(spark, run, feed).awaitTermination()
    return feed.read()


STREAM_DASHBOARD_FEED_SQL = WARNING_FEED_SQL


def stream_recent_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the persisted list of the 20 latest accepted warnings, oldest first."""
    work_dir, run = _new_run(spark, data_dir, "dashboard")
    recent_warnings = RecentWarnings(spark, f"{work_dir}/recent")
    start_dashboard_job(spark, run, recent_warnings).awaitTermination()
    return recent_warnings.read()


STREAM_RECENT_WARNINGS_SQL = RECENT_WARNINGS_SQL


def stream_dashboard_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return persisted warning counts per arrival minute, with chart positions for the last 10."""
    work_dir, run = _new_run(spark, data_dir, "dashboard")
    trend = WarningTrend(spark, f"{work_dir}/trend")
    start_dashboard_job(spark, run, trend).awaitTermination()
    return trend.read()


STREAM_DASHBOARD_TREND_SQL = WARNING_TREND_SQL


def stream_warning_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize warnings into congestion episodes, which late warnings can extend or merge."""
    work_dir, run = _new_run(spark, data_dir, "episodes")
    episodes = Episodes(spark, work_dir)
    episodes.start(run).awaitTermination()
    return episodes.read()


STREAM_WARNING_EPISODES_SQL = f"""WITH {ACCEPTED_CTES},
marked AS (
    SELECT segment_id, window_start, bool_or(level = 'severe') AS is_severe,
        window_start - lag(window_start) OVER (PARTITION BY segment_id ORDER BY window_start) AS gap
    FROM events GROUP BY segment_id, window_start),
numbered AS (
    SELECT *,
        count(*) FILTER (gap > 20000) OVER (PARTITION BY segment_id ORDER BY window_start)
            AS episode
    FROM marked)
SELECT segment_id, min(window_start) AS episode_start, max(window_start) + 10000 AS episode_end,
    count(*) AS warned_windows, count(*) FILTER (is_severe) AS severe_windows
FROM numbered GROUP BY segment_id, episode"""


def stream_alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return operator alerts, throttled to one per minute per segment unless severity escalates."""
    work_dir, run = _new_run(spark, data_dir, "alerts")
    alerts = Alerts(spark, work_dir)
    alerts.start(run).awaitTermination()
    return alerts.read()


STREAM_ALERT_COOLDOWN_SQL = f"""WITH RECURSIVE {ACCEPTED_CTES},
numbered AS MATERIALIZED (
    SELECT seq, segment_id, level, epoch_us(received_at) AS us,
        row_number() OVER (PARTITION BY segment_id ORDER BY seq) AS place
    FROM events),
alerts AS (
    SELECT *, 'first' AS reason, 0::BIGINT AS suppressed_before FROM numbered WHERE place = 1
    UNION ALL
    SELECT w.*, if(w.us - a.us >= 60000000, 'cooled_down', 'escalated'), w.place - a.place - 1
    FROM alerts a JOIN numbered w ON w.segment_id = a.segment_id AND w.place > a.place
    WHERE w.us - a.us >= 60000000 OR (w.level = 'severe' AND a.level = 'risky')
    QUALIFY w.place = min(w.place) OVER (PARTITION BY w.segment_id))
SELECT seq, segment_id, make_timestamp(us) AS received_at, level, reason, suppressed_before
FROM alerts"""


def stream_intersection_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join intersection warnings with warnings on their inbound segments."""
    work_dir, run = _new_run(spark, data_dir, "approaches")
    approaches = ApproachMatches(spark, work_dir)
    approaches.start(run, ROAD_LINKS.load(spark, data_dir)).awaitTermination()
    return approaches.read()


STREAM_INTERSECTION_APPROACHES_SQL = f"""WITH {ACCEPTED_CTES},
crossings AS (
    SELECT {json_value("intersectionId", "BIGINT")} AS intersection_id,
        {json_value("windowStart", "BIGINT")} AS intersection_start
    FROM objects WHERE intersection_start {VALID_TIME})
SELECT DISTINCT intersection_id, intersection_start, segment_id, window_start AS segment_start,
    intersection_start - window_start AS lead_ms
FROM events JOIN road_links USING (segment_id)
JOIN crossings ON intersection_id = to_intersection_id
WHERE abs(lead_ms) <= 30000"""


def _new_run(spark: SparkSession, data_dir: str, purpose: str) -> tuple[str, Run]:
    work_dir = new_work_dir(spark, purpose)
    return work_dir, Run(warning_log(data_dir), f"{work_dir}/progress")
