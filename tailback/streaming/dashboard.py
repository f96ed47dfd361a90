"""Dashboard tables, updated incrementally with each micro-batch of accepted warnings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_millis
from pyspark.sql.streaming import StreamingQuery

from tailback.functions.times import DAY_MS, period_number
from tailback.operators import dashboard
from tailback.operators.warning_messages import REQUIRED_FORMAT, accepted_warnings
from tailback.sources.stores import VersionedTable
from tailback.streaming.runner import MicroBatch, Run, start_job

_FEED_SCHEMA = (
    "list_position int, seq bigint, level_label string, display_class string, segment_id bigint,"
    " grade string, avg_speed double, total_vehicles double, window_clock string,"
    " display_line string, level string, window_start bigint"
)
_MINUTE_SCHEMA = (
    "minute_start timestamp, minute_label string, severe bigint, risky bigint"
)


class WarningFeed:
    """The latest warnings, formatted for display."""

    def __init__(
        self, spark: SparkSession, path: str, length: int = dashboard.FEED_LENGTH
    ):
        self._table = VersionedTable(spark, path, _FEED_SCHEMA)
        self._length = length

    def update(self, batch: MicroBatch) -> None:
        existing = self._table.read().select(*dashboard.FEED_INPUT_COLUMNS)
        candidates = existing.union(batch.rows.select(*dashboard.FEED_INPUT_COLUMNS))
        self._table.replace(dashboard.build_feed(candidates, self._length), batch.name)

    def read(self) -> DataFrame:
        return self._table.read().select(*dashboard.FEED_COLUMNS)


class RecentWarnings:
    """The latest accepted warnings with their original values, for a dashboard's initial load."""

    def __init__(
        self, spark: SparkSession, path: str, length: int = dashboard.FEED_LENGTH
    ):
        fields_ddl = ", ".join(
            f"{field.column} {field.sql_type}" for field in REQUIRED_FORMAT.fields
        )
        self._table = VersionedTable(
            spark, path, f"list_position int, seq bigint, {fields_ddl}"
        )
        self._length = length

    def update(self, batch: MicroBatch) -> None:
        existing = self._table.read().drop("list_position")
        candidates = existing.union(batch.rows.select(*existing.columns))
        self._table.replace(
            dashboard.recent_warnings(candidates, self._length), batch.name
        )

    def read(self) -> DataFrame:
        return self._table.read()


class WarningTrend:
    """Warning counts per minute of receipt in ``minutes``, and the latest points in ``chart``."""

    def __init__(
        self, spark: SparkSession, path: str, max_points: int = dashboard.CHART_POINTS
    ):
        day = period_number(unix_millis("minute_start"), DAY_MS)
        self.minutes = VersionedTable(
            spark, f"{path}/minutes", _MINUTE_SCHEMA, period=day
        )
        self.chart = VersionedTable(
            spark, f"{path}/chart", f"{_MINUTE_SCHEMA}, chart_position int"
        )
        self._points = max_points

    def update(self, batch: MicroBatch) -> None:
        """Merge the batch's counts, reading and rewriting only the affected day partitions."""
        days = self.minutes.periods_of(batch.rows.select(dashboard.minute_of_receipt()))
        if not days:
            return
        new_counts = dashboard.minute_counts(batch.rows)
        merged_counts = dashboard.merge_minute_counts(
            self.minutes.read(days), new_counts
        )
        self.minutes.replace(merged_counts, batch.name, days)

        unchanged = self.chart.read().where(~self.minutes.period.isin(*days))
        candidates = unchanged.drop("chart_position").union(self.minutes.read(days))
        self.chart.replace(dashboard.chart(candidates, self._points), batch.name)

    def read(self) -> DataFrame:
        """Read all per-minute counts, with ``chart_position`` set for those on the chart."""
        return dashboard.with_chart_positions(self.minutes.read(), self.chart.read())


DashboardTable = WarningFeed | RecentWarnings | WarningTrend


def start_dashboard_job(
    spark: SparkSession, run: Run, *tables: DashboardTable
) -> StreamingQuery:
    """Update dashboard tables from the warning stream without writing history."""
    accepted = accepted_warnings(run.messages(spark))
    return start_job(accepted, run, *(table.update for table in tables))
