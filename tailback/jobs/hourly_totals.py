"""Hourly traffic totals per segment, loaded incrementally by ingestion date."""

from collections.abc import Collection
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set

from tailback.functions.times import DAY_MS, period_number
from tailback.operators import hourly
from tailback.scaling.lineage import cached
from tailback.sources.stores import VersionedTable
from tailback.sources.tables import SEGMENT_READINGS


class HourlyTotalsTable:
    """Hourly totals partitioned by event date. A load rewrites only the affected partitions."""

    def __init__(self, spark: SparkSession, path: str):
        event_day = period_number(col("hour_start"), DAY_MS)
        self._table = VersionedTable(spark, path, hourly.SCHEMA, period=event_day)

    def load(self, readings: DataFrame) -> None:
        """Load readings one UTC ingestion date at a time, oldest first.

        Pass all readings received so far for each date. They replace that date's previous
        contribution, so a date can be reloaded as data arrives. Unchanged input writes nothing.
        """
        with cached(hourly.contributions_by_date(readings)) as contributions:
            stored = hourly.explode_contributions(
                self._table.read(self._table.periods_of(contributions))
            )
            changed = contributions.join(stored, contributions.columns, "left_anti")
            affected_days = changed.groupBy("received_on").agg(
                collect_set(self._table.period)
            )
            for received_on, event_days in sorted(affected_days.collect()):
                self._merge(
                    contributions.where(col("received_on") == received_on), event_days
                )

    def read(self) -> DataFrame:
        return hourly.build_report(self._table.read())

    def _merge(self, contributions: DataFrame, event_days: Collection[int]) -> None:
        updates = contributions.where(self._table.period.isin(*event_days))
        self._table.replace(
            hourly.upsert_contributions(self._table.read(event_days), updates),
            periods=event_days,
        )


def load_archive(
    spark: SparkSession, archive_path: str, output_path: str, since: date | None = None
) -> DataFrame:
    """Update the totals from an archive, optionally only for ingestion dates from ``since`` on."""
    readings = SEGMENT_READINGS.read(spark, archive_path)
    totals = HourlyTotalsTable(spark, output_path)
    if since:
        readings = readings.where(
            col("received_at") >= datetime.combine(since, time(), UTC)
        )
    totals.load(readings)
    return totals.read()
