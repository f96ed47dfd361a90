"""Hourly traffic totals per segment, stored as exact sums to support incremental loads.

A *contribution* is the partial aggregate for one segment, hour and receipt date. Each stored row
keeps its contributions in ``shares`` alongside the totals, so a contribution can be replaced when
more readings arrive for its date.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    unix_millis,
)

from tailback.functions.exact import MICROS_PER_UNIT, INTEGER_DECIMAL_TYPE, to_micros
from tailback.functions.rules import mean_speed, total_vehicles
from tailback.functions.times import HOUR_MS, period_start, utc_date
from tailback.functions.validity import valid_segment_reading

_HOUR_KEY = ["segment_id", "hour_start"]
_SUM_COLUMNS = ("readings", "speed_sum", "flow_sum")
_TOTALS_SCHEMA = f"readings bigint, speed_sum {INTEGER_DECIMAL_TYPE}, flow_sum {INTEGER_DECIMAL_TYPE}, min_speed double"
SCHEMA = (
    f"segment_id bigint, hour_start bigint, {_TOTALS_SCHEMA},"
    f" shares array<struct<received_on date, {_TOTALS_SCHEMA}>>"
)


def contributions_by_date(readings: DataFrame) -> DataFrame:
    """Aggregate readings by segment, event-time hour and UTC receipt date."""
    hour = period_start(col("event_ms"), HOUR_MS).alias("hour_start")
    received_on = utc_date(unix_millis("received_at")).alias("received_on")
    grouped = readings.where(valid_segment_reading()).groupBy(
        "segment_id", hour, received_on
    )
    return grouped.agg(
        count("*").alias("readings"),
        F.sum(to_micros(col("v")).cast(INTEGER_DECIMAL_TYPE)).alias("speed_sum"),
        F.sum(to_micros(col("q")).cast(INTEGER_DECIMAL_TYPE)).alias("flow_sum"),
        (to_micros(F.min("v")) / MICROS_PER_UNIT).alias("min_speed"),
    )


def explode_contributions(stored: DataFrame) -> DataFrame:
    return stored.select(*_HOUR_KEY, inline("shares"))


def upsert_contributions(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert contributions by segment, hour and receipt date, and recompute the hourly totals."""
    combined = updates.withColumn("is_new", lit(True)).unionByName(
        explode_contributions(stored).withColumn("is_new", lit(False))
    )
    contribution = max_by(
        struct("received_on", *_SUM_COLUMNS, "min_speed"), "is_new"
    ).alias("share")
    return (
        combined.repartition(*_HOUR_KEY)
        .groupBy(*_HOUR_KEY, "received_on")
        .agg(contribution)
        .groupBy(*_HOUR_KEY)
        .agg(
            *(F.sum(f"share.{name}").alias(name) for name in _SUM_COLUMNS),
            F.min("share.min_speed").alias("min_speed"),
            sort_array(collect_list("share")).alias("shares"),
        )
    )


def build_report(totals: DataFrame) -> DataFrame:
    """Derive hourly speeds and vehicle totals from the stored sums."""
    return totals.select(
        *_HOUR_KEY,
        "readings",
        mean_speed().unrounded().alias("avg_speed"),
        "min_speed",
        total_vehicles().unrounded().alias("total_vehicles"),
        size("shares").cast("long").alias("loads"),
    )
