"""Test sketch estimates against exact results on inputs large enough to force approximation."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, desc, floor, lit, timestamp_seconds, when

from tailback.operators import sketches
from tailback.plans.history import approx_warned_segments
from tailback.plans.quality import approx_heavy_senders
from tailback.plans.traffic import approx_speed_quantiles
from tests.comparing import run_sql


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def rows_of(folder, sql):
    return [tuple(row.values()) for row in run_sql(folder, sql).to_pylist()]


def test_speed_quantiles_are_within_one_percent_rank_error(spark, folder):
    speeds = defaultdict(list)
    sql = """SELECT grade, epoch_ms(event_ms)::DATE::VARCHAR, v FROM segment_readings
        WHERE grade IS NOT NULL AND event_ms >= 0 AND event_ms < 1e13 AND v >= 0 AND v < 255
        ORDER BY v"""
    for grade, day, speed in rows_of(folder, sql):
        speeds[grade, day].append(speed)
        speeds[grade, "all"].append(speed)
    actual = {row[:2]: row for row in approx_speed_quantiles(spark, folder).collect()}
    assert actual.keys() == speeds.keys()
    for group, values in speeds.items():
        size = len(values)
        assert actual[group].readings == size
        for percent in sketches.SPEED_PERCENTS:
            low = math.floor((percent - 1) * size / 100)
            high = math.ceil((percent + 1) * size / 100)
            assert (
                values[max(low, 1) - 1]
                <= actual[group][f"p{percent}_speed"]
                <= values[high - 1]
            )


def test_warned_segment_estimates_are_close_to_exact_distinct_counts(spark, folder):
    sql = """SELECT make_timestamp(epoch_us(warning_time))::DATE, segment_id FROM warning_history
        WHERE warning_level IN ('severe', 'risky')"""
    warnings = rows_of(folder, sql)
    actual = approx_warned_segments(spark, folder).collect()
    assert {row.warning_date: row.warnings for row in actual} == Counter(
        day for day, _ in warnings
    )
    for row in actual:
        for estimate, days in ((row.day_segments, 1), (row.week_segments, 7)):
            start = row.warning_date - timedelta(days - 1)
            exact = len(
                {
                    segment
                    for day, segment in warnings
                    if start <= day <= row.warning_date
                }
            )
            assert estimate == pytest.approx(exact, rel=0.03)


def test_weekly_counts_merge_large_overlapping_daily_sketches(spark):
    day = floor(col("id") / 100_000)
    history_df = spark.range(900_000).select(
        (col("id") - day * 50_000).alias("segment_id"),
        timestamp_seconds(day * 86_400).alias("warning_time"),
        lit("risky").alias("warning_level"),
    )
    counts_df = sketches.warned_segment_counts(
        sketches.daily_segment_summaries(history_df)
    )
    latest = counts_df.orderBy(desc("warning_date")).first()
    assert (latest.day_segments, latest.week_segments) == pytest.approx(
        (100_000, 400_000), rel=0.03
    )


def test_heavy_senders_are_exact_at_low_cardinality(spark, folder):
    sql = """SELECT segment_id, count(*) AS n, (sum(n) OVER ())::BIGINT AS total
        FROM segment_readings WHERE segment_id IS NOT NULL
        GROUP BY segment_id QUALIFY 200 * n >= total ORDER BY segment_id"""
    assert sorted(approx_heavy_senders(spark, folder).collect()) == rows_of(folder, sql)


def test_heavy_senders_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    sender_id = when(bucket < 333, -1).when(bucket < 338, -2).when(bucket < 341, -3)
    df = spark.range(500_000).select(sender_id.otherwise(col("id")).alias("segment_id"))
    actual = {
        row.segment_id: row.estimated_rows
        for row in sketches.heavy_senders(df).collect()
    }
    assert actual == pytest.approx({-1: 166_500, -2: 2_500}, abs=500)
