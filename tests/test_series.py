"""Test time-series results across time block, range partition and batch boundaries."""

from itertools import accumulate
from random import Random

import pytest

from tailback.operators import episodes, series
from tailback.plans import live_warnings, quality
from tailback.plans.catalog import get_reference_sql
from tests.builders import T0, column, reading, readings, tuples
from tests.comparing import assert_matches_sql

HOUR_MS = 3_600_000


@pytest.mark.parametrize("weight", [0.002, 0.3, series.MAX_SMOOTHING_WEIGHT])
def test_smoothing_matches_ewma_over_many_hours(spark, weight):
    rng = Random(1)
    times = list(accumulate(rng.choice([10_000] * 9 + [20_000]) for _ in range(6_000)))
    speeds = [round(rng.uniform(-5, 90), 2) for _ in times]
    speeds[300] = 9e11
    smoothed_df = series.smooth(
        readings(spark, list(map(reading, times, speeds))), weight
    )
    rows = smoothed_df.orderBy("window_start").collect()
    expected = accumulate(
        speeds, lambda acc, speed: weight * speed + (1 - weight) * acc
    )
    assert [row.smoothed for row in rows] == pytest.approx(list(expected), rel=1e-10)
    assert [row.chain_step for row in rows] == list(range(1, len(times) + 1))


def test_smoothing_preserves_constant_speed_exactly(spark):
    df = readings(
        spark, [reading(offset_ms, 33.3) for offset_ms in range(0, 2 * HOUR_MS, 10_000)]
    )
    assert set(column(series.smooth(df), "smoothed")) == {33.3}


def test_episodes_merge_across_hour_boundary_with_at_most_one_window_gap(spark):
    offsets_ms = [
        -10_000,
        10_000,
        HOUR_MS - 20_000,
        HOUR_MS,
        2 * HOUR_MS - 20_000,
        2 * HOUR_MS + 10_000,
    ]
    result_df = episodes.congestion_episodes(
        readings(spark, [reading(ms, 25) for ms in offsets_ms])
    )
    assert tuples(result_df, "episode_start", "warned_windows") == [
        (T0 - 10_000, 2),
        (T0 + HOUR_MS - 20_000, 2),
        (T0 + 2 * HOUR_MS - 20_000, 1),
        (T0 + 2 * HOUR_MS + 10_000, 1),
    ]


@pytest.mark.parametrize(
    "query", [quality.stuck_detectors, live_warnings.stream_alert_cooldown]
)
def test_scans_preserve_state_across_arrow_batches_and_partitions(
    spark, awkward_dir, query
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "40")
    assert_matches_sql(
        query(session, awkward_dir), awkward_dir, get_reference_sql(query)
    )
