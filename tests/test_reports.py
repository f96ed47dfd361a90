"""Test reports on small inputs with hand-computed expected results."""

import pytest

from tailback.operators.lateness import warning_changes
from tailback.operators.lead_up import summarize_lead_up
from tailback.operators.series import fill_gaps
from tailback.operators.spillback import compute_spillback
from tailback.operators.traffic_reports import congestion_delay
from tailback.operators.tuning import threshold_sweep, window_length_sweep
from tests.builders import T0, make_dataframe, reading, readings, tuples


def test_threshold_sweep_counts_warnings_per_combination(spark):
    rows = [
        reading(0, 80),
        reading(10_000, 60),
        reading(0, 27, 2),
        reading(0, 10, 3, q=14_400.0),
    ]
    sweep_df = threshold_sweep(readings(spark, rows), (25, 30), (3, 5), (70, 80))
    counts = {row[:3]: row[3:] for row in sweep_df.collect()}
    assert counts[30, 5, 70] == (0, 1, 1)
    assert counts[25, 5, 70] == (0, 0, 0)
    assert counts[30, 3, 80] == (1, 2, 3)


def test_short_window_detects_speed_drop_missed_by_long_window(spark):
    sweep_df = window_length_sweep(
        readings(spark, [reading(0, 70), reading(5_000, 10)]), (5, 10)
    )
    assert tuples(sweep_df, *sweep_df.columns) == [(5, 2, 1, 0, 1), (10, 1, 0, 0, 0)]


def test_lead_up_covers_minute_before_window_start(spark):
    rows = [reading(-60_001, 99), reading(-60_000, 70), reading(-1, 40), reading(0, 5)]
    warning = {"warning_id": 7, "segment_id": 1, "window_start": T0}
    result_df = summarize_lead_up(
        make_dataframe(spark, "warning_history", [warning]), readings(spark, rows)
    )
    assert tuples(result_df, "readings", "mean_speed", "first_speed", "last_speed") == [
        (2, 55, 70, 40)
    ]


def test_late_readings_cause_missed_warnings_and_false_alarms(spark):
    on_time_rows = [reading(0, 10), reading(15_000, 60, segment=9)]
    late_rows = [reading(1_000, 90), reading(1_000, 10, segment=2)]
    result_df = warning_changes(readings(spark, on_time_rows + late_rows))
    assert tuples(
        result_df, "segment_id", "full_readings", "live_readings", "change_kind"
    ) == [
        (1, 2, 1, "false_alarm"),
        (2, 1, 0, "missed"),
    ]


def test_fill_gaps_linearly_interpolates_only_short_gaps(spark):
    rows = [reading(-10_000, 60), reading(20_000, 30), reading(100_000, 9)]
    result_df = fill_gaps(readings(spark, rows))
    assert tuples(result_df, "speed", "gap_windows") == [
        (9, 0),
        (30, 0),
        (40, 2),
        (50, 2),
        (60, 0),
    ]


def test_congestion_delay_computes_vehicle_hours_lost(spark):
    segments_df = make_dataframe(
        spark, "road_segments", [{"segment_id": 1, "grade": "gradeTwo", "v_free": 60}]
    )
    links_df = make_dataframe(spark, "road_links", [{"segment_id": 1, "length_m": 500}])
    rows = [reading(0, 10), reading(50_000, 50)]
    result_df = congestion_delay(readings(spark, rows), segments_df, links_df)
    assert result_df.first()[2:] == pytest.approx((1, 3, 0.25))


def test_spillback_includes_upstream_segment_but_not_reverse_link(spark):
    speeds = {1: [60, 10, 10, 60, 10], 2: [60, 60, 60, 10, 60], 3: [60, 60, 10, 10, 10]}
    rows = [
        reading(10_000 * window - 20_000, speed, segment)
        for segment in speeds
        for window, speed in enumerate(speeds[segment])
    ]
    endpoints = {1: (5, 6), 2: (4, 5), 3: (6, 5)}
    links = [
        {
            "segment_id": segment,
            "from_intersection_id": source,
            "to_intersection_id": target,
        }
        for segment, (source, target) in endpoints.items()
    ]
    result_df = compute_spillback(
        readings(spark, rows), make_dataframe(spark, "road_links", links)
    )
    assert tuples(result_df, *result_df.columns) == [(2, 1, 2, 1, 0.5, 20_000)]
