"""Tests for segment and intersection rule boundaries and the previous-window lookup."""

import math

import pytest

from tailback import IntersectionThresholds, SegmentThresholds, Settings, Windowing
from tailback.operators import grading
from tests.builders import T0, column, make_dataframe, reading, readings, tuples

# (average speed, vehicle count, previous speed, expected level, expected rule)
RULE_CASES = [
    (19.99, 5.01, None, "severe", "low_speed"),
    (19.99, 5, None, "normal", None),
    (20, 5.01, None, "risky", "slow"),
    (29.99, 10.01, None, "severe", "high_volume"),
    (29.99, 10, None, "risky", "slow"),
    (30, 20, None, "normal", None),
    (34.99, 6, 50, "risky", "speed_drop"),
    (35, 6, 50, "normal", None),
    (30, 5, 50, "normal", None),
    (30, 6, 42.85, "normal", None),
    (30, 6, 42.86, "risky", "speed_drop"),
    (50, 6, 80, "risky", "speed_drop"),
    (25, 11, 60, "severe", "high_volume"),
    (46, 6, None, "normal", None),
]


def test_segment_rule_boundaries(spark):
    rows = []
    for segment, (speed, vehicles, prev_speed, _, _) in enumerate(RULE_CASES):
        rows.append(reading(0, speed, segment, q=round(vehicles * 3600, 2)))
        if prev_speed:
            rows.append(reading(-10_000, prev_speed, segment))
    classified_df = grading.classify_windows(readings(spark, rows)).where(
        f"window_start = {T0}"
    )
    expected = [(segment, *case[3:]) for segment, case in enumerate(RULE_CASES)]
    assert tuples(classified_df, "segment_id", "level", "rule_name") == expected


def test_prev_speed_carries_over_at_most_one_empty_window(spark):
    speeds = {0: 60, 1: 40, 2: 60, 4: 40, 5: 60, 8: 40, 9: 25, 10: 10}
    # Offset the windows so that the allowed gap crosses an hourly partition boundary.
    rows = [reading((window - 3) * 10_000, speed) for window, speed in speeds.items()]
    classified_df = grading.classify_windows(readings(spark, rows))
    assert column(classified_df, "prev_speed", "window_start") == [
        None,
        60,
        40,
        60,
        40,
        None,
        40,
        25,
    ]
    assert column(classified_df, "level", "window_start") == (
        "normal risky normal risky normal normal risky severe".split()
    )


def test_rules_use_exact_values_and_warnings_are_rounded(spark):
    # The floating-point sum of these three speeds is just under 60.
    at_speed_threshold = [
        reading(offset_ms, v, 1, q=7_200.0)
        for offset_ms, v in enumerate([19.9, 20.2, 19.9])
    ]
    above_volume_threshold = [reading(0, 2.675, 2, q=18_000.000001)]
    negative_tie = [reading(0, -0.125, 3)]
    assert 19.9 + 20.2 + 19.9 < 60
    warnings_df = grading.segment_warnings(
        readings(spark, at_speed_threshold + above_volume_threshold + negative_tie)
    )
    assert tuples(
        warnings_df, "segment_id", "avg_speed", "total_vehicles", "level"
    ) == [
        (1, 20.0, 6.0, "risky"),
        (2, 2.68, 5.0, "severe"),
        (3, -0.12, 6.0, "severe"),
    ]


def test_grade_uses_first_valid_reading_in_arrival_order(spark):
    rows = [
        reading(1, math.nan, grade="invalid"),
        reading(9_999, 10, grade=" second in time"),
        reading(0, 10, grade="first in time"),
    ]
    assert column(grading.segment_warnings(readings(spark, rows)), "grade") == [
        " second in time"
    ]


def test_sums_large_values_without_overflow(spark):
    rows = [
        reading(offset_ms, 999_999_999_999.5, q=-999_999_999_999.5)
        for offset_ms in range(100)
    ]
    result = grading.classify_windows(readings(spark, rows)).first()
    assert result.avg_speed == pytest.approx(999_999_999_999.5, rel=1e-15)
    assert result.total_vehicles == pytest.approx(-99_999_999_999_950 / 3600, rel=1e-15)


def test_settings_override_thresholds_and_window_length(spark):
    readings_df = readings(spark, [reading(0, 40), reading(25_000, 41)])
    settings = Settings(
        SegmentThresholds(slow_speed=40.51), window=Windowing(length_ms=30_000)
    )
    assert grading.segment_warnings(readings_df).count() == 0
    assert tuples(
        grading.segment_warnings(readings_df, settings),
        "window_end",
        "avg_speed",
        "level",
    ) == [(T0 + 30_000, 40.5, "severe")]


def test_intersection_rule_boundaries(spark):
    cases = [(19.99, 11), (20.0, 11), (19.99, 10)]
    rows = [
        {
            "intersection_id": intersection_id,
            "avg_speed": speed,
            "vehicle_count": vehicles,
            "event_ms": T0,
        }
        for intersection_id, (speed, vehicles) in enumerate(cases)
    ]
    readings_df = make_dataframe(spark, "intersection_readings", rows)
    assert column(grading.intersection_warnings(readings_df), "intersection_id") == [0]
    settings = Settings(intersection=IntersectionThresholds(min_vehicles=9))
    assert column(
        grading.intersection_warnings(readings_df, settings), "intersection_id"
    ) == [0, 2]


def test_windowing_rejects_zero_length():
    with pytest.raises(ValueError):
        Windowing(length_ms=0)
