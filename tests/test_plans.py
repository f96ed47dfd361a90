"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from tailback.operators import grading, reading_messages
from tailback.plans.catalog import all_queries
from tailback.sources.tables import READING_MESSAGES, SEGMENT_READINGS

# Maximum number of shuffles allowed for each query that builds a single lazy plan.
EXPECTED_SHUFFLES = {
    "classify_windows": 2,
    "intersection_window_stats": 1,
    "congestion_episodes": 3,
    "enrich_readings": 0,
    "flow_density_diagram": 1,
    "fill_window_gaps": 2,
    "calibrate_speed_density": 1,
    "intersection_peak_periods": 2,
    "detector_quality": 3,
    "threshold_sweep": 4,
    "window_length_sweep": 4,
    "worst_segments_daily": 3,
}


def explain_plan(df, capsys, mode="simple") -> str:
    df.explain(mode)
    return capsys.readouterr().out


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_plan_limits_shuffles_and_avoids_expensive_operators(
    spark, data_dir, capsys, name
):
    plan = explain_plan(all_queries()[name](spark, data_dir), capsys)
    assert plan.count("Exchange hashpartitioning") <= EXPECTED_SHUFFLES[name]
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python|Pandas", plan)


def test_plan_pushes_down_filters_and_hash_aggregates_before_shuffle(
    spark, data_dir, capsys
):
    warnings_df = grading.segment_warnings(SEGMENT_READINGS.load(spark, data_dir))
    first_stage = explain_plan(warnings_df, capsys).rpartition("Exchange")[2]
    assert "HashAggregate" in first_stage and "Sort" not in first_stage
    formatted_plan = explain_plan(warnings_df, capsys, "formatted")
    assert "LessThan(v,1.0E12)" in re.search("PushedFilters: .*", formatted_plan)[0]
    assert "received_at" not in re.search("ReadSchema: .*", formatted_plan)[0]


def test_filters_do_not_reparse_json(spark, data_dir, capsys):
    parsed_df = reading_messages.parse_segment_readings(
        READING_MESSAGES.load(spark, data_dir)
    )
    plan_lines = explain_plan(grading.segment_warnings(parsed_df), capsys).splitlines()
    # Every message is parsed once; only ambiguous messages get a second, more detailed parse.
    assert [line.count("from_json") for line in plan_lines if "from_json" in line] == [
        1,
        1,
    ]
    assert not any("from_json" in line for line in plan_lines if "Filter" in line)
