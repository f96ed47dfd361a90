"""End-to-end tests for both warning jobs and their consumer."""

import json

import pytest
from pyspark.errors import StreamingQueryException

from tailback.plans import live_readings
from tailback.sources.channels import LinesChannel
from tailback.streaming.consumer import Consumer
from tailback.streaming.runner import Run
from tailback.streaming.system import run_system
from tests.builders import column, crossing_json, read_output_lines, reading_json
from tests.comparing import assert_matches_sql


def test_history_contains_all_valid_segment_warnings(spark, data_dir):
    history_df = live_readings.stream_readings_to_history(spark, data_dir)
    expected_sql = f"""
        SELECT segment_id, grade, avg_speed::DECIMAL(10, 2) AS avg_speed,
            total_vehicles::DECIMAL(10, 2) AS total_vehicles, window_start, window_end,
            level AS warning_level
        FROM ({live_readings.STREAM_SEGMENT_WARNINGS_SQL})
        WHERE length(grade) <= 20 AND abs(avg_speed) < 1e8 AND total_vehicles < 1e8"""
    assert_matches_sql(history_df.drop("warning_id"), data_dir, expected_sql)
    ids = column(history_df, "warning_id")
    assert len(set(ids)) == len(ids) and ids[0] > 0


def test_jobs_resume_from_checkpoint_and_dashboard_shows_rejected_warnings(
    spark, inbox, tmp_path
):
    warnings_channel = LinesChannel(str(tmp_path / "warnings"))
    invalid_payload = reading_json(0, 10, segment=2, grade="x" * 21)
    for payloads in (
        [
            reading_json(0, 10),
            invalid_payload,
            reading_json(15_000, 25),
            crossing_json(0),
        ],
        [reading_json(25_000), crossing_json(15_000)],
    ):
        inbox.deliver(*payloads)
        consumer = Consumer.in_folder(spark, str(tmp_path))
        run_system(spark, inbox.run, warnings_channel, consumer)

    id_fields = [
        next(iter(json.loads(line)))
        for line in read_output_lines(warnings_channel.path)
    ]
    assert id_fields == ["intersectionId", "segmentId", "segmentId", "segmentId"]
    assert column(consumer.history.read(), "warning_level", "warning_id") == [
        "severe",
        "risky",
    ]
    assert column(consumer.skipped.read(), "outcome") == ["missing_key", "too_long"]
    feed, _, trend = consumer.dashboard
    assert column(feed.read(), "segment_id", "list_position") == [1, 2, 1]
    assert sum(column(trend.read(), "severe")) == 2


def test_long_running_jobs_run_concurrently_and_all_stop_on_failure(
    spark, inbox, tmp_path
):
    class FailingDashboardView:
        def update(self, delivery):
            raise OSError("made-up outage")

    warnings_channel = LinesChannel(str(tmp_path / "warnings"))
    inbox.deliver(reading_json(0, 10), reading_json(15_000))
    consumer = Consumer(
        Consumer.in_folder(spark, str(tmp_path)).history,
        dashboard=[FailingDashboardView()],
    )
    run = Run(inbox.run.source, inbox.run.progress, interval="200 milliseconds")
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        run_system(spark, run, warnings_channel, consumer)
    assert consumer.history.read().count() == 1
    assert spark.streams.active == []
