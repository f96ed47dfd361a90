"""Tests for the streaming jobs on raw readings, with restarts between input batches."""

import json
import time
from dataclasses import replace
from functools import partial
from itertools import product
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from tailback import Settings, Windowing
from tailback.config import DEFAULT_SETTINGS
from tailback.functions import formats
from tailback.models.linear import LinearModel
from tailback.operators.grading import segment_warnings
from tailback.operators.reading_messages import parse_segment_readings
from tailback.sources.channels import LinesChannel, StartPosition
from tailback.streaming import monitors
from tailback.streaming.archive import Archive
from tailback.streaming.deduplicated import DeduplicatedWindows
from tailback.streaming.forecast import SpeedForecasts
from tailback.streaming.runner import start_append_job
from tailback.streaming.status import SegmentStatus
from tailback.streaming.warning_jobs import (
    segment_readings,
    start_intersection_job,
    start_segment_job,
)
from tests.builders import (
    T0,
    column,
    crossing_json,
    make_dataframe,
    read_output_lines,
    reading_json,
    tuples,
)
from tests.comparing import assert_dataframes_equal


@pytest.fixture
def output(spark, tmp_path):
    return LinesChannel(str(tmp_path / "warnings")).create(spark)


class FailingSink:
    def publish(self, payloads, delivery):
        raise OSError("made-up outage")


def heartbeat_reading(offset_ms: int) -> str:
    """Build a zero-flow reading on an unrelated segment, used only to advance the watermark."""
    return reading_json(offset_ms, segment=99, q=0)


def read_published_warnings(spark, channel) -> list[tuple]:
    warnings = [json.loads(line) for line in read_output_lines(channel.path)]
    return sorted(
        (warning["windowStart"] - T0, warning["avgSpeed"]) for warning in warnings
    )


def run_append_job(spark, inbox, tmp_path, transform, *payloads, options=None):
    inbox.deliver(*payloads)
    stream_df = transform(segment_readings(spark, inbox.run))
    table_path = str(tmp_path / "table")
    start_append_job(stream_df, inbox.run, table_path, options).awaitTermination()
    return spark.read.schema(stream_df.schema).parquet(table_path)


def test_window_accepts_readings_until_global_watermark_closes_it(spark, inbox, output):
    def run_batch(*payloads):
        inbox.deliver(*payloads)
        start_segment_job(spark, inbox.run, [output]).awaitTermination()
        return read_published_warnings(spark, output)

    non_closing_payloads = [
        heartbeat_reading(14_999),
        reading_json(99_000, v=None),
        crossing_json(99_000),
        "{cut",
    ]
    assert run_batch(reading_json(1_000, 10), *non_closing_payloads) == []
    assert run_batch(reading_json(2_000, 20), heartbeat_reading(15_000)) == [(0, 15)]
    late_payloads = [reading_json(3_000, 200), reading_json(3_000, 10, segment=2)]
    assert run_batch(
        *late_payloads, reading_json(10_000, 40), heartbeat_reading(25_000)
    ) == [(0, 15)]


@pytest.mark.parametrize(
    "start, message",
    [(start_segment_job, reading_json), (start_intersection_job, crossing_json)],
)
def test_late_readings_are_dropped_within_one_run(spark, inbox, output, start, message):
    inbox.deliver(message(0, 10), message(15_000, 60))
    time.sleep(0.01)
    inbox.deliver(message(1_000, 200), message(-10_000, 5), message(16_000, 60))
    rate_limited_source = replace(inbox.run.source, options={"maxFilesPerTrigger": "1"})
    start(
        spark, replace(inbox.run, source=rate_limited_source), [output]
    ).awaitTermination()
    assert read_published_warnings(spark, output) == [(0, 10)]


@pytest.mark.parametrize(
    "monitor",
    [SegmentStatus, DeduplicatedWindows, partial(SpeedForecasts, model=LinearModel())],
)
def test_monitors_drop_late_readings_within_one_run(spark, inbox, tmp_path, monitor):
    inbox.deliver(reading_json(0, 10), heartbeat_reading(15_000))
    time.sleep(0.01)
    inbox.deliver(
        reading_json(1_000, 200),
        reading_json(2_000, 5, segment=2),
        heartbeat_reading(16_000),
    )
    rate_limited_source = replace(inbox.run.source, options={"maxFilesPerTrigger": "1"})
    table = monitor(spark, str(tmp_path / "table"))
    table.start(replace(inbox.run, source=rate_limited_source)).awaitTermination()
    assert tuples(table.read(), "segment_id", "avg_speed") == [(1, 10)]


def test_prev_speed_state_recovers_after_sink_failure(spark, inbox, output):
    inbox.deliver(reading_json(0, 80), heartbeat_reading(15_000))
    start_segment_job(spark, inbox.run, [output]).awaitTermination()
    inbox.deliver(reading_json(20_000, 50), heartbeat_reading(35_000))
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        start_segment_job(spark, inbox.run, [FailingSink(), output]).awaitTermination()
    start_segment_job(spark, inbox.run, [output]).awaitTermination()
    assert read_published_warnings(spark, output) == [(20_000, 50)]


def test_stream_matches_batch_for_out_of_order_readings_within_watermark(
    spark, inbox, output
):
    rng = Random(4)
    speeds = {
        key: rng.choice([15, 28, 40, 70, None]) for key in product(range(6), range(12))
    }
    arrivals = [
        (
            offset_ms + rng.randrange(5_000),
            reading_json(offset_ms, speed + rng.random(), segment, q=4_500),
        )
        for (segment, window), speed in speeds.items()
        for offset_ms in range(window * 10_000, (window + 1) * 10_000, 2_000)
        if speed
    ]
    payloads = [payload for _, payload in sorted(arrivals)] + [heartbeat_reading(10**6)]
    for batch_start in range(0, len(payloads), 110):
        inbox.deliver(*payloads[batch_start : batch_start + 110])
        query = start_segment_job(spark, inbox.run, [output])
        query.awaitTermination()
    published_df = formats.SEGMENT_WARNING.read_back(spark, output.path).drop(
        "emitted_at"
    )
    assert_dataframes_equal(
        published_df,
        segment_warnings(parse_segment_readings(inbox.run.source.read(spark))),
    )
    assert published_df.where("avg_speed > 30").count() > 0
    # Only the last reading's open window remains in the state store.
    assert sum(state.numRowsTotal for state in query.lastProgress.stateOperators) == 1


def test_output_is_exactly_once_after_failure_between_sinks(
    spark, inbox, output, tmp_path
):
    log_sink = LinesChannel(str(tmp_path / "log"))
    inbox.deliver(crossing_json(0), crossing_json(15_000))
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        start_intersection_job(
            spark, inbox.run, [output, FailingSink(), log_sink]
        ).awaitTermination()
    assert read_published_warnings(spark, output) == [(0, 10)]

    inbox.deliver(crossing_json(25_000))
    start_intersection_job(spark, inbox.run, [output, log_sink]).awaitTermination()
    assert (
        read_published_warnings(spark, output)
        == read_published_warnings(spark, log_sink)
        == [(0, 10), (10_000, 10)]
    )


def test_newest_start_position_skips_backlog_only_on_first_run(spark, inbox, output):
    run_config = replace(inbox.run, start=StartPosition.NEWEST)
    inbox.deliver(crossing_json(0), crossing_json(15_000))
    start_intersection_job(spark, run_config, [output]).awaitTermination()
    inbox.deliver(crossing_json(20_000), "", crossing_json(35_000))
    query = start_intersection_job(spark, run_config, [output])
    query.awaitTermination()
    assert read_published_warnings(spark, output) == [(20_000, 10)]
    assert query.recentProgress[0].observedMetrics["valid_readings"]["rows"] == 2


@pytest.mark.parametrize(
    "expiry_ms, warned", [(300, [20_000]), (600_000, [10_000, 20_000])]
)
def test_prev_speed_expires_after_processing_time_ttl(
    spark, inbox, output, expiry_ms, warned
):
    settings = Settings(window=Windowing(wall_clock_expiry_ms=expiry_ms))
    inbox.deliver(reading_json(0, 120), reading_json(15_000, 70))
    start_segment_job(spark, inbox.run, [output], settings).awaitTermination()
    time.sleep(0.3)
    inbox.deliver(reading_json(20_000, 40), heartbeat_reading(35_000))
    start_segment_job(spark, inbox.run, [output], settings).awaitTermination()
    assert [start for start, _ in read_published_warnings(spark, output)] == warned


def test_segment_status_updates_on_window_close_and_expires(spark, inbox, tmp_path):
    def run_batch(*payloads):
        inbox.deliver(*payloads)
        status = SegmentStatus(spark, str(tmp_path / "status"), DEFAULT_SETTINGS)
        status.start(inbox.run).awaitTermination()
        return tuples(
            status.read().where("segment_id < 99"), "segment_id", "prev_speed", "level"
        )

    first_batch = [
        reading_json(0, 60),
        reading_json(0, 10, segment=2),
        heartbeat_reading(15_000),
    ]
    assert run_batch(*first_batch) == [(1, None, "normal"), (2, None, "severe")]
    assert run_batch(reading_json(20_000, 40), heartbeat_reading(44_999)) == [
        (1, 60, "risky"),
        (2, None, "severe"),
    ]
    assert run_batch(reading_json(45_000, segment=2)) == [(1, 60, "risky")]


def test_deduplicates_readings_across_restarts(spark, inbox, tmp_path):
    def run_batch(*payloads):
        inbox.deliver(*payloads)
        windows = DeduplicatedWindows(spark, str(tmp_path / "table"))
        windows.start(inbox.run).awaitTermination()
        return tuples(windows.read(), "segment_id", "readings", "avg_speed")

    assert run_batch(reading_json(0, 0.0), heartbeat_reading(14_000)) == []
    duplicates = [reading_json(0, 0, note="resent"), reading_json(0, -0.0)]
    assert run_batch(*duplicates, reading_json(0, 30), heartbeat_reading(15_000)) == [
        (1, 2, 15)
    ]


def test_inactivity_is_reported_once_without_new_readings_from_segment(
    spark, inbox, tmp_path
):
    def run_batch(*payloads):
        options = monitors.SILENCE_OPTIONS
        result_df = run_append_job(
            spark, inbox, tmp_path, monitors.silences, *payloads, options=options
        )
        return tuples(
            result_df.where("segment_id = 1"), "first_ms", "last_ms", "readings"
        )

    assert run_batch(reading_json(0)) == []
    assert run_batch(reading_json(30_000), heartbeat_reading(64_999)) == []
    assert run_batch(heartbeat_reading(65_000)) == [(T0, T0 + 30_000, 2)]


def test_grade_speeds_span_batches_and_watermark_ignores_unregistered_segments(
    spark, inbox, tmp_path
):
    segments_df = make_dataframe(
        spark, "road_segments", [{"segment_id": 1, "grade": "a", "v_free": 80}]
    )

    def run_batch(*payloads):
        def transform(readings_df):
            return monitors.grade_speeds(readings_df, segments_df)

        result_df = run_append_job(spark, inbox, tmp_path, transform, *payloads)
        return tuples(result_df, "span_start", "readings", "speed_ratio")

    assert run_batch(reading_json(0, 20), heartbeat_reading(10**6)) == []
    assert run_batch(reading_json(1, 60), reading_json(15_000)) == [
        (T0 - 50_000, 2, 0.5)
    ]


def test_archive_writes_each_message_exactly_once_across_restarts(
    spark, inbox, tmp_path
):
    dual_schema_payload = json.dumps(
        json.loads(reading_json(0)) | json.loads(crossing_json(0))
    )
    for payloads in (
        [reading_json(99_000), None],
        [reading_json(0), dual_schema_payload, "{}"],
    ):
        inbox.deliver(*payloads)
        archive = Archive(spark, str(tmp_path / "archive"))
        archive.start(inbox.run).awaitTermination()
    assert column(archive.segment.read(), "seq") == [1, 3, 4]
    assert column(archive.intersection.read(), "seq") == [4]
    assert column(archive.quarantine.read(), "reason", "seq") == [
        "blank",
        "missing_key",
    ]
