"""Tests for the JSON Lines directory, Kafka and console channels."""

import os
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameWriter

from tailback.session import configured
from tailback.sources.channels import (
    ConsoleChannel,
    KafkaChannel,
    LinesChannel,
    StartPosition,
    TableChannel,
)
from tailback.streaming.alerts import Alerts
from tailback.streaming.dashboard import WarningFeed, start_dashboard_job
from tailback.streaming.message_log import MessageLog
from tailback.streaming.runner import Run
from tests.builders import column, read_output_lines, messages, tuples, warning_json


def test_lines_are_ordered_by_file_mtime_then_line_number(spark, tmp_path):
    expected = []
    for file_index, name in enumerate(["z", "a", "m"]):
        lines = [
            f"{name} {line_number}" for line_number in range(300 * (file_index + 1))
        ]
        (tmp_path / name).write_text("\n".join(lines))
        os.utime(tmp_path / name, (file_index + 1, file_index + 1))
        expected += lines
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        log_df = LinesChannel(str(tmp_path)).read(spark)
        assert column(log_df, "payload", "seq") == expected
        assert log_df.select("seq").distinct().count() == len(expected)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_publishing_lines_is_idempotent_and_preserves_order(spark, tmp_path):
    channel = LinesChannel(str(tmp_path))
    payloads_df = spark.range(16, numPartitions=16).selectExpr("string(id) AS payload")
    for delivery_id in ("first", "first", "a second"):
        channel.publish(payloads_df, delivery_id)
    assert (
        column(channel.read(spark), "payload", "received_at")
        == [*map(str, range(16))] * 2
    )


def test_lines_stream_order_matches_message_log(spark, inbox, tmp_path):
    payloads = [
        warning_json(-10_000 * i, ["risky", "severe"][i == 9]) for i in range(25)
    ]
    inbox.deliver(*payloads)
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines" / "file").write_text("\n".join(payloads))
    lines_run = Run(
        LinesChannel(str(tmp_path / "lines")), str(tmp_path / "lines-progress")
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        for run in (inbox.run, lines_run):
            feed = WarningFeed(spark, f"{run.progress}-feed")
            alerts = Alerts(spark, f"{run.progress}-alerts")
            start_dashboard_job(spark, run.part("feed"), feed).awaitTermination()
            alerts.start(run.part("alerts")).awaitTermination()
            window_times = column(feed.read(), "window_clock", "list_position")
            assert window_times == sorted(window_times) and (
                window_times[0],
                window_times[-1],
            ) == ("23:56:00", "23:59:10")
            actual = tuples(alerts.read(), "reason", "suppressed_before")
            assert actual == [("escalated", 8), ("first", 0)]


def test_message_log_breaks_mtime_ties_by_filename_and_resumes(spark, tmp_path):
    def write_and_ingest(mtime: int, **files: str) -> None:
        for name, text in files.items():
            (tmp_path / "lines" / name).write_text(text)
            os.utime(tmp_path / "lines" / name, (mtime, mtime))
        run = Run(
            LinesChannel(str(tmp_path / "lines")),
            str(tmp_path / "progress"),
            StartPosition.NEWEST,
        )
        MessageLog(spark, str(tmp_path / "log")).start(run).awaitTermination()

    (tmp_path / "lines").mkdir()
    write_and_ingest(1, old="skipped")
    write_and_ingest(2, z="c\n\nd", y="b\na")
    write_and_ingest(3, x="e")
    log_df = TableChannel(str(tmp_path / "log")).read(spark)
    assert tuples(log_df, "seq", "payload") == list(
        enumerate(["b", "a", "c", "", "d", "e"], start=1)
    )


def test_replace_overwrites_existing_lines(spark, tmp_path):
    channel = LinesChannel(str(tmp_path))
    for payload in ("earlier", "later"):
        channel.replace(messages(spark, [payload]).select("payload"))
    assert read_output_lines(channel.path) == ["later"]


def test_console_prints_messages_up_to_limit(spark, capsys):
    ConsoleChannel(most=2).publish(
        messages(spark, ["{}", "[]", "1"]).select("payload"), "first"
    )
    assert capsys.readouterr().out == "{}\n[]\n... and 1 more in delivery first\n"


@pytest.mark.parametrize(
    "start, offsets",
    [(StartPosition.OLDEST, "earliest"), (StartPosition.NEWEST, "latest")],
)
def test_converts_kafka_records_to_messages(spark, start, offsets):
    # No broker is used: a mock session returns records with the Kafka connector's columns.
    mock_session = Mock()
    mock_load = mock_session.readStream.option.return_value.load
    mock_load.return_value = spark.sql(
        """
        SELECT *, timestamp_seconds(second) AS timestamp
        FROM VALUES (1, 5L, 1, binary('b')), (0, 900001L, 2, binary('匝')), (2, 0L, 3, NULL),
            (0, 900000L, 1, binary('a')) AS records (partition, offset, second, value)"""
    )
    stream_df = KafkaChannel("broker:9092", "raw").stream(
        mock_session, start, "progress"
    )
    assert stream_df.dtypes == messages(spark, [""]).dtypes
    assert column(stream_df, "payload", "seq") == ["a", "b", "匝", None]
    mock_session.readStream.option.assert_called_once_with("startingOffsets", offsets)
    kafka_options = {"kafka.bootstrap.servers": "broker:9092"}
    mock_load.assert_called_once_with(format="kafka", subscribe="raw", **kafka_options)


def test_publishes_kafka_records_without_keys(spark, monkeypatch):
    save_calls = []
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, **options: save_calls.append((writer._df, options)),
    )
    KafkaChannel("broker:9092", "warnings").publish(messages(spark, ["{}"]), "delivery")
    [(records_df, options)] = save_calls
    assert records_df.first().asDict() == {"value": "{}"}
    assert (options["format"], options["topic"]) == ("kafka", "warnings")
