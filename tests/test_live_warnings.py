"""Tests that streaming jobs on warnings write the same tables regardless of batching or failures."""

import json
from contextlib import contextmanager
from dataclasses import replace
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from tailback.operators.alerts import STATE_SCHEMA, extract_alerts, scan_warnings
from tailback.plans import live_warnings
from tailback.sources import stores
from tailback.sources.history_store import JdbcHistoryTable
from tailback.sources.tables import ROAD_LINKS, WARNING_HISTORY
from tailback.streaming.alerts import Alerts
from tailback.streaming.approaches import ApproachMatches
from tailback.streaming.consumer import Consumer
from tailback.streaming.episodes import Episodes
from tests import awkward_data
from tests.builders import T0, column, make_dataframe, tuples, warning_json
from tests.comparing import assert_matches_sql, assert_dataframes_equal, run_sql


@pytest.fixture
def in_three_deliveries(inbox, awkward_dir, monkeypatch):
    """Run a job on three batches of edge-case warnings, optionally failing a write in the second."""
    sql = (
        "SELECT seq, epoch_us(received_at), payload FROM warning_messages ORDER BY seq"
    )
    rows = [tuple(row.values()) for row in run_sql(awkward_dir, sql).to_pylist()]

    def run_batches(start_job, failing_write: int | None = None):
        original_drafting = stores.drafting
        write_counter = count(1)

        @contextmanager
        def inject_write_failure(*args):
            with original_drafting(*args) as staged_output:
                yield staged_output
                if next(write_counter) == failing_write:
                    raise OSError("made-up outage")

        for batch_index, batch in enumerate([rows[:500], rows[500:900], rows[900:]]):
            inbox.deliver_rows(batch)
            if batch_index == 1 and failing_write:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException
                ):
                    patch.setattr(stores, "drafting", inject_write_failure)
                    start_job().awaitTermination()
            start_job().awaitTermination()

    return run_batches


def test_consumer_recovers_from_write_failure(
    spark, awkward_dir, inbox, tmp_path, in_three_deliveries
):
    existing_df = WARNING_HISTORY.load(spark, awkward_dir)
    consumer = Consumer.in_folder(spark, str(tmp_path))
    consumer.history.take_over(existing_df)
    in_three_deliveries(
        lambda: Consumer.in_folder(spark, str(tmp_path)).start(spark, inbox.run), 5
    )

    history_df = consumer.history.read()
    assert_dataframes_equal(
        WARNING_HISTORY.conform(history_df.where("seq is null")), existing_df
    )
    appended_df = history_df.where("seq is not null").drop("warning_date")
    expected_sql = live_warnings.APPENDED_HISTORY_VALUES_SQL
    assert_matches_sql(appended_df.drop("warning_id"), awkward_dir, expected_sql)
    ids = column(appended_df, "warning_id", "seq")
    assert ids == sorted(set(ids)) and ids[0] > max(column(existing_df, "warning_id"))
    assert (
        consumer.skipped.read().count() + len(ids)
        == inbox.run.source.read(spark).count()
    )

    feed, recent, trend = consumer.dashboard
    assert_matches_sql(
        recent.read(), awkward_dir, live_warnings.STREAM_RECENT_WARNINGS_SQL
    )
    assert_matches_sql(
        feed.read(), awkward_dir, live_warnings.STREAM_DASHBOARD_FEED_SQL
    )
    assert_matches_sql(
        trend.read(), awkward_dir, live_warnings.STREAM_DASHBOARD_TREND_SQL
    )


def test_consumer_query_returns_appended_rows(spark, data_dir):
    appended_df = live_warnings.stream_warning_history(spark, data_dir).drop(
        "warning_id"
    )
    assert_matches_sql(appended_df, data_dir, live_warnings.APPENDED_HISTORY_VALUES_SQL)


def test_episodes_recover_from_write_failure(
    spark, awkward_dir, inbox, tmp_path, in_three_deliveries
):
    # Use short periods so that episodes cross, outlast and move between time partitions.
    def make_episodes():
        return Episodes(spark, str(tmp_path), period_ms=120_000)

    in_three_deliveries(lambda: make_episodes().start(inbox.run), failing_write=2)
    assert_matches_sql(
        make_episodes().read(), awkward_dir, live_warnings.STREAM_WARNING_EPISODES_SQL
    )


def test_late_warning_merges_episodes_across_distant_partitions(spark, inbox, tmp_path):
    episodes = Episodes(spark, str(tmp_path), period_ms=60_000)
    long_episode = range(-400_000, 30_001, 10_000)
    short_episode = [70_000, 90_000]
    for payloads in (
        [
            warning_json(offset_ms)
            for offset_ms in (*long_episode, *short_episode, 900_000)
        ],
        [warning_json(50_000), warning_json(30_000, "severe"), warning_json(20_000)],
    ):
        inbox.deliver(*payloads)
        episodes.start(inbox.run).awaitTermination()
    assert tuples(episodes.read(), *episodes.read().columns[1:]) == [
        (T0 - 400_000, T0 + 100_000, len(long_episode) + 3, 1),
        (T0 + 900_000, T0 + 910_000, 1, 0),
    ]


def test_alerts_recover_from_write_failure(
    spark, awkward_dir, inbox, tmp_path, in_three_deliveries
):
    in_three_deliveries(
        lambda: Alerts(spark, str(tmp_path)).start(inbox.run), failing_write=2
    )
    alerts_df = Alerts(spark, str(tmp_path)).read()
    assert_matches_sql(alerts_df, awkward_dir, live_warnings.STREAM_ALERT_COOLDOWN_SQL)
    assert set(column(alerts_df, "reason")) == {"first", "cooled_down", "escalated"}


def test_hot_segment_is_throttled_to_one_alert_per_minute(spark):
    warnings_df = spark.range(1_000_000).selectExpr(
        "id * 1000 AS seq",
        "timestamp_millis(id) AS received_at",
        "1L AS segment_id",
        "0L AS window_start",
        "'risky' AS level",
    )
    alerts_df = extract_alerts(
        scan_warnings(warnings_df, stores.empty_dataframe(spark, STATE_SCHEMA))
    )
    assert tuples(alerts_df, "seq", "suppressed_before") == [
        (minute * 60_000_000, 59_999 if minute else 0) for minute in range(17)
    ]


def test_approaches_recover_from_write_failure(
    spark, awkward_dir, inbox, tmp_path, in_three_deliveries
):
    links_df = ROAD_LINKS.load(spark, awkward_dir)
    approaches = ApproachMatches(spark, str(tmp_path))
    in_three_deliveries(lambda: approaches.start(inbox.run, links_df), failing_write=2)
    expected_sql = live_warnings.STREAM_INTERSECTION_APPROACHES_SQL
    assert_matches_sql(approaches.read(), awkward_dir, expected_sql)


def test_approaches_match_warning_arriving_days_late(spark, inbox, tmp_path):
    def make_intersection_warning(offset_ms):
        return json.dumps({"intersectionId": 5, "windowStart": T0 + offset_ms})

    links_df = make_dataframe(
        spark, "road_links", [{"segment_id": 1, "to_intersection_id": 5}]
    )
    delay_ms = 4 * awkward_data.DAY
    for payloads in (
        [
            make_intersection_warning(0),
            make_intersection_warning(delay_ms),
            warning_json(delay_ms),
        ],
        [warning_json(-10_000)],
    ):
        inbox.deliver(*payloads)
        ApproachMatches(spark, str(tmp_path)).start(
            inbox.run, links_df
        ).awaitTermination()
    assert column(ApproachMatches(spark, str(tmp_path)).read(), "lead_ms") == [
        0,
        10_000,
    ]


def test_copies_rows_exactly_once_to_populated_jdbc_table(spark, inbox, tmp_path):
    # Derby ships with Spark and runs inside its JVM, without a server or a port.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    jdbc_table = JdbcHistoryTable(f"jdbc:derby:memory:{tmp_path.name};create=true")
    existing_df = make_dataframe(
        spark,
        "warning_history",
        [{"warning_id": warning_id} for warning_id in range(1, 40)],
    )
    seed_df = existing_df.withColumnsRenamed(
        {"warning_id": "id", "warning_level": "level"}
    )
    seed_df.write.jdbc(jdbc_table.url, jdbc_table.table)

    consumer = replace(
        Consumer.in_folder(spark, str(tmp_path)), dashboard=(), database=jdbc_table
    )
    invalid_payload = warning_json(grade=None)
    edge_case_payload = warning_json(level=None, grade="匝道")
    inbox.deliver(warning_json(), invalid_payload, edge_case_payload)
    consumer.start(spark, inbox.run).awaitTermination()
    stored_df = WARNING_HISTORY.conform(consumer.history.read())
    jdbc_table.copy(stored_df)
    assert stored_df.count() == 2
    assert_dataframes_equal(jdbc_table.read(spark), existing_df.union(stored_df))
    with pytest.raises(ValueError, match="another writer"):
        jdbc_table.copy(stored_df.withColumn("segment_id", stored_df.segment_id + 1))
