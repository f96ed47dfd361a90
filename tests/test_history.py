"""Tests for partition pruning in history lookups and idempotent table maintenance."""

from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, input_file_name, unix_seconds

from tailback.jobs import history_jobs
from tailback.operators.history import compact, merge_backfill, to_history_rows
from tailback.operators.warning_messages import validate_messages
from tailback.plans.history import history_upkeep
from tailback.plans.live_warnings import stream_warning_history
from tailback.sources.history_store import BucketedHistoryTable, HistoryTable
from tailback.sources.tables import SEGMENT_READINGS, WARNING_HISTORY
from tailback.streaming.consumer import Consumer
from tests.awkward_data import DAY, MIDNIGHT_MS
from tests.builders import T0, column, messages, reading, readings, tuples, warning_json
from tests.comparing import assert_dataframes_equal


def corrupt_files(table_dir, spared: str) -> None:
    """Corrupt all data files outside the `spared` partition so that reading them fails."""
    data_files = [
        path for path in table_dir.rglob("part-*") if path.parent.name != spared
    ]
    assert data_files
    for path in data_files:
        path.write_bytes(b"deliberately corrupted for the test")


def test_time_range_lookup_prunes_date_partitions(spark, awkward_dir, tmp_path):
    history_df = WARNING_HISTORY.load(spark, awkward_dir)
    table = HistoryTable(spark, str(tmp_path))
    table.take_over(history_df)
    start, end = (
        datetime.fromtimestamp(MIDNIGHT_MS / 1000 + offset_s, UTC)
        for offset_s in (15, 25)
    )
    corrupt_files(tmp_path, spared=f"period={MIDNIGHT_MS // DAY}")
    seconds = unix_seconds("warning_time") - MIDNIGHT_MS // 1000
    expected = column(history_df.where(seconds.isin(16, 25)), "warning_id")
    assert column(table.between(start, end), "warning_id") == expected != []


def test_segment_lookup_prunes_buckets(spark, awkward_dir, tmp_path):
    history_df = WARNING_HISTORY.load(spark, awkward_dir)
    table = BucketedHistoryTable(spark, str(tmp_path))
    table.rebuild(history_df)
    bucket_file = table.rows_of(-5).select(input_file_name()).first()[0]
    corrupt_files(tmp_path, spared=bucket_file.split("/")[-2])
    expected = column(
        history_df.where("segment_id = -5"), "warning_id", "warning_time", "warning_id"
    )
    assert column(table.list_of(-5), "warning_id", "list_position") == expected


def test_history_import_fails_after_ids_are_assigned(spark, awkward_dir, tmp_path):
    table = HistoryTable(spark, str(tmp_path))
    table.append(
        to_history_rows(validate_messages(messages(spark, [warning_json()]))),
        "first",
        1,
    )
    with pytest.raises(ValueError, match="clash"):
        table.take_over(WARNING_HISTORY.load(spark, awkward_dir))


def test_compaction_is_idempotent_and_removes_all_duplicates(
    spark, awkward_dir, tmp_path
):
    source_path = WARNING_HISTORY.path_in(awkward_dir)
    compacted_df = history_jobs.compact_history(spark, source_path, str(tmp_path))
    assert_dataframes_equal(
        history_jobs.compact_history(spark, source_path, str(tmp_path)), compacted_df
    )
    assert set(column(compact(WARNING_HISTORY.conform(compacted_df)), "copies")) == {1}


def test_backfill_merge_is_idempotent(spark, awkward_dir, tmp_path):
    history_path = WARNING_HISTORY.path_in(awkward_dir)
    archive_path = SEGMENT_READINGS.path_in(awkward_dir)
    merged_df = history_jobs.backfill_history(
        spark, history_path, archive_path, str(tmp_path)
    )
    assert set(column(merged_df, "merge_action")) == {"inserted", "updated", "kept"}
    stored_df = WARNING_HISTORY.conform(merged_df)
    remerged_df = merge_backfill(stored_df, SEGMENT_READINGS.read(spark, archive_path))
    assert_dataframes_equal(WARNING_HISTORY.conform(remerged_df), stored_df)


def test_consumer_maintenance_and_lookups_share_one_table(spark, inbox, tmp_path):
    archive_path = str(tmp_path / "archive")
    history_path = str(tmp_path / "history")
    rows = [reading(0, 10), reading(0, 10, segment=2), reading(0, 60, segment=3)]
    readings(spark, rows).write.parquet(archive_path)

    def run_maintenance() -> list[tuple]:
        history_jobs.run_daily_maintenance(
            spark, Consumer(HistoryTable(spark, history_path)), inbox.run, archive_path
        )
        return tuples(
            HistoryTable(spark, history_path).read(),
            "warning_id",
            "segment_id",
            "warning_level",
        )

    inbox.deliver(warning_json(), warning_json(), warning_json(segment=3))
    initial_rows = run_maintenance()
    files = set((tmp_path / "history").rglob("*"))
    assert [row[1:] for row in initial_rows] == [(1, "severe"), (2, "severe")]
    assert (
        run_maintenance() == initial_rows
        and set((tmp_path / "history").rglob("*")) == files
    )

    inbox.deliver(warning_json(50_000), received=DAY)
    *existing_rows, (new_id, *_) = run_maintenance()
    assert existing_rows == initial_rows
    start, end = (
        datetime.fromtimestamp((T0 + offset_ms) / 1000, UTC)
        for offset_ms in (DAY // 2, DAY)
    )
    assert column(
        HistoryTable(spark, history_path).between(start, end), "warning_id"
    ) == [new_id]
    assert column(HistoryTable(spark, history_path).list_of(1), "warning_id") == [
        initial_rows[0][0],
        new_id,
    ]


def test_maintenance_query_matches_consume_backfill_and_compact(spark, awkward_dir):
    existing_df = WARNING_HISTORY.load(spark, awkward_dir)
    consumed_df = existing_df.union(
        WARNING_HISTORY.conform(stream_warning_history(spark, awkward_dir))
    )
    archive_df = SEGMENT_READINGS.load(spark, awkward_dir)
    inserted_at = datetime(2025, 4, 2, tzinfo=UTC)
    expected_df = compact(
        WARNING_HISTORY.conform(
            merge_backfill(consumed_df, archive_df, inserted_at=inserted_at)
        )
    )
    stored_ids_df = existing_df.select(
        "warning_id", col("warning_id").alias("stored_id")
    )
    result_df = history_upkeep(spark, awkward_dir).drop("warning_id")
    assert_dataframes_equal(
        result_df,
        expected_df.join(stored_ids_df, "warning_id", "left").select(result_df.columns),
    )
