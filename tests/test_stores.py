"""Test that table writes are idempotent and atomic, and writers delete only their own files."""

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import assert_true, col, floor

from tailback.jobs.hourly_totals import HourlyTotalsTable, load_archive
from tailback.sources.stores import AppendTable, VersionedTable
from tailback.sources.tables import write_table
from tests.builders import T0, column, reading, readings, tuples

DAY_MS = 86_400_000


def make_failing_dataframe(spark):
    return spark.range(4, numPartitions=2).where(assert_true(col("id") < 3).isNull())


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("part-*"))


def test_append_is_idempotent_and_atomic(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"), "id bigint")
    assert column(table.read(), "id") == []
    table.append(spark.range(2), "first")
    table.append(spark.range(2), "first")
    with pytest.raises(SparkRuntimeException):
        table.append(make_failing_dataframe(spark), "second")
    assert column(table.read(), "id") == [0, 1]

    table.append(spark.range(5, 6), "second")
    assert column(table.read("second"), "id") == [5]
    assert column(spark.read.parquet(str(tmp_path / "table")), "id") == [0, 1, 5]


def test_replace_overwrites_only_specified_partitions(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), "id bigint", period=floor(col("id") / 10)
    )
    table.replace(spark.range(5, 30, 10), "first")
    table.replace(spark.range(21, 23), "second", periods={1, 2})
    table.replace(spark.range(99), "second")
    assert column(table.read(), "id") == [5, 21, 22]
    assert column(table.read({2, 7}), "id") == [21, 22]
    assert column(VersionedTable.open(spark, str(tmp_path)).read(), "id") == [5, 21, 22]


def test_failed_replace_preserves_existing_rows(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    table.replace(spark.range(1), "first")
    with pytest.raises(SparkRuntimeException):
        table.replace(make_failing_dataframe(spark), "second")
    assert column(table.read(), "id") == [0]
    table.replace(spark.range(0), "second")
    assert column(table.read(), "id") == []


def test_writer_deletes_only_its_own_versions(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), "id bigint").replace(
        spark.range(1), "earlier-run"
    )
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    for delivery_id in "abcd":
        table.replace(table.read().select((col("id") + 1).alias("id")), delivery_id)
    assert column(table.read(), "id") == [4]
    retained_ids = sorted(
        version.name.partition("_")[2] for version in tmp_path.glob("0*")
    )
    assert retained_ids == ["c", "d", "earlier-run"]
    assert table.outdated() == [f"{tmp_path}/0000000001_earlier-run"]


@pytest.mark.parametrize("foreign", ["notes.txt", "delivery=live", "_spark_metadata"])
def test_write_table_overwrites_previous_output_but_not_unrelated_files(
    spark, tmp_path, foreign
):
    write_table(spark.range(3), str(tmp_path))
    assert column(write_table(spark.range(1), str(tmp_path)), "id") == [0]
    (tmp_path / foreign).write_text("not ours")
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / foreign).exists()


def test_hourly_totals_merge_late_readings_and_skip_duplicate_loads(spark, tmp_path):
    def make_daily_batch(day, *rows):
        return readings(
            spark, [row | {"received_at": (T0 + day * DAY_MS) * 1000} for row in rows]
        )

    totals = HourlyTotalsTable(spark, str(tmp_path))
    totals.load(make_daily_batch(0, reading(-DAY_MS, 70), reading(0, 50)))
    files_before = list_data_files(tmp_path)
    second_batch_df = make_daily_batch(1, reading(1_000, 20), reading(DAY_MS, 60))
    totals.load(second_batch_df)
    files_after = list_data_files(tmp_path)
    rewritten_partitions = {path.parent.name for path in files_after - files_before}
    assert rewritten_partitions == {
        f"period={T0 // DAY_MS}",
        f"period={T0 // DAY_MS + 1}",
    }

    HourlyTotalsTable(spark, str(tmp_path)).load(second_batch_df)
    assert list_data_files(tmp_path) == files_after
    assert tuples(
        totals.read(), "hour_start", "readings", "avg_speed", "min_speed", "loads"
    ) == [
        (T0 - DAY_MS, 1, 70, 70, 1),
        (T0, 2, 35, 20, 2),
        (T0 + DAY_MS, 1, 60, 60, 1),
    ]


def test_load_archive_ingests_new_readings_for_already_loaded_date(spark, tmp_path):
    archive_dir = f"{tmp_path}/archive"
    output_dir = f"{tmp_path}/totals"
    for day, expected in [(0, (1, 1)), (0, (2, 1)), (1, (3, 2)), (0, (4, 2))]:
        batch_df = readings(
            spark, [reading(0, 50, received_at=(T0 + day * DAY_MS) * 1000)]
        )
        batch_df.write.mode("append").parquet(archive_dir)
        assert tuples(
            load_archive(spark, archive_dir, output_dir), "readings", "loads"
        ) == [expected]
