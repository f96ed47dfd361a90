"""Tests that the CLI passes paths and settings to the jobs."""

import json
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tailback.cli import arguments, build_parser, main
from tailback.sources.channels import KafkaChannel, TableChannel
from tailback.sources.tables import SEGMENT_READINGS
from tests.builders import (
    column,
    crossing_json,
    make_dataframe,
    reading,
    reading_json,
    readings,
)


@pytest.fixture(autouse=True)
def keep_time_zone(spark):
    """Restore the shared session's time zone; commands set UTC, which could mask bugs in later tests."""
    original_time_zone = spark.conf.get("spark.sql.session.timeZone")
    yield
    spark.conf.set("spark.sql.session.timeZone", original_time_zone)


def run(command: str) -> None:
    main(command.split())


def test_classifies_publishes_and_replays_archives_with_custom_thresholds(
    spark, tmp_path
):
    readings(spark, [reading(0, 35)]).write.parquet(f"{tmp_path}/segments")
    make_dataframe(spark, "intersection_readings", []).write.parquet(
        f"{tmp_path}/crossings"
    )
    threshold_args = "--segment-slow-speed 35.5"

    run(
        f"segment-warnings --input {tmp_path}/segments --output {tmp_path}/table {threshold_args}"
    )
    assert column(spark.read.parquet(f"{tmp_path}/table"), "level") == ["risky"]

    archive_args = (
        f"--segments {tmp_path}/segments --intersections {tmp_path}/crossings"
    )
    run(f"publish {archive_args} --output {tmp_path}/raw")
    run(f"forward --input lines:{tmp_path}/raw --output lines:{tmp_path}/copy")
    run(
        f"replay --input lines:{tmp_path}/copy --output {tmp_path}/warnings {threshold_args}"
    )
    assert column(spark.read.json(f"{tmp_path}/warnings"), "avgSpeed") == [35]
    run(f"replay --input lines:{tmp_path}/copy --output {tmp_path}/warnings")
    assert spark.read.text(f"{tmp_path}/warnings").count() == 0


def test_streaming_job_publishes_to_all_outputs(spark, inbox, tmp_path):
    inbox.deliver(crossing_json(0, vehicles=3), crossing_json(10_000))
    run(
        f"stream intersections --source table:{tmp_path}/inbox --progress {tmp_path}/progress"
        f" --output lines:{tmp_path}/a --output lines:{tmp_path}/b"
        " --start oldest --intersection-min-vehicles 2 --window-delay-ms 0"
    )
    output_a, output_b = (
        column(spark.read.text(f"{tmp_path}/{name}"), "value") for name in "ab"
    )
    assert output_a == output_b and [
        json.loads(line)["vehicleCount"] for line in output_a
    ] == [3]


def test_stream_all_writes_queryable_history(spark, inbox, tmp_path):
    inbox.deliver(reading_json(0, 10, segment=7), reading_json(15_000))
    run(
        f"stream all --source table:{tmp_path}/inbox --progress {tmp_path}/progress"
        f" --warnings lines:{tmp_path}/warnings --output {tmp_path}/out --start oldest"
    )
    history_args = f"--history {tmp_path}/out/history"
    run(
        f"history-between {history_args} --after 2000-01-01 --until 2999-01-01 --output {tmp_path}/a"
    )
    run(f"index-history {history_args} --output {tmp_path}/index")
    run(f"segment-history --index {tmp_path}/index --segment 7 --output {tmp_path}/b")
    run(f"compact-history {history_args} --output {tmp_path}/out/history")
    run(
        f"segment-history --index {tmp_path}/out/history --segment 7 --output {tmp_path}/c"
    )
    for name in "abc":
        assert column(spark.read.parquet(f"{tmp_path}/{name}"), "segment_id") == [7]


def test_streaming_archive_is_readable_by_batch_jobs(spark, inbox, tmp_path):
    inbox.deliver(reading_json(0, 10))
    source_args = f"--source table:{tmp_path}/inbox --progress {tmp_path}/progress"
    run(f"stream archive {source_args} --output {tmp_path}/archive")
    assert column(SEGMENT_READINGS.read(spark, f"{tmp_path}/archive/segment"), "v") == [
        10
    ]


def test_remaining_commands_write_rows(spark, awkward_dir, tmp_path):
    table_paths = {path.stem: path for path in Path(awkward_dir).iterdir()}
    raw_source = f"table:{table_paths['reading_messages']}"
    warnings_source = f"table:{table_paths['warning_messages']}"
    archive_path = table_paths["segment_readings"]
    history_path = table_paths["warning_history"]
    run(f"train-speed-model --input {archive_path} --model {tmp_path}/model.json")
    commands = [
        f"intersection-warnings --input {table_paths['intersection_readings']}",
        f"quarantine --input {raw_source}",
        f"model-readings --input {table_paths['density_samples']} --register {table_paths['road_segments']}",
        f"compact-history --history {history_path}",
        f"backfill-history --history {history_path} --input {archive_path}",
        f"hourly-totals --input {archive_path}",
        f"stream consumer --source {warnings_source} --take-over {history_path}",
        *(
            f"stream {job} --source {raw_source}"
            for job in ("status", "windows", "deduplicated")
        ),
        f"stream silences --source {raw_source}",
        f"stream grade-speeds --source {raw_source} --register {table_paths['road_segments']}",
        f"stream forecast --source {raw_source} --model {tmp_path}/model.json",
        *(f"stream {job} --source {warnings_source}" for job in ("episodes", "alerts")),
        f"stream approaches --source {warnings_source} --links {table_paths['road_links']}",
        f"stream upkeep --source {warnings_source} --archive {archive_path}",
        f"stream record --source {raw_source}",
    ]

    def run_and_check_output(index: int, command: str) -> bool:
        if command.startswith("stream"):
            command += f" --progress {tmp_path}/progress-{index}"
        run(f"{command} --output {tmp_path}/{index}")
        files = (tmp_path / str(index)).rglob("part-*")
        return any(
            file.suffix == ".txt" or pq.read_metadata(file).num_rows for file in files
        )

    with ThreadPoolExecutor(max_workers=4) as pool:
        assert all(pool.map(run_and_check_output, range(len(commands)), commands))
    run(f"export --table {tmp_path}/6/feed --output {tmp_path}/feed")
    assert column(spark.read.parquet(f"{tmp_path}/feed"), "list_position") == list(
        range(1, 21)
    )


def test_query_command_prints_first_rows(spark, data_dir, capsys):
    run(f"query segment_dimension --data {data_dir}")
    assert "arterial" in capsys.readouterr().out


def test_start_defaults_to_newest_for_warning_jobs_and_oldest_for_consumer():
    path_args = "--source table:in --progress progress --output lines:out"
    for job, start in [
        ("segments", "newest"),
        ("intersections", "newest"),
        ("consumer", "oldest"),
    ]:
        assert (
            build_parser().parse_args(f"stream {job} {path_args}".split()).start
            == start
        )


def test_parses_channel_uris():
    assert arguments.source("kafka://a:1,b:2/raw") == KafkaChannel("a:1,b:2", "raw")
    rate_limited_channel = TableChannel("hdfs:///raw", {"maxFilesPerTrigger": "9"})
    assert (
        arguments.source("table:hdfs:///raw?maxFilesPerTrigger=9")
        == rate_limited_channel
    )
    with pytest.raises(SystemExit):
        build_parser().parse_args("replay --input nowhere --output out".split())
