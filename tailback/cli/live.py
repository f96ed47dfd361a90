"""CLI commands for streaming jobs. Without ``--interval``, a job exits once it has caught up."""

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping
from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tailback.cli import arguments
from tailback.cli.arguments import (
    SINK_HELP,
    SOURCE_HELP,
    CHANNEL_HELP,
    add_settings_arguments,
    settings_from_options,
)
from tailback.jobs.history_jobs import run_daily_maintenance
from tailback.models.linear import LinearModel
from tailback.sources.channels import StartPosition
from tailback.sources.history_store import JdbcHistoryTable, read_history
from tailback.sources.tables import ROAD_LINKS, ROAD_SEGMENTS
from tailback.streaming import monitors, warning_jobs
from tailback.streaming.alerts import Alerts
from tailback.streaming.approaches import ApproachMatches
from tailback.streaming.archive import Archive
from tailback.streaming.consumer import Consumer
from tailback.streaming.deduplicated import DeduplicatedWindows
from tailback.streaming.episodes import Episodes
from tailback.streaming.forecast import SpeedForecasts
from tailback.streaming.message_log import MessageLog
from tailback.streaming.runner import DROP_LATE_ROWS_OPTIONS, Run, start_append_job
from tailback.streaming.status import SegmentStatus
from tailback.streaming.system import run_system

_OUTPUT_DIR_HELP = "folder for the job's tables"
_TABLE_OUTPUT_HELP = "Parquet table to append to"
# These jobs default to the latest offset, to avoid publishing warnings for all retained messages.
_PUBLISHERS = ("segments", "intersections", "all")


def add_commands(commands) -> None:
    def add_job(name: str, run: Callable, **paths: str) -> ArgumentParser:
        parser = arguments.add_command(
            commands, name, run, progress="folder for saved progress", **paths
        )
        parser.add_argument(
            "--source", required=True, type=arguments.source, help=SOURCE_HELP
        )
        parser.add_argument(
            "--start",
            type=StartPosition,
            choices=list(StartPosition),
            default=(
                StartPosition.NEWEST if name in _PUBLISHERS else StartPosition.OLDEST
            ),
            help="where to begin if no progress is saved; default: %(default)s",
        )
        parser.add_argument(
            "--interval", help='keep running with this trigger, such as "2 seconds"'
        )
        return parser

    for kind, run in (
        ("segment", _run_segment_warnings),
        ("intersection", _run_intersection_warnings),
    ):
        parser = add_job(f"{kind}s", run)
        help_text = f"{SINK_HELP}; repeat it for copies"
        parser.add_argument(
            "--output",
            required=True,
            action="append",
            type=arguments.sink,
            help=help_text,
        )
        add_settings_arguments(parser, kind, "window")

    _add_consumer_options(add_job("consumer", _run_consumer, output=_OUTPUT_DIR_HELP))
    parser = add_job("all", _run_all, output=_OUTPUT_DIR_HELP)
    parser.add_argument(
        "--warnings", required=True, type=arguments.two_way_channel, help=CHANNEL_HELP
    )
    _add_consumer_options(parser)
    add_settings_arguments(parser, "segment", "intersection", "window")

    parser = add_job(
        "upkeep",
        _run_maintenance,
        archive="Parquet table of segment readings",
        output=_OUTPUT_DIR_HELP,
    )
    _add_consumer_options(parser)
    add_settings_arguments(parser, "segment", "window")

    add_job("record", _record, output="log to append to, which table:PATH reads")
    add_job("archive", _run_archive, output=_OUTPUT_DIR_HELP)
    add_settings_arguments(
        add_job("status", _run_status, output="versioned table to update"),
        "segment",
        "window",
    )
    add_settings_arguments(
        add_job("windows", _windows, output=_TABLE_OUTPUT_HELP), "segment", "window"
    )
    add_settings_arguments(
        add_job("deduplicated", _run_deduplicated_stats, output=_TABLE_OUTPUT_HELP),
        "window",
    )
    add_job("silences", _run_inactivity_detection, output=_TABLE_OUTPUT_HELP)
    add_job(
        "grade-speeds",
        _run_grade_speeds,
        register="table of road segments",
        output=_TABLE_OUTPUT_HELP,
    )
    add_job(
        "forecast",
        _run_forecast,
        model="file written by train-speed-model",
        output=_TABLE_OUTPUT_HELP,
    )
    add_job("episodes", _episodes, output=_OUTPUT_DIR_HELP)
    add_job("alerts", _alerts, output=_OUTPUT_DIR_HELP)
    add_job(
        "approaches",
        _run_approaches,
        links="table of road links",
        output=_OUTPUT_DIR_HELP,
    )


def _add_consumer_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--take-over", metavar="PATH", help="an earlier history to start from"
    )
    parser.add_argument(
        "--database-url", help="JDBC address of a database that gets a copy"
    )
    parser.add_argument(
        "--database-table", default="warnings", help="default: %(default)s"
    )
    parser.add_argument(
        "--database-options",
        type=lambda path: json.loads(Path(path).read_text()),
        default={},
        metavar="FILE",
        help="local JSON file of JDBC options, such as user and password",
    )


def _run_segment_warnings(spark: SparkSession, options: Namespace) -> None:
    """Publish segment warnings from raw readings."""
    query = warning_jobs.start_segment_job(
        spark,
        _build_run_config(options),
        options.output,
        settings_from_options(options),
    )
    query.awaitTermination()


def _run_intersection_warnings(spark: SparkSession, options: Namespace) -> None:
    """Publish intersection warnings from raw readings."""
    run_config = _build_run_config(options)
    settings = settings_from_options(options)
    warning_jobs.start_intersection_job(
        spark, run_config, options.output, settings
    ).awaitTermination()


def _run_consumer(spark: SparkSession, options: Namespace) -> None:
    """Consume warnings to maintain the history, feed and trend tables."""
    _build_consumer(spark, options).start(
        spark, _build_run_config(options)
    ).awaitTermination()


def _run_all(spark: SparkSession, options: Namespace) -> None:
    """Run both warning jobs and their consumer."""
    consumer = _build_consumer(spark, options)
    run_system(
        spark,
        _build_run_config(options),
        options.warnings,
        consumer,
        settings_from_options(options),
    )


def _run_maintenance(spark: SparkSession, options: Namespace) -> None:
    """Ingest new warnings, backfill the history from an archive of readings, and compact it."""
    consumer = _build_consumer(spark, options)
    settings = settings_from_options(options)
    run_daily_maintenance(
        spark, consumer, _build_run_config(options), options.archive, settings
    )


def _record(spark: SparkSession, options: Namespace) -> None:
    """Append a channel's messages to a log, with sequence numbers in exact arrival order."""
    MessageLog(spark, options.output).start(
        _build_run_config(options)
    ).awaitTermination()


def _run_archive(spark: SparkSession, options: Namespace) -> None:
    """Split raw readings into typed archives and a quarantine table."""
    Archive(spark, options.output).start(_build_run_config(options)).awaitTermination()


def _run_status(spark: SparkSession, options: Namespace) -> None:
    """Track each reporting segment's latest congestion level and speed from raw readings."""
    status = SegmentStatus(spark, options.output, settings_from_options(options))
    status.start(_build_run_config(options)).awaitTermination()


def _windows(spark: SparkSession, options: Namespace) -> None:
    """Write every closed segment window of the raw readings, with or without a warning."""
    window_table = warning_jobs.ClosedWindowTable(
        spark, options.output, settings_from_options(options)
    )
    window_table.start(_build_run_config(options)).awaitTermination()


def _run_deduplicated_stats(spark: SparkSession, options: Namespace) -> None:
    """Deduplicate resent raw readings and write window statistics."""
    windows = DeduplicatedWindows(
        spark, options.output, settings_from_options(options).window
    )
    windows.start(_build_run_config(options)).awaitTermination()


def _run_inactivity_detection(spark: SparkSession, options: Namespace) -> None:
    """Detect segments that stop sending raw readings."""
    _append(
        monitors.silences(_read_segment_readings(spark, options)),
        options,
        monitors.SILENCE_OPTIONS,
    )


def _run_grade_speeds(spark: SparkSession, options: Namespace) -> None:
    """Write each road grade's speed over the last minute of raw readings."""
    segments_df = ROAD_SEGMENTS.read(spark, options.register)
    _append(
        monitors.grade_speeds(_read_segment_readings(spark, options), segments_df),
        options,
        DROP_LATE_ROWS_OPTIONS,
    )


def _run_forecast(spark: SparkSession, options: Namespace) -> None:
    """Forecast each segment's next-window speed from raw readings."""
    model = LinearModel.load(spark, options.model)
    SpeedForecasts(spark, options.output, model).start(
        _build_run_config(options)
    ).awaitTermination()


def _episodes(spark: SparkSession, options: Namespace) -> None:
    """Sessionize warnings into congestion episodes."""
    Episodes(spark, options.output).start(_build_run_config(options)).awaitTermination()


def _alerts(spark: SparkSession, options: Namespace) -> None:
    """Generate throttled operator alerts from warnings."""
    Alerts(spark, options.output).start(_build_run_config(options)).awaitTermination()


def _run_approaches(spark: SparkSession, options: Namespace) -> None:
    """Join intersection warnings with the warnings on their inbound segments."""
    links_df = ROAD_LINKS.read(spark, options.links)
    ApproachMatches(spark, options.output).start(
        _build_run_config(options), links_df
    ).awaitTermination()


def _build_run_config(options: Namespace) -> Run:
    return Run(options.source, options.progress, options.start, options.interval)


def _read_segment_readings(spark: SparkSession, options: Namespace) -> DataFrame:
    return warning_jobs.segment_readings(spark, _build_run_config(options))


def _append(
    df: DataFrame, options: Namespace, spark_conf: Mapping[str, str] | None = None
) -> None:
    start_append_job(
        df, _build_run_config(options), options.output, spark_conf
    ).awaitTermination()


def _build_consumer(spark: SparkSession, options: Namespace) -> Consumer:
    consumer = Consumer.in_folder(spark, options.output)
    if options.take_over:
        consumer.history.take_over(read_history(spark, options.take_over))
    if not options.database_url:
        return consumer
    jdbc_table = JdbcHistoryTable(
        options.database_url, options.database_table, options.database_options
    )
    return replace(consumer, database=jdbc_table)
