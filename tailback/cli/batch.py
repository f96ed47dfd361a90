"""CLI commands for batch jobs."""

import uuid
from argparse import ArgumentParser, Namespace
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tailback.cli.arguments import (
    SOURCE_HELP,
    CHANNEL_HELP,
    add_command,
    add_settings_arguments,
    settings_from_options,
    source,
    two_way_channel,
)
from tailback.jobs import history_jobs, hourly_totals, message_jobs, warning_jobs
from tailback.models import next_window
from tailback.plans.catalog import all_queries
from tailback.sources.history_store import (
    BucketedHistoryTable,
    HistoryTable,
    read_history,
)
from tailback.sources.stores import VersionedTable
from tailback.sources.tables import SEGMENT_READINGS, write_table

_ARCHIVE_HELP = "Parquet table of segment readings"
_INTERSECTIONS_HELP = "Parquet table of intersection readings"
_HISTORY_HELP = "the consumer's history, or a Parquet table of stored warnings"
_HISTORY_OUTPUT_HELP = "history to update; it may be the one that is read"
_TABLE_OUTPUT_HELP = "Parquet table to write, replacing an earlier one"
_JSON_LINES_OUTPUT_HELP = "folder of JSON lines to write, replacing an earlier one"
_VERSIONED_OUTPUT_HELP = "versioned table to update"


def add_commands(commands) -> None:
    add_parser = partial(add_command, commands)
    parser = add_parser(
        "segment-warnings",
        _run_segment_warnings,
        input=_ARCHIVE_HELP,
        output=_TABLE_OUTPUT_HELP,
    )
    add_settings_arguments(parser, "segment", "window")

    parser = add_parser(
        "intersection-warnings",
        _run_intersection_warnings,
        input=_INTERSECTIONS_HELP,
        output=_TABLE_OUTPUT_HELP,
    )
    add_settings_arguments(parser, "intersection", "window")

    parser = add_parser("replay", _replay, output=_JSON_LINES_OUTPUT_HELP)
    parser.add_argument("--input", required=True, type=source, help=SOURCE_HELP)
    add_settings_arguments(parser, "segment", "intersection", "window")

    parser = add_parser("quarantine", _run_quarantine, output=_TABLE_OUTPUT_HELP)
    parser.add_argument("--input", required=True, type=source, help=SOURCE_HELP)

    add_parser(
        "publish",
        _run_publish,
        segments=_ARCHIVE_HELP,
        intersections=_INTERSECTIONS_HELP,
        output=_JSON_LINES_OUTPUT_HELP,
    )
    add_parser(
        "model-readings",
        _model,
        input="density samples",
        register="road segments",
        output=_JSON_LINES_OUTPUT_HELP,
    )

    parser = add_parser("forward", _run_forward)
    parser.add_argument("--input", required=True, type=source, help=SOURCE_HELP)
    parser.add_argument(
        "--output", required=True, type=two_way_channel, help=CHANNEL_HELP
    )

    add_parser(
        "compact-history",
        _run_compact,
        history=_HISTORY_HELP,
        output=_HISTORY_OUTPUT_HELP,
    )
    paths = {
        "history": _HISTORY_HELP,
        "input": _ARCHIVE_HELP,
        "output": _HISTORY_OUTPUT_HELP,
    }
    parser = add_parser("backfill-history", _run_backfill, **paths)
    add_settings_arguments(parser, "segment", "window")

    parser = add_parser(
        "index-history", _run_index, history=_HISTORY_HELP, output=_TABLE_OUTPUT_HELP
    )
    parser.add_argument("--buckets", type=int, default=256, help="default: %(default)s")

    parser = add_parser(
        "segment-history", _run_segment_history, index="a stored history, or its index"
    )
    parser.add_argument("--segment", required=True, type=int)
    _add_output_argument(parser)

    parser = add_parser(
        "history-between", _run_history_between, history="the consumer's history table"
    )
    for flag in ("--after", "--until"):
        parser.add_argument(
            flag, required=True, type=_parse_timestamp, help="ISO time, UTC by default"
        )
    _add_output_argument(parser)

    parser = add_parser(
        "hourly-totals",
        _run_hourly_totals,
        input=_ARCHIVE_HELP,
        output=_VERSIONED_OUTPUT_HELP,
    )
    parser.add_argument(
        "--since", type=date.fromisoformat, help="first date of receipt to read"
    )

    add_parser(
        "train-speed-model",
        _run_train,
        input=_ARCHIVE_HELP,
        model="new JSON file for the model",
    )

    _add_output_argument(
        add_parser("export", _run_export, table="versioned table to read")
    )
    add_parser("outdated", _run_list_outdated, table="versioned table to examine")

    parser = add_parser(
        "query", _run_query, data="folder that holds the tables as NAME.parquet"
    )
    query_names = sorted(all_queries())
    parser.add_argument(
        "name", choices=query_names, metavar="NAME", help=", ".join(query_names)
    )
    _add_output_argument(parser)


def _run_segment_warnings(spark: SparkSession, options: Namespace) -> None:
    """Find the congested windows of every segment in an archive."""
    warning_jobs.write_segment_warnings(
        spark, options.input, options.output, settings_from_options(options)
    )


def _run_intersection_warnings(spark: SparkSession, options: Namespace) -> None:
    """Find the congested windows of every intersection in an archive."""
    settings = settings_from_options(options)
    warning_jobs.write_intersection_warnings(
        spark, options.input, options.output, settings
    )


def _replay(spark: SparkSession, options: Namespace) -> None:
    """Replay a stored log of raw messages through both warning jobs."""
    warning_jobs.replay_log(
        spark, options.input, options.output, settings_from_options(options)
    )


def _run_quarantine(spark: SparkSession, options: Namespace) -> None:
    """Quarantine the raw messages that neither warning job can process."""
    message_jobs.write_quarantine(spark, options.input, options.output)


def _run_publish(spark: SparkSession, options: Namespace) -> None:
    """Publish the segment and intersection archives as raw JSON messages."""
    message_jobs.publish_archives(
        spark, options.segments, options.intersections, options.output
    )


def _model(spark: SparkSession, options: Namespace) -> None:
    """Publish density samples as raw JSON messages, with modelled speed and flow."""
    message_jobs.publish_modelled_readings(
        spark, options.input, options.register, options.output
    )


def _run_forward(spark: SparkSession, options: Namespace) -> None:
    """Forward all messages between channels, for example from a directory to a Kafka topic."""
    options.output.publish(
        options.input.read(spark).select("payload"), uuid.uuid4().hex
    )


def _run_compact(spark: SparkSession, options: Namespace) -> None:
    """Compact the history to one row per segment and window."""
    history_jobs.compact_history(spark, options.history, options.output)


def _run_backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill the history from a full archive of readings."""
    settings = settings_from_options(options)
    history_jobs.backfill_history(
        spark, options.history, options.input, options.output, settings
    )


def _run_index(spark: SparkSession, options: Namespace) -> None:
    """Write a bucketed copy of the history for lookups by segment."""
    history_df = read_history(spark, options.history).drop("seq")
    BucketedHistoryTable(spark, options.output).rebuild(history_df, options.buckets)


def _run_segment_history(spark: SparkSession, options: Namespace) -> None:
    """Look up one segment's warnings."""
    history = HistoryTable(spark, options.index)
    table = history if history.exists() else BucketedHistoryTable(spark, options.index)
    _write_or_show(table.list_of(options.segment), options)


def _run_history_between(spark: SparkSession, options: Namespace) -> None:
    """Look up the warnings stored within a time range."""
    _write_or_show(
        HistoryTable(spark, options.history).between(options.after, options.until),
        options,
    )


def _run_hourly_totals(spark: SparkSession, options: Namespace) -> None:
    """Update the hourly totals from an archive."""
    hourly_totals.load_archive(spark, options.input, options.output, options.since)


def _run_train(spark: SparkSession, options: Namespace) -> None:
    """Train the next-window speed model used by the streaming forecast job."""
    model = next_window.train_on_archive(SEGMENT_READINGS.read(spark, options.input))
    model.save(spark, options.model)


def _run_export(spark: SparkSession, options: Namespace) -> None:
    """Show or export the current snapshot of a versioned table, such as the feed."""
    _write_or_show(VersionedTable.open(spark, options.table).read(), options)


def _run_list_outdated(spark: SparkSession, options: Namespace) -> None:
    """List the obsolete directories that earlier runs left in a versioned table."""
    for path in VersionedTable.open(spark, options.table).outdated():
        print(path)


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query against a data directory."""
    _write_or_show(all_queries()[options.name](spark, options.data), options)


def _add_output_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        metavar="PATH",
        help=f"{_TABLE_OUTPUT_HELP}; else some rows are shown",
    )


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        write_table(df, options.output)
    else:
        df.show(truncate=False)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
