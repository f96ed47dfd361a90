"""Batch jobs that compute warnings from typed archives or by replaying a raw message log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull

from tailback.config import DEFAULT_SETTINGS, Settings
from tailback.functions import formats
from tailback.functions.exact import MICROS_PER_UNIT
from tailback.operators import grading, reading_messages, windows
from tailback.operators.warning_messages import encode_warnings
from tailback.scaling.lineage import cached
from tailback.sources.channels import LinesChannel, Source
from tailback.sources.tables import INTERSECTION_READINGS, SEGMENT_READINGS, write_table


def write_segment_warnings(
    spark: SparkSession,
    archive_path: str,
    output_path: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write and return a table of warnings computed from archived segment readings."""
    readings = SEGMENT_READINGS.read(spark, archive_path)
    return write_table(grading.segment_warnings(readings, settings), output_path)


def write_intersection_warnings(
    spark: SparkSession,
    archive_path: str,
    output_path: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write and return a table of warnings computed from archived intersection readings."""
    readings = INTERSECTION_READINGS.read(spark, archive_path)
    return write_table(grading.intersection_warnings(readings, settings), output_path)


def replay_log(
    spark: SparkSession,
    source: Source,
    output_path: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Replay a full raw message log through both warning jobs without dropping late readings.

    Overwrites the warnings in ``output_path``, in the JSON Lines format that the streaming jobs
    publish. Both warning types are read back and returned with a common schema.
    """
    readings = reading_messages.parse_all_readings(source.read(spark))
    with cached(
        windows.partial_totals_by_grade(readings, settings.window)
    ) as partial_totals:
        segment_windows = windows.windows_from_partial_totals(
            partial_totals.where(isnotnull("grade")), settings.window
        )
        vehicle_count = (col("flow_sum") / MICROS_PER_UNIT).cast("long")
        intersection_windows = partial_totals.where(isnull("grade")).withColumns(
            {"intersection_id": col("segment_id"), "vehicle_count": vehicle_count}
        )
        segment_warnings = grading.warnings_from_windows(
            segment_windows, settings.segment
        )
        intersection_warnings = grading.congested_intersections(
            intersection_windows, settings.intersection
        )
        LinesChannel(output_path).replace(
            encode_warnings(segment_warnings, formats.SEGMENT_WARNING).union(
                encode_warnings(intersection_warnings, formats.INTERSECTION_WARNING)
            )
        )
    messages = formats.read_mixed_messages(
        spark, output_path, formats.SEGMENT_WARNING, formats.INTERSECTION_WARNING
    )
    vehicles = coalesce("total_vehicles", "vehicle_count").alias("vehicles")
    return messages.select(
        "kind",
        "source_id",
        "window_start",
        "window_end",
        "grade",
        "avg_speed",
        vehicles,
        "level",
    )
