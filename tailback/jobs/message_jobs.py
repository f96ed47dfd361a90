"""Jobs that serialize typed tables to raw messages and quarantine invalid messages."""

from pyspark.sql import DataFrame, SparkSession

from tailback.functions import formats
from tailback.operators import reading_messages, roads
from tailback.scaling.tasks import has_too_few_row_groups, repartition_across_cores
from tailback.sources import tables
from tailback.sources.channels import LinesChannel, Source


def publish_archives(
    spark: SparkSession, segment_path: str, intersection_path: str, output_path: str
) -> DataFrame:
    """Write every archived reading as a raw JSON message, and return the messages read back."""
    segments = tables.SEGMENT_READINGS.read(spark, segment_path)
    intersections = tables.INTERSECTION_READINGS.read(spark, intersection_path)
    if has_too_few_row_groups(spark, segment_path):
        segments = repartition_across_cores(segments)
    LinesChannel(output_path).replace(
        reading_messages.encode_readings(segments, intersections)
    )
    messages = formats.read_mixed_messages(
        spark, output_path, formats.SEGMENT_READING, formats.INTERSECTION_READING
    )
    leading_cols = ["kind", "source_id", "event_ms"]
    return messages.select(*leading_cols, *messages.drop(*leading_cols).columns)


def publish_modelled_readings(
    spark: SparkSession, samples_path: str, register: str, output_path: str
) -> DataFrame:
    """Write a raw segment message per valid density sample, and return the messages read back."""
    readings = roads.readings_from_densities(
        tables.DENSITY_SAMPLES.read(spark, samples_path),
        tables.ROAD_SEGMENTS.read(spark, register),
    )
    LinesChannel(output_path).replace(formats.SEGMENT_READING.encode(readings))
    return formats.SEGMENT_READING.read_back(spark, output_path)


def write_quarantine(
    spark: SparkSession, source: Source, output_path: str
) -> DataFrame:
    """Write messages rejected by both warning jobs to a quarantine table, and return that table."""
    return tables.write_table(
        reading_messages.quarantine(source.read(spark)), output_path
    )
