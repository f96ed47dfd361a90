"""Parquet table definitions for a data directory, and helpers for writing output tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tailback.sources.folders import Location

# Message envelope shared by all channels. seq is the arrival order.
MESSAGE_SCHEMA = "seq bigint, received_at timestamp, payload string"


@dataclass(frozen=True)
class Table:
    """A table stored in a data directory as ``<name>.parquet``, either a file or a directory."""

    name: str
    schema: str

    def path_in(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read ``path`` with this table's schema, dropping undeclared partition columns."""
        schema = StructType.fromDDL(self.schema)
        return spark.read.schema(schema).parquet(path).select(*schema.names)

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read this table from a data directory."""
        return self.read(spark, self.path_in(data_dir))

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns in schema order and cast them to the declared types."""
        fields = StructType.fromDDL(self.schema).fields
        columns = [
            col(field.name).cast(field.dataType).alias(field.name) for field in fields
        ]
        return df.select(*columns)


READING_MESSAGES = Table("reading_messages", MESSAGE_SCHEMA)
WARNING_MESSAGES = Table("warning_messages", MESSAGE_SCHEMA)
SEGMENT_READINGS = Table(
    "segment_readings",
    "seq bigint, segment_id bigint, grade string, v_free int, q double, v double, k double,"
    " event_ms bigint, k_jam int, received_at timestamp",
)
INTERSECTION_READINGS = Table(
    "intersection_readings",
    "intersection_id bigint, avg_speed double, vehicle_count int, event_ms bigint",
)
DENSITY_SAMPLES = Table(
    "density_samples", "segment_id bigint, k double, event_ms bigint"
)
WARNING_HISTORY = Table(
    "warning_history",
    "warning_id bigint, segment_id bigint, grade string, avg_speed decimal(10,2),"
    " total_vehicles decimal(10,2), window_start bigint, window_end bigint,"
    " warning_level string, warning_time timestamp",
)
ROAD_SEGMENTS = Table(
    "road_segments", "segment_id bigint, grade string, v_free int, k_jam int"
)
ROAD_LINKS = Table(
    "road_links",
    "segment_id bigint, from_intersection_id bigint, to_intersection_id bigint, length_m int",
)
CAUSE_REPORTS = Table(
    "cause_reports",
    "report_id bigint, segment_id bigint, window_start bigint, cause string, reported_at timestamp",
)


def overwrite_output(
    df: DataFrame, path: str, file_format: str, *partition_by: str
) -> None:
    """Overwrite a previous run's output, raising if the directory contains anything else."""
    output_prefixes = (
        "part-",
        "_SUCCESS",
        "_temporary",
        *(f"{column}=" for column in partition_by),
    )
    for name in Location(df.sparkSession, path).names():
        if not name.startswith(output_prefixes):
            raise FileExistsError(
                f"{path} holds {name}, which is not this job's output"
            )
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).save(path, file_format)


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write or overwrite a Parquet table and return a DataFrame that reads it back."""
    overwrite_output(df, path, "parquet", *partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
