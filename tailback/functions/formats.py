"""The four JSON message formats and their key-to-column mappings."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct, to_json, when

from tailback.functions import strict_json

# Consumers need every key to be present, even when its value is null.
_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}


class Field(NamedTuple):
    key: str
    column: str
    sql_type: str


@dataclass(frozen=True)
class MessageFormat:
    """Schema of a flat JSON message. The first key holds the road id and identifies the type."""

    fields: tuple[Field, ...]

    @classmethod
    def of(cls, *fields: tuple[str, str, str]) -> "MessageFormat":
        return cls(tuple(Field(*field) for field in fields))

    @property
    def shape(self) -> strict_json.JsonSchema:
        return {field.key: field.sql_type for field in self.fields}

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    def only(self, *keys: str) -> "MessageFormat":
        return MessageFormat(tuple(field for field in self.fields if field.key in keys))

    def without(self, *keys: str) -> "MessageFormat":
        return MessageFormat(
            tuple(field for field in self.fields if field.key not in keys)
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Serialize each row to a single-line JSON ``payload``. NaN and infinities become null."""
        columns = [_null_if_non_finite(field).alias(field.key) for field in self.fields]
        return df.select(
            to_json(struct(*columns), _KEEP_NULLS_OPTIONS).alias("payload")
        )

    def read_back(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a directory of JSON lines from ``encode``. Too permissive for external messages."""
        schema = ", ".join(
            f"`{key}` {sql_type}" for key, sql_type in self.shape.items()
        )
        return spark.read.json(path, schema, recursiveFileLookup=True).toDF(
            *self.columns
        )

    def read_complete(self, messages_df: DataFrame) -> DataFrame:
        """Parse messages, keeping JSON objects that have every key. Mistyped values become null."""
        members = col("members")
        parsed_df = strict_json.with_json_members(
            self.candidates(messages_df), self.shape
        )
        complete_df = parsed_df.where(members["is_complete"])
        return complete_df.select("seq", "received_at", *self.named(members))

    def candidates(self, messages_df: DataFrame) -> DataFrame:
        """Filter out messages that cannot contain this format's id key."""
        return messages_df.where(
            strict_json.may_have_key(col("payload"), self.fields[0].key)
        )

    def named(self, members: Column) -> list[Column]:
        """Extract each JSON key from the ``members`` struct, aliased to its column name."""
        return [members[field.key].alias(field.column) for field in self.fields]


def read_mixed_messages(
    spark: SparkSession,
    path: str,
    segment_fmt: MessageFormat,
    intersection_fmt: MessageFormat,
) -> DataFrame:
    """Read a directory of JSON lines in either format, adding ``kind`` and ``source_id``."""
    # Read the intersection id as a variant to distinguish a JSON null from a missing key.
    discriminator = intersection_fmt.fields[0]._replace(sql_type="variant")
    fields = dict.fromkeys(
        [*segment_fmt.fields, discriminator, *intersection_fmt.fields[1:]]
    )
    df = MessageFormat(tuple(fields)).read_back(spark, path)
    kind = when(isnull("intersection_id"), "segment").otherwise("intersection")
    source_id = coalesce("segment_id", col("intersection_id").try_cast("bigint"))
    value_columns = df.drop("segment_id", "intersection_id").columns
    return df.select(kind.alias("kind"), source_id.alias("source_id"), *value_columns)


def _null_if_non_finite(field: Field) -> Column:
    value = col(field.column)
    return (
        when(F.abs(value) < float("inf"), value)
        if field.sql_type == "double"
        else value
    )


# The fields of each message as (JSON key, column name, SQL type), in published order.
SEGMENT_READING = MessageFormat.of(
    ("segmentId", "segment_id", "bigint"),
    ("grade", "grade", "string"),
    ("vFree", "v_free", "int"),
    ("q", "q", "double"),
    ("v", "v", "double"),
    ("k", "k", "double"),
    ("timestamp", "event_ms", "bigint"),
    ("kJam", "k_jam", "int"),
)
INTERSECTION_READING = MessageFormat.of(
    ("intersectionId", "intersection_id", "bigint"),
    ("avgSpeed", "avg_speed", "double"),
    ("vehicleCount", "vehicle_count", "int"),
    ("timestamp", "event_ms", "bigint"),
)
SEGMENT_WARNING = MessageFormat.of(
    ("segmentId", "segment_id", "bigint"),
    ("grade", "grade", "string"),
    ("avgSpeed", "avg_speed", "double"),
    ("totalVehicles", "total_vehicles", "double"),
    ("windowStart", "window_start", "bigint"),
    ("windowEnd", "window_end", "bigint"),
    ("level", "level", "string"),
    ("timestamp", "emitted_at", "string"),
)
INTERSECTION_WARNING = MessageFormat.of(
    ("intersectionId", "intersection_id", "bigint"),
    ("avgSpeed", "avg_speed", "double"),
    ("vehicleCount", "vehicle_count", "bigint"),
    ("windowStart", "window_start", "bigint"),
    ("windowEnd", "window_end", "bigint"),
    ("warning", "warning", "string"),
    ("timestamp", "emitted_at", "string"),
)
