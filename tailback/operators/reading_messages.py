"""Convert between raw messages and typed readings. A malformed message never fails a job.

A message is a valid reading if it is exactly one standard JSON object whose required keys have the
expected JSON types and valid values. Extra keys are ignored; duplicate keys take the last value.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
)

from tailback.functions import formats, strict_json, validity
from tailback.functions.formats import MessageFormat
from tailback.functions.rules import SECONDS_PER_HOUR


@dataclass(frozen=True)
class ReadingKind:
    """Required fields and validation rule for one of the two reading kinds in the raw stream."""

    name: str
    needed: MessageFormat
    is_valid: Callable[[str], Column]


SEGMENT = ReadingKind(
    "segment",
    formats.SEGMENT_READING.without("vFree", "kJam"),
    validity.valid_segment_reading,
)
INTERSECTION = ReadingKind(
    "intersection", formats.INTERSECTION_READING, validity.valid_intersection_reading
)


def decode(messages: DataFrame, *kinds: ReadingKind) -> DataFrame:
    """Parse each payload once, adding a struct of values per kind and an ``outline`` error column.

    ``outline`` is null if the payload is an object with all required keys of at least one kind,
    and the rejection reason otherwise. Pass the result to ``extract_valid_readings`` and
    ``extract_rejected_messages``.
    """
    payload = col("payload")
    members = col("members")
    parsed = strict_json.with_json_members(
        messages, *(kind.needed.shape for kind in kinds)
    )
    parse_error = when(members.isNull(), strict_json.payload_error_reason(payload))
    return parsed.select(
        *messages.columns,
        parse_error.when(~members["is_complete"], "missing_key").alias("outline"),
        *(struct(*kind.needed.named(members)).alias(kind.name) for kind in kinds),
    )


def extract_valid_readings(decoded: DataFrame, kind: ReadingKind) -> DataFrame:
    """Return valid readings of one kind, with each message's ``seq`` and ``received_at``."""
    return decoded.where(_is_valid(kind)).select("seq", "received_at", f"{kind.name}.*")


def extract_rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return messages that are invalid for both kinds, with their raw payload and a ``reason``.

    The reason is the first match among ``blank``, ``not_object``, ``missing_key`` and ``bad_value``.
    """
    reason = coalesce("outline", lit("bad_value")).alias("reason")
    return decoded.where(_is_rejected()).select("seq", "received_at", reason, "payload")


def without_valid_payloads(decoded: DataFrame) -> DataFrame:
    """Null out the payload of valid messages, which makes the rows much cheaper to persist."""
    return decoded.withColumn("payload", when(_is_rejected(), col("payload")))


def parse_segment_readings(messages: DataFrame) -> DataFrame:
    """Parse valid segment readings and add their flow in vehicles per second."""
    readings = _parse(messages, SEGMENT)
    return readings.withColumn("vehicles_per_second", col("q") / SECONDS_PER_HOUR)


def parse_intersection_readings(messages: DataFrame) -> DataFrame:
    """Parse valid intersection readings."""
    return _parse(messages, INTERSECTION)


def parse_all_readings(messages: DataFrame) -> DataFrame:
    """Parse valid readings of both kinds in a single pass, using segment reading column names.

    Intersection readings have a null ``grade`` and their vehicle count in ``q``.
    """
    schema = (
        "struct<segment_id bigint, grade string, q double, v double, event_ms bigint>"
    )
    segment = col(SEGMENT.name)
    intersection = col(INTERSECTION.name)
    count = intersection.vehicle_count
    speed = intersection.avg_speed
    fields_by_kind = {
        SEGMENT: (
            segment.segment_id,
            segment.grade,
            segment.q,
            segment.v,
            segment.event_ms,
        ),
        INTERSECTION: (
            intersection.intersection_id,
            lit(None),
            count,
            speed,
            intersection.event_ms,
        ),
    }
    structs = [
        when(_is_valid(kind), struct(*fields_by_kind[kind]).cast(schema))
        for kind in fields_by_kind
    ]
    return decode(messages, *fields_by_kind).select(
        "seq", inline(array_compact(array(*structs)))
    )


def quarantine(messages: DataFrame) -> DataFrame:
    """Return the messages rejected by both parsers."""
    return extract_rejected_messages(decode(messages, SEGMENT, INTERSECTION))


def encode_readings(segments: DataFrame, intersections: DataFrame) -> DataFrame:
    """Serialize every row of both archives, valid or not, to a raw message ``payload``."""
    return formats.SEGMENT_READING.encode(segments).union(
        formats.INTERSECTION_READING.encode(intersections)
    )


def _parse(messages: DataFrame, kind: ReadingKind) -> DataFrame:
    return extract_valid_readings(
        decode(kind.needed.candidates(messages), kind), kind
    ).drop("received_at")


def _is_valid(kind: ReadingKind) -> Column:
    return col("outline").isNull() & kind.is_valid(f"{kind.name}.")


def _is_rejected() -> Column:
    return ~coalesce(_is_valid(SEGMENT) | _is_valid(INTERSECTION), lit(False))
