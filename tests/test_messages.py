"""Tests for JSON message parsing and serialization. All malformed payloads are synthetic."""

import json
from datetime import UTC, datetime
from decimal import Decimal
from random import Random

from tailback.functions import formats, strict_json
from tailback.operators import reading_messages, warning_messages
from tailback.operators.grading import intersection_warnings, segment_warnings
from tailback.operators.history import to_history_rows
from tests.builders import (
    column,
    crossing_json,
    messages,
    reading,
    reading_json,
    readings,
    tuples,
    warning_json,
)

VALID_READING = reading_json(0)
VALID_WARNING = warning_json()


def with_json_field(payload: str, field: str) -> str:
    """Append a field to a JSON object, where it overrides any earlier field with the same key."""
    return f"{payload[:-1]}, {field}}}"


READING_CASES = {
    VALID_READING: None,
    f"\n {VALID_READING}\t": None,
    with_json_field(VALID_READING, '"q": 7'): None,
    with_json_field(VALID_READING, '"grade": "7"'): None,
    with_json_field(VALID_READING, '"note": {"v": "}", "v": [1e999]}'): None,
    with_json_field(VALID_READING, '"note": ' + "9" * 200_000): None,
    with_json_field(
        VALID_READING, '"note": ' + '{"a":[' * 5_000 + "1" + "]}" * 5_000
    ): None,
    with_json_field(VALID_READING, '"note": "' + "\\n:" * 50_000 + '"'): None,
    '{"v": "n/a", ' + VALID_READING[1:]: None,
    VALID_READING.replace("segmentId", "\\u0073egmentId"): None,
    crossing_json(0): None,
    None: "blank",
    " \t\r\n": "blank",
    "null": "not_object",
    f"[{VALID_READING}]": "not_object",
    VALID_READING[:-1]: "not_object",
    VALID_READING + " #retry": "not_object",
    VALID_READING + VALID_READING: "not_object",
    VALID_READING + "] {}": "not_object",
    VALID_READING + ',{"_guard":"guard"}]}': "not_object",
    VALID_READING + '],"three":[{},' + VALID_READING: "not_object",
    with_json_field(VALID_READING, '"v": 01'): "not_object",
    with_json_field(VALID_READING, "7: 7"): "not_object",
    VALID_READING.replace('"', "'"): "not_object",
    with_json_field(VALID_READING, '"other": NaN'): "not_object",
    "{}": "missing_key",
    VALID_READING.replace('"k"', '"K"'): "missing_key",
    with_json_field(VALID_READING, '"v": null'): "bad_value",
    with_json_field(VALID_READING, '"v": "50"'): "bad_value",
    with_json_field(VALID_READING, '"v": 1e999'): "bad_value",
    with_json_field(VALID_READING, '"grade": 7'): "bad_value",
    with_json_field(VALID_READING, '"grade": {"a": 1, "a": 2}'): "bad_value",
    with_json_field(
        VALID_READING, '"v": ' + '{"a":' * 990 + "1" + "}" * 990
    ): "bad_value",
    with_json_field(VALID_READING, '"segmentId": 7.0'): "bad_value",
    with_json_field(VALID_READING, f'"segmentId": {2**63}'): "bad_value",
    with_json_field(VALID_READING, '"timestamp": -1'): "bad_value",
    with_json_field(crossing_json(0), f'"vehicleCount": {2**31}'): "bad_value",
}

WARNING_CASES = {
    VALID_WARNING: ("stored", None, True),
    warning_json(level=None, avgSpeed=None): ("stored", None, True),
    warning_json(grade="𝄞" * 20, totalVehicles=-99_999_999.994): ("stored", None, True),
    "": ("blank", None, False),
    VALID_WARNING + "x": ("not_object", None, False),
    crossing_json(0): ("missing_key", "segmentId", False),
    VALID_WARNING.replace("level", "LEVEL"): ("missing_key", "level", False),
    warning_json(grade=None, segmentId="7"): ("null_value", "grade", True),
    warning_json(windowEnd=1.0, grade="x" * 21): ("wrong_type", "windowEnd", True),
    warning_json(avgSpeed="Infinity"): ("wrong_type", "avgSpeed", True),
    with_json_field(VALID_WARNING, '"avgSpeed": {"a": 1, "a": 2}'): (
        "wrong_type",
        "avgSpeed",
        True,
    ),
    '{"avgSpeed": {"a": 1, "a": 2}, ' + VALID_WARNING[1:]: ("stored", None, True),
    with_json_field(VALID_WARNING, '"avgSpeed": 1e-999999999'): ("stored", None, True),
    warning_json(level=True): ("wrong_type", "level", True),
    warning_json(level="x" * 21, avgSpeed=1e9): ("too_long", "level", True),
    warning_json(totalVehicles=99_999_999.995): ("overflow", "totalVehicles", True),
    with_json_field(VALID_WARNING, '"avgSpeed": 1e999'): ("overflow", "avgSpeed", True),
}


def test_reading_messages_are_parsed_or_quarantined_with_reason(spark):
    messages_df = messages(spark, list(READING_CASES))
    reasons = dict(tuples(reading_messages.quarantine(messages_df), "seq", "reason"))
    assert {
        payload: reasons.get(seq) for seq, payload in enumerate(READING_CASES)
    } == READING_CASES
    parsed_seqs = column(reading_messages.parse_segment_readings(messages_df), "seq")
    parsed_seqs += column(
        reading_messages.parse_intersection_readings(messages_df), "seq"
    )
    assert sorted([*parsed_seqs, *reasons]) == list(range(len(READING_CASES)))


def test_warning_validation_returns_first_matching_outcome(spark):
    validated_df = warning_messages.validate_messages(
        messages(spark, list(WARNING_CASES))
    )
    results = [
        row[1:]
        for row in tuples(validated_df, "seq", "outcome", "bad_field", "accepted")
    ]
    assert dict(zip(WARNING_CASES, results)) == WARNING_CASES


def test_stored_decimals_are_rounded_from_exact_json_literals(spark):
    literals = ["2.675", "-2.675", "2.674" + "9" * 40, "2675e-3", "7"]
    messages_df = messages(
        spark,
        [with_json_field(VALID_WARNING, f'"avgSpeed": {text}') for text in literals],
    )
    stored_speeds = column(
        to_history_rows(warning_messages.validate_messages(messages_df)),
        "avg_speed",
        "seq",
    )
    assert stored_speeds == [
        Decimal(text) for text in ("2.68", "-2.68", "2.67", "2.68", "7.00")
    ]


def test_strict_parser_matches_stdlib_json_on_fuzzed_input(spark):
    rng = Random(3)
    schema = {"a": "bigint", "b": "double", "c": "string"}
    seeds = [
        '{"a": 10, "b": -2.5, "c": "x"}',
        '{"c":"1\\n","a":0,"z":[{"b":1}],"b":1e2,"a":-7}',
    ]
    fragments = [
        *'{}[]",:\\ -.e01\t\n',
        "",
        "null",
        "true",
        "NaN",
        '"a":',
        '"c":5,',
        '"b":"NaN",',
    ]

    def mutate(text: str) -> str:
        pos = rng.randrange(len(text) + 1)
        return text[:pos] + rng.choice(fragments) + text[pos + rng.randrange(3) :]

    def reject_constant(constant: str):
        raise ValueError(constant)

    def parse_with_stdlib(text: str) -> tuple | None:
        try:
            parsed = json.loads(text, parse_constant=reject_constant)
        except ValueError:
            return None
        if not isinstance(parsed, dict):
            return None
        allowed_types = {"a": (int,), "b": (int, float), "c": (str,)}
        values = [
            parsed[key] if type(parsed.get(key)) in allowed_types[key] else None
            for key in schema
        ]
        return (*values, parsed.keys() >= schema.keys())

    payloads = [mutate(rng.choice(seeds)) for _ in range(4_000)]
    payloads += [mutate(payload) for payload in payloads]
    parsed_df = strict_json.with_json_members(messages(spark, payloads), schema).select(
        "payload", "members"
    )
    expected = {payload: parse_with_stdlib(payload) for payload in payloads}
    assert dict(parsed_df.collect()) == expected
    assert sum(values is not None for values in expected.values()) > 300


def test_published_warnings_have_expected_keys_and_utc_timestamp(spark):
    segment_warnings_df = segment_warnings(readings(spark, [reading(0, 10)]))
    intersection_readings_df = reading_messages.parse_intersection_readings(
        messages(spark, [crossing_json(0)])
    )
    segment_payload, intersection_payload = (
        json.loads(warning_messages.encode_warnings(df, message_format).first().payload)
        for df, message_format in [
            (segment_warnings_df, formats.SEGMENT_WARNING),
            (
                intersection_warnings(intersection_readings_df),
                formats.INTERSECTION_WARNING,
            ),
        ]
    )
    assert " ".join(segment_payload) == (
        "segmentId grade avgSpeed totalVehicles windowStart windowEnd level timestamp"
    )
    assert " ".join(intersection_payload) == (
        "intersectionId avgSpeed vehicleCount windowStart windowEnd warning timestamp"
    )
    emitted_at = datetime.fromisoformat(segment_payload["timestamp"]).replace(
        tzinfo=UTC
    )
    assert abs((datetime.now(UTC) - emitted_at).total_seconds()) < 600
