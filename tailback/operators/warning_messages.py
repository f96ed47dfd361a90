"""JSON serialization and consumer-side validation of warning messages.

A message is *accepted* if it is a single JSON object with all required segment warning keys,
regardless of their values. Accepted messages appear on the dashboard. A message is *stored* if it
also satisfies the history table's constraints.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, current_timestamp, get, length, lit, when

from tailback.functions import formats, strict_json
from tailback.functions.formats import MessageFormat
from tailback.functions.once import with_column_no_inline
from tailback.functions.rules import is_warning_level
from tailback.functions.times import format_iso_timestamp
from tailback.functions.validity import is_valid_time

REQUIRED_FORMAT = formats.SEGMENT_WARNING.without("timestamp")
STORED = "stored"
REJECTED_OUTCOMES = ("blank", "not_object", "missing_key")

# Column constraints of the history table.
NOT_NULL_KEYS = ("segmentId", "grade")
MAX_TEXT_LENGTH = 20
MEASURE_TYPE = "decimal(10,2)"


def encode_warnings(warnings: DataFrame, message_format: MessageFormat) -> DataFrame:
    """Serialize each warning to a JSON ``payload`` with its emission timestamp."""
    return message_format.encode(
        warnings.withColumn("emitted_at", format_iso_timestamp(current_timestamp()))
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add the parsed fields, ``outcome``, ``bad_field`` and an ``accepted`` flag to each message.

    Values of the wrong JSON type become null. ``stored_speed`` and ``stored_vehicles`` use the
    history table's decimal type and are rounded directly from the raw JSON number text.
    """
    payload = col("payload")
    tokens = col("tokens")
    first_error = when(
        tokens.isNull(), array(strict_json.payload_error_reason(payload))
    )
    for outcome, key, is_violated in _validation_rules(tokens):
        first_error = first_error.when(is_violated, lit([outcome, key]))
    parsed_columns = [
        strict_json.cast_token(tokens[key], sql_type).alias(column)
        for key, column, sql_type in (
            *REQUIRED_FORMAT.fields,
            ("avgSpeed", "stored_speed", MEASURE_TYPE),
            ("totalVehicles", "stored_vehicles", MEASURE_TYPE),
        )
    ]
    tokenized = with_column_no_inline(
        messages, "tokens", strict_json.tokens(payload, REQUIRED_FORMAT.shape)
    )
    validated = with_column_no_inline(
        tokenized, "verdict", first_error.otherwise(lit([STORED]))
    )
    return validated.select(
        *messages.columns,
        *parsed_columns,
        get("verdict", 0).alias("outcome"),
        get("verdict", 1).alias("bad_field"),
        (~get("verdict", 0).isin(*REJECTED_OUTCOMES)).alias("accepted"),
    )


def accepted_warnings(messages: DataFrame) -> DataFrame:
    """Parse the accepted messages without checking the history table's constraints."""
    return REQUIRED_FORMAT.read_complete(messages)


def segment_warning_events(messages: DataFrame) -> DataFrame:
    """Return accepted severe or risky warnings that have a segment ID and a valid window start."""
    is_valid = (
        col("segment_id").isNotNull()
        & is_valid_time("window_start")
        & is_warning_level()
    )
    events = accepted_warnings(messages).where(is_valid)
    return events.select("seq", "received_at", "segment_id", "window_start", "level")


def intersection_warning_events(messages: DataFrame) -> DataFrame:
    """Return parsed messages that have an intersection ID and a valid window start."""
    required_format = formats.INTERSECTION_WARNING.only("intersectionId", "windowStart")
    is_valid = col("intersection_id").isNotNull() & is_valid_time("window_start")
    return required_format.read_complete(messages).where(is_valid)


def _validation_rules(tokens: Column) -> list[tuple[str, str, Column]]:
    """Return the history table's checks as (outcome, key, failure condition), most severe first."""

    def fails_cast(key: str, sql_type: str) -> Column:
        token = tokens[key]
        return (
            ~strict_json.is_json_null(token)
            & strict_json.cast_token(token, sql_type).isNull()
        )

    def is_too_long(key: str) -> Column:
        return length(strict_json.cast_token(tokens[key], "string")) > MAX_TEXT_LENGTH

    field_types = REQUIRED_FORMAT.shape
    string_keys = [key for key in field_types if field_types[key] == "string"]
    measure_keys = [key for key in field_types if field_types[key] == "double"]
    return [
        *(("missing_key", key, tokens[key].isNull()) for key in field_types),
        *(
            ("null_value", key, strict_json.is_json_null(tokens[key]))
            for key in NOT_NULL_KEYS
        ),
        *(
            ("wrong_type", key, fails_cast(key, field_types[key]))
            for key in field_types
        ),
        *(("too_long", key, is_too_long(key)) for key in string_keys),
        *(("overflow", key, fails_cast(key, MEASURE_TYPE)) for key in measure_keys),
    ]
