"""Strict JSON parsing with built-in functions, independent of the session configuration.

By default ``from_json`` is lenient: it accepts single quotes and trailing text, coerces numbers to
strings and cannot distinguish a missing key from a null. ``tokens`` handles all of these strictly.
``with_json_members`` is equally strict but faster, as it uses ``from_json`` directly where safe.
Ignored keys may hold any value. If a required key is nested over a thousand levels deep, Spark
cannot return its value and the payload is treated as not being a JSON object.
"""

import operator
from collections.abc import Collection, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    octet_length,
    regexp_replace,
    struct,
    substr,
    substring_index,
    when,
)

from tailback.functions.once import bind_once, with_column_no_inline

# Maps each required key of a message type to the SQL type of its value.
JsonSchema = Mapping[str, str]

_CORRUPT_RECORD_COLUMN = "_unreadable"
_GUARD = "_guard"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
# Matches the start of a number, array, object or boolean that was coerced to a string.
_MAYBE_NON_STRING_PATTERN = r'\A(?:[-\d\[{"]|true|false)'

# Anchored at the previous match: punctuation and keys, then a string's content or a literal.
_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
_LITERAL_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?|true|false|null"
_NEXT_VALUE_PATTERN = rf'\G((?:[\s{{}}\[\],]++|"{_STRING_CONTENT_PATTERN}"\s*+:)*+)(?:"({_STRING_CONTENT_PATTERN})"|({_LITERAL_PATTERN})(?!\s*:))'


def with_json_members(messages: DataFrame, *schemas: JsonSchema) -> DataFrame:
    """Parse ``payload`` into a ``members`` struct, which is null unless it is a valid JSON object.

    Values are cast as in ``cast_token``. The ``is_complete`` field is true if the object has every
    key of at least one schema, regardless of the values.
    """
    field_types = reduce(operator.or_, map(dict, schemas))
    payload = col("payload")
    parsed = col("members")

    def matches_any_schema(members: Column) -> Column:
        matches = (
            _all_of(members[key].isNotNull() for key in schema) for schema in schemas
        )
        return reduce(operator.or_, matches)

    def members_from_tokens(token_struct: Column) -> Column:
        values = [
            cast_token(token_struct[key], sql_type).alias(key)
            for key, sql_type in field_types.items()
        ]
        is_complete = matches_any_schema(token_struct).alias("is_complete")
        return when(token_struct.isNotNull(), struct(*values, is_complete))

    before_brace = substring_index(payload, "}", 1)
    ends_at_first_brace = octet_length(before_brace) + 1 == octet_length(payload)
    string_values = [
        parsed[key] for key, sql_type in field_types.items() if sql_type == "string"
    ]
    string_checks = (
        value.isNull() | ~value.rlike(_MAYBE_NON_STRING_PATTERN)
        for value in string_values
    )
    is_simple_object = parsed[_CORRUPT_RECORD_COLUMN].isNull() & ends_at_first_brace
    use_fast_path = _all_of(
        [is_simple_object, matches_any_schema(parsed), *string_checks]
    )
    fast_result = struct(
        *(parsed[key].alias(key) for key in field_types), lit(True).alias("is_complete")
    )
    members = when(use_fast_path, fast_result).otherwise(
        bind_once(tokens(payload, field_types), members_from_tokens)
    )
    parsed_df = messages.withColumn("members", _from_json(payload, field_types))
    return with_column_no_inline(parsed_df, "members", members)


def tokens(payload: Column, keys: Collection[str]) -> Column:
    """Return a struct of tokens by top-level key, or null unless given a single valid JSON object.

    A token is a string that preserves its value's JSON type: ``:content`` for a string,
    ``literal:`` for a literal, or the text of an array or object. A missing key has a null token.

    Values are rewritten as tokens, then the payload is parsed in an array between two guard
    elements. The guards contain no tokens, so leading or trailing text cannot be mistaken for them.
    """
    tokenized = regexp_replace(payload, _NEXT_VALUE_PATTERN, '$1"$3:$2"')
    guard = f'{{"{_GUARD}":"guard"}}'
    wrapped = concat(lit(f'{{"three":[{guard},'), tokenized, lit(f",{guard}]}}"))
    fields = ", ".join(f"`{key}`: string" for key in (*keys, _GUARD))

    def unwrap_payload(parsed: Column) -> Column:
        before, members, after = (get(parsed["three"], index) for index in range(3))
        has_guards = (before[_GUARD] == "guard") & (after[_GUARD] == "guard")
        return when(parsed[_CORRUPT_RECORD_COLUMN].isNull() & has_guards, members)

    return bind_once(
        _from_json(wrapped, {"three": f"array<struct<{fields}>>"}), unwrap_payload
    )


def cast_token(token: Column, sql_type: str) -> Column:
    """Cast a token to string, int, bigint, double or decimal; null on a JSON type mismatch.

    Integers must have no fraction or exponent. Decimals are rounded from the literal text, with
    ties away from zero. Overflow returns null, or infinity for a double.
    """
    if sql_type == "string":
        return when(token.startswith(":"), substr(token, lit(2)))
    literal = substring_index(token, ":", 1)
    if sql_type.startswith("decimal"):
        # Rounding a number with a very large negative exponent would expand all of its zeros.
        literal = when(literal.try_cast("double") == 0, "0").otherwise(literal)
    return literal.try_cast(sql_type)


def is_json_null(token: Column) -> Column:
    return token == "null:"


def payload_error_reason(payload: Column) -> Column:
    """Classify a payload that is not a JSON object as ``blank`` or ``not_object``."""
    return when(payload.rlike(r"[^ \t\r\n]"), "not_object").otherwise("blank")


def may_have_key(payload: Column, key: str) -> Column:
    """Prefilter cheaply to avoid parsing most messages of other types. Allows for escaped keys."""
    return payload.contains(key) | payload.contains("\\u00")


def _from_json(payload: Column, schema: JsonSchema) -> Column:
    fields = "".join(f"`{key}` {sql_type}, " for key, sql_type in schema.items())
    return from_json(
        payload, f"{fields}{_CORRUPT_RECORD_COLUMN} string", _STRICT_JSON_OPTIONS
    )


def _all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)
