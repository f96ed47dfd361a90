"""UTC date and time functions on epoch milliseconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    timestamp_millis,
    unix_micros,
    unix_millis,
    weekday,
)

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def interval(duration_ms: int) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{duration_ms} milliseconds"


def period_start(epoch_ms: Column, period_ms: Column | int) -> Column:
    """Return the start of the epoch-aligned period containing ``epoch_ms``."""
    return epoch_ms - pmod(epoch_ms, lit(period_ms))


def period_number(epoch_ms: Column, period_ms: int) -> Column:
    """Return the index of the period containing ``epoch_ms``; period 0 starts at the epoch."""
    return floor(epoch_ms / period_ms)


def utc_date(epoch_ms: Column) -> Column:
    return date_from_unix_date(period_number(epoch_ms, DAY_MS).cast("int"))


def warning_date() -> Column:
    """Return the UTC date on which a warning history row was stored."""
    return utc_date(unix_millis("warning_time")).alias("warning_date")


def utc_hour(epoch_ms: Column) -> Column:
    return _extract_time_part(epoch_ms, HOUR_MS, 24)


def is_working_day(date: Column) -> Column:
    """Check whether a date falls on Monday to Friday."""
    return weekday(date) < 5


def truncate_timestamp(timestamp: Column, period_ms: int) -> Column:
    """Truncate a timestamp to a whole second, minute or other epoch-aligned period."""
    return timestamp_millis(period_start(unix_millis(timestamp), period_ms))


def minute_label(epoch_ms: Column) -> Column:
    """Format the hour and minute without zero padding, e.g. 09:05 as ``9:5``."""
    return format_string(
        "%d:%d", utc_hour(epoch_ms), _extract_time_part(epoch_ms, MINUTE_MS, 60)
    )


def format_time_of_day(epoch_ms: Column) -> Column:
    """Format the time of day as ``HH:mm:ss``."""
    minute = _extract_time_part(epoch_ms, MINUTE_MS, 60)
    second = _extract_time_part(epoch_ms, SECOND_MS, 60)
    return format_string("%02d:%02d:%02d", utc_hour(epoch_ms), minute, second)


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ISO 8601 in UTC, with microseconds and no time zone suffix."""
    epoch_ms = unix_millis(timestamp)
    micros = pmod(unix_micros(timestamp), lit(1_000_000))
    return format_string(
        "%sT%s.%06d",
        utc_date(epoch_ms).cast("string"),
        format_time_of_day(epoch_ms),
        micros,
    )


def _extract_time_part(epoch_ms: Column, unit_ms: int, modulus: int) -> Column:
    return pmod(period_number(epoch_ms, unit_ms), lit(modulus)).cast("int")
