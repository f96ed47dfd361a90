"""Dashboard tables: recent warnings, the feed and the per-minute trend.

All are built from accepted warnings, so a warning rejected by the history table is still shown.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    format_string,
    lit,
    posexplode,
    sort_array,
    struct,
    unix_millis,
    upper,
    when,
)

from tailback.functions import times
from tailback.functions.rules import RISKY, SEVERE, level_counts
from tailback.functions.validity import is_valid_time
from tailback.operators.warning_messages import REQUIRED_FORMAT

FEED_LENGTH = 20
CHART_POINTS = 10
FEED_INPUT_COLUMNS = (
    "seq",
    "level",
    "segment_id",
    "grade",
    "avg_speed",
    "total_vehicles",
    "window_start",
)
FEED_COLUMNS = (
    "list_position",
    "seq",
    "level_label",
    "display_class",
    "segment_id",
    "grade",
    "avg_speed",
    "total_vehicles",
    "window_clock",
    "display_line",
)
# Lines of files from the same millisecond can share a seq; window and segment break ties.
_ARRIVAL_ORDER = ["seq", "window_start", "segment_id"]


def recent_warnings(accepted: DataFrame, limit: int = FEED_LENGTH) -> DataFrame:
    """Return the latest warnings, oldest first, for replay to a newly opened dashboard."""
    warnings = accepted.select("seq", *REQUIRED_FORMAT.columns)
    return _last(warnings, _ARRIVAL_ORDER, limit, "list_position", oldest_first=True)


def build_feed(accepted: DataFrame, limit: int = FEED_LENGTH) -> DataFrame:
    """Return the latest warnings with a non-null level, newest first, formatted for display.

    ``FEED_INPUT_COLUMNS`` are retained so the feed can be updated incrementally with new warnings.
    """
    warnings = _filter_displayable(accepted).select(*FEED_INPUT_COLUMNS)
    latest = _last(warnings, _ARRIVAL_ORDER, limit, "list_position", oldest_first=False)
    time_of_day = when(
        is_valid_time("window_start"), times.format_time_of_day(col("window_start"))
    )
    labelled = latest.withColumns(
        {
            "level_label": upper("level"),
            "display_class": when(col("level") == SEVERE, SEVERE).otherwise(RISKY),
            "window_clock": time_of_day,
        }
    )
    measures = [
        col(name).try_cast("decimal(18,2)") for name in ("avg_speed", "total_vehicles")
    ]
    display_values = [
        *map(col, ("level_label", "segment_id", "grade")),
        *measures,
        col("window_clock"),
    ]
    parts = [coalesce(value.cast("string"), lit("?")) for value in display_values]
    line = format_string("[%s] segment %s (%s): %s km/h, %s vehicles at %s", *parts)
    return labelled.withColumn("display_line", line)


def minute_of_receipt() -> Column:
    return times.truncate_timestamp(col("received_at"), times.MINUTE_MS).alias(
        "minute_start"
    )


def minute_counts(accepted: DataFrame) -> DataFrame:
    """Count severe and risky warnings per receipt minute. Other levels add a row but no count."""
    return _with_minute_label(
        _filter_displayable(accepted).groupBy(minute_of_receipt()).agg(*level_counts())
    )


def merge_minute_counts(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Sum two ``minute_counts`` results by minute."""
    sums = [F.sum(level).alias(level) for level in (SEVERE, RISKY)]
    combined = stored.select(*new.columns).union(new)
    return _with_minute_label(combined.groupBy("minute_start").agg(*sums))


def chart(minutes: DataFrame, points: int = CHART_POINTS) -> DataFrame:
    """Return the latest minutes with warnings, not necessarily consecutive, numbered oldest first."""
    return _last(minutes, ["minute_start"], points, "chart_position", oldest_first=True)


def with_chart_positions(minutes: DataFrame, charted: DataFrame) -> DataFrame:
    """Add ``chart_position`` to all minutes; it is null for those not selected by ``chart``."""
    return minutes.join(
        charted.select("minute_start", "chart_position"), "minute_start", "left"
    )


def _filter_displayable(accepted: DataFrame) -> DataFrame:
    return accepted.where(col("level").isNotNull())


def _last(
    df: DataFrame,
    sort_keys: list[str],
    limit: int,
    position_column: str,
    oldest_first: bool,
) -> DataFrame:
    """Return the last ``limit`` rows with 1-based positions. Each task keeps only its local top N."""
    latest = df.orderBy(*map(desc, sort_keys)).limit(limit)
    entries = collect_list(struct(*sort_keys, *df.drop(*sort_keys).columns))
    collected = latest.agg(sort_array(entries, asc=oldest_first).alias("entries"))
    return collected.select(posexplode("entries").alias("place", "entry")).select(
        (col("place") + 1).alias(position_column),
        *(f"entry.{name}" for name in df.columns),
    )


def _with_minute_label(minutes: DataFrame) -> DataFrame:
    label = times.minute_label(unix_millis("minute_start")).alias("minute_label")
    return minutes.select("minute_start", label, SEVERE, RISKY)
