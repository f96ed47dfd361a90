"""Build warning history rows from messages, backfill them from readings, and deduplicate them."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    length,
    lit,
    struct,
    timestamp_millis,
    when,
)

from tailback.config import DEFAULT_SETTINGS, Settings
from tailback.functions import rules, times
from tailback.operators.warning_messages import MAX_TEXT_LENGTH, MEASURE_TYPE, STORED
from tailback.operators.windows import segment_windows
from tailback.scaling.lineage import materialize
from tailback.scaling.ordering import with_row_numbers
from tailback.sources.history_store import last_id

WINDOW_KEY = ["segment_id", "window_start"]
_RECOMPUTED_COLUMNS = (
    "grade",
    "avg_speed",
    "total_vehicles",
    "window_end",
    "warning_level",
)


def to_history_rows(validated: DataFrame) -> DataFrame:
    """Convert storable ``validate_messages`` results to history rows, without assigning ids."""
    return validated.where(col("outcome") == STORED).select(
        "seq",
        "segment_id",
        "grade",
        col("stored_speed").alias("avg_speed"),
        col("stored_vehicles").alias("total_vehicles"),
        "window_start",
        "window_end",
        col("level").alias("warning_level"),
        times.truncate_timestamp(col("received_at"), times.SECOND_MS).alias(
            "warning_time"
        ),
    )


def compact(history: DataFrame) -> DataFrame:
    """Keep the latest row per segment and window, adding ``copies`` and ``first_warning_time``.

    Rows with a null ``window_start`` are never treated as duplicates.
    """
    null_window_key = when(col("window_start").isNull(), col("warning_id")).alias(
        "own_group"
    )
    value_columns = history.drop(*WINDOW_KEY, "warning_time", "warning_id").columns
    groups = history.groupBy(*WINDOW_KEY, null_window_key).agg(
        F.max(struct("warning_time", "warning_id", *value_columns)).alias("latest"),
        count("*").alias("copies"),
        F.min("warning_time").alias("first_warning_time"),
    )
    return groups.select("*", "latest.*").select(
        *history.columns, "copies", "first_warning_time"
    )


def merge_backfill(
    history: DataFrame,
    readings: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    inserted_at: datetime | None = None,
    max_assigned_id: int = 0,
) -> DataFrame:
    """Reconcile the history with the full archive of readings, including late arrivals.

    Stored rows are ``updated`` for warned windows and deleted for normal windows. Missing warned
    windows are ``inserted`` with ids above both the stored ids and ``max_assigned_id``. Their
    timestamp is ``inserted_at``, defaulting to the earliest time a streaming job could emit them.
    Other rows are ``kept``. ``merge_action`` records the action and ``stored_id`` the original id.
    """
    windows = materialize(_storable_windows(readings, settings))

    # Use two one-sided joins because Spark cannot split a skewed key in a full outer join.
    corrections = windows.select(*WINDOW_KEY, struct(*_RECOMPUTED_COLUMNS).alias("new"))
    is_matched = col("new").isNotNull()
    updates = {
        name: when(is_matched, col(f"new.{name}")).otherwise(col(name))
        for name in _RECOMPUTED_COLUMNS
    }
    stored = (
        history.join(corrections, WINDOW_KEY, "left")
        .where(~is_matched | rules.is_warning_level("new.warning_level"))
        .withColumns(updates)
        .select(
            *history.columns,
            col("warning_id").alias("stored_id"),
            when(is_matched, "updated").otherwise("kept").alias("merge_action"),
        )
    )

    warned = windows.where(rules.is_warning_level("warning_level"))
    missing = warned.join(
        history.select(*WINDOW_KEY).distinct(), WINDOW_KEY, "left_anti"
    )
    raised_at = timestamp_millis(col("window_end") + settings.window.delay_ms)
    stored_at = lit(inserted_at) if inserted_at else raised_at
    inserted = with_row_numbers(
        missing, ["window_start", "segment_id"], "warning_id"
    ).withColumns(
        {
            "warning_id": col("warning_id") + max(last_id(history), max_assigned_id),
            "warning_time": times.truncate_timestamp(stored_at, times.SECOND_MS),
            "merge_action": lit("inserted"),
        }
    )
    return stored.unionByName(inserted, allowMissingColumns=True)


def _storable_windows(readings: DataFrame, settings: Settings) -> DataFrame:
    """Return all normal windows, plus warned windows that meet the history table's constraints."""
    measures = rules.Measures.of_window()
    windows = segment_windows(readings, settings.window, with_grade=True).select(
        *WINDOW_KEY,
        "grade",
        measures.speed.rounded().try_cast(MEASURE_TYPE).alias("avg_speed"),
        measures.vehicles.rounded().try_cast(MEASURE_TYPE).alias("total_vehicles"),
        "window_end",
        rules.segment_level(measures, settings.segment).alias("warning_level"),
    )
    has_measures = isnotnull("avg_speed") & isnotnull("total_vehicles")
    is_storable = has_measures & (length("grade") <= MAX_TEXT_LENGTH)
    return windows.where(is_storable | ~rules.is_warning_level("warning_level"))
