"""Throttle warnings to one alert per segment and cooldown period, unless the level escalates.

Whether a warning becomes an alert depends on the previous alert, so each segment is scanned
sequentially. Slices of its warnings are first reduced in parallel to a small set of candidates.
The scan holds one batch of candidates at a time and uses vectorized searches to find each alert.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lag,
    lit,
    min_by,
    row_number,
    shiftright,
    timestamp_micros,
    unix_micros,
    when,
)

from tailback.functions.rules import RISKY, SEVERE
from tailback.functions.times import MINUTE_MS
from tailback.scaling.tasks import runs_in_tasks

ALERT_SCHEMA = (
    "seq bigint, segment_id bigint, received_at timestamp, level string, reason string,"
    " suppressed_before bigint"
)
# A segment's last alert, and the number of warnings suppressed since.
STATE_SCHEMA = (
    "segment_id bigint, received_us bigint, is_severe boolean, suppressed bigint"
)

_SCAN_OUTPUT_SCHEMA = (
    "segment_id bigint, received_us bigint, suppressed bigint, seq bigint, is_severe boolean,"
    " reason string"
)
_SLICE_BITS = 24


def scan_warnings(
    warnings: DataFrame, state: DataFrame, cooldown_ms: int = MINUTE_MS
) -> DataFrame:
    """Scan in ``seq`` order, resuming from ``state``; see ``extract_alerts`` and ``extract_state``."""
    if cooldown_ms <= 0:
        raise ValueError("the cooldown must be positive")
    # The state row has a null seq, so it sorts before its segment's new warnings.
    rows = _select_alert_candidates(warnings).unionByName(
        state, allowMissingColumns=True
    )
    sort_keys = ("segment_id", "seq", "window_start")
    sorted_rows = rows.repartition("segment_id").sortWithinPartitions(*sort_keys)
    filled = sorted_rows.select(
        *state.columns, "seq", isnotnull("seq").alias("is_new")
    ).fillna(0)
    return filled.mapInArrow(
        partial(_scan_partition, cooldown_ms * 1000), _SCAN_OUTPUT_SCHEMA
    )


def extract_alerts(scanned: DataFrame) -> DataFrame:
    """Return the alerts, each with its reason: ``first``, ``cooled_down`` or ``escalated``."""
    return scanned.where(isnotnull("reason")).select(
        "seq",
        "segment_id",
        timestamp_micros("received_us").alias("received_at"),
        when(col("is_severe"), SEVERE).otherwise(RISKY).alias("level"),
        "reason",
        col("suppressed").alias("suppressed_before"),
    )


def extract_state(scanned: DataFrame) -> DataFrame:
    """Return the per-segment state for the next scan."""
    return scanned.where(isnull("reason")).drop("seq", "reason")


def _select_alert_candidates(warnings: DataFrame) -> DataFrame:
    """Select alert candidates, each with a count of the non-candidates that follow it.

    A cooldown can only expire when the receipt time advances. Until it advances again, only the
    first severe warning can escalate. This leaves at most two candidates per clock tick.
    """
    rows = warnings.withColumns(
        {
            "slice": shiftright("seq", _SLICE_BITS),
            "received_us": unix_micros("received_at"),
            "is_severe": col("level") == SEVERE,
        }
    )
    slice_spec = Window.partitionBy("segment_id", "slice").orderBy(
        "seq", "window_start"
    )
    running_spec = slice_spec.rowsBetween(Window.unboundedPreceding, 0)
    time_advanced = coalesce(
        col("received_us") > lag("received_us").over(slice_spec), lit(True)
    )
    tick = F.max(when(col("rises"), col("row"))).over(running_spec)
    last_severe = F.max(when(col("is_severe"), col("row")).otherwise(0)).over(
        running_spec
    )
    first_row_columns = ("seq", "window_start", "received_us")
    return (
        rows.withColumns({"rises": time_advanced, "row": row_number().over(slice_spec)})
        .withColumns({"tick": tick, "last_severe": last_severe})
        .withColumn("is_severe", col("last_severe") >= col("tick"))
        .groupBy("segment_id", "slice", "tick", "is_severe")
        .agg(
            *(min_by(name, "row").alias(name) for name in first_row_columns),
            (count("*") - 1).alias("suppressed"),
        )
        .select(
            "segment_id",
            "received_us",
            "is_severe",
            "suppressed",
            "seq",
            "window_start",
        )
    )


@dataclass
class _AlertState:
    """Mutable state row for the segment being scanned."""

    segment_id: int
    received_us: int | None = None
    is_severe: bool = False
    suppressed: int = 0

    def scan(self, columns: dict[str, np.ndarray], cooldown_us: int) -> Iterator[dict]:
        """Yield alerts from the segment's next batch of warnings, updating the state."""
        times = columns["received_us"]
        severe = columns["is_severe"]
        suppressed_counts = columns["suppressed"]
        index = 0
        while index < len(times):
            skipped, reason = self._next_alert(
                times[index:], severe[index:], cooldown_us
            )
            self.suppressed += (
                skipped + suppressed_counts[index : index + skipped].sum()
            )
            index += skipped
            if reason is None:
                return
            self.received_us, self.is_severe = times[index], bool(severe[index])
            if columns["is_new"][index]:
                yield vars(self) | {"seq": columns["seq"][index], "reason": reason}
            self.suppressed = suppressed_counts[index]
            index += 1

    def _next_alert(
        self, times: np.ndarray, severe: np.ndarray, cooldown_us: int
    ) -> tuple[int, str | None]:
        """Return the number of warnings to skip and the next alert's reason (None if no alert)."""
        if self.received_us is None:
            return 0, "first"
        cooldown_expired = times - self.received_us >= cooldown_us
        should_alert = cooldown_expired | (severe > self.is_severe)
        if not should_alert[offset := should_alert.argmax()]:
            return len(times), None
        return offset, "cooled_down" if cooldown_expired[offset] else "escalated"


@runs_in_tasks
def _scan_partition(
    cooldown_us: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each segment's alerts, followed by its final state row."""
    int_fields = dict.fromkeys(
        ["segment_id", "received_us", "suppressed", "seq"], pa.int64()
    )
    schema = pa.schema(int_fields | {"is_severe": pa.bool_(), "reason": pa.string()})
    state = None
    for batch in filter(len, batches):
        columns = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.column_names
        }
        segment_ids = columns["segment_id"]
        output_rows = []
        boundaries = np.flatnonzero(
            np.r_[True, segment_ids[1:] != segment_ids[:-1], True]
        )
        for start, end in pairwise(boundaries):
            if state and state.segment_id != segment_ids[start]:
                output_rows.append(vars(state))
                state = None
            state = state or _AlertState(segment_ids[start])
            output_rows += state.scan(
                {name: columns[name][start:end] for name in columns}, cooldown_us
            )
        yield pa.RecordBatch.from_pylist(output_rows, schema)
    if state:
        yield pa.RecordBatch.from_pylist([vars(state)], schema)
