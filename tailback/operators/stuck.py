"""Detect stuck detectors by finding runs of consecutive readings with identical values.

Readings are range-partitioned and sorted, which splits even a heavily skewed segment evenly. Each
task run-length encodes its partition and emits only the long runs and the two boundary runs, which
are then merged with those of adjacent partitions.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tailback.functions.validity import valid_segment_reading
from tailback.scaling.tasks import runs_in_tasks

_SORT_COLUMNS = ["segment_id", "start_ms", "seq"]
_RUN_KEY = ["segment_id", "q", "v", "k"]
_RUN_SCHEMA = (
    "segment_id bigint, start_ms bigint, seq bigint, q double, v double, k double,"
    " end_ms bigint, readings bigint, instants bigint, may_continue boolean"
)


def find_stuck_runs(readings: DataFrame, min_instants: int = 10) -> DataFrame:
    """Find each segment's runs of valid readings with identical q, v and k.

    A run must contain at least ``min_instants`` distinct timestamps.
    """
    valid_df = readings.where(valid_segment_reading()).select(
        "segment_id", col("event_ms").alias("start_ms"), "seq", "q", "v", "k"
    )
    collapse_runs = partial(_keep_long_and_boundary_runs, min_instants)
    range_partitioned = valid_df.repartitionByRange(
        *_SORT_COLUMNS
    ).sortWithinPartitions(*_SORT_COLUMNS)
    partial_runs = range_partitioned.mapInPandas(collapse_runs, _RUN_SCHEMA)
    by_segment = partial_runs.repartition("segment_id").sortWithinPartitions(
        *_SORT_COLUMNS
    )
    runs = by_segment.mapInPandas(collapse_runs, _RUN_SCHEMA).where(
        col("instants") >= min_instants
    )
    return runs.select("segment_id", "start_ms", "end_ms", "readings", "q", "v", "k")


@runs_in_tasks
def _keep_long_and_boundary_runs(
    min_instants: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Collapse sorted readings or partial runs, yielding the long runs and the boundary runs.

    Only one batch and one open run are held in memory at a time.
    """
    open_run = None
    for batch in batches:
        if "readings" not in batch:
            batch = batch.assign(
                end_ms=batch.start_ms, readings=1, instants=1, may_continue=True
            )
        runs = _merge_adjacent_runs(pd.concat([open_run, batch], ignore_index=True))
        closed_runs = runs.iloc[:-1]
        open_run = runs.iloc[-1:]
        yield closed_runs[
            (closed_runs.instants >= min_instants) | closed_runs.may_continue
        ]
    if open_run is not None:
        yield open_run


def _merge_adjacent_runs(partial_runs: pd.DataFrame) -> pd.DataFrame:
    """Merge consecutive partial runs that have the same segment and values.

    Only the first run keeps ``may_continue``, since the rest are known to follow different values.
    """
    arrays = {name: values.to_numpy() for name, values in partial_runs.items()}
    continues_run = arrays["may_continue"][1:].copy()
    for name in _RUN_KEY:
        continues_run &= arrays[name][1:] == arrays[name][:-1]
    shares_timestamp = continues_run & (arrays["start_ms"][1:] == arrays["end_ms"][:-1])
    run_starts = np.flatnonzero(np.r_[True, ~continues_run])
    return partial_runs.iloc[run_starts].assign(
        end_ms=np.maximum.reduceat(arrays["end_ms"], run_starts),
        readings=np.add.reduceat(arrays["readings"], run_starts),
        instants=np.add.reduceat(
            arrays["instants"] - np.r_[0, shares_timestamp], run_starts
        ),
        may_continue=arrays["may_continue"][run_starts] & (run_starts == 0),
    )
