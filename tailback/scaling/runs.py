"""Row indices for streaming DataFrames in task read order, for which Spark has no built-in."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tailback.scaling.tasks import runs_in_tasks


def with_index_in_run(df: DataFrame, key: str, name: str) -> DataFrame:
    """Add a 0-based index within each run of consecutive rows with the same numeric ``key``."""
    schema = f"{df.schema.toNullable().toDDL()}, {name} bigint"
    return df.mapInArrow(partial(_add_run_index, key, name), schema)


@runs_in_tasks
def _add_run_index(
    key: str, name: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    last_key, offset = None, 0
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        index = np.arange(len(batch))
        run_start = np.maximum.accumulate(index * np.r_[False, keys[1:] != keys[:-1]])
        run_index = (
            index - run_start + offset * ((run_start == 0) & (keys[0] == last_key))
        )
        last_key, offset = keys[-1], run_index[-1] + 1
        yield batch.append_column(name, pa.array(run_index))
