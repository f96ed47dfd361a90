"""Dimension joins for large DataFrames whose join keys may be skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
)

BROADCAST_THRESHOLD_BYTES = 64 * 2**20
NUM_SALTS = 64


def join_dimension(
    df: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
    how: str = "inner",
) -> DataFrame:
    """Join a batch or streaming DataFrame to a static dimension of scalars and numeric arrays.

    The dimension is broadcast if its estimated size is within ``broadcast_bytes``. Otherwise, batch
    joins rely on adaptive query execution (AQE) to handle skew. Streaming joins cannot, so they are
    salted: the dimension is replicated once per salt, and each task uses one salt for its rows.
    """
    if _estimate_size_bytes(dimension) <= broadcast_bytes:
        return df.join(broadcast(dimension), list(keys), how)
    if not df.isStreaming:
        return df.join(dimension.hint("merge"), list(keys), how)
    salted = df.withColumn("salt", salt())
    replicated = dimension.withColumn(
        "salt", explode(sequence(lit(0), lit(NUM_SALTS - 1)))
    )
    return salted.join(replicated.hint("merge"), [*keys, "salt"], how).drop("salt")


def salt() -> Column:
    """Return the partition ID modulo ``NUM_SALTS``. Unlike a hash, it can spread identical rows."""
    return spark_partition_id() % NUM_SALTS


def _estimate_size_bytes(df: DataFrame) -> int:
    """Estimate size as 8 bytes per column and row header, plus strings and 32 per array element."""
    row_bytes = lit(8 * (len(df.columns) + 1))
    for name, sql_type in df.dtypes:
        if sql_type == "string":
            row_bytes += coalesce(octet_length(name), lit(0))
        elif sql_type.startswith("array"):
            row_bytes += coalesce(array_size(name).cast("long"), lit(0)) * 32
    return df.agg(F.sum(row_bytes)).first()[0] or 0
