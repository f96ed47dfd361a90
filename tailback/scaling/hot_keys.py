"""Hot key detection, to separate groups that fit in one task from the few that do not."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from tailback.scaling.lineage import materialize

# Maximum number of hot keys to broadcast, a few tens of megabytes of numeric keys.
_MAX_BROADCAST_KEYS = 1_000_000


def max_and_total_group_size(df: DataFrame, keys: list[str]) -> tuple[int, int]:
    """Return the row count of the largest group and the total row count."""
    max_size, total = (
        df.groupBy(*keys).count().agg(F.max("count"), F.sum("count")).first()
    )
    return max_size or 0, total or 0


def split_by_group_size(
    df: DataFrame, keys: list[str], max_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups of at most ``max_size`` rows and larger groups (``None`` if absent).

    Keys must be non-null numbers or dates.
    """
    hot_keys = materialize(
        df.groupBy(*keys).count().where(col("count") > max_size).select(*keys)
    )
    num_hot_keys = hot_keys.count()
    if not num_hot_keys:
        return df, None
    if num_hot_keys <= _MAX_BROADCAST_KEYS:
        hot_keys = broadcast(hot_keys)
    return df.join(hot_keys, keys, "left_anti"), df.join(hot_keys, keys, "left_semi")
