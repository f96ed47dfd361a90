"""Exact percentiles for groups of any size.

A group that fits in one task is sorted there. Larger groups are first reduced to counts per
distinct value. A histogram of those counts identifies the bucket containing each target rank. Only
those buckets are kept, subdivided until each fits in one task, and sorted.
"""

import operator
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count,
    floor,
    get,
    greatest,
    lit,
    log1p,
    median,
    shiftright,
    signum,
    sort_array,
    when,
)

from tailback.scaling.hot_keys import max_and_total_group_size, split_by_group_size
from tailback.scaling.lineage import materialize
from tailback.scaling.lookup import join_dimension

# Maximum number of values from a single group to collect in one task.
MAX_VALUES_PER_TASK = 200_000
# Buckets per log unit. The initial buckets are 3% wide, so a group has fewer than 3,000. Each
# refinement splits a bucket into 16,384, down to the precision of a double.
_RESOLUTIONS = (2**5, 2**19, 2**33, 2**47)

RankFunction = Callable[[Column], Column]


def percentile_rank(percent: int) -> RankFunction:
    """Return a function mapping group size to the percentile's rank (nearest-rank method)."""
    return lambda size: call_function("div", size * percent + 99, lit(100))


def values_at_ranks(
    df: DataFrame,
    keys: list[str],
    value_col: str,
    ranks: Mapping[str, RankFunction],
    max_task_values: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Return each group's ``size`` and one column per entry in ``ranks`` with that rank's value.

    Ranks are computed from the group size and start at 1 for the smallest value. Keys and values
    must not be null.
    """
    small_df, hot_df = split_by_group_size(
        df.select(*keys, value_col), keys, max_task_values
    )
    collected = small_df.groupBy(*keys).agg(
        count("*").alias("size"), sort_array(collect_list(value_col)).alias("values")
    )
    indices = {name: rank(col("size")).cast("int") - 1 for name, rank in ranks.items()}
    rank_values = {name: get("values", index) for name, index in indices.items()}
    result = collected.withColumns(rank_values).drop("values")
    if hot_df is None:
        return result
    return result.unionByName(
        _values_at_ranks_by_buckets(
            hot_df, keys, col(value_col), ranks, max_task_values
        )
    )


def with_median_and_mad(
    df: DataFrame,
    keys: list[str],
    value_col: str,
    max_task_values: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Add each group's ``size``, ``median`` and median absolute deviation (``spread``)."""
    small_df, hot_df = split_by_group_size(df, keys, max_task_values)
    window = Window.partitionBy(*keys)
    abs_deviation = F.abs(col(value_col) - col("median"))
    result = small_df.withColumns(
        {"size": count("*").over(window), "median": median(value_col).over(window)}
    ).withColumn("spread", median(abs_deviation).over(window))
    if hot_df is None:
        return result

    def with_median(input_df: DataFrame, value: Column, output_col: str) -> DataFrame:
        middle_ranks = {
            "lower": percentile_rank(50),
            "upper": lambda size: shiftright(size, 1) + 1,
        }
        bounds = _values_at_ranks_by_buckets(
            input_df, keys, value, middle_ranks, max_task_values
        )
        medians = bounds.select(
            *keys, "size", ((col("lower") + col("upper")) / 2).alias(output_col)
        )
        return join_dimension(input_df.drop("size"), materialize(medians), keys)

    hot_with_median = with_median(hot_df, col(value_col), "median")
    return result.unionByName(with_median(hot_with_median, abs_deviation, "spread"))


def _values_at_ranks_by_buckets(
    df: DataFrame,
    keys: list[str],
    value: Column,
    ranks: Mapping[str, RankFunction],
    max_task_values: int,
) -> DataFrame:
    """Find the values at the target ranks by iteratively refining histogram buckets.

    ``below`` counts the group's values in lower buckets, so it also serves as the bucket ID.
    """
    counts = materialize(df.groupBy(*keys, value.alias("value")).count())
    counts = counts.withColumns({"size": lit(0), "below": lit(0)})
    for resolution in _RESOLUTIONS:
        counts = materialize(_refine_target_buckets(counts, keys, ranks, resolution))
        if max_and_total_group_size(counts, [*keys, "below"])[0] <= max_task_values:
            break

    bucket_window = Window.partitionBy(*keys, "below").orderBy("value")
    ranked = counts.withColumn(
        "last", col("below") + F.sum("count").over(bucket_window)
    )
    min_rank = col("last") - col("count") + 1
    max_rank = col("last")
    rank_values = [
        F.max(when(rank(col("size")).between(min_rank, max_rank), col("value"))).alias(
            name
        )
        for name, rank in ranks.items()
    ]
    return ranked.groupBy(*keys, "size").agg(*rank_values)


def _refine_target_buckets(
    counts: DataFrame,
    keys: list[str],
    ranks: Mapping[str, RankFunction],
    resolution: int,
) -> DataFrame:
    """Subdivide each bucket and keep the value counts of sub-buckets containing a target rank."""
    value = col("value").cast("double")
    bucket = floor(signum(value) * log1p(F.abs(value)) * resolution)
    bucketed = counts.withColumn("band", bucket)
    bucket_keys = [*keys, "below", "band"]

    # The first parent bucket is the whole group, so its total sets the size for later iterations.
    parent_window = Window.partitionBy(*keys, "below")
    bucket_size = col("held")
    buckets = bucketed.groupBy(*bucket_keys, "size").agg(F.sum("count").alias("held"))
    buckets = buckets.withColumns(
        {
            "size": greatest("size", F.sum(bucket_size).over(parent_window)),
            "start": col("below")
            + F.sum(bucket_size).over(parent_window.orderBy("band"))
            - bucket_size,
        }
    )
    contains_rank = [
        (rank(col("size")) - col("start")).between(1, bucket_size)
        for rank in ranks.values()
    ]
    target_counts = bucketed.drop("size").join(
        buckets.where(reduce(operator.or_, contains_rank)), bucket_keys
    )
    return target_counts.select(
        *keys, "value", "count", "size", col("start").alias("below")
    )
