"""Approximate aggregates using fixed-size sketches that can be stored daily and merged later."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    date_add,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from tailback.functions.rules import is_warning_level
from tailback.functions.times import utc_date, warning_date
from tailback.functions.validity import is_plausible_speed, is_valid_time

# These sizes give about 0.3% rank error for KLL and 0.8% relative error for HLL (2**14 buckets).
QUANTILE_SKETCH_SIZE = 1024
DISTINCT_SKETCH_BITS = 14
SPEED_PERCENTS = (15, 50, 85)
_SKETCHES_PER_MERGE = 256


def daily_speed_summaries(readings: DataFrame) -> DataFrame:
    """Build a KLL quantile sketch of plausible speeds per reported grade and UTC date."""
    valid_df = readings.where(
        isnotnull("grade") & is_valid_time() & is_plausible_speed()
    )
    return valid_df.groupBy(
        "grade", utc_date(col("event_ms")).alias("reading_date")
    ).agg(
        count("*").alias("readings"),
        kll_sketch_agg_double("v", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )


def speed_quantiles(summaries: DataFrame) -> DataFrame:
    """Estimate speed quantiles per grade for each date and across all dates (period ``all``)."""
    period = explode(array(col("reading_date").cast("string"), lit("all")))
    merged = (
        summaries.withColumn("period", period)
        .groupBy("grade", "period")
        .agg(
            F.sum("readings").alias("readings"),
            kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    quantiles = {
        f"p{percent}_speed": kll_sketch_get_quantile_double(
            "sketch", lit(percent / 100)
        )
        for percent in SPEED_PERCENTS
    }
    return merged.withColumns(quantiles).drop("sketch")


def daily_segment_summaries(history: DataFrame) -> DataFrame:
    """Build an HLL sketch of the segments with warnings for each date warnings were stored."""
    by_date = history.where(is_warning_level("warning_level")).groupBy(warning_date())
    return by_date.agg(
        count("*").alias("warnings"),
        hll_sketch_agg("segment_id", DISTINCT_SKETCH_BITS).alias("sketch"),
    )


def warned_segment_counts(summaries: DataFrame) -> DataFrame:
    """Estimate the daily and trailing 7-day distinct counts of segments with warnings."""
    is_same_day = col("days_later") == 0
    rolling_counts = (
        summaries.withColumn("days_later", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("warning_date", "days_later").alias("warning_date"))
        .agg(
            F.max(when(is_same_day, col("warnings"))).alias("warnings"),
            F.max(when(is_same_day, hll_sketch_estimate("sketch"))).alias(
                "day_segments"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("week_segments"),
        )
    )
    return rolling_counts.where(isnotnull("warnings"))


def heavy_senders(
    readings: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find segments with at least ``min_share`` of all rows, in a single pass with fixed memory.

    The frequent-items sketch never undercounts, and overcounts by at most ``max_error`` of all rows.
    No heavy hitter is missed, and no segment below ``min_share - max_error`` is reported.
    """
    max_items_tracked = lit(math.ceil(3.5 / max_error))
    top_k = lit(math.ceil(1 / (min_share - max_error)))
    # Merge the per-task sketches in two stages so that no single task has to merge them all.
    merge_group = floor(spark_partition_id() / _SKETCHES_PER_MERGE)
    segment_ids = readings.where(isnotnull("segment_id")).select("segment_id")
    sketch = call_function(
        "approx_top_k_accumulate", col("segment_id"), max_items_tracked
    )
    partial_sketches = (
        segment_ids.withColumn("merge_group", merge_group)
        .groupBy("merge_group")
        .agg(count("*").alias("rows"), sketch.alias("sketch"))
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    # Group by a constant so that empty input yields no rows instead of an untyped sketch.
    totals = partial_sketches.groupBy(lit("all")).agg(
        F.sum("rows").alias("all_rows"),
        call_function("approx_top_k_estimate", merged_sketch, top_k).alias("top"),
    )
    top_segments = totals.select(
        inline("top").alias("segment_id", "estimated_rows"), "all_rows"
    )
    return top_segments.where(col("estimated_rows") / col("all_rows") >= min_share)
