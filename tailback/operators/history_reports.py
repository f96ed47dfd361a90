"""Reports on the stored warning history. Dates and hours are UTC."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    get,
    grouping_id,
    lit,
    row_number,
    try_divide,
    unix_millis,
)

from tailback.functions import times
from tailback.functions.rules import RISKY, SEVERE, is_warning_level, level_counts
from tailback.functions.validity import is_valid_time
from tailback.scaling.percentiles import percentile_rank, values_at_ranks


def rollup_warnings(history: DataFrame) -> DataFrame:
    """Aggregate warnings by date and road grade, with subtotals for each and a grand total.

    Rows are pre-aggregated by segment to reduce the number of rows the cube expands.
    """
    per_segment = history.groupBy(times.warning_date(), "grade", "segment_id").agg(
        count("*").alias("warnings"),
        *level_counts("warning_level"),
        F.sum("avg_speed").alias("speed_sum"),
        count("avg_speed").alias("speeds"),
    )
    count_columns = ("warnings", SEVERE, RISKY)
    # A row of zeros ensures a grand total even when the history is empty.
    zero_row = history.sparkSession.range(1).select(
        *(lit(0).alias(name) for name in count_columns)
    )
    scopes = array(*map(lit, ("date_grade", "date", "grade", "all")))
    totals = (
        per_segment.unionByName(zero_row, allowMissingColumns=True)
        .cube("warning_date", "grade")
        .agg(
            get(scopes, grouping_id().cast("int")).alias("scope"),
            *(F.sum(name).alias(name) for name in count_columns),
            count_distinct("segment_id").alias("segments"),
            try_divide(F.sum("speed_sum").cast("double"), F.sum("speeds")).alias(
                "mean_speed"
            ),
        )
    )
    report = totals.where((col("warnings") > 0) | (col("scope") == "all"))
    return report.select(
        "scope", "warning_date", "grade", *count_columns, "segments", "mean_speed"
    )


def worst_segments(history: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top segments, ranked by severe window count, then warned window count."""
    per_day = _deduplicate_warned_windows(history).groupBy("window_date", "segment_id")
    counts = per_day.agg(
        count_if("is_severe").alias("severe_windows"),
        count("*").alias("warned_windows"),
    )
    rank_spec = Window.partitionBy("window_date").orderBy(
        desc("severe_windows"), desc("warned_windows"), "segment_id"
    )
    # Spark applies the rank limit within each task before shuffling by date.
    ranked = counts.withColumn("day_rank", row_number().over(rank_spec))
    return ranked.where(col("day_rank") <= top_n).select(
        "window_date", "day_rank", "segment_id", "severe_windows", "warned_windows"
    )


def recurring_bottlenecks(history: DataFrame, min_days: int = 4) -> DataFrame:
    """Find segments with warnings in the same hour on at least ``min_days`` working days.

    ``day_share`` is that day count divided by the number of working days with any warning.
    """
    workday_hours = warned_hours(history).where(
        times.is_working_day(col("window_date"))
    )
    workday_warnings = _filter_warned_rows(history).where(
        times.is_working_day(col("window_date"))
    )
    total_days = workday_warnings.agg(count_distinct("window_date")).scalar()
    per_hour = workday_hours.groupBy("segment_id", "hour_of_day").agg(
        count("*").alias("warned_days"),
        F.sum("warned_windows").alias("warned_windows"),
        F.min("window_date").alias("first_date"),
        F.max("window_date").alias("last_date"),
    )
    recurring = per_hour.where(col("warned_days") >= min_days)
    return recurring.withColumn("day_share", col("warned_days") / total_days)


def warned_hours(history: DataFrame) -> DataFrame:
    """Count distinct warned windows per segment, hour of day and date."""
    hour = times.utc_hour(col("window_start")).alias("hour_of_day")
    per_hour = _deduplicate_warned_windows(history).groupBy(
        "segment_id", hour, "window_date"
    )
    return per_hour.agg(count("*").alias("warned_windows"))


def daily_latency_percentiles(history: DataFrame, slow_ms: int = 15_000) -> DataFrame:
    """Compute exact daily percentiles of the latency from window end to stored warning."""
    latency = (unix_millis("warning_time") - col("window_end")).alias("delay_ms")
    latencies = history.where(is_valid_time("window_end")).select(
        times.warning_date(), latency
    )
    ranks = {f"p{percent}_ms": percentile_rank(percent) for percent in (50, 95, 99)}
    percentiles = values_at_ranks(latencies, ["warning_date"], "delay_ms", ranks)
    tail_stats = latencies.groupBy("warning_date").agg(
        F.max("delay_ms").alias("max_ms"),
        count_if(col("delay_ms") > slow_ms).alias("slow_warnings"),
    )
    return percentiles.withColumnRenamed("size", "warnings").join(
        tail_stats, "warning_date"
    )


def _filter_warned_rows(history: DataFrame) -> DataFrame:
    warned = history.where(
        is_warning_level("warning_level") & is_valid_time("window_start")
    )
    return warned.withColumn("window_date", times.utc_date(col("window_start")))


def _deduplicate_warned_windows(history: DataFrame) -> DataFrame:
    """Deduplicate warnings by window, marking it severe if any duplicate or reissue is severe."""
    per_window = _filter_warned_rows(history).groupBy(
        "segment_id", "window_start", "window_date"
    )
    return per_window.agg(bool_or(col("warning_level") == SEVERE).alias("is_severe"))
