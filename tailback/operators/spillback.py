"""Measure how often and how quickly new congestion spills back to upstream segments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, when

from tailback.config import DEFAULT_SETTINGS, Settings
from tailback.functions.rules import is_warning_level
from tailback.functions.times import MINUTE_MS
from tailback.operators.grading import graded_windows
from tailback.operators.jams import with_links
from tailback.scaling import blocks
from tailback.scaling.lineage import materialize


def compute_spillback(
    readings: DataFrame,
    links: DataFrame,
    max_lag_ms: int = MINUTE_MS,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute spillback metrics per adjacent upstream-downstream segment pair, excluding U-turns.

    An *onset* is a warning-level window immediately after a normal one. It counts as an *exposure*
    for each upstream segment that is normal at that time, and as a *spread* if that segment has its
    own onset within ``max_lag_ms``.
    """
    length_ms = settings.window.length_ms
    window_start = col("window_start")
    windows = graded_windows(readings, settings).select(
        "segment_id", "window_start", is_warning_level().alias("is_warned")
    )
    onset = when(
        col("is_warned") & ~blocks.lag_within("is_warned", length_ms), window_start
    )
    lag_ms = (
        F.min("onset").over(blocks.block_window_spec().rangeBetween(1, max_lag_ms))
        - window_start
    )
    with_onsets = blocks.with_margins(windows, length_ms, max_lag_ms).withColumn(
        "onset", onset
    )
    with_onsets = blocks.without_margins(with_onsets.withColumn("lag_ms", lag_ms))
    link_windows = materialize(with_links(with_onsets, links).drop("block", "length_m"))

    upstream_windows = link_windows.where(~col("is_warned")).withColumnRenamed(
        "segment_id", "upstream_id"
    )
    downstream_onsets = link_windows.where(isnotnull("onset")).select(
        "window_start",
        col("segment_id").alias("downstream_id"),
        col("source").alias("target"),
        col("target").alias("beyond"),
    )
    return (
        upstream_windows.join(downstream_onsets, ["window_start", "target"])
        .where(col("beyond") != col("source"))
        .groupBy("upstream_id", "downstream_id")
        .agg(
            count("*").alias("exposures"),
            count("lag_ms").alias("spreads"),
            (count("lag_ms") / count("*")).alias("spread_share"),
            avg("lag_ms").alias("mean_lag_ms"),
        )
    )
