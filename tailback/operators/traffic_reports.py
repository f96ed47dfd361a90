"""Reports on archived readings. Dates and minutes are UTC; road grades come from the register."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    greatest,
    isnotnull,
    lit,
    max_by,
    struct,
    try_divide,
)

from tailback.config import DEFAULT_SETTINGS, Settings, Windowing
from tailback.functions import flow_model, times, validity
from tailback.functions.rules import SEVERE, is_warning_level
from tailback.operators import roads, windows
from tailback.operators.grading import graded_windows, warned_windows, with_levels
from tailback.scaling import blocks
from tailback.scaling.lookup import join_dimension
from tailback.scaling.percentiles import percentile_rank, values_at_ranks


def level_transitions(
    readings: DataFrame, register: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute level transition counts and shares between consecutive windows, per road grade."""
    windowing = settings.window
    valid_df = readings.where(validity.valid_segment_reading())
    totals = windows.segment_totals(windows.assign_windows(valid_df, windowing))
    # Widen the margin by one window, since the previous window's level must be computed too.
    padded = blocks.with_margins(totals, windowing.reach_ms + windowing.length_ms)
    graded = with_levels(
        windows.with_previous_speed(padded, windowing.reach_ms), settings.segment
    )
    transitions = graded.withColumn(
        "from_level", blocks.lag_within("level", windowing.length_ms)
    )
    per_segment = (
        blocks.without_margins(transitions)
        .where(isnotnull("from_level"))
        .groupBy("segment_id", "block", "from_level", col("level").alias("to_level"))
        .count()
    )
    counts = (
        per_segment.join(register.select("segment_id", "grade"), "segment_id")
        .groupBy("grade", "from_level", "to_level")
        .agg(F.sum("count").alias("transitions"))
    )
    from_level_total = F.sum("transitions").over(
        Window.partitionBy("grade", "from_level")
    )
    return counts.withColumn("share", col("transitions") / from_level_total)


def congestion_index(
    readings: DataFrame, register: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute window warning rates and the mean speed to free-flow ratio per minute and grade."""
    graded = graded_windows(readings, settings)
    joined = graded.join(roads.with_free_flow_speed(register), "segment_id")
    minute = times.period_start(col("window_start"), times.MINUTE_MS).alias(
        "minute_start"
    )
    return joined.groupBy(minute, "grade").agg(
        count("*").alias("windows"),
        count_distinct("segment_id").alias("segments"),
        avg(is_warning_level().cast("int")).alias("warned_share"),
        avg((col("level") == SEVERE).cast("int")).alias("severe_share"),
        avg(col("avg_speed") / col("v_free")).alias("speed_ratio"),
    )


def congestion_delay(
    readings: DataFrame,
    register: DataFrame,
    links: DataFrame,
    min_speed: float = 5,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute vehicle-hours of delay versus free flow in warning-level windows, per segment and day.

    Unlike a plain warning count, this weights each warning by traffic volume and segment length.
    Speeds are floored at ``min_speed`` so that a standstill or a fault code yields a finite delay.
    Segments without a known length or free-flow speed are excluded.
    """
    lengths = links.where(col("length_m") > 0).select("segment_id", "length_m")
    free_flow = roads.with_free_flow_speed(roads.segment_dimension(register))
    speed = greatest("avg_speed", lit(float(min_speed)))
    delay_hours_per_km = greatest(1 / speed - 1 / col("v_free"), lit(0.0))
    vehicle_km = col("total_vehicles") * col("length_m") / 1000
    window_date = times.utc_date(col("window_start")).alias("window_date")
    return (
        warned_windows(readings, settings)
        .join(free_flow.join(lengths, "segment_id"), "segment_id")
        .groupBy("segment_id", window_date)
        .agg(
            count("*").alias("warned_windows"),
            F.sum(vehicle_km).alias("vehicle_km"),
            F.sum(vehicle_km * delay_hours_per_km).alias("lost_vehicle_hours"),
        )
    )


def speed_reliability(readings: DataFrame, register: DataFrame) -> DataFrame:
    """Compute exact speed percentiles and the planning time index (free flow / p5) per segment."""
    speeds = readings.where(isnotnull("segment_id") & validity.is_plausible_speed())
    ranks = {
        f"p{percent}_speed": percentile_rank(percent) for percent in (5, 15, 50, 85)
    }
    percentiles = values_at_ranks(speeds, ["segment_id"], "v", ranks)
    planning_index = try_divide(validity.positive_or_null("v_free"), col("p5_speed"))
    return percentiles.join(register, "segment_id", "left").select(
        "segment_id",
        col("size").alias("readings"),
        *ranks,
        planning_index.alias("planning_index"),
    )


def flow_density_diagram(
    readings: DataFrame, register: DataFrame, bin_width: int = 5
) -> DataFrame:
    """Compute mean measured speed, flow and model speed per road grade and density bin."""
    plausible_df = readings.where(validity.has_plausible_measures()).select(
        "segment_id", "q", "v", "k"
    )
    joined = join_dimension(
        plausible_df, roads.with_model_parameters(register), ["segment_id"]
    )
    density_bin = times.period_start(col("k").cast("int"), bin_width).alias("k_from")
    model_speed = flow_model.speed(col("k"), col("v_free"), col("k_jam"))
    return joined.groupBy("grade", density_bin).agg(
        count("*").alias("readings"),
        avg("v").alias("mean_speed"),
        avg("q").alias("mean_flow"),
        avg(model_speed).alias("model_speed"),
    )


def intersection_peaks(
    readings: DataFrame,
    span_ms: int = times.MINUTE_MS,
    windowing: Windowing = DEFAULT_SETTINGS.window,
) -> DataFrame:
    """Find each intersection's daily peak interval of ``span_ms``, breaking ties by earliest start.

    Intervals start at a non-empty window, so the rolling sum scans window totals, not raw readings.
    """
    is_valid = (
        isnotnull("intersection_id")
        & validity.is_valid_time()
        & validity.is_plausible_count()
    )
    totals = (
        windows.assign_windows(readings.where(is_valid), windowing)
        .groupBy("intersection_id", "window_start")
        .agg(F.sum("vehicle_count").alias("vehicles"))
        .withColumn("reading_date", times.utc_date(col("window_start")))
    )
    day_key = ["intersection_id", "reading_date"]
    rolling_spec = (
        Window.partitionBy(*day_key)
        .orderBy("window_start")
        .rangeBetween(0, span_ms - 1)
    )
    rolling_totals = totals.withColumn(
        "span_vehicles", F.sum("vehicles").over(rolling_spec)
    )
    peak_sort_key = struct("span_vehicles", -col("window_start"))
    return rolling_totals.groupBy(*day_key).agg(
        F.sum("vehicles").alias("day_vehicles"),
        max_by("window_start", peak_sort_key).alias("peak_start"),
        F.max("span_vehicles").alias("peak_vehicles"),
    )
