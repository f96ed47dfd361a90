"""Data quality metrics and anomaly detection for traffic detectors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    lit,
    unix_micros,
    when,
)

from tailback.functions import times, validity
from tailback.functions.exact import MICROS_PER_UNIT, to_micros
from tailback.scaling.lineage import materialize
from tailback.scaling.percentiles import with_median_and_mad


def detector_quality(
    readings: DataFrame, register: DataFrame, delay_ms: int = 5_000
) -> DataFrame:
    """Count invalid, duplicate, faulty and delayed rows, and seconds covered, per segment.

    Registered segments with no readings get zero counts. Distinct counts are computed in three
    progressively coarser aggregations, so only one row per task and segment reaches the last.
    """
    is_valid = validity.valid_segment_reading()
    # Null out the values of invalid rows so that they form one group per segment.
    value_columns = [
        when(is_valid, col(name)).alias(name)
        for name in ("event_ms", "grade", "q", "v", "k")
    ]
    masked = readings.where(isnotnull("segment_id")).select(
        "segment_id", "received_at", *value_columns
    )
    is_delayed = unix_micros("received_at") > (col("event_ms") + delay_ms) * 1000
    deduplicated = masked.groupBy(*masked.drop("received_at").columns).agg(
        F.count("*").alias("copies"), count_if(is_delayed).alias("delayed")
    )

    row_count = col("copies")
    has_values = col("event_ms").isNotNull()
    counts = {
        "all_rows": row_count,
        "invalid_rows": when(~has_values, row_count),
        "repeated_rows": when(has_values, row_count - 1),
        "fault_rows": when(~validity.has_plausible_measures(), row_count),
        "delayed_rows": col("delayed"),
    }
    second = times.period_number(col("event_ms"), times.SECOND_MS).alias("second")
    per_second = deduplicated.groupBy("segment_id", second).agg(
        *(F.sum(count).alias(name) for name, count in counts.items())
    )
    registered = register.select("segment_id", lit(True).alias("registered"))
    return (
        per_second.unionByName(registered, allowMissingColumns=True)
        .groupBy("segment_id")
        .agg(
            (F.count("registered") > 0).alias("registered"),
            *(coalesce(F.sum(name), lit(0)).alias(name) for name in counts),
            F.count("second").alias("covered_seconds"),
        )
    )


def density_anomalies(
    samples: DataFrame, mad_threshold: int = 5, min_samples: int = 5
) -> DataFrame:
    """Find density outliers per segment and hour using the median absolute deviation (MAD).

    An outlier is more than ``mad_threshold`` MADs from the median. Densities are compared as integer
    millionths, whose halves and quarters are exactly representable as doubles.
    """
    valid_df = samples.where(validity.is_valid_density_sample()).select(
        "segment_id", "event_ms", "k"
    )
    deduplicated = valid_df.distinct().withColumns(
        {"hour": times.utc_hour(col("event_ms")), "k_micros": to_micros(col("k"))}
    )
    with_stats = with_median_and_mad(
        materialize(deduplicated), ["segment_id", "hour"], "k_micros"
    )
    deviation = col("k_micros") - col("median")
    mad = col("spread")
    has_baseline = (col("size") >= min_samples) & (mad > 0)
    return with_stats.where(
        has_baseline & (F.abs(deviation) > mad_threshold * mad)
    ).select(
        *valid_df.columns,
        (col("median") / MICROS_PER_UNIT).alias("usual_k"),
        (mad / MICROS_PER_UNIT).alias("spread"),
        (deviation / mad).alias("score"),
    )
