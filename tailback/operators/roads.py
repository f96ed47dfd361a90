"""Use the road segment register to build the segment dimension and to enrich and model readings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tailback.functions import flow_model
from tailback.functions.exact import MICROS_PER_UNIT, Ratio, to_micros
from tailback.functions.validity import positive_or_null, valid_segment_reading
from tailback.scaling.lookup import join_dimension

ATTRIBUTES = ("grade", "v_free", "k_jam")


def segment_dimension(register: DataFrame) -> DataFrame:
    """Add road class and capacity to the register, using defaults for missing or invalid values."""
    grade = col("grade")
    v_free = coalesce(positive_or_null("v_free"), flow_model.default_v_free(grade))
    k_jam = coalesce(positive_or_null("k_jam"), lit(flow_model.DEFAULT_K_JAM))
    return register.select(
        "segment_id",
        "grade",
        flow_model.road_class(grade).alias("road_class"),
        v_free.alias("v_free"),
        k_jam.alias("k_jam"),
        flow_model.capacity(v_free, k_jam).alias("capacity"),
    )


def with_free_flow_speed(register: DataFrame) -> DataFrame:
    """Return the grade and free-flow speed of segments with a positive ``v_free``."""
    return register.where(col("v_free") > 0).select("segment_id", "grade", "v_free")


def with_model_parameters(register: DataFrame) -> DataFrame:
    """Return the segments with valid parameters for the speed-density model."""
    has_valid_parameters = (col("v_free") > 0) & (col("k_jam") > 0)
    return register.where(has_valid_parameters).select("segment_id", *ATTRIBUTES)


def enrich_readings(readings: DataFrame, register: DataFrame) -> DataFrame:
    """Return valid readings of registered segments, with attributes overridden by the register.

    ``sent_differs`` flags readings whose reported attributes differ from the register's.
    """
    reading_columns = ("seq", "segment_id", "event_ms", "q", "v", "k")
    valid_df = readings.where(valid_segment_reading())
    reported = valid_df.select(
        *reading_columns, *(col(name).alias(f"sent_{name}") for name in ATTRIBUTES)
    )
    attributes_match = lit(True)
    for name in ATTRIBUTES:
        attributes_match &= col(name).eqNullSafe(col(f"sent_{name}"))
    joined = join_dimension(
        reported, register.select("segment_id", *ATTRIBUTES), ["segment_id"]
    )
    return joined.select(
        *reading_columns, *ATTRIBUTES, (~attributes_match).alias("sent_differs")
    )


def readings_from_densities(samples: DataFrame, register: DataFrame) -> DataFrame:
    """Derive a reading from each timestamped density between zero and its segment's jam density.

    Flow is computed from the unrounded speed and density; all three are then rounded to two decimals.
    """
    valid_df = samples.where(col("event_ms").isNotNull() & (col("k") >= 0))
    joined = join_dimension(valid_df, with_model_parameters(register), ["segment_id"])
    in_range = joined.where(col("k") <= col("k_jam"))
    density = Ratio.of(col("k_micros"), MICROS_PER_UNIT)
    speed = flow_model.exact_speed(density, col("v_free"), col("k_jam"))
    return in_range.withColumn("k_micros", to_micros(col("k"))).select(
        "segment_id",
        "grade",
        "v_free",
        (speed * density).rounded().alias("q"),
        speed.rounded().alias("v"),
        density.rounded().alias("k"),
        "event_ms",
        "k_jam",
    )
