"""Estimate each segment's flow model parameters and road grade from its readings."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    log,
    regr_intercept,
    regr_r2,
    regr_slope,
    struct,
    try_divide,
    var_pop,
    when,
)

from tailback.functions import flow_model, validity
from tailback.models.linear import clamp
from tailback.scaling.lineage import materialize

MIN_READINGS = 30
# A fit with a smaller slope magnitude has no meaningful jam density.
_MIN_SLOPE_MAGNITUDE = 1e-6
# Density variance at which a segment's own regression gets a weight of 0.5.
_RELIABLE_DENSITY_VARIANCE = 25.0


def fit_speed_density(
    readings: DataFrame, min_readings: int = MIN_READINGS
) -> DataFrame:
    """Fit a least-squares regression of speed on density per segment and derive road parameters.

    The fit needs only a few sums, which are partially aggregated before the shuffle.
    """
    is_plausible = validity.is_plausible_speed() & validity.is_plausible_density()
    regression_stats = (
        readings.where(isnotnull("segment_id") & is_plausible)
        .groupBy("segment_id")
        .agg(
            count("*").alias("readings"),
            regr_intercept("v", "k").alias("fitted_v_free"),
            regr_slope("v", "k").alias("slope"),
            regr_r2("v", "k").alias("r_squared"),
            ((F.min("k") < F.max("k")) & (F.min("v") < F.max("v"))).alias("varies"),
        )
    )
    v_free = col("fitted_v_free")
    slope = col("slope")
    k_jam = when(slope < -_MIN_SLOPE_MAGNITUDE, -v_free / slope)
    valid_fits = regression_stats.where(
        (col("readings") >= min_readings) & col("varies")
    ).drop("varies")
    capacity = flow_model.capacity(v_free, k_jam)
    return valid_fits.withColumns({"fitted_k_jam": k_jam, "capacity": capacity})


def infer_grades(
    readings: DataFrame, register: DataFrame, min_readings: int = MIN_READINGS
) -> DataFrame:
    """Predict each segment's road grade with a leave-one-out nearest-centroid classifier.

    A grade's centroid is the mean estimated log free-flow speed of its segments. Each segment is
    excluded from the centroid of its own grade, so predictions can be validated against the
    register.
    """
    grade_names = [grade.name for grade in flow_model.ROAD_GRADES]
    graded_segments = register.where(col("grade").isin(*grade_names))
    labels = graded_segments.select("segment_id", col("grade").alias("known_grade"))
    speed_estimates = _estimate_log_free_flow_speed(readings).where(
        col("readings") >= min_readings
    )
    segments = materialize(speed_estimates.join(labels, "segment_id", "left"))

    by_grade = segments.where(isnotnull("known_grade")).groupBy("known_grade")
    sums = by_grade.agg(
        count("*").alias("size"), F.sum("implied").alias("total")
    ).collect()
    fallback = struct(
        lit(float("inf")).alias("distance"), _grade_literal(flow_model.ARTERIAL.name)
    )
    nearest = array_min(array(fallback, *map(_grade_candidate, sums)))
    predicted_grade = nearest["grade"].alias("predicted_grade")
    return segments.select("segment_id", "readings", "known_grade", predicted_grade)


def _estimate_log_free_flow_speed(readings: DataFrame) -> DataFrame:
    """Estimate each segment's log free-flow speed (``implied``) from its plausible readings.

    A segment's own regression is unreliable when density variance is low, so it is shrunk towards
    an estimate based on the default jam density.
    """
    free_flow_ratio = flow_model.speed(
        col("k"), lit(1.0), lit(flow_model.DEFAULT_K_JAM)
    )
    baseline = coalesce(try_divide(avg("v"), avg(free_flow_ratio)), avg("v"))
    intercept = coalesce(regr_intercept("v", "k"), baseline)
    weight = var_pop("k") / (var_pop("k") + _RELIABLE_DENSITY_VARIANCE)
    v_free = clamp(
        baseline + weight * (intercept - baseline), 1, validity.SPEED_FAULT_CODE
    )
    valid_readings = readings.where(
        isnotnull("segment_id") & validity.has_plausible_measures()
    )
    by_segment = valid_readings.groupBy("segment_id")
    return by_segment.agg(count("*").alias("readings"), log(v_free).alias("implied"))


def _grade_candidate(sums: Row) -> Column:
    """Return a (distance to centroid, grade) struct, or null if the grade has no other segment."""
    is_own_grade = col("known_grade").eqNullSafe(sums.known_grade).cast("int")
    centroid = try_divide(
        sums.total - is_own_grade * col("implied"), sums.size - is_own_grade
    )
    distance = F.abs(col("implied") - centroid).alias("distance")
    return when(
        centroid.isNotNull(), struct(distance, _grade_literal(sums.known_grade))
    )


def _grade_literal(name: str) -> Column:
    return lit(name).alias("grade")
