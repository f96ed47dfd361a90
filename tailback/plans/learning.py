"""Queries that fit models to the traffic data and return their estimates or predictions."""

from pyspark.sql import DataFrame, SparkSession

from tailback.models import calibration, daily_profiles, incidents, next_window
from tailback.sources.tables import (
    CAUSE_REPORTS,
    DENSITY_SAMPLES,
    ROAD_LINKS,
    ROAD_SEGMENTS,
    SEGMENT_READINGS,
    WARNING_HISTORY,
)


def calibrate_speed_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each segment's free-flow speed, jam density and capacity from its readings."""
    return calibration.fit_speed_density(SEGMENT_READINGS.load(spark, data_dir))


CALIBRATE_SPEED_DENSITY_SQL = """
SELECT segment_id, count(*) AS readings, regr_intercept(v, k) AS fitted_v_free,
    regr_slope(v, k) AS slope, corr(v, k) ** 2 AS r_squared,
    CASE WHEN slope < -1e-6 THEN -fitted_v_free / slope END AS fitted_k_jam,
    fitted_v_free * fitted_k_jam / 4 AS capacity
FROM segment_readings
WHERE segment_id IS NOT NULL AND v >= 0 AND v < 255 AND k >= 0 AND k < 999
GROUP BY segment_id HAVING count(*) >= 30 AND count(DISTINCT k) > 1 AND count(DISTINCT v) > 1"""


def forecast_window_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest next-window speed forecasts on the last 48 hours, training on earlier data."""
    return next_window.backtest_speeds(SEGMENT_READINGS.load(spark, data_dir))


def predict_warning_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the next-window warning probability for each normal window in the last 48 hours."""
    return next_window.backtest_onsets(SEGMENT_READINGS.load(spark, data_dir))


def forecast_daily_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each counting station's hourly density on the latest date from earlier dates."""
    return daily_profiles.forecast_last_day(DENSITY_SAMPLES.load(spark, data_dir))


def cluster_daily_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group segments into four clusters by daily density profile, e.g. morning or evening peak."""
    return daily_profiles.cluster_profiles(DENSITY_SAMPLES.load(spark, data_dir))


def infer_segment_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each segment's road grade from its readings and return it with the registered grade."""
    readings = SEGMENT_READINGS.load(spark, data_dir)
    road_segments = ROAD_SEGMENTS.load(spark, data_dir)
    return calibration.infer_grades(readings, road_segments)


def detect_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each warning window as an incident, recurring congestion or a detector fault."""
    return incidents.explain_warnings(
        SEGMENT_READINGS.load(spark, data_dir),
        WARNING_HISTORY.load(spark, data_dir),
        ROAD_LINKS.load(spark, data_dir),
        CAUSE_REPORTS.load(spark, data_dir),
    )
