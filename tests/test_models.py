"""Tests for model accuracy on held-out data and for data leakage."""

import math
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tailback.models import calibration, daily_profiles, incidents, next_window
from tailback.models.linear import LinearModel
from tailback.plans import learning
from tailback.plans.common_sql import (
    ARCHIVED_WINDOW_CTES,
    PARSED_WINDOW_CTES,
    WATERMARK,
)
from tailback.plans.live_readings import stream_speed_forecast
from tailback.sources.tables import DENSITY_SAMPLES, SEGMENT_READINGS
from tests.builders import T0, column, make_dataframe, reading, readings, tuples
from tests.comparing import assert_matches_sql, assert_dataframes_equal, run_sql

HOUR, DAY = 3_600_000, 86_400_000
HELD_OUT_SQL = f"""WITH {ARCHIVED_WINDOW_CTES} SELECT w.segment_id, w.window_start, {{}}
    FROM windows w
    LEFT JOIN windows next ON next.segment_id = w.segment_id AND next.window_start = w.window_end
    WHERE w.window_start >= (SELECT max(window_start) - {2 * DAY} FROM windows)"""
USABLE_SAMPLES_SQL = """(SELECT *, (event_ms // 3600000 % 24)::INT AS hour_of_day,
    event_ms // 86400000 AS day FROM density_samples
    WHERE segment_id IS NOT NULL AND event_ms >= 0 AND event_ms < 1e13 AND k >= 0 AND k < 999)"""


def rms(errors) -> float:
    return math.sqrt((errors.dropna() ** 2).mean())


def test_speed_forecast_beats_persistence_baseline(spark, data_dir):
    result_df = learning.forecast_window_speed(spark, data_dir)
    expected_sql = HELD_OUT_SQL.replace(
        "{}", "w.avg_speed, next.avg_speed AS next_speed"
    )
    assert_matches_sql(result_df.drop("predicted_speed"), data_dir, expected_sql)
    pdf = result_df.toPandas()
    assert np.isfinite(pdf.predicted_speed).all()
    assert rms(pdf.predicted_speed - pdf.next_speed) < 0.9 * rms(
        pdf.avg_speed - pdf.next_speed
    )


def test_streaming_speed_forecast_beats_persistence_baseline(spark, data_dir):
    result_df = stream_speed_forecast(spark, data_dir)
    closed_windows_sql = f"""WITH {PARSED_WINDOW_CTES}
        SELECT segment_id, window_start, avg_speed FROM windows WHERE window_end <= {WATERMARK}"""
    assert_matches_sql(result_df.drop("predicted_speed"), data_dir, closed_windows_sql)
    pdf = result_df.toPandas()
    next_window_pdf = pdf.assign(window_start=pdf.window_start - 10_000)
    joined_pdf = pdf.merge(
        next_window_pdf, on=["segment_id", "window_start"], suffixes=("", "_next")
    )
    actual = joined_pdf.avg_speed_next
    assert rms(joined_pdf.predicted_speed - actual) < 0.95 * rms(
        joined_pdf.avg_speed - actual
    )


def test_speed_forecast_does_not_leak_future_readings(spark, data_dir):
    archive_df = SEGMENT_READINGS.load(spark, data_dir)
    baseline_df = next_window.backtest_speeds(archive_df).drop("next_speed")
    cutoff_ms = int(np.median(column(baseline_df, "window_start")))
    perturbed_speed = when(col("event_ms") >= cutoff_ms, col("v") / 2).otherwise(
        col("v")
    )
    perturbed_df = next_window.backtest_speeds(
        archive_df.withColumn("v", perturbed_speed)
    ).drop("next_speed")
    is_before_cutoff = col("window_start") + 10_000 <= cutoff_ms
    assert_dataframes_equal(
        perturbed_df.where(is_before_cutoff), baseline_df.where(is_before_cutoff)
    )


def test_onset_probabilities_exceed_minimum_auc(spark, data_dir):
    result_df = learning.predict_warning_onset(spark, data_dir)
    expected_sql = HELD_OUT_SQL.replace("{}", "next.level <> 'normal' AS warned_next")
    assert_matches_sql(
        result_df.drop("probability"),
        data_dir,
        f"{expected_sql} AND w.level = 'normal'",
    )
    pdf = result_df.toPandas()
    assert pdf.probability.between(0, 1).all()
    positive_scores = pdf.probability[pdf.warned_next.eq(True)].to_numpy()
    negative_scores = pdf.probability[pdf.warned_next.eq(False)].to_numpy()
    assert (positive_scores[:, None] > negative_scores).mean() > 0.7


def test_models_predict_no_change_without_training_data(spark):
    faulty_readings = [reading(1, 255), reading(0, -1, segment=2)]
    readings_df = readings(
        spark, [reading(0, 50), reading(10_000, 200), *faulty_readings]
    )
    forecasts_df = next_window.backtest_speeds(readings_df)
    assert tuples(forecasts_df, "avg_speed", "predicted_speed") == [
        (v, v) for v in (-1, 152.5, 200)
    ]
    assert column(next_window.backtest_onsets(readings_df), "probability") == [0, 0]


def test_model_save_load_round_trip(spark, tmp_path):
    model = LinearModel(0.1 + 0.2, {"speed": -1e-17})
    model.save(spark, str(tmp_path / "model.json"))
    assert LinearModel.load(spark, str(tmp_path / "model.json")) == model


@pytest.mark.parametrize(
    "query, estimate",
    [
        (learning.forecast_window_speed, "predicted_speed"),
        (learning.predict_warning_onset, "probability"),
        (learning.forecast_daily_density, "predicted_k"),
        (learning.cluster_daily_profiles, "distance"),
        (learning.detect_incidents, "incident_probability"),
        (stream_speed_forecast, "predicted_speed"),
    ],
)
def test_estimates_are_finite_on_edge_case_data(spark, awkward_dir, query, estimate):
    values = query(spark, awkward_dir).toPandas()[estimate]
    assert len(values) and np.isfinite(values).all()


def test_daily_density_forecast_halves_mae_of_mean_baseline(spark, data_dir):
    baseline_sql = f"""WITH usable AS {USABLE_SAMPLES_SQL},
        earlier AS (
            SELECT segment_id, avg(k) AS flat FROM usable
            WHERE day < (SELECT max(day) FROM usable) GROUP BY ALL),
        target AS (
            SELECT segment_id, hour_of_day, avg(k) AS actual_k FROM usable
            WHERE day = (SELECT max(day) FROM usable) GROUP BY ALL)
        SELECT * FROM (SELECT *, unnest(range(24))::INT AS hour_of_day FROM earlier)
        LEFT JOIN target USING (segment_id, hour_of_day)"""
    result_df = learning.forecast_daily_density(spark, data_dir)
    expected_sql = f"SELECT * EXCLUDE flat FROM ({baseline_sql})"
    assert_matches_sql(result_df.drop("predicted_k"), data_dir, expected_sql)
    pdf = result_df.toPandas()
    baseline_pdf = run_sql(data_dir, baseline_sql).to_pandas()
    assert (pdf.predicted_k >= 0).all()
    mae = (pdf.predicted_k - pdf.actual_k).abs().mean()
    assert mae < 0.5 * (baseline_pdf.flat - baseline_pdf.actual_k).abs().mean()


def test_density_forecast_holds_out_target_day_and_covers_unseen_hours(spark):
    train_rows = [(1, 10.0, T0), (1, 30.0, T0 + HOUR), (2, 10.0, T0)]
    target_rows = [(1, 500.0, T0 + DAY), (3, 7.0, T0 + DAY), (1, 999.0, T0 + 5 * DAY)]
    samples_df = spark.createDataFrame(train_rows + target_rows, DENSITY_SAMPLES.schema)
    result_df = daily_profiles.forecast_last_day(samples_df).where("hour_of_day < 3")
    assert tuples(result_df, *result_df.columns) == [
        (1, 0, 500, 10),
        (1, 1, None, 30),
        (1, 2, None, 20),
        (2, 0, None, 10),
        (2, 1, None, 15),
        (2, 2, None, 10),
    ]


def test_profile_clusters_explain_most_variance(spark, data_dir):
    expected_sql = f"""SELECT segment_id, list(k ORDER BY hour_of_day) AS day
        FROM (SELECT segment_id, hour_of_day, avg(k) AS k FROM {USABLE_SAMPLES_SQL} GROUP BY ALL)
        GROUP BY ALL HAVING count(*) = 24 AND max(k) > 0 ORDER BY segment_id"""
    expected_pdf = run_sql(data_dir, expected_sql).to_pandas()
    pdf = (
        learning.cluster_daily_profiles(spark, data_dir)
        .orderBy("segment_id")
        .toPandas()
    )
    hourly_densities = np.stack(expected_pdf.day)
    profiles = hourly_densities / hourly_densities.mean(axis=1, keepdims=True)
    centroids = np.stack(
        [
            profiles[pdf.cluster_id == cluster_id].mean(axis=0)
            for cluster_id in pdf.cluster_id
        ]
    )
    assert list(pdf.segment_id) == list(expected_pdf.segment_id)
    assert np.allclose(pdf.mean_k, hourly_densities.mean(axis=1))
    assert np.allclose(pdf.distance, np.linalg.norm(profiles - centroids, axis=1))
    assert (pdf.distance**2).sum() < 0.5 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("shapes", [1, 2, 3])
def test_identical_profiles_share_cluster_with_few_distinct_profiles(spark, shapes):
    rows = [
        (10 * shape + scale, scale * 0.1 * abs(hour - 7 * shape), hour * HOUR)
        for shape, scale, hour in product(range(shapes), (0, 1, 3), range(24))
    ]
    samples_df = spark.createDataFrame(rows, DENSITY_SAMPLES.schema)
    pdf = daily_profiles.cluster_profiles(samples_df).toPandas()
    assert len(pdf) == 2 * shapes and pdf.cluster_id.nunique() == shapes
    assert np.allclose(pdf.distance, 0)


def test_grade_inference_exceeds_minimum_accuracy(spark, data_dir):
    result_df = learning.infer_segment_grade(spark, data_dir)
    expected_sql = """SELECT segment_id, count(*) AS readings,
            if(s.grade IN ('gradeOne', 'gradeTwo', 'gradeThree'), s.grade, NULL) AS known_grade
        FROM segment_readings LEFT JOIN road_segments s USING (segment_id)
        WHERE segment_id IS NOT NULL AND q >= 0 AND q < 1e12 AND v >= 0 AND v < 255
            AND k >= 0 AND k < 999
        GROUP BY ALL HAVING count(*) >= 30"""
    assert_matches_sql(result_df.drop("predicted_grade"), data_dir, expected_sql)
    labeled_pdf = result_df.toPandas().dropna(subset="known_grade")
    assert (labeled_pdf.known_grade == labeled_pdf.predicted_grade).mean() > 0.8


def test_grade_inference_does_not_leak_own_label(spark):
    speeds = {1: 60.0, 2: 30.0, 3: 31.0}
    readings_df = readings(
        spark,
        [
            reading(offset_ms, speeds[segment], segment)
            for segment in speeds
            for offset_ms in range(30)
        ],
    )

    def predict_grades(**segment_by_grade):
        segment_rows = [
            {"segment_id": segment, "grade": grade}
            for grade, segment in segment_by_grade.items()
        ]
        result_df = calibration.infer_grades(
            readings_df, make_dataframe(spark, "road_segments", segment_rows)
        )
        return column(result_df, "predicted_grade", "segment_id")

    assert predict_grades(gradeOne=1, gradeThree=2) == [
        "gradeThree",
        "gradeOne",
        "gradeThree",
    ]
    assert predict_grades(gradeOne=1, ramp=2) == ["gradeTwo", "gradeOne", "gradeOne"]


def test_cause_classifier_generalizes_to_unlabeled_segments(spark):
    # Synthetic segments: (cause, window speeds, prior days warned at that hour, faults per 10 readings)
    scenarios = [
        (incidents.INCIDENT, [70, 70, 15, 14], 0, 0),
        (incidents.INCIDENT, [70, 70, 12, 13], 1, 0),
        (incidents.RECURRING, [33, 31, 28, 26], 5, 0),
        (incidents.RECURRING, [33, 31, 28, 26], 1, 0),
        (incidents.RECURRING, [38, 33, 26, 25], 2, 0),
        (incidents.DETECTOR_FAULT, [60, 60, 60, 60], 0, 6),
        (incidents.DETECTOR_FAULT, [45, 45, 45, 45], 0, 4),
    ]
    rng = Random(9)
    scenario_by_segment = dict(enumerate(scenarios * 5))
    rows = [
        reading(
            window * 10_000 + step * 1_000, rng.gauss(speed, 0.5), segment, q=2_200.0
        )
        | ({"v": -1.0} if step < fault_count else {})
        for segment, (_, speeds, _, fault_count) in scenario_by_segment.items()
        for window, speed in enumerate(speeds)
        for step in range(10)
    ]
    history = [
        {
            "segment_id": segment,
            "window_start": T0 - (day + 1) * DAY,
            "warning_level": "risky",
        }
        for segment, (_, _, warning_days, _) in scenario_by_segment.items()
        for day in range(warning_days)
    ]
    reports = [
        {
            "segment_id": segment,
            "window_start": T0 + 30_000,
            "cause": cause,
            "reported_at": reported_at,
        }
        for segment in range(3 * len(scenarios))
        for reported_at, cause in enumerate(
            [incidents.RECURRING, scenario_by_segment[segment][0], "unknown"]
        )
    ]
    tables = {"warning_history": history, "road_links": [], "cause_reports": reports}
    input_dfs = [make_dataframe(spark, *table) for table in tables.items()]
    pdf = incidents.explain_warnings(readings(spark, rows), *input_dfs).toPandas()
    assert np.allclose(pdf.filter(like="_probability").sum(axis=1), 1)
    unlabeled_pdf = pdf[pdf.segment_id >= 3 * len(scenarios)]
    true_causes = unlabeled_pdf.segment_id.map(
        lambda segment: scenario_by_segment[segment][0]
    )
    assert set(true_causes) == set(incidents.CAUSES)
    assert (unlabeled_pdf.cause == true_causes).mean() > 0.9


def test_multi_hour_episode_retains_initial_speed_drop(spark):
    long_episode = [reading(-10_000, 60)] + [
        reading(offset_ms, 15) for offset_ms in range(0, 3 * HOUR, 10_000)
    ]
    next_episode = [reading(3 * HOUR + 20_000, 15)]
    empty_dfs = (
        make_dataframe(spark, name, [])
        for name in ("warning_history", "road_links", "cause_reports")
    )
    result_df = incidents.explain_warnings(
        readings(spark, long_episode + next_episode), *empty_dfs
    )
    assert tuples(
        result_df.groupBy("sharpest_drop").count(), "sharpest_drop", "count"
    ) == [
        (0, 1),
        (0.75, 1080),
    ]


def test_cause_classifier_beats_majority_baseline_on_held_out_reports(spark, data_dir):
    pdf = learning.detect_incidents(
        spark, data_dir.replace("sf0.01", "sf0.1")
    ).toPandas()
    held_out_pdf = pdf[pdf.held_out & pdf.reported_cause.notna()]
    baseline_accuracy = held_out_pdf.reported_cause.value_counts(normalize=True).max()
    assert (
        held_out_pdf.cause == held_out_pdf.reported_cause
    ).mean() > baseline_accuracy + 0.1
