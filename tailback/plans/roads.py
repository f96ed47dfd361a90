"""Road segment reference data and the speed-density model."""

from pyspark.sql import DataFrame, SparkSession

from tailback.jobs import message_jobs
from tailback.operators import roads, traffic_reports
from tailback.plans.common_sql import ARCHIVED_CTES, to_micros, rounded
from tailback.sources.folders import new_work_dir
from tailback.sources.tables import (
    DENSITY_SAMPLES,
    ROAD_SEGMENTS,
    SEGMENT_READINGS,
    write_table,
)


def segment_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the segment dimension table with road class, capacity and defaults filled in."""
    dimension_df = roads.segment_dimension(ROAD_SEGMENTS.load(spark, data_dir))
    return write_table(dimension_df, new_work_dir(spark, "segment-dimension"))


SEGMENT_DIMENSION_SQL = """
WITH standards (grade, road_class, standard_v_free) AS (
    VALUES ('gradeOne', 'expressway', 80), ('gradeTwo', 'arterial', 60),
        ('gradeThree', 'secondary', 40)),
filled AS (
    SELECT segment_id, grade, road_class, if(v_free > 0, v_free, standard_v_free) AS v_free,
        if(k_jam > 0, k_jam, 150) AS k_jam
    FROM road_segments LEFT JOIN standards USING (grade))
SELECT *, v_free::DOUBLE * k_jam / 4 AS capacity FROM filled"""


def enrich_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich readings with segment reference attributes and flag reported values that differ."""
    readings_df = SEGMENT_READINGS.load(spark, data_dir)
    segments_df = ROAD_SEGMENTS.load(spark, data_dir)
    return roads.enrich_readings(readings_df, segments_df)


ENRICH_READINGS_SQL = f"""WITH {ARCHIVED_CTES}
SELECT seq, segment_id, event_ms, q, v, k, s.grade, s.v_free, s.k_jam,
    r.grade IS DISTINCT FROM s.grade OR r.v_free IS DISTINCT FROM s.v_free
        OR r.k_jam IS DISTINCT FROM s.k_jam AS sent_differs
FROM readings r JOIN road_segments s USING (segment_id)"""


def densities_to_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive readings from density samples using the model, publish them and read them back."""
    samples_path = DENSITY_SAMPLES.path_in(data_dir)
    segments_path = ROAD_SEGMENTS.path_in(data_dir)
    output_dir = new_work_dir(spark, "modelled-readings")
    return message_jobs.publish_modelled_readings(
        spark, samples_path, segments_path, output_dir
    )


DENSITIES_TO_READINGS_SQL = f"""
WITH usable AS MATERIALIZED (
    SELECT * FROM density_samples JOIN road_segments USING (segment_id)
    WHERE event_ms IS NOT NULL AND v_free > 0 AND k_jam > 0 AND k BETWEEN 0 AND k_jam),
whole AS (SELECT *, {to_micros("k")} AS km, k_jam::HUGEINT * 1000000 AS jam FROM usable)
SELECT segment_id, grade, v_free, {rounded("v_free * (jam - km) * km", "jam * 1000000")} AS q,
    {rounded("v_free * (jam - km)", "jam")} AS v, {rounded("km", "1000000")} AS k, event_ms, k_jam
FROM whole"""


def flow_density_diagram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean measured speed, flow and modelled speed per road grade and density bin."""
    readings_df = SEGMENT_READINGS.load(spark, data_dir)
    segments_df = ROAD_SEGMENTS.load(spark, data_dir)
    return traffic_reports.flow_density_diagram(readings_df, segments_df)


FLOW_DENSITY_DIAGRAM_SQL = """
SELECT s.grade, floor(k)::INT // 5 * 5 AS k_from, count(*) AS readings, avg(v) AS mean_speed,
    avg(q) AS mean_flow, avg(greatest(s.v_free * (1 - k / s.k_jam), 0)) AS model_speed
FROM segment_readings JOIN road_segments s USING (segment_id)
WHERE q >= 0 AND q < 1e12 AND v >= 0 AND v < 255 AND k >= 0 AND k < 999
    AND s.v_free > 0 AND s.k_jam > 0
GROUP BY ALL"""
