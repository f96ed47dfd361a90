"""Single-source shortest travel times over the road network at measured speeds.

Links are first combined into shortcut edges by path doubling, limited to intersections with low
out-degree. Each iteration then relaxes the edges leaving the frontier (the intersections improved
by the previous iteration) and stores only the improvements. The original links are retained, so
shortcuts reduce the number of iterations without changing the result.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, when

from tailback.functions.validity import is_plausible_speed, positive_or_null
from tailback.scaling.lineage import ScratchTables, cached
from tailback.sources.folders import new_work_dir
from tailback.sources.stores import AppendTable

_TRAVEL_TIME_SCHEMA = "intersection_id bigint, travel_seconds double"
_MPS_TO_KMH = 3.6
# Shortcuts only start at or pass through intersections with at most this out-degree, so each gains
# at most its square in new edges. They span up to 32 links on a chain and about four on a grid.
_MAX_SPARSE_OUT_DEGREE = 16
_DOUBLING_ROUNDS = 5
# Ignore floating-point differences from summing the same route in a different order.
_ROUNDING_TOLERANCE = 1e-12


def link_times(links: DataFrame, register: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute the travel time in ``seconds`` of the fastest valid link from ``source`` to ``target``.

    A segment's speed is the mean of its plausible nonzero speeds, falling back to free-flow speed.
    """
    moving_readings = readings.where(is_plausible_speed() & (col("v") > 0))
    mean_speeds = moving_readings.groupBy("segment_id").agg(
        avg("v").alias("mean_speed")
    )
    speed = coalesce("mean_speed", positive_or_null("v_free"))
    return (
        links.where(col("length_m") >= 0)
        .join(mean_speeds, "segment_id", "left")
        .join(register.select("segment_id", "v_free"), "segment_id", "left")
        .select(
            col("from_intersection_id").alias("source"),
            col("to_intersection_id").alias("target"),
            (_MPS_TO_KMH * col("length_m") / speed).alias("seconds"),
        )
        .dropna()
        .groupBy("source", "target")
        .agg(F.min("seconds").alias("seconds"))
    )


def travel_times(timed_links: DataFrame, origin: int | None = None) -> DataFrame:
    """Compute the shortest travel time from ``origin`` to every reachable intersection.

    ``origin`` defaults to the lowest intersection ID that has an outgoing link.
    """
    spark = timed_links.sparkSession
    scratch = ScratchTables(spark, "shortcuts")
    times_table = AppendTable(
        spark, new_work_dir(spark, "travel-times"), _TRAVEL_TIME_SCHEMA
    )
    links = scratch.save(timed_links, role="links")
    origin = links.agg(F.min("source")).first()[0] if origin is None else origin
    if origin is None:
        return times_table.read()
    for _ in range(_DOUBLING_ROUNDS):
        links = scratch.save(_with_shortcuts(links), role="links")

    improved_times = spark.range(1).select(
        lit(origin).cast("long").alias("intersection_id"),
        lit(0.0).alias("travel_seconds"),
    )
    with cached(links.repartition("source")) as links_by_source:
        for iteration in map(str, count()):
            times_table.append(improved_times, iteration)
            if (frontier := times_table.read(iteration)).isEmpty():
                return _min_travel_times(times_table.read())
            improved_times = _relax_edges(frontier, links_by_source, times_table.read())


def _with_shortcuts(links: DataFrame) -> DataFrame:
    """Add the fastest two-hop shortcuts whose hops both leave intersections with low out-degree."""
    sparse_nodes = (
        links.groupBy("source").count().where(col("count") <= _MAX_SPARSE_OUT_DEGREE)
    )
    hops = links.join(sparse_nodes, "source", "left_semi").select(
        "source", "target", "seconds"
    )
    first_hop = hops.toDF("source", "via", "to_via")
    second_hop = hops.toDF("via", "target", "from_via")
    seconds = (col("to_via") + col("from_via")).alias("seconds")
    shortcuts = first_hop.join(second_hop, "via").select("source", "target", seconds)
    edges = links.unionByName(shortcuts).where(col("source") != col("target"))
    return edges.groupBy("source", "target").agg(F.min("seconds").alias("seconds"))


def _relax_edges(
    frontier: DataFrame, links: DataFrame, known_times: DataFrame
) -> DataFrame:
    out_edges = links.join(
        frontier.withColumnRenamed("intersection_id", "source"), "source"
    )
    arrival_seconds = (col("travel_seconds") + col("seconds")).alias("offered")
    candidates = out_edges.select(
        col("target").alias("intersection_id"), arrival_seconds
    )
    best = F.min("travel_seconds")
    candidate = F.min("offered")
    improved_time = when(
        best.isNull() | (candidate < best * (1 - _ROUNDING_TOLERANCE)), candidate
    )
    combined = known_times.unionByName(candidates, allowMissingColumns=True)
    return (
        combined.groupBy("intersection_id")
        .agg(improved_time.alias("travel_seconds"))
        .dropna()
    )


def _min_travel_times(times: DataFrame) -> DataFrame:
    return times.groupBy("intersection_id").agg(
        F.min("travel_seconds").alias("travel_seconds")
    )
