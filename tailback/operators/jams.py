"""Cluster connected warned segments into jams and find the head of each queue.

For each window, the warned segments are the edges of a graph whose nodes are intersections.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    row_number,
    struct,
    when,
)

from tailback.functions.rules import SEVERE
from tailback.scaling.graphs import MAX_EDGES_PER_TASK, connected_components
from tailback.scaling.lineage import ScratchTables, materialize

_TARGET_KEY = ["window_start", "target"]
# Parallel segments collapse into one edge because they have the same successors.
_EDGE_KEY = ["window_start", "source", "target"]
_MAX_HOPS = 2**31


def with_links(warned: DataFrame, links: DataFrame) -> DataFrame:
    """Add each segment's ``source`` and ``target`` intersection and its length, where known."""
    endpoints = links.withColumnsRenamed(
        {"from_intersection_id": "source", "to_intersection_id": "target"}
    )
    return warned.join(endpoints, "segment_id", "left")


def jam_clusters(
    warned: DataFrame, links: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Assign each warned segment to a jam: its connected component within the window.

    A jam's id is its lowest segment id.
    """
    segments = materialize(
        with_links(warned.select("window_start", "segment_id", "level"), links)
    )
    # A segment with no known endpoints is its own jam. Its id could collide with an intersection id.
    members = materialize(
        _with_components(segments, max_edges_per_task).withColumns(
            {
                "is_alone": isnull("component"),
                "component": coalesce("component", "segment_id"),
            }
        )
    )
    jam_key = ["window_start", "is_alone", "component"]
    jams = members.groupBy(*jam_key).agg(
        F.min("segment_id").alias("jam_id"),
        count("*").alias("jam_segments"),
        count_if(col("level") == SEVERE).alias("jam_severe"),
        F.sum(greatest("length_m", lit(0))).alias("jam_length_m"),
    )
    return (
        members.select(*jam_key, "segment_id")
        .join(jams, jam_key)
        .drop("is_alone", "component")
    )


def jam_heads(warned: DataFrame, links: DataFrame) -> DataFrame:
    """Find the nearest downstream queue head and the hop count to it for each warned window.

    A segment's successors are the warned segments that start at its target, excluding reverse
    edges. A head has no successors. Ties go to the lowest head id; a cycle with no reachable head
    gets nulls.

    Each iteration relaxes every edge using its successors' shortest paths, so the result is exact
    at convergence. Pointer jumping doubles the lookahead each time, making the iteration count
    logarithmic in the queue length between branches.
    """
    scratch = ScratchTables(warned.sparkSession, "jam-heads")
    segments = scratch.save(
        with_links(warned.select("window_start", "segment_id"), links)
    )
    edges = (
        segments.dropna(subset=_EDGE_KEY)
        .groupBy(*_EDGE_KEY)
        .agg(F.min("segment_id").alias("lowest"))
    )
    is_head = isnull("onward")
    pointer = struct(col("target").alias("source"), col("onward").alias("target"))
    paths = _with_downstream_target(edges).select(
        *_EDGE_KEY,
        when(is_head, _path_to_head(lit(0), col("lowest"))).alias("best"),
        when(~is_head, pointer.withField("hops", lit(1).cast("long"))).alias("pointer"),
        is_head.alias("changed"),
    )
    while not (paths := scratch.save(paths, role="ways")).where("changed").isEmpty():
        paths = _extend_paths(paths)

    hops = when(isnull("source") | isnull("target"), 0).otherwise(col("best.hops"))
    head = when(hops == 0, col("segment_id")).otherwise(col("best.head"))
    return segments.join(paths, _EDGE_KEY, "left").select(
        "window_start",
        "segment_id",
        head.alias("head_segment_id"),
        hops.cast("int").alias("hops"),
    )


def with_head_flag(segments: DataFrame) -> DataFrame:
    """Add ``is_head`` to the result of ``with_links``."""
    return _with_downstream_target(segments).select(
        *segments.columns, isnull("onward").alias("is_head")
    )


def _with_downstream_target(edges: DataFrame) -> DataFrame:
    """Add ``onward``, the target of one successor, without a pairwise join of segments.

    The minimum and maximum targets of an intersection's outgoing edges are enough to determine
    whether any of them is not the reverse edge.
    """
    outgoing_targets = (
        edges.where(isnotnull("source") & isnotnull("target"))
        .groupBy("window_start", "source")
        .agg(F.min("target").alias("least"), F.max("target").alias("greatest"))
        .withColumnRenamed("source", "target")
    )
    candidates = (
        when(col(name) != col("source"), col(name)) for name in ("least", "greatest")
    )
    joined = edges.join(outgoing_targets, _TARGET_KEY, "left")
    return joined.select(*edges.columns, coalesce(*candidates).alias("onward"))


def _with_components(segments: DataFrame, max_edges_per_task: int) -> DataFrame:
    """Add connected component ids. A segment with one known endpoint still connects through it."""
    edges = segments.withColumns(
        {
            "graph": col("window_start"),
            "a": coalesce("source", "target"),
            "b": coalesce("target", "source"),
        }
    )
    return connected_components(edges, max_edges_per_task).drop("graph", "a", "b")


def _path_to_head(hops: Column, head: Column) -> Column:
    """Build a path struct that sorts by hop count, then by head id."""
    return when(
        head.isNotNull(), struct(hops.cast("long").alias("hops"), head.alias("head"))
    )


def _extend_paths(paths: DataFrame) -> DataFrame:
    best = col("best")
    pointer = col("pointer")
    next_pointer = col("far.pointer")
    first, second = col("first"), col("second")
    successor_path = when(first.via != col("source"), first.best).otherwise(second.best)
    new_best = least(
        best,
        _path_to_head(successor_path.hops + 1, successor_path["head"]),
        _path_to_head(col("far.best.hops") + pointer.hops, col("far.best.head")),
    )
    jump_hops = pointer.hops + next_pointer.hops
    pointer_lookup = paths.select(*_EDGE_KEY, struct(best, pointer))
    return (
        paths.withColumns({"far_source": pointer.source, "far_target": pointer.target})
        .join(
            pointer_lookup.toDF("window_start", "far_source", "far_target", "far"),
            ["window_start", "far_source", "far_target"],
            "left",
        )
        .join(_best_outgoing_paths(paths), _TARGET_KEY, "left")
        .select(
            *_EDGE_KEY,
            new_best.alias("best"),
            # Only a pointer that follows a cycle can reach the hop limit.
            when(
                jump_hops < _MAX_HOPS, next_pointer.withField("hops", jump_hops)
            ).alias("pointer"),
            (~new_best.eqNullSafe(best)).alias("changed"),
        )
    )


def _best_outgoing_paths(paths: DataFrame) -> DataFrame:
    """Return the two best outgoing paths per intersection.

    An incoming segment excludes at most one of them (its reverse edge), so two always suffice.
    """
    rank_spec = Window.partitionBy("window_start", "source").orderBy("best", "target")
    candidate = struct("best", col("target").alias("via"))
    rank = col("place")
    return (
        paths.where(isnotnull("best"))
        .withColumn("place", row_number().over(rank_spec))
        .where(rank <= 2)
        .groupBy("window_start", "source")
        .agg(
            F.min(candidate).alias("first"),
            F.min(when(rank == 2, candidate)).alias("second"),
        )
        .withColumnRenamed("source", "target")
    )
