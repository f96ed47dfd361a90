"""Test jam and route graph algorithms against brute-force reference implementations."""

import math
from random import Random

import pytest

from tailback.operators import jams, routes
from tailback.scaling.graphs import MAX_EDGES_PER_TASK, find_component_roots
from tailback.sources.tables import ROAD_LINKS
from tests.builders import tuples
from tests.comparing import assert_rows_equal

LARGE_ID = 2**62


@pytest.fixture(scope="module")
def ends():
    """Map segment IDs to (source, target) nodes.

    Covers a random graph, a two-way road, a cycle with an incoming edge, a star,
    a self-loop, and links with null endpoints.
    """
    rng = Random(5)
    random_edges = [(rng.randrange(14), rng.randrange(14)) for _ in range(22)]
    road = [(LARGE_ID + i, LARGE_ID + i + 1) for i in range(5)]
    cycle = [(100, 101), (101, 102), (102, 100), (99, 100)]
    star = [(200 + i, 200) for i in range(1, 9)] + [(200, 201), (200, 202)]
    corner_cases = [(300, 300), (301, 300), (None, 301), (400, None), (None, None)]
    edges = (
        random_edges
        + road
        + [edge[::-1] for edge in road]
        + cycle
        + star
        + corner_cases
    )
    return dict(
        zip(rng.sample(range(LARGE_ID, LARGE_ID + 500), len(edges) - 1) + [100], edges)
    )


@pytest.fixture(scope="module")
def warned_sets(ends):
    """Map each window start to the segments with warnings.

    One window has all segments and the other two have subsets. Segment 7 has no road link.
    """
    rng = Random(6)
    return {0: [*ends, 7], 10_000: rng.sample(sorted(ends), 30), 20_000: [7]}


@pytest.fixture(scope="module")
def network(spark, ends, warned_sets):
    links_df = spark.createDataFrame(
        [(seg, *ends[seg], 10) for seg in ends], ROAD_LINKS.schema
    )
    rows = [
        (window, seg, "severe")
        for window, segments in warned_sets.items()
        for seg in segments
    ]
    return (
        spark.createDataFrame(rows, "window_start long, segment_id long, level string"),
        links_df,
    )


@pytest.mark.parametrize("task_edges", [MAX_EDGES_PER_TASK, 6])
def test_jam_clusters_match_connected_components(
    network, ends, warned_sets, task_edges
):
    def get_nodes(segments):
        return {node for seg in segments for node in ends.get(seg, ())} - {None}

    expected = []
    for window, segments in warned_sets.items():
        for segment in segments:
            jam = {segment}
            for _ in segments:
                jam |= {
                    other for other in segments if get_nodes([other]) & get_nodes(jam)
                }
            expected.append(
                (window, segment, min(jam), len(jam), 10 * len(jam & ends.keys()))
            )
    result_df = jams.jam_clusters(*network, task_edges)
    columns = ("window_start", "segment_id", "jam_id", "jam_segments", "jam_length_m")
    assert tuples(result_df, *columns) == sorted(expected)


def test_jam_heads_selects_nearest_head_then_lowest_id(network, ends, warned_sets):
    def get_downstream(segment, segments):
        linked = [seg for seg in segments if None not in ends.get(seg, [None])]
        if segment not in linked:
            return set()
        source, target = ends[segment]
        return {
            seg for seg in linked if ends[seg][0] == target and ends[seg][1] != source
        }

    def find_head(segment, segments):
        frontier = {segment}
        for hops in range(len(segments)):
            if heads := [seg for seg in frontier if not get_downstream(seg, segments)]:
                return min(heads), hops
            frontier = set().union(*(get_downstream(seg, segments) for seg in frontier))
        return None, None

    expected = sorted(
        (window, seg, *find_head(seg, segments))
        for window, segments in warned_sets.items()
        for seg in segments
    )
    result_df = jams.jam_heads(*network)
    assert (
        tuples(result_df, "window_start", "segment_id", "head_segment_id", "hops")
        == expected
    )
    assert {None, 0, 4} <= {row[3] for row in expected}


def test_travel_times_match_shortest_paths(spark):
    rng = Random(8)
    links = {
        (LARGE_ID + i, LARGE_ID + i + 1): rng.choice([0.0, 1.5, 4.0]) for i in range(60)
    }
    links |= {
        (LARGE_ID + rng.randrange(70), LARGE_ID + rng.randrange(70)): 25.0
        for _ in range(40)
    }
    shortest = {LARGE_ID + 3: 0.0}
    for _ in links:
        for (source, target), seconds in links.items():
            if source in shortest:
                shortest[target] = min(
                    shortest.get(target, math.inf), shortest[source] + seconds
                )
    rows = [(*edge, seconds) for edge, seconds in links.items()]
    edges_df = spark.createDataFrame(rows, "source long, target long, seconds double")
    assert_rows_equal(
        routes.travel_times(edges_df, LARGE_ID + 3).collect(), list(shortest.items())
    )


def test_traversal_reaches_end_of_long_chain(spark):
    nodes = Random(1).sample(range(10**6), 401)
    chain = [(i, nodes[i], nodes[i + 1], 10) for i in range(400)]
    links_df = spark.createDataFrame(chain, ROAD_LINKS.schema)
    heads_df = jams.jam_heads(
        links_df.selectExpr("segment_id", "0L AS window_start"), links_df
    )
    assert tuples(heads_df, "segment_id", "head_segment_id", "hops") == [
        (i, 399, 399 - i) for i in range(400)
    ]
    edges_df = links_df.drop("segment_id").toDF("source", "target", "seconds")
    times_df = routes.travel_times(
        edges_df.withColumn("seconds", edges_df.seconds / 4), nodes[0]
    )
    assert dict(times_df.collect()) == {node: 2.5 * i for i, node in enumerate(nodes)}


def test_connected_stars_share_component_root(spark):
    edges = [
        (centre, centre + i) for centre in (0, 10, 20, 50) for i in range(-5, 6) if i
    ]
    roots = dict(
        find_component_roots(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert {roots[node] for node in range(-5, 26)} == {roots[0]}
    assert {roots[node] for node in range(45, 56)} == {50} and len(roots) == 42
