"""Connected components over many graphs, each of which may be tiny or too large for one task."""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    when,
    xxhash64,
)

from tailback.scaling.hot_keys import max_and_total_group_size
from tailback.scaling.lineage import ScratchTables
from tailback.scaling.tasks import runs_in_tasks

# Maximum number of edges from a single graph that one task holds in memory.
MAX_EDGES_PER_TASK = 200_000


def apply_to_group_buckets(
    df: DataFrame,
    keys: list[str],
    total_rows: int,
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to hash buckets of whole groups. The caller must check the group sizes.

    Bucketing avoids the overhead of one Python call for each of millions of small groups.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(math.ceil(total_rows / MAX_EDGES_PER_TASK), parallelism)
    bucketed = df.withColumn("bundle", pmod(xxhash64(*keys), lit(num_buckets)))
    return bucketed.groupBy("bundle").applyInPandas(func, schema)


def connected_components(
    edges: DataFrame, max_task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each undirected edge (``a``, ``b``) with its ``component`` within its ``graph``.

    While any graph is too large for one task, every node is merged into its neighbour with the
    lowest hash. Each round removes a constant fraction of the nodes regardless of graph diameter
    (randomised contraction; Boegeholz, Brand and Todor, 2020). The contracted graphs are then
    solved with union-find inside tasks. ``edges`` is read several times, so materialize it first.
    """
    links = edges.select("graph", "a", "b").where(col("a") != col("b"))
    roots = _find_roots(links, max_task_edges)
    return _relabel_nodes(edges.withColumn("component", col("a")), "component", roots)


def find_component_roots(
    links: DataFrame, max_task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` of the edges (``a``, ``b``) to its component root, ``leader``.

    Every ``b`` is first merged into its lowest ``a``, which resolves star graphs of any size. Only
    edges between different stars are then processed as in ``connected_components``. ``links``
    should be materialized.
    """
    scratch = ScratchTables(links.sparkSession, "stars")
    links = links.select(lit(0).cast("long").alias("graph"), "a", "b")
    endpoints = links.select("graph", explode(array("a", "b")).alias("node"), "a")
    roots = scratch.save(
        endpoints.groupBy("graph", "node").agg(F.min("a").alias("leader"))
    )
    if not (cross_edges := scratch.save(_contract_edges(links, roots))).isEmpty():
        roots = scratch.save(
            _relabel_nodes(roots, "leader", _find_roots(cross_edges, max_task_edges))
        )
    return roots.drop("graph")


def _find_roots(links: DataFrame, max_task_edges: int) -> DataFrame:
    scratch = ScratchTables(links.sparkSession, "components")
    contractions = []
    max_graph_edges, total_edges = max_and_total_group_size(links, ["graph"])
    while max_graph_edges > max_task_edges:
        contractions.append(
            scratch.save(_lowest_neighbours(links, seed=len(contractions)))
        )
        links = scratch.save(_contract_edges(links, contractions[-1]), role="links")
        max_graph_edges, total_edges = max_and_total_group_size(links, ["graph"])

    schema = "graph bigint, node bigint, leader bigint"
    roots = apply_to_group_buckets(links, ["graph"], total_edges, _union_find, schema)
    for contraction in reversed(contractions):
        roots = _relabel_nodes(contraction, "leader", roots)
    return roots


def _lowest_neighbours(links: DataFrame, seed: int) -> DataFrame:
    """Map each node to a ``leader``: the lowest-hash node among itself and its neighbours."""
    a_is_lower = xxhash64(lit(seed), "a") < xxhash64(lit(seed), "b")
    lower = when(a_is_lower, col("a")).otherwise(col("b")).alias("lower")
    endpoints = links.select("graph", explode(array("a", "b")).alias("node"), lower)
    leader = min_by("lower", xxhash64(lit(seed), "lower"))
    return endpoints.groupBy("graph", "node").agg(leader.alias("leader"))


def _contract_edges(links: DataFrame, node_mapping: DataFrame) -> DataFrame:
    mapped = _relabel_nodes(_relabel_nodes(links, "a", node_mapping), "b", node_mapping)
    ordered = mapped.select(
        "graph", least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return ordered.where(col("a") != col("b")).distinct()


def _relabel_nodes(df: DataFrame, column: str, node_mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its ``leader``, leaving unmapped nodes unchanged."""
    labels = node_mapping.select(
        "graph", col("leader").alias("new_name"), col("node").alias(column)
    )
    joined = df.join(labels, ["graph", column], "left")
    return joined.withColumn(column, coalesce("new_name", column)).select(*df.columns)


@runs_in_tasks
def _union_find(links: pd.DataFrame) -> pd.DataFrame:
    """Run vectorized union-find: link each root to its lowest adjacent root and compress paths."""
    endpoints = pd.MultiIndex.from_arrays(
        [np.tile(links.graph, 2), np.r_[links.a, links.b]]
    )
    codes, nodes = endpoints.factorize()
    a, b = np.split(codes, 2)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    graph, node = (nodes.get_level_values(level).to_numpy() for level in (0, 1))
    return pd.DataFrame({"graph": graph, "node": node, "leader": node[root]})
