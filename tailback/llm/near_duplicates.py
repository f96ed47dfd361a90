"""Cluster near-duplicates by the weighted Jaccard similarity of their word shingle multisets.

Documents with identical multisets collapse into one node. Nodes whose BagMinHash signatures match
on a band share an LSH bucket, and an edge is added only after verifying the exact overlap of the
two multisets. Buckets are never expanded into all pairs:

1. Each member is compared with the bucket's center, the member with the largest total bucket size.
   Among duplicates it is the closest to the original, so one comparison resolves most members.
2. If a bucket still spans multiple clusters, candidate pairs are generated from its members' rarest
   shingles (prefix filtering; Xiao et al., 2008). This step has no false negatives.

Aggregates are materialized before being joined back, so that Spark can split skewed join keys.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    least,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tailback.functions.once import bind_once
from tailback.llm.bag_minhash import (
    compute_band_keys,
    build_shingle_multisets,
    compute_signatures,
)
from tailback.llm.batches import list_array, counts_to_offsets
from tailback.llm.columns import row_as_struct, row_key
from tailback.llm.tasks import StepMaterializer, with_computed_columns
from tailback.scaling.graphs import find_component_roots

# Short texts generate about a thousand BagMinHash points each, so use smaller batches than usual.
_BATCH_BYTES = 2**18


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria. The default bands miss 1 in 150,000 pairs at the threshold."""

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 30
    band_rows: int = 5

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "sizes must be positive, and the threshold above 0 and at most 1"
            )

    def is_reached(
        self, overlap: Column, weight: Column, other_weight: Column
    ) -> Column:
        """Check whether weighted Jaccard similarity meets the threshold, in integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        union = weight + other_weight - overlap
        return (
            overlap.cast("long") * ratio.denominator
            >= union.cast("long") * ratio.numerator
        )


def cluster_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``is_representative`` for each row.

    A cluster is a connected component of the similarity graph. Its representative has the lowest
    ``doc_id``, which becomes the ``class_id``; null ids sort last and a text hash breaks ties. Case
    and whitespace are ignored. Texts shorter than one shingle match only identical texts, so all
    null, empty and blank texts form one cluster. Duplicate rows get identical results.
    """
    return _assign_clusters(docs, likeness).select(
        col("key.id").alias("doc_id"),
        col("representative.id").alias("class_id"),
        "class_size",
        (col("key") == col("representative")).alias("is_representative"),
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the representative row of each cluster, with all columns unchanged."""
    representatives = _assign_clusters(docs, likeness).where(
        col("key") == col("representative")
    )
    unique_docs = docs.select(
        row_as_struct(docs), row_key().alias("key")
    ).dropDuplicates(["key"])
    return unique_docs.join(representatives, "key", "left_semi").select("row.*")


def _assign_clusters(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each row's ``key``, the key of its ``representative``, and its ``class_size``."""
    materializer = StepMaterializer(docs.sparkSession, "near-duplicates")
    texts = docs.select(row_key().alias("key"), "text")
    schema = "bag binary, weight long, buckets array<long>"
    sketches = with_computed_columns(
        texts, partial(_sketch_batch, likeness), schema, batch_size=_BATCH_BYTES
    )
    sketches = materializer.save(sketches.drop("text"))

    min_key = min_by("key", struct(col("key.id").isNull(), "key"))
    nodes = sketches.groupBy("bag", "weight").agg(
        min_key.alias("key"),
        count("*").alias("copies"),
        first("buckets").alias("buckets"),
    )
    nodes = materializer.save(nodes.withColumn("node", monotonically_increasing_id()))

    leaders = _cluster_linked_nodes(nodes, texts, likeness, materializer)
    clustered_nodes = materializer.save(
        _with_cluster_leader(nodes.drop("buckets"), leaders)
    )
    clusters = clustered_nodes.groupBy("leader").agg(
        min_key.alias("representative"), F.sum("copies").alias("class_size")
    )
    cluster_lookup = clustered_nodes.select("bag", "leader").join(
        materializer.save(clusters), "leader"
    )
    return sketches.join(cluster_lookup, "bag").select(
        "key", "representative", "class_size"
    )


def _sketch_batch(likeness: SimilarityConfig, texts: pa.Array) -> list:
    multisets = build_shingle_multisets(texts, likeness.shingle_words)
    elements_by_doc = np.split(multisets.units(), np.cumsum(multisets.totals)[:-1])
    band_keys = compute_band_keys(
        compute_signatures(multisets, likeness.bands * likeness.band_rows),
        likeness.bands,
    )
    buckets = list_array(
        likeness.bands * np.arange(len(band_keys) + 1), band_keys.ravel()
    )
    return [
        [xxh3_128_digest(elements) for elements in elements_by_doc],
        multisets.totals,
        buckets,
    ]


def _expand_shingle_multisets(likeness: SimilarityConfig, texts: pa.Array) -> list:
    multisets = build_shingle_multisets(texts, likeness.shingle_words)
    return [
        list_array(
            counts_to_offsets(multisets.totals), multisets.units().view(np.int64)
        )
    ]


def _cluster_linked_nodes(
    nodes: DataFrame,
    texts: DataFrame,
    likeness: SimilarityConfig,
    materializer: StepMaterializer,
) -> DataFrame:
    """Return the cluster ``leader`` of every ``node`` with at least one edge."""
    members = _bucket_members(nodes, materializer)
    candidate_nodes = nodes.join(members.select("node").distinct(), "node").select(
        "node", "key"
    )
    candidate_texts = texts.join(candidate_nodes, "key").dropDuplicates(["node"])
    multisets = with_computed_columns(
        candidate_texts,
        partial(_expand_shingle_multisets, likeness),
        "units array<long>",
    )
    multisets = materializer.save(multisets.select("node", "units"))

    non_centers = members.where(col("node") != col("centre"))
    center_pairs = non_centers.select(col("centre").alias("a"), col("node").alias("b"))
    leaders = find_component_roots(
        materializer.save(_verify_candidate_pairs(center_pairs, multisets, likeness))
    )

    bucket_flags = (
        _with_cluster_leader(non_centers, leaders)
        .groupBy("bucket")
        .agg(_spans_multiple_clusters())
    )
    unresolved = non_centers.join(
        materializer.save(bucket_flags.where("spans_classes")), "bucket"
    )
    unresolved_multisets = _with_cluster_leader(
        multisets.join(unresolved.select("node").distinct(), "node"), leaders
    )
    new_edges = _verify_candidate_pairs(
        _generate_candidate_pairs(
            materializer.save(unresolved_multisets), likeness, materializer
        ),
        multisets,
        likeness,
    )
    known_edges = leaders.select(col("leader").alias("a"), col("node").alias("b"))
    return find_component_roots(materializer.save(known_edges.union(new_edges)))


def _bucket_members(nodes: DataFrame, materializer: StepMaterializer) -> DataFrame:
    """Return ``node``, ``bucket`` and the bucket's ``centre`` for buckets with multiple nodes."""
    entries = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = materializer.save(
        entries.groupBy("bucket").count().where(col("count") > 1)
    )
    # Add a fractional hash to break ties consistently across buckets.
    centrality = (
        F.sum("count").over(Window.partitionBy("node")) + xxhash64("node") / 2.0**64
    )
    members = materializer.save(
        entries.join(shared_buckets, "bucket").withColumn("company", centrality)
    )
    centers = members.groupBy("bucket").agg(max_by("node", "company").alias("centre"))
    members_with_center = members.join(materializer.save(centers), "bucket")
    return materializer.save(members_with_center.select("node", "bucket", "centre"))


def _with_cluster_leader(df: DataFrame, leaders: DataFrame) -> DataFrame:
    return df.join(leaders, "node", "left").withColumn(
        "leader", coalesce("leader", "node")
    )


def _spans_multiple_clusters() -> Column:
    return (F.min("leader") != F.max("leader")).alias("spans_classes")


def _verify_candidate_pairs(
    pairs: DataFrame, multisets: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Keep pairs meeting the threshold. ``a`` may be skewed, so it is joined once rows are wide."""
    with_b = pairs.distinct().join(multisets.toDF("b", "units_b"), "b")
    joined = with_b.join(multisets.toDF("a", "units_a"), "a")
    overlap = size(array_intersect("units_a", "units_b"))
    is_similar = bind_once(
        overlap, lambda n: likeness.is_reached(n, size("units_a"), size("units_b"))
    )
    return joined.where(is_similar).select("a", "b")


def _generate_candidate_pairs(
    multisets: DataFrame, likeness: SimilarityConfig, materializer: StepMaterializer
) -> DataFrame:
    """Return a superset of the similar cross-cluster pairs, with ``a`` no larger than ``b``.

    Only elements that occur in multiple clusters can be shared. Ordered from rare to common, the
    number of elements from the first shared one onward (its ``reach``) bounds a pair's overlap.
    """
    elements = multisets.select(
        "node", "leader", size("units").alias("weight"), explode("units").alias("unit")
    )
    element_stats = elements.groupBy("unit").agg(
        count("*").alias("holders"), _spans_multiple_clusters()
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("holders"), "unit")
    max_overlap = col("reach")
    weight = col("weight")
    prefixes = materializer.save(
        elements.join(materializer.save(element_stats.where("spans_classes")), "unit")
        .select(*elements.columns, row_number().over(frequency_window).alias("reach"))
        .where(likeness.is_reached(max_overlap, weight, max_overlap))
    )
    prefixes_a = prefixes.where(likeness.is_reached(max_overlap, weight, weight))
    prefixes_a = prefixes_a.toDF("a", "leader_a", "weight_a", "unit", "reach_a")
    max_overlap_a = col("reach_a")
    weight_a = col("weight_a")
    may_match = (weight_a <= weight) & likeness.is_reached(
        least(max_overlap, max_overlap_a), weight, weight_a
    )

    # Prune against each other cluster's best-case bounds first to avoid within-cluster self-joins.
    cluster_bounds = prefixes_a.groupBy("unit", "leader_a").agg(
        F.min(weight_a).alias("weight_a"), F.max(max_overlap_a).alias("reach_a")
    )
    candidates = prefixes.join(materializer.save(cluster_bounds), "unit")
    candidates = candidates.where((col("leader") != col("leader_a")) & may_match)
    pairs = (
        candidates.drop("weight_a", "reach_a")
        .join(prefixes_a, ["unit", "leader_a"])
        .where(may_match)
    )
    return pairs.select("a", col("node").alias("b"))
