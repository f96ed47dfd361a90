"""Bounded document samples for fitting small models."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

_HASH_RANGE = 2**52


def collect_deterministic_sample(
    docs: DataFrame, max_docs: int, transform: Callable[[DataFrame], DataFrame]
) -> pa.Array:
    """Sample up to ``max_docs`` documents and collect the ``value`` column added by ``transform``.

    Documents are sampled and ordered by hash, so the result does not depend on partitioning.
    ``transform`` runs after sampling, on only about ``max_docs`` documents.
    """
    fraction = min(1.1 * max_docs / max(docs.count(), 1), 1)
    sample_hash = pmod(xxhash64("doc_id", "text"), lit(_HASH_RANGE)).alias("ticket")
    sampled_df = docs.select(sample_hash, "text").where(
        col("ticket") < int(fraction * _HASH_RANGE)
    )
    transformed_df = transform(sampled_df).select("ticket", "value")
    return (
        transformed_df.orderBy("ticket")
        .limit(max_docs)
        .toArrow()["value"]
        .combine_chunks()
    )
