"""Uniform shuffle into exactly sized shards, using a communication matrix (Gustedt, 2003).

Under a uniform permutation, the row counts sent from each source partition to each target follow a
multivariate hypergeometric distribution. These counts are sampled first. Each source then permutes
its rows and splits them according to its matrix row, and each target permutes the rows it receives.

Each target is a slice of a shard, which avoids processing a whole shard in one task. Rows are
processed with built-in functions only; just the partition counts are collected. All randomness
derives from row hashes and the seed, so a retried task sends the same rows to the same positions.
"""

import json
import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    floor,
    lit,
    pmod,
    row_number,
    try_element_at,
    when,
    xxhash64,
)

from tailback.llm.columns import row_as_struct
from tailback.sources.folders import Location, new_work_dir

MIN_PARTITIONS = 256
# The broadcast matrix stores one long per source-target pair: 128 MB with both at this limit.
MAX_PARTITIONS = 4096


def shuffle_into_shards(
    df: DataFrame, num_shards: int, seed: int = 0, ways: int | None = None
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a contiguous, zero-based ``slot`` within it.

    Any schema is supported. Shard sizes differ by at most one, with the remainder going to the
    lowest shards. Nulls are treated as ordinary values. Duplicate rows share a source partition but
    get distinct slots. ``ways`` is the number of source and of target partitions, by default based
    on the session's shuffle partitions. The result depends on ``ways``, the seed and the rows, but
    not on the input partitioning.
    """
    spark = df.sparkSession
    if ways is None:
        ways = min(
            max(int(spark.conf.get("spark.sql.shuffle.partitions")), MIN_PARTITIONS),
            MAX_PARTITIONS,
        )
    if min(num_shards, ways) < 1 or ways * max(ways, num_shards) > MAX_PARTITIONS**2:
        raise ValueError(
            f"the matrix must have between 1 and {MAX_PARTITIONS**2} cells"
        )
    slices_per_shard = max(ways // num_shards, 1)

    row_hash = xxhash64(lit(seed), col("row").cast("string"))
    source_df = df.select(row_as_struct(df, ["shard", "slot"])).withColumn(
        "draw", row_hash
    )
    source_df = source_df.withColumn("source", pmod("draw", lit(ways)))
    source_counts = dict(source_df.groupBy("source").count().collect())
    total_rows = sum(source_counts.values())
    matrix = sample_communication_matrix(
        [source_counts.get(source, 0) for source in range(ways)],
        _slice_sizes(total_rows, num_shards, slices_per_shard),
        seed,
    )

    source_window = Window.partitionBy("source").orderBy("draw")
    permuted_df = source_df.withColumn("rank", row_number().over(source_window) - 1)
    assigned_df = _with_target_partition(
        permuted_df,
        _build_rank_boundaries(spark, matrix),
        num_shards * slices_per_shard,
    )

    target_sort_key = xxhash64(lit(seed), "source", "rank")
    target_window = Window.partitionBy("target").orderBy(
        target_sort_key, "source", "rank"
    )
    shard = floor(col("target") / slices_per_shard).cast("int")
    shard_size = (shard < total_rows % num_shards).cast(
        "long"
    ) + total_rows // num_shards
    first_slot = call_function(
        "div", col("target") % slices_per_shard * shard_size, lit(slices_per_shard)
    )
    slot = first_slot + row_number().over(target_window) - 1
    return assigned_df.select("row.*", shard.alias("shard"), slot.alias("slot"))


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write one new directory per shard, sorting each file by slot without an extra shuffle."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def sample_communication_matrix(
    source_sizes: list[int], target_sizes: list[int], seed: int
) -> np.ndarray:
    """Sample the row count for each source-target pair under a uniformly random permutation."""
    rng = np.random.default_rng(seed % 2**64)
    remaining_capacity = np.array(target_sizes, dtype=np.int64)
    matrix = np.zeros((len(source_sizes), len(remaining_capacity)), dtype=np.int64)
    for source, size in enumerate(source_sizes):
        matrix[source] = _sample_hypergeometric(rng, remaining_capacity, size)
        remaining_capacity -= matrix[source]
    return matrix


def _sample_hypergeometric(
    rng: np.random.Generator, population: np.ndarray, sample_size: int
) -> np.ndarray:
    """Sample ``sample_size`` items without replacement and return the count per category.

    Binomial draws add roughly the shortfall or remove roughly the surplus until the total is exact.
    Every step treats all items alike, so all subsets of that size are equally likely. This supports
    any population size, whereas NumPy's sampler is limited to a billion items.
    """
    counts = np.zeros_like(population)
    while shortfall := sample_size - counts.sum():
        pool = population - counts if shortfall > 0 else counts
        counts += np.sign(shortfall) * rng.binomial(pool, abs(shortfall) / pool.sum())
    return counts


def _slice_sizes(total_rows: int, num_shards: int, slices_per_shard: int) -> list[int]:
    shard_sizes = (
        total_rows // num_shards + (shard < total_rows % num_shards)
        for shard in range(num_shards)
    )
    return [
        (slice_index + 1) * size // slices_per_shard
        - slice_index * size // slices_per_shard
        for size in shard_sizes
        for slice_index in range(slices_per_shard)
    ]


def _build_rank_boundaries(spark: SparkSession, matrix: np.ndarray) -> DataFrame:
    """Return the exclusive end rank of each target's range, for every non-empty source."""
    lines = (
        json.dumps({"source": source, "ends": counts.cumsum().tolist()})
        for source, counts in enumerate(matrix)
        if counts.any()
    )
    file = Location(spark, new_work_dir(spark, "shard-matrix")) / "cuts.json"
    file.create_text("\n".join(lines))
    return spark.read.schema("source long, ends array<long>").json(file.path)


def _with_target_partition(
    permuted_df: DataFrame, boundaries_df: DataFrame, num_targets: int
) -> DataFrame:
    """Add ``target`` by binary search of the source's rank boundaries, unrolled for codegen."""
    assigned_df = permuted_df.join(broadcast(boundaries_df), "source").withColumn(
        "target", lit(0)
    )
    for bit in reversed(range(math.ceil(math.log2(num_targets)))):
        candidate = col("target") + 2**bit
        is_past_boundary = try_element_at("ends", candidate) <= col("rank")
        assigned_df = assigned_df.withColumn(
            "target", when(is_past_boundary, candidate).otherwise(col("target"))
        )
    return assigned_df.drop("ends")
