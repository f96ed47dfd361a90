"""Test the code paths for skewed keys and large tables, using low thresholds to trigger them."""

import math
import statistics
from collections import defaultdict
from itertools import accumulate, product
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tailback.scaling import ordering, percentiles
from tailback.scaling.lookup import join_dimension
from tailback.sources.tables import write_table
from tests.builders import column, tuples
from tests.comparing import assert_dataframes_equal


@pytest.fixture(scope="module")
def grouped_values():
    rng = Random(1)
    sizes = {0: 900, 1: 61, 2: 60, 3: 1, 4: 2}
    choices = [0, 0, 7, -3, 10**15, *range(-500, 500, 7), *range(10**9, 10**9 + 300)]
    return [
        (key, rng.choice(choices)) for key, size in sizes.items() for _ in range(size)
    ]


def group_by_key(rows):
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    return {key: sorted(values) for key, values in groups.items()}


@pytest.mark.parametrize("task_values", [0, 60, 10_000])
def test_percentiles_are_exact_for_regular_and_hot_keys(
    spark, grouped_values, task_values
):
    percents = (1, 15, 50, 100)
    ranks = {
        f"p{percent}": percentiles.percentile_rank(percent) for percent in percents
    }
    df = spark.createDataFrame(grouped_values, "key int, value bigint")
    result_df = percentiles.values_at_ranks(df, ["key"], "value", ranks, task_values)
    assert tuples(result_df, "key", "size", *ranks) == [
        (
            key,
            len(values),
            *(values[math.ceil(len(values) * p / 100) - 1] for p in percents),
        )
        for key, values in group_by_key(grouped_values).items()
    ]


@pytest.mark.parametrize("task_values", [0, 60, 10_000])
def test_median_and_mad_are_exact_for_regular_and_hot_keys(
    spark, grouped_values, task_values
):
    df = spark.createDataFrame(grouped_values, "key int, value bigint")
    result_df = percentiles.with_median_and_mad(df, ["key"], "value", task_values)
    expected = []
    for key, values in group_by_key(grouped_values).items():
        median = statistics.median(values)
        mad = statistics.median(abs(value - median) for value in values)
        expected += [(key, value, len(values), median, mad) for value in values]
    assert tuples(result_df, "key", "value", "size", "median", "spread") == expected


def test_preceding_max_handles_full_bigint_range(spark):
    rng = Random(2)
    combinations = product((-1, 1), (0, 20, 42, 62), (-1, 0, 1))
    boundaries = [sign * 2**bits + offset for sign, bits, offset in combinations]
    positions = sorted(
        {-(2**63), 2**63 - 1, *boundaries, *(rng.getrandbits(44) for _ in range(200))}
    )
    values = [i + rng.randrange(20) for i in range(len(positions))]
    df = spark.createDataFrame(
        list(zip(positions, values)), "position bigint, value bigint"
    )
    result_df = ordering.with_preceding_max(df, "position", "value", "earlier")
    assert column(result_df, "earlier", "position") == [
        None,
        *accumulate(values[:-1], max),
    ]


def test_row_numbers_and_ids_follow_sort_order_across_partitions(spark, uncoalesced):
    df = spark.range(500).select(
        (col("id") % 3).alias("day"), (-col("id")).alias("tie")
    )
    numbered_df = ordering.with_row_numbers(df, ["day", "tie"], "number")
    assert column(numbered_df, "number", "day", "tie") == list(range(1, 501))

    rows = ordering.with_increasing_ids(
        df, ["day", "tie"], "id", above=41, most_rows=500
    ).collect()
    ids = [row.id for row in sorted(rows)]
    assert ids == sorted(set(ids)) and ids[0] == 42 and ids[-1] > 541


def test_join_dimension_falls_back_above_broadcast_threshold(spark, tmp_path):
    join_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 50).alias("key")
    fact_df = write_table(spark.range(3_000).select("id", join_key), f"{tmp_path}/rows")
    dimension_df = spark.range(40).select(
        col("id").alias("key"), F.hex("id").alias("name")
    )
    expected_df = fact_df.join(dimension_df, "key")

    batch_df = join_dimension(fact_df, dimension_df, ["key"], broadcast_bytes=100)
    assert_dataframes_equal(batch_df, expected_df)
    assert "Broadcast" not in batch_df._jdf.queryExecution().executedPlan().toString()

    stream_df = spark.readStream.schema(fact_df.schema).parquet(f"{tmp_path}/rows")
    writer = join_dimension(
        stream_df, dimension_df, ["key"], broadcast_bytes=100
    ).writeStream
    writer.trigger(availableNow=True).option(
        "checkpointLocation", f"{tmp_path}/progress"
    )
    writer.start(f"{tmp_path}/joined").awaitTermination()
    assert_dataframes_equal(spark.read.parquet(f"{tmp_path}/joined"), expected_df)
