import zlib
from collections import Counter
from math import comb

import numpy as np
import pytest

from tailback.llm import queries
from tailback.llm.sharding import (
    sample_communication_matrix,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_ROWS, sorted_rows


def places(rows) -> list[tuple[int, int]]:
    return sorted((row.shard, row.slot) for row in rows)


def round_robin_positions(num_rows: int, num_shards: int) -> list[tuple[int, int]]:
    return sorted((i % num_shards, i // num_shards) for i in range(num_rows))


def test_communication_matrix_is_hypergeometric_with_exact_margins():
    frequencies = Counter(
        sample_communication_matrix([4, 6], [5, 3, 2], seed)[1, 0]
        for seed in range(4000)
    )
    for count in range(1, 6):
        probability = comb(5, count) * comb(5, 6 - count) / comb(10, 6)
        assert frequencies[count] / 4000 == pytest.approx(probability, abs=0.025)
    source_sizes = [3 * 10**10, 0, 7]
    target_sizes = [10**10, 10**10 + 7, 0, 10**10]
    matrix = sample_communication_matrix(source_sizes, target_sizes, 1)
    assert (matrix.sum(axis=1).tolist(), matrix.sum(axis=0).tolist()) == (
        source_sizes,
        target_sizes,
    )


def test_shuffle_depends_on_seed_not_partitioning(spark, uncoalesced):
    def collect_shuffled(num_partitions, seed):
        df = spark.range(3001, numPartitions=num_partitions)
        return sorted(shuffle_into_shards(df, 3, seed, ways=16).collect())

    actual = collect_shuffled(1, seed=1)
    assert places(actual) == round_robin_positions(3001, 3)
    assert actual == collect_shuffled(5, seed=1) != collect_shuffled(1, seed=2)
    assert np.abs(np.corrcoef(np.array(actual).T)[0, 1:]).max() < 0.06


@pytest.mark.parametrize("shards", [1, 4, 40])
def test_assigns_each_edge_case_row_to_one_slot(spark, odd_docs, shards, tmp_path):
    write_shards(
        shuffle_into_shards(odd_docs, shards, ways=8), str(tmp_path / "shards")
    )
    actual = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert places(actual) == round_robin_positions(len(EDGE_CASE_ROWS), shards)
    assert sorted_rows((row.doc_id, row.text) for row in actual) == sorted_rows(
        EDGE_CASE_ROWS
    )


def test_empty_input_returns_no_rows(no_docs):
    assert shuffle_into_shards(no_docs, 8).collect() == []


def test_query_assigns_every_document_to_a_shard(spark, data_dir):
    docs_df, actual = queries.load_documents(spark, data_dir), queries.uniform_shards(
        spark, data_dir
    )
    contents, actual = [
        (doc.doc_id, doc.text.encode()) for doc in docs_df.collect()
    ], actual.collect()
    assert places(actual) == round_robin_positions(len(contents), 8)
    assert sorted(row[:3] for row in actual) == sorted(
        (doc_id, len(content) + 1, zlib.crc32(content)) for doc_id, content in contents
    )
