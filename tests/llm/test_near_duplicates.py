from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tailback.llm import queries
from tailback.llm.bag_minhash import Multisets, compute_signatures
from tailback.llm.batches import mix64, counts_to_offsets
from tailback.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, sorted_rows, table


def make_bags(*weights: dict[int, int]) -> Multisets:
    elements = np.array(
        [element for bag in weights for element in bag], dtype=np.uint64
    )
    counts = np.array([weight for bag in weights for weight in bag.values()])
    return Multisets(
        mix64(elements), counts, counts_to_offsets([len(bag) for bag in weights])
    )


def brute_force_clusters(rows: list[tuple[int, str]]) -> dict[int, int]:
    bags, inverted_index = {}, defaultdict(set)
    for doc_id, text in rows:
        words = text.lower().encode().split()
        bags[doc_id] = Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        )
        for shingle in bags[doc_id]:
            inverted_index[shingle].add(doc_id)
    clusters = {doc_id: {doc_id} for doc_id in bags}
    for a, b in {
        pair
        for doc_ids in inverted_index.values()
        for pair in combinations(sorted(doc_ids), 2)
    }:
        if 5 * (bags[a] & bags[b]).total() >= 4 * (bags[a] | bags[b]).total():
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return {doc_id: min(members) for doc_id, members in clusters.items()}


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ({1: 1}, {1: 10}),
        ({1: 3, 2: 20}, {1: 30, 2: 7}),
        ({1: 1000, 2: 5}, {1: 700, 3: 5}),
        (dict.fromkeys(range(900), 1), dict.fromkeys(range(100, 1000), 1)),
    ],
)
def test_signatures_estimate_weighted_jaccard_similarity(left, right):
    similarity = (Counter(left) & Counter(right)).total() / (
        Counter(left) | Counter(right)
    ).total()
    left_signature, right_signature = compute_signatures(make_bags(left, right), 20_000)
    assert (left_signature == right_signature).mean() == pytest.approx(
        similarity, abs=0.012
    )


def test_signature_is_independent_of_batch():
    bag = {1: 6, 2: 1}
    other_bags = [dict.fromkeys(range(size), 2) for size in range(1, 200)]
    assert (
        compute_signatures(make_bags(bag), 150)[0]
        == compute_signatures(make_bags(bag, *other_bags), 150)[0]
    ).all()


def test_clusters_match_brute_force_near_threshold(spark):
    rng, rows = Random(2), []
    base_words = generate_text(1, 400).split()
    passage = generate_text(2, 100)
    for doc_id in range(25):
        rows.append((doc_id, " ".join(base_words[10 * doc_id : 10 * doc_id + 100])))
    for doc_id in range(100, 220):
        rows.append(
            (doc_id, f"{passage} {generate_text(doc_id, rng.randrange(8, 40))}")
        )
    for doc_id in range(300, 420):
        words = generate_text(doc_id % 4 + 3, 120).split()
        for _ in range(rng.randrange(1, 5)):
            words[rng.randrange(0, 120, 12)] = "edited"
        rows.append((doc_id, " ".join(words)))
    # All three have the same shingle set, but only the first two are similar as multisets.
    rows += [(500, "a b c " * 100), (501, "A b\nc " * 90), (502, "a b c " * 40)]
    actual = cluster_near_duplicates(table(spark, rows)).collect()
    expected = brute_force_clusters(rows)
    assert {row.doc_id: row.class_id for row in actual} == expected
    assert all(
        row.class_size == Counter(expected.values())[row.class_id] for row in actual
    )
    assert (expected[24], expected[501], expected[502]) == (0, 500, 502)


def test_keeps_one_unmodified_row_per_cluster(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    expected = {row for row in EDGE_CASE_ROWS if row[1] and row[1].strip()} | {
        (1, None)
    }
    assert sorted_rows(
        deduplicated_df.select("doc_id", "text").collect()
    ) == sorted_rows(expected)


def test_empty_input_returns_no_rows(no_docs):
    assert cluster_near_duplicates(no_docs).collect() == []


def test_query_matches_brute_force(spark, data_dir):
    rows = queries.load_documents(spark, data_dir).select("doc_id", "text").collect()
    actual = queries.near_duplicate_classes(spark, data_dir).collect()
    assert sorted((row.doc_id, row.class_id) for row in actual) == sorted(
        brute_force_clusters(rows).items()
    )
