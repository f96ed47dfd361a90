from pyspark.sql.functions import col, when, xxhash64

from tailback.llm.columns import characters_of
from tailback.llm.order_minhash import OrderMinHash, likeness, with_fingerprint
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, table


def compute_similarities(
    spark, text: str, others: list[str], sketch: OrderMinHash
) -> list[float]:
    pairs_df = spark.createDataFrame(
        [(text, other) for other in others], "text string, other string"
    )
    fingerprints_df = with_fingerprint(
        with_fingerprint(pairs_df, sketch), sketch, "other", "other"
    )
    return [
        row[0]
        for row in fingerprints_df.select(
            likeness(col("fingerprint"), col("other"))
        ).collect()
    ]


def test_similarity_reflects_edits_and_word_order(spark):
    words = generate_text(1, 3000).split()
    edited = [
        " ".join([*words[:prefix_len], generate_text(2, 3000 - prefix_len)])
        for prefix_len in (3000, 2700, 2000, 0)
    ]
    swapped = " ".join(words[1500:] + words[:1500])
    similarities = compute_similarities(
        spark, " ".join(words), [*edited, swapped], OrderMinHash(tuples=256)
    )
    # A pair of k-mers matches with probability Jaccard^2; swapping the halves reorders half of all pairs.
    expected = [1, (27 / 33) ** 2, (20 / 40) ** 2, 0, 0.5]
    assert all(
        abs(similarity - target) < 0.1
        for similarity, target in zip(similarities, expected)
    )


def test_character_kmer_similarity_is_weighted_by_occurrence_count(spark):
    sketch = OrderMinHash(k=2, tuple_size=1, tuples=256, symbols_of=characters_of)
    identical_score, half_length_score = compute_similarities(
        spark, "日本語" * 1000, ["日本語" * 1000, "日本語" * 500], sketch
    )
    assert identical_score == 1 and 0.4 < half_length_score < 0.6


def test_fingerprints_match_only_for_identical_word_sequences(odd_docs, no_docs):
    actual = with_fingerprint(odd_docs).collect()
    pairs = {
        (tuple((row.text or "").encode().split()), row.fingerprint) for row in actual
    }
    assert len(actual) == len(EDGE_CASE_ROWS) and {
        len(row.fingerprint) for row in actual
    } == {512}
    assert (
        len(pairs) == len(dict(pairs)) == len({fingerprint for _, fingerprint in pairs})
    )
    assert with_fingerprint(no_docs).collect() == []


def test_fingerprints_match_brute_force(spark):
    def compute_hashes(*columns: list) -> list[int]:
        df = spark.createDataFrame(list(zip(*columns)))
        return [row[0] for row in df.select(xxhash64(*df.columns)).collect()]

    words = f"{generate_text(3, 20)} a b a b a b {generate_text(3, 10)}".split()
    hash_mask = -(2**31)
    kmers = [
        kmer_hash & hash_mask
        for kmer_hash in compute_hashes([None, *words[:-1]], words)
    ]
    occurrence_numbers = [kmers[:pos].count(kmer) for pos, kmer in enumerate(kmers)]
    occurrences_df = spark.createDataFrame(
        zip(kmers, occurrence_numbers), "kmer long, number int"
    )
    occurrence_hash = when(col("number") > 0, xxhash64("kmer", "number")).otherwise(
        col("kmer")
    )
    hash_ring = [
        row[0] & hash_mask | pos
        for pos, row in enumerate(occurrences_df.select(occurrence_hash).collect())
    ]
    sampled_tuples = []
    for (origin,) in spark.range(16).select(xxhash64(col("id").cast("int"))).collect():
        smallest = sorted(hash_ring, key=lambda kmer: (kmer - origin) % 2**64)[:3]
        sampled_tuples.append(
            [kmer & hash_mask for kmer in hash_ring if kmer in smallest]
        )
    expected = "".join(
        f"{digest % 2**64 >> 32:08x}" for digest in compute_hashes(sampled_tuples)
    )
    docs_df = table(spark, [(1, " ".join(words))])
    assert (
        with_fingerprint(docs_df, OrderMinHash(2, 3, 16)).first().fingerprint
        == expected
    )
