"""Predefined queries over the ``documents`` table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    xxhash64,
)

from tailback.llm import (
    licenses,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    repeated_spans,
    sentence_pieces,
    sharding,
    shared_passages,
    token_files,
)
from tailback.llm.columns import row_key, text_or_empty
from tailback.llm.pu_learning import PuModel
from tailback.llm.tokenizing import tokenizer_file
from tailback.scaling.lookup import join_dimension
from tailback.sources.folders import new_work_dir

NUM_SHARDS = 8
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

RULE_LEDGER_SQL = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
        [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
placed AS (SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
triples AS (
    SELECT row, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS triple
    FROM placed WINDOW w AS (PARTITION BY row ORDER BY place)),
repeated AS (
    SELECT row, place FROM triples WHERE triple IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row, triple) > 1),
covered AS (
    SELECT row, count(DISTINCT place) AS n
    FROM (SELECT row, unnest([place, place + 1, place + 2]) AS place FROM repeated) GROUP BY row),
measured AS (
    SELECT doc_id, len(words) AS n_words,
        coalesce(length(array_to_string(words, '')), 0) AS word_chars, n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
        len(lines) AS n_lines
    FROM split LEFT JOIN covered USING (row)),
ledger AS (
    SELECT *, (n_words < 50)::BIGINT + 2 * (100 * n_repeat_words > 50 * n_words)::BIGINT
        + 4 * (4 * n_symbols > n_words)::BIGINT + 8 * (word_chars < 2 * n_words)::BIGINT
        + 16 * (word_chars > 15 * n_words)::BIGINT + 32 * (5 * n_dup_lines > 4 * n_lines)::BIGINT
        + 64 * (10 * n_symbols > n_words)::BIGINT + 128 * (10 * n_dup_lines > 3 * n_lines)::BIGINT
        AS failure_bits
    FROM measured)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    failure_bits % 4 > 0 AS base_failed, failure_bits % 64 = 0 AS kept, n_lines, failure_bits,
    'v2' AS policy_version
FROM ledger
"""


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_documents(spark, data_dir).select("doc_id", "text")


def rule_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failed rules and whether it passes the default policy."""
    audit_df = quality_rules.write_audit_table(
        _load_texts(spark, data_dir), new_work_dir(spark, "rule-ledger")
    )
    return quality_rules.apply_policy(audit_df).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "n_lines", "failure_bits", "policy_version"),
    )


def uniform_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle into eight row-balanced shards."""
    text_bytes = text_or_empty().cast("binary")
    return sharding.shuffle_into_shards(
        _load_texts(spark, data_dir), NUM_SHARDS
    ).select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files and read back each document's offset, token count and checksum."""
    output_dir = new_work_dir(spark, "token-files")
    tokenizer = tokenizer_file(BYTE_TOKENIZER)
    token_files.write_token_files(
        _load_texts(spark, data_dir), output_dir, tokenizer, end_id=2
    )
    tokens_df = token_files.read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each document segment."""
    tokenizer = tokenizer_file(BYTE_TOKENIZER)
    packed_df = packing.pack_documents(
        _load_texts(spark, data_dir), tokenizer, end_id=0
    )
    return packed_df.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents whose labels are held out for testing."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def quality_model(spark: SparkSession, data_dir: str) -> PuModel:
    """Fit a PU model with documents labelled good as positives and the raw crawl as unlabelled."""
    docs = _load_texts(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    positive_ids = (
        labels.where((col("quality") == 1) & ~is_held_out()).select("doc_id").distinct()
    )
    # Sample the training ids before the join to bound the broadcast size.
    sampled_ids = positive_ids.orderBy(xxhash64("doc_id")).limit(
        quality_classifier.SAMPLE_DOCS
    )
    return quality_classifier.fit_quality_model(
        docs.join(broadcast(sampled_ids), "doc_id"), docs
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    model = quality_model(spark, data_dir)
    scored_df = quality_classifier.with_quality_score(
        _load_texts(spark, data_dir), model
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster."""
    return near_duplicates.cluster_near_duplicates(_load_texts(spark, data_dir))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 400-byte substrings and hash the remaining bytes.

    A passage of over 50 words can be too short to be removed, so the last two columns report how
    many words are in such passages shared with another document, and whether there are any.
    """
    docs = _load_texts(spark, data_dir)
    spans = col("repeats")
    n_removed = aggregate(
        spans, lit(0), lambda total, span: total + span.end - span.start
    )
    repeat_stats = repeated_spans.with_repeats(docs).select(
        row_key().alias("key"),
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        n_removed.cast("long").alias("n_removed"),
        size(spans).cast("long").alias("n_spans"),
        sha2(repeated_spans.bytes_outside_spans(text_or_empty(), spans), 256).alias(
            "kept_sha256"
        ),
    )
    word_count = aggregate(
        "passages", lit(0), lambda total, span: total + span.end - span.start
    )
    shared_counts = shared_passages.find_shared_passages(docs).select(
        "key", word_count.cast("long").alias("words")
    )
    n_shared_words = coalesce("words", lit(0))
    return (
        join_dimension(repeat_stats, shared_counts, ["key"], how="left")
        .withColumns(
            {"n_shared_words": n_shared_words, "shares_passage": n_shared_words > 0}
        )
        .drop("key", "words")
    )


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    encoded_df = sentence_pieces.with_round_trip_check(
        _load_texts(spark, data_dir), tokenizer_file(PIECE_MODEL)
    )
    n_tokens = size("ids").cast("long").alias("n_tokens")
    return encoded_df.select("doc_id", n_tokens, "ids", "round_trip")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document, with the supporting findings."""
    docs = _load_texts(spark, data_dir)
    scanned_df = licenses.with_licenses(docs, licenses.fit_license_model(docs))
    return scanned_df.select("doc_id", "license", "licenses", "findings")
