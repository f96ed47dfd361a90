"""Pipeline that turns crawled documents into packed token sequences.

Each stage takes ``(spark, docs, sf_dir)``. Every stage except the last preserves the columns of
``docs``, regardless of their names. The first stage drops null and empty texts, and the third
removes duplicate rows. All stages accept an empty input.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, octet_length, size

from tailback.llm import (
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    repeated_spans,
)
from tailback.llm.columns import words_of
from tailback.llm.queries import BYTE_TOKENIZER, load_documents, quality_model
from tailback.llm.tasks import StepMaterializer
from tailback.llm.tokenizing import tokenizer_file

# A repeated span counts as a passage once it reaches either the word or the byte threshold. Fifty
# short words can be well under 400 bytes, so match shorter spans and skip those that reach neither.
PASSAGE_WORDS = 50
PASSAGE_BYTES = 400
MATCH_BYTES = 200


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the default quality policy."""
    return quality_rules.filter_by_policy(docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the documents that the classifier scores as high quality.

    The model is trained on the raw crawl in ``sf_dir``, which still contains low-quality text.
    """
    return quality_classifier.filter_by_quality(docs, quality_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages, drop documents left blank and recompute ``n_chars``."""

    def is_passage(text: Column) -> Column:
        return (size(words_of(text)) >= PASSAGE_WORDS) | (
            octet_length(text) >= PASSAGE_BYTES
        )

    cleaned_df = repeated_spans.remove_repeats(docs, MATCH_BYTES, only_if=is_passage)
    cleaned_df = cleaned_df.where(col("text").rlike(r"\S"))
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token ids and positions in 1,024-token sequences."""
    chunks_df = packing.pack_documents(docs, tokenizer_file(BYTE_TOKENIZER), end_id=0)
    return chunks_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared directory."""
    materializer = StepMaterializer(spark, "corpus-pipeline")
    docs = load_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materializer.save(stage(spark, docs, sf_dir), role="docs")
    return docs
