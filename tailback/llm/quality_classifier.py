"""A quality classifier trained on trusted documents and a raw crawl, without negative labels."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tailback.llm import pu_learning
from tailback.llm.batches import list_array
from tailback.llm.columns import row_as_struct
from tailback.llm.pu_learning import PuModel
from tailback.llm.sampling import collect_deterministic_sample
from tailback.llm.tasks import with_computed_columns
from tailback.llm.text_features import FEATURES, compute_text_features

SAMPLE_DOCS = 20_000
SCORE_THRESHOLD = 0.7


def fit_quality_model(
    trusted: DataFrame,
    unlabelled: DataFrame,
    sample_docs: int = SAMPLE_DOCS,
    prior: float | None = None,
) -> PuModel:
    """Fit a model on the full text of up to ``sample_docs`` documents from each DataFrame.

    ``unlabelled`` should be representative of the crawl to be scored, including its good documents.
    Features come from the text only. If either DataFrame is empty, the model accepts everything.
    """
    samples = (_sample_features(docs, sample_docs) for docs in (trusted, unlabelled))
    return pu_learning.fit(*samples, prior)


def with_quality_score(
    docs: DataFrame, model: PuModel, threshold: float = SCORE_THRESHOLD
) -> DataFrame:
    """Add ``score`` in [0, 1] and ``predicted``, which is 1 if ``score >= threshold``, else 0.

    Identical texts get identical scores. Null and empty texts are scored as texts without words.
    """
    scored = with_computed_columns(docs, partial(_score_batch, model), "score double")
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: PuModel, threshold: float = SCORE_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with all columns unchanged."""
    scored = with_quality_score(
        docs.select(row_as_struct(docs), "text"), model, threshold
    )
    return scored.where(col("predicted") == 1).select("row.*")


def _score_batch(model: PuModel, texts: pa.Array) -> list:
    # Round off floating-point noise in the matrix product, which varies with position in the batch.
    return [model.scores(compute_text_features(texts)).round(9)]


def _featurize_batch(texts: pa.Array) -> list:
    return [
        list_array(
            len(FEATURES) * np.arange(len(texts) + 1),
            compute_text_features(texts).ravel(),
        )
    ]


def _sample_features(docs: DataFrame, max_docs: int) -> np.ndarray:
    def featurize(sample_df: DataFrame) -> DataFrame:
        return with_computed_columns(sample_df, _featurize_batch, "value array<double>")

    values = collect_deterministic_sample(docs, max_docs, featurize).flatten()
    return values.to_numpy().reshape(-1, len(FEATURES))
