import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg

from tailback.llm import pu_learning, queries
from tailback.llm.quality_classifier import (
    fit_quality_model,
    filter_by_quality,
    with_quality_score,
)
from tailback.llm.text_features import FEATURES, compute_text_features
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, table


@pytest.mark.parametrize("prior", [0.3, 0.85])
def test_learns_prior_and_classes_without_negative_labels(prior):
    rng = np.random.default_rng(1)

    def sample_mixture(size):
        is_positive = rng.random(size) < prior
        return (
            rng.normal(size=(size, 4)) + np.outer(~is_positive, [6, -4, 0, 0]),
            is_positive,
        )

    model = pu_learning.fit(rng.normal(size=(2000, 4)), sample_mixture(4000)[0])
    held_out, is_positive = sample_mixture(2000)
    assert model.prior == pytest.approx(prior, abs=0.03)
    assert ((model.scores(held_out) >= 0.5) == is_positive).mean() > 0.98


def test_text_features_are_independent_of_other_texts_in_batch():
    texts = ["A b b b b!", *(text for _, text in EDGE_CASE_ROWS)]
    batch_features = compute_text_features(pa.array(texts))
    assert (
        batch_features
        == [compute_text_features(pa.array([text], pa.string()))[0] for text in texts]
    ).all()
    features = dict(zip(FEATURES, batch_features[0]))
    assert (features["capitals"], features["doubled_words"], features["top_word"]) == (
        0.1,
        0.4,
        0.4,
    )


def test_scores_edge_case_rows_and_drops_low_quality_docs(spark, odd_docs):
    trusted_rows = [
        (doc_id, generate_text(doc_id, 40 + 3 * doc_id)) for doc_id in range(300)
    ]
    crawl_rows = [
        (doc_id, generate_text(1000 + doc_id, 40 + 3 * doc_id)) for doc_id in range(300)
    ]
    crawl_rows += [
        (doc_id, f"{generate_text(doc_id, 2)} " * 90) for doc_id in range(100)
    ]
    model = fit_quality_model(
        table(spark, trusted_rows), table(spark, crawl_rows), sample_docs=350
    )
    scored_rows = with_quality_score(odd_docs, model).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert len({row.score for row in scored_rows if not row.text}) == 1
    filtered_df = filter_by_quality(odd_docs, model)
    assert filtered_df.dtypes == odd_docs.dtypes
    assert sorted(
        row.doc_id for row in filtered_df.collect() if row.doc_id in (6, 7, 11)
    ) == [6, 6, 7, 7]


def test_keeps_all_rows_without_positive_examples(odd_docs, no_docs):
    model = fit_quality_model(no_docs, odd_docs)
    assert filter_by_quality(odd_docs, model).count() == len(EDGE_CASE_ROWS)
    assert with_quality_score(no_docs, model).collect() == []


def test_held_out_accuracy(spark, data_dir):
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out_df = (
        queries.quality_scores(spark, data_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    acceptance_rates = dict(
        held_out_df.groupBy("quality").agg(avg("predicted")).collect()
    )
    assert acceptance_rates[1] > 0.95 and acceptance_rates[0] < 0.1
