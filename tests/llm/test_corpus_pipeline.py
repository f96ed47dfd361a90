import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tailback.llm.queries import load_documents
from tests.llm.corpus import CONFLICTING_COLUMNS


@pytest.fixture(scope="module")
def clean_texts(spark, data_dir) -> list[str]:
    """Return high-quality texts in reversed word order, so they share no passage with the corpus."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where("quality = 1")
    high_quality_df = (
        load_documents(spark, data_dir).join(labels, "doc_id").where("n_chars > 4000")
    )
    return [
        " ".join(row.text.split(" ")[::-1])
        for row in high_quality_df.orderBy("doc_id").take(4)
    ]


def test_each_stage_processes_previous_stage_output(
    spark, data_dir, clean_texts, tmp_path
):
    first, second, third, fourth = clean_texts
    passage = " ".join(fourth.split()[:51])
    quotation = " ".join(fourth.split()[60:105])
    assert len(passage.encode()) < 400 and len(quotation.encode()) > 200
    second = f"{quotation} {second}"
    third = f"{third} {quotation}"
    # Synthetic duplicates, shared passages and low-quality documents.
    rows = [
        (1, first),
        (1, first),
        (2, first),
        (3, f"{first} and more"),
        (4, None),
        (5, ""),
    ]
    rows += [(6, f"{second}\n{passage}"), (None, f"{passage}\t{third}")]
    rows += [(7, "spam " * 99), (8, fourth.upper().replace(" ", "!! "))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    extra_columns = (
        lit(None).cast("string").alias(name) for name in CONFLICTING_COLUMNS
    )
    docs = docs.select(
        "*", length("text").cast("long").alias("n_chars"), *extra_columns
    )
    input_dtypes, ids_by_stage = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        texts = {row.doc_id: (row.text, row.n_chars) for row in docs.collect()}
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        ids_by_stage.append(sorted(row.doc_id or 0 for row in docs.collect()))
    assert ids_by_stage[:4] == [
        [0, 1, 1, 2, 3, 6, 8],
        [0, 1, 1, 2, 3, 6],
        [0, 1, 6],
        [0, 1, 6],
    ]
    assert set(ids_by_stage[4]) == {0, 1, 6}
    expected = {1: first, 6: f"{second}\n", None: f"\t{third}"}
    assert texts == {doc_id: (text, len(text)) for doc_id, text in expected.items()}


def test_empty_input_returns_no_rows(spark, data_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        spark.read.parquet(f"{data_dir}/{name}").limit(0).write.parquet(
            str(tmp_path / name)
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
