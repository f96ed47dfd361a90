from random import Random

import pytest

from tailback.llm import queries
from tailback.llm.columns import row_key
from tailback.llm.shared_passages import find_shared_passages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_text,
    shared_word_spans,
    sorted_rows,
    table,
)


@pytest.mark.parametrize("size", [51, 10, 1])
def test_passages_match_brute_force(spark, size):
    rng = Random(1)
    passage = generate_text(100, 200).split()
    # Synthetic excerpts, rewrapped copies and repetitive texts.
    rows = [
        *EDGE_CASE_ROWS,
        (20, f"{generate_text(20, 70)} | {generate_text(20, 70)}"),
        (21, "to be " * 99),
    ]
    rows += [
        (22, "be to " * 26),
        (23, f"{'la ' * 70}{generate_text(23, 9)} {'la ' * 60}"),
    ]
    rows += [
        (None, "la " * 51),
        (24, "ho " * 200),
        (25, f"{'ho ' * 50}{generate_text(25, 9)}"),
    ]
    for doc_id in range(30, 50):
        excerpt = " ".join(passage[rng.randrange(150) :][: rng.randrange(30, 90)])
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, rng.randrange(30))} {excerpt} end{doc_id}",
            )
        )
        rows.append((-doc_id, " ".join(rng.choices("ab", k=60))))
    for length in (size - 1, size, size + 1):
        shared_words = [f"w{length}.{pos}" for pos in range(length)]
        rows += [
            (1000 + length, " ".join(["<", *shared_words, ">"])),
            (2000 + length, "\r\n".join(shared_words)),
        ]
    docs_df = table(spark, rows)
    keyed_df = docs_df.select("doc_id", "text", row_key().alias("key"))
    joined_rows = keyed_df.join(
        find_shared_passages(docs_df, size), "key", "left"
    ).collect()
    actual = (
        (row.doc_id, row.text, list(map(tuple, row.passages or [])))
        for row in joined_rows
    )
    expected = shared_word_spans([text for _, text in rows], size)
    assert sorted_rows(actual) == sorted_rows(
        (*row, spans) for row, spans in zip(rows, expected)
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, "too short"), (2, "too short")]]
)
def test_input_without_full_window_returns_no_rows(spark, rows):
    assert find_shared_passages(table(spark, rows)).collect() == []


def test_query_reports_shared_passage_below_removal_threshold(spark, tmp_path):
    passage, short_passage = (
        " ".join(f"{n}.{pos}" for pos in range(n)) for n in (51, 50)
    )
    assert len(passage) < 400
    rows = [
        (1, f"{generate_text(1, 80)} {passage}"),
        (2, f"{passage}\n{generate_text(2, 80)}"),
    ]
    rows += [
        (3, f"{generate_text(3, 80)} {short_passage}"),
        (4, f"{short_passage} {generate_text(4, 80)}"),
        (5, None),
    ]
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = queries.repeated_bytes(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [
        (row.n_removed, row.n_shared_words, row.shares_passage) for row in actual
    ] == (2 * [(0, 51, True)] + 3 * [(0, 0, False)])
