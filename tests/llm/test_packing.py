from collections import Counter, defaultdict

import numpy as np
import pytest

from tailback.llm import queries
from tailback.llm.packing import assemble_sequences, pack_documents
from tailback.llm.packing_plan import (
    find_exact_fit_strategies,
    plan_packing,
    solve_strategy_counts,
)
from tests.llm.corpus import EDGE_CASE_ROWS, sorted_rows, table


def generate_histograms(window: int):
    rng = np.random.default_rng(window)
    lengths = np.arange(window + 1)
    yield np.zeros(window + 1, dtype=np.int64)
    yield 10**9 * (lengths == 1) + 7 * (lengths > 0)
    yield 1000 * (2 * lengths > window)
    yield np.bincount(rng.integers(1, window + 1, 40), minlength=window + 1)
    yield np.bincount(
        1 + rng.lognormal(3, 1, 50_000).astype(int) % window, minlength=window + 1
    )


def packed_lengths(pieces) -> list[int]:
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == end_offsets[piece.sequence_id]
        end_offsets[piece.sequence_id] += piece.length
    assert list(end_offsets) == list(range(len(end_offsets)))
    return list(end_offsets.values())


@pytest.mark.parametrize("window", [1, 2, 17, 128])
def test_packing_plan_uses_every_piece_once(window):
    for histogram in generate_histograms(window):
        length_counts = Counter()
        for strategy, count in plan_packing(histogram).items():
            assert sum(strategy) <= window and count > 0
            for length in strategy:
                length_counts[length] += count
        assert [
            length_counts[length] for length in range(window + 1)
        ] == histogram.tolist()


def test_strategy_counts_satisfy_least_squares_optimality_conditions():
    for histogram in generate_histograms(96):
        strategies = find_exact_fit_strategies(histogram)
        counts = solve_strategy_counts(strategies, histogram)
        residual = histogram - np.bincount(
            strategies.ravel(), counts.repeat(3), len(histogram)
        )
        residual[0] = 0
        negative_gradient = residual[strategies].sum(axis=1)
        tolerance = 0.02 + 1e-7 * histogram.max()
        assert (counts >= 0).all() and (negative_gradient < tolerance).all()
        assert (negative_gradient[counts > 0] > -tolerance).all()


def test_packs_every_token_of_edge_case_rows_exactly_once(
    spark, no_docs, tokenizer_dir, library_ids
):
    rows = EDGE_CASE_ROWS + [(100 + i, "of equal length") for i in range(200)]
    tokenizer_path = str(tokenizer_dir / queries.BYTE_TOKENIZER)
    packed_df = pack_documents(table(spark, rows), tokenizer_path, end_id=0, window=64)
    pieces, expected = packed_df.collect(), []
    for doc_id, text in rows:
        ids = np.array([*library_ids(text), 0], dtype="<u4")
        starts = range(0, len(ids), 64)
        expected += [
            (doc_id, start, len(ids), ids[start : start + 64].tobytes())
            for start in starts
        ]
    actual = [
        (piece.doc_id, piece.start, piece.doc_tokens, bytes(piece.ids))
        for piece in pieces
    ]
    assert sorted_rows(actual) == sorted_rows(expected)
    assert max(packed_lengths(pieces)) == 64

    sequences = dict(
        assemble_sequences(packed_df, 7, 64).select("sequence_id", "ids").collect()
    )
    assert {len(ids) for ids in sequences.values()} == {4 * 64}
    assert all(
        sequences[p.sequence_id][4 * p.offset :].startswith(p.ids) for p in pieces
    )
    assert pack_documents(no_docs, tokenizer_path, end_id=0).collect() == []


def test_query_achieves_high_packing_efficiency(spark, data_dir):
    pieces = queries.packed_pieces(spark, data_dir).collect()
    lengths = packed_lengths(pieces)
    assert sum(lengths) == sum(piece.doc_tokens for piece in pieces if piece.start == 0)
    assert max(lengths) == 1024 and np.mean(lengths) > 0.98 * 1024
