import hashlib
import os
import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tailback.llm import queries
from tailback.llm.batches import Texts, counts_to_offsets
from tailback.llm.collection_bwt import Collection, build_indexes
from tailback.llm.repeated_spans import remove_repeats, with_repeats
from tailback.llm.window_pieces import WindowShape
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_text,
    shared_word_spans,
    sorted_rows,
    table,
)

DOCUMENTS = st.lists(st.lists(st.sampled_from([1, 2, 4095]), max_size=12), max_size=7)


def brute_force_spans(
    texts: list[str | None], size: int
) -> list[list[tuple[int, int]]]:
    contents = [(text or "").encode() for text in texts]
    window_hashes = [
        [hash(raw[pos : pos + size]) for pos in range(len(raw) - size + 1)]
        for raw in contents
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    spans = []
    for content, doc_hashes in zip(contents, window_hashes):
        repeat_mask = bytearray(len(content))
        for pos, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                repeat_mask[pos : pos + size] = b"x" * size
        spans.append([run.span() for run in re.finditer(b"x+", repeat_mask)])
    return spans


def collection_of(documents: list[list[int]]) -> Collection:
    symbols = np.array([symbol for doc in documents for symbol in doc], dtype=np.uint16)
    return Collection(symbols, counts_to_offsets([len(doc) for doc in documents]))


@settings(max_examples=60, deadline=None)
@given(st.lists(DOCUMENTS, min_size=1, max_size=4))
def test_columnwise_bwt_index_matches_naive_suffix_sort(tmp_path_factory, groups):
    collections = list(map(collection_of, groups))
    scratch_dir = tmp_path_factory.mktemp("bwt")
    indexes = list(build_indexes(collections, scratch_dir.as_uri()))
    for documents, collection, index in zip(groups, collections, indexes, strict=True):
        offsets = collection.offsets
        suffixes = sorted(
            (doc[pos:], doc_index, offsets[doc_index] + pos, doc[pos - 1] if pos else 0)
            for doc_index, doc in enumerate(documents)
            for pos in range(len(doc) + 1)
        )
        assert index.suffix_array(offsets).tolist() == [
            suffix[2] for suffix in suffixes
        ]
        assert index.bwt.tolist() == [suffix[3] for suffix in suffixes]
        texts = [suffix[0] for suffix in suffixes]
        adjacent_pairs = zip([[], *texts], texts)
        assert index.lcp.tolist() == [
            len(os.path.commonprefix(pair)) for pair in adjacent_pairs
        ]
    assert not list(scratch_dir.iterdir())


@pytest.mark.parametrize("size", [16, 37, 400])
def test_each_window_is_in_one_piece_with_content_defined_anchor(size):
    passage = generate_text(1, 150)
    strings = [
        "",
        passage,
        "ab" * 300,
        generate_text(2, 6000) + passage,
        "short",
        passage[5:],
    ]
    texts = Texts.from_arrow(pa.array(strings))
    pieces = WindowShape(size).cut(texts)
    content = texts.data.tobytes()
    starts, anchors = [], {}
    for start, anchor_offset, num_windows in zip(
        pieces.start, pieces.lead, pieces.windows
    ):
        for step in range(num_windows):
            starts.append(start + step)
            window = content[start + step : start + step + size]
            assert (
                anchors.setdefault(window, anchor_offset - step) == anchor_offset - step
            )
    bounds = zip(texts.offsets, texts.offsets[1:])
    assert sorted(starts) == [
        pos
        for doc_start, doc_end in bounds
        for pos in range(doc_start, doc_end - size + 1)
    ]


@pytest.mark.parametrize(
    ("size", "collection_pieces"), [(400, 1024), (400, 4), (40, 16), (40, 2)]
)
def test_spans_match_brute_force(spark, size, collection_pieces):
    rng, passage = Random(1), generate_text(100, 150)
    rows = [
        *EDGE_CASE_ROWS,
        (20, f"{generate_text(20, 70)}|{passage[::-1]}|{generate_text(20, 70)}"),
    ]
    for doc_id in range(30, 60):
        excerpt = passage[rng.randrange(200) : -rng.randrange(1, 200)]
        rows.append(
            (
                doc_id,
                generate_text(doc_id, rng.randrange(30))
                + excerpt
                + generate_text(-doc_id, 9),
            )
        )
    for length in (size - 1, size, size + 1):
        repeated_text = "".join(rng.choices("abcdefgh", k=length))
        rows += [(length, f"<{repeated_text}>"), (1000 + length, f"[{repeated_text}")]
    actual = with_repeats(table(spark, rows), size, collection_pieces).collect()
    expected = brute_force_spans([text for _, text in rows], size)
    assert sorted_rows(
        (row.doc_id, row.text, list(map(tuple, row.repeats))) for row in actual
    ) == (sorted_rows((*row, spans) for row, spans in zip(rows, expected)))


def test_remove_repeats_preserves_utf8_boundaries_and_other_columns(spark):
    # The characters at both edges share a UTF-8 byte, so the repeated span starts and ends mid-character.
    passage = generate_text(3, 100)
    rows = [
        (1, f"aé{passage}ñb"),
        (2, f"cũ{passage}öd"),
        (3, None),
        (4, "as it was"),
        (5, passage),
    ]
    docs_df = table(spark, rows)
    cleaned_df = remove_repeats(docs_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    assert sorted(
        (row.doc_id, row.text, row.repeats) for row in cleaned_df.collect()
    ) == [
        (doc_id, text, "extra")
        for doc_id, text in enumerate(["aéñb", "cũöd", None, "as it was", ""], start=1)
    ]


def test_empty_input_returns_no_rows(no_docs):
    assert with_repeats(no_docs).collect() == []


def test_query_matches_brute_force(spark, data_dir):
    docs = queries.load_documents(spark, data_dir).collect()
    expected = []
    for doc, spans in zip(docs, brute_force_spans([doc.text for doc in docs], 400)):
        cleaned = bytearray(content := doc.text.encode())
        for start, end in reversed(spans):
            del cleaned[start:end]
        digest = hashlib.sha256(cleaned).hexdigest()
        expected.append(
            (doc.doc_id, len(content), len(content) - len(cleaned), len(spans), digest)
        )
    for doc_index, passages in enumerate(
        shared_word_spans([doc.text for doc in docs], 51)
    ):
        expected[doc_index] += (
            sum(end - start for start, end in passages),
            bool(passages),
        )
    assert sorted_rows(
        queries.repeated_bytes(spark, data_dir).collect()
    ) == sorted_rows(expected)
