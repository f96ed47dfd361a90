import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tailback.llm import queries, simple8b
from tailback.llm.batches import Texts
from tailback.llm.token_files import (
    Frame,
    read_frames,
    read_token_files,
    write_token_files,
)
from tailback.llm.tokenizing import Encoder
from tests.llm.corpus import EDGE_CASE_ROWS, sorted_rows

FRAGMENTS = st.sampled_from(
    [*" \n\t\r\v\x1c\x85\xa0 　,.'<1é日", "'s", "word", "  ", "<|endoftext|>"]
)
TEXTS = st.lists(
    st.lists(FRAGMENTS | st.text(max_size=3), max_size=20).map("".join), max_size=5
)


@pytest.fixture(scope="module", params=[queries.BYTE_TOKENIZER, "word_bpe_49k.json"])
def encoder_and_library(tokenizer_dir, request):
    tokenizer_json = (tokenizer_dir / request.param).read_bytes()
    return Encoder(tokenizer_json), Tokenizer.from_buffer(tokenizer_json)


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_word_splitting_preserves_token_ids(encoder_and_library, texts):
    encoder, library = encoder_and_library
    ids, offsets = encoder.encode(
        Texts.from_arrow(pa.array(texts, pa.string())), end_id=2
    )
    expected = [
        [*library.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


@pytest.mark.parametrize(
    "size", [0, 1, 59, simple8b.IDS_PER_BLOCK, 3 * simple8b.IDS_PER_BLOCK + 1]
)
def test_simple8b_decodes_arbitrary_ranges_losslessly(size):
    rng = np.random.default_rng(size)
    for ids in (np.zeros(size), rng.zipf(1.3, size), rng.integers(2**32, size=size)):
        ids = ids.astype(np.uint32)
        encoded = simple8b.encode(ids)
        for start, end in [(0, size), *np.sort(rng.integers(size + 1, size=(5, 2)))]:
            assert encoded.decode(start, end).tolist() == ids[start:end].tolist()


def test_simple8b_uses_all_selectors_and_escapes():
    rng = np.random.default_rng(0)
    runs = [rng.integers(2**bits - 1, size=2000) for bits in range(1, 14)]
    ids = np.concatenate([*runs, 2**32 - 1 - np.arange(8000)]).astype(np.uint32)
    encoded = simple8b.encode(ids)
    assert set((encoded.words >> 60).tolist()) == set(range(16)) and len(
        encoded.escapes
    )
    assert encoded.decode().tolist() == ids.tolist()
    assert len(simple8b.encode(np.zeros(600, dtype=np.uint32)).words) == 10


def test_reads_concatenated_frames_and_detects_corruption():
    frame = Frame(
        pa.array([5, None]), np.array([1, 3]), simple8b.encode(np.uint32([9, 8, 9]))
    )
    first, second = read_frames(pa.BufferReader(2 * frame.to_bytes()))
    assert second.doc_ids.to_pylist() == [
        5,
        None,
    ] and first.tokens.decode().tolist() == [9, 8, 9]
    for corrupted in (frame.to_bytes()[1:], frame.to_bytes()[:-16]):
        with pytest.raises(ValueError):
            list(read_frames(pa.BufferReader(corrupted)))


@pytest.mark.usefixtures("uncoalesced")
def test_edge_case_rows_round_trip_in_order(
    spark, odd_docs, tokenizer_dir, library_ids, tmp_path
):
    output_path = str(tmp_path / "token files")
    tokenizer_path = str(tokenizer_dir / queries.BYTE_TOKENIZER)
    write_token_files(odd_docs, output_path, tokenizer_path, end_id=2)
    (tmp_path / "token files" / "part-000000-0000-0.s8b").write_bytes(
        b"left by a lost executor"
    )
    actual = sorted(
        read_token_files(spark, output_path).collect(), key=lambda row: row.start
    )
    decoded = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual]
    assert sorted_rows(decoded) == sorted_rows(
        (doc_id, [*library_ids(text), 2]) for doc_id, text in EDGE_CASE_ROWS
    )
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual[:-1]]),
    ]
    assert [row.doc_id for row in actual[2:]] == sorted(
        row.doc_id for row in actual[2:]
    )
    with pytest.raises(FileExistsError):
        write_token_files(odd_docs, output_path, tokenizer_path, end_id=2)


def test_empty_input_returns_no_rows(spark, no_docs, tokenizer_dir, tmp_path):
    write_token_files(
        no_docs, str(tmp_path), str(tokenizer_dir / queries.BYTE_TOKENIZER), 2
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_query_matches_reference_tokenizer(spark, data_dir, library_ids):
    expected, start = [], 0
    for doc in queries.load_documents(spark, data_dir).orderBy("doc_id").collect():
        ids = np.array([*library_ids(doc.text), 2], dtype="<u4")
        expected.append((doc.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(map(tuple, queries.token_file_round_trip(spark, data_dir).collect()))
        == expected
    )
