import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tailback.llm import queries
from tailback.llm.sentence_pieces import PieceCodec, with_decoded_text, with_piece_ids
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, sorted_rows

# A later protobuf field overrides an earlier one, so appending this sets the model type to "unigram".
UNIGRAM_MODEL_OVERRIDE = b"\x12\x02\x18\x01"
FRAGMENTS = st.sampled_from(
    [" ", "  ", "\n", "-", "=", "a", "the", "ing", ".", "▁", "<s>", "😀"]
)
TEXTS = st.lists(
    st.lists(FRAGMENTS | st.text(max_size=4), max_size=40).map("".join), max_size=6
)


@pytest.fixture(scope="module")
def model_path(tokenizer_dir):
    return tokenizer_dir / queries.PIECE_MODEL


@pytest.fixture(scope="module")
def codec(model_path):
    return PieceCodec(model_path.read_bytes())


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=str(model_path))


@settings(max_examples=200, deadline=None)
@given(TEXTS)
def test_encode_and_decode_match_sentencepiece(codec, library, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [
        library.decode(sequence) for sequence in ids.to_pylist()
    ]


def test_unigram_model_selects_highest_scoring_segmentation(model_path, library):
    scores = {
        library.id_to_piece(piece_id): library.get_score(piece_id)
        for piece_id in range(259, 32_000)
    }
    words = generate_text(1, 300).split()
    encoded = PieceCodec(model_path.read_bytes() + UNIGRAM_MODEL_OVERRIDE).encode(
        pa.array(words)
    )
    for word, ids in zip(words, encoded.to_pylist()):
        text, best_scores = f"▁{word}", [0.0]
        for end in range(1, len(text) + 1):
            best_scores.append(
                max(
                    best_scores[start] + scores.get(text[start:end], -1e30)
                    for start in range(end)
                )
            )
        assert library.decode(ids) == word
        assert sum(map(library.get_score, ids)) == best_scores[-1]


def test_user_defined_pieces_are_unsplit_and_match_sentencepiece(model_path):
    # Synthetic tags, each appended to the model as a user-defined piece.
    tags = ["<turn>", "<turn>user", "▁[gap]", "ing.a", "🦀"]
    pieces = [
        b"\x0a" + bytes([len(tag)]) + tag + b"\x18\x04" for tag in map(str.encode, tags)
    ]
    model = model_path.read_bytes() + b"".join(
        b"\x0a" + bytes([len(p)]) + p for p in pieces
    )
    codec = PieceCodec(model)
    library = SentencePieceProcessor(model_proto=model)
    assert library.encode("<turn>user<turn>")[-2:] == [32_001, 32_000]

    @settings(max_examples=100, deadline=None)
    @given(
        st.lists(st.lists(FRAGMENTS | st.sampled_from([*tags, "<turn"])).map("".join))
    )
    def assert_matches_sentencepiece(texts):
        ids = codec.encode(pa.array(texts, pa.string()))
        assert ids.to_pylist() == [library.encode(text) for text in texts]
        assert codec.decode(ids).to_pylist() == [
            library.decode(sequence) for sequence in ids.to_pylist()
        ]

    assert_matches_sentencepiece()


def test_decodes_null_special_and_invalid_ids(codec, library):
    word_ids = library.encode("word")
    sequences = pa.array(
        [None, [1, *word_ids, 2], [], [None, -1, 10**6], [3 + 0xFF]],
        pa.list_(pa.int32()),
    )
    assert codec.decode(sequences).to_pylist() == ["", "word", "", " ⁇ " * 3, "�"]


def test_edge_case_rows_round_trip(odd_docs, no_docs, model_path, library):
    encoded_df = with_piece_ids(odd_docs, str(model_path))
    decoded_df = with_decoded_text(encoded_df, str(model_path)).select(
        "doc_id", "text", "ids"
    )
    expected = [
        (doc_id, text or "", library.encode(text or ""))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sorted_rows(decoded_df.collect()) == sorted_rows(expected)
    assert with_piece_ids(no_docs, str(model_path)).collect() == []


def test_query_matches_sentencepiece(spark, data_dir, library):
    texts = dict(
        queries.load_documents(spark, data_dir).select("doc_id", "text").collect()
    )
    actual = queries.piece_ids(spark, data_dir).toArrow().to_pylist()
    assert len(actual) == len(texts)
    assert all(row["round_trip"] for row in actual)
    assert all(row["ids"] == library.encode(texts[row["doc_id"]]) for row in actual)
