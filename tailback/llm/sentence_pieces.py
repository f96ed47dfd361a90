"""Encoding and decoding with a SentencePiece model.

The ``sentencepiece`` library is used only to normalise text. Each batch is then split into words at
boundaries that no piece can span, each distinct word is segmented once, and Viterbi search is
vectorised over words of equal length. No shuffle is required.
"""

from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tailback.llm.batches import (
    Texts,
    list_array,
    counts_to_offsets,
    concat_ranges,
    find_run_starts,
    flatten_list_array,
)
from tailback.llm.piece_lattice import Segmenter
from tailback.llm.piece_vocabulary import NO_PIECE, Vocabulary, code_points
from tailback.llm.tasks import with_computed_columns
from tailback.llm.tokenizing import TOKENIZER_BATCH_BYTES, broadcast_file

_LATTICE_CHARACTERS = 2**17
_DECODE_BATCH_IDS = 2**18


def with_piece_ids(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``ids``, the piece ids of the full text, without BOS or EOS tokens.

    Null or empty text yields no ids. Out-of-vocabulary characters fall back to their UTF-8 bytes;
    in a model without byte fallback, a run of them becomes one unknown piece. User-defined pieces
    are never split, and overlaps between them are resolved by leftmost-longest match.
    """
    encode = partial(_encode_batch, broadcast_file(docs.sparkSession, model_path))
    return with_computed_columns(
        docs, encode, "ids array<int>", batch_size=TOKENIZER_BATCH_BYTES
    )


def with_decoded_text(df: DataFrame, model_path: str) -> DataFrame:
    """Add ``text`` by decoding ``ids``, which yields the normalised form of the original text.

    A null array decodes to an empty string, and control pieces are skipped. A null or out-of-range
    id is treated as the unknown piece, and invalid UTF-8 bytes become replacement characters.
    """
    decode = partial(_decode_batch, broadcast_file(df.sparkSession, model_path))
    return with_computed_columns(df, decode, "text string", "ids", _DECODE_BATCH_IDS)


def with_round_trip_check(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``ids`` as in ``with_piece_ids``, and ``round_trip``, true if they decode to the text."""
    encode = partial(
        _encode_and_verify_batch, broadcast_file(docs.sparkSession, model_path)
    )
    schema = "ids array<int>, round_trip boolean"
    return with_computed_columns(docs, encode, schema, batch_size=TOKENIZER_BATCH_BYTES)


class PieceCodec:
    """Encodes batches of texts as lists of piece ids, and decodes them."""

    def __init__(self, model: bytes):
        self._normalize = SentencePieceProcessor(model_proto=model).normalize
        self._vocabulary = Vocabulary(model)
        self._segmenter = Segmenter(self._vocabulary)

    def encode(self, strings: pa.Array) -> pa.Array:
        normalised = map(self._normalize, Texts.from_arrow(strings).strings())
        texts = [self._vocabulary.marked(text) for text in normalised]
        characters = code_points("".join(texts))
        text_starts = counts_to_offsets(list(map(len, texts)))
        is_boundary = np.ones(len(characters) + 1, dtype=bool)
        is_boundary[1:-1] = ~self._vocabulary.may_touch(characters)
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        first_words = np.searchsorted(boundaries, text_starts)

        words = (
            Texts(characters.view(np.uint8), 4 * boundaries)
            .to_arrow()
            .dictionary_encode()
        )
        pieces, offsets = self._encode_words(Texts.from_arrow(words.dictionary))
        word_indices = words.indices.to_numpy()
        starts = offsets.take(word_indices)
        counts = np.diff(offsets).take(word_indices)
        is_unknown = pieces[starts] == self._vocabulary.unknown_id
        counts[
            np.setdiff1d(
                np.flatnonzero(is_unknown[:-1] & is_unknown[1:]) + 1, first_words
            )
        ] = 0
        return list_array(
            counts_to_offsets(counts)[first_words],
            pieces.take(concat_ranges(starts, counts)),
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        vocabulary = self._vocabulary
        surfaces = self._vocabulary.surfaces
        offsets, values = flatten_list_array(id_lists)
        ids = values.fill_null(NO_PIECE).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(surfaces)), ids, vocabulary.unknown_id)
        starts = surfaces.offsets.take(ids)
        counts = surfaces.lengths.take(ids)
        if vocabulary.adds_space:
            nonempty_indices = np.append(np.flatnonzero(counts), len(ids))
            leading_indices = np.unique(
                nonempty_indices[np.searchsorted(nonempty_indices, offsets)]
            )[:-1]
            is_text = np.isfinite(vocabulary.scores[ids[leading_indices]])
            leading_indices = leading_indices[
                is_text & (surfaces.data[starts[leading_indices]] == ord(" "))
            ]
            starts[leading_indices] += 1
            counts[leading_indices] -= 1
        decoded = Texts(
            surfaces.data.take(concat_ranges(starts, counts)),
            counts_to_offsets(counts)[offsets],
        )
        return pa.array(decoded.strings(), pa.string())

    def _encode_words(self, words: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Encode distinct UTF-32 words, returning the flattened piece ids and per-word offsets."""
        characters = words.data.view("<u4")
        bounds = words.offsets // 4
        lengths = np.diff(bounds)
        piece_ending_at = np.empty(len(characters), dtype=np.int32)
        length_order = np.argsort(lengths)
        for bucket in np.split(length_order, find_run_starts(lengths[length_order]))[
            1:
        ]:
            length = lengths[bucket[0]]
            batch_size = max(_LATTICE_CHARACTERS // length, 1)
            for start in range(0, len(bucket), batch_size):
                positions = bounds[
                    bucket[start : start + batch_size], None
                ] + np.arange(length)
                piece_ending_at[positions] = self._segmenter.segment(
                    characters[positions]
                )

        # An out-of-vocabulary character forms its own word, and only such words have no final piece.
        oov_positions = bounds[:-1][piece_ending_at[bounds[1:] - 1] == NO_PIECE]
        fallback_ids = [
            self._stand_in(chr(character)) for character in characters[oov_positions]
        ]
        counts = (piece_ending_at != NO_PIECE).astype(np.int64)
        counts[oov_positions] = [len(ids) for ids in fallback_ids]
        pieces = np.repeat(piece_ending_at, counts)
        pieces[pieces == NO_PIECE] = [piece for ids in fallback_ids for piece in ids]
        return pieces, counts_to_offsets(counts)[bounds]

    def _stand_in(self, character: str) -> list[int]:
        byte_ids = self._vocabulary.byte_ids
        unknown_id = self._vocabulary.unknown_id
        return (
            [byte_ids[byte] for byte in character.encode()]
            if byte_ids
            else [unknown_id]
        )


_get_codec = lru_cache(maxsize=1)(PieceCodec)


def _encode_batch(model: Broadcast, texts: pa.Array) -> list:
    return [_get_codec(model.value).encode(texts)]


def _decode_batch(model: Broadcast, ids: pa.Array) -> list:
    return [_get_codec(model.value).decode(ids)]


def _encode_and_verify_batch(model: Broadcast, texts: pa.Array) -> list:
    codec = _get_codec(model.value)
    ids = codec.encode(texts)
    return [ids, pc.equal(codec.decode(ids), texts.fill_null(""))]
