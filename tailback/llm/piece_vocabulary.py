"""An array-backed SentencePiece vocabulary for vectorized substring lookups."""

import re
import struct
from collections import defaultdict

import numpy as np
import pyarrow as pa

from tailback.llm.batches import (
    GOLDEN_GAMMA,
    Texts,
    counts_to_offsets,
    offsets_to_group_ids,
)

SPACE = "▁"
NO_PIECE = -1

# Field numbers and enum values from the SentencePiece protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE_FIELD = _DUMMY_PREFIX = 3
_UNIGRAM, _BPE = 1, 2
_NORMAL = 1
_UNKNOWN = 2
_CONTROL = 3
_USER_DEFINED = 4
_BYTE = 6
# Surrogates never occur in valid text, so they are safe placeholders for user-defined pieces.
_SURROGATES = range(0xD800, 0xE000)


class Vocabulary:
    """The pieces of a unigram or BPE model. Pieces marked as unused are not supported.

    A string's key is a polynomial hash of its code points. ``keys`` holds the keys of all pieces and
    their prefixes in ascending order. ``scores`` ends with a ``-inf`` sentinel for ``NO_PIECE``.
    """

    def __init__(self, model: bytes):
        fields = _fields(model)
        model_type = _read_proto_setting(fields[_TRAINER], _MODEL_TYPE_FIELD, _UNIGRAM)
        self.is_bpe = model_type == _BPE
        self.adds_space = bool(
            _read_proto_setting(fields[_NORMALIZER], _DUMMY_PREFIX, True)
        )
        self.ids: dict[str, int] = {}
        self.byte_ids: dict[int, int] = {}
        self._marks: dict[str, str] = {}
        self.scores = np.full(len(fields[_PIECES]) + 1, -np.inf)
        surfaces = [
            self._add(piece_id, _fields(raw))
            for piece_id, raw in enumerate(fields[_PIECES])
        ]
        if (
            model_type not in (_UNIGRAM, _BPE)
            or not set("".join(self.ids)) <= self.ids.keys()
        ):
            raise ValueError(
                "only unigram and BPE models with all their characters are supported"
            )
        self.surfaces = Texts.from_arrow(pa.array(surfaces))
        longest_first = sorted(self._marks, key=len, reverse=True)
        self._user_defined = re.compile("|".join(map(re.escape, longest_first)))
        self._index_keys()
        self._index_neighbours()

    def marked(self, text: str) -> str:
        """Replace each user-defined piece with a placeholder character found in no other piece."""
        if not self._marks:
            return text
        return self._user_defined.sub(lambda match: self._marks[match[0]], text)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's piece ID (or ``NO_PIECE``) and whether it matches a prefix of any piece."""
        indices = np.searchsorted(self.keys[:-1], keys)
        is_prefix = self.keys[indices] == keys
        return np.where(is_prefix, self._key_ids[indices], NO_PIECE), is_prefix

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the ID of the piece formed by concatenating each pair, or ``NO_PIECE``."""
        return self.find(
            self._piece_keys[left] * self._shifts[right] + self._piece_keys[right]
        )[0]

    def may_touch(self, characters: np.ndarray) -> np.ndarray:
        """Return whether each pair of adjacent characters occurs within any piece."""
        char_indices = self._character_numbers[characters]
        return self._neighbours.take(
            char_indices[:-1] * len(self._neighbours) + char_indices[1:]
        )

    def _add(self, piece_id: int, piece: dict[int, list]) -> bytes:
        """Register a piece and return the bytes that it decodes to."""
        text = piece[_TEXT][0].decode()
        kind = (piece[_KIND] or [_NORMAL])[0]
        if kind in (_NORMAL, _USER_DEFINED):
            self.ids[text if kind == _NORMAL else self._new_mark(text)] = piece_id
            self.scores[piece_id] = struct.unpack(
                "<f", (piece[_SCORE] or [bytes(4)])[0]
            )[0]
            return text.replace(SPACE, " ").encode()
        if kind == _BYTE:
            self.byte_ids[int(text[1:-1], 16)] = piece_id
            return bytes.fromhex(text[3:-1])
        if kind == _UNKNOWN:
            self.unknown_id = piece_id
            return " ⁇ ".encode()
        if kind == _CONTROL:
            return b""
        raise ValueError(f"the piece {text!r} is marked as unused")

    def _new_mark(self, text: str) -> str:
        if len(self._marks) == len(_SURROGATES):
            raise ValueError(
                f"a model may have at most {len(_SURROGATES)} user-defined pieces"
            )
        return self._marks.setdefault(text, chr(_SURROGATES[len(self._marks)]))

    def _index_keys(self) -> None:
        prefixes = list(
            {text[:end] for text in self.ids for end in range(1, len(text) + 1)}
        )
        lengths = np.array([len(prefix) for prefix in prefixes])
        offsets = counts_to_offsets(lengths)
        characters = code_points("".join(prefixes))
        exponents = (
            offsets[1:][offsets_to_group_ids(offsets)] - 1 - np.arange(len(characters))
        )
        terms = (characters + np.uint64(1)) * GOLDEN_GAMMA ** exponents.astype(
            np.uint64
        )
        keys = np.add.reduceat(terms, offsets[:-1])
        ids = np.array(
            [self.ids.get(prefix, NO_PIECE) for prefix in prefixes], dtype=np.int32
        )
        self.longest = int(lengths.max())
        self.keys, self._key_ids = np.sort(keys), ids[np.argsort(keys)]
        self._piece_keys, self._shifts = np.zeros(
            (2, len(self.scores)), dtype=np.uint64
        )
        self._piece_keys[ids], self._shifts[ids] = keys, GOLDEN_GAMMA ** lengths.astype(
            np.uint64
        )

    def _index_neighbours(self) -> None:
        bigrams = {
            text[pos : pos + 2] for text in self.ids for pos in range(len(text) - 1)
        }
        characters, char_indices = np.unique(
            code_points("".join(bigrams)), return_inverse=True
        )
        self._character_numbers = np.full(0x110000, len(characters), dtype=np.int32)
        self._character_numbers[characters] = np.arange(len(characters))
        self._neighbours = np.zeros((len(characters) + 1,) * 2, dtype=bool)
        self._neighbours[char_indices[::2], char_indices[1::2]] = True


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def extend_hash_keys(keys: np.ndarray, characters: np.ndarray) -> np.ndarray:
    """Return the hash keys after appending one character to each string."""
    return keys * GOLDEN_GAMMA + (characters + np.uint64(1))


def _read_proto_setting(messages: list[bytes], field_number: int, default: int) -> int:
    return (_fields(b"".join(messages))[field_number] or [default])[-1]


def _fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into values by field number: ints for varints, otherwise raw bytes."""
    fields, pos = defaultdict(list), 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if tag & 7 == 2
                else (4 if tag & 7 == 5 else 8, pos)
            )
            value, pos = message[pos : pos + size], pos + size
        fields[tag >> 3].append(value)
    return fields


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] >= 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
