"""Tokenization with the ``tokenizers`` library, cached so each distinct word is encoded once."""

import codecs
import json
import os
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tailback.llm.batches import (
    Texts,
    is_ascii_whitespace,
    counts_to_offsets,
    concat_ranges,
)
from tailback.sources.folders import Location

# Larger batches have a higher proportion of duplicate words.
TOKENIZER_BATCH_BYTES = 3 * 2**20

# A worker clears its cache once it exceeds this many words or token ids.
_MAX_WORDS = 690_000
_MAX_IDS = 4_000_000
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# Byte-level vocabularies map printable bytes to themselves and the rest to code points from 256 up.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_ALPHABET = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)


def tokenizer_file(name: str) -> str:
    """Return the URI of a file in the directory set by the ``TOKENIZER_DIR`` env variable."""
    directory = os.environ["TOKENIZER_DIR"]
    return (
        f"{directory}/{name}"
        if "://" in directory
        else f"file://{os.path.abspath(directory)}/{name}"
    )


def broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a vocabulary file to all executors. Its size is independent of the corpus."""
    return spark.sparkContext.broadcast(Location(spark, path).read())


@lru_cache(maxsize=1)
def encoder_for(definition: bytes) -> "Encoder":
    """Return this worker's encoder, whose word cache is reused across tasks."""
    return Encoder(definition)


class Encoder:
    """Caching encoder whose ids exactly match ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer never merges across certain boundaries, so texts are split there into
    words and token ids are cached per word. Other tokenizer types receive whole texts.
    """

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._may_cut = _is_plain_byte_level(json.loads(definition))
        self._forget()

    def encode(self, texts: Texts, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and text offsets."""
        if len(self._numbers) > _MAX_WORDS or len(self._ids) > _MAX_IDS:
            self._forget()
        is_boundary = np.zeros(len(texts.data) + 1, dtype=bool)
        if self._may_cut:
            is_boundary[:-1] = _word_start_mask(texts)
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        words = Texts(texts.data, boundaries).to_arrow().dictionary_encode()
        cache_indices = self._look_up(words.dictionary.to_numpy(zero_copy_only=False))
        starts = self._offsets[cache_indices]
        word_indices = words.indices.to_numpy()
        token_counts = (self._offsets[cache_indices + 1] - starts).take(word_indices)
        ids = self._ids.take(concat_ranges(starts.take(word_indices), token_counts))
        offsets = counts_to_offsets(token_counts)[
            np.searchsorted(boundaries, texts.offsets)
        ]
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _forget(self) -> None:
        self._numbers: dict[bytes, int] = {}
        self._ids = np.zeros(0, dtype="<u4")
        self._offsets = np.zeros(1, dtype=np.int64)

    def _look_up(self, words: np.ndarray) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        cache_indices = np.fromiter(
            map(self._numbers.get, words, repeat(-1)), np.int64, len(words)
        )
        misses = np.flatnonzero(cache_indices < 0)
        encoded = [self._encode_word(word) for word in words[misses]]
        ends = len(self._ids) + np.fromiter(map(len, encoded), np.int64).cumsum()
        self._offsets = np.concatenate([self._offsets, ends])
        self._ids = np.concatenate(
            [self._ids, np.fromiter(chain.from_iterable(encoded), "<u4")]
        )
        cache_indices[misses] = len(self._numbers) + np.arange(len(misses))
        self._numbers.update(zip(words[misses], cache_indices[misses].tolist()))
        return cache_indices

    def _encode_word(self, word: bytes) -> tuple[int, ...]:
        """Encode one word, skipping pre-tokenization if it needs no further splitting."""
        text = word.decode(errors="replace")
        if self._may_cut and text.removeprefix(" ").isalpha():
            byte_level_text, _ = codecs.charmap_decode(word, "strict", _BYTE_ALPHABET)
            return tuple([token.id for token in self._model.tokenize(byte_level_text)])
        return tuple(self._tokenizer.encode(text, add_special_tokens=False).ids)


def _is_plain_byte_level(definition: dict) -> bool:
    """Return whether the tokenizer splits unnormalized text with the standard byte-level regex."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(_may_span_word_boundary, definition["added_tokens"]))
    )


def _may_span_word_boundary(token: dict) -> bool:
    contains_boundary = any(char.isspace() or char in ",." for char in token["content"])
    is_context_sensitive = token["lstrip"] or token["rstrip"] or token["single_word"]
    return (
        contains_boundary
        or is_context_sensitive
        or not token["content"].startswith("<")
    )


def _word_start_mask(texts: Texts) -> np.ndarray:
    """Return a mask of the bytes where the byte-level regex starts a new match in any context.

    These are the last whitespace before a visible character, that character too unless a space
    precedes it, and a comma or period after a letter. ``<`` does not count as visible because it
    may start a special token, which terminates the preceding text.
    """
    data = texts.data
    is_visible = (data > 0x20) & (data != ord("<"))
    is_visible[texts.offsets[texts.offsets < len(data)]] = False
    for lead_byte in _UNICODE_SPACE_LEAD_BYTES:
        is_visible &= data != lead_byte
    lowercased = data | 0x20
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    is_last_whitespace = is_ascii_whitespace(data[:-1]) & is_visible[1:]
    is_start = np.zeros(len(data), dtype=bool)
    is_start[:-1] = is_last_whitespace
    is_start[1:] |= is_last_whitespace & (data[:-1] != 0x20)
    is_start[1:] |= is_letter[:-1] & ((data[1:] == ord(",")) | (data[1:] == ord(".")))
    return is_start
