"""Simple-8b encoding of token ids (Anh and Moffat, 2010).

The top four bits of a 64-bit word select the count and bit width of the values in the other sixty.
Values are ranks in a dictionary of the most frequent ids, so common tokens need fewer bits. The
value 0 is an escape code for ids outside the dictionary, which are stored uncompressed in a separate
array. Words never cross block boundaries and block offsets are stored, so any range of ids can be
decoded independently.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tailback.llm.batches import counts_to_offsets

# Values per word and bits per value, indexed by selector.
VALUES_PER_WORD = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BIT_WIDTHS = np.array(
    [0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], dtype=np.uint64
)

IDS_PER_BLOCK = 2048
MAX_DICTIONARY_SIZE = 2**12 - 1

_ESCAPE = 0
_SELECTOR_SHIFT = np.uint64(60)


@dataclass(frozen=True)
class EncodedIds:
    """An encoded id sequence. Each offset array has one entry per block plus a final end offset."""

    table: np.ndarray
    id_offsets: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray
    escapes: np.ndarray
    words: np.ndarray

    def __len__(self) -> int:
        return int(self.id_offsets[-1])

    def decode(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """Decode the ids in ``[start, end)`` as unsigned 32-bit integers."""
        end = len(self) if end is None else end
        start_block = start // IDS_PER_BLOCK
        end_block = -(-end // IDS_PER_BLOCK)
        values = _unpack(
            self.words[self.word_offsets[start_block] : self.word_offsets[end_block]]
        )
        ids = np.insert(self.table, _ESCAPE, 0).take(values)
        escape_slice = slice(
            self.escape_offsets[start_block], self.escape_offsets[end_block]
        )
        ids[values == _ESCAPE] = self.escapes[escape_slice]
        return ids[
            start - start_block * IDS_PER_BLOCK : end - start_block * IDS_PER_BLOCK
        ]


def encode(ids: np.ndarray) -> EncodedIds:
    """Encode any number of unsigned 32-bit ids."""
    table, values = _rank_by_frequency(ids)
    id_offsets = np.append(np.arange(0, len(ids), IDS_PER_BLOCK), len(ids))
    starts, selectors = _select_words_greedily(values, id_offsets)
    escape_positions = np.flatnonzero(values == _ESCAPE)
    return EncodedIds(
        table=table,
        id_offsets=id_offsets,
        word_offsets=np.searchsorted(starts, id_offsets),
        escape_offsets=np.searchsorted(escape_positions, id_offsets),
        escapes=ids[escape_positions],
        words=_pack(values, starts, selectors),
    )


def _rank_by_frequency(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent ids and each input id's 1-based rank among them, or the escape code."""
    encoded = pa.array(ids).dictionary_encode()
    distinct_ids = encoded.dictionary.to_numpy()
    indices = encoded.indices.to_numpy()
    top_indices = np.argsort(-np.bincount(indices), kind="stable")[:MAX_DICTIONARY_SIZE]
    ranks = np.full(len(distinct_ids), _ESCAPE, dtype=np.uint16)
    ranks[top_indices] = np.arange(1, len(top_indices) + 1)
    return distinct_ids[top_indices], ranks.take(indices)


def _find_densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return, for each start position, the selector that packs the most values within its block."""
    sentinel = np.iinfo(values.dtype).max
    blocks = np.pad(values, (0, -len(values) % IDS_PER_BLOCK), constant_values=sentinel)
    window_max = blocks.reshape(-1, IDS_PER_BLOCK)
    window_size = 1
    selectors = np.full(window_max.shape, len(VALUES_PER_WORD) - 1, dtype=np.uint8)
    # If a selector fits, all higher selectors fit too, so decrement once for each fit.
    for count, width in zip(
        VALUES_PER_WORD[-2::-1].tolist(), BIT_WIDTHS[-2::-1].tolist()
    ):
        window_max = np.maximum(
            window_max[:, : window_size - count], window_max[:, count - window_size :]
        )
        window_size = count
        selectors[:, : window_max.shape[1]] -= window_max < min(2**width, sentinel)
    return selectors.ravel()


def _select_words_greedily(
    values: np.ndarray, id_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start position and selector. Each step is vectorised across all blocks."""
    selectors = _find_densest_selectors(values)
    is_start = np.zeros(len(values), dtype=bool)
    positions, ends = id_offsets[:-1], id_offsets[1:]
    while len(positions):
        is_start[positions] = True
        positions = positions + VALUES_PER_WORD[selectors[positions]]
        is_active = positions < ends
        positions = positions[is_active]
        ends = ends[is_active]
    starts = np.flatnonzero(is_start)
    return starts, selectors[starts]


def _pack(values: np.ndarray, starts: np.ndarray, selectors: np.ndarray) -> np.ndarray:
    words = selectors.astype(np.uint64) << _SELECTOR_SHIFT
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        packed = words[word_indices]
        word_starts = starts[word_indices]
        for slot in range(VALUES_PER_WORD[selector]):
            packed |= values[slot:].take(word_starts).astype(np.uint64) << (
                slot * BIT_WIDTHS[selector]
            )
        words[word_indices] = packed
    return words


def _unpack(words: np.ndarray) -> np.ndarray:
    selectors = (words >> _SELECTOR_SHIFT).astype(np.uint8)
    starts = counts_to_offsets(VALUES_PER_WORD[selectors])
    values = np.empty(starts[-1], dtype=np.uint16)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        packed = words[word_indices]
        word_starts = starts[word_indices]
        width = BIT_WIDTHS[selector]
        for slot in range(VALUES_PER_WORD[selector]):
            values[slot:][word_starts] = (packed & (2**width - 1)).astype(np.uint16)
            packed >>= width
    return values
