"""Batches of texts as flat arrays, for the work that tasks do with NumPy."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Tasks work on about this much text at a time, which bounds their memory.
BATCH_BYTES = 2**20

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the SplitMix64 finaliser."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where groups of these sizes start when laid end to end, and where the last one ends."""
    offsets = np.zeros(len(counts) + 1, dtype=np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and count, laid end to end."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """The group of every element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """The indexes at which any of the keys differs from the element before."""
    is_new = np.zeros(len(keys[0]), dtype=bool)
    is_new[:1] = True
    for key in keys:
        is_new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_new)


def iter_chunk_bounds(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Spans of whole groups with about ``size`` elements each. A larger group is never split."""
    starts = find_run_starts(offsets[:-1] // size)
    return pairwise([*starts.tolist(), len(offsets) - 1])


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The offsets and the elements of an array of lists. A null list is empty."""
    return (
        counts_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
        lists.flatten(),
    )


def is_ascii_whitespace(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """A view with the eight bytes from each position as one number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


@dataclass(frozen=True)
class WordSpans:
    """The words of a batch: their byte ranges, and where each text's words start."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self, data: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each word, taken eight bytes at a time."""
        view = sliding_uint64_view(data)
        lengths = self.ends - self.starts

        def chunks(at: np.ndarray, left: np.ndarray) -> np.ndarray:
            surplus_bits = (8 * np.maximum(8 - left, 0)).view(np.uint64)
            return mix64(
                (view[at] << surplus_bits) + left.view(np.uint64) * GOLDEN_GAMMA
            )

        hashes = chunks(self.starts, lengths)
        long = np.flatnonzero(lengths > 8)
        more = (lengths[long] - 1) // 8
        word = np.repeat(long, more)
        skipped = 8 * concat_ranges(1, more)
        np.add.at(
            hashes, word, chunks(self.starts[word] + skipped, lengths[word] - skipped)
        )
        return hashes


@dataclass(frozen=True)
class Texts:
    """Byte strings laid end to end."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, strings: pa.Array) -> "Texts":
        """From strings or binaries; a null is empty."""
        binaries = strings.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = binaries.buffers()
        bounds = np.frombuffer(offsets, np.int64)[binaries.offset :][
            : len(binaries) + 1
        ]
        return cls(
            np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
        )

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def strings(self) -> list[str]:
        """As Python strings. Bytes that are not UTF-8 become replacement characters."""
        return [text.decode(errors="replace") for text in self.to_arrow().to_pylist()]

    def words(self, in_word: np.ndarray | None = None) -> WordSpans:
        """The runs of bytes marked by ``in_word``, by default all but white space."""
        if in_word is None:
            in_word = ~is_ascii_whitespace(self.data)
        continues = np.zeros(len(in_word) + 1, dtype=bool)
        continues[1:-1] = in_word[1:] & in_word[:-1]
        continues[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues[:-1])
        ends = np.flatnonzero(in_word & ~continues[1:]) + 1
        return WordSpans(starts, ends, np.searchsorted(starts, self.offsets))


def iter_chunk_slices(values: pa.Array, size: int = BATCH_BYTES) -> Iterator[slice]:
    """Cut strings, binaries or lists into runs of about ``size`` bytes or elements."""
    is_list = pa.types.is_list(values.type)
    offsets = (
        flatten_list_array(values)[0] if is_list else Texts.from_arrow(values).offsets
    )
    return (slice(start, end) for start, end in iter_chunk_bounds(offsets, size))


def split_batches(
    batches: Iterator[pa.RecordBatch], size: int = BATCH_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """A task's rows in runs of about ``size`` bytes of ``text``, each with those texts."""
    for batch in batches:
        for span in iter_chunk_slices(batch["text"], size):
            yield batch[span], Texts.from_arrow(batch["text"][span])
