"""Split texts into overlapping pieces so that identical byte windows can be grouped together.

Every window has an anchor, a long substring determined only by the window's content (the
mod-minimizer of Groot Koerkamp and Pibiri, 2024). Adjacent windows usually share an anchor and
form a piece. Each window belongs to exactly one piece, and identical windows belong to pieces with
identical anchors, regardless of position.
"""

from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

from tailback.llm.batches import (
    GOLDEN_GAMMA,
    Texts,
    sliding_uint64_view,
    concat_ranges,
    find_run_starts,
)

_SEED_BYTES = 16
# A higher limit gives fewer pieces, but indexing a piece takes one iteration per symbol.
_MAX_WINDOWS = 77
_POSITION_MASK = np.uint64(2**32 - 1)
_CHUNK_BYTES = 2**15


@dataclass(frozen=True)
class Pieces:
    """Per-piece arrays: text index, offset in the batch, bytes before the anchor, window count."""

    text: np.ndarray
    start: np.ndarray
    lead: np.ndarray
    windows: np.ndarray


@dataclass(frozen=True)
class WindowShape:
    """Anchor and piece sizes for windows of ``length`` bytes."""

    length: int

    def __post_init__(self) -> None:
        if self.length < _SEED_BYTES:
            raise ValueError(f"windows must have at least {_SEED_BYTES} bytes")

    @property
    def most_windows(self) -> int:
        """Maximum windows per piece, equal to the number of anchor positions in a window."""
        return min(max((self.length - _SEED_BYTES + 1) // 5, 1), _MAX_WINDOWS)

    @property
    def anchor_bytes(self) -> int:
        return self.length - self.most_windows + 1

    def cut(self, texts: Texts) -> Pieces:
        """Split texts into pieces, excluding windows that cross a text boundary."""
        step = self.most_windows
        change_offsets, min_seed_offsets = self._least_seeds(texts.data)
        window_ends = np.maximum(
            texts.offsets[1:] - self.length + 1, texts.offsets[:-1]
        )
        bounds = np.unique(np.concatenate([change_offsets, texts.offsets, window_ends]))
        text_ids = np.searchsorted(texts.offsets, bounds[:-1], side="right") - 1
        in_text = bounds[:-1] < window_ends[text_ids]
        text_ids = text_ids[in_text]
        run_starts = bounds[:-1][in_text]
        run_ends = bounds[1:][in_text]
        seed_offsets = min_seed_offsets[
            np.searchsorted(change_offsets, run_starts, side="right") - 1
        ]

        # The anchor is the window's earliest position a multiple of step before the minimum seed.
        min_steps = (seed_offsets - run_ends + 1) // step
        piece_counts = (seed_offsets - run_starts) // step - min_steps + 1
        run_ids = np.repeat(np.arange(len(piece_counts)), piece_counts)
        anchors = seed_offsets[run_ids] - step * concat_ranges(min_steps, piece_counts)
        starts = np.maximum(run_starts[run_ids], anchors - step + 1)
        return Pieces(
            text_ids[run_ids],
            starts,
            anchors - starts,
            np.minimum(run_ends[run_ids], anchors + 1) - starts,
        )

    def _least_seeds(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return window offsets where the minimum-hash 16-byte seed changes, and its offsets."""
        n_seeds = (
            (self.length - _SEED_BYTES + 1) // self.most_windows * self.most_windows
        )
        change_offsets = [np.zeros(0, dtype=np.int64)]
        seed_offsets = [np.zeros(0, dtype=np.int64)]
        for start in range(0, len(data) - self.length + 1, _CHUNK_BYTES):
            hashes = (
                sliding_uint64_view(data[start : start + _CHUNK_BYTES + self.length])
                * GOLDEN_GAMMA
            )
            hashes ^= hashes >> np.uint64(32)
            min_hashes = (
                hashes[:-8] * GOLDEN_GAMMA + hashes[8:]
            ) * GOLDEN_GAMMA & ~_POSITION_MASK
            min_hashes |= np.arange(len(min_hashes), dtype=np.uint64)
            n_covered = 1
            while (shift := min(n_covered, n_seeds - n_covered)) > 0:
                min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])
                n_covered += shift
            run_starts = find_run_starts(min_hashes[:_CHUNK_BYTES])
            change_offsets.append(start + run_starts)
            seed_offsets.append(
                start + (min_hashes[run_starts] & _POSITION_MASK).astype(np.int64)
            )
        merged_run_starts = find_run_starts(np.concatenate(seed_offsets))
        return (
            np.concatenate(change_offsets)[merged_run_starts],
            np.concatenate(seed_offsets)[merged_run_starts],
        )


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Return a signed 64-bit hash of each byte range."""
    spans = map(slice, starts.tolist(), (starts + lengths).tolist())
    digests = map(xxh3_64_intdigest, map(data.tobytes().__getitem__, spans))
    return np.fromiter(digests, np.uint64, len(starts)).view(np.int64)
