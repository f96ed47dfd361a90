"""BagMinHash signatures for bags (multisets) of word shingles (Ertl, 2018).

Each unit of an element's weight has a Poisson process, seeded by the element, whose points are
assigned to random signature components. Each component stores its minimum arrival time, so the
probability that two bags match on it is exactly their weighted Jaccard similarity. The processes
form a tree over the weights: a range of units is a single higher-rate process, split only if its
first point is early enough to affect the signature. Most elements need just one random draw.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tailback.llm.batches import (
    GOLDEN_GAMMA,
    Texts,
    mix64,
    counts_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
    find_run_starts,
)

# With fewer active processes than this, each step can draw several points per process.
_POINTS_PER_STEP = 8192


@dataclass(frozen=True)
class Multisets:
    """Multisets stored as sorted, distinct 64-bit elements per bag, with integer weights."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @property
    def totals(self) -> np.ndarray:
        return np.diff(counts_to_offsets(self.weights)[self.offsets])

    def units(self) -> np.ndarray:
        """Return one value per unit of weight, reducing multiset overlap to set overlap."""
        unit_indices = concat_ranges(0, self.weights).view(np.uint64)
        return np.repeat(self.elements, self.weights) + unit_indices * GOLDEN_GAMMA


def build_shingle_multisets(strings: pa.Array, shingle_size: int) -> Multisets:
    """Hash and count each text's lowercase word shingles.

    A text with fewer than ``shingle_size`` words, even an empty one, produces a single shingle.
    """
    lowercased = [text.lower() for text in Texts.from_arrow(strings).strings()]
    texts = Texts.from_arrow(pa.array(lowercased, pa.large_string()))
    words = texts.words()
    word_counts = np.diff(words.offsets)
    padded_offsets = counts_to_offsets(np.maximum(word_counts, shingle_size))
    padded_hashes = np.zeros(padded_offsets[-1], dtype=np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes(
        texts.data
    )
    rolling_hashes = padded_hashes
    for shift in range(1, shingle_size):
        rolling_hashes = rolling_hashes[:-1] * GOLDEN_GAMMA + padded_hashes[shift:]

    counts = np.diff(padded_offsets) - shingle_size + 1
    shingles = mix64(rolling_hashes[concat_ranges(padded_offsets[:-1], counts)])
    offsets = counts_to_offsets(counts)
    for bag in np.split(shingles, offsets[1:-1]):
        bag.sort()
    run_starts = find_run_starts(shingles, offsets_to_group_ids(offsets))
    weights = np.diff(run_starts, append=len(shingles))
    return Multisets(
        shingles[run_starts], weights, np.searchsorted(run_starts, offsets)
    )


def compute_signatures(bags: Multisets, num_components: int) -> np.ndarray:
    """Return each bag's minimum arrival time per component, or infinity for an empty bag.

    Points are generated up to a time horizon by which nearly every bag has filled all components.
    The remaining bags are retried with twice the horizon, so the result does not depend on it.
    """
    signatures = np.full((len(bags.totals), num_components), np.inf)
    horizon = num_components * (np.log(num_components) + 3) / np.maximum(bags.totals, 1)
    roots = _build_root_processes(bags)
    while len(roots.bag):
        _update_signatures(_split_to_leaves(roots, horizon), horizon, signatures)
        roots = roots.where(np.isinf(signatures).any(axis=1)[roots.bag])
        horizon *= 2
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return a signed hash for each LSH band of each signature, salted with the band index."""
    # Single precision drops the low-order bits of a logarithm, which can differ between CPUs.
    bands = (
        signatures.astype(np.float32)
        .view(np.uint32)
        .reshape(len(signatures), num_bands, -1)
    )
    keys = np.arange(1, num_bands + 1, dtype=np.uint64) * GOLDEN_GAMMA
    for row in range(bands.shape[2]):
        keys = mix64(keys + bands[:, :, row])
    return keys.view(np.int64)


class _Processes(NamedTuple):
    """Poisson processes of ``width`` units each; the element's weight covers the first ``held``."""

    bag: np.ndarray
    held: np.ndarray
    width: np.ndarray
    seed: np.ndarray
    time: np.ndarray

    def where(self, mask: np.ndarray) -> "_Processes":
        indices = np.flatnonzero(mask)
        return _Processes(*(column[indices] for column in self))


def _concat_processes(parts: list[_Processes]) -> _Processes:
    return _Processes(*map(np.concatenate, zip(*parts)))


def _nth_random(seed: np.ndarray, n: np.ndarray | int) -> np.ndarray:
    """Return the ``n``-th value of each seed's pseudorandom sequence."""
    return mix64(seed + np.atleast_1d(n).astype(np.uint64) * GOLDEN_GAMMA)


def _exponential_waiting_time(random_bits: np.ndarray) -> np.ndarray:
    return -np.log(((random_bits >> np.uint64(12)).view(np.int64) + 0.5) * 2.0**-52)


def _build_root_processes(bags: Multisets) -> _Processes:
    """Build a process for each range 1, 2, 3-4, 5-8, ... that an element's weight reaches."""
    bag_ids = offsets_to_group_ids(bags.offsets)
    elements = bags.elements
    weights = bags.weights
    parts, range_start = [], 0
    while len(bag_ids) or not parts:
        width = np.full(len(bag_ids), max(range_start, 1))
        seed = _nth_random(elements, range_start + 1)
        parts.append(
            _Processes(
                bag_ids,
                weights - range_start,
                width,
                seed,
                _exponential_waiting_time(seed) / width,
            )
        )
        range_start += max(range_start, 1)
        remaining = np.flatnonzero(weights > range_start)
        bag_ids = bag_ids[remaining]
        elements = elements[remaining]
        weights = weights[remaining]
    return _concat_processes(parts)


def _split_to_leaves(nodes: _Processes, horizon: np.ndarray) -> _Processes:
    """Split processes into single units, pruning those beyond the element's weight or the horizon.

    A randomly chosen half inherits the range's first point. The other half restarts from that time.
    """
    leaves = []
    while len(nodes.bag):
        nodes = nodes.where((nodes.held > 0) & (nodes.time < horizon[nodes.bag]))
        leaves.append(nodes.where(nodes.width == 1))
        bag_ids, remaining_weight, width, seed, time = nodes.where(nodes.width > 1)
        half = width // 2
        lower_inherits = _nth_random(seed, 1) >= 2**63
        next_time = time + _exponential_waiting_time(_nth_random(seed, 2)) / half
        lower_time, upper_time = np.where(
            lower_inherits, [time, next_time], [next_time, time]
        )
        lower = _Processes(
            bag_ids, remaining_weight, half, _nth_random(seed, 3), lower_time
        )
        upper = _Processes(
            bag_ids, remaining_weight - half, half, _nth_random(seed, 4), upper_time
        )
        nodes = _concat_processes([lower, upper])
    return _concat_processes(leaves)


def _update_signatures(
    leaves: _Processes, horizon: np.ndarray, signatures: np.ndarray
) -> None:
    """Advance each leaf process to the horizon, updating each component's minimum in place."""
    num_components = signatures.shape[1]
    row_offset = leaves.bag * num_components
    seed = leaves.seed
    time = leaves.time
    end = horizon[leaves.bag]
    draw_index = 1
    while len(row_offset):
        num_draws = max(_POINTS_PER_STEP // len(row_offset), 1)
        random_bits = _nth_random(
            seed, np.arange(draw_index, draw_index + num_draws)[:, None]
        )
        times = np.vstack([time, _exponential_waiting_time(random_bits)]).cumsum(axis=0)
        component = (
            (random_bits & np.uint64(2**32 - 1)).view(np.int64) * num_components
        ) >> 32
        np.minimum.at(
            signatures.reshape(-1), (row_offset + component).ravel(), times[:-1].ravel()
        )
        active = np.flatnonzero(times[-1] < end)
        row_offset = row_offset[active]
        seed = seed[active]
        time = times[-1][active]
        end = end[active]
        draw_index += num_draws
