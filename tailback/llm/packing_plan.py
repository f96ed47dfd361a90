"""Plan sequence packing from a histogram of chunk lengths (Krell et al., 2021).

A strategy is a combination of up to three lengths that fills a window exactly. Non-negative least
squares finds the repeat count of each strategy that best fits the histogram. Counts are rounded and
the remaining chunks are packed greedily. The cost depends on the window size, not the corpus size.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np

# The solver's matrices grow quadratically with the window size.
MAX_WINDOW = 4096

Strategy = tuple[int, ...]


def plan_packing(histogram: np.ndarray) -> Counter[Strategy]:
    """Return the number of sequences to build per strategy, using every chunk exactly once.

    ``histogram[n]`` is the number of chunks of length ``n``, and the last index is the window size.
    """
    window = len(histogram) - 1
    strategies = find_exact_fit_strategies(histogram)
    repeats = solve_strategy_counts(strategies, histogram)
    plan: Counter[Strategy] = Counter()
    remaining = histogram.copy()
    # Allocate the integer parts first, so that rounding up only uses unassigned chunks.
    for target_counts in (np.floor(repeats), np.rint(repeats) - np.floor(repeats)):
        for index in np.flatnonzero(target_counts):
            lengths = strategies[index][strategies[index] > 0]
            unique_lengths, per_sequence = np.unique(lengths, return_counts=True)
            if count := int(
                min(
                    target_counts[index],
                    (remaining[unique_lengths] // per_sequence).min(),
                )
            ):
                plan[tuple(lengths.tolist())] += count
                remaining[unique_lengths] -= count * per_sequence
    for strategy, count in _pack_greedily(remaining, window):
        plan[strategy] += count
    return plan


def find_exact_fit_strategies(histogram: np.ndarray) -> np.ndarray:
    """Return descending triples of observed lengths summing to the window size; 0 means no chunk."""
    window = len(histogram) - 1
    is_present = histogram > 0
    is_present[0] = True
    lengths = np.flatnonzero(is_present)
    middle, short = np.meshgrid(
        lengths[2 * lengths <= window], lengths[3 * lengths <= window]
    )
    long = window - middle - short
    is_valid = (long >= middle) & (middle >= short) & is_present[long]
    return np.stack([long[is_valid], middle[is_valid], short[is_valid]], axis=1)


def solve_strategy_counts(strategies: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Return non-negative repeat counts that minimise the squared error against the histogram.

    Uses the Lawson-Hanson active-set method, which keeps the solution sparse enough to round.
    Multiple strategies enter the active set per iteration as long as that reduces the error.
    """
    target = histogram.astype(float)
    active = np.zeros(0, dtype=np.int64)
    solution = np.zeros(0)
    residual = target.copy()
    # A difference of 0.01 chunks cannot change the rounded plan.
    tolerance = max(0.01, 1e-8 * target.max())
    one_at_a_time = False
    while len(strategies):
        gains = residual[strategies].sum(axis=1)
        gains[active] = 0
        if gains.max() <= tolerance:
            break
        entering = _select_disjoint_strategies(strategies, gains, tolerance)[
            : 1 if one_at_a_time else None
        ]
        active = np.concatenate([active, entering])
        usage = _build_usage_matrix(strategies[active], len(target))
        solution = _solve_feasible_least_squares(
            usage, target, np.pad(solution, (0, len(entering)))
        )
        prev_residual = residual
        residual = target - usage @ solution
        active = active[solution > 0]
        solution = solution[solution > 0]
        stalled = (
            prev_residual @ prev_residual - residual @ residual <= 1e-3 * tolerance**2
        )
        if stalled and one_at_a_time:
            break
        one_at_a_time = stalled
    repeats = np.zeros(len(strategies))
    repeats[active] = solution
    return repeats


def _select_disjoint_strategies(
    strategies: np.ndarray, gains: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return the indices of high-gain strategies that share no length, by descending gain."""
    candidates = np.flatnonzero(gains > max(tolerance, 0.25 * gains.max()))
    candidates = candidates[np.argsort(-gains[candidates], kind="stable")]
    used_lengths: set[int] = set()
    selected = []
    for index, lengths in zip(
        candidates.tolist(), zip(*strategies[candidates].T.tolist())
    ):
        if used_lengths.isdisjoint(lengths):
            used_lengths.update(filter(None, lengths))
            selected.append(index)
    return np.array(selected)


def _build_usage_matrix(strategies: np.ndarray, n_lengths: int) -> np.ndarray:
    """Build a matrix of chunk counts by length (rows) and strategy (columns)."""
    usage = np.zeros((n_lengths, len(strategies)))
    np.add.at(usage, (strategies, np.arange(len(strategies))[:, None]), 1)
    usage[0] = 0
    return usage


def _solve_feasible_least_squares(
    usage: np.ndarray, target: np.ndarray, solution: np.ndarray
) -> np.ndarray:
    """Step towards the least-squares optimum, fixing each variable that reaches its bound of 0.

    A small ridge penalty around the current solution makes the optimum unique when strategies are
    linearly dependent. Fixing a variable is a rank-one downdate of the inverse, avoiding a re-solve.
    """
    inverse = np.linalg.inv(usage.T @ usage + 1e-6 * np.eye(len(solution)))
    optimum = solution + inverse @ (usage.T @ (target - usage @ solution))
    is_free = np.ones(len(solution), dtype=bool)
    downdates, n_fixed = np.empty_like(inverse), 0
    while len(blocking := np.flatnonzero(is_free & (optimum < 0))):
        step_sizes = solution[blocking] / (solution[blocking] - optimum[blocking])
        pivot = blocking[step_sizes.argmin()]
        solution = np.maximum(solution + step_sizes.min() * (optimum - solution), 0)
        row = inverse[pivot] - downdates[:n_fixed, pivot] @ downdates[:n_fixed]
        optimum = optimum - row * (optimum[pivot] / row[pivot])
        downdates[n_fixed], is_free[pivot] = row / np.sqrt(row[pivot]), False
        n_fixed += 1
    return np.where(is_free, optimum, 0)


def _pack_greedily(
    remaining: np.ndarray, window: int
) -> Iterator[tuple[Strategy, int]]:
    """Fill windows longest chunk first, repeating each strategy while enough chunks remain."""
    while remaining.any():
        per_sequence = np.zeros_like(remaining)
        capacity = window
        while len(
            candidates := np.flatnonzero((remaining - per_sequence)[: capacity + 1])
        ):
            length = candidates[-1]
            per_sequence[length] = min(remaining[length], capacity // length)
            capacity -= per_sequence[length] * length
        used_lengths = np.flatnonzero(per_sequence)[::-1]
        count = int((remaining[used_lengths] // per_sequence[used_lengths]).min())
        remaining = remaining - count * per_sequence
        yield tuple(np.repeat(used_lengths, per_sequence[used_lengths]).tolist()), count
