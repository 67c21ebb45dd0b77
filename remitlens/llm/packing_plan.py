"""Build a sequence packing plan from a histogram of chunk lengths.

Patterns of up to three lengths that fill a sequence exactly are enumerated, and non-negative least squares finds
the repeat counts that best reproduce the histogram (Krell et al., 2021). The counts are rounded, and the
remaining chunks are packed with best-fit decreasing. Time and memory depend on the sequence capacity, not on
the number of chunks.
"""

import math
from bisect import bisect_left, insort

import numpy as np

# The chunk lengths in a sequence, and the number of sequences that use this combination.
Pattern = tuple[tuple[int, ...], int]

_PRICING_ROUNDS = 12
_GRADIENT_STEPS = 150


def plan_sequences(histogram: np.ndarray) -> list[Pattern]:
    """Return patterns that pack exactly ``histogram[n]`` chunks of each length ``n``.

    Lengths range from 1 to the sequence capacity, which is the last index of ``histogram``.
    """
    patterns = enumerate_patterns(histogram)
    fitted, residual = round_repeats(
        patterns, fit_repeats(patterns, histogram), histogram
    )
    return fitted + pack_residuals(residual)


def enumerate_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all exact-fit combinations of up to three observed lengths, as descending, zero-padded columns."""
    capacity = len(histogram) - 1
    is_present = histogram > 0
    is_present[0] = True
    patterns = []
    for shortest in np.flatnonzero(is_present[: capacity // 3 + 1]):
        middle = np.arange(shortest, (capacity - shortest) // 2 + 1)
        candidates = np.stack(
            [capacity - shortest - middle, middle, np.full_like(middle, shortest)]
        )
        patterns.append(
            candidates[:, is_present[candidates].all(axis=0)].astype(np.int32)
        )
    return np.concatenate(patterns, axis=1)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit non-negative repeat counts for ``patterns`` that minimize the weighted squared error to the histogram.

    Residuals are weighted by chunk length, since short chunks are easy to pack afterwards. Only a working set
    of patterns is optimized at a time, which keeps the solution sparse enough to round: each pricing round adds
    the pattern with the steepest descent for each leading length.
    """
    weights = (np.arange(len(histogram)) / len(histogram)) ** 2
    repeats = np.zeros(patterns.shape[1])
    for _ in range(_PRICING_ROUNDS):
        working_set = np.flatnonzero(repeats)
        residual = histogram - _count_used_chunks(
            patterns[:, working_set], repeats[working_set], len(histogram)
        )
        slope = (weights * residual)[patterns].sum(axis=0)
        max_slope = np.full(len(histogram), 1e-9)
        np.maximum.at(max_slope, patterns[0], slope)
        candidates = np.flatnonzero(slope == max_slope[patterns[0]])
        working_set = np.union1d(
            working_set,
            candidates[np.unique(patterns[0, candidates], return_index=True)[1]],
        )
        repeats[working_set] = _solve_least_squares(
            patterns[:, working_set].astype(np.intp),
            repeats[working_set],
            histogram,
            weights,
        )
    return repeats


def round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[list[Pattern], np.ndarray]:
    """Round repeat counts without exceeding the available chunks, and return the plan and residual histogram.

    All counts are rounded down first. Those with the largest fractional parts are then rounded up while chunks remain.
    """
    remaining, pattern_counts = histogram.tolist(), {}
    selected = np.flatnonzero(repeats >= 0.5)
    fractions, integer_parts = np.modf(repeats[selected])
    rounded_up = [
        (selected[i], 1)
        for i in np.argsort(-fractions, kind="stable")
        if fractions[i] >= 0.5
    ]
    for pattern_index, target_count in [*zip(selected, integer_parts), *rounded_up]:
        lengths = tuple(
            length for length in patterns[:, pattern_index].tolist() if length
        )
        if count := min(
            int(target_count),
            *(remaining[length] // lengths.count(length) for length in lengths),
        ):
            pattern_counts[lengths] = pattern_counts.get(lengths, 0) + count
            for length in lengths:
                remaining[length] -= count
    return list(pattern_counts.items()), np.array(remaining)


def pack_residuals(histogram: np.ndarray) -> list[Pattern]:
    """Pack a histogram using best-fit decreasing, filling all sequences with the same contents at once."""
    capacity = len(histogram) - 1
    # (free space, contents, sequence count), sorted by free space. Start with one empty sequence per chunk.
    groups = [(capacity, (), int(histogram.sum()))]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            free_space, contents, count = groups.pop(bisect_left(groups, (length,)))
            per_sequence = min(free_space // length, remaining)
            num_filled = min(count, remaining // per_sequence)
            insort(
                groups,
                (
                    free_space - per_sequence * length,
                    contents + (length,) * per_sequence,
                    num_filled,
                ),
            )
            if num_filled < count:
                insort(groups, (free_space, contents, count - num_filled))
            remaining -= per_sequence * num_filled
    return [(contents, count) for _, contents, count in groups if contents]


def _count_used_chunks(
    patterns: np.ndarray, repeats: np.ndarray, num_lengths: int
) -> np.ndarray:
    return sum(np.bincount(row, repeats, num_lengths) for row in patterns)


def _solve_least_squares(
    patterns: np.ndarray,
    initial: np.ndarray,
    histogram: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Run accelerated projected gradient descent, with step sizes from the row sums of the normal matrix."""
    curvature = (
        weights * _count_used_chunks(patterns, np.ones(len(initial)), len(histogram))
    )[patterns].sum(axis=0)
    repeats = initial
    lookahead = initial
    momentum = 1.0
    for _ in range(_GRADIENT_STEPS):
        slope = (
            weights
            * (histogram - _count_used_chunks(patterns, lookahead, len(histogram)))
        )[patterns].sum(axis=0)
        next_repeats = np.maximum(lookahead + slope / curvature, 0)
        next_momentum = (1 + math.sqrt(1 + 4 * momentum**2)) / 2
        lookahead = next_repeats + (momentum - 1) / next_momentum * (
            next_repeats - repeats
        )
        repeats, momentum = next_repeats, next_momentum
    return repeats
