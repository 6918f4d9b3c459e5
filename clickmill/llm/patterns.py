"""Sequence packing from a length histogram by non-negative least squares (Krell et al., 2021).

Enumerates patterns of up to three lengths that fill a sequence exactly, fits their repeat counts to
the histogram and rounds them, then packs the remainder with best-fit decreasing. Runtime and plan
size depend only on the sequence capacity, not on the number of pieces.
"""

from __future__ import annotations

import bisect
from collections import Counter, defaultdict

import numpy as np

MAX_PACKING_DEPTH = 3
PRICING_PASSES = 30
GRADIENT_STEPS = 150

# The piece lengths in a sequence, run-length encoded as (length, count) pairs.
Pattern = tuple[tuple[int, int], ...]


def plan(histogram: np.ndarray) -> list[tuple[Pattern, int]]:
    """Return patterns and counts that pack exactly ``histogram[n]`` pieces of each length n >= 1.

    The sequence capacity is the histogram's last index.
    """
    remaining = histogram.astype(np.int64)
    patterns = enumerate_full_patterns(remaining > 0)
    repeats = fit_pattern_counts(patterns, remaining)
    rounded = []
    for i in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats >= 0.5)]:
        pattern = tuple(
            Counter(length for length in patterns[i].tolist() if length).items()
        )
        count = min(
            round(repeats[i]),
            *(int(remaining[length]) // run for length, run in pattern),
        )
        for length, run in pattern:
            remaining[length] -= count * run
        if count:
            rounded.append((pattern, count))
    return rounded + best_fit_decreasing(remaining)


def enumerate_full_patterns(is_present: np.ndarray) -> np.ndarray:
    """Return all descending triples of observed lengths that sum to the capacity; 0 is padding."""
    capacity = len(is_present) - 1
    usable = np.append(True, is_present[1:])
    patterns = [np.zeros((0, MAX_PACKING_DEPTH), np.int32)]
    for longest in np.flatnonzero(usable):
        remaining = capacity - longest
        middle = np.arange((remaining + 1) // 2, min(longest, remaining) + 1)
        middle = middle[usable[middle] & usable[remaining - middle]]
        lengths = np.broadcast_arrays(longest, middle, remaining - middle)
        patterns.append(np.stack(lengths, axis=1, dtype=np.int32))
    return np.concatenate(patterns)


def fit_pattern_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit non-negative pattern counts that minimise the squared error against the histogram.

    Errors are weighted by length, since short leftover pieces are easy to pack. For each length,
    a pricing pass adds the pattern with the steepest descent to the active set, then takes
    accelerated projected gradient steps on that set. This keeps the solution sparse.
    """
    weights = np.linspace(0, 1, len(histogram))
    repeats = np.zeros(len(patterns))
    columns = np.ascontiguousarray(patterns.T)
    starts = np.unique(columns[0], return_index=True)[1]
    group_bounds = list(zip(starts, [*starts[1:], len(patterns)]))

    def residual(lengths: np.ndarray, counts: np.ndarray) -> np.ndarray:
        packed = np.bincount(
            lengths.ravel(), np.tile(counts, MAX_PACKING_DEPTH), len(histogram)
        )
        return weights * (histogram - packed)

    for _ in range(PRICING_PASSES if group_bounds else 0):
        active = np.flatnonzero(repeats)
        descents = (
            residual(columns[:, active], repeats[active]).take(columns).sum(axis=0)
        )
        entering = [start + descents[start:end].argmax() for start, end in group_bounds]
        active = np.union1d(active, entering)
        lengths = columns[:, active].astype(np.intp)
        curvatures = (weights * np.bincount(lengths.ravel(), minlength=len(weights)))[
            lengths
        ].sum(axis=0)
        counts = lookahead = repeats[active]
        for step in range(GRADIENT_STEPS):
            updated = np.maximum(
                lookahead
                + residual(lengths, lookahead)[lengths].sum(axis=0) / curvatures,
                0,
            )
            counts, lookahead = updated, updated + step / (step + 3) * (
                updated - counts
            )
        repeats[active] = counts
    return repeats


def best_fit_decreasing(histogram: np.ndarray) -> list[tuple[Pattern, int]]:
    """Pack with best-fit decreasing, batching equal-length pieces and identical sequences."""
    capacity = len(histogram) - 1
    groups_by_space = defaultdict(list)
    free_spaces = []

    def add_group(space: int, pattern: Pattern, count: int) -> None:
        if count:
            groups_by_space[space].append((pattern, count))
            bisect.insort(free_spaces, space)

    for length in range(capacity, 0, -1):
        remaining = int(histogram[length])
        while remaining:
            index = bisect.bisect_left(free_spaces, length)
            space = free_spaces.pop(index) if index < len(free_spaces) else capacity
            pattern, count = (
                groups_by_space[space].pop() if space < capacity else ((), remaining)
            )
            run = min(space // length, remaining)
            filled = min(count, remaining // run)
            add_group(space - run * length, (*pattern, (length, run)), filled)
            add_group(space, pattern, count - filled if pattern else 0)
            remaining -= filled * run
    return [group for groups in groups_by_space.values() for group in groups]
