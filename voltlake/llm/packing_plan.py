"""Plans sequence packing using only the histogram of chunk lengths (Krell et al., 2021).

Lengths are rounded up to bins, and all combinations of a few bins that fill the context window are enumerated.
Non-negative least squares (NNLS) finds how often to repeat each combination to match the histogram.
The counts are rounded, and the remaining chunks are packed with best-fit decreasing. The size of
a plan depends on the context window, not on the corpus size.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

N_BINS = 256
DEPTH = 4

_TOLERANCE = 1e-9


class PackingPattern(NamedTuple):
    """The chunk lengths in a sequence, and the number of sequences that use this layout."""

    lengths: tuple[int, ...]
    repeats: int


def _combinations(total: int, depth: int, max_value: int) -> Iterator[tuple[int, ...]]:
    """Yield all non-increasing tuples of ``depth`` integers from 0 to ``max_value`` that sum to ``total``."""
    if depth == 1:
        yield (total,)
        return
    for first in range(min(total, max_value), -(-total // depth) - 1, -1):
        for rest in _combinations(total - first, depth - 1, first):
            yield first, *rest


def solve_nnls_repeats(
    combinations: np.ndarray, histogram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected combinations and their repeat counts, using the Lawson-Hanson active-set method.

    Each row of ``combinations`` lists bin indices. Bin 0 marks an empty slot and has no equation.
    """
    scale = max(histogram[1:].max(), 1)
    target = histogram / scale
    bins_by_slot = np.ascontiguousarray(combinations.T)
    active = np.zeros(0, int)
    repeats = np.zeros(0)
    bin_counts = np.zeros((0, len(target)))
    for _ in range(6 * len(target)):
        residual = target - repeats @ bin_counts
        residual[0] = 0
        gradient = sum(residual[bins] for bins in bins_by_slot)
        gradient[active] = 0
        best_index = gradient.argmax()
        if gradient[best_index] <= 1000 * _TOLERANCE:
            break
        bins = combinations[best_index]
        active = np.append(active, best_index)
        repeats = np.append(repeats, 0)
        bin_counts = np.vstack(
            [bin_counts, np.bincount(bins[bins > 0], minlength=len(target))]
        )
        while True:
            unconstrained = np.linalg.solve(
                bin_counts @ bin_counts.T + _TOLERANCE * np.eye(len(bin_counts)),
                bin_counts @ target,
            )
            if (unconstrained >= 0).all():
                repeats = unconstrained
                break
            repeats += (
                repeats[unconstrained < 0]
                / (repeats - unconstrained)[unconstrained < 0]
            ).min() * (unconstrained - repeats)
            keep_mask = (repeats > _TOLERANCE**2) | (unconstrained >= 0)
            keep_mask[np.where(unconstrained < 0, repeats, np.inf).argmin()] = False
            active = active[keep_mask]
            repeats = repeats[keep_mask]
            bin_counts = bin_counts[keep_mask]
    return combinations[active], repeats * scale


def _fill_sequences(
    remaining: Counter[int], bins: np.ndarray, bin_width: int, repeats: int
) -> Iterator[PackingPattern]:
    """Fill up to ``repeats`` sequences with the longest available chunks in ``bins``, decrementing ``remaining``."""
    while repeats:
        selected: Counter[int] = Counter()
        for max_length in (bins[bins > 0] * bin_width).tolist():
            length = next(
                (
                    n
                    for n in range(max_length, max_length - bin_width, -1)
                    if remaining[n] > selected[n]
                ),
                None,
            )
            if length is None:
                return
            selected[length] += 1
        n_sequences = min(
            repeats, *(remaining[length] // n for length, n in selected.items())
        )
        remaining.subtract({length: n * n_sequences for length, n in selected.items()})
        repeats -= n_sequences
        yield PackingPattern(tuple(selected.elements()), n_sequences)


def _best_fit(
    patterns: list[PackingPattern], remaining: Counter[int], window: int
) -> list[PackingPattern]:
    by_capacity: dict[int, list[PackingPattern]] = defaultdict(list)
    for pattern in patterns:
        by_capacity[window - sum(pattern.lengths)].append(pattern)
    for length, n_chunks in sorted(remaining.items(), reverse=True):
        while n_chunks:
            capacity = min(
                (
                    capacity
                    for capacity, candidates in by_capacity.items()
                    if candidates and capacity >= length
                ),
                default=window,
            )
            lengths, repeats = (
                by_capacity[capacity].pop()
                if capacity < window
                else PackingPattern((), n_chunks)
            )
            chunks_per_sequence = min(capacity // length, n_chunks)
            n_filled = min(repeats, n_chunks // chunks_per_sequence)
            by_capacity[capacity - chunks_per_sequence * length].append(
                PackingPattern(lengths + (length,) * chunks_per_sequence, n_filled)
            )
            if lengths and n_filled < repeats:
                by_capacity[capacity].append(
                    PackingPattern(lengths, repeats - n_filled)
                )
            n_chunks -= chunks_per_sequence * n_filled
    return [
        pattern for capacity in sorted(by_capacity) for pattern in by_capacity[capacity]
    ]


def plan_packing(
    counts: Mapping[int, int], window: int, n_bins: int = N_BINS, depth: int = DEPTH
) -> list[PackingPattern]:
    """Return patterns that fit in ``window`` and together hold exactly ``counts[length]`` chunks of each length."""
    if not all(0 < length <= window for length in counts):
        raise ValueError(f"pieces must have 1 to {window} tokens")
    bin_width = -(-window // n_bins)
    n_bins = window // bin_width
    histogram = np.zeros(n_bins + 2)
    for length, n_chunks in counts.items():
        histogram[-(-length // bin_width)] += n_chunks
    # Chunks in or beyond the last bin fill a sequence on their own, so the best-fit pass handles them.
    combinations = np.fromiter(
        _combinations(n_bins, depth, n_bins - 1), np.dtype((np.intp, depth))
    )
    remaining, patterns = Counter(counts), []
    if len(combinations):
        selected, repeats = solve_nnls_repeats(combinations, histogram[:n_bins])
        for i in np.argsort(-repeats, kind="stable"):
            patterns += _fill_sequences(
                remaining, selected[i], bin_width, round(repeats[i])
            )
    return _best_fit(patterns, remaining, window)
