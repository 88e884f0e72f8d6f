"""Choose sequence packing patterns and their repeat counts from a length histogram alone.

Implements non-negative least-squares histogram packing (Krell et al., "Efficient sequence packing
without cross-contamination", 2021). The problem size depends on the sequence length, not the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np

MAX_DEPTH = 4
PATTERNS_PER_DEPTH = 40_000
SOLVER_STEPS = 300


class PackingPattern(NamedTuple):
    """A sequence layout used ``repeats`` times. ``contents`` holds its (length, piece count) pairs."""

    contents: tuple[tuple[int, int], ...]
    repeats: int


def enumerate_full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return zero-padded rows of up to `MAX_DEPTH` observed lengths that fill a sequence exactly.

    Pairs are enumerated exhaustively. There are hundreds of millions of deeper patterns, so those are
    sampled with a fixed seed, with each length weighted by its share of the histogram.
    """
    capacity = len(histogram) - 1
    lengths = np.flatnonzero(histogram)
    piece_probs = histogram[lengths] / histogram.sum()
    token_probs = piece_probs * lengths / (piece_probs @ lengths)
    rng = np.random.default_rng(0)
    candidates_by_depth = [np.pad(lengths[:, None], ((0, 0), (0, MAX_DEPTH - 2)))]
    for n_extra in range(1, MAX_DEPTH - 1):
        candidates = np.zeros((PATTERNS_PER_DEPTH, MAX_DEPTH - 1), np.int64)
        candidates[:, 0] = rng.choice(lengths, PATTERNS_PER_DEPTH, p=token_probs)
        candidates[:, 1 : 1 + n_extra] = rng.choice(
            lengths, (PATTERNS_PER_DEPTH, n_extra), p=piece_probs
        )
        candidates_by_depth.append(candidates)
    candidates = np.concatenate(candidates_by_depth)
    remainder = capacity - candidates.sum(axis=1)
    patterns = np.column_stack([candidates, remainder])[
        (remainder == 0) | np.isin(remainder, lengths)
    ]
    return -np.unique(np.sort(-patterns, axis=1), axis=0)


def fit_repeat_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit the patterns' repeat counts to the histogram by non-negative least squares.

    Residuals are weighted by length, since short leftover pieces fit anywhere.
    The solver is accelerated projected gradient descent with a safe step size for each pattern.
    """
    weights = np.arange(len(histogram)) ** 2.0 / np.maximum(histogram, 1)
    columns = np.ascontiguousarray(patterns.T)

    def gradient(repeats, target):
        piece_counts = sum(
            np.bincount(column, repeats, len(histogram)) for column in columns
        )
        return (weights * (piece_counts - target))[columns].sum(axis=0)

    step_sizes = 1 / gradient(np.ones(len(patterns)), 0)
    repeats = lookahead = np.zeros(len(patterns))
    for step in range(SOLVER_STEPS):
        previous, repeats = repeats, np.maximum(
            lookahead - step_sizes * gradient(lookahead, histogram), 0
        )
        lookahead = repeats + step / (step + 3) * (repeats - previous)
    return repeats


def round_repeat_counts(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[list[PackingPattern], list[int]]:
    """Round repeat counts without exceeding the available pieces. Return the patterns and the residual histogram."""
    remaining = histogram.tolist()
    rounded = []
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats > 0.5)]:
        contents = tuple(Counter(filter(None, patterns[index].tolist())).items())
        count = min(
            round(repeats[index]),
            *(remaining[length] // n_pieces for length, n_pieces in contents),
        )
        if count:
            rounded.append(PackingPattern(contents, count))
            for length, n_pieces in contents:
                remaining[length] -= count * n_pieces
    return rounded, remaining


def pack_best_fit_decreasing(histogram: list[int]) -> list[PackingPattern]:
    """Run best-fit decreasing bin packing, updating identical sequences in bulk rather than one at a time."""
    capacity = len(histogram) - 1
    bins = [(capacity, PackingPattern((), sum(histogram)))]
    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            free_space, (contents, repeats) = bins.pop(bisect_left(bins, (length,)))
            n_pieces = min(free_space // length, remaining)
            n_filled = min(repeats, remaining // n_pieces)
            insort(
                bins,
                (
                    free_space - n_pieces * length,
                    PackingPattern((*contents, (length, n_pieces)), n_filled),
                ),
            )
            if n_filled < repeats:
                insort(bins, (free_space, PackingPattern(contents, repeats - n_filled)))
            remaining -= n_filled * n_pieces
    return [pattern for _, pattern in bins if pattern.contents]


def build_packing_plan(histogram: np.ndarray) -> list[PackingPattern]:
    """Return patterns holding exactly ``histogram[n]`` pieces of length n. The histogram's last index is the capacity."""
    if not histogram.any():
        return []
    patterns = enumerate_full_patterns(histogram)
    fitted, remaining = round_repeat_counts(
        patterns, fit_repeat_counts(patterns, histogram), histogram
    )
    return fitted + pack_best_fit_decreasing(remaining)
