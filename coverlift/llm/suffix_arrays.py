"""Depth-limited suffix array construction and longest common prefix (LCP) computation."""

import numpy as np


def sort_rows_with_lcp(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lexicographic sort order of a matrix's rows and each sorted row's LCP length with the previous row."""
    rows = np.ascontiguousarray(rows)
    order = np.argsort(rows.view(f"S{rows.shape[1] * rows.itemsize}").ravel())
    matches_previous = rows[order[1:]] == rows[order[:-1]]
    return order, np.concatenate(
        [[0], np.logical_and.accumulate(matches_previous, axis=1).sum(axis=1)]
    )


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort all suffixes of a token stream by their first ``depth`` tokens using prefix doubling.

    Returns the suffix start positions in sorted order and a mask of the suffixes that start a new interval,
    meaning that they share fewer than ``depth`` leading tokens with the previous suffix.
    """
    keys, prefix_length = tokens, 1
    while True:
        order = np.argsort(keys)
        is_interval_start = np.ones(len(order), bool)
        is_interval_start[1:] = np.diff(keys[order]) != 0
        if prefix_length >= depth:
            return order, is_interval_start
        ranks = np.empty(len(order), np.int64)
        ranks[order] = np.cumsum(is_interval_start)
        step = min(prefix_length, depth - prefix_length)
        keys = ranks << 32
        prefix_length = prefix_length + step
        keys[:-step] |= ranks[step:]
