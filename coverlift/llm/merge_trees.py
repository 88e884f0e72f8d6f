"""Byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Each word's tree has one leaf per symbol, storing the rank and position of the pair that starts there. Each
internal node stores the minimum of its children, so the root is the leftmost pair with the lowest rank. A
merge updates three leaves and propagates each change to the root, repeating until no mergeable pair remains.
A word of n bytes therefore takes O(n log n) time.

Words of similar length are batched, with their trees stored in one array, so that NumPy can vectorise the
updates. When there are too few words to batch, they are merged one at a time.

Very long words are merged in segments to keep the trees small, and the segment boundaries are then repaired.
The result is exact: a token sequence is the encoding of its text if every adjacent pair is the encoding of its
own text, because the first merge across a token boundary would also occur for those two tokens in isolation.
"""

from array import array
from collections.abc import Mapping, Sequence
from functools import lru_cache

import numpy as np

from coverlift.llm.words import expand_counts, find_sorted

# Marks a symbol that was merged into its left neighbour. Also used as padding after the end of a word.
TOMBSTONE = -1
MIN_WORDS_IN_STEP = 32
# Maximum segment length. A full segment plus its trailing sentinel leaf fills a tree exactly.
STRETCH = (1 << 10) - 1
_LEAVES_PER_BATCH = 1 << 18
_BOUNDARY_CACHE_SIZE = 1 << 10
_POSITION_BITS = 32


class MergeTable:
    """Lookup table from token id pairs to merge ranks. ``products`` holds the merged token id for each rank."""

    def __init__(self, pairs: Sequence[Sequence[str]], ids: Mapping[str, int]):
        self.products = np.array([ids[left + right] for left, right in pairs], np.int64)
        self.no_rank = len(pairs)
        self.rank_of = {
            (ids[left], ids[right]): rank for rank, (left, right) in enumerate(pairs)
        }
        keys = np.array([left << 32 | right for left, right in self.rank_of], np.int64)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._ranks = np.append(
            np.array(list(self.rank_of.values()), np.int64)[order], self.no_rank
        )

    def ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        return self._ranks[find_sorted(self._keys, left_ids << 32 | right_ids)]


def _plant(symbols: np.ndarray, merges: MergeTable) -> np.ndarray:
    """Build one segment tree per row of symbols, in a flat array. Node n of a tree has children 2n and 2n + 1."""
    flat, width = symbols.ravel(), symbols.shape[1]
    trees = np.full((len(symbols), 2 * width), merges.no_rank << _POSITION_BITS)
    pairs = np.flatnonzero((flat[:-1] != TOMBSTONE) & (flat[1:] != TOMBSTONE))
    trees[pairs // width, width + pairs % width] = (
        merges.ranks(flat[pairs], flat[pairs + 1]) << _POSITION_BITS | pairs
    )
    while width > 1:
        children = trees[:, width : 2 * width]
        trees[:, width // 2 : width] = np.minimum(children[:, 0::2], children[:, 1::2])
        width //= 2
    return trees.ravel()


def _merge_vectorised(symbols: np.ndarray, merges: MergeTable) -> None:
    """Merge all rows in place. The width must be a power of two, and each row must end with `TOMBSTONE`."""
    nodes = _plant(symbols, merges)
    flat = symbols.ravel()
    width = symbols.shape[1]
    prev_pos = np.arange(len(flat)) - 1
    next_pos = np.arange(len(flat)) + 1

    def update(positions: np.ndarray, ranks: np.ndarray | int) -> None:
        tree_offsets = (positions & -width) << 1
        node = positions & (width - 1) | width
        nodes[index := tree_offsets | node] = minimum = (
            ranks << _POSITION_BITS | positions
        )
        for _ in range(width.bit_length() - 1):
            minimum = np.minimum(minimum, nodes[index ^ 1])
            node = node >> 1
            nodes[index := tree_offsets | node] = minimum

    roots = np.arange(1, len(nodes), 2 * width)
    while len(roots := roots[nodes[roots] >> _POSITION_BITS != merges.no_rank]):
        ranks, lefts = np.divmod(nodes[roots], 1 << _POSITION_BITS)
        rights = next_pos[lefts]
        successors = next_pos[lefts] = next_pos[rights]
        flat[lefts], flat[rights], prev_pos[successors] = (
            merges.products[ranks],
            TOMBSTONE,
            lefts,
        )
        update(rights, merges.no_rank)
        update(lefts, merges.ranks(flat[lefts], flat[successors]))
        lefts = lefts[lefts & (width - 1) > 0]
        update(prev_pos[lefts], merges.ranks(flat[prev_pos[lefts]], flat[lefts]))


def _merge_single_row(symbols: np.ndarray, merges: MergeTable) -> None:
    """Scalar version of `_merge_vectorised` for a single row, where NumPy has nothing to vectorise."""
    nodes = memoryview(_plant(symbols, merges))
    flat = memoryview(symbols.ravel())
    width = symbols.shape[1]
    prev_pos = array("i", range(-1, width))
    next_pos = array("i", range(1, width + 1))

    def update(position: int) -> None:
        rank = merges.rank_of.get(
            (flat[position], flat[next_pos[position]]), merges.no_rank
        )
        node = width + position
        minimum = rank << _POSITION_BITS | position
        while node and nodes[node] != minimum:
            nodes[node] = minimum
            node, minimum = node >> 1, min(minimum, nodes[node ^ 1])

    while nodes[1] >> _POSITION_BITS != merges.no_rank:
        rank, left = divmod(nodes[1], 1 << _POSITION_BITS)
        right = next_pos[left]
        next_pos[left] = next_pos[right]
        flat[left], flat[right], prev_pos[next_pos[left]] = (
            int(merges.products[rank]),
            TOMBSTONE,
            left,
        )
        update(right)
        update(left)
        if left:
            update(prev_pos[left])


def _merge_segments(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, merges: MergeTable
) -> None:
    """Merge each segment independently, in place."""
    widths = 1 << np.frexp(lengths)[1].astype(np.int64)
    for width in np.unique(widths[lengths > 1]).tolist():
        bucket = np.flatnonzero(widths == width)
        batch_size = _LEAVES_PER_BATCH // width
        merge_fn = _merge_vectorised
        if min(len(bucket), batch_size) < MIN_WORDS_IN_STEP:
            batch_size, merge_fn = 1, _merge_single_row
        for batch_start in range(0, len(bucket), batch_size):
            batch = bucket[batch_start : batch_start + batch_size]
            rows, columns = expand_counts(lengths[batch])
            padded = np.full((len(batch), width), TOMBSTONE)
            positions = starts[batch][rows] + columns
            padded[rows, columns] = symbols[positions]
            merge_fn(padded, merges)
            symbols[positions] = padded[rows, columns]


def _repair_boundaries(
    word: np.ndarray, tokens: np.ndarray, merges: MergeTable
) -> None:
    """Correct the per-segment ``tokens`` in place, left to right, so that they encode the whole ``word``.

    A window around each boundary is re-merged, and widened until its outermost tokens are unchanged. In a
    repetitive word it can cover the whole next segment, but the same windows then recur and hit the cache.
    """

    @lru_cache(_BOUNDARY_CACHE_SIZE)
    def merge_window(window_bytes: bytes) -> np.ndarray:
        symbols = np.frombuffer(window_bytes, word.dtype)
        padded = np.full((1, 1 << len(symbols).bit_length()), TOMBSTONE)
        padded[0, : len(symbols)] = symbols
        _merge_single_row(padded, merges)
        return padded[0, : len(symbols)].astype(word.dtype)

    def find_token_start(position: int, step: int, limit: int) -> int:
        while position != limit and tokens[position] == TOMBSTONE:
            position += step
        return position

    for boundary in range(STRETCH, len(word), STRETCH):
        end = min(boundary + STRETCH, len(word))
        radius = 6
        while True:
            low = find_token_start(max(boundary - radius, 0), -1, 0)
            high = find_token_start(min(boundary + radius, end), 1, end)
            last = find_token_start(high - 1, -1, 0)
            repaired = merge_window(word[low:high].tobytes())
            if (low == 0 or repaired[0] == tokens[low]) and (
                high == end or repaired[last - low] == tokens[last]
            ):
                break
            radius *= 2
        tokens[low:high] = repaired


def apply_merges(
    symbols: np.ndarray, offsets: np.ndarray, merges: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges within each word delimited by ``offsets``, and return the tokens and their offsets."""
    tokens, lengths = symbols.copy(), np.diff(offsets)
    word_indices, segment_indices = expand_counts(-(-lengths // STRETCH))
    starts = offsets[word_indices] + segment_indices * STRETCH
    _merge_segments(
        tokens, starts, np.minimum(offsets[word_indices + 1] - starts, STRETCH), merges
    )
    for word_index in np.flatnonzero(lengths > STRETCH):
        word_slice = slice(offsets[word_index], offsets[word_index + 1])
        _repair_boundaries(symbols[word_slice], tokens[word_slice], merges)
    token_positions = np.flatnonzero(tokens != TOMBSTONE)
    return tokens[token_positions], np.searchsorted(token_positions, offsets)
