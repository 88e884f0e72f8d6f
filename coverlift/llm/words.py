"""Vectorized tokenization and 64-bit hashing for a batch of texts, with no per-word Python objects."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_SPANS_PER_CHUNK = 1 << 18
_BYTES_PER_CHUNK = 1 << 20


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs (i, j) with 0 <= j < counts[i], in order."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(counts) - counts)[group_ids],
    )


def find_sorted(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in the sorted ``table``, or -1 if it is absent."""
    if not len(table):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return np.where(table[indices] == values, indices, -1)


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by at least one [start, end) range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[0::2], boundaries[1::2]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash non-empty byte ranges of any length, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    hashes = np.empty(len(starts), np.uint64)
    for chunk_start in range(0, len(starts), _SPANS_PER_CHUNK):
        chunk = slice(chunk_start, chunk_start + _SPANS_PER_CHUNK)
        span_ids, lane_ids = expand_counts((ends[chunk] - starts[chunk] + 7) >> 3)
        offsets = starts[chunk][span_ids] + 8 * lane_ids
        remaining = (ends[chunk][span_ids] - offsets).astype(np.uint64)
        lanes = uint64_view[offsets] << (64 - 8 * np.minimum(remaining, 8))
        hashes[chunk] = np.add.reduceat(
            mix64(lanes + remaining * GOLDEN_RATIO_64), np.flatnonzero(lane_ids == 0)
        )
    return hashes


def byte_histograms(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a 256-bin byte histogram for each segment delimited by the ascending ``offsets``."""
    counts = np.zeros(256 * (len(offsets) - 1), np.int64)
    for start in range(offsets[0], offsets[-1], _BYTES_PER_CHUNK):
        chunk_offsets = np.clip(offsets, start, start + _BYTES_PER_CHUNK)
        bins = (
            np.repeat(np.arange(0, len(counts), 256), np.diff(chunk_offsets))
            + data[start : chunk_offsets[-1]]
        )
        counts += np.bincount(bins, minlength=len(counts))
    return counts.reshape(-1, 256)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with words indexed consecutively across the batch.

    Attributes:
        data: The UTF-8 bytes of all texts, each followed by a line feed.
        offsets: The start offset of each text in ``data``, followed by the end offset of the last.
        starts, ends: The byte range of each word.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def bounds(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.offsets)

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def texts(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def strings(self) -> pa.Array:
        offsets = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        ).astype(np.int32)
        words_and_gaps = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self.data)
        )
        return words_and_gaps.take(np.arange(0, 2 * len(self), 2))

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the hash of each ``width``-word shingle within a single text."""
        n_windows = max(len(self) - width + 1, 0)
        hashes = np.zeros(n_windows, np.uint64)
        for offset in range(width):
            hashes *= GOLDEN_RATIO_64
            hashes += self.hashes[offset : offset + n_windows]
        start_indices = np.flatnonzero(
            self.texts[:n_windows] == self.texts[width - 1 :]
        )
        return start_indices, mix64(hashes[start_indices])


def not_white_space(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def letter_or_digit(data: np.ndarray) -> np.ndarray:
    """Return a mask of lowercase ASCII letters, digits and all non-ASCII bytes."""
    return (data >= 0x80) | (data - ord("a") < 26) | (data - ord("0") < 10)


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of ``texts`` and the offsets that delimit them. Texts must be non-null."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Hash each text. Texts must be non-null and non-empty."""
    data, offsets = to_utf8_buffer(texts)
    return hash_spans(data, offsets[:-1], offsets[1:])


def split_words(
    texts: pa.Array, in_word: Callable[[np.ndarray], np.ndarray] = not_white_space
) -> Words:
    """Tokenize texts into runs of bytes that satisfy ``in_word``; by default, split on ASCII whitespace."""
    data, offsets = to_utf8_buffer(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
    )
    return Words(data, offsets, *runs(in_word(data)))
