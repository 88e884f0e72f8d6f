"""Detect benchmark contamination in documents using SimHash over sliding word windows.

For each distinct item length, every window of that many words is a candidate match for the items of that
length whose fingerprint is within a Hamming radius of its own. Windows are truncated at the end of the text.
Fingerprints are split into more than radius / 2 blocks, so two fingerprints within the radius differ by at
most one bit in some block. Each block is probed as is and with every single-bit flip, and the candidates
are then verified by the exact weighted similarity of their word shingles.

A window with too little weight in known benchmark shingles cannot pass verification. Such windows are
pruned before fingerprinting, which avoids most of the work without changing the result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlift.llm.batches import to_list_array, to_struct_array, text_udf
from coverlift.llm.frames import unwrap_row, wrap_row
from coverlift.llm.words import (
    GOLDEN_RATIO_64,
    expand_counts,
    find_sorted,
    letter_or_digit,
    mix64,
    split_words,
    to_utf8_buffer,
)
from coverlift.operators.frames import union_by_name
from coverlift.operators.skew import (
    MAX_BROADCAST_ROWS,
    find_skewed_keys,
    salted_lookup_join,
)
from coverlift.sources.scratch import stored

# Approximate amount of benchmark text indexed and broadcast per pass. Larger benchmarks take several passes.
MAX_INDEX_BYTES = 16 << 20
_WORDS_PER_BATCH = 1 << 15
# A window's probes return a fraction of the same-length items. For batch sizing, this many items count as one word.
_ITEMS_PER_WORD = 32
_PREFILTER_BITS = 22
_MATCHES_SCHEMA = (
    "array<struct<item_id: long, first_word: long, n_words: long, similarity: double>>"
)
# Scripts written without spaces. All of their characters take three or four bytes in UTF-8.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)


@dataclass(frozen=True)
class MatchSettings:
    """Settings for matching benchmark items against documents.

    Attributes:
        shingle_words, item_words_per_shingle_word: Shingle width scales with item length, from two words
            up to ``shingle_words``, so a single edit affects about the same fraction of any item.
        min_similarity: Threshold on the weight of the shingles shared by the window and the item, including
            duplicates, divided by the larger of their total weights. Words and shingles are weighted by
            byte length, so short common words contribute little.
        radius: Maximum Hamming distance between fingerprints. Fingerprints are computed over single words
            to minimise the effect of an edit. An item with a fifth of its words truncated from one end
            still meets the similarity threshold, and is about 12 +/- 3 bits away.
        min_quoted_words: Items with fewer words, such as "Paris", appear in many texts by chance, so they
            only match a text that has no other words.
    """

    shingle_words: int = 5
    item_words_per_shingle_word: int = 10
    min_similarity: float = 0.8
    radius: int = 19
    min_quoted_words: int = 3

    def width(self, size: int) -> int:
        """Return the shingle width, in words, for an item of ``size`` words."""
        return min(
            max(size // self.item_words_per_shingle_word, 2), self.shingle_words, size
        )


def _batch_slices(count: int, words_per_row: int) -> list[slice]:
    batch_size = max(_WORDS_PER_BATCH // words_per_row, 1)
    return [slice(start, start + batch_size) for start in range(0, count, batch_size)]


class Shingles(NamedTuple):
    """Hash and weight of the shingle starting at each word; both are 0 if it would run past the end of its text."""

    width: int
    hashes: np.ndarray
    weights: np.ndarray


class NormalisedTexts:
    """Texts tokenised into lowercase alphanumeric words, so that matching ignores case and punctuation.

    In scripts written without spaces, each character is treated as a word.
    """

    def __init__(self, texts: pa.Array):
        texts = pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pN\pM]", " "
        )
        if to_utf8_buffer(texts)[0].max(initial=0) >= 0xE0:
            texts = pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
        self.words = split_words(texts, letter_or_digit)
        self._bytes_before = np.concatenate(
            [[0], np.cumsum(self.words.ends - self.words.starts)]
        )

    def shingles(self, max_width: int) -> Iterator[Shingles]:
        """Yield the shingles for each width from 1 to ``max_width``."""
        words = self.words
        cumulative_bytes = self._bytes_before
        remaining_words = words.bounds[words.texts + 1] - np.arange(len(words))
        hashes = np.zeros(len(words), np.uint64)
        for width in range(1, min(max_width, len(words)) + 1):
            weights = np.zeros(len(words), np.int64)
            in_bounds = remaining_words >= width
            weights[: len(words) - width + 1] = (
                cumulative_bytes[width:] - cumulative_bytes[:-width]
            )
            hashes = hashes * GOLDEN_RATIO_64
            hashes[: len(words) - width + 1] += words.hashes[width - 1 :]
            yield Shingles(width, hashes * in_bounds, weights * in_bounds)

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute the SimHash of each word window. ``starts`` and ``ends`` must both be in ascending order."""
        # Use prefix sums so that words shared by overlapping windows are only summed once.
        new_word_counts = np.minimum(np.diff(ends, prepend=0), ends - starts)
        window_indices, offsets = expand_counts(new_word_counts)
        word_indices = (ends - new_word_counts)[window_indices] + offsets
        signs = (
            2
            * np.unpackbits(self.words.hashes[word_indices].view(np.uint8))
            .view(np.int8)
            .reshape(-1, 64)
            - 1
        )
        prefix_sums = np.zeros((len(word_indices) + 1, 64), np.int64)
        np.cumsum(
            signs
            * (self.words.ends[word_indices] - self.words.starts[word_indices])[
                :, None
            ],
            axis=0,
            out=prefix_sums[1:],
        )
        end_offsets = np.cumsum(new_word_counts)
        return np.packbits(
            prefix_sums[end_offsets] > prefix_sums[end_offsets - (ends - starts)]
        ).view(np.uint64)


class BenchmarkIndex:
    """Index of benchmark items (``item_id``, ``text``), keyed by item length and fingerprint block."""

    def __init__(self, items: pa.Table, settings: MatchSettings):
        normalised = NormalisedTexts(items["text"].combine_chunks())
        words = normalised.words
        sizes = normalised.words.counts
        self.settings = settings
        self.item_ids = items["item_id"].combine_chunks()
        self.sizes, self.firsts = sizes, words.bounds[:-1]

        self.shingles = np.zeros(len(words), np.uint64)
        weights = np.zeros(len(words), np.int64)
        widths = np.repeat(list(map(settings.width, sizes.tolist())), sizes)
        for shingles in normalised.shingles(settings.shingle_words):
            np.copyto(self.shingles, shingles.hashes, where=widths == shingles.width)
            np.copyto(weights, shingles.weights, where=widths == shingles.width)
        self.weights = np.bincount(words.texts, weights, len(sizes))
        self.known = np.unique(self.shingles[weights > 0])
        self.sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self.sieve[self.known >> (64 - _PREFILTER_BITS)] = True

        # Maps item size to (item count, minimum item weight).
        self.by_size: dict[int, tuple[int, float]] = {}
        self.fingerprints = np.zeros(len(sizes), np.uint64)
        for size in np.unique(sizes[sizes > 0]).tolist():
            item_indices = np.flatnonzero(sizes == size)
            self.by_size[size] = len(item_indices), self.weights[item_indices].min()
            for batch in _batch_slices(len(item_indices), size):
                starts = self.firsts[item_indices[batch]]
                self.fingerprints[item_indices[batch]] = normalised.fingerprints(
                    starts, starts + size
                )
        keys = self._block_keys(self.fingerprints, sizes[:, None], flipped=False)
        order = np.argsort(keys, axis=None)
        self.keys = keys.ravel()[order]
        self.filed = order // keys.shape[1]

    def _block_keys(
        self, fingerprints: np.ndarray, size: np.ndarray | int, flipped: bool
    ) -> np.ndarray:
        """Return a row of lookup keys per fingerprint: one per block and, if ``flipped``, one per single-bit flip."""
        n_blocks = self.settings.radius // 2 + 1
        boundaries = [64 * block // n_blocks for block in range(n_blocks + 1)]
        masks = np.array(
            [(1 << end) - (1 << start) for start, end in pairwise(boundaries)],
            np.uint64,
        )
        blocks = np.arange(n_blocks)
        flips = np.zeros(n_blocks, np.uint64)
        if flipped:
            blocks = np.append(blocks, np.repeat(blocks, np.diff(boundaries)))
            flips = np.append(flips, 1 << np.arange(64, dtype=np.uint64))
        table_ids = (size * n_blocks + blocks).astype(np.uint64)
        return (
            mix64((fingerprints[:, None] ^ flips) & masks[blocks])
            + table_ids * GOLDEN_RATIO_64
        )

    def within_radius(
        self, fingerprints: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (fingerprint, item) index pairs within the Hamming radius, for items of ``size`` words."""
        keys = self._block_keys(fingerprints, size, flipped=True)
        lower_bounds = np.searchsorted(self.keys, keys.ravel())
        probes, offsets = expand_counts(
            np.searchsorted(self.keys, keys.ravel(), "right") - lower_bounds
        )
        windows = probes // keys.shape[1]
        items = self.filed[lower_bounds[probes] + offsets]
        in_radius = (
            np.bitwise_count(fingerprints[windows] ^ self.fingerprints[items])
            <= self.settings.radius
        )
        return np.divmod(
            np.unique(windows[in_radius] * len(self.sizes) + items[in_radius]),
            len(self.sizes),
        )

    def _similarities(
        self,
        shingles: Shingles,
        starts: np.ndarray,
        ends: np.ndarray,
        items: np.ndarray,
    ) -> np.ndarray:
        """Compute the exact similarity of each window to its paired item. All items must have the same size."""
        offsets = np.arange(self.sizes[items[0]] - shingles.width + 1)
        pair_salts = np.arange(len(starts), dtype=np.uint64)[:, None] * GOLDEN_RATIO_64
        window_positions = starts[:, None] + offsets
        item_positions = self.firsts[items, None] + offsets
        in_window = window_positions + shingles.width <= ends[:, None]
        hashes, weights = (
            values.take(window_positions, mode="clip") * in_window
            for values in (shingles.hashes, shingles.weights)
        )
        window_keys, first_indices, window_counts = np.unique(
            hashes + pair_salts, return_index=True, return_counts=True
        )
        item_keys, item_counts = np.unique(
            self.shingles[item_positions] + pair_salts, return_counts=True
        )
        match_indices = find_sorted(item_keys, window_keys)
        shared_weights = (
            (match_indices >= 0)
            * np.minimum(window_counts, item_counts[match_indices])
            * weights.ravel()[first_indices]
        )
        return np.bincount(first_indices // len(offsets), shared_weights) / np.maximum(
            weights.sum(axis=1), self.weights[items]
        )

    def _possible_windows(
        self, normalised: NormalisedTexts, shingles: Shingles, sizes: list[int]
    ) -> Iterator[tuple]:
        """Yield (size, starts, ends) batches of candidate windows that have enough weight in known shingles."""
        words = normalised.words
        min_similarity = self.settings.min_similarity
        hits = np.flatnonzero(
            self.sieve[(shingles.hashes >> (64 - _PREFILTER_BITS)).view(np.int64)]
        )
        hits = hits[find_sorted(self.known, shingles.hashes[hits]) >= 0]
        cumulative_weights = np.concatenate([[0], np.cumsum(shingles.weights[hits])])

        def sum_known_weights(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            return (
                cumulative_weights[
                    np.searchsorted(hits, ends - shingles.width, "right")
                ]
                - cumulative_weights[np.searchsorted(hits, starts)]
            )

        for _, size_group in groupby(sizes, int.bit_length):
            size_group = list(size_group)
            # Anchor on a window's first known shingle: in a match, enough known weight must follow within the window.
            weight_threshold = (
                min_similarity * min(self.by_size[size][1] for size in size_group) - 0.5
            )
            anchors = hits[
                sum_known_weights(hits, hits + size_group[-1]) > weight_threshold
            ]
            lookbacks = np.minimum(np.diff(anchors, prepend=-1), size_group[-1])
            anchor_indices, offsets = expand_counts(lookbacks)
            starts = (anchors - lookbacks + 1)[anchor_indices] + offsets
            for size in size_group if len(starts) else ():
                n_items, min_item_weight = self.by_size[size]
                ends = np.minimum(starts + size, words.bounds[words.texts[starts] + 1])
                is_candidate = (
                    sum_known_weights(starts, ends)
                    > min_similarity * min_item_weight - 0.5
                )
                if size < self.settings.min_quoted_words:
                    is_candidate &= words.counts[words.texts[starts]] == size
                candidates = np.flatnonzero(is_candidate)
                for batch in _batch_slices(
                    len(candidates), size + n_items // _ITEMS_PER_WORD
                ):
                    yield size, starts[candidates[batch]], ends[candidates[batch]]

    def _verified(
        self, normalised: NormalisedTexts
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (starts, ends, items, similarities) batches for all windows that meet the similarity threshold."""
        for shingles in normalised.shingles(self.settings.shingle_words):
            sizes = [
                size
                for size in self.by_size
                if self.settings.width(size) == shingles.width
            ]
            for size, starts, ends in (
                self._possible_windows(normalised, shingles, sizes) if sizes else ()
            ):
                windows, items = self.within_radius(
                    normalised.fingerprints(starts, ends), size
                )
                for batch in _batch_slices(len(windows), size):
                    pairs = (starts[windows[batch]], ends[windows[batch]], items[batch])
                    similarities = self._similarities(shingles, *pairs)
                    is_match = similarities >= self.settings.min_similarity
                    yield tuple(values[is_match] for values in (*pairs, similarities))

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the items found in each text, each with its most similar window (the earliest on ties)."""
        normalised = NormalisedTexts(texts)
        match_batches = [
            (*np.empty((3, 0), np.int64), np.empty(0)),
            *self._verified(normalised),
        ]
        starts, ends, items, similarities = map(
            np.concatenate, zip(*match_batches, strict=True)
        )
        text_indices = normalised.words.texts[starts]
        order = np.lexsort((starts, -similarities))
        best = order[
            np.unique(
                (text_indices * len(self.sizes) + items)[order], return_index=True
            )[1]
        ]
        matches = {
            "item_id": self.item_ids.take(items[best]),
            "first_word": (starts - normalised.words.bounds[text_indices])[best],
            "n_words": (ends - starts)[best],
            "similarity": similarities[best],
        }
        return to_list_array(text_indices[best], len(texts), to_struct_array(matches))


def _matches_column(index: Broadcast) -> Column:
    return text_udf(lambda texts: index.value.search(texts), _MATCHES_SCHEMA)(
        "text"
    ).alias("matches")


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Add a ``matches`` column with ``item_id``, ``first_word``, ``n_words`` and ``similarity`` per item found.

    For each item and text, the most similar window is reported, with ties going to the earliest. Texts are
    searched in full regardless of length. Null and empty documents have no matches, and an empty benchmark
    matches nothing. Items with no words never match, and items with identical text are deduplicated to the
    lowest id. Each row of ``docs`` is matched on its text alone and keeps its columns, except that an
    existing ``matches`` column is replaced. Empty input produces empty output.

    A large benchmark is indexed in partitions, with one scan of the texts per partition. Every pass but the
    last materialises only its matches and then destroys its broadcast index.
    """
    items = (
        benchmark.where("text IS NOT NULL")
        .groupBy("text")
        .agg(F.min("item_id").cast("long").alias("item_id"))
    )
    total_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_passes = max(math.ceil(total_bytes / max_index_bytes), 1)

    def broadcast_index(pass_id: int) -> Broadcast:
        pass_items = items.where(
            f"pmod(xxhash64(text), {n_passes}) = {pass_id}"
        ).toArrow()
        return docs.sparkSession.sparkContext.broadcast(
            BenchmarkIndex(pass_items, settings)
        )

    digest = F.md5("text").alias("digest")
    pass_results = []
    for pass_id in range(1, n_passes):
        index = broadcast_index(pass_id)
        pass_results.append(
            stored(
                docs.select(digest, _matches_column(index)).selectExpr(
                    "digest", "explode(matches) AS match"
                )
            )
        )
        index.destroy()
    result = docs.select(wrap_row(), digest, _matches_column(broadcast_index(0)))
    if pass_results:
        prior_matches = union_by_name(pass_results)
        matches_by_digest = prior_matches.groupBy("digest").agg(
            F.collect_set("match").alias("earlier")
        )
        if prior_matches.count() <= MAX_BROADCAST_ROWS:
            result = result.join(F.broadcast(matches_by_digest), "digest", "left")
        else:
            result = salted_lookup_join(
                result,
                matches_by_digest,
                ["digest"],
                "left",
                "digest",
                find_skewed_keys(docs.select(digest), ["digest"]),
            )
        result = result.withColumn(
            "matches", F.coalesce(F.concat("matches", "earlier"), "matches")
        )
    return unwrap_row(result.withColumn("matches", F.sort_array("matches")), "matches")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return the rows for which `with_benchmark_matches` finds no match, with all columns unchanged."""
    with_matches = with_benchmark_matches(
        docs.select(wrap_row(), "text"), benchmark, settings
    )
    return unwrap_row(with_matches.where("size(matches) = 0"))
