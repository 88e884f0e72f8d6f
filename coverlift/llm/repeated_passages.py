"""Deduplicate passages across documents using a sparse suffix array.

The minimiser of a window of ``min_words`` words is its seed (a shorter n-gram) with the lowest hash.
Identical windows have the same minimiser regardless of position, so only suffixes that start at a
minimiser are indexed: about one in twenty. Spark groups the suffixes by seed, each task sorts them by
the surrounding words, and adjacent suffixes are compared to extend matches right and then left. A
window is a duplicate if it is covered by a match with a suffix from an earlier document. This finds
every duplicate window, even when other suffixes sort between the two.

Suffixes whose seed occurs in only one document cannot match, so their words are never shuffled. Skewed
seeds are salted across several tasks, and the first occurrence of each window within a task is then
deduplicated across tasks in a second pass.

Text that repeats with a short period has a minimiser in every period, each with the same context. Such
a run is collapsed into a single suffix. Long texts are processed in overlapping chunks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverlift.llm.batches import (
    WordChunk,
    to_list_array,
    map_batches,
    to_struct_array,
    text_udf,
    iter_word_chunks,
)
from coverlift.llm.frames import document_key
from coverlift.llm.suffix_arrays import sort_rows_with_lcp
from coverlift.llm.words import (
    GOLDEN_RATIO_64,
    Words,
    expand_counts,
    find_sorted,
    mix64,
    split_words,
)
from coverlift.operators.frames import union_by_name
from coverlift.operators.skew import salted_lookup_join
from coverlift.session import in_tasks
from coverlift.sources.scratch import stored

# Maximum number of key hashes to broadcast.
MAX_BROADCAST_KEYS = 2_000_000
_SUFFIX_SCHEMA = "seed long, shares int, position int, stretch int, before array<int>, after array<int>"
_RESULT_SCHEMA = "text string, n_words long, n_removed_words long, removed array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class PassageSettings:
    """
    Attributes:
        min_words: Minimum length of a duplicate passage. The other settings do not affect the result.
        seed_words: Seed length. Shorter seeds index fewer suffixes but produce more chance matches.
        max_suffixes: Skew threshold. A seed with n suffixes above it is salted across sqrt(n) buckets.
        chunk_bytes: Bytes of text processed at a time. In the worst case nearly every word starts a suffix.
    """

    min_words: int = 50
    seed_words: int = 12
    max_suffixes: int = 64
    chunk_bytes: int = 1 << 17

    @property
    def reach(self) -> int:
        """Number of words a window extends beyond its seed, left and right combined."""
        return self.min_words - self.seed_words


def find_minimisers(words: Words, settings: PassageSettings) -> tuple[np.ndarray, ...]:
    """Return each minimiser's position, its seed hash, and the starts of the first and last windows that select it."""
    shingle_starts, hashes = words.shingles(settings.seed_words)
    seeds = np.zeros(len(words), np.uint64)
    seeds[shingle_starts] = hashes
    # Pack the position into the low bits so that ties resolve to the leftmost seed.
    rolling_min = seeds >> 32 << 32 | np.arange(len(words), dtype=np.uint64)
    span = 0
    while span < settings.reach:
        step = min(span + 1, settings.reach - span)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        span = span + step
    end_text_indices = words.texts[settings.min_words - 1 :]
    window_starts = np.flatnonzero(
        words.texts[: len(end_text_indices)] == end_text_indices
    )
    positions = (rolling_min[window_starts] & 0xFFFFFFFF).view(np.int64)
    is_first = np.diff(positions, prepend=-1) != 0
    is_last = np.diff(positions, append=-1) != 0
    return (
        positions[is_first],
        seeds[positions[is_first]],
        window_starts[is_first],
        window_starts[is_last],
    )


def _salt_seeds_by_text(seeds: np.ndarray, texts: np.ndarray) -> np.ndarray:
    return seeds.view(np.uint64) + texts.astype(np.uint64) * GOLDEN_RATIO_64


def _collapse_periodic_runs(
    words: Words, settings: PassageSettings
) -> tuple[np.ndarray, ...]:
    """Return the `find_minimisers` arrays with only the first minimiser of each periodic run, plus each run's span.

    Minimisers in a run have the same context, so their windows share the same duplicate status. They
    are at most one window apart, so the ranges of their duplicate windows merge into one.
    """
    positions, seeds, first_windows, last_windows = minimisers = find_minimisers(
        words, settings
    )
    # Polynomial hash of the words covered by each minimiser's windows, normalised to be position-independent.
    powers = np.cumprod(np.full(len(words), GOLDEN_RATIO_64))
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(words.hashes * powers)]
    )
    context_hashes = (
        prefix_sums[last_windows + settings.min_words] - prefix_sums[first_windows]
    ) * powers[-1 - first_windows]
    group_keys = _salt_seeds_by_text(
        mix64(context_hashes + (positions - first_windows).view(np.uint64)),
        words.texts[positions],
    )

    order = np.argsort(group_keys, kind="stable")
    is_boundary = np.ones(len(order) + 1, bool)
    is_boundary[1:-1] = (np.diff(group_keys[order]) != 0) | (
        np.diff(positions[order]) > settings.min_words
    )
    run_starts = order[is_boundary[:-1]]
    run_ends = order[is_boundary[1:]]
    return (
        *(values[run_starts] for values in minimisers),
        positions[run_ends] - positions[run_starts],
    )


def _chunk_texts(
    texts: pa.RecordBatch, settings: PassageSettings
) -> Iterator[WordChunk]:
    return iter_word_chunks(
        texts["text"].fill_null(""), settings.min_words - 1, settings.chunk_bytes
    )


def _extract_seeds(
    settings: PassageSettings, texts: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield the seeds of each text's suffixes. Long texts produce one row per chunk."""
    for rows, _, words in _chunk_texts(texts, settings):
        positions, seeds, *_ = _collapse_periodic_runs(words, settings)
        order = np.argsort(positions)
        seeds_by_text = to_list_array(
            words.texts[positions[order]],
            len(words.counts),
            pa.array(seeds[order].view(np.int64)),
        )
        yield pa.record_batch({"key": texts["key"][rows], "seeds": seeds_by_text})


def _extract_context(
    words: Words, starts: np.ndarray, direction: int, lengths: np.ndarray
) -> pa.Array:
    parent_indices, offsets = expand_counts(lengths)
    return to_list_array(
        parent_indices,
        len(starts),
        pa.array(
            words.hashes[starts[parent_indices] + direction * offsets].astype(np.int32)
        ),
    )


def _extract_suffixes(
    settings: PassageSettings, texts: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield the suffixes at each text's ``shared`` seeds, with context words ordered outward from the seed."""
    for rows, chunks in groupby(
        _chunk_texts(texts, settings), lambda chunk: chunk.rows
    ):
        shared_seeds = texts["shared"][rows]
        lookup_keys = _salt_seeds_by_text(
            shared_seeds.flatten().field("seed").to_numpy(),
            shared_seeds.value_parent_indices().to_numpy(),
        )
        order = np.argsort(lookup_keys)
        lookup_keys = lookup_keys[order]
        salt_counts = shared_seeds.flatten().field("shares").take(order)
        for _, word_offset, words in chunks:
            runs = _collapse_periodic_runs(words, settings)
            match_indices = find_sorted(
                lookup_keys, _salt_seeds_by_text(runs[1], words.texts[runs[0]])
            )
            positions, seeds, first_windows, last_windows, run_spans = (
                values[match_indices >= 0] for values in runs
            )
            suffix_columns = {
                "key": texts["key"][rows].take(words.texts[positions]),
                "seed": seeds.view(np.int64),
                "shares": salt_counts.take(match_indices[match_indices >= 0]),
                "position": (
                    word_offset + positions - words.bounds[words.texts[positions]]
                ).astype(np.int32),
                "stretch": run_spans.astype(np.int32),
                "before": _extract_context(
                    words, positions - 1, -1, positions - first_windows
                ),
                "after": _extract_context(
                    words,
                    positions + settings.seed_words,
                    1,
                    last_windows + settings.reach - positions,
                ),
            }
            yield pa.record_batch(suffix_columns)


def _align_batches_to_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``bucket`` so that no bucket is split across batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        buckets = combined["bucket"].to_numpy()
        split_index = int(np.searchsorted(buckets, buckets[-1]))
        pending = [combined[split_index:]]
        if split_index:
            yield combined[:split_index]
    yield from pending


class _SortedContexts:
    """Sorted contexts on one side of the seeds, with the longest common prefix (LCP) of each adjacent pair."""

    def __init__(self, buckets: np.ndarray, contexts: pa.ListArray, reach: int):
        self.lengths = contexts.value_lengths().to_numpy()
        self.words = np.zeros((len(contexts), reach), np.int32)
        self.words[expand_counts(self.lengths)] = contexts.flatten().to_numpy()
        self._order, self._agreement = sort_rows_with_lcp(
            np.column_stack([buckets, self.words])
        )

    def classes(self, length: int) -> np.ndarray:
        """Return class ids that are equal for suffixes with the same bucket and first ``length`` context words."""
        class_ids = np.empty(len(self._order), np.int64)
        class_ids[self._order] = np.cumsum(self._agreement <= length)
        return class_ids


def _compare_suffixes(
    settings: PassageSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate word ranges, plus candidates with a ``window`` hash that still need a cross-task check."""
    reach = settings.reach
    powers = np.cumprod(np.full(reach, GOLDEN_RATIO_64))
    for batch in _align_batches_to_buckets(batches):
        buckets = np.unique(batch["bucket"].to_numpy(), return_inverse=True)[1].astype(
            np.int32
        )
        before = _SortedContexts(buckets, batch["before"], reach)
        after = _SortedContexts(buckets, batch["after"], reach)
        doc_hashes = batch["document"].to_numpy()
        positions = batch["position"].to_numpy()
        seeds = batch["seed"].to_numpy().view(np.uint64)
        is_salted = batch["shares"].to_numpy() > 1
        is_duplicate = np.zeros((len(batch), reach + 1), bool)
        candidates = []
        for n_left in range(reach + 1):
            rows = np.flatnonzero(
                (before.lengths >= n_left) & (after.lengths >= reach - n_left)
            )
            window_ids = (
                before.classes(n_left) * (len(batch) + 1)
                + after.classes(reach - n_left)
            )[rows]
            _, first_indices, group_ids = np.unique(
                window_ids, return_index=True, return_inverse=True
            )
            is_duplicate[rows, n_left] = (
                doc_hashes[rows] != doc_hashes[rows[first_indices]][group_ids]
            )
            rows = rows[is_salted[rows] & ~is_duplicate[rows, n_left]]
            context = np.hstack(
                [before.words[rows, :n_left], after.words[rows, : reach - n_left]]
            )
            hashes = mix64(seeds[rows] + n_left) + context.astype(np.uint64) @ powers
            candidates.append((rows, positions[rows] - n_left, hashes.view(np.int64)))

        def build_range_batch(rows, first_windows, last_windows, window_hashes):
            ends = (
                last_windows + batch["stretch"].to_numpy()[rows] + settings.min_words
            ).astype(np.int32)
            keys = batch["key"].take(rows)
            return pa.record_batch(
                {
                    "key": keys,
                    "start": first_windows.astype(np.int32),
                    "end": ends,
                    "window": window_hashes,
                }
            )

        rows, window_starts, hashes = map(np.concatenate, zip(*candidates, strict=True))
        yield build_range_batch(rows, window_starts, window_starts, hashes)
        # Every window of a suffix contains its seed, so the duplicate windows form one contiguous range.
        rows = np.flatnonzero(is_duplicate.any(axis=1))
        min_left = is_duplicate[rows].argmax(axis=1)
        max_left = reach - is_duplicate[rows, ::-1].argmax(axis=1)
        yield build_range_batch(
            rows,
            positions[rows] - max_left,
            positions[rows] - min_left,
            pa.nulls(len(rows), pa.int64()),
        )


def _remove_ranges(texts: pa.Array, ranges: pa.ListArray) -> pa.Array:
    words, flat_ranges, text_indices = (
        split_words(texts),
        ranges.flatten(),
        ranges.value_parent_indices().to_numpy(),
    )
    # Merge overlapping ranges. Sorting starts and ends independently preserves coverage, and a merged
    # range ends wherever the next start is past the current end.
    starts, ends = (
        np.sort(words.bounds[text_indices] + flat_ranges.field(name).to_numpy())
        for name in ("start", "end")
    )
    is_boundary = np.ones(len(text_indices) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (np.diff(text_indices) != 0)
    text_indices, starts, ends = (
        text_indices[is_boundary[:-1]],
        starts[is_boundary[:-1]],
        ends[is_boundary[1:]],
    )
    end_offsets = words.offsets[text_indices + 1] - 1
    has_next_word = ends < words.bounds[text_indices + 1]
    end_offsets[has_next_word] = words.starts[ends[has_next_word]]

    # Segments alternate between kept text and either a removed range or the newline that follows a text.
    segment_offsets = np.sort(
        np.concatenate(
            [words.offsets, words.offsets[1:] - 1, words.starts[starts], end_offsets]
        )
    )
    segments = pa.LargeStringArray.from_buffers(
        len(segment_offsets) - 1,
        pa.py_buffer(segment_offsets),
        pa.py_buffer(words.data),
    )
    kept_text_indices = np.sort(np.append(text_indices, np.arange(len(texts))))
    kept_segments = segments.take(np.arange(0, len(segments), 2)).cast(pa.string())
    char_offsets = np.concatenate([[0], np.cumsum(pc.utf8_length(segments).to_numpy())])
    removed_indices = 2 * (np.arange(len(text_indices)) + text_indices) + 1
    text_starts = char_offsets[2 * np.searchsorted(kept_text_indices, text_indices)]
    spans = to_struct_array(
        {
            "start": char_offsets[removed_indices] - text_starts,
            "end": char_offsets[removed_indices + 1] - text_starts,
        }
    )
    result = {
        "text": pc.binary_join(
            to_list_array(kept_text_indices, len(texts), kept_segments), ""
        ),
        "n_words": words.counts,
        "n_removed_words": np.bincount(text_indices, ends - starts, len(texts)).astype(
            np.int64
        ),
        "removed": to_list_array(text_indices, len(texts), spans),
    }
    return to_struct_array(result)


def _schema_with_key(texts: DataFrame, columns: str) -> str:
    return f"key {dict(texts.dtypes)['key']}, {columns}"


def _find_shared_seeds(doc_seeds: DataFrame, settings: PassageSettings) -> DataFrame:
    """Return a ``shared`` list per ``key``: the seeds that also occur in other documents, with their salt counts."""
    seeds = doc_seeds.select("key", F.explode("seeds").alias("seed"))
    is_shared = F.expr("min(xxhash64(key)) != max(xxhash64(key)) AS is_shared")
    seed_stats = seeds.groupBy("seed").agg(is_shared, F.count("*").alias("suffixes"))
    salt_count_expr = f"if(suffixes > {settings.max_suffixes}, int(ceil(sqrt(suffixes))), 1) AS shares"
    shared_seeds = salted_lookup_join(
        seeds,
        seed_stats.where("is_shared").selectExpr("seed", salt_count_expr),
        ["seed"],
        "inner",
        "key",
    )
    return stored(
        shared_seeds.groupBy("key").agg(
            F.collect_set(F.struct("seed", "shares")).alias("shared")
        )
    )


def _find_repeated_ranges(
    texts: DataFrame, shared_seeds: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Return a ``ranges`` list per ``key``: the word ranges covered by duplicate windows."""
    suffixes = map_batches(
        texts.join(shared_seeds, "key"),
        partial(_extract_suffixes, settings),
        _schema_with_key(texts, _SUFFIX_SCHEMA),
    )
    bucket_expr = "xxhash64(seed, pmod(xxhash64(key, position), shares)) AS bucket"
    partitioned = suffixes.selectExpr("*", bucket_expr).repartition("bucket")
    sorted_suffixes = partitioned.sortWithinPartitions("bucket", "key").withColumn(
        "document", F.xxhash64("key")
    )
    candidates = sorted_suffixes.mapInArrow(
        in_tasks(partial(_compare_suffixes, settings)),
        _schema_with_key(texts, "start int, end int, window long"),
    )

    dedup_window = Window.partitionBy(
        F.expr("coalesce(window, xxhash64(key))")
    ).orderBy("key")
    duplicates = candidates.withColumn("place", F.rank().over(dedup_window)).where(
        "window IS NULL OR place > 1"
    )
    return duplicates.groupBy("key").agg(
        F.collect_list(F.struct("start", "end")).alias("ranges")
    )


def _split_candidate_rows(
    keyed_docs: DataFrame, doc_seeds: DataFrame, shared_seeds: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into candidates (shared seed or duplicate key) and passthrough rows, without shuffling them.

    If there are too many candidate keys to broadcast, every row is treated as a candidate.
    """
    key_hash = F.xxhash64("key").alias("code")
    duplicate_keys = doc_seeds.groupBy(key_hash).count().where("count > 1")
    candidate_hashes = stored(
        union_by_name([shared_seeds.select(key_hash), duplicate_keys.select("code")])
    )
    if candidate_hashes.count() > MAX_BROADCAST_KEYS:
        return keyed_docs, keyed_docs.limit(0)
    hashed_docs = keyed_docs.select("*", key_hash)
    return tuple(
        hashed_docs.join(F.broadcast(candidate_hashes), "code", how).drop("code")
        for how in ("left_semi", "left_anti")
    )


def remove_repeated_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Remove every passage of at least ``min_words`` words that also appears in an earlier document.

    Returns ``doc_id``, the remaining ``text``, the original ``n_words``, ``n_removed_words`` and ``removed``:
    the ``start`` and ``end`` of each removed span in code points, including trailing whitespace.
    Words are split on ASCII whitespace and compared by hash, without normalisation.

    Documents are ordered by id (nulls last), then by text hash. The first document with a passage keeps
    all its occurrences. Rows with the same id and text are deduplicated to one row. Null text stays null
    and has zero words. Very long texts are searched in full, and memory use depends only on the text's
    length. Other columns are ignored, and empty input produces empty output.
    """
    keyed_docs = docs.select(document_key(), "text")
    # Keys from tables and tasks have nullable fields. Cast once here: a cast at each join would reshuffle the texts.
    keyed_docs = keyed_docs.withColumn(
        "key", keyed_docs["key"].cast(keyed_docs.schema["key"].dataType.simpleString())
    )
    doc_seeds = stored(
        map_batches(
            keyed_docs,
            partial(_extract_seeds, settings),
            _schema_with_key(keyed_docs, "seeds array<long>"),
        )
    )
    shared_seeds = _find_shared_seeds(doc_seeds, settings)
    candidate_docs, passthrough_docs = _split_candidate_rows(
        keyed_docs, doc_seeds, shared_seeds
    )
    texts = candidate_docs.dropDuplicates(["key"])
    with_ranges = union_by_name(
        [
            texts.join(
                _find_repeated_ranges(texts, shared_seeds, settings), "key", "left"
            ),
            passthrough_docs,
        ]
    )
    deduplicated = with_ranges.withColumn(
        "result", text_udf(_remove_ranges, _RESULT_SCHEMA)("text", "ranges")
    )
    return deduplicated.selectExpr(
        "key.doc_id",
        "if(text IS NULL, NULL, result.text) AS text",
        "result.n_words",
        "result.n_removed_words",
        "result.removed",
    )
