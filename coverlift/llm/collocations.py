"""Collocation mining with the set-oriented SETM algorithm (Houtsma and Swami, 1995).

The occurrences of all phrases of a given length form a relation, sorted by segment and position. A segment is
the text between punctuation marks. Each phrase length is processed in four steps:

1. Merge join the previous relation with itself on the same segment and the next position, to generate
   occurrences that are one word longer.
2. Group them by language and phrase, and count.
3. Semi join to keep only the occurrences of frequent groups.
4. Materialise the result in scratch storage as the input for the next length.

A relation is stored in blocks of whole texts, or of overlapping chunks of a long text, so the merge join needs no
shuffle or sort. Only partial counts are shuffled, so even a hot key that makes up a third of the corpus
contributes just one row per task.

Nearly all groups are infrequent, so they are keyed by a short hash instead of their text. Hash collisions and
Bloom filter false positives can only make a group appear too frequent, and every phrase that passes the semi
join is recounted by its text.

Each block is a single row of several megabytes, whereas Spark and Parquet size their buffers for hundreds or
thousands of rows. Blocks are therefore written, read and sent to Python a few at a time, regardless of partition size.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlift.llm.batches import map_batches, iter_chunk_overlaps, iter_word_chunks
from coverlift.llm.key_filters import KEY_BITS, build_bloom_filter, might_contain
from coverlift.llm.words import Words, split_words, hash_texts
from coverlift.operators.frames import union_by_name
from coverlift.operators.ordering import sort_within_groups
from coverlift.operators.skew import (
    find_skewed_keys_per_join,
    salted_lookup_join,
    broadcast_join_if_small,
)
from coverlift.session import overridden
from coverlift.sources.scratch import stored

UNDETERMINED_LANGUAGE = "und"
# Up to this many frequent keys are broadcast as a Bloom filter (32 MB). Above that, the semi join uses a shuffle.
MAX_BROADCAST_PHRASES = 16_000_000
BLOCK_WRITE_OPTIONS = {
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}
BLOCK_READ_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "1",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
_BLOCK_SCHEMA = "lang string, all_words long, gaps binary, codes binary, phrases array<string>, counts array<int>"
_IS_SEGMENT_DELIMITER = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_IS_WORD_BYTE = ~_IS_SEGMENT_DELIMITER & ~np.isin(np.arange(256), list(b" \t"))


@dataclass(frozen=True)
class CollocationSettings:
    """
    Attributes:
        max_words: Maximum phrase length in words.
        min_count: Minimum number of occurrences of a phrase within its language.
        nested_percent: A phrase is dropped if a longer phrase containing it has at least this percentage of its count.
        block_bytes: Approximate amount of text per block. Bounds memory use and never affects the result.
    """

    max_words: int = 4
    min_count: int = 30
    nested_percent: int = 80
    block_bytes: int = 2 << 20


class Occurrences(NamedTuple):
    """One block of a relation: ascending occurrence positions (``places``) and their ``codes`` into ``phrases``.

    Positions number the words and leave a gap at each segment boundary, so only adjacent words within a segment
    differ by one. An occurrence has the position of its last word. Words in a chunk's overlap have negative
    positions: occurrences that end there can still be extended, but were counted in the previous block.
    """

    lang: str
    all_words: int
    places: np.ndarray
    codes: np.ndarray
    phrases: pa.Array

    @classmethod
    def of_words(cls, lang: str, words: Words, overlap: int) -> "Occurrences":
        segment_ids = np.cumsum(_IS_SEGMENT_DELIMITER[words.data], dtype=np.int32)[
            words.starts
        ]
        encoded = words.strings().dictionary_encode()
        positions = segment_ids + np.arange(len(words), dtype=np.int32)
        if overlap:
            positions -= positions[overlap - 1] + 1
        return cls(
            lang,
            len(words) - overlap,
            positions,
            encoded.indices.to_numpy(),
            encoded.dictionary,
        )

    def extended(self) -> "Occurrences":
        """Extend phrases by one word with a self merge join. The block is sorted, so a row can only match the next."""
        match_idx = np.flatnonzero(np.diff(self.places) == 1)
        encoded = pa.array(
            self.codes[match_idx].astype(np.int64) << 32 | self.codes[match_idx + 1]
        ).dictionary_encode()
        left_codes, right_codes = np.divmod(encoded.dictionary.to_numpy(), 1 << 32)
        parts = pc.split_pattern(self.phrases, " ", max_splits=1, reverse=True)
        last_words = parts.flatten().take(parts.offsets.to_numpy()[right_codes + 1] - 1)
        phrases = pc.binary_join_element_wise(
            self.phrases.take(left_codes), last_words, " "
        )
        return self._replace(
            places=self.places[match_idx + 1],
            codes=encoded.indices.to_numpy(),
            phrases=phrases,
        )

    def only(self, codes: np.ndarray) -> "Occurrences":
        """Keep only the occurrences of the phrases with the given codes (the semi join step)."""
        code_map = np.full(len(self.phrases), -1, np.int32)
        code_map[codes] = np.arange(len(codes))
        remapped = code_map[self.codes]
        return self._replace(
            places=self.places[remapped >= 0],
            codes=remapped[remapped >= 0],
            phrases=self.phrases.take(codes),
        )

    def keys(self) -> np.ndarray:
        """Return each phrase's grouping key, a hash of the phrase and its language."""
        hashes = hash_texts(self.phrases) + hash_texts(pa.array([f"{self.lang}\n"]))
        return (hashes >> (64 - KEY_BITS)).view(np.int64)

    def counts(self) -> np.ndarray:
        return np.bincount(
            self.codes[np.searchsorted(self.places, np.int32(0)) :],
            minlength=len(self.phrases),
        )

    def groups(self) -> pa.RecordBatch:
        return pa.record_batch({"key": self.keys(), "count": self.counts()})

    def row(self) -> pa.RecordBatch:
        def wrap_in_list(values: pa.Array) -> pa.Array:
            return pa.ListArray.from_arrays([0, len(values)], values)

        columns = {
            "lang": [self.lang],
            "all_words": [self.all_words],
            "gaps": [np.diff(self.places, prepend=np.int32(0)).tobytes()],
            "codes": [self.codes.tobytes()],
            "phrases": wrap_in_list(self.phrases),
            "counts": wrap_in_list(pa.array(self.counts(), pa.int32())),
        }
        return pa.record_batch(columns)


def _tokenize(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts), _IS_WORD_BYTE.__getitem__)


def _build_unigram_blocks(
    settings: CollocationSettings, texts: pa.RecordBatch
) -> Iterator[Occurrences]:
    for lang in texts["lang"].unique().to_pylist():
        lang_texts = texts["text"].filter(pc.equal(texts["lang"], lang))
        for _, overlap, words in iter_chunk_overlaps(
            iter_word_chunks(
                lang_texts, settings.max_words - 1, settings.block_bytes, _tokenize
            )
        ):
            yield Occurrences.of_words(lang, words, overlap)


def _deserialise_blocks(rows: pa.RecordBatch) -> Iterator[Occurrences]:
    columns = rows.select(["lang", "all_words", "gaps", "codes", "phrases"]).columns
    for lang, total_words, *binary_fields, phrases in zip(*columns, strict=True):
        gaps, codes = (
            np.frombuffer(field.as_buffer(), np.int32) for field in binary_fields
        )
        yield Occurrences(
            lang.as_py(),
            total_words.as_py(),
            np.cumsum(gaps, dtype=np.int32),
            codes,
            phrases.values,
        )


def _extend_blocks(rows: pa.RecordBatch) -> Iterator[Occurrences]:
    return map(Occurrences.extended, _deserialise_blocks(rows))


def _filter_blocks(rows: pa.RecordBatch) -> Iterator[Occurrences]:
    for block, bitmap in zip(_deserialise_blocks(rows), rows["kept"], strict=True):
        start_codes, bitmasks = (field.to_numpy() for field in bitmap.values.flatten())
        mask_idx, bit_offsets = np.nonzero(bitmasks[:, None] >> np.arange(64) & 1)
        yield block.only(start_codes[mask_idx] + bit_offsets)


def _emit_block_keys(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for block, block_id in zip(_deserialise_blocks(rows), rows["block"], strict=True):
        keys = block.keys()
        yield pa.record_batch(
            {
                "block": pa.repeat(block_id, len(keys)),
                "code": np.arange(len(keys)),
                "key": keys,
            }
        )


class _Relation(NamedTuple):
    """A DataFrame and the function that converts each of its record batches to blocks of occurrences."""

    rows: DataFrame
    blocks: Callable[[pa.RecordBatch], Iterable[Occurrences]]

    def frequent_keys(self, min_count: int) -> DataFrame:
        df, to_blocks = self
        partial_counts_df = map_batches(
            df,
            lambda batch: map(Occurrences.groups, to_blocks(batch)),
            "key long, count long",
        )
        totals_df = partial_counts_df.groupBy("key").agg(F.sum("count").alias("count"))
        return stored(totals_df.where(f"count >= {min_count}").select("key"))

    def saved(self) -> DataFrame:
        df, to_blocks = self
        serialised_df = map_batches(
            df, lambda batch: map(Occurrences.row, to_blocks(batch)), _BLOCK_SCHEMA
        )
        return stored(
            serialised_df.withColumn("block", F.monotonically_increasing_id()),
            BLOCK_WRITE_OPTIONS,
        )

    def among(self, keys_df: DataFrame) -> "_Relation":
        """Semi join the occurrences with the grouping keys in ``keys_df``."""
        df, to_blocks = self
        if (key_count := keys_df.count()) <= MAX_BROADCAST_PHRASES:
            bloom_filter_bc = df.sparkSession.sparkContext.broadcast(
                build_bloom_filter(keys_df, key_count)
            )

            def apply_bloom_filter(block: Occurrences) -> Occurrences:
                return block.only(
                    np.flatnonzero(might_contain(bloom_filter_bc.value, block.keys()))
                )

            return _Relation(
                df, lambda batch: map(apply_bloom_filter, to_blocks(batch))
            )

        blocks_df = self.saved()
        block_keys_df = map_batches(
            blocks_df, _emit_block_keys, "block long, code long, key long"
        )
        # collect_list buffers objects that cannot spill to disk, so pack the codes into bitmasks first.
        bitmaps_df = (
            salted_lookup_join(block_keys_df, keys_df, ["key"], "left_semi", "block")
            .groupBy("block", F.expr("code - code % 64 AS start"))
            .agg(F.expr("bit_or(shiftleft(1L, int(code % 64))) AS bits"))
            .groupBy("block")
            .agg(F.expr("collect_list(struct(start, bits)) AS kept"))
        )
        return _Relation(blocks_df.join(bitmaps_df, "block"), _filter_blocks)


def find_frequent_phrases(
    docs: DataFrame, settings: CollocationSettings = CollocationSettings()
) -> DataFrame:
    """Return ``lang``, ``phrase``, ``n_words`` and ``count`` for all frequent phrases, including single words.

    The empty phrase (``n_words = 0``) holds the total word count of its language.
    """
    texts_df = docs.where("text IS NOT NULL").selectExpr(
        f"coalesce(string(lang), '{UNDETERMINED_LANGUAGE}') AS lang", "text"
    )
    candidates = _Relation(texts_df, partial(_build_unigram_blocks, settings))
    count_dfs = []
    with overridden(docs.sparkSession, BLOCK_READ_CONF):
        for length in range(1, settings.max_words + 1):
            occurrences_df = candidates.among(
                candidates.frequent_keys(settings.min_count)
            ).saved()
            candidates = _Relation(occurrences_df, _extend_blocks)
            explode_expr = "inline(arrays_zip(phrases, counts)) AS (phrase, count)"
            count_dfs.append(
                occurrences_df.selectExpr("lang", explode_expr, f"{length} AS n_words")
            )
            if length == 1:
                count_dfs.append(
                    occurrences_df.selectExpr(
                        "lang", "'' AS phrase", "all_words AS count", "0 AS n_words"
                    )
                )
        totals_df = (
            union_by_name(count_dfs)
            .groupBy("lang", "phrase", "n_words")
            .agg(F.sum("count").alias("count"))
        )
        return stored(totals_df.where(f"count >= {settings.min_count}"))


def _part(start: str, length: str) -> str:
    return f"array_join(slice(split(phrase, ' '), {start}, {length}), ' ')"


def _compute_min_split_scores(
    candidates_df: DataFrame, frequent_df: DataFrame
) -> DataFrame:
    """Return each candidate's minimum score over all two-way splits. Both parts are at least as frequent as it is."""
    splits_df = candidates_df.selectExpr(
        "*", "explode(sequence(1, n_words - 1)) AS cut"
    ).selectExpr(
        "*", f"{_part('1', 'cut')} AS head", f"{_part('cut + 1', 'n_words')} AS tail"
    )
    join_keys = [["lang", "head"], ["lang", "tail"]]
    for (_, side), skewed_keys in zip(
        join_keys, find_skewed_keys_per_join(splits_df, join_keys), strict=True
    ):
        counts_df = frequent_df.selectExpr(
            "lang", f"phrase AS {side}", f"count AS {side}_count"
        )
        splits_df = salted_lookup_join(
            splits_df, counts_df, ["lang", side], "inner", "phrase", skewed_keys
        )
    score_expr = "2000000 * CAST(count AS decimal(20)) div (CAST(head_count AS decimal(20)) + tail_count) AS score"
    min_split = F.expr(
        f"min(struct({score_expr}, cut, head_count, tail_count)) AS weakest"
    )
    return (
        splits_df.groupBy("lang", "phrase", "count")
        .agg(min_split)
        .select("lang", "phrase", "count", "weakest.*")
    )


def _drop_nested_phrases(
    scored_df: DataFrame, candidates_df: DataFrame, nested_percent: int
) -> DataFrame:
    subphrases_df = (
        candidates_df.where("n_words > 2")
        .selectExpr("*", "explode(sequence(2, n_words - 1)) AS length")
        .selectExpr("*", "explode(sequence(1, n_words - length + 1)) AS start")
        .groupBy("lang", F.expr(f"{_part('start', 'length')} AS phrase"))
        .agg(F.expr("CAST(max(count) AS decimal(20)) AS around"))
    )
    is_not_nested = f"around IS NULL OR 100 * around < {nested_percent} * CAST(count AS decimal(20))"
    return (
        scored_df.join(subphrases_df, ["lang", "phrase"], "left")
        .where(is_not_nested)
        .drop("around")
    )


def find_collocations(
    docs: DataFrame, settings: CollocationSettings = CollocationSettings()
) -> DataFrame:
    """Return the frequent phrases of two or more words for each ``lang``, ranked by association strength.

    Only ASCII letters are lowercased. Segments end at ``.,;:!?`` and line breaks; words also end at spaces and tabs.
    ``count`` covers all occurrences of a ``phrase``, including overlapping ones. ``score`` is the Dice coefficient
    in millionths, rounded down, at the lowest-scoring split point ``cut`` (the earliest, if tied). ``head_count``
    and ``tail_count`` are the counts of the two parts. ``rank`` starts at 1 and orders by score and count
    descending, then by the phrase's bytes. ``all_words`` is the total word count of the language.

    A null ``lang`` is treated as ``und``. Null and empty texts are ignored, and duplicate rows are each counted.
    Very long texts are processed in chunks and never truncated. Other columns are ignored, and empty input gives
    empty output.
    """
    frequent_df = find_frequent_phrases(docs, settings)
    candidates_df = frequent_df.where("n_words > 1")
    collocations_df = _drop_nested_phrases(
        _compute_min_split_scores(candidates_df, frequent_df),
        candidates_df,
        settings.nested_percent,
    )
    keyed_df = collocations_df.selectExpr(
        "*", "-score AS by_score", "-count AS by_count", "1L AS phrases"
    )
    ranked_df = (
        sort_within_groups(keyed_df, ["lang"], ["by_score", "by_count", "phrase"])
        .with_running_totals("phrases")
        .rows()
    )
    word_totals_df = frequent_df.where("n_words = 0").selectExpr(
        "lang", "count AS all_words"
    )
    return broadcast_join_if_small(
        ranked_df, word_totals_df, ["lang"], "inner", "phrase"
    ).selectExpr(
        "lang",
        "phrases_through AS rank",
        "phrase",
        "count",
        "head_count",
        "tail_count",
        "all_words",
        "score",
        "cut",
    )
