"""Sample documents that resemble a target corpus using importance resampling (Xie et al., 2023).

The corpus and the target are each modelled as a bag of hashed word n-grams. The log ratio of the two models
is a small array, and a document's weight is the sum of the log ratios of its features. Adding Gumbel noise and
taking the top scores samples without replacement, in proportion to the importance weights. Weights and scores
are integers scaled by 1000, and the noise is derived from a hash of the id, so sampling is deterministic.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlift.llm.batches import (
    SLICE_BYTES,
    to_struct_array,
    text_udf,
    iter_chunk_overlaps,
    iter_word_chunks,
)
from coverlift.llm.brackets import find_cutoff_row
from coverlift.llm.frames import document_key, unwrap_row, wrap_row
from coverlift.llm.words import Words, letter_or_digit, split_words
from coverlift.operators.frames import union_by_name
from coverlift.operators.ordering import with_global_rank
from coverlift.operators.skew import broadcast_join_if_small
from coverlift.session import in_tasks
from coverlift.sources.scratch import stored

WEIGHT_SCALE = 1000
# Break score ties by ascending id, nulls last. The remaining columns only distinguish rows with the same id.
_TIEBREAK_COLUMNS = ("unnamed", "doc_id", "digest", "row_no")


@dataclass(frozen=True)
class ResamplingSettings:
    """
    Attributes:
        max_ngram: Maximum n-gram length. Features are space-joined word n-grams from length 1 up to this.
        buckets: Number of hash buckets. A feature's bucket is its CRC-32 modulo this. Bounds the broadcast size.
        min_words: Minimum word count for a document to be eligible for sampling.
        percent: Percentage of eligible documents to sample. The sample size is rounded down.
    """

    max_ngram: int = 1
    buckets: int = 10_000
    min_words: int = 20
    percent: int = 10
    seed: int = 2024


def _tokenize(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts), letter_or_digit)


def _features(
    texts: pa.Array, settings: ResamplingSettings
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each chunk and n-gram length, yield the length and every feature's text index and hash bucket."""
    for rows, overlap, words in iter_chunk_overlaps(
        iter_word_chunks(texts, settings.max_ngram - 1, SLICE_BYTES, _tokenize)
    ):
        ngrams = unigrams = words.strings()
        for offset in range(min(settings.max_ngram, len(words))):
            if offset:
                ngrams = pc.binary_join_element_wise(
                    ngrams[:-1], unigrams[offset:], " "
                )
            encoded = ngrams.view(pa.binary()).dictionary_encode()
            checksums = np.fromiter(
                map(zlib.crc32, encoded.dictionary.to_numpy(zero_copy_only=False)),
                np.int64,
            )
            is_valid = words.texts[: len(ngrams)] == words.texts[offset:]
            is_valid[: max(overlap - offset, 0)] = False
            buckets = (checksums % settings.buckets)[
                encoded.indices.to_numpy()[is_valid]
            ]
            yield offset + 1, rows.start + words.texts[offset:][is_valid], buckets


def _count_buckets(
    settings: ResamplingSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(settings.buckets, np.int64)
    for batch in batches:
        for _, _, buckets in _features(batch["text"], settings):
            counts += np.bincount(buckets, minlength=settings.buckets)
    yield pa.record_batch(
        {"bucket": np.flatnonzero(counts), "features": counts[counts > 0]}
    )


def compute_bucket_counts(
    docs: DataFrame, settings: ResamplingSettings = ResamplingSettings()
) -> np.ndarray:
    """Count the features in each hash bucket across all texts. Each task emits at most one count per bucket."""
    count_partition = in_tasks(partial(_count_buckets, settings))
    partial_counts = (
        docs.select("text")
        .dropna()
        .mapInArrow(count_partition, "bucket long, features long")
    )
    buckets, feature_counts = (
        partial_counts.groupBy("bucket").sum("features").toArrow().columns
    )
    counts = np.zeros(settings.buckets, np.int64)
    counts[buckets.to_numpy()] = feature_counts.to_numpy()
    return counts


def compute_log_ratios(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the smoothed target-to-corpus log probability ratio per bucket, scaled by 1000 and rounded down.

    Both arguments are outputs of `compute_bucket_counts`.
    """
    ratios = (
        (target + 1.0)
        * float(corpus.sum() + len(corpus))
        / ((corpus + 1.0) * float(target.sum() + len(target)))
    )
    return np.array([math.floor(WEIGHT_SCALE * math.log(ratio)) for ratio in ratios])


def _compute_importance_weights(
    log_ratios: np.ndarray, settings: ResamplingSettings, texts: pa.Array
) -> pa.Array:
    n_words, n_features, weights = np.zeros((3, len(texts)), np.int64)
    for ngram_length, text_indices, buckets in _features(texts, settings):
        bounds = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        n_words += np.diff(bounds) * (ngram_length == 1)
        n_features += np.diff(bounds)
        weights += np.diff(
            np.concatenate([[0], np.cumsum(log_ratios[buckets])])[bounds]
        )
    return to_struct_array(
        {"n_words": n_words, "n_features": n_features, "weight": weights}
    )


def _score_documents(
    docs: DataFrame, target: DataFrame, settings: ResamplingSettings
) -> DataFrame:
    log_ratios = compute_log_ratios(
        compute_bucket_counts(docs, settings), compute_bucket_counts(target, settings)
    )
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)
    weight_udf = text_udf(
        lambda texts: _compute_importance_weights(
            broadcast_ratios.value, settings, texts
        ),
        "n_words long, n_features long, weight long",
    )
    hash_prefix = (
        f"substring(sha2(concat_ws('', '{settings.seed}:', doc_id), 256), 1, 8)"
    )
    gumbel_noise = f"floor(-{WEIGHT_SCALE} * ln(-ln((double(conv({hash_prefix}, 16, 10)) + 0.5D) / {2**32}D)))"
    weighted = docs.select(document_key(), weight_udf("text").alias("found")).select(
        "key.*", "found.*"
    )
    return weighted.selectExpr(
        "*",
        f"weight + {gumbel_noise} AS score",
        "monotonically_increasing_id() AS row_no",
    )


def _flag_sampled_rows(
    docs: DataFrame, target: DataFrame, settings: ResamplingSettings
) -> DataFrame:
    """Score all rows and flag the sampled ones in the ``drawn`` column."""
    scores = stored(_score_documents(docs, target, settings))
    is_eligible = F.col("n_words") >= settings.min_words
    eligible = scores.where(is_eligible).select("score", *_TIEBREAK_COLUMNS)
    n_eligible = eligible.count()
    if not (sample_size := n_eligible * settings.percent // 100):
        return scores.withColumn("drawn", F.lit(False))
    cutoff = find_cutoff_row(eligible, sample_size, n_eligible, _TIEBREAK_COLUMNS)
    cutoff_tiebreak = F.struct(
        *(
            F.lit(cutoff[name]).cast(scores.schema[name].dataType).alias(name)
            for name in _TIEBREAK_COLUMNS
        )
    )
    meets_cutoff = (F.col("score") > cutoff.score) | (
        F.col("score") == cutoff.score
    ) & (F.struct(*_TIEBREAK_COLUMNS) <= cutoff_tiebreak)
    return scores.withColumn("drawn", is_eligible & meets_cutoff)


def rank_by_importance(
    docs: DataFrame,
    target: DataFrame,
    settings: ResamplingSettings = ResamplingSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` for each row of ``docs``.

    Sampled rows are ranked from 1 by descending score, then by id. ``rank`` is null for all other rows.
    Words are runs of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.

    Null or empty text has no features and a weight of 0. Very long texts are processed in full, in chunks.
    An empty ``target`` is treated as uniform over the buckets. A null id hashes as an empty string and sorts
    last in ties. Duplicate rows are counted separately and get equal scores and consecutive ranks. Other
    columns are ignored, and empty input produces empty output.
    """
    flagged = _flag_sampled_rows(docs, target, settings)
    ranked = with_global_rank(
        flagged.where("drawn").selectExpr("*", "-score AS descending"),
        ["descending", *_TIEBREAK_COLUMNS],
        "rank",
        "size",
    )
    return union_by_name([ranked, flagged.where("NOT drawn")]).select(
        "doc_id", "n_words", "n_features", "weight", "score", "rank"
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    settings: ResamplingSettings = ResamplingSettings(),
) -> DataFrame:
    """Return the rows that `rank_by_importance` samples, with all their columns.

    Only the score range around the cutoff is sorted. Rows with the same id and text are deduplicated.
    """
    sampled_keys = (
        _flag_sampled_rows(docs, target, settings)
        .where("drawn")
        .select(F.struct(*_TIEBREAK_COLUMNS[:3]).alias("key"))
        .distinct()
    )
    keyed_docs = docs.select(document_key(), wrap_row())
    return unwrap_row(
        broadcast_join_if_small(
            keyed_docs, sampled_keys, ["key"], "left_semi", "key"
        ).dropDuplicates(["key"])
    )
