"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text, pre-aggregating within each task before one global
aggregation. The model is a languages-by-buckets matrix of log probabilities whose size is independent of the
corpus size. It is broadcast, and each batch of texts is scored against it as a sparse count matrix.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlift.llm.batches import slice_by_bytes, to_struct_array, text_udf
from coverlift.llm.frames import unwrap_row, wrap_row
from coverlift.session import in_tasks

UNDETERMINED_LANGUAGE = "und"
MAX_NGRAM_ORDER = 3
BUCKET_BITS = 16
SMOOTHING = 0.1
# Size limit for the broadcast matrix: 1,024 languages at the default bucket count.
MAX_MODEL_CELLS = 1 << 26
_CELLS_PER_TASK = 1 << 23
# Small enough for one chunk's arrays to fit in the CPU cache.
_CHARACTERS_AT_ONCE = 1 << 15
# An odd number near 2^32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def hash_ngrams(texts: pa.Array, bucket_bits: int) -> Iterator[np.ndarray]:
    """Yield a packed key for each n-gram of the lowercased texts, in chunks of bounded size.

    The low bits of a key hold the hash bucket and the high bits hold the text index. Non-letter ASCII
    characters are treated as spaces, and each text is padded with one space on either side.
    """
    texts = pc.utf8_lower(texts)
    padded = "".join(f" {text} " for text in texts.to_pylist())
    bounds = np.concatenate([[0], np.cumsum(pc.utf8_length(texts).to_numpy() + 2)])
    text_indices = np.arange(
        len(texts),
        dtype=np.uint32 if len(texts) << bucket_bits <= 1 << 32 else np.int64,
    )
    for start in range(0, len(padded), _CHARACTERS_AT_ONCE):
        codepoints = np.frombuffer(
            padded[start : start + _CHARACTERS_AT_ONCE + MAX_NGRAM_ORDER - 1].encode(
                "utf-32-le"
            ),
            "<u4",
        )
        codepoints = np.where(
            (codepoints >= 0x80) | (codepoints - ord("a") < 26), codepoints, ord(" ")
        )
        text_bits = np.repeat(
            text_indices << bucket_bits,
            np.diff(np.clip(bounds, start, start + len(codepoints))),
        )
        hashes = np.full(_CHARACTERS_AT_ONCE, _HASH_MULTIPLIER)
        keys = []
        for order in range(MAX_NGRAM_ORDER):
            lookahead = slice(order, order + _CHARACTERS_AT_ONCE)
            end_text_bits = text_bits[lookahead]
            hashes = (
                hashes[: len(end_text_bits)] ^ codepoints[lookahead]
            ) * _HASH_MULTIPLIER
            keys.append(
                (end_text_bits | hashes >> (32 - bucket_bits))[
                    end_text_bits == text_bits[: len(end_text_bits)]
                ]
            )
        yield np.concatenate(keys)


def count_ngrams(
    texts: pa.Array, bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each chunk of `hash_ngrams` as a sparse count matrix: (text index, bucket, count), sorted by text."""
    for keys in hash_ngrams(texts, bucket_bits):
        unique_keys, counts = np.unique(keys, return_counts=True)
        yield unique_keys >> bucket_bits, (unique_keys & (1 << bucket_bits) - 1).astype(
            np.intp
        ), counts


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model. ``log_probabilities`` has one row per language, in sorted order, and one column per bucket."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    bucket_bits: int

    def predict(self, texts: pa.Array) -> pa.Array:
        scores = np.repeat(self.log_priors[:, None], len(texts), axis=1)
        for rows, buckets, counts in count_ngrams(texts, self.bucket_bits):
            row_starts = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
            counts = counts.astype(float)
            for language_index, weights in enumerate(self.log_probabilities):
                scores[language_index, rows[row_starts]] += np.add.reduceat(
                    counts * weights.take(buckets), row_starts
                )
        best = np.full(len(texts), len(self.languages))
        posterior = np.zeros(len(texts))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            best[has_letter] = scores.argmax(axis=0)[has_letter]
            posterior[has_letter] = (
                1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)[has_letter]
            )
        return to_struct_array(
            {
                "lang_pred": pa.array([*self.languages, UNDETERMINED_LANGUAGE]).take(
                    best
                ),
                "score": posterior,
            }
        )


def _count_by_language(
    bucket_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}

    def flush_totals():
        while totals:
            language, counts = totals.popitem()
            buckets = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(buckets)),
                    "bucket": buckets,
                    "n": counts[buckets],
                }
            )

    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            bucket_counts = totals.setdefault(
                language, np.zeros(1 << bucket_bits, np.int64)
            )
            for text_slice in slice_by_bytes(texts):
                for keys in hash_ngrams(texts[text_slice], bucket_bits):
                    np.add.at(bucket_counts, keys & len(bucket_counts) - 1, 1)
            if len(totals) << bucket_bits > _CELLS_PER_TASK:
                yield from flush_totals()
    yield from flush_totals()


def fit_language_model(
    docs: DataFrame, bucket_bits: int = BUCKET_BITS, smoothing: float = SMOOTHING
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns of all rows, including duplicates.

    Rows with a null ``lang`` or no letters are ignored. Raises `ValueError` if there are so many languages
    that the matrix would exceed `MAX_MODEL_CELLS`; reduce ``bucket_bits`` in that case.
    """
    labelled = (
        docs.where(F.col("text").rlike(r"\p{L}"))
        .selectExpr("string(lang) AS lang", "text")
        .dropna()
    )
    max_languages = MAX_MODEL_CELLS >> bucket_bits
    doc_counts = dict(
        labelled.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages do not fit a model with {bucket_bits} bucket bits"
        )
    languages = sorted(doc_counts)

    count_partition = in_tasks(partial(_count_by_language, bucket_bits))
    partial_counts = labelled.mapInArrow(
        count_partition, "lang string, bucket long, n long"
    )
    bucket_totals = (
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    counts = np.zeros((len(languages), 1 << bucket_bits), np.float32)
    language_indices = pc.index_in(
        bucket_totals["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[language_indices, bucket_totals["bucket"].to_numpy()] = bucket_totals[
        "n"
    ].to_numpy()

    # Ignore n-grams unseen in training: they carry no signal, and smoothing them would favour the
    # language with the least data.
    seen = counts.any(axis=0)
    counts += smoothing
    log_probabilities = (
        np.log(counts / counts.sum(axis=1, where=seen, keepdims=True)) * seen
    )
    priors = np.array([doc_counts[language] for language in languages], float)
    return LanguageModel(
        tuple(languages), np.log(priors / priors.sum()), log_probabilities, bucket_bits
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its posterior probability ``score``, predicted from the ``text`` column alone.

    A text that is null or has no letters gets `UNDETERMINED_LANGUAGE` with score 0, as does every text if the
    model has no languages. Ties go to the language that sorts first. Very long texts are processed in full,
    one chunk at a time. Duplicate rows get identical results, and empty input produces empty output. Other
    columns are preserved, except that existing ``lang_pred`` and ``score`` columns are replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    predict_udf = text_udf(
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
    )
    predictions = docs.select(wrap_row(), predict_udf("text").alias("prediction"))
    return unwrap_row(predictions.select("row", "prediction.*"), "lang_pred", "score")
