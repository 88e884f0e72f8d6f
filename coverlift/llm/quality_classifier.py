"""Score document quality by multiple-instance learning over passages, using only document-level labels.

Each document is a bag of passages. The network in `attention` learns which passages determine the label,
so one low-quality passage can dominate a long document's score instead of being averaged out.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlift.llm.attention import Network, NetworkSettings, train
from coverlift.llm.batches import to_list_array, to_struct_array, text_udf
from coverlift.llm.frames import document_key, unwrap_row, wrap_row
from coverlift.llm.words import (
    GOLDEN_RATIO_64,
    Words,
    byte_histograms,
    expand_counts,
    hash_spans,
    split_words,
)
from coverlift.sources.scratch import truncate_lineage

WORD_BUCKETS = 256
N_FEATURES = 256 + WORD_BUCKETS + 3
PASSAGES_AT_ONCE = 1024


@dataclass(frozen=True)
class ClassifierSettings:
    """
    Attributes:
        passage_words: Maximum words per passage. Each text is split evenly into as few passages as possible.
        max_training_docs, max_training_bytes: Limits on the sample of labelled documents used for
            training. Documents are sampled by hash and are never truncated.
    """

    passage_words: int = 128
    max_training_docs: int = 8_000
    max_training_bytes: int = 24 << 20
    network: NetworkSettings = NetworkSettings()


@dataclass(frozen=True)
class QualityClassifier:
    network: Network
    passage_words: int

    def score(self, texts: pa.Array) -> pa.Array:
        features, bag_sizes = extract_passage_features(texts, self.passage_words)
        output = self.network.forward(features, bag_sizes)
        weights = to_list_array(
            np.repeat(np.arange(len(bag_sizes)), bag_sizes),
            len(bag_sizes),
            pa.array(output.attention),
        )
        return to_struct_array({"score": output.scores, "attention": weights})


def _sqrt_frequencies(counts: np.ndarray) -> np.ndarray:
    return np.sqrt(
        counts / np.maximum(counts.sum(axis=1, keepdims=True), 1), dtype=np.float32
    )


def _features(
    words: Words, word_offsets: np.ndarray, byte_offsets: np.ndarray
) -> np.ndarray:
    """Compute a feature row for each of the consecutive passages delimited by the offsets."""
    n_words = np.diff(word_offsets)
    word_slice = slice(word_offsets[0], word_offsets[-1])
    base = byte_offsets[0]
    passage_indices = np.repeat(np.arange(len(n_words)), n_words)
    hashes = hash_spans(
        words.data[base : byte_offsets[-1]],
        words.starts[word_slice] - base,
        words.ends[word_slice] - base,
    )
    bucket_indices = passage_indices * WORD_BUCKETS + (hashes % WORD_BUCKETS).view(
        np.int64
    )
    word_counts = np.bincount(
        bucket_indices, minlength=len(n_words) * WORD_BUCKETS
    ).reshape(-1, WORD_BUCKETS)
    unique_indices = np.unique(
        hashes + passage_indices.astype(np.uint64) * GOLDEN_RATIO_64, return_index=True
    )[1]
    repeat_ratio = (
        n_words - np.bincount(passage_indices[unique_indices], minlength=len(n_words))
    ) / np.maximum(n_words, 1)
    summary_stats = np.array(
        [
            np.log1p(n_words) / 5,
            repeat_ratio,
            np.log(np.diff(byte_offsets) / (n_words + 1)) / 2,
        ],
        np.float32,
    )
    return np.hstack(
        [
            _sqrt_frequencies(byte_histograms(words.data, byte_offsets)),
            _sqrt_frequencies(word_counts),
            summary_stats.T,
        ]
    )


def extract_passage_features(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one feature row per passage and the passage count of each text. A text without words has one passage.

    The features are the passage's byte frequencies, hashed word frequencies, length, fraction of repeated
    words and mean word length.
    """
    words = split_words(texts)
    bag_sizes = np.maximum(-(-words.counts // passage_words), 1)
    doc_indices, passage_indices = expand_counts(bag_sizes)
    word_offsets = np.append(
        words.bounds[doc_indices]
        - (-passage_indices * words.counts[doc_indices] // bag_sizes[doc_indices]),
        len(words),
    )
    byte_offsets = np.append(words.offsets[doc_indices], len(words.data))
    non_first_passages = np.flatnonzero(passage_indices)
    byte_offsets[non_first_passages] = words.starts[word_offsets[non_first_passages]]

    features = np.empty((len(doc_indices), N_FEATURES), np.float32)
    for start in range(0, len(doc_indices), PASSAGES_AT_ONCE):
        end = start + PASSAGES_AT_ONCE
        features[start:end] = _features(
            words, word_offsets[start : end + 1], byte_offsets[start : end + 1]
        )
    return features, bag_sizes


def _serialise_features(passage_words: int, texts: pa.Array) -> pa.Array:
    features, bag_sizes = extract_passage_features(texts, passage_words)
    return pa.array(
        [bag.tobytes() for bag in np.split(features, np.cumsum(bag_sizes))[:-1]],
        pa.binary(),
    )


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, settings: ClassifierSettings
) -> DataFrame:
    """Return ``text``, ``label`` and ``draw`` for a bounded sample. Only keys and sizes are shuffled to select it."""
    targets_df = (
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    sizes_df = docs.select(
        document_key(), F.expr("coalesce(octet_length(text), 0) AS size")
    ).distinct()
    labelled_df = sizes_df.where(f"size <= {settings.max_training_bytes}").join(
        targets_df, F.expr("key.doc_id = doc_id")
    )
    candidates_df = (
        labelled_df.withColumn("draw", F.xxhash64("key"))
        .orderBy("draw")
        .limit(settings.max_training_docs)
    )
    sample_df = candidates_df.selectExpr("*", "sum(size) OVER (ORDER BY draw) AS used")
    sample_df = truncate_lineage(
        sample_df.where(f"used <= {settings.max_training_bytes}").select(
            "key", "label", "draw"
        )
    )
    return (
        docs.select(document_key(), "text")
        .join(F.broadcast(sample_df), "key")
        .drop("key")
        .distinct()
    )


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    settings: ClassifierSettings = ClassifierSettings(),
) -> QualityClassifier:
    """Train a classifier to predict ``quality`` (0 or 1) from text, joining ``labels`` to ``docs`` on ``doc_id``.

    Null labels and null ids are ignored, conflicting labels for a document are averaged, and duplicate
    rows count once. If there are no labelled documents, the classifier scores everything 0.5.
    """
    features_udf = text_udf(
        partial(_serialise_features, settings.passage_words), "binary"
    )
    sample_df = _sample_training_docs(docs, labels, settings).select(
        "draw", "label", features_udf("text").alias("features")
    )
    bags = sample_df.toArrow().sort_by("draw")
    instances = np.frombuffer(
        b"".join(bag.as_buffer() for bag in bags["features"]), np.float32
    )
    bag_sizes = pc.binary_length(bags["features"]).to_numpy() // (
        N_FEATURES * instances.itemsize
    )
    network = train(
        instances.reshape(-1, N_FEATURES),
        bag_sizes,
        bags["label"].to_numpy(),
        settings.network,
    )
    return QualityClassifier(network, settings.passage_words)


def with_quality_score(docs: DataFrame, classifier: QualityClassifier) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``attention``, the weights of the passages in order.

    Both depend only on the full ``text``, so duplicate rows get equal scores. Null text is scored as empty text:
    a single passage without words. Very long texts are processed in full, `PASSAGES_AT_ONCE` passages at a time. Empty
    input returns an empty DataFrame. Other columns are preserved, unless they share a name with an added column.
    """
    score_udf = text_udf(classifier.score, "score double, attention array<double>")
    scored_df = docs.select(wrap_row(), score_udf("text").alias("found"))
    return unwrap_row(scored_df.select("row", "found.*"), "score", "attention")
