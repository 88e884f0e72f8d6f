"""Filter out documents whose text statistics are outliers for their language and source.

Two fixed rules first reject very short and highly repetitive texts. The remaining texts are converted to
feature vectors of transformed statistics. A robust location and scatter is estimated for each language and
source, tolerating up to 40% contamination of the group, and documents with too large a Mahalanobis distance
are rejected. Each estimate is shrunk towards the language-level estimate, which is in turn shrunk towards
the corpus-level one, so a source's own estimate gains weight as its sample size grows.
"""

from dataclasses import dataclass, replace
from statistics import NormalDist
from string import ascii_uppercase, digits, punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlift.llm.batches import to_struct_array, text_udf, iter_word_chunks
from coverlift.llm.frames import document_key, unwrap_row, wrap_row
from coverlift.llm.robust import (
    McdSettings,
    chi_square_quantile,
    fit_mcd,
    shrink_estimates,
    with_squared_distance,
)
from coverlift.llm.words import (
    GOLDEN_RATIO_64,
    byte_histograms,
    find_sorted,
    not_white_space,
    hash_spans,
    to_utf8_buffer,
)
from coverlift.operators.skew import broadcast_join_if_small
from coverlift.sources.scratch import stored

# UTF-8 byte values counted by each statistic. A code point has exactly one byte outside 0x80 to 0xBF.
_BYTE_CLASSES = {
    "word_chars": [
        byte for byte in range(256) if byte >> 6 != 2 and byte not in b" \t\n\v\f\r"
    ],
    "n_symbols": list(b"#*$%&|<>"),
    "n_punctuation": list(punctuation.encode()),
    "n_capitals": list(ascii_uppercase.encode()),
    "n_digits": list(digits.encode()),
}
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_punctuation",
    "n_capitals",
    "n_digits",
)

# Feature expression -> the count it is relative to. The square root stabilises the variance of a proportion.
# Document length is excluded because it does not indicate poor quality.
_FEATURE_EXPRESSIONS = {
    "ln(word_chars / n_words)": "word_chars",
    "sqrt(n_symbols / word_chars)": "word_chars",
    "sqrt(n_punctuation / word_chars)": "word_chars",
    "sqrt(n_capitals / word_chars)": "word_chars",
    "sqrt(n_digits / word_chars)": "word_chars",
    "sqrt(n_dup_lines / n_lines)": "n_lines",
    "sqrt(n_repeat_words / n_words)": "n_words",
}
_LENGTH_STATISTICS = ("n_words", "word_chars", "n_lines")
# Quantisation steps per unit for computing medians. All values lie between 0 and 22, which bounds the histogram size.
_QUANTISATION_STEPS = 10_000
_ORIGIN_EXPR = "to_json(array(string(lang), string(source))) AS origin"


@dataclass(frozen=True)
class QualitySettings:
    """
    Attributes:
        min_words, max_repeat_percent: Thresholds for the fixed rules.
        confidence: Documents beyond this chi-square quantile of the squared distance are rejected.
        ridge: Minimum spread of a feature, as a fraction of its robust spread across the corpus.
        tied_steps: Sets a spread floor for tied features. Most texts have no digits or duplicate lines, so
            those features have zero spread in the support set. The floor is this multiple of the change one
            occurrence causes in a median-length text, scaled by the fraction of tied texts.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    confidence: float = 1 - 1e-7
    ridge: float = 0.1
    tied_steps: float = 1.5
    estimator: McdSettings = McdSettings()


class FeatureScales(NamedTuple):
    """Corpus-wide statistics: each feature's scale and minimum spread, and the median word count."""

    units: np.ndarray
    min_spreads: np.ndarray
    usual_words: float


def _count_lines(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines and how many duplicate an earlier line. Texts must end with a line feed."""
    ends = np.flatnonzero(data == ord("\n"))
    starts = np.concatenate([[0], ends[:-1] + 1])
    has_word = np.logical_or.reduceat(not_white_space(data), starts)
    starts, ends = starts[has_word], ends[has_word]
    n_lines = np.diff(np.searchsorted(starts, offsets))
    doc_indices = np.repeat(np.arange(len(n_lines), dtype=np.uint32), n_lines)
    unique_indices = np.unique(
        hash_spans(data, starts, ends) + doc_indices * GOLDEN_RATIO_64,
        return_index=True,
    )[1]
    return n_lines, n_lines - np.bincount(
        doc_indices[unique_indices], minlength=len(n_lines)
    )


def _count_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's words and how many belong to a word trigram that occurs more than once in that text."""
    (n_words, n_repeats), chunks = np.zeros((2, len(texts)), np.int64), []
    for rows, word_offset, words in iter_word_chunks(texts, overlap=2):
        starts, trigram_hashes = words.shingles(3)
        doc_indices = (rows.start + words.texts[starts]).astype(np.uint32)
        chunks.append(
            (
                doc_indices,
                (word_offset + starts).astype(np.int32),
                trigram_hashes + doc_indices * GOLDEN_RATIO_64,
            )
        )
        n_words[rows] = word_offset + words.counts

    trigram_hashes = np.concatenate([trigram_hashes for _, _, trigram_hashes in chunks])
    trigram_hashes.sort()
    is_duplicate = trigram_hashes[1:] == trigram_hashes[:-1]
    repeated_hashes = trigram_hashes[1:][
        np.diff(is_duplicate, prepend=False) & is_duplicate
    ]
    last_position = -3
    for doc_indices, starts, trigram_hashes in chunks:
        is_repeated = find_sorted(repeated_hashes, trigram_hashes) >= 0
        positions = (
            doc_indices[is_repeated].astype(np.int64) << 32 | starts[is_repeated]
        )
        # Count only the words not already covered by the previous repeated trigram.
        np.add.at(
            n_repeats,
            doc_indices[is_repeated],
            np.minimum(np.diff(positions, prepend=last_position), 3),
        )
        last_position = positions[-1] if len(positions) else last_position
    return n_words, n_repeats


def _compute_statistics(texts: pa.Array) -> pa.Array:
    data, offsets = to_utf8_buffer(pc.binary_join_element_wise(texts, "", "\n"))
    byte_counts = byte_histograms(data, offsets)
    stats = {
        name: byte_counts[:, byte_values].sum(axis=1)
        for name, byte_values in _BYTE_CLASSES.items()
    }
    stats["n_lines"], stats["n_dup_lines"] = _count_lines(data, offsets)
    stats["n_words"], stats["n_repeat_words"] = _count_words(texts)
    return to_struct_array({name: stats[name] for name in STATISTICS})


def _measure_documents(docs: DataFrame, settings: QualitySettings) -> DataFrame:
    stats_udf = text_udf(
        _compute_statistics, ", ".join(f"{name} long" for name in STATISTICS)
    )
    language_col = F.expr("to_json(array(string(lang))) AS language")
    stats_df = docs.select(
        document_key(),
        language_col,
        F.expr(_ORIGIN_EXPR),
        stats_udf("text").alias("counts"),
    )
    too_repetitive = (
        f"100 * counts.n_repeat_words > {settings.max_repeat_percent} * counts.n_words"
    )
    base_failed_expr = f"counts.n_words < {max(settings.min_words, 1)} OR {too_repetitive} AS base_failed"
    return stats_df.selectExpr("* EXCEPT (counts)", "counts.*", base_failed_expr)


def _weighted_median(values: np.ndarray, counts: np.ndarray) -> float:
    return (
        np.quantile(values, 0.5, weights=counts, method="inverted_cdf")
        if len(values)
        else 0.0
    )


def _fit_scales(passed_df: DataFrame, settings: QualitySettings) -> FeatureScales:
    """Estimate feature scales from medians and median absolute deviations, using exact histograms of quantised values."""
    metrics = [
        *_FEATURE_EXPRESSIONS,
        *(f"ln({length_stat})" for length_stat in _LENGTH_STATISTICS),
    ]
    exploded_df = passed_df.selectExpr(
        f"posexplode(array({', '.join(metrics)})) AS (measure, value)"
    )
    value_counts = (
        exploded_df.groupBy(
            "measure",
            F.rint(F.col("value") * _QUANTISATION_STEPS) / _QUANTISATION_STEPS,
        )
        .count()
        .toArrow()
    )
    metric_indices, values, counts = (
        column.to_numpy() for column in value_counts.columns
    )
    histograms = {
        name: (values[metric_indices == i], counts[metric_indices == i])
        for i, name in enumerate(metrics)
    }
    median_lengths = {
        length_stat: np.exp(_weighted_median(*histograms[f"ln({length_stat})"]))
        for length_stat in _LENGTH_STATISTICS
    }

    spreads, floors = [], []
    for feature, length_stat in _FEATURE_EXPRESSIONS.items():
        values, counts = histograms[feature]
        deviations = np.abs(values - _weighted_median(values, counts))
        tied_fraction = (
            np.average(deviations == 0, weights=counts) if len(values) else 1
        )
        spreads.append(
            _weighted_median(deviations, counts) / NormalDist().inv_cdf(0.75)
        )
        floors.append(
            tied_fraction * settings.tied_steps / np.sqrt(median_lengths[length_stat])
        )
    return FeatureScales(
        np.add(spreads, floors),
        np.multiply(spreads, settings.ridge) + floors,
        median_lengths["n_words"],
    )


def _with_scaled_features(stats_df: DataFrame, scales: FeatureScales) -> DataFrame:
    scaled_exprs = (
        f"{feature} / {scale}D"
        for feature, scale in zip(_FEATURE_EXPRESSIONS, scales.units, strict=True)
    )
    return stats_df.selectExpr(
        "*",
        *(
            f"if(base_failed, NULL, {expr}) AS x{i}"
            for i, expr in enumerate(scaled_exprs)
        ),
    )


def _flag_outliers(docs: DataFrame, settings: QualitySettings) -> DataFrame:
    stats_df = stored(_measure_documents(docs, settings))
    n_features = len(_FEATURE_EXPRESSIONS)
    passed_df = stored(
        stats_df.where("NOT base_failed")
        .withColumn("key", F.col("key.digest"))
        .distinct()
    )
    scales = _fit_scales(passed_df, settings)
    mcd_settings = replace(
        settings.estimator, min_spread=tuple(scales.min_spreads / scales.units)
    )

    scopes_expr = "posexplode(array(origin, language, '[]')) AS (width, scope)"
    estimates = fit_mcd(
        _with_scaled_features(passed_df, scales).selectExpr("*", scopes_expr),
        n_features,
        mcd_settings,
    )
    hierarchy_df = (
        passed_df.select("origin", "language")
        .distinct()
        .selectExpr("origin AS member", scopes_expr)
    )
    shrunk_estimates = shrink_estimates(
        estimates, hierarchy_df, n_features, mcd_settings
    )

    features_df = _with_scaled_features(stats_df, scales).selectExpr(
        "*", "origin AS scope"
    )
    features_df = with_squared_distance(
        features_df, shrunk_estimates, n_features, "left"
    )
    # Scale down the distance for short texts: their proportions vary more than those used to estimate the scatter.
    distance = F.expr(
        f"sqrt(squared_distance * least(n_words / {scales.usual_words}D, 1))"
    )
    threshold = chi_square_quantile(settings.confidence, n_features) ** 0.5
    return features_df.withColumn("distance", distance).selectExpr(
        "*", f"NOT base_failed AND distance <= {threshold}D AS kept"
    )


def evaluate_quality(
    docs: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return one row per input row, with ``doc_id``, the `STATISTICS`, ``base_failed``, ``kept`` and ``distance``.

    Words are delimited by ASCII whitespace. ``word_chars`` counts their code points,
    ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` the words in trigrams that occur more than once in the text.

    Null text is treated as empty and fails the fixed rules. Rows that fail them have a null ``distance`` and
    are excluded from the estimates. A null ``lang`` or ``source`` is treated as a distinct value. Duplicate
    texts within a group get the same result and count once in its estimate, so heavy duplication cannot bias
    it. Points tied at the cutoff of an estimate's support set share the remaining weight. Very long texts are
    processed in full, in chunks. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    flagged_df = _flag_outliers(docs, settings)
    return flagged_df.select(
        "key.doc_id",
        *STATISTICS[:5],
        "base_failed",
        "kept",
        "distance",
        *STATISTICS[5:],
    )


def filter_by_quality(
    docs: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as ``kept``, with all their columns.

    Text statistics are computed once. Texts are shuffled only if there are too many rejected keys to broadcast.
    """
    rejected_df = stored(
        _flag_outliers(docs, settings)
        .where("NOT kept")
        .select("key", "origin")
        .distinct()
    )
    keyed_df = docs.select(document_key(), F.expr(_ORIGIN_EXPR), wrap_row())
    return unwrap_row(
        broadcast_join_if_small(
            keyed_df, rejected_df, ["key", "origin"], "left_anti", "key"
        )
    )
