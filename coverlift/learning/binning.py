"""Bin feature vectors and pack them into a few small integer codes per row, making full passes cheap.

Tree splits only need a value's bin index. The bin indices of several features are packed into one
mixed-radix code, and each feature's histogram can be recovered from the histogram of that code.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import cache, partial
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row

from coverlift.learning.draws import sample_rows_for_binning
from coverlift.learning.encoding import FEATURES_COLUMN
from coverlift.session import in_tasks

# Approximate sample size for computing bin edges, as in MLlib. All rows are then binned and used for training.
BIN_SAMPLE_ROWS = 10_000
MAX_CODE_VALUES = 2048
BATCHES_PER_BLOCK = 5


class BinnedBlock(NamedTuple):
    """A block of rows: packed ``codes`` per feature group, -1/+1 labels (``signs``) and current ensemble ``margins``."""

    codes: np.ndarray
    signs: np.ndarray
    margins: np.ndarray


class FeatureBins:
    """Bin definitions for each feature, and the ``groups`` of features that are packed into one code.

    Continuous features are binned by the edges in ``borders``. Categorical features have one bin per category.
    """

    def __init__(
        self, bin_counts: Sequence[int], bin_edges: dict[int, np.ndarray]
    ) -> None:
        self.sizes = np.array(bin_counts)
        self.borders = bin_edges
        self.is_category = ~np.isin(np.arange(len(bin_counts)), list(bin_edges))
        self.groups: list[list[int]] = []
        for feature_idx in np.argsort(-self.sizes, kind="stable").tolist():
            candidate_groups = [
                group
                for group in self.groups
                if self.width([*group, feature_idx]) <= MAX_CODE_VALUES
            ]
            if candidate_groups:
                candidate_groups[0].append(feature_idx)
            else:
                self.groups.append([feature_idx])
        self.places = {
            feature_idx: (
                group_idx,
                self.width(group[offset + 1 :]),
                self.width([feature_idx]),
            )
            for group_idx, group in enumerate(self.groups)
            for offset, feature_idx in enumerate(group)
        }

    def width(self, feature_indices: list[int]) -> int:
        """Return the cardinality of a code that packs the given features."""
        return math.prod(self.sizes[feature_indices].tolist())

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        codes = np.zeros((len(self.groups), len(vectors)), np.uint16)
        for code, group in zip(codes, self.groups, strict=True):
            for feature_idx in group:
                values = vectors[:, feature_idx]
                bin_indices = (
                    values
                    if self.is_category[feature_idx]
                    else np.searchsorted(self.borders[feature_idx], values)
                )
                code[:] = code * self.sizes[feature_idx] + bin_indices
        return codes

    def reader(self, codes: np.ndarray) -> Callable[[int], np.ndarray]:
        """Return a memoised function that decodes a feature's per-row bin indices from ``codes``."""

        @cache
        def get_bin_indices(feature_idx: int) -> np.ndarray:
            group_idx, stride, num_bins = self.places[feature_idx]
            quotient = codes[group_idx] // stride
            # In NumPy, integer division by a constant is much faster than modulo.
            return quotient - quotient // num_bins * num_bins

        return get_bin_indices

    def by_bin(self, code_histograms: Sequence[np.ndarray]) -> np.ndarray:
        """Marginalise each group's per-code histogram into per-bin histograms, concatenated in feature order."""
        feature_histograms = {}
        for histogram, group in zip(code_histograms, self.groups, strict=True):
            for feature_idx in group:
                reshaped = histogram.reshape(
                    self.sizes[feature_idx], -1, histogram.shape[-1]
                )
                feature_histograms[feature_idx], histogram = np.einsum(
                    "ijk->ik", reshaped
                ), reshaped.sum(axis=0)
        return np.concatenate(
            [
                feature_histograms[feature_idx]
                for feature_idx in sorted(feature_histograms)
            ]
        )

    def by_position(self, bin_histograms: np.ndarray) -> np.ndarray:
        """Reshape concatenated per-bin histograms into one zero-padded row per feature."""
        bin_mask = np.arange(self.sizes.max()) < self.sizes[:, None]
        padded = np.zeros((*bin_histograms.shape[:-1], *bin_mask.shape))
        padded[..., bin_mask] = bin_histograms
        return padded


def _vectors_to_matrix(vectors: pa.ListArray, num_features: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, num_features)


def _compute_bin_edges(
    sample: np.ndarray, expected_rows: float, bins: int
) -> np.ndarray:
    """Compute equal-frequency bin edges. Any shortfall in the sample relative to ``expected_rows`` counts as zeros."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (zero_count := expected_rows - counts.sum()) > 0.5:
        zero_idx = np.searchsorted(values, 0)
        values = np.insert(values, zero_idx, 0)
        counts = np.insert(counts.astype(float), zero_idx, zero_count)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= bins:
        return midpoints
    edges, target_count = [], expected_rows / bins
    for midpoint, (cum_count, next_cum_count) in zip(
        midpoints, pairwise(np.cumsum(counts).tolist()), strict=True
    ):
        if abs(cum_count - target_count) < abs(next_cum_count - target_count):
            edges.append(midpoint)
            target_count += expected_rows / bins
    return np.array(edges)


def fit_bins(
    train_df: DataFrame, row_count: int, max_bins: int, seed: int
) -> FeatureBins:
    """Compute the bins that MLlib's tree learners would use for the encoded rows."""
    ml_attrs = train_df.schema[FEATURES_COLUMN].metadata["ml_attr"]
    num_features = ml_attrs["num_attrs"]
    bin_counts = {
        attr["idx"]: len(attr["vals"]) for attr in ml_attrs["attrs"].get("nominal", [])
    }
    fraction = min(1.0, max(BIN_SAMPLE_ROWS, max_bins**2) / row_count)
    (sample,) = (
        sample_rows_for_binning(train_df, fraction, seed)
        .select(vector_to_array(FEATURES_COLUMN))
        .toArrow()
        .columns
    )
    bin_edges = {
        feature_idx: _compute_bin_edges(
            values, fraction * row_count, min(max_bins, row_count)
        )
        for feature_idx, values in enumerate(
            _vectors_to_matrix(sample.combine_chunks(), num_features).T
        )
        if feature_idx not in bin_counts
    }
    bin_counts |= {
        feature_idx: len(edges) + 1 for feature_idx, edges in bin_edges.items()
    }
    return FeatureBins(
        [bin_counts[feature_idx] for feature_idx in range(num_features)], bin_edges
    )


def _pack_blocks(
    bins: FeatureBins, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    binned_batches = (
        (
            bins.codes(_vectors_to_matrix(batch[FEATURES_COLUMN], len(bins.sizes))),
            batch["sign"].to_numpy(),
        )
        for batch in batches
    )
    while block_batches := list(islice(binned_batches, BATCHES_PER_BLOCK)):
        codes, signs = (
            np.concatenate(arrays, axis=-1).tobytes()
            for arrays in zip(*block_batches, strict=True)
        )
        yield pa.record_batch({"codes": [codes], "signs": [signs]})


def _unpack_block(row: Row) -> BinnedBlock:
    signs = np.frombuffer(row.signs, np.int8)
    return BinnedBlock(
        np.frombuffer(row.codes, np.uint16).reshape(-1, len(signs)),
        signs,
        np.zeros(len(signs)),
    )


def binned_blocks(train_df: DataFrame, bins: FeatureBins) -> RDD:
    """Convert the encoded rows to an RDD of `BinnedBlock`s, preserving their partitioning."""
    sign_col = (2 * train_df["target"] - 1).cast("tinyint").alias("sign")
    features_df = train_df.select(
        sign_col, vector_to_array(FEATURES_COLUMN).alias(FEATURES_COLUMN)
    )
    return features_df.mapInArrow(
        in_tasks(partial(_pack_blocks, bins)), "codes binary, signs binary"
    ).rdd.map(_unpack_block)
