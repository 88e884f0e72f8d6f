"""Histogram-based training of a ``GBTClassifier`` on large datasets.

Each tree level requires a full pass over the data. MLlib caches several objects per row and rebuilds some for
every tree. Here the executors cache blocks of packed bin codes instead, and each pass aggregates row counts and
residual sums per node and bin. Only these histograms are sent to the driver, which selects the splits.

Binning, sampling, loss and split criteria match MLlib, and the result is an MLlib model. Ties in gain go to
the first sampled feature, whereas in MLlib they are decided by floating-point rounding.
"""

import gc
import json
import math
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from operator import add
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame, SparkSession

from coverlift.learning.binning import (
    MAX_CODE_VALUES,
    FeatureBins,
    BinnedBlock,
    binned_blocks,
    fit_bins,
)
from coverlift.learning.draws import sample_feature_subsets
from coverlift.sources.scratch import new_scratch_path

# Each task holds the per-code histograms of a whole level, about 50 MB at this depth. A row's path fits in one byte.
MAX_DEPTH = 8
MIN_ROWS_PER_TASK = 250_000
MAX_ROWS_PER_TASK = 2_000_000
# Each pass applies the newest trees on the fly. After this many trees, their output is added to the cached margins.
TREES_PER_CACHE = 4
TREES_PER_CHECKPOINT = 10 * TREES_PER_CACHE

_NODE_SCHEMA = """treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>,
    rawCount: bigint, gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""


class Split(NamedTuple):
    """A split on the feature at ``position``. Rows in ``left_bins`` go to node ``left``, the rest to ``left + 1``."""

    position: int
    left_bins: list[int]
    gain: float
    left: int


@dataclass
class Node:
    """A tree node with its row count (``rows``) and residual sum (``total``). ``squares`` is NaN at maximum depth."""

    depth: int
    rows: float = 0.0
    total: float = 0.0
    squares: float = math.nan
    split: Split | None = None

    @property
    def mean(self) -> float:
        return self.total / self.rows

    @property
    def variance(self) -> float:
        return self.squares / self.rows - self.mean**2


class TreeRouter(NamedTuple):
    """Compact form of a tree for use in tasks. A row's path has one bit per level, set to 1 for a right branch.

    ``levels`` holds each split's path prefix, feature index and rule: the last left bin for a continuous feature,
    or a per-bin mask of right branches for a categorical one. ``outputs`` holds a value for each complete path.
    """

    levels: list[list[tuple[int, int, int | bytes]]]
    outputs: np.ndarray

    def route(
        self, get_bin_indices: Callable[[int], np.ndarray], row_count: int
    ) -> np.ndarray:
        """Return each row's leaf output. Vectorised column comparisons are much cheaper than per-row node lookups."""
        paths = np.zeros(row_count, np.uint8)
        for splits in self.levels:
            branch_bits = np.zeros(row_count, bool)
            for path, feature_idx, rule in splits:
                bin_indices = get_bin_indices(feature_idx)
                is_right = (
                    bin_indices > rule
                    if isinstance(rule, int)
                    else np.frombuffer(rule, bool).take(bin_indices)
                )
                branch_bits |= (paths == path) & is_right
            paths += paths + branch_bits.view(np.uint8)
        return self.outputs.take(paths)


class Tree(NamedTuple):
    weight: float
    nodes: list[Node]

    def router(self, bins: FeatureBins, values: np.ndarray) -> TreeRouter:
        """Build a router that maps each row to its leaf's entry in ``values``, which is indexed by node id."""
        depth = self.nodes[-1].depth
        levels = [[] for _ in range(depth)]
        outputs = np.zeros(2**depth, values.dtype)
        paths = {0: 0}
        for node_id, node in enumerate(self.nodes):
            path = paths[node_id]
            if node.split is None:
                outputs[path << (depth - node.depth)] = values[node_id]
                continue
            feature_idx, left_bins, _, left_id = node.split
            paths[left_id], paths[left_id + 1] = 2 * path, 2 * path + 1
            right_mask = (
                bin_idx not in left_bins for bin_idx in range(bins.sizes[feature_idx])
            )
            levels[node.depth].append(
                (
                    path,
                    feature_idx,
                    (
                        bytes(right_mask)
                        if bins.is_category[feature_idx]
                        else left_bins[-1]
                    ),
                )
            )
        return TreeRouter(levels, outputs)


def _update_margins(
    bins: FeatureBins, routers: Sequence[TreeRouter], blocks: Iterator[BinnedBlock]
) -> Iterator[BinnedBlock]:
    for block in blocks:
        get_bin_indices = bins.reader(block.codes)
        yield block._replace(
            margins=sum(
                (router.route(get_bin_indices, len(block.signs)) for router in routers),
                block.margins,
            )
        )


def _labels(block: BinnedBlock) -> np.ndarray:
    return block.signs.astype(float)


def _compute_residuals(row_count: int, block: BinnedBlock) -> np.ndarray:
    """Return the negative gradient of the log loss, quantised so that sums are exact and order-independent."""
    scale = 2.0 ** (51 - row_count.bit_length())
    signs = _labels(block)
    return np.rint(4 * scale * signs / (1 + np.exp(2 * signs * block.margins))) / scale


@cache
def _freeze_gc() -> None:
    """Freeze existing objects. Workers run GC after every task, and rescanning modules would cost more than the pass."""
    gc.collect()
    gc.freeze()


def _compute_level_histograms(
    bins: FeatureBins,
    level: TreeRouter,
    newest: Sequence[TreeRouter],
    aim: Callable[[BinnedBlock], np.ndarray],
    blocks: Iterator[BinnedBlock],
) -> Iterator[np.ndarray]:
    """Yield an array with one row per aggregated node: per-bin counts, per-bin target sums and the sum of squares.

    ``level`` maps each row to its node's 0-based slot, or -1 to skip it, and ``aim`` computes the targets. The
    ``newest`` trees are not yet included in the block margins and are applied only to rows that are not skipped.
    """
    _freeze_gc()
    num_slots = int(level.outputs.max()) + 1
    # Store counts in the real part and sums in the imaginary part, so that one operation updates both.
    code_histograms = [
        np.zeros(bins.width(group) * num_slots, complex) for group in bins.groups
    ]
    squares = np.zeros(num_slots)
    for block in blocks:
        slots = level.route(bins.reader(block.codes), len(block.signs))
        if len(active_rows := np.flatnonzero(slots >= 0)) < len(slots):
            slots, block = slots.take(active_rows), BinnedBlock(
                *(array.take(active_rows, axis=-1) for array in block)
            )
        (targets,) = map(aim, _update_margins(bins, newest, [block]))
        squares += np.bincount(slots, targets**2, num_slots)
        increments = 1 + 1j * targets
        for histogram, codes in zip(code_histograms, block.codes, strict=True):
            indices = codes.astype(np.intp)
            np.add.at(
                histogram,
                indices if num_slots == 1 else indices * num_slots + slots,
                increments,
            )
    bin_histograms = bins.by_bin(
        [histogram.reshape(-1, num_slots) for histogram in code_histograms]
    ).T
    yield np.column_stack([bin_histograms.real, bin_histograms.imag, squares])


def _split(
    tree: Tree,
    node: Node,
    bins: FeatureBins,
    histogram: np.ndarray,
    feature_subset: list[int],
    learner: GBTClassifier,
) -> None:
    """Apply the split in ``feature_subset`` that reduces variance most, if it meets the gain and node size minimums."""
    counts, sums = histogram[:, feature_subset]
    means = np.divide(sums, counts, out=np.full(counts.shape, np.inf), where=counts > 0)
    bin_order = np.argsort(
        np.where(bins.is_category[feature_subset, None], means, 0), kind="stable"
    )
    left_counts, left_sums = (
        np.take_along_axis(stat, bin_order, 1).cumsum(1) for stat in (counts, sums)
    )
    right_counts = node.rows - left_counts
    right_sums = node.total - left_sums
    mean_diffs = left_sums / np.maximum(left_counts, 1) - right_sums / np.maximum(
        right_counts, 1
    )
    gains = left_counts * right_counts * (mean_diffs / node.rows) ** 2
    gains[np.minimum(left_counts, right_counts) < learner.getMinInstancesPerNode()] = 0
    best = subset_idx, split_idx = np.unravel_index(gains.argmax(), gains.shape)
    if gains[best] > 0 and gains[best] >= learner.getMinInfoGain():
        node.split = Split(
            feature_subset[subset_idx],
            bin_order[subset_idx, : split_idx + 1].tolist(),
            float(gains[best]),
            len(tree.nodes),
        )
        tree.nodes.append(
            Node(node.depth + 1, float(left_counts[best]), float(left_sums[best]))
        )
        tree.nodes.append(
            Node(node.depth + 1, float(right_counts[best]), float(right_sums[best]))
        )


def fit_binned_gbt(
    learner: GBTClassifier, train_df: DataFrame, row_count: int, side_by_side: int = 1
) -> GBTClassificationModel:
    """Fit ``learner`` on all ``row_count`` encoded, labelled rows. Its feature subset strategy must be a fraction.

    Launching a task costs as much as aggregating several hundred thousand rows, so the cores are divided
    among the ``side_by_side`` concurrent fits. The resulting trees do not depend on the number of tasks.
    """
    spark = train_df.sparkSession
    bins = fit_bins(train_df, row_count, learner.getMaxBins(), learner.getSeed())
    num_features = len(bins.sizes)
    max_depth = learner.getMaxDepth()
    features_per_node = math.ceil(
        float(learner.getFeatureSubsetStrategy()) * num_features
    )
    usable_cores = min(
        spark.sparkContext.defaultParallelism // side_by_side,
        row_count // MIN_ROWS_PER_TASK,
    )
    num_partitions = max(2, usable_cores, math.ceil(row_count / MAX_ROWS_PER_TASK))
    reduce_depth = math.ceil(math.log(num_partitions, 100))
    trees: list[Tree] = []

    def grow_tree(blocks: RDD, newest: Sequence[TreeRouter]) -> Tree:
        tree = Tree(learner.getStepSize() if trees else 1.0, [Node(0)])
        target_fn = partial(_compute_residuals, row_count) if trees else _labels
        feature_subsets = sample_feature_subsets(
            spark,
            learner.getSeed() + len(trees),
            num_features,
            features_per_node,
            2**max_depth - 1,
        )
        # Histogram subtraction: aggregate only the smaller child and derive its sibling from the parent.
        level_ids, aggregated_ids, derived_nodes = [0], [0], {}
        while level_ids:
            slots = np.full(len(tree.nodes), -1)
            slots[aggregated_ids] = np.arange(len(aggregated_ids))
            histogram_rdd = blocks.mapPartitions(
                partial(
                    _compute_level_histograms,
                    bins,
                    tree.router(bins, slots),
                    newest,
                    target_fn,
                )
            )
            histograms = dict(
                zip(
                    aggregated_ids,
                    histogram_rdd.treeReduce(add, reduce_depth),
                    strict=True,
                )
            )
            histograms |= {
                larger_id: parent_histogram - histograms[smaller_id]
                for larger_id, (parent_histogram, smaller_id) in derived_nodes.items()
            }
            aggregated_ids, derived_nodes = [], {}
            for node_id in level_ids:
                node = tree.nodes[node_id]
                histogram = bins.by_position(histograms[node_id][:-1].reshape(2, -1))
                (node.rows, node.total), node.squares = histogram[:, 0].sum(
                    axis=1
                ).tolist(), float(histograms[node_id][-1])
                if node.depth < max_depth and node.variance > 1e-12 * node.mean**2:
                    _split(tree, node, bins, histogram, next(feature_subsets), learner)
                if node.split and node.depth + 1 < max_depth:
                    child_ids = node.split.left, node.split.left + 1
                    smaller_id, larger_id = sorted(
                        child_ids, key=lambda child_id: tree.nodes[child_id].rows
                    )
                    aggregated_ids.append(smaller_id)
                    derived_nodes[larger_id] = histograms[node_id], smaller_id
            level_ids = sorted([*aggregated_ids, *derived_nodes], reverse=True)
        return tree

    cached_rdds = [
        binned_blocks(train_df.coalesce(num_partitions), bins).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
    ]
    try:
        newest: tuple[TreeRouter, ...] = ()
        while len(trees) < learner.getMaxIter():
            if len(newest) == TREES_PER_CACHE:
                blocks, newest = (
                    cached_rdds[-1].mapPartitions(
                        partial(_update_margins, bins, newest)
                    ),
                    (),
                )
                cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
                if len(trees) % TREES_PER_CHECKPOINT == 0:
                    blocks.checkpoint()
            trees.append(tree := grow_tree(cached_rdds[-1], newest))
            newest += (
                tree.router(
                    bins, tree.weight * np.array([node.mean for node in tree.nodes])
                ),
            )
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for blocks in cached_rdds:
            blocks.unpersist()
    return _to_mllib_model(spark, learner, bins, trees)


def _to_node_record(bins: FeatureBins, number: int, node: Node) -> tuple:
    base_fields = (
        number,
        node.mean,
        node.variance,
        [node.rows, node.total, node.squares],
        int(node.rows),
    )
    if node.split is None:
        return *base_fields, -1.0, -1, -1, (-1, [], -1)
    feature_idx, left_bins, gain, left_id = node.split
    if bins.is_category[feature_idx]:
        return (
            *base_fields,
            gain,
            left_id,
            left_id + 1,
            (feature_idx, sorted(map(float, left_bins)), int(bins.sizes[feature_idx])),
        )
    return (
        *base_fields,
        gain,
        left_id,
        left_id + 1,
        (feature_idx, [float(bins.borders[feature_idx][left_bins[-1]])], -1),
    )


def _to_mllib_model(
    spark: SparkSession,
    learner: GBTClassifier,
    bins: FeatureBins,
    trees: Sequence[Tree],
) -> GBTClassificationModel:
    """Build an MLlib model via scratch storage, since MLlib only accepts external trees in its persisted format."""

    def build_metadata(class_name: str, params: dict, **extra_fields) -> str:
        provenance = {
            "timestamp": int(1000 * time.time()),
            "sparkVersion": spark.version,
            "uid": learner.uid,
        }
        base_fields = {
            "class": f"org.apache.spark.ml.{class_name}",
            "paramMap": params,
            "defaultParamMap": {},
        }
        return json.dumps(base_fields | provenance | extra_fields)

    params = {param.name: value for param, value in learner.extractParamMap().items()}
    dimensions = {"numFeatures": len(bins.sizes), "numTrees": len(trees)}
    model_metadata = build_metadata(
        "classification.GBTClassificationModel", params, **dimensions
    )
    tree_metadata = build_metadata("regression.DecisionTreeRegressionModel", {})
    tree_rows = (
        (tree_id, tree_metadata, tree.weight) for tree_id, tree in enumerate(trees)
    )
    node_rows = (
        (tree_id, _to_node_record(bins, *indexed_node))
        for tree_id, tree in enumerate(trees)
        for indexed_node in enumerate(tree.nodes)
    )

    model_dir = new_scratch_path(spark)
    for subdir, file_format, rows, schema in [
        ("metadata", "text", [(model_metadata,)], "value string"),
        (
            "treesMetadata",
            "parquet",
            tree_rows,
            "treeID int, metadata string, weights double",
        ),
        ("data", "parquet", node_rows, _NODE_SCHEMA),
    ]:
        spark.createDataFrame(list(rows), schema).coalesce(1).write.save(
            f"{model_dir}/{subdir}", file_format
        )
    return GBTClassificationModel.load(model_dir)
