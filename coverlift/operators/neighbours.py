"""Exact k-nearest-neighbour search in low dimensions, without a cross join.

A k-d tree, built from median splits of a bounded sample, partitions space into cells with roughly equal
candidate counts. The first pass searches each query's own cell or, if that has too few candidates, a
nearby cell with enough. This gives an upper bound on the neighbour distance, and the second pass searches
every cell within that radius. The sample affects only the partitioning, not the result.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from coverlift.operators.skew import broadcast_join_if_small
from coverlift.session import in_tasks
from coverlift.sources.scratch import truncate_lineage

CANDIDATES_PER_CELL = 256
SAMPLES_PER_CELL = 16
MAX_DEPTH = 18
QUERIES_PER_TASK = 50_000
MAX_DISTANCES_PER_CHUNK = 1 << 20


@dataclass(frozen=True)
class Cells:
    """A complete k-d tree with nodes numbered from 1; node n has the children 2n and 2n + 1.

    ``fullest`` holds, for each node, the largest sample count of any cell in its subtree.
    """

    axes: np.ndarray
    cuts: np.ndarray
    fullest: np.ndarray

    @classmethod
    def around(cls, points: np.ndarray, depth: int) -> "Cells":
        axes = np.zeros(1 << depth, np.int64)
        splits = np.zeros(1 << depth)
        points_by_node = {1: points}
        for node in range(1, 1 << depth):
            node_points = points_by_node.pop(node)
            if len(node_points):
                axes[node] = node_points.std(axis=0).argmax()
                splits[node] = np.median(node_points[:, axes[node]])
            is_right = node_points[:, axes[node]] > splits[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                node_points[~is_right],
                node_points[is_right],
            )
        max_counts = np.array(
            [len(points_by_node.get(node, ())) for node in range(2 << depth)]
        )
        for node in reversed(range(1, 1 << depth)):
            max_counts[node] = max(max_counts[2 * node], max_counts[2 * node + 1])
        return cls(axes, splits, max_counts)

    def nearby_with(self, points: np.ndarray, min_candidates: int) -> np.ndarray:
        """For each point, return a cell with at least ``min_candidates`` from the smallest enclosing subtree."""
        nodes = np.ones(len(points), np.int64)
        while nodes[0] < len(self.cuts):
            nodes = 2 * nodes + (
                points[np.arange(len(points)), self.axes[nodes]] > self.cuts[nodes]
            )
            nodes ^= self.fullest[nodes] < np.minimum(
                min_candidates, self.fullest[nodes ^ 1]
            )
        return nodes

    def within(self, points: np.ndarray, radii: np.ndarray) -> list[np.ndarray]:
        """For each point, return the cells that may contain a candidate within its radius."""
        point_ids = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        while nodes[0] < len(self.cuts):
            offsets = points[point_ids, self.axes[nodes]] - self.cuts[nodes]
            indices, sides = np.nonzero(
                np.column_stack(
                    [offsets <= radii[point_ids], offsets > -radii[point_ids]]
                )
            )
            point_ids = point_ids[indices]
            nodes = 2 * nodes[indices] + sides
        return np.split(nodes, np.flatnonzero(np.diff(point_ids)) + 1)


def _build_cells(candidates: DataFrame) -> Cells:
    depth = min(
        math.ceil(math.log2(max(candidates.count() / CANDIDATES_PER_CELL, 1))),
        MAX_DEPTH,
    )
    sample = (
        candidates.orderBy(F.xxhash64("key"))
        .limit(SAMPLES_PER_CELL << depth)
        .toPandas()
    )
    return Cells.around(np.array(sample["point"].tolist()), depth)


def _nearest_in_cell(
    queries: pd.DataFrame, candidates: pd.DataFrame, count: int
) -> pd.DataFrame:
    if queries.empty or candidates.empty:
        return pd.DataFrame(columns=["key", "neighbour", "distance"])
    points = np.stack(candidates["point"])
    candidate_keys = candidates["key"].to_numpy()
    results = []
    chunk_size = max(MAX_DISTANCES_PER_CHUNK // len(points), 1)
    for start in range(0, len(queries), chunk_size):
        chunk = queries[start : start + chunk_size]
        distances = np.linalg.norm(np.stack(chunk["point"])[:, None] - points, axis=2)
        # Keep one extra neighbour, since the query may match itself.
        nearest = np.argsort(distances, axis=1, kind="stable")[:, : count + 1]
        columns = {
            "key": chunk["key"].to_numpy().repeat(nearest.shape[1]),
            "neighbour": candidate_keys[nearest].ravel(),
            "distance": np.take_along_axis(distances, nearest, axis=1).ravel(),
        }
        results.append(pd.DataFrame(columns))
    return pd.concat(results)


def nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, count: int
) -> DataFrame:
    """Return the ``count`` nearest other keys for each query ``key``, as ``neighbour``, ``distance``, ``rank``.

    Both inputs must have a unique string ``key`` and a ``point``, an array of finite doubles.
    """
    # At most count + 1 candidates per point are ever needed; drop the rest so duplicates cannot skew a cell.
    duplicate_rank = F.row_number().over(Window.partitionBy("point").orderBy("key"))
    candidates = truncate_lineage(
        candidates.withColumn("twin", duplicate_rank)
        .where(f"twin <= {count + 1}")
        .drop("twin")
    )
    cells = queries.sparkSession.sparkContext.broadcast(_build_cells(candidates))

    @F.pandas_udf("array<bigint>")
    @in_tasks
    def find_cells_within(points: pd.Series, radii: pd.Series) -> pd.Series:
        return pd.Series(cells.value.within(np.stack(points), radii.to_numpy()))

    @F.pandas_udf("bigint")
    @in_tasks
    def find_initial_cell(points: pd.Series) -> pd.Series:
        return pd.Series(cells.value.nearby_with(np.stack(points), count + 1))

    def assign_cells(df: DataFrame, radius_expr: str) -> DataFrame:
        return df.select(
            "key",
            "point",
            F.explode(find_cells_within("point", F.expr(radius_expr))).alias("cell"),
        )

    def search(query_cells: DataFrame) -> DataFrame:
        query_cells = truncate_lineage(query_cells)
        salt_counts = query_cells.groupBy("cell").agg(
            F.ceil(F.count("*") / QUERIES_PER_TASK).alias("shares")
        )

        def group_by_salted_cell(df: DataFrame, salt_expr: str) -> GroupedData:
            salted_df = broadcast_join_if_small(
                df, salt_counts, ["cell"], "inner", "key"
            ).selectExpr("key", "point", "cell", salt_expr)
            return salted_df.toDF("key", "point", "cell", "share").groupBy(
                "cell", "share"
            )

        query_groups = group_by_salted_cell(query_cells, "pmod(xxhash64(key), shares)")
        candidate_groups = group_by_salted_cell(
            assign_cells(candidates, "0D"), "explode(sequence(0L, shares - 1))"
        )
        pairs = query_groups.cogroup(candidate_groups).applyInPandas(
            lambda left, right: _nearest_in_cell(left, right.sort_values("key"), count),
            "key string, neighbour string, distance double",
        )
        rank = F.row_number().over(
            Window.partitionBy("key").orderBy("distance", "neighbour")
        )
        return (
            pairs.where("key != neighbour")
            .withColumn("rank", rank)
            .where(f"rank <= {count}")
        )

    initial_cells = queries.select(
        "key", "point", find_initial_cell("point").alias("cell")
    )
    search_radii = (
        search(initial_cells).where(f"rank = {count}").select("key", "distance")
    )
    return search(
        assign_cells(
            queries.join(search_radii, "key", "left"),
            "coalesce(distance, double('inf'))",
        )
    )
