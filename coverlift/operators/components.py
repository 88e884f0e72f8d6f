"""Connected components by random contraction.

In each iteration every node merges into the member of its neighbourhood with the lowest hash, which
shrinks any graph by a constant factor, including long chains (Bögeholz, Brand and Todor, "In-database
connected component analysis", 2020). Neighbours are aggregated rather than collected into lists, so
the cost of a high-degree node is proportional to its edge count.

An iteration takes about a dozen Spark jobs regardless of edge count, and one long chain needs about twenty
iterations. So once contraction leaves at most `EDGES_PER_TASK` edges, a single task resolves the rest.

Each iteration is materialized as a table. A checkpoint would retain the plan's size estimate, which every
join multiplies; its digit count triples per iteration until query planning dominates the runtime.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlift.operators.skew import salted_lookup_join, broadcast_join_if_small
from coverlift.session import in_tasks
from coverlift.sources.scratch import stored

# Scales the partition count down as the graph shrinks with each iteration.
EDGES_PER_TASK = 100_000


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _merges(edges: DataFrame, iteration: int) -> DataFrame:
    directed_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    min_neighbours = directed_edges.groupBy("node").agg(
        F.expr(f"min_by(neighbour, xxhash64({iteration}, neighbour)) AS neighbour")
    )
    root_expr = f"if(xxhash64({iteration}, neighbour) < xxhash64({iteration}, node), neighbour, node) AS root"
    return min_neighbours.selectExpr("node", root_expr)


def _relabel(
    df: DataFrame, column: str, merges: DataFrame, salt_column: str
) -> DataFrame:
    mapping_df = merges.selectExpr(f"node AS {column}", "root AS _merged")
    joined_df = broadcast_join_if_small(df, mapping_df, [column], "left", salt_column)
    return joined_df.withColumn(column, F.coalesce("_merged", column)).drop("_merged")


def _remaining_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run in-memory union-find, linking each root to its lowest adjacent root until no edge joins two roots."""
    if not (
        edge_arrays := [
            np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()])
            for batch in batches
        ]
    ):
        return
    nodes, node_indices = np.unique(np.hstack(edge_arrays), return_inverse=True)
    edges = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
    yield pa.record_batch({"node": nodes, "root": nodes[roots]})


def component_roots(links: DataFrame) -> DataFrame:
    """Map each ``node`` linked to another node to a ``root``, an arbitrary representative of its component.

    ``links`` has two bigint columns ``a`` and ``b``.
    """
    edges = stored(_canonicalize_edges(links))
    merge_history = []
    while (edge_count := edges.count()) > (EDGES_PER_TASK if merge_history else 0):
        n_partitions = edge_count // EDGES_PER_TASK + 2
        edges = edges.coalesce(n_partitions)
        merges = stored(_merges(edges, len(merge_history)).coalesce(n_partitions))
        contracted = _relabel(_relabel(edges, "a", merges, "b"), "b", merges, "a")
        edges = stored(_canonicalize_edges(contracted).coalesce(n_partitions))
        merge_history.append(merges)
    if edge_count:
        merge_history.append(
            stored(
                edges.coalesce(1).mapInArrow(
                    in_tasks(_remaining_roots), "node bigint, root bigint"
                )
            )
        )

    roots = merge_history.pop() if merge_history else edges.toDF("node", "root")
    for merges in reversed(merge_history):
        roots = stored(_relabel(merges, "root", roots, "node"))
    return roots


def connected_components(links: DataFrame) -> DataFrame:
    """Return each non-null endpoint as ``node``, with its ``component`` (lowest node ID) and component ``size``."""
    nodes = (
        links.selectExpr("explode(array(a, b)) AS node")
        .where("node IS NOT NULL")
        .distinct()
    )
    roots = component_roots(links)
    components = roots.groupBy("root").agg(
        F.min("node").alias("lowest"), F.count("*").alias("size")
    )
    linked_nodes = salted_lookup_join(roots, components, ["root"], "inner", "node")
    return nodes.join(linked_nodes, "node", "left").selectExpr(
        "node", "coalesce(lowest, node) AS component", "coalesce(size, 1) AS size"
    )
