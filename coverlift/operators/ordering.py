"""Running totals, ranks and lag/lead over groups too large for one task.

A window function sorts each window partition in a single task. Here the rows are first range
partitioned into evenly sized slices, regardless of group boundaries. Windows then run within a
slice, and cross-slice values come from a summary with about one row per slice.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverlift.sources.scratch import truncate_lineage

GROUP_COLUMN = "_group"
SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class Ordered:
    """Rows in ascending order within their groups. Create with `sort_within_groups`."""

    sliced: DataFrame
    order: tuple[str, ...]

    def rows(self) -> DataFrame:
        return self.sliced.drop(GROUP_COLUMN, SLICE_COLUMN)

    def where(self, condition: Column | str) -> "Ordered":
        """Filter the rows, preserving their order without repartitioning."""
        return replace(self, sliced=self.sliced.where(condition))

    def with_running_totals(self, *weights: str) -> "Ordered":
        """Add the inclusive running total ``<weight>_through`` and the group total ``<weight>_total``."""
        slice_sums = self.sliced.groupBy(GROUP_COLUMN, SLICE_COLUMN).agg(
            *(F.sum(w).alias(w) for w in weights)
        )
        group_window = Window.partitionBy(GROUP_COLUMN)
        offsets = slice_sums.select(
            GROUP_COLUMN,
            SLICE_COLUMN,
            *(
                (F.sum(w).over(group_window.orderBy(SLICE_COLUMN)) - F.col(w)).alias(
                    f"{w}_through"
                )
                for w in weights
            ),
            *(F.sum(w).over(group_window).alias(f"{w}_total") for w in weights),
        )
        running_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        totals = {
            f"{w}_through": F.col(f"{w}_through") + F.sum(w).over(running_window)
            for w in weights
        }
        return replace(
            self,
            sliced=self.sliced.join(offsets, [GROUP_COLUMN, SLICE_COLUMN]).withColumns(
                totals
            ),
        )

    def with_previous(self, name: str, *columns: str) -> "Ordered":
        """Add a struct of the preceding row's ``columns``; null for the first row of a group."""
        return self._with_neighbour(name, columns, F.lag, F.max_by)

    def with_next(self, name: str, *columns: str) -> "Ordered":
        """Add a struct of the following row's ``columns``; null for the last row of a group."""
        return self._with_neighbour(name, columns, F.lead, F.min_by)

    def _with_neighbour(
        self, name: str, columns: Sequence[str], offset_fn, boundary_agg
    ) -> "Ordered":
        values = F.struct(*columns)
        # Only a slice's first and last groups can span other slices, so there are at most two
        # boundary rows per slice, which is safe to broadcast.
        boundaries = self.sliced.groupBy(SLICE_COLUMN).agg(
            F.array_distinct(F.array(F.min(GROUP_COLUMN), F.max(GROUP_COLUMN))).alias(
                "groups"
            ),
            boundary_agg(values, F.struct(GROUP_COLUMN, *self.order)).alias("_edge"),
        )
        adjacent_values = boundaries.select(
            SLICE_COLUMN, F.explode("groups").alias(GROUP_COLUMN), "_edge"
        ).withColumn(
            "_edge",
            offset_fn("_edge").over(
                Window.partitionBy(GROUP_COLUMN).orderBy(SLICE_COLUMN)
            ),
        )
        joined = self.sliced.join(
            F.broadcast(adjacent_values), [GROUP_COLUMN, SLICE_COLUMN], "left"
        )
        neighbour = F.coalesce(
            offset_fn(values).over(self._within_slice()), F.col("_edge")
        )
        return replace(self, sliced=joined.withColumn(name, neighbour).drop("_edge"))

    def _within_slice(self):
        return Window.partitionBy(GROUP_COLUMN, SLICE_COLUMN).orderBy(*self.order)


def sort_within_groups(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> Ordered:
    """Sort the rows of each group ascending; with no ``by`` columns all rows form one group.

    The ``order_by`` columns should be unique within a group. Range boundaries come from a sample,
    so the result is checkpointed to give every later step and every retry the same slices.
    """
    group_key = F.struct(*by) if by else F.lit(0)
    partitioned = rows.repartitionByRange(*by, *order_by)
    sliced = partitioned.withColumns(
        {GROUP_COLUMN: group_key, SLICE_COLUMN: F.spark_partition_id()}
    )
    return Ordered(truncate_lineage(sliced), tuple(order_by))


def with_global_rank(
    rows: DataFrame, order_by: Sequence[str], rank_col: str, count_col: str
) -> DataFrame:
    """Add each row's 1-based global rank and the total row count, using a single shuffle.

    Rows are numbered within their sorted slice before the checkpoint, then offset by the sizes
    of the preceding slices, which are broadcast as one row per slice.
    """
    sorted_df = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_columns = {
        SLICE_COLUMN: F.spark_partition_id(),
        rank_col: F.monotonically_increasing_id(),
    }
    numbered = truncate_lineage(sorted_df.withColumns(id_columns))
    slice_stats = numbered.groupBy(SLICE_COLUMN).agg(
        F.count("*").alias("_rows"), F.max(rank_col).alias("_last")
    )
    offsets = slice_stats.selectExpr(
        SLICE_COLUMN,
        f"sum(_rows) OVER (ORDER BY {SLICE_COLUMN}) - _last AS _shift",
        f"sum(_rows) OVER () AS {count_col}",
    )
    ranked = numbered.join(F.broadcast(offsets), SLICE_COLUMN).withColumn(
        rank_col, F.col(rank_col) + F.col("_shift")
    )
    return ranked.drop(SLICE_COLUMN, "_shift")


def distribution(
    rows: DataFrame, by: Sequence[str], value: str, counts: Mapping[str, Column]
) -> DataFrame:
    """Return one row per group and distinct value, with the named ``counts`` and their running totals.

    Values are aggregated before sorting, so even a heavily skewed value is reduced to one row.
    """
    value_counts = rows.groupBy(*by, value).agg(
        *(count.alias(name) for name, count in counts.items())
    )
    return (
        sort_within_groups(value_counts, by, [value])
        .with_running_totals(*counts)
        .rows()
    )
