"""Assign each key at most one of a few capacity-constrained options, maximizing total value.

This is a transportation problem with one row per key, solved by aggregation and refinement (Zipkin, 1980).
Keys are grouped into classes, and solving the reduced problem over class means yields a quota per class
and a dual price per option. At those prices every key has a preferred option, and the total regret
against the preferred options bounds the optimality gap. While the gap exceeds the tolerance, classes
are split by their members' preferred options.

Each iteration is one aggregation. The number of classes depends on the options and iterations, not the keys.
Values are scaled to integers, so sums and assignments do not depend on row order.
"""

import heapq
import math
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate, permutations
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlift.functions.text import sql_literal, string_array
from coverlift.operators.ordering import sort_within_groups
from coverlift.sources.scratch import truncate_lineage

VALUE_SCALE = 1 << 40
TOLERANCE = 2e-4
# Options are numbered from 1. This sentinel means unassigned; it has zero value and unlimited capacity.
NO_OPTION = 0


class KeyClass(NamedTuple):
    """Keys with the same eligible and preferred options, with total value per option (None if ineligible)."""

    name: tuple[int, ...]
    size: int
    totals: tuple[int | None, ...]

    def surplus(self, option: int, prices: Sequence[int]) -> int:
        return self.totals[option] - self.size * prices[option]


def _find_augmenting_paths(
    moves: Mapping[tuple[int, int], tuple[int, int]], gains: list[float]
) -> dict[int, int]:
    """Update ``gains`` in place with the best path into each option (Bellman-Ford); return the predecessors."""
    predecessors, improved = {}, True
    while improved:
        improved = False
        for (source, target), (cost, _) in moves.items():
            if gains[source] - cost > gains[target]:
                gains[target], predecessors[target], improved = (
                    gains[source] - cost,
                    source,
                    True,
                )
    return predecessors


def solve_quotas_and_prices(
    classes: Sequence[KeyClass], capacities: Sequence[int]
) -> tuple[list[Counter], list[int]]:
    """Return the optimal quota per class and option, and the lowest prices at which no class would switch.

    Keys are assigned along the augmenting path with the highest gain (for example, a new key displaces an
    assigned key to another option) until no path to an option with spare capacity has a positive gain.
    """
    options = range(len(capacities) + 1)
    remaining = [0, *capacities]
    means = [
        [None if total is None else total // group.size for total in group.totals]
        for group in classes
    ]
    quotas = [Counter() for _ in classes]
    move_heaps = {pair: [] for pair in permutations(options, 2)}

    def assign(class_idx: int, option: int, count: int) -> None:
        if not quotas[class_idx][option]:
            for target, mean in enumerate(means[class_idx]):
                if target != option and mean is not None:
                    heapq.heappush(
                        move_heaps[option, target],
                        (means[class_idx][option] - mean, class_idx),
                    )
        quotas[class_idx][option] += count

    def get_cheapest_moves() -> dict:
        for (source, _), heap in move_heaps.items():
            while heap and not quotas[heap[0][1]][source]:
                heapq.heappop(heap)
        return {pair: heap[0] for pair, heap in move_heaps.items() if heap}

    for class_idx, group in enumerate(classes):
        assign(class_idx, NO_OPTION, group.size)
    while True:
        moves = get_cheapest_moves()
        gains = [0, *(-math.inf for _ in capacities)]
        predecessors = _find_augmenting_paths(moves, gains)
        sink = target = max(
            (option for option in options if remaining[option]),
            key=gains.__getitem__,
            default=NO_OPTION,
        )
        if gains[sink] <= 0:
            prices = [0 for _ in options]
            _find_augmenting_paths(moves, prices)
            return [+quota for quota in quotas], prices
        path = []
        while target != NO_OPTION:
            path.append(
                (moves[predecessors[target], target][1], predecessors[target], target)
            )
            target = predecessors[target]
        flow = min(
            remaining[sink],
            *(quotas[class_idx][source] for class_idx, source, _ in path),
        )
        remaining[sink] -= flow
        for class_idx, source, target in path:
            quotas[class_idx][source] -= flow
            assign(class_idx, target, flow)


def _class_signature(price_history: Sequence[Sequence[int]]) -> Column:
    """Build a key's ``class`` array: eligibility per option, then the preferred option per price vector."""
    n_options = len(price_history[0])
    parts = [f"int(value{option} IS NOT NULL)" for option in range(1, n_options)]
    for prices in price_history:
        scores = (
            f"(value{option} - {price}L) * {n_options} + {option}"
            for option, price in enumerate(prices)
        )
        parts.append(f"int(pmod(greatest({', '.join(scores)}), {n_options}))")
    return F.expr(f"array({', '.join(parts)}) AS class")


def _collect_key_classes(
    keys_df: DataFrame, price_history: Sequence[Sequence[int]]
) -> list[KeyClass]:
    totals = (
        F.expr(f"sum(CAST(value{option} AS decimal(20)))")
        for option in range(len(price_history[0]))
    )
    rows = (
        keys_df.groupBy(_class_signature(price_history))
        .agg(F.count("*"), F.array(*totals))
        .collect()
    )
    return sorted(
        KeyClass(
            tuple(signature),
            size,
            tuple(None if total is None else int(total) for total in sums),
        )
        for signature, size, sums in rows
    )


def _assign_by_quota(
    keys_df: DataFrame, quotas: Mapping[tuple[int, ...], Counter]
) -> DataFrame:
    """Assign each ``key`` an option from its ``class`` quota. Only the few multi-option classes need sorting."""
    quota_columns = {
        "class": pa.array(list(quotas), pa.list_(pa.int32())),
        "options": pa.array(
            [list(quota) for quota in quotas.values()], pa.list_(pa.int32())
        ),
        "limits": pa.array(
            [list(accumulate(quota.values())) for quota in quotas.values()],
            pa.list_(pa.int64()),
        ),
    }
    joined_df = keys_df.join(
        F.broadcast(keys_df.sparkSession.createDataFrame(pa.table(quota_columns))),
        "class",
    )
    multi_option = sort_within_groups(
        joined_df.where("size(options) > 1").withColumn("keys", F.lit(1)),
        ["class"],
        ["key"],
    )
    option_by_rank = "options[size(filter(limits, limit -> limit < keys_through))]"
    single_option = joined_df.where("size(options) = 1").selectExpr(
        "key", "options[0] AS option"
    )
    return single_option.union(
        multi_option.with_running_totals("keys")
        .rows()
        .selectExpr("key", option_by_rank)
    )


def allocate(
    candidates: DataFrame, capacities: Mapping[str, int], tolerance: float = TOLERANCE
) -> DataFrame:
    """Select (``key``, ``option``) pairs from ``candidates`` to maximize total ``value``.

    The relative optimality gap is at most ``tolerance``. An option has unused capacity only if every key
    eligible for it is assigned to some option. Values must be between 0 and 1, and keys must be non-null.
    """
    option_names = list(capacities)
    value_columns = (
        F.expr(
            f"max(if(option = {sql_literal(name)}, floor(value * {VALUE_SCALE}) + 1, NULL)) AS value{option}"
        )
        for option, name in enumerate(option_names, 1)
    )
    keys_df = truncate_lineage(
        candidates.groupBy("key").agg(F.expr(f"0L AS value{NO_OPTION}"), *value_columns)
    )
    price_history = [[0] * (len(option_names) + 1)]
    classes = _collect_key_classes(keys_df, price_history)
    while True:
        counts, prices = solve_quotas_and_prices(classes, list(capacities.values()))
        quotas = {
            group.name: quota for group, quota in zip(classes, counts, strict=True)
        }
        refined_classes = _collect_key_classes(keys_df, [*price_history, prices])
        upper_bound = sum(
            group.surplus(group.name[-1], prices) for group in refined_classes
        )
        upper_bound += sum(
            price * capacity
            for price, capacity in zip(prices[1:], capacities.values(), strict=True)
        )
        # Any key in a multi-option class may get any of those options, so count the regret for all of them.
        optimality_gap = sum(
            group.surplus(group.name[-1], prices) - group.surplus(option, prices)
            for group in refined_classes
            for option in quotas[group.name[:-1]]
        )
        if optimality_gap <= tolerance * upper_bound or len(refined_classes) == len(
            classes
        ):
            break
        price_history, classes = [*price_history, prices], refined_classes

    assigned_df = _assign_by_quota(
        keys_df.select("key", _class_signature(price_history)), quotas
    ).where(f"option != {NO_OPTION}")
    return assigned_df.withColumn(
        "option", F.get(string_array(option_names), F.col("option") - 1)
    )
