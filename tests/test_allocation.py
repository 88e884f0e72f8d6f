"""Test that allocations respect capacity constraints and match the optimum from an exhaustive search."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from coverlift.lines import MAJOR_PRODUCTS
from coverlift.operators.allocation import (
    TOLERANCE,
    KeyClass,
    allocate,
    solve_quotas_and_prices,
)
from coverlift.operators.frames import create_summary_df
from coverlift.plans import campaigns
from tests.test_learning import FAST_MODEL_SETTINGS


def brute_force_optimum(values_by_key: list[dict], capacities: dict) -> float:
    """Return the optimal total value by evaluating every combination of used capacity across the options."""
    best_totals = np.zeros([capacity + 1 for capacity in capacities.values()])
    for option_values in values_by_key:
        next_totals = best_totals.copy()
        for axis, option in enumerate(capacities):
            if option in option_values:
                assigned_totals = np.moveaxis(next_totals, axis, 0)[1:]
                np.maximum(
                    assigned_totals,
                    np.moveaxis(best_totals, axis, 0)[:-1] + option_values[option],
                    out=assigned_totals,
                )
        best_totals = next_totals
    return best_totals.max()


def run_allocation(
    spark, values_by_key: list[dict], capacities: dict, seed: int = 0
) -> dict:
    rows = [
        (key, option, value)
        for key, option_values in enumerate(values_by_key)
        for option, value in option_values.items()
    ]
    random.Random(seed).shuffle(rows)
    pairs = allocate(
        create_summary_df(spark, rows, "key bigint, option string, value double"),
        capacities,
    ).collect()
    assignments = dict(pairs)
    option_counts = Counter(option for _, option in pairs)
    assert len(assignments) == len(pairs)
    for option, capacity in capacities.items():
        unassigned_keys = [
            key
            for key, option_values in enumerate(values_by_key)
            if option in option_values and key not in assignments
        ]
        assert (
            option_counts[option] == capacity
            if unassigned_keys
            else option_counts[option] <= capacity
        )
    return assignments


def test_quotas_are_optimal_and_maximise_each_class_surplus():
    rng = random.Random(1)
    for _ in range(200):
        capacities = {option: rng.randint(0, 6) for option in (1, 2, 3)}
        class_means = [
            {n: rng.randint(1, 9) for n in capacities if rng.random() < 0.7}
            for _ in range(6)
        ]
        sizes = [rng.randint(1, 4) for _ in class_means]
        classes = [
            KeyClass(
                (), size, (0, *(means.get(n) and means[n] * size for n in capacities))
            )
            for means, size in zip(class_means, sizes, strict=True)
        ]
        quotas, prices = solve_quotas_and_prices(classes, list(capacities.values()))
        values_by_key = [
            means
            for means, size in zip(class_means, sizes, strict=True)
            for _ in range(size)
        ]
        total = sum(
            means.get(n, 0) * count
            for means, quota in zip(class_means, quotas)
            for n, count in quota.items()
        )
        assert total == brute_force_optimum(values_by_key, capacities)
        for key_class, quota in zip(classes, quotas, strict=True):
            surpluses = [
                key_class.surplus(n, prices)
                for n, value in enumerate(key_class.totals)
                if value is not None
            ]
            assert quota.total() == key_class.size and all(
                key_class.surplus(n, prices) == max(surpluses) for n in quota
            )


@pytest.mark.parametrize("digits", [1, 12])
def test_allocation_is_near_optimal_and_independent_of_row_order(spark, digits):
    rng = random.Random(digits)
    capacities = {"a": 40, "b": 25, "c": 30}
    propensities = [rng.random() for _ in range(500)]
    values_by_key = [
        {
            option: round(propensity * rng.uniform(0.6, 1), digits)
            for option in capacities
            if rng.random() < 0.7
        }
        for propensity in propensities
    ]
    assignments = run_allocation(spark, values_by_key, capacities)
    assert sum(values_by_key[key][option] for key, option in assignments.items()) >= (
        1 - TOLERANCE
    ) * brute_force_optimum(values_by_key, capacities)
    assert run_allocation(spark, values_by_key, capacities, seed=1) == assignments


def test_assigns_second_best_option_when_another_key_has_no_alternative(spark):
    assert run_allocation(
        spark, [{"a": 0.9, "b": 0.8}, {"a": 0.7}], {"a": 1, "b": 1}
    ) == {0: "b", 1: "a"}


def test_tied_zero_values_fill_capacity_and_empty_input_allocates_nothing(spark):
    values_by_key = [
        dict.fromkeys(options, 0.0)
        for options, _ in product(["ab", "a", "c"], range(20))
    ]
    assert Counter(
        run_allocation(spark, values_by_key, {"a": 15, "b": 15, "c": 50}).values()
    ) == {"a": 15, "b": 15, "c": 20}
    assert run_allocation(spark, [], {"a": 0, "b": 3}) == {}


def test_offers_are_saved_as_lead_lists_partitioned_by_line(spark, rough_dir, tmp_path):
    allocation_pdf = campaigns.offer_allocation(
        spark, rough_dir, str(tmp_path), settings=FAST_MODEL_SETTINGS
    ).toPandas()
    offers_pdf = allocation_pdf[allocation_pdf.offered]
    capacity = -(-allocation_pdf.owner_ssn.nunique() // 10)
    assert list(allocation_pdf.columns) == [
        "target_line",
        "owner_ssn",
        "target",
        "split",
        "score",
        "offered",
    ]
    assert (
        offers_pdf.owner_ssn.is_unique
        and not allocation_pdf.duplicated(["target_line", "owner_ssn"]).any()
    )
    for line in MAJOR_PRODUCTS:
        leads_pdf = spark.read.parquet(
            f"{tmp_path}/campaigns/offers/v000001.parquet/target_line={line}"
        ).toPandas()
        assert sorted(leads_pdf.owner_ssn) == sorted(
            offers_pdf.owner_ssn[offers_pdf.target_line == line]
        )
        assert len(leads_pdf) == capacity
