"""Tests that compare the generic operators with brute-force results and check their physical plans."""

import random
from collections import Counter
from dataclasses import replace
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from coverlift.learning.metrics import auc, compute_lift_table
from coverlift.lines import TERM_LIFE
from coverlift.operators import neighbours, skew
from coverlift.operators.components import connected_components
from coverlift.operators.frames import first_per_key, create_summary_df
from coverlift.operators.ordering import (
    SLICE_COLUMN,
    sort_within_groups,
    with_global_rank,
)
from coverlift.operators.riders import frequent_bundles, rider_counts
from coverlift.operators.statistics import box_plot_stats
from coverlift.plans.inputs import build_model_table_from_raw
from coverlift.sources.raw import Sources
from tests.building import make_raw_df
from tests.comparing import assert_tables_equal

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0 and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id % 5000 END AS key"
    return spark.range(30_000, numPartitions=4).selectExpr(
        "id", key_expr, "id % 7 AS weight"
    )


def largest_partition_share(df, partition_col) -> float:
    sizes = Counter(row[0] for row in df.select(partition_col, "*").collect())
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, lopsided, how):
    lookup_df = spark.range(0, 5000, 2).selectExpr("id AS key", "id * 10 AS found")
    assert_tables_equal(
        skew.salted_lookup_join(lopsided, lookup_df, ["key"], how, "id"),
        lopsided.join(lookup_df, ["key"], how),
    )


def test_salted_lookup_join_spreads_skewed_keys_across_partitions(spark, lopsided):
    lookup_df = spark.range(5000).selectExpr("id AS key", "id AS found")
    partition_id = F.spark_partition_id()
    assert (
        largest_partition_share(lopsided.join(lookup_df, "key", "left"), partition_id)
        > 1 / 3
    )
    assert (
        largest_partition_share(
            skew.salted_lookup_join(lopsided, lookup_df, ["key"], "left", "id"),
            partition_id,
        )
        < 1 / 5
    )


def test_single_sample_finds_skewed_keys_for_each_join(spark):
    df = spark.range(90_000).selectExpr(
        "id", "if(id % 3 = 0, 7, id) AS a", "if(id % 2 = 0, 8, id) AS b"
    )
    hash_of_7, hash_of_8 = spark.sql("SELECT xxhash64(7L), xxhash64(8L)").first()
    assert list(
        map(set, skew.find_skewed_keys_per_join(df, [["a"], ["id"], ["b"]]))
    ) == [{hash_of_7}, set(), {hash_of_8}]


def test_salted_lookup_join_is_correct_for_arbitrary_skewed_keys(spark, lopsided):
    lookup_df = spark.range(0, 5000, 2).selectExpr("id AS key", "id AS found")
    skewed_keys = dict(
        spark.range(0, 5000, 3).selectExpr("xxhash64(id)", "id % 70 + 1").collect()
    )
    salted_df = skew.salted_lookup_join(
        lopsided, lookup_df, ["key"], "left", "id", skewed_keys
    )
    assert_tables_equal(salted_df, lopsided.join(lookup_df, "key", "left"))


@pytest.mark.parametrize("crowds", [(30_000, 3), (3, 30_000), (2500, 2500)], ids=str)
def test_salted_inner_join_handles_skew_on_either_side(spark, as_if_large, crowds):
    left_df, right_df = (
        spark.range(hot_key_rows + 2000).selectExpr(
            f"nullif(greatest(id - {hot_key_rows}, 0), 5) AS key", f"id AS {name}"
        )
        for name, hot_key_rows in zip(("a", "b"), crowds, strict=True)
    )
    joined_df = skew.salted_inner_join(left_df, right_df, ["key"], ("a", "b"))
    aggs = (F.count("*"), F.expr("sum(hash(key, a, b))"))
    _, sizes, checksums = zip(
        *joined_df.groupBy(F.spark_partition_id()).agg(*aggs).collect(), strict=True
    )
    assert joined_df.columns == ["key", "a", "b"] and max(sizes) < sum(sizes) / 3
    assert (sum(sizes), sum(checksums)) == left_df.join(right_df, "key").agg(
        *aggs
    ).first()


def test_salted_lookup_join_rejects_mismatched_key_types(spark, lopsided):
    with pytest.raises(TypeError):
        skew.salted_lookup_join(
            lopsided, spark.range(3).selectExpr("int(id) AS key"), ["key"], "left", "id"
        )


def test_broadcasts_only_tables_within_row_limit(spark, lopsided, plan_of):
    def explain_join(num_rows: int) -> str:
        lookup_df = spark.range(num_rows).selectExpr("id AS key")
        return plan_of(
            skew.broadcast_join_if_small(lopsided, lookup_df, ["key"], "inner", "id")
        )

    assert "Broadcast" in explain_join(skew.MAX_BROADCAST_ROWS)
    assert "Broadcast" not in explain_join(skew.MAX_BROADCAST_ROWS + 1)


def test_first_per_key_applies_partial_limit_before_shuffle(lopsided, plan_of):
    assert "1, Partial" in plan_of(first_per_key(lopsided, ["key"], [F.desc("id")]))


@pytest.mark.parametrize("by", [["key"], []])
def test_sliced_windows_match_native_window_functions(lopsided, by):
    window = Window.partitionBy(*by).orderBy("id")
    expected = lopsided.where("weight != 3").withColumns(
        {
            "weight_through": F.sum("weight").over(window),
            "weight_total": F.sum("weight").over(Window.partitionBy(*by)),
            "before": F.lag("id").over(window),
            "after": F.lead("id").over(window),
        }
    )
    sorted_groups = sort_within_groups(lopsided, by, ["id"])
    assert largest_partition_share(sorted_groups.sliced, F.col(SLICE_COLUMN)) < 1 / 5
    actual = (
        sorted_groups.where("weight != 3")
        .with_running_totals("weight")
        .with_previous("before", "id")
        .with_next("after", "id")
        .rows()
        .withColumns({"before": F.col("before.id"), "after": F.col("after.id")})
    )
    assert_tables_equal(actual.select(expected.columns), expected)


def test_global_rank_matches_row_number_without_sort_merge_join(lopsided, plan_of):
    order_by = ["key", "id"]
    expected_rank = F.row_number().over(Window.orderBy(*order_by)).cast("long")
    actual = with_global_rank(lopsided, order_by, "place", "size")
    assert "SortMergeJoin" not in plan_of(actual)
    assert_tables_equal(
        actual,
        lopsided.withColumns(
            {"place": expected_rank, "size": F.lit(lopsided.count()).cast("long")}
        ),
    )


def test_nearest_neighbours_match_brute_force_with_duplicate_points_and_skewed_cells(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "CANDIDATES_PER_CELL", 8)
    monkeypatch.setattr(neighbours, "QUERIES_PER_TASK", 40)
    points = np.random.default_rng(1).normal(size=(450, 3)).round(1)
    points[::3] = 0
    df = spark.createDataFrame(
        zip(map(str, range(450)), points.tolist()), "key string, point array<double>"
    )
    actual = neighbours.nearest_neighbours(df, df.where("key < 200"), 4).toPandas()
    actual = actual.astype({"key": int, "neighbour": int}).sort_values(["key", "rank"])

    distances = np.linalg.norm(points[:, None] - points[:200], axis=2)
    np.fill_diagonal(distances, np.inf)
    assert np.allclose(actual.distance, np.sort(distances)[:, :4].ravel())
    assert np.allclose(actual.distance, distances[actual.key, actual.neighbour])
    assert not actual.duplicated(["key", "neighbour"]).any()
    assert neighbours.nearest_neighbours(df, df.limit(0), 4).isEmpty()


def test_query_in_sparse_cell_uses_nearby_dense_cell_for_distance_bound():
    rng = np.random.default_rng(2)
    points = rng.poisson(1, size=(256, 2)).astype(float)
    queries = rng.uniform(0, 6, size=(300, 2))
    cells = neighbours.Cells.around(points, 5)
    sizes = Counter(np.concatenate(cells.within(points, np.zeros(256))).tolist())
    query_cells = np.concatenate(cells.within(queries, np.zeros(300)))
    initial_cells = cells.nearby_with(queries, 6)
    is_sparse = np.array([sizes[cell] < 6 for cell in query_cells])
    assert is_sparse.any() and np.array_equal(initial_cells != query_cells, is_sparse)
    assert all(sizes[cell] >= 6 for cell in initial_cells)


def test_rider_counts_counts_distinct_case_variants_of_long_code(spark):
    line = replace(TERM_LIFE, riders={"long": "ACCIDENT", "short": "WP"})
    codes = ["ACCIDENT", "accident", "accident", "AcCiDeNt", "wp"]
    riders_df = make_raw_df(
        spark, "riders", [{"hldg_key": "1", "prod_cd": code} for code in codes]
    )
    assert rider_counts(riders_df, [line]).collect() == [(1, 3, 1)]


def test_with_next_skips_empty_slices(spark):
    endpoints = (
        sort_within_groups(spark.range(1000), [], ["id"])
        .where("id IN (0, 999)")
        .with_next("after", "id")
    )
    assert dict(endpoints.rows().selectExpr("id", "after.id AS next").collect()) == {
        0: 999,
        999: None,
    }


def test_connected_components_handles_chains_and_hubs(spark):
    nodes = random.Random(1).sample(range(-500, 500), 200)
    chain, star = nodes[:60], [*nodes[60:], 2**62 + 1]
    edges = [*pairwise(chain), *((star[0], node) for node in star)] * 2
    edges += [(900, 900), (901, None), (None, 902), (None, None)]
    components = [chain, star, [900], [901], [902]]
    expected = {
        (node, min(component), len(component))
        for component in components
        for node in component
    }
    actual = connected_components(create_summary_df(spark, edges, "a bigint, b bigint"))
    assert sorted(map(tuple, actual.collect())) == sorted(expected)


def test_frequent_bundles_match_brute_force_subset_counts(spark):
    rng = random.Random(2)
    baskets = [sorted(rng.sample("abcdefg", rng.randint(1, 5))) for _ in range(200)]
    subset_counts = Counter(
        "|".join(subset)
        for basket in baskets
        for size in range(2, 6)
        for subset in combinations(basket, size)
    )
    rows = [
        {"hldg_key": str(holding), "prod_cd": variant}
        for holding, basket in enumerate(baskets)
        for code in basket
        for variant in (code, code.upper(), "")
    ]
    rows += [{"hldg_key": "0", "prod_cd": f"stray {i}"} for i in range(500)]
    actual = frequent_bundles(make_raw_df(spark, "riders", rows), one_in=20).select(
        "bundle", "holdings"
    )
    assert dict(actual.collect()) == {
        bundle: count for bundle, count in subset_counts.items() if count >= 10
    }


@pytest.mark.parametrize(
    ("values", "box"),
    [
        ([1, 2, 3, 4, 5, 6, 7, 100, None], (8, 2.5, 4.5, 6.5, 1, 7, 1)),
        ([1, 2, 3, 4], (4, 1.5, 2.5, 3.5, 1, 4, 0)),
        ([5], (1, 5, 5, 5, 5, 5, 0)),
        # With floating-point arithmetic, the upper fence would fall just below 0.45.
        ([0.2, 0.2, 0.2, 0.3, 0.3, 0.3, 0.45], (7, 0.2, 0.3, 0.3, 0.2, 0.45, 0)),
    ],
)
def test_box_plot_stats(spark, values, box):
    df = create_summary_df(
        spark, ((1, value) for value in values), "target int, x double"
    )
    assert box_plot_stats(df, ["x"], "target").first()[2:] == box


def test_auc_counts_ties_as_half_and_requires_both_classes(spark):
    scored_df = create_summary_df(
        spark, [(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)], "target int, score double"
    )
    assert auc(scored_df) == 0.875
    assert auc(scored_df.where("target = 1")) is None
    assert auc(scored_df.limit(0)) is None


def test_lift_breaks_ties_by_owner(spark):
    rows = [(f"owner{i:02}", int(i in (0, 1, 24)), 0.1) for i in range(25)]
    lift_df = compute_lift_table(
        create_summary_df(spark, rows, "owner_ssn string, target int, score double")
    )
    deciles = lift_df.orderBy("decile").collect()
    assert [row.owners for row in deciles] == [3, 2] * 5
    assert [row.captured for row in deciles] == [2 / 3] * 9 + [1]
    assert {row.mean_score for row in deciles} == {0.1}
    assert deciles[0].lift == pytest.approx((2 / 3) / (3 / 25))


def test_model_table_plan_scans_each_source_once_without_python_udfs(
    spark, small_dir, plan_of
):
    plan = plan_of(build_model_table_from_raw(Sources(spark, small_dir)))
    plan_tree = plan.split("\n\n")[0]
    assert plan_tree.count("Scan parquet") == 10
    assert plan_tree.count("- Exchange") <= 8
    assert plan_tree.count("BroadcastExchange") == 1
    assert not any(
        slow_operator in plan_tree
        for slow_operator in ("Python", "Cartesian", "NestedLoop")
    )
    assert "SinglePartition" not in plan
    assert not any(
        unused_column in plan
        for unused_column in ("begin_dt", "accum_val_net_prem_amt")
    )
