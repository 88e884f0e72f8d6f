"""Test histogram-based (binned) tree training against MLlib, using synthetic owners."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from coverlift.learning import binned_trees, boosting
from coverlift.learning.binned_trees import Node, Split, Tree
from coverlift.learning.binning import FeatureBins, binned_blocks
from coverlift.learning.boosting import PropensityModel, fit_model
from coverlift.learning.explanations import explain_scores
from coverlift.learning.metrics import auc
from coverlift.plans import campaigns, modelling
from coverlift.settings import VERSION_2
from coverlift.sources.schemas import MODEL_DATA
from coverlift.sources.tables import Workspace

SETTINGS = replace(
    VERSION_2,
    rounds=6,
    learning_rate=0.2,
    features=("age", "zip_income", "client_years", "term_prod"),
)
SMALL_MODEL_SETTINGS = replace(SETTINGS, rounds=2, max_depth=2)


def owners(spark, num_rows: int):
    """Generate synthetic owners. No two features split the rows identically, which avoids tied splits."""
    column_exprs = {
        "owner_ssn": "id",
        "age": "20 + pmod(hash(id, 1), 60)",
        "zip_income": "pmod(hash(id, 2), 100000) - 20000",
        "client_years": "pmod(hash(id, 3), 12)",
        "term_prod": "array('art', '10', '20', NULL)[pmod(hash(id, 4), 4)]",
    }
    columns = (
        F.expr(column_exprs.get(field.name, "NULL"))
        .cast(field.dataType)
        .alias(field.name)
        for field in MODEL_DATA
    )
    positive_pct_expr = "(80 - age) / 2 + zip_income / 5000 + client_years + 20 * int(term_prod <=> '10')"
    target = F.expr(f"int(pmod(hash(owner_ssn), 100) < {positive_pct_expr})")
    return (
        spark.range(num_rows, numPartitions=2)
        .select(*columns)
        .withColumn("target", target)
    )


def force_binned_training(monkeypatch):
    monkeypatch.setattr(boosting, "MIN_BINNED_ROWS", 0)
    monkeypatch.setattr(GBTClassifier, "fit", None)


def scores(model, df) -> list[float]:
    return list(model.score(df).select("score").toPandas().score)


def test_large_input_uses_binned_training_and_matches_mllib(
    spark, monkeypatch, tmp_path
):
    train_df = owners(spark, 60_000)
    sample_df = owners(spark, 500)
    with monkeypatch.context() as patch:
        patch.setattr(GBTClassifier, "fit", None)
        patch.setattr(
            binned_trees, "TREES_PER_CHECKPOINT", binned_trees.TREES_PER_CACHE
        )
        fit_model(train_df, SETTINGS).save(spark, str(tmp_path))
    monkeypatch.setattr(boosting, "MIN_BINNED_ROWS", 10**9)
    binned_model = PropensityModel.load(spark, str(tmp_path))
    mllib_model = fit_model(train_df, SETTINGS)
    assert scores(binned_model, train_df) == pytest.approx(
        scores(mllib_model, train_df), abs=1e-9
    )
    assert binned_model.loss_curve(sample_df) == pytest.approx(
        mllib_model.loss_curve(sample_df), abs=1e-9
    )
    contributions = [
        sorted(explain_scores(model, sample_df).toPandas().contribution)
        for model in (binned_model, mllib_model)
    ]
    assert contributions[0] == pytest.approx(contributions[1], abs=1e-9)


def test_binned_training_matches_mllib_on_missing_values_pure_nodes_and_early_leaves(
    spark, monkeypatch
):
    edge_case_columns = {
        "zip_income": F.expr("if(client_years < 3, NULL, zip_income)"),
        "target": F.expr("if(age > 50, 0, target)"),
    }
    train_df = owners(spark, 1500).withColumns(edge_case_columns)
    settings = replace(
        SETTINGS, rounds=3, max_depth=6, feature_share=1.0, features=VERSION_2.features
    )
    expected = scores(fit_model(train_df, settings), train_df)
    force_binned_training(monkeypatch)
    assert scores(fit_model(train_df, settings), train_df) == pytest.approx(
        expected, abs=1e-9
    )


@pytest.fixture
def two_lines(spark, monkeypatch):
    offers_df = owners(spark, 3000).selectExpr(
        "*", "explode(array('perm', 'term')) AS target_line"
    )
    monkeypatch.setattr(campaigns, "model_data_all_targets", lambda *args: offers_df)
    force_binned_training(monkeypatch)


def test_next_best_product_with_binned_training(spark, two_lines):
    top_offers_df = campaigns.next_best_product(
        spark, "/no/sources", settings=SMALL_MODEL_SETTINGS
    ).where("offer_rank = 1")
    assert top_offers_df.count() == 3000 and auc(top_offers_df) > 0.58


def test_offer_allocation_with_binned_training(spark, two_lines):
    offers_pdf = (
        campaigns.offer_allocation(spark, "/no/sources", settings=SMALL_MODEL_SETTINGS)
        .where("offered")
        .toPandas()
    )
    assert offers_pdf.owner_ssn.is_unique and dict(
        offers_pdf.target_line.value_counts()
    ) == {"perm": 300, "term": 300}


@pytest.fixture
def output(spark, monkeypatch, tmp_path):
    Workspace(spark, str(tmp_path)).dataset("model_data").save(owners(spark, 3000))
    force_binned_training(monkeypatch)
    return str(tmp_path)


def test_cross_validation_with_binned_training(spark, output):
    scored_df = modelling.cross_validate_model(
        spark, "/no/sources", output, SMALL_MODEL_SETTINGS, folds=2
    )
    assert scored_df.count() == 3000 and auc(scored_df) > 0.55


def test_model_comparison_on_shared_data_with_binned_training(spark, output):
    model_settings = [
        SMALL_MODEL_SETTINGS,
        replace(SMALL_MODEL_SETTINGS, name="Deeper", max_depth=4),
    ]
    comparison_pdf = modelling.compare_models(
        spark, "/no/sources", output, model_settings
    ).toPandas()
    assert (
        list(comparison_pdf.max_depth) == [2, 4]
        and (comparison_pdf.auc > 0.52).all()
        and comparison_pdf.auc.is_unique
    )


def test_expected_premium_with_binned_training(spark, empty_dir, output):
    premium_df = campaigns.expected_premium(
        spark, empty_dir, output, SMALL_MODEL_SETTINGS
    )
    assert (
        premium_df.where("expected_premium = 0").count() == 3000
        and auc(premium_df) > 0.58
    )


def test_vectorised_routing_matches_row_wise_tree_traversal():
    rng = np.random.default_rng(1)
    bin_counts = [32, 7, 2, 32, 32]
    bins = FeatureBins(
        bin_counts,
        {
            feature_index: np.arange(bin_counts[feature_index] - 1) + 0.5
            for feature_index in (0, 2, 3, 4)
        },
    )
    nodes = [Node(0)]
    for node_index, node in enumerate(nodes):
        if node.depth < binned_trees.MAX_DEPTH and node_index % 7 != 5:
            feature_index = int(rng.integers(len(bin_counts)))
            left_bins = (
                [5, 0, 3]
                if feature_index == 1
                else list(range(rng.integers(1, bin_counts[feature_index])))
            )
            node.split = Split(feature_index, left_bins, 1.0, len(nodes))
            nodes += [Node(node.depth + 1), Node(node.depth + 1)]

    def find_leaf(row) -> int:
        node_index = 0
        while split := nodes[node_index].split:
            node_index = split.left + (row[split.position] not in split.left_bins)
        return node_index

    rows = rng.integers(bin_counts, size=(2000, len(bin_counts)))
    router = Tree(1.0, nodes).router(bins, np.arange(len(nodes)))
    assert router.route(bins.reader(bins.codes(rows)), len(rows)).tolist() == list(
        map(find_leaf, rows)
    )


@pytest.fixture
def tasks_per_fit(monkeypatch):
    """Record each fit's tasks per pass, with row thresholds low enough that any fit could use all 12 cores."""
    task_counts = []

    def binned_blocks_spy(examples, bins):
        blocks = binned_blocks(examples, bins)
        task_counts.append(blocks.getNumPartitions())
        return blocks

    monkeypatch.setattr(SparkContext, "defaultParallelism", 12)
    monkeypatch.setattr("coverlift.learning.splits.MAX_ROWS_PER_TASK", 100)
    monkeypatch.setattr(binned_trees, "MIN_ROWS_PER_TASK", 100)
    monkeypatch.setattr(binned_trees, "binned_blocks", binned_blocks_spy)
    return task_counts


def test_cross_validation_splits_cores_across_folds(spark, output, tasks_per_fit):
    modelling.cross_validate_model(
        spark, "/no/sources", output, SMALL_MODEL_SETTINGS, folds=3
    )
    assert tasks_per_fit == [4, 4, 4]


def test_offer_allocation_splits_cores_across_lines_and_has_no_join_in_plan(
    spark, two_lines, tasks_per_fit, capsys
):
    campaigns.offer_allocation(
        spark, "/no/sources", settings=SMALL_MODEL_SETTINGS
    ).explain()
    assert tasks_per_fit == [2, 2]
    assert "Join" not in capsys.readouterr().out
