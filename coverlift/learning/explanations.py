"""Model explanations: global permutation importance and per-owner SHAP values."""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from coverlift.learning.boosting import PropensityModel
from coverlift.learning.encoding import FEATURES_COLUMN, get_feature_indices
from coverlift.learning.metrics import compute_auc_by_group
from coverlift.learning.splits import uniform_hash
from coverlift.operators.ordering import with_global_rank
from coverlift.sources.scratch import new_scratch_path

NO_PERMUTATION = ""


def compute_permutation_aucs(
    model: PropensityModel, df: DataFrame, seed: int
) -> DataFrame:
    """Return the ``auc`` for each ``shuffled`` feature, plus an unpermuted baseline (`NO_PERMUTATION`).

    Rows are ranked in random order and feature values are shifted cyclically by one rank. This gives
    a true permutation with a single join on unique keys, and all variants are scored in one pass.
    """
    features = model.settings.features
    hashed_df = df.select(
        "owner_ssn", "target", *features, uniform_hash(seed, "shuffle").alias("_lot")
    )
    ranked_df = with_global_rank(hashed_df, ["_lot", "owner_ssn"], "_seat", "_seats")
    shifted_df = ranked_df.select(
        F.expr("_seat % _seats + 1 AS _seat"), F.struct(*features).alias("_neighbour")
    )
    names_sql = ", ".join(f"'{name}'" for name in (NO_PERMUTATION, *features))
    variants_df = (
        ranked_df.join(shifted_df, "_seat")
        .selectExpr("*", f"explode(array({names_sql})) AS shuffled")
        .selectExpr(
            "shuffled",
            "target",
            *(
                f"if(shuffled = '{name}', _neighbour.{name}, {name}) AS {name}"
                for name in features
            ),
        )
    )
    return compute_auc_by_group(model.score(variants_df), ["shuffled"]).select(
        "shuffled", "auc"
    )


def _iter_leaf_paths(
    nodes: dict[int, Row], node_id: int = 0, path: tuple = ()
) -> Iterator[tuple]:
    """Yield each leaf's value and its path of (split, went left, fraction of the parent's training rows)."""
    node = nodes[node_id]
    if node.leftChild < 0:
        yield node.prediction, path
        return
    for child_id in (node.leftChild, node.rightChild):
        step = (
            node.split,
            child_id == node.leftChild,
            nodes[child_id].rawCount / node.rawCount,
        )
        yield from _iter_leaf_paths(nodes, child_id, (*path, step))


def compute_shapley_table(fractions: np.ndarray) -> np.ndarray:
    """Return the Shapley values of a leaf with value 1, for every pass/fail pattern of its features.

    A known feature either passes its split conditions or fails them; an unknown feature passes with
    its training probability in ``fractions``. A feature's Shapley value is the difference between the
    two, times the probability that the other features pass when each is known with probability t,
    averaged over t. This is a polynomial in t, which Gauss-Legendre quadrature integrates exactly.
    """
    num_features = len(fractions)
    passed = (np.arange(2**num_features)[:, None] >> np.arange(num_features)) & 1
    points, weights = np.polynomial.legendre.leggauss(num_features)
    integral = np.zeros(passed.shape)
    for t, weight in zip((points + 1) / 2, weights / 2, strict=True):
        pass_probs = t * passed + (1 - t) * fractions
        integral += weight * pass_probs.prod(axis=1, keepdims=True) / pass_probs
    return (passed - fractions) * integral


def _build_leaf_rules(
    spark: SparkSession, model: PropensityModel, feature_indices: list[int]
) -> list[tuple]:
    """Return each leaf's split conditions, grouped by feature, and its table of log-odds contributions.

    A split on a missing flag is attributed to the corresponding numeric feature.
    """
    if model.trees is None:
        return []
    # MLlib exposes full node data only in the saved model. The settings bound its size, so it is safe to collect.
    model_path = new_scratch_path(spark)
    model.trees.save(model_path)
    nodes_by_tree = defaultdict(dict)
    for tree_id, node in (
        spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData").collect()
    ):
        nodes_by_tree[tree_id][node.id] = node

    rules = []
    for tree_id, weight in enumerate(model.trees.treeWeights):
        for leaf_value, path in _iter_leaf_paths(nodes_by_tree[tree_id]):
            conditions = defaultdict(list)
            fractions = defaultdict(lambda: 1.0)
            for split, went_left, fraction in path:
                condition = (
                    split.numCategories >= 0,
                    split.leftCategoriesOrThreshold,
                    went_left,
                )
                conditions[feature_indices[split.featureIndex]].append(
                    (split.featureIndex, *condition)
                )
                fractions[feature_indices[split.featureIndex]] *= fraction
            if conditions:
                # A tree's weighted output is half the log-odds.
                shap_table = (
                    2
                    * weight
                    * leaf_value
                    * compute_shapley_table(np.array(list(fractions.values())))
                )
                rules.append((dict(conditions), shap_table))
    return rules


def _shap_contributions(rules: list[tuple], vector: Column) -> Column:
    @F.pandas_udf("array<double>")
    def compute_shap_values(vectors: pd.Series) -> pd.Series:
        columns = np.stack(vectors.to_numpy(), axis=1)
        shap_values = np.zeros(columns.shape)
        for conditions, shap_table in rules:
            bitmask = 0
            for bit, feature in enumerate(conditions):
                passed = True
                for vector_index, is_categorical, split_values, went_left in conditions[
                    feature
                ]:
                    values = columns[vector_index]
                    goes_left = (
                        np.isin(values, split_values)
                        if is_categorical
                        else values <= split_values[0]
                    )
                    passed = passed & (goes_left == went_left)
                bitmask = bitmask + (passed << bit)
            shap_values[list(conditions)] += shap_table[bitmask].T
        return pd.Series(list(shap_values.T))

    return compute_shap_values(vector_to_array(vector))


def explain_scores(model: PropensityModel, df: DataFrame) -> DataFrame:
    """Return one row per owner and feature with a non-zero contribution, ranked by descending magnitude.

    A ``contribution`` is the feature's exact Shapley value in log-odds (Lundberg, Erion and Lee,
    "Consistent individualized feature attribution for tree ensembles", 2018). An owner's contributions
    sum to the log-odds difference between their ``score`` and ``base_score``, which all owners share.
    """
    features = model.settings.features
    rules = _build_leaf_rules(df.sparkSession, model, get_feature_indices(features, df))
    scored_df = model.score(df, keep_vector=True)
    shap_df = scored_df.withColumn(
        "credits", _shap_contributions(rules, F.col(FEATURES_COLUMN))
    )
    entries_sql = ", ".join(
        f"struct(-abs(credits[{i}]) AS weakness, '{name}' AS feature,"
        f" string({name}) AS value, credits[{i}] AS contribution)"
        for i, name in enumerate(features)
    )
    odds_ratio_sql = "exp(aggregate(credits, 0D, (total, credit) -> total + credit))"
    return (
        shap_df.withColumn(
            "base_score", F.expr(f"score / (score + (1 - score) * {odds_ratio_sql})")
        )
        .selectExpr(
            "*", f"posexplode(sort_array(array({entries_sql}))) AS (place, entry)"
        )
        .where("entry.contribution != 0")
        .selectExpr(
            "owner_ssn",
            "score",
            "base_score",
            "place + 1 AS reason_rank",
            "entry.feature",
            "entry.value",
            "entry.contribution",
            "if(entry.contribution > 0, 'up', 'down') AS direction",
        )
    )
