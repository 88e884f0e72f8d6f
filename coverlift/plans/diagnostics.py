"""Jobs that check features for predictive signal, target leakage, redundancy and drift."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverlift.learning.metrics import compute_auc_by_group, compute_roc_curve
from coverlift.operators.frames import create_summary_df
from coverlift.operators.statistics import (
    box_plot_stats,
    unpivot_features,
    rank_correlations,
    population_stability_index,
)
from coverlift.plans.inputs import load_or_build_model_table
from coverlift.plans.model_tables import build_scratch_snapshot_tables
from coverlift.settings import (
    CATEGORICAL_FEATURES,
    CONTINUOUS_FEATURES,
    DEFAULT_COHORT,
    NUMERIC_FEATURES,
    CohortSettings,
)


def feature_auc(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the exact univariate ROC AUC of each numeric feature.

    An AUC far from 0.5 in either direction indicates signal; one near 0 or 1 suggests target leakage.
    """
    model_df = load_or_build_model_table(spark, source_dir, output_dir)
    auc_df = compute_auc_by_group(
        unpivot_features(model_df, NUMERIC_FEATURES, ["target"]), ["feature"], "value"
    )
    feature_names_df = create_summary_df(spark, zip(NUMERIC_FEATURES), "feature string")
    return feature_names_df.join(auc_df, "feature", "left").fillna(
        0, ["buyers", "non_buyers"]
    )


def roc_curve(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    score: str = "zip_income",
) -> DataFrame:
    """Compute the full ROC curve for owners ranked by a single feature, as a baseline for models."""
    return compute_roc_curve(
        load_or_build_model_table(spark, source_dir, output_dir), score
    )


def feature_box_stats(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute quartiles, whiskers and outliers of each continuous feature for buyers and non-buyers."""
    return box_plot_stats(
        load_or_build_model_table(spark, source_dir, output_dir),
        CONTINUOUS_FEATURES,
        "target",
    )


def category_target_rates(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the purchase rate and weight of evidence of each risk class and product.

    Weight of evidence is the log ratio of the category's share of buyers to its share of non-buyers.
    Additive smoothing of 0.5 on every count keeps it finite.
    """
    stack_args = ", ".join(
        f"'{name}', coalesce({name}, 'none')" for name in CATEGORICAL_FEATURES
    )
    counts_df = (
        load_or_build_model_table(spark, source_dir, output_dir)
        .selectExpr(
            "target",
            f"stack({len(CATEGORICAL_FEATURES)}, {stack_args}) AS (feature, category)",
        )
        .groupBy("feature", "category")
        .agg(F.count("*").alias("owners"), F.sum("target").alias("buyers"))
    )
    # Each feature has a small, fixed set of categories whose counts sum to the table totals.
    feature_window = Window.partitionBy("feature")
    buyer_share, non_buyer_share = (
        (count + 0.5) / (F.sum(count).over(feature_window) + 0.5)
        for count in (F.col("buyers"), F.expr("owners - buyers"))
    )
    return counts_df.withColumns(
        {
            "buyer_rate": F.expr("buyers / owners"),
            "weight_of_evidence": F.log(buyer_share / non_buyer_share),
        }
    )


def feature_drift(
    spark: SparkSession,
    source_dir: str,
    cohort: CohortSettings = DEFAULT_COHORT,
    base_date: date | None = None,
) -> DataFrame:
    """Measure each continuous feature's distribution drift since a baseline snapshot.

    ``base_date`` defaults to one outcome period before the snapshot. A population stability index
    above about 0.25 usually indicates that a model trained on the baseline should be retrained.
    """
    snapshots = [base_date or cohort.previous_snapshot, cohort.snapshot]
    baseline_df, current_df = build_scratch_snapshot_tables(
        spark, source_dir, snapshots, cohort
    )
    return population_stability_index(baseline_df, current_df, CONTINUOUS_FEATURES)


def feature_correlations(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute pairwise rank correlations of the continuous features, which are robust to outliers."""
    model_df = load_or_build_model_table(spark, source_dir, output_dir)
    return rank_correlations(model_df, CONTINUOUS_FEATURES, "owner_ssn")
