"""Jobs that train propensity models and evaluate them on held-out owners.

They read the model table saved in ``output_dir``, and build it only if it does not exist.
"""

import logging
from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlift.learning.baseline import compute_odds_ratios
from coverlift.learning.boosting import PropensityModel, TrainingSet, fit_model
from coverlift.learning.encoding import FEATURES_COLUMN, fit_encoder
from coverlift.learning.explanations import NO_PERMUTATION, compute_permutation_aucs
from coverlift.learning.metrics import auc, compute_lift_table
from coverlift.learning.splits import with_fold, with_split
from coverlift.operators.frames import union_by_name, create_summary_df
from coverlift.plans.inputs import load_or_build_model_table
from coverlift.plans.model_tables import build_scratch_snapshot_tables
from coverlift.session import run_in_parallel
from coverlift.settings import (
    DEFAULT_COHORT,
    DEFAULT_MODELS,
    DEFAULT_SPLIT,
    VERSION_1,
    VERSION_2,
    CohortSettings,
    ModelSettings,
    SplitSettings,
)
from coverlift.sources.tables import Workspace

TRAIN = "split = 'train'"
VALIDATION = "split = 'validation'"
TEST = "split = 'test'"

log = logging.getLogger(__name__)


def fit_on_train(
    model_df: DataFrame, settings: ModelSettings, parallelism: int = 1
) -> tuple[PropensityModel, DataFrame]:
    """Fit a model on the training split and return it along with all rows and their ``split``."""
    split_df = with_split(model_df, settings.split)
    return fit_model(split_df.where(TRAIN), settings, parallelism), split_df


def fit_all_on_train(
    model_df: DataFrame, models: Sequence[ModelSettings]
) -> list[PropensityModel]:
    """Fit the configurations in parallel; those with the same split and features share a training set."""
    training_sets = {
        (split, features): TrainingSet(
            with_split(model_df, split).where(TRAIN), features
        )
        for split, features in {
            (settings.split, settings.features) for settings in models
        }
    }

    def fit(settings: ModelSettings) -> PropensityModel:
        return training_sets[settings.split, settings.features].fit(
            settings, side_by_side=len(models)
        )

    return run_in_parallel(model_df.sparkSession, fit, models)


def publish_model(model: PropensityModel, workspace: Workspace) -> PropensityModel:
    """Save the model under its name and return the reloaded copy."""
    path = workspace.path(f"models/{model.settings.name.lower().replace(' ', '_')}")
    model.save(workspace.spark, path)
    return PropensityModel.load(workspace.spark, path)


def evaluate_models(model_df: DataFrame, models: Sequence[ModelSettings]) -> DataFrame:
    """Fit the configurations in parallel, then log and return the test AUC of each."""

    def evaluate(model: PropensityModel) -> tuple:
        settings = model.settings
        split_df = with_split(model_df, settings.split)
        test_auc = auc(model.score(split_df.where(TEST)))
        log.info("%s: test ROC AUC %s", settings.name, test_auc)
        conditions = (TRAIN, TEST, f"{TEST} AND target = 1")
        row_counts = split_df.selectExpr(
            *(f"count_if({condition})" for condition in conditions)
        ).first()
        return settings.name, settings.rounds, settings.max_depth, *row_counts, test_auc

    spark = model_df.sparkSession
    return create_summary_df(
        spark,
        run_in_parallel(spark, evaluate, fit_all_on_train(model_df, models)),
        "model_name string, rounds int, max_depth int,"
        "train_rows bigint, test_rows bigint, test_buyers bigint, auc double",
    )


def split_dataset(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    split: SplitSettings = DEFAULT_SPLIT,
) -> DataFrame:
    """Deterministically assign each modelled owner to the training, validation or test split."""
    split_df = with_split(
        load_or_build_model_table(spark, source_dir, output_dir), split
    )
    return split_df.select("owner_ssn", "target", "split")


def encode_features(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = VERSION_1,
) -> DataFrame:
    """Encode each owner's features as finite numbers, using an encoder fitted on the training split."""
    split_df = with_split(
        load_or_build_model_table(spark, source_dir, output_dir), settings.split
    )
    encoded_df = fit_encoder(split_df.where(TRAIN), settings.features).transform(
        split_df
    )
    features = vector_to_array(F.col(FEATURES_COLUMN)).alias("features")
    return encoded_df.select("owner_ssn", "target", "split", features)


def compare_models(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    models: Sequence[ModelSettings] = DEFAULT_MODELS,
) -> DataFrame:
    """Train each named configuration and report its ROC AUC on the test split."""
    return evaluate_models(
        load_or_build_model_table(spark, source_dir, output_dir), models
    )


def train_classifier(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = VERSION_1,
) -> DataFrame:
    """Train and save a model, and return the reloaded model's log loss per boosting round.

    Once the validation loss starts to rise, additional trees only overfit the training data.
    """
    model, split_df = fit_on_train(
        load_or_build_model_table(spark, source_dir, output_dir), settings
    )
    model = publish_model(model, Workspace(spark, output_dir))
    curves = run_in_parallel(
        spark,
        lambda condition: model.loss_curve(split_df.where(condition)),
        [TRAIN, VALIDATION],
    )
    return create_summary_df(
        spark,
        zip(range(1, settings.rounds + 1), *curves, strict=True),
        "round_no int, train_loss double, validation_loss double",
    )


def tune_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = VERSION_1,
    depths: Sequence[int] = (3, 6),
    learning_rates: Sequence[float] = (0.05, 0.1),
) -> DataFrame:
    """Grid-search depth and learning rate by validation AUC; only the best model is scored on the test split."""
    model_df = load_or_build_model_table(spark, source_dir, output_dir)
    split_df = with_split(model_df, settings.split)
    grid = list(product(sorted(depths), sorted(learning_rates)))
    candidates = [
        replace(settings, max_depth=depth, learning_rate=rate) for depth, rate in grid
    ]
    models = fit_all_on_train(model_df, candidates)
    aucs = run_in_parallel(
        spark, lambda model: auc(model.score(split_df.where(VALIDATION))), models
    )
    best_index = aucs.index(
        max((value for value in aucs if value is not None), default=None)
    )
    test_auc = auc(models[best_index].score(split_df.where(TEST)))
    return create_summary_df(
        spark,
        (
            (
                index + 1,
                *params,
                aucs[index],
                index == best_index,
                test_auc if index == best_index else None,
            )
            for index, params in enumerate(grid)
        ),
        "candidate int, max_depth int, learning_rate double,"
        "validation_auc double, chosen boolean, test_auc double",
    )


def cross_validate_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = VERSION_2,
    folds: int = 5,
) -> DataFrame:
    """Run k-fold cross-validation and return an out-of-fold score for every owner."""
    folds_df = with_fold(
        load_or_build_model_table(spark, source_dir, output_dir),
        folds,
        settings.split.seed,
    )

    def score_fold(fold: int) -> DataFrame:
        model = fit_model(
            folds_df.where(f"fold != {fold}"), settings, side_by_side=folds
        )
        return model.score(folds_df.where(f"fold = {fold}"))

    scored_df = union_by_name(run_in_parallel(spark, score_fold, range(1, folds + 1)))
    return scored_df.select("owner_ssn", "target", "fold", "score")


def out_of_time_backtest(
    spark: SparkSession,
    source_dir: str,
    settings: ModelSettings = VERSION_2,
    cohort: CohortSettings = DEFAULT_COHORT,
) -> DataFrame:
    """Score the snapshot's owners with a model trained one outcome period earlier, as in production.

    The training labels are complete on the snapshot date, so no later data leaks into the model.
    """
    snapshot_dates = [cohort.previous_snapshot, cohort.snapshot]
    previous_df, current_df = build_scratch_snapshot_tables(
        spark, source_dir, snapshot_dates, cohort
    )
    return (
        fit_model(previous_df, settings)
        .score(current_df)
        .select("owner_ssn", "target", "score")
    )


def lift_by_decile(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = VERSION_1,
) -> DataFrame:
    """Return the buyer count and mean score for each score decile of the test split."""
    model, split_df = fit_on_train(
        load_or_build_model_table(spark, source_dir, output_dir), settings
    )
    return compute_lift_table(model.score(split_df.where(TEST)))


def feature_importance(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = VERSION_2,
) -> DataFrame:
    """Rank features by permutation importance: the drop in test AUC when a feature is permuted."""
    model, split_df = fit_on_train(
        load_or_build_model_table(spark, source_dir, output_dir), settings
    )
    aucs = dict(
        compute_permutation_aucs(model, split_df.where(TEST), settings.seed).collect()
    )
    base_auc = aucs.get(NO_PERMUTATION)
    auc_drops = {
        name: None if base_auc is None else base_auc - aucs[name]
        for name in settings.features
    }
    ranking = sorted(auc_drops, key=lambda name: (-(auc_drops[name] or 0), name))
    return create_summary_df(
        spark,
        (
            (name, base_auc, auc_drops[name], rank)
            for rank, name in enumerate(ranking, 1)
        ),
        "feature string, base_auc double, auc_drop double, importance_rank int",
    )


def logistic_baseline(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the odds ratios of a ten-predictor logistic regression, an interpretable baseline for the trees."""
    odds_ratios = compute_odds_ratios(
        load_or_build_model_table(spark, source_dir, output_dir)
    )
    return create_summary_df(
        spark, odds_ratios.items(), "predictor string, odds_ratio double"
    )
