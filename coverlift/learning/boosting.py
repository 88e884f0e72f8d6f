"""The propensity model: MLlib's gradient-boosted trees on encoded owner features."""

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlift.learning.binned_trees import MAX_DEPTH, fit_binned_gbt
from coverlift.learning.encoding import (
    FEATURES_COLUMN,
    fit_encoder,
    with_feature_vector,
)
from coverlift.learning.splits import checkpoint_for_training
from coverlift.operators.frames import create_summary_df
from coverlift.settings import ModelSettings
from coverlift.sources.tables import SUCCESS_MARKER, VersionStore

# The settings are written after the pipeline, so their success marker means the whole model was saved.
MODEL_SUCCESS_MARKER = f"settings/{SUCCESS_MARKER}"

# Probabilities are clipped by this margin to keep the log loss finite.
MIN_PROBABILITY = 1e-15

# Below this row count, task startup dominates and packing the rows for `fit_binned_gbt` gives no speedup.
MIN_BINNED_ROWS = 50_000


@dataclass(frozen=True)
class PropensityModel:
    """A fitted model with its feature encoder and settings.

    If the training data does not contain both classes, ``trees`` is None and the model
    predicts the training positive rate, ``buyer_share``, for every row.
    """

    settings: ModelSettings
    encoder: PipelineModel
    trees: GBTClassificationModel | None
    buyer_share: float

    def score(self, df: DataFrame, keep_vector: bool = False) -> DataFrame:
        """Add ``score``, the purchase probability. Also supports streaming DataFrames."""
        encoded_df = self.encoder.transform(df)
        output_cols = [*df.columns, FEATURES_COLUMN] if keep_vector else df.columns
        if self.trees is None:
            return encoded_df.select(
                *output_cols, F.lit(self.buyer_share).alias("score")
            )
        probability = vector_to_array(F.col(self.trees.getProbabilityCol()))[1]
        return self.trees.transform(encoded_df).select(
            *output_cols, probability.alias("score")
        )

    def loss_curve(self, df: DataFrame) -> list[float | None]:
        """Return the mean log loss after each boosting round, or None for each round if ``df`` is empty."""
        positive_rate = df.agg(F.avg("target")).first()[0]
        if positive_rate is None:
            return [None] * self.settings.rounds
        if self.trees is None:
            p = min(max(self.buyer_share, MIN_PROBABILITY), 1 - MIN_PROBABILITY)
            return [
                -positive_rate * math.log(p) - (1 - positive_rate) * math.log(1 - p)
            ] * self.settings.rounds
        encoded_df = self.encoder.transform(df).selectExpr(
            "double(target) AS target", FEATURES_COLUMN
        )
        # MLlib's logistic loss is twice the negative log likelihood.
        return [loss / 2 for loss in self.trees.evaluateEachIteration(encoded_df)]

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new version under ``path``. Its ``pipeline`` directory uses the standard MLlib format."""
        version_dir = f"{path}/{VersionStore(spark, path, MODEL_SUCCESS_MARKER).next_name('model')}"
        tree_stages = [] if self.trees is None else [self.trees]
        PipelineModel([*self.encoder.stages, *tree_stages]).save(
            f"{version_dir}/pipeline"
        )
        metadata_json = json.dumps(
            {"settings": asdict(self.settings), "buyer_share": self.buyer_share}
        )
        create_summary_df(spark, [(metadata_json,)], "value string").write.text(
            f"{version_dir}/settings"
        )

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        return VersionStore(spark, path, MODEL_SUCCESS_MARKER).latest() is not None

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, version: str | None = None
    ) -> "PropensityModel":
        """Load the given ``version`` of the model saved under ``path``, defaulting to the latest."""
        version_dir = VersionStore(spark, path, MODEL_SUCCESS_MARKER).folder(version)
        metadata = json.loads(spark.read.text(f"{version_dir}/settings").first().value)
        stages = list(PipelineModel.load(f"{version_dir}/pipeline").stages)
        trees = stages.pop() if isinstance(stages[-1], GBTClassificationModel) else None
        settings = ModelSettings.from_dict(metadata["settings"])
        return cls(settings, PipelineModel(stages), trees, metadata["buyer_share"])


class TrainingSet:
    """Labelled data that is counted, encoded and checkpointed once for reuse across fits on the same features."""

    def __init__(self, train: DataFrame, features: Sequence[str]) -> None:
        self.row_count, positive_count = train.agg(
            F.count("*"), F.expr("count_if(target = 1)")
        ).first()
        self.buyer_share = positive_count / self.row_count if self.row_count else 0.0
        self.encoder = fit_encoder(train, features)
        self.examples = None
        if 0 < positive_count < self.row_count:
            encoded_df = with_feature_vector(self.encoder, train)
            self.examples = checkpoint_for_training(
                encoded_df, self.row_count, "target", FEATURES_COLUMN
            )

    def fit(self, settings: ModelSettings, side_by_side: int = 1) -> PropensityModel:
        """Fit the trees as one of ``side_by_side`` concurrent fits. No minimum class size is required.

        MLlib constrains leaves by row count and splits by variance reduction, whereas the settings
        weight each row by p(1 - p). The leaf constraint is converted using the maximum weight, 0.25. For
        the split gain, p is the positive rate, which is exact at the root and more lenient at deeper nodes.
        """
        positive_rate = self.buyer_share
        if self.examples is None:
            return PropensityModel(settings, self.encoder, None, positive_rate)
        estimator = GBTClassifier(
            featuresCol=FEATURES_COLUMN,
            labelCol="target",
            lossType="logistic",
            maxIter=settings.rounds,
            maxDepth=settings.max_depth,
            stepSize=settings.learning_rate,
            featureSubsetStrategy=str(float(settings.feature_share)),
            minInstancesPerNode=max(1, math.ceil(4 * settings.min_child_weight)),
            # The trees are fitted to 4 * (target - p), which scales variances by 16.
            minInfoGain=16
            * positive_rate
            * (1 - positive_rate)
            * settings.min_split_gain
            / self.row_count,
            seed=settings.seed,
        )
        if self.row_count >= MIN_BINNED_ROWS and settings.max_depth <= MAX_DEPTH:
            trees = fit_binned_gbt(
                estimator, self.examples, self.row_count, side_by_side
            )
        else:
            trees = estimator.fit(self.examples)
        return PropensityModel(settings, self.encoder, trees, positive_rate)


def fit_model(
    train: DataFrame, settings: ModelSettings, side_by_side: int = 1
) -> PropensityModel:
    """Fit the encoder and the trees using only the labelled ``train`` data.

    ``side_by_side`` is the number of concurrent fits sharing the cluster. It does not affect the model.
    """
    return TrainingSet(train, settings.features).fit(settings, side_by_side)
