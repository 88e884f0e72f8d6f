"""Regression of positive amounts, such as a buyer's expected premium, on owner features."""

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlift.learning.encoding import FEATURES_COLUMN, fit_encoder
from coverlift.learning.splits import checkpoint_for_training
from coverlift.settings import ModelSettings

RANDOM_FOREST_PARAMS = {"numTrees": 60, "maxDepth": 6, "minInstancesPerNode": 10}


def with_estimated_amount(
    df: DataFrame, train_df: DataFrame, amount_col: str, settings: ModelSettings
) -> DataFrame:
    """Add an ``estimate`` of ``amount_col``, trained on rows with a positive, finite amount; 0 if there are none.

    A random forest is fitted to the log of the amount so that outliers do not dominate its splits.
    Predictions are then rescaled so that their sum over the training rows matches the actual total.
    """
    valid_df = train_df.where(f"{amount_col} > 0 AND {amount_col} < double('Infinity')")
    row_count = valid_df.count()
    if not row_count:
        return df.withColumn("estimate", F.lit(0.0))

    encoder = fit_encoder(valid_df, settings.features)
    labelled_df = encoder.transform(valid_df).withColumn("label", F.log(amount_col))
    examples_df = checkpoint_for_training(
        labelled_df, row_count, "label", amount_col, FEATURES_COLUMN
    )
    model = RandomForestRegressor(
        featuresCol=FEATURES_COLUMN, seed=settings.seed, **RANDOM_FOREST_PARAMS
    ).fit(examples_df)
    scale = (
        model.transform(examples_df)
        .selectExpr(f"sum({amount_col}) / sum(exp(prediction))")
        .first()[0]
    )
    predictions_df = model.transform(encoder.transform(df))
    return predictions_df.select(
        *df.columns, (F.exp("prediction") * scale).alias("estimate")
    )
