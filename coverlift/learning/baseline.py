"""A small L2-regularised logistic regression, used as an interpretable baseline for the tree models."""

import math
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlift.learning.encoding import FEATURES_COLUMN, standardise_columns
from coverlift.learning.splits import checkpoint_for_training
from coverlift.lines import MODELLED_LINES

OWNER_PREDICTORS = ("age", "zip_income", "client_years", "recent_purchase", "fp_client")

# L2 penalty: the weight on the sum of squared coefficients that is added to the mean log loss.
REG_PARAM = 0.005


class BaselineFit(NamedTuple):
    """Standardised coefficients (including the ``intercept``) and the input rows scored with ``log_odds``."""

    coefficients: dict[str, float]
    rows: DataFrame


def fit_logistic_baseline(
    model_df: DataFrame, label: str = "target", penalty: float = REG_PARAM
) -> BaselineFit | None:
    """Fit the binary ``label`` column on all other predictors. Return None unless both classes are present."""
    row_count, positive_count = model_df.agg(
        F.count("*"), F.expr(f"count_if({label} = 1)")
    ).first()
    if positive_count in (0, row_count):
        return None

    holding_flags = {
        f"holds_{line.name}": F.expr(f"int({line.size_column} IS NOT NULL)")
        for line in MODELLED_LINES
    }
    predictors = [name for name in (*OWNER_PREDICTORS, *holding_flags) if name != label]
    predictors_df = model_df.withColumns(holding_flags)
    features_df = predictors_df.withColumn(
        FEATURES_COLUMN, standardise_columns(predictors_df, predictors)
    )
    estimator = LogisticRegression(
        featuresCol=FEATURES_COLUMN,
        labelCol=label,
        # MLlib scales the L2 term by 1/2.
        regParam=2 * penalty,
        standardization=False,
        maxIter=500,
        tol=1e-14,
    )
    model = estimator.fit(
        checkpoint_for_training(features_df, row_count, label, FEATURES_COLUMN)
    )
    weights = model.coefficients.toArray().tolist()
    terms = F.zip_with(
        vector_to_array(F.col(FEATURES_COLUMN)),
        F.lit(weights),
        lambda value, weight: value * weight,
    )
    log_odds = F.aggregate(terms, F.lit(model.intercept), lambda acc, term: acc + term)
    coefficients = dict(
        zip(predictors, weights, strict=True), intercept=model.intercept
    )
    return BaselineFit(
        coefficients, features_df.select(*model_df.columns, log_odds.alias("log_odds"))
    )


def compute_odds_ratios(
    model_df: DataFrame, penalty: float = REG_PARAM
) -> dict[str, float]:
    """Return each predictor's purchase odds ratio per standard deviation, plus the exponentiated ``intercept``.

    The result is empty unless the data contains both buyers and non-buyers.
    """
    baseline = fit_logistic_baseline(model_df, penalty=penalty)
    return (
        {
            name: math.exp(coefficient)
            for name, coefficient in baseline.coefficients.items()
        }
        if baseline
        else {}
    )
