"""Discrete-time hazard model: the probability of an event within a period, from low-cardinality factors.

The model is a logistic regression with one coefficient per factor level. Rows with the same levels are
aggregated into counts that serve as instance weights, so the fit does not grow with the number of rows.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import islice

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlift.learning.encoding import FEATURES_COLUMN
from coverlift.sources.scratch import truncate_lineage

# Prior standard deviation of an effect, in log-odds. Rare levels shrink towards 0, and unseen levels stay at 0.
EFFECT_PRIOR_STDDEV = 0.3


@dataclass(frozen=True)
class HazardModel:
    """A fitted hazard model. If training lacked a class, it has no ``effects`` and predicts the event rate, ``share``."""

    share: float
    intercept: float = 0.0
    effects: Mapping[str, list[float]] | None = None

    def probability(self) -> Column:
        if self.effects is None:
            return F.lit(self.share)
        log_odds = sum(
            (
                F.get(F.lit(coefs), F.col(factor))
                for factor, coefs in self.effects.items()
            ),
            self.intercept,
        )
        return 1 / (1 + F.exp(-log_odds))


def fit_hazard(
    df: DataFrame, event_col: str, num_levels: Mapping[str, int]
) -> HazardModel:
    """Fit a model of the 0/1 ``event_col``. Each factor is an integer column in ``[0, num_levels[factor])``."""
    counts_df = truncate_lineage(df.groupBy(event_col, *num_levels).count())
    row_count, event_count = counts_df.agg(
        F.sum("count"), F.sum(F.col("count") * F.col(event_col))
    ).first()
    if event_count in (0, row_count):
        return HazardModel(event_count / row_count if row_count else 0.0)

    one_hot_sql = ", ".join(
        f"double({factor} = {level})"
        for factor, n in num_levels.items()
        for level in range(n)
    )
    estimator = LogisticRegression(
        featuresCol=FEATURES_COLUMN,
        labelCol=event_col,
        weightCol="count",
        regParam=1 / (EFFECT_PRIOR_STDDEV**2 * row_count),
        standardization=False,
    )
    model = estimator.fit(
        counts_df.withColumn(
            FEATURES_COLUMN, array_to_vector(F.expr(f"array({one_hot_sql})"))
        )
    )
    coefficients = iter(model.coefficients.toArray().tolist())
    effects = {
        factor: list(islice(coefficients, n)) for factor, n in num_levels.items()
    }
    return HazardModel(event_count / row_count, model.intercept, effects)
