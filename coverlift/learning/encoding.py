"""Encode feature columns as numeric vectors for MLlib estimators."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES_COLUMN = "features"

# Replaces missing numeric values. It is below any typical value, so a split on the feature can usually isolate it.
MISSING_SENTINEL = -1e30


def _is_finite_sql(column: str) -> str:
    return f"abs(double({column})) < double('Infinity')"


def _finite_or_default_sql(column: str, default: str = "NULL") -> str:
    return f"if({_is_finite_sql(column)}, double({column}), {default})"


def get_feature_indices(features: Sequence[str], df: DataFrame) -> list[int]:
    """Return the index of the source feature for each element of the feature vector."""
    dtypes = dict(df.dtypes)
    return [
        *range(len(features)),
        *(i for i, name in enumerate(features) if dtypes[name] != "string"),
    ]


def fit_encoder(train_df: DataFrame, features: Sequence[str]) -> PipelineModel:
    """Fit a pipeline that builds a vector with one element per feature, then a missing flag per numeric feature.

    Numeric values pass through unchanged; null or non-finite values become `MISSING_SENTINEL` and set
    the flag to 1. Strings are indexed as nominal categories; nulls and categories unseen in training
    share one extra index.
    """
    encoded_cols = {name: f"{name}__encoded" for name in features}
    numeric_cols = [
        features[i] for i in get_feature_indices(features, train_df)[len(features) :]
    ]
    string_cols = [name for name in features if name not in numeric_cols]
    values = [
        f"{_finite_or_default_sql(name, f'{MISSING_SENTINEL}D')} AS {encoded_cols[name]}"
        for name in numeric_cols
    ]
    flags = [
        f"if({_is_finite_sql(name)}, 0D, 1D) AS {name}__missing"
        for name in numeric_cols
    ]
    stages = [
        SQLTransformer(
            statement=f"SELECT {', '.join(['*', *values, *flags])} FROM __THIS__"
        )
    ]
    if string_cols:
        options = {"handleInvalid": "keep", "stringOrderType": "alphabetAsc"}
        stages.append(
            StringIndexer(
                inputCols=string_cols,
                outputCols=[encoded_cols[c] for c in string_cols],
                **options,
            )
        )
    input_cols = [
        *encoded_cols.values(),
        *(f"{name}__missing" for name in numeric_cols),
    ]
    stages.append(VectorAssembler(inputCols=input_cols, outputCol=FEATURES_COLUMN))
    return Pipeline(stages=stages).fit(train_df)


def with_feature_vector(encoder: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the same feature vector as ``encoder``, using SQL expressions instead of its row-level UDFs."""
    sql_transformer, *indexers, assembler = encoder.stages
    elements = {name: F.col(name) for name in assembler.getInputCols()}
    for indexer in indexers:
        mappings = zip(
            indexer.getInputCols(),
            indexer.getOutputCols(),
            indexer.labelsArray,
            strict=True,
        )
        for input_col, output_col, labels in mappings:
            position = F.array_position(
                F.lit(list(labels)).cast("array<string>"), F.col(input_col)
            )
            # Null and unseen categories have position 0, which wraps to the index after the last label.
            elements[output_col] = F.pmod(
                F.coalesce(position, F.lit(0)) - 1, F.lit(len(labels) + 1)
            ).cast("double")
    vector = array_to_vector(F.array(*elements.values()))
    metadata = encoder.transform(df).schema[FEATURES_COLUMN].metadata
    return sql_transformer.transform(df).select(
        *df.columns, vector.alias(FEATURES_COLUMN, metadata=metadata)
    )


def standardise_columns(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a vector of z-scores for ``columns``, using the population standard deviation.

    Missing values and constant columns become 0.
    """
    values = [F.expr(_finite_or_default_sql(name)) for name in columns]
    moments = df.agg(
        *(F.struct(F.avg(value), F.stddev_pop(value)) for value in values)
    ).first()
    z_scores = [
        F.coalesce((value - mean) / stddev, F.lit(0.0)) if stddev else F.lit(0.0)
        for value, (mean, stddev) in zip(values, moments, strict=True)
    ]
    return array_to_vector(F.array(*z_scores))
