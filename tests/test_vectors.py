"""Tests that feature vectors built with SQL expressions match those from the saved MLlib pipeline."""

import math

import pytest

from coverlift.learning.encoding import (
    MISSING_SENTINEL,
    FEATURES_COLUMN,
    fit_encoder,
    with_feature_vector,
)
from coverlift.operators.frames import create_summary_df

SCHEMA = "amount double, age int, kind string, blank string"
TRAIN_ROWS = [
    (1.5, 30, "b", None),
    (0.0, 0, "it's ${a}", None),
    (None, None, None, None),
    (-2.0, 41, "", None),
]
SCORING_ROWS = [
    (math.nan, 7, "unseen", "unseen"),
    (math.inf, None, "B", ""),
    (-math.inf, 1, "b", None),
]


@pytest.mark.parametrize(
    "features", [("amount", "kind", "age", "blank"), ("amount", "age")]
)
def test_sql_feature_vectors_match_mllib_pipeline(spark, features):
    encoder = fit_encoder(create_summary_df(spark, TRAIN_ROWS, SCHEMA), features)
    input_df = create_summary_df(spark, TRAIN_ROWS + SCORING_ROWS, SCHEMA)
    actual_df = with_feature_vector(encoder, input_df)
    expected_df = encoder.transform(input_df)
    vectors = [
        [list(row[FEATURES_COLUMN].toArray()) for row in df.collect()]
        for df in (actual_df, expected_df)
    ]
    assert vectors[0] == vectors[1]
    assert [vector[0] for vector in vectors[0]] == [
        1.5,
        0.0,
        MISSING_SENTINEL,
        -2.0,
        MISSING_SENTINEL,
        MISSING_SENTINEL,
        MISSING_SENTINEL,
    ]
    assert (
        actual_df.schema[FEATURES_COLUMN].metadata
        == expected_df.schema[FEATURES_COLUMN].metadata
    )
