"""Test that jobs expressible in SQL match their reference SQL definitions."""

import pytest

from coverlift.plans import (
    cleaning,
    codes,
    cohort,
    diagnostics,
    model_tables,
    portfolio,
    reports,
    retention,
    runs,
)
from tests.comparing import assert_matches_reference

MODEL_TABLE_CONSUMERS = [
    reports.age_box_report,
    reports.age_by_target,
    diagnostics.feature_auc,
    diagnostics.roc_curve,
    diagnostics.feature_box_stats,
    diagnostics.category_target_rates,
    diagnostics.feature_correlations,
]
SKEW_PRONE_DEFINITIONS = [
    cleaning.term_features,
    model_tables.model_data,
    cohort.anniversary_cohort,
    portfolio.next_purchase_paths,
    portfolio.rider_attach_rates,
    portfolio.linked_person_groups,
    retention.policy_replacements,
]


@pytest.mark.parametrize("job", [diagnostics.feature_drift])
def test_matches_reference_on_dirty_sources(spark, rough_dir, job):
    result = job(spark, rough_dir).toArrow()
    assert result.num_rows > 0
    assert_matches_reference(result, job.__name__, rough_dir)


@pytest.mark.parametrize("job", MODEL_TABLE_CONSUMERS)
def test_matches_reference_using_only_saved_model_table(
    spark, rough_dir, rough_output, as_if_large, job
):
    assert_matches_reference(
        job(spark, "/no/sources", rough_output), job.__name__, rough_dir
    )


@pytest.mark.parametrize("job", SKEW_PRONE_DEFINITIONS)
def test_matches_reference_with_skewed_key(spark, crowded_dir, as_if_large, job):
    assert_matches_reference(job(spark, crowded_dir), job.__name__, crowded_dir)


@pytest.mark.parametrize("job", MODEL_TABLE_CONSUMERS)
def test_empty_model_table_returns_rows_only_for_listed_features(
    spark, empty_dir, empty_output, job
):
    expected_row_counts = {
        diagnostics.feature_auc: 23,
        diagnostics.feature_correlations: 66,
    }
    rows = job(spark, empty_dir, empty_output).collect()
    assert len(rows) == expected_row_counts.get(job, 0)
    assert all(row[-1] is None for row in rows)


def test_drift_between_empty_tables_is_null(spark, empty_dir):
    rows = diagnostics.feature_drift(spark, empty_dir).collect()
    assert [(row.bins, row.psi) for row in rows] == [(0, None)] * 12
