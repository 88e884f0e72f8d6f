"""Test backfilling model tables for multiple snapshot dates in one pass. All owners and policies are synthetic."""

from dataclasses import replace
from datetime import date

import pytest

from coverlift.operators.owners import model_table
from coverlift.plans.inputs import build_feature_ledger
from coverlift.plans.model_tables import model_data_backfill
from coverlift.settings import CohortSettings
from coverlift.sources.raw import Sources
from coverlift.sources.scratch import stored
from tests.building import write_sources
from tests.comparing import assert_matches_reference, assert_tables_equal
from tests.measuring import measured

NUM_POLICIES = 20_000


@pytest.mark.parametrize("employer_policies", [0, NUM_POLICIES // 2])
def test_backfill_runs_in_one_pass_without_task_skew(
    spark, tmp_path, as_if_large, employer_policies
):
    base_policy = {
        "major_product": "VA",
        "policy_status": "IF",
        "issue_date": "2017-01-01",
    }
    owners = [
        "employer" if agreement_id < employer_policies else f"owner {agreement_id // 4}"
        for agreement_id in range(NUM_POLICIES)
    ]
    source_dir = write_sources(
        tmp_path,
        demographics=[
            base_policy | {"agreement_id": agreement_id, "owner_ssn": owner}
            for agreement_id, owner in enumerate(owners)
        ],
        va=[{"agreement_id": agreement_id} for agreement_id in range(NUM_POLICIES)],
        fp_client=[
            {"hashed_gov_id": owner, "first_plan": "2019-06-01"}
            for owner in set(owners)
        ],
    )
    with measured(spark) as metrics:
        backfill_df = model_data_backfill(spark, source_dir)
    assert_matches_reference(backfill_df, "model_data_backfill", source_dir)
    assert backfill_df.count() == 5 * len(set(owners))
    assert metrics.rows_read < 7 * NUM_POLICIES
    assert metrics.rows_shuffled < 4 * NUM_POLICIES
    assert metrics.largest_task < NUM_POLICIES / 3


def test_backfill_matches_single_snapshots_with_nulls_duplicates_and_custom_settings(
    spark, rough_dir
):
    cohort = CohortSettings(
        target="term",
        require_planning_record=False,
        risk_pick="latest",
        profile_as_of_snapshot=True,
    )
    snapshot_dates = [
        date(2009, 1, 1),
        date(2020, 2, 29),
        date(2021, 7, 31),
        date(2022, 1, 1),
    ]
    backfill_df = model_data_backfill(
        spark, rough_dir, snapshots=snapshot_dates * 2, cohort=cohort
    )
    sources = Sources(spark, rough_dir)
    ledger_df = stored(build_feature_ledger(sources))
    for snapshot_date in snapshot_dates:
        expected_df = model_table(
            ledger_df, sources["fp_client"], replace(cohort, snapshot=snapshot_date)
        )
        assert_tables_equal(
            backfill_df.where(f"snapshot_date = DATE '{snapshot_date}'").drop(
                "snapshot_date"
            ),
            expected_df,
        )


def test_empty_snapshots_write_success_markers(spark, empty_dir, tmp_path):
    assert model_data_backfill(spark, empty_dir, str(tmp_path)).isEmpty()
    assert len(list(tmp_path.rglob("_SUCCESS"))) == 5
