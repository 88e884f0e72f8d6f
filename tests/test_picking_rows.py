"""Tests for filtering a large table by owner when the key set is too large to broadcast."""

from datetime import datetime

import pytest

from coverlift.operators import skew
from coverlift.plans import maintenance
from coverlift.sources.tables import Workspace
from coverlift.streaming.cleaning import stream_eligible_cohort
from coverlift.streaming.feeds import MIN_BATCHES
from tests.building import write_sources
from tests.comparing import assert_matches_reference
from tests.measuring import measured


@pytest.fixture(autouse=True)
def many_keys(monkeypatch, as_if_large):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", 0)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)


def get_shuffle_write_bytes(spark) -> int:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_filtering_patched_table_by_owner_does_not_shuffle_unmatched_rows(
    spark, tmp_path
):
    df = spark.range(100_000).selectExpr(
        "id", "nullif(id DIV 2, 7) AS owner", "sha2(string(id), 256) AS note"
    )
    table = Workspace(spark, str(tmp_path)).table("notes", df.schema)
    table.save(df)
    table.replace(
        spark.range(10),
        spark.range(5).selectExpr("id", "1000 * id AS owner", "'new' AS note"),
        {},
    )
    keys_df = spark.range(1500).selectExpr("nullif(id, 7) AS owner")

    bytes_before = get_shuffle_write_bytes(spark)
    actual = sorted(table.rows_of(keys_df, "id").select(df.columns).collect())
    assert 0 < get_shuffle_write_bytes(spark) - bytes_before < 1e6
    assert (
        actual == sorted(table.read().where("owner < 1500").collect())
        and len(actual) == 2990
    )


def test_refresh_joins_only_agreements_of_changed_owners(spark, tiny_dir, monkeypatch):
    def ledger_spy(clients, agreements):
        join_keys.append(
            [
                {key for (key,) in df.select("agreement_id").collect()}
                for df in (clients, agreements)
            ]
        )
        return original_ledger(clients, agreements)

    original_ledger = maintenance.ledger
    join_keys = []
    monkeypatch.setattr(maintenance, "ledger", ledger_spy)
    assert (
        not maintenance.refresh_model_data(spark, tiny_dir).where("touched").isEmpty()
    )
    (_, recognised_ids), (changed_owner_agreement_ids, refreshed_ids) = join_keys
    assert (
        refreshed_ids == recognised_ids & changed_owner_agreement_ids != recognised_ids
    )


def test_refresh_filters_agreements_in_one_scan(spark, tmp_path):
    # The owner, policies and change record are synthetic.
    policy = {
        "owner_ssn": "owner",
        "major_product": "VA",
        "policy_status": "IF",
        "issue_date": "2020-01-01",
    }
    change = {
        "change_id": 1,
        "op": "I",
        "changed_at": datetime(2024, 1, 1),
        "issue_date": "2018-01-01",
    }
    source_dir = write_sources(
        tmp_path,
        demographics=[
            policy | {"agreement_id": agreement_id} for agreement_id in (1, 1, None)
        ],
        va=[{"agreement_id": agreement_id} for agreement_id in range(10_000)],
        fp_client=[{"hashed_gov_id": "owner"}],
        policy_changes=[policy | change | {"agreement_id": 2}] * 2,
    )
    with measured(spark) as metrics:
        refreshed_df = maintenance.refresh_model_data(spark, source_dir)
    assert refreshed_df.select("owner_ssn", "client_years", "touched").collect() == [
        ("owner", 4.0, True)
    ]
    # One scan each for the raw policies, the initial model table and the changed owners.
    assert metrics.rows_read // 10_000 == 3


@pytest.mark.parametrize(
    ("listed", "broadcast", "crowded"),
    [(10, 10, None), (3, 10, None), (0, 0, None), (0, 0, {})],
)
def test_all_filter_strategies_keep_duplicates_and_skip_null_keys(
    spark, monkeypatch, listed, broadcast, crowded
):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", listed)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast)
    df = spark.range(20).selectExpr("id", "nullif(id DIV 2, 0) AS key")
    for key_count, expected in [(0, []), (1, []), (4, [1, 1, 2, 2, 3, 3])]:
        keys_df = spark.range(key_count).selectExpr("nullif(id, 0) AS key")
        assert (
            sorted(
                row.key
                for row in skew.filter_by_keys(df, keys_df, "id", crowded).collect()
            )
            == expected
        )


@pytest.mark.parametrize(
    ("purchases", "agreements", "passes"),
    [(30, 10_000, 1 + MIN_BATCHES), (10_000, 30, 4 + MIN_BATCHES)],
)
def test_micro_batch_looks_up_owners_and_agreements_once(
    spark, tmp_path, purchases, agreements, passes
):
    # Synthetic owners and policies, including null keys and duplicates.
    policy = {"major_product": "VA", "policy_status": "IF", "issue_date": "2020-01-01"}
    keys = [
        (agreement_id, f"owner {agreement_id // 3}")
        for agreement_id in range(purchases)
    ]
    keys += [(None, "owner 0"), (1, None), (1, ""), *keys[:5]]
    source_dir = write_sources(
        tmp_path,
        demographics=[
            policy | {"agreement_id": agreement_id, "owner_ssn": owner}
            for agreement_id, owner in keys
        ],
        va=[
            {"agreement_id": agreement_id}
            for agreement_id in (None, 1, *range(agreements))
        ],
    )
    with measured(spark) as metrics:
        eligible_df = stream_eligible_cohort(spark, source_dir)
    assert_matches_reference(eligible_df, "stream_eligible_cohort", source_dir)
    assert [row.policies_in_force for row in eligible_df.collect()] == [3] * 10
    assert metrics.rows_read // 10_000 <= passes
