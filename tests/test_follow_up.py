"""Test campaign follow-up on synthetic owners across reruns, late-arriving changes and interruptions."""

from datetime import date, datetime
from pathlib import Path

import pytest

from coverlift.operators.changes import list_monthly_batches
from coverlift.plans import follow_up, inputs, maintenance
from coverlift.sources.tables import Workspace
from tests.building import make_raw_df, write_sources

OWNERS = ["an", "bo", "cy", "di", *(f"other {index}" for index in range(36))]


def make_change_record(
    change_id: int,
    received_at: str,
    owner: str,
    agreement_id: int,
    line: str | None = None,
    issue_date=None,
) -> dict:
    timestamps = {
        "changed_at": datetime(2024, 1, change_id),
        "received_at": datetime.fromisoformat(received_at),
    }
    row = {
        "agreement_id": agreement_id,
        "owner_ssn": owner,
        "major_product": line,
        "issue_date": issue_date,
    }
    return (
        {
            "change_id": change_id,
            "op": "U" if line else "D",
            "policy_status": line and "IF",
        }
        | timestamps
        | row
    )


CHANGE_FEED = [
    make_change_record(5, "2024-01-31 23:59:59", "an", 100, "DIS INC", "2024-01-20"),
    make_change_record(2, "2024-02-01", "an", 100, "DIS INC", "2024-01-02"),
    make_change_record(3, "2024-02-10", "bo", 101, "DIS INC", "2024-01-01"),
    make_change_record(4, "2024-02-11", "cy", 2),
]
LATE_CHANGE = make_change_record(6, "2024-01-15", "di", 102, "DIS INC", "2024-03-31")
EXPECTED_OUTCOMES = {
    ("an", "bought", date(2024, 1, 20)),
    ("bo", "already_holds", None),
    ("cy", "left", None),
}


def write_sources_with_feed(source_dir: Path, feed: list[dict]) -> str:
    base_policy = {
        "major_product": "VA",
        "policy_status": "IF",
        "issue_date": "2020-01-01",
    }
    return write_sources(
        source_dir,
        demographics=[
            base_policy | {"agreement_id": agreement_id, "owner_ssn": owner}
            for agreement_id, owner in enumerate(OWNERS)
        ],
        va=[{"agreement_id": agreement_id} for agreement_id in range(len(OWNERS))],
        di=[
            {"agreement_id": agreement_id, "prod_typ_nme": "Radius"}
            for agreement_id in (100, 101, 102)
        ],
        fp_client=[{"hashed_gov_id": owner} for owner in OWNERS],
        policy_changes=feed,
    )


def settled(results_df) -> set:
    rows = results_df.drop("selected").collect()
    assert sorted(row.owner_ssn for row in rows) == sorted(OWNERS)
    return {tuple(row) for row in rows if row.outcome != "open"}


def stop(*arguments, **options):
    raise InterruptedError


def test_batch_fingerprint_depends_only_on_its_rows_and_ignores_order(spark):
    def get_fingerprints(feed):
        batches = list_monthly_batches(make_raw_df(spark, "policy_changes", feed))
        assert sum(batch.rows.count() for batch in batches) == len(feed)
        return [batch.fingerprint for batch in batches]

    january, february = get_fingerprints(CHANGE_FEED)
    assert get_fingerprints(CHANGE_FEED[::-1]) == [january, february]
    updated_fingerprints = get_fingerprints(
        [*CHANGE_FEED, LATE_CHANGE, LATE_CHANGE | {"received_at": None}]
    )
    assert (
        len(updated_fingerprints) == 3
        and updated_fingerprints[0] != january
        and updated_fingerprints[1] == february
    )


def test_rerun_processes_only_new_changes(spark, tmp_path, monkeypatch):
    output_dir = tmp_path / "output"
    source_dir = write_sources_with_feed(tmp_path / "first", CHANGE_FEED)
    assert (
        settled(follow_up.campaign_results(spark, source_dir, str(output_dir)))
        == EXPECTED_OUTCOMES
    )

    initial_paths = set(output_dir.rglob("*"))
    with monkeypatch.context() as patch:
        patch.setattr(maintenance.ChangeLog, "add", stop)
        patch.setattr(inputs, "recognised_agreements", stop)
        assert (
            settled(follow_up.campaign_results(spark, source_dir, str(output_dir)))
            == EXPECTED_OUTCOMES
        )
    assert set(output_dir.rglob("*")) == initial_paths

    results_df = follow_up.campaign_results(
        spark,
        write_sources_with_feed(tmp_path / "later", [*CHANGE_FEED, LATE_CHANGE]),
        str(output_dir),
    )
    assert settled(results_df) == EXPECTED_OUTCOMES | {
        ("di", "bought", date(2024, 3, 31))
    }
    patch_paths = {
        path.parent.name: path
        for path in set(output_dir.rglob("*.patch")) - initial_paths
    }
    assert patch_paths.keys() == {"client", "outcomes"}
    # Patches are cumulative since the last full version; the change log identifies what this run added.
    for path in patch_paths.values():
        assert {
            row.owner_ssn for row in spark.read.parquet(str(path)).collect()
        } == set(OWNERS[:4])
    change_log = Workspace(spark, str(output_dir)).table(
        "primary/last_changes", maintenance.RECORDED_CHANGES
    )
    assert [
        row.change_id for row in change_log.read().where("feed_no > 2").collect()
    ] == [LATE_CHANGE["change_id"]]
    lead_versions = [
        spark.read.parquet(str(path))
        for path in sorted(output_dir.glob("campaigns/follow_up/*/remaining_leads/v*"))
    ]
    assert [
        [row.owner_ssn for row in leads_df.collect()] for leads_df in lead_versions
    ] == [["di"], []]

    client_dataset = Workspace(spark, str(output_dir)).dataset("client")
    rows = sorted(client_dataset.read().collect())
    assert (
        sorted(client_dataset.compact().collect()) == rows
        and client_dataset.notes()["feed_no"] == 3
    )
    assert spark.read.parquet(client_dataset.versions.folder()).count() == len(rows)


def test_next_run_recovers_from_interruption_after_any_write(
    spark, tmp_path, monkeypatch
):
    output_dir = str(tmp_path / "output")
    source_dir = write_sources_with_feed(tmp_path / "source", CHANGE_FEED[2:])
    for module, function_name in [
        (maintenance, "merge_changes"),
        (follow_up, "only_agreements"),
    ]:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(module, function_name, stop)
            follow_up.campaign_results(spark, source_dir, output_dir)
    assert settled(follow_up.campaign_results(spark, source_dir, output_dir)) == {
        row for row in EXPECTED_OUTCOMES if row[0] != "an"
    }


@pytest.mark.slow
def test_selected_owners_convert_at_least_twice_as_often_as_unselected(spark, data_dir):
    results_pdf = follow_up.campaign_results(spark, f"{data_dir}/sf0.1").toPandas()
    converted = results_pdf.outcome == "bought"
    assert (
        converted.sum() >= 150
        and converted[results_pdf.selected].mean()
        >= 2 * converted[~results_pdf.selected].mean()
    )
