"""End-to-end pipeline tests: reruns, partial runs, resuming after interruption and incremental refreshes."""

import logging
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest

from coverlift.__main__ import main
from coverlift.lines import ALL_LINES
from coverlift.operators.guards import MAX_REPORTED_CODES, DataQualityError
from coverlift.plans import cleaning, codes, maintenance, reports, runs
from coverlift.plans.inputs import CohortMismatchError
from coverlift.plans.model_tables import model_data, model_data_backfill
from coverlift.settings import (
    DEFAULT_COHORT,
    DEFAULT_MODELS,
    DEFAULT_RUN,
    CohortSettings,
    RunSettings,
)
from coverlift.sources.raw import Sources
from coverlift.sources.schemas import DATASET_SCHEMAS
from coverlift.sources.tables import Workspace
from tests.building import read_sources, write_sources
from tests.comparing import assert_matches_reference, assert_tables_equal

FAST_RUN_SETTINGS = RunSettings(
    models=tuple(replace(model, rounds=3) for model in DEFAULT_MODELS)
)
DEFINITION_BY_DATASET = {
    "client": "clean_clients",
    **{line.dataset: f"{line.name}_features" for line in ALL_LINES},
    "model_data": "model_data",
}


def list_completed_versions(root_dir: Path) -> set[str]:
    return {
        str(marker.parent.relative_to(root_dir))
        for marker in root_dir.rglob("_SUCCESS")
    }


def test_rerun_replaces_tables_and_adds_report_versions(
    spark, tiny_dir, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "coverlift")
    first_run = runs.full_run(
        spark, tiny_dir, str(tmp_path), FAST_RUN_SETTINGS
    ).toArrow()
    assert_tables_equal(
        runs.full_run(spark, tiny_dir, str(tmp_path), FAST_RUN_SETTINGS), first_run
    )

    row_counts = {row["name"]: row["row_count"] for row in first_run.to_pylist()}
    assert len(row_counts) == 12
    assert (
        row_counts["Version 1"]
        == row_counts["age_by_target"]
        == row_counts["model_data"]
        > 0
    )
    assert "Version 2: test ROC AUC" in caplog.text
    assert len(list_completed_versions(tmp_path / "reporting")) == 4

    versions_before = list_completed_versions(tmp_path)
    partial_run = runs.full_run(
        spark,
        "/no/sources",
        str(tmp_path),
        FAST_RUN_SETTINGS,
        ["Version 2", "age_by_target"],
    )
    assert sorted(row.name for row in partial_run.collect()) == [
        "Version 2",
        "age_by_target",
    ]
    assert list_completed_versions(tmp_path) - versions_before == {
        "reporting/age_by_target/v000003.json"
    }


def test_unknown_step_is_rejected(spark, tiny_dir):
    with pytest.raises(ValueError, match="modeling"):
        runs.full_run(spark, tiny_dir, only=["modeling"])


def test_resumed_run_reuses_completed_tables(spark, rough_dir, tmp_path, monkeypatch):
    def publish_or_interrupt(sources, workspace, line, *args):
        if line.name in ("perm", "term"):
            return cleaning.publish_line(sources, workspace, line, *args)
        if line.name == "ntl":
            partial_version_dir = tmp_path / "primary" / "ntldata" / "v000001.csv"
            partial_version_dir.mkdir(parents=True)
            (partial_version_dir / "part-00000.csv").write_text(
                ",".join(DATASET_SCHEMAS["ntldata"].names) + "\n1,2"
            )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(runs, "publish_line", publish_or_interrupt)
        runs.data_processing_run(spark, rough_dir, str(tmp_path))

    resume_summary = runs.resume_processing_run(
        spark, rough_dir, str(tmp_path)
    ).collect()
    assert {row.dataset for row in resume_summary if row.action == "reused"} == {
        "client",
        "permdata",
        "termdata",
    }
    for name, definition in DEFINITION_BY_DATASET.items():
        table = Workspace(spark, str(tmp_path)).dataset(name)
        assert len(table.versions.finished()) == 1
        assert_matches_reference(table.read(), definition, rough_dir)


def test_resume_rebuilds_tables_from_earlier_run_or_different_settings(
    spark, tiny_dir, tmp_path
):
    def make_pipeline(settings: RunSettings) -> runs.ProcessingPipeline:
        return runs.ProcessingPipeline(
            Sources(spark, tiny_dir), Workspace(spark, str(tmp_path)), settings
        )

    make_pipeline(DEFAULT_RUN).start()
    assert make_pipeline(DEFAULT_RUN).resume() == []
    make_pipeline(DEFAULT_RUN).start(["client"])
    assert make_pipeline(DEFAULT_RUN).resume() == list(DATASET_SCHEMAS)[1:]
    assert make_pipeline(RunSettings(CohortSettings(target="fa"))).resume() == list(
        DATASET_SCHEMAS
    )


def make_term_row(risk: str, product: str = "TERM10") -> dict:
    return {"agreement_id": 1, "hldg_key": "1", "prod_typ_cde": product, "risk": risk}


@pytest.fixture(scope="module")
def unknown_codes_dir(tmp_path_factory):
    return write_sources(
        tmp_path_factory.mktemp("unknown_codes"),
        perm=[
            {"agreement_id": 2, "hldg_key": "2", "prod_typ_nme": "Whole Life Legacy 65"}
        ],
        riders=[
            {"hldg_key": "2", "prod_cd": code} for code in ("LTCR", "ltcr", "LTC2")
        ],
        term=[make_term_row(f"X{i}") for i in range(MAX_REPORTED_CODES + 5)] * 2,
        di=[{"agreement_id": 3, "prod_typ_nme": "Radius", "occupation_class": "7A"}],
    )


@pytest.mark.parametrize(
    ("job", "message"),
    [
        (cleaning.perm_features, "perm: ltc_variants: 'ltc2'"),
        (cleaning.term_features, "term: unknown_risk: 'X0' .* and 5 more"),
        (cleaning.di_features, "di: malformed_occupation: '7A'"),
    ],
)
def test_strict_cleaning_fails_before_writing(
    spark, unknown_codes_dir, tmp_path, job, message
):
    with pytest.raises(DataQualityError, match=message):
        job(spark, unknown_codes_dir, str(tmp_path), strict=True)
    assert not any(tmp_path.iterdir())


@pytest.mark.parametrize(
    "job", [codes.risk_class_map, codes.occupation_class_check, codes.ltc_variant_check]
)
def test_strict_checks_fail_only_on_violations(
    spark, unknown_codes_dir, empty_dir, job
):
    with pytest.raises(DataQualityError):
        job(spark, unknown_codes_dir, strict=True)
    assert job(spark, empty_dir, strict=True).isEmpty()


def test_line_failing_quality_checks_keeps_previous_table(
    spark, unknown_codes_dir, tmp_path, caplog
):
    output_dir = str(tmp_path / "output")
    valid_dir = write_sources(
        tmp_path / "good",
        term=[make_term_row("NT"), make_term_row("X", product="dropped")],
    )
    assert all(
        row.published
        for row in cleaning.guarded_publish(spark, valid_dir, output_dir).collect()
    )

    result_df = cleaning.guarded_publish(spark, unknown_codes_dir, output_dir)
    assert_matches_reference(result_df, "guarded_publish", unknown_codes_dir)
    assert Workspace(spark, output_dir).dataset("termdata").read().count() == 1
    assert "term: unknown_risk: 'X0' (2)" in caplog.text
    findings_path = f"{output_dir}/findings/term_unknown_risk/v000002.parquet"
    assert findings_path in caplog.text
    assert dict(spark.read.parquet(findings_path).collect()) == {
        f"X{i}": 2 for i in range(MAX_REPORTED_CODES + 5)
    }


def test_saved_model_table_rejects_mismatched_cohort(spark, tiny_dir, tmp_path):
    output_dir = str(tmp_path)
    term_cohort = CohortSettings(target="term")
    model_data(spark, tiny_dir, output_dir)
    for job in (
        reports.age_box_report,
        reports.age_by_target,
        maintenance.refresh_model_data,
    ):
        with pytest.raises(CohortMismatchError, match="target dis_inc, not term"):
            job(spark, tiny_dir, output_dir, term_cohort)
    with pytest.raises(
        CohortMismatchError, match="snapshot 2022-01-01, not 2021-01-01"
    ):
        runs.full_run(
            spark,
            tiny_dir,
            output_dir,
            RunSettings(CohortSettings(date(2021, 1, 1))),
            ["reporting"],
        )
    assert list_completed_versions(tmp_path) == {"features/model_data/v000001.parquet"}

    model_data(spark, tiny_dir, output_dir, term_cohort)
    assert all(
        row.label.endswith("TERM")
        for row in reports.age_box_report(spark, tiny_dir, output_dir).collect()
    )


def test_backfill_builds_only_missing_and_requested_partitions(
    spark, tiny_dir, tmp_path
):
    dates = [date(2020, 1, 1), date(2021, 1, 1), date(2022, 1, 1)]
    model_data_backfill(spark, tiny_dir, str(tmp_path), dates[:2])
    backfill_df = model_data_backfill(spark, tiny_dir, str(tmp_path), dates)
    assert_tables_equal(
        model_data_backfill(spark, tiny_dir, str(tmp_path), dates, rebuild=dates[1:2]),
        backfill_df,
    )
    assert {version.split("=")[1] for version in list_completed_versions(tmp_path)} == {
        "2020-01-01/v000001.parquet",
        "2021-01-01/v000001.parquet",
        "2021-01-01/v000002.parquet",
        "2022-01-01/v000001.parquet",
    }


def test_raw_line_table_is_read_once_for_quality_checks_and_features(
    spark, tiny_dir, tmp_path, monkeypatch
):
    source_dir = write_sources(tmp_path, **read_sources(tiny_dir))
    original_labelled_rows = cleaning.labelled_rows

    def label_and_corrupt_source(raw, line):
        labelled_df = original_labelled_rows(raw, line)
        # Corrupt the source file so that any further read fails.
        Path(source_dir, "perm.parquet").write_text("no longer Parquet")
        return labelled_df

    monkeypatch.setattr(cleaning, "labelled_rows", label_and_corrupt_source)
    assert_matches_reference(
        cleaning.perm_features(spark, source_dir, str(tmp_path)),
        "perm_features",
        tiny_dir,
    )
    assert {path.name for path in tmp_path.glob("findings/*")} == {
        "perm_unknown_risk",
        "perm_ltc_variants",
    }


def test_change_feed_merge_is_idempotent(spark, rough_dir, tmp_path):
    merged_df = maintenance.merge_policy_changes(spark, rough_dir, str(tmp_path))
    assert_tables_equal(
        maintenance.merge_policy_changes(spark, rough_dir, str(tmp_path)), merged_df
    )


def test_late_arriving_change_does_not_overwrite_newer_state(spark, tmp_path):
    def make_change(
        change_id: int, agreement_id: int, op: str, status: str | None = None
    ) -> dict:
        key = {"agreement_id": agreement_id, "owner_ssn": "owner"}
        ordering_fields = {
            "change_id": change_id,
            "changed_at": datetime(2024, 1, change_id),
        }
        return key | ordering_fields | {"op": op, "policy_status": status}

    feeds = [
        [
            make_change(5, 1, "U", "LP"),
            make_change(6, 2, "D"),
            make_change(3, 3, "I", "IF"),
        ],
        [
            make_change(1, 1, "I", "IF"),
            make_change(2, 2, "I", "IF"),
            make_change(9, 3, "U", "SU"),
        ],
    ]
    for i, feed in enumerate(feeds):
        source_dir = write_sources(tmp_path / f"feed{i}", policy_changes=feed)
        merged_df = maintenance.merge_policy_changes(
            spark, source_dir, str(tmp_path / "output")
        )
    assert dict(merged_df.select("agreement_id", "policy_status").collect()) == {
        1: "LP",
        3: "SU",
    }
    assert dict(merged_df.select("agreement_id", "last_change_id").collect()) == {
        1: 5,
        3: 9,
    }


@pytest.mark.parametrize("stopped_in", ["merge_changes", "model_table"])
def test_next_refresh_recovers_from_interruption_between_writes(
    spark, tiny_dir, tmp_path, monkeypatch, stopped_in
):
    def interrupt(*args, **kwargs):
        raise InterruptedError

    tables = read_sources(tiny_dir)
    output_dir = str(tmp_path / "output")
    feeds = [tables["policy_changes"], tables["policy_changes"][:1]]
    first_dir, second_dir = (
        write_sources(tmp_path / str(len(feed)), **tables | {"policy_changes": feed})
        for feed in feeds
    )
    cleaning.client_csv_reload(spark, tiny_dir, output_dir)
    model_data(spark, tiny_dir, output_dir)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(maintenance, stopped_in, interrupt)
        maintenance.refresh_model_data(spark, first_dir, output_dir)

    refreshed_df = maintenance.refresh_model_data(spark, second_dir, output_dir)
    assert_tables_equal(
        refreshed_df.drop("touched"),
        maintenance.refresh_model_data(spark, tiny_dir).drop("touched"),
    )
    client_table = Workspace(spark, output_dir).table(
        "primary/client", maintenance.MERGED_CLIENT
    )
    assert client_table.file_format() == "csv"
    assert_matches_reference(client_table.read(), "merge_policy_changes", tiny_dir)
    assert_tables_equal(
        Workspace(spark, output_dir).dataset("client").read(),
        client_table.read().drop("last_change_id"),
    )
    assert_tables_equal(
        Workspace(spark, output_dir).dataset("model_data").read(),
        refreshed_df.drop("touched"),
    )


def test_small_change_feeds_write_only_affected_rows(spark, tiny_dir, tmp_path):
    tables = read_sources(tiny_dir)
    output_dir = tmp_path / "output"
    model_owners = {
        row.owner_ssn for row in model_data(spark, tiny_dir, str(output_dir)).collect()
    }
    changes = [
        change
        for change in tables["policy_changes"]
        if change["owner_ssn"] in model_owners
    ][:10]
    first_dir, second_dir, combined_dir = (
        write_sources(tmp_path / str(i), **tables | {"policy_changes": feed})
        for i, feed in enumerate([changes[:6], changes[4:], changes])
    )
    maintenance.refresh_model_data(spark, first_dir, str(output_dir))
    refreshed_df = maintenance.refresh_model_data(spark, second_dir, str(output_dir))

    assert_tables_equal(
        refreshed_df.drop("touched"),
        maintenance.refresh_model_data(spark, combined_dir).drop("touched"),
    )
    client_table = Workspace(spark, str(output_dir)).table(
        "primary/client", maintenance.MERGED_CLIENT
    )
    assert_matches_reference(client_table.read(), "merge_policy_changes", combined_dir)
    for table_name in ("primary/client", "features/model_data"):
        assert (
            0
            < spark.read.parquet(f"{output_dir}/{table_name}/v000003.patch").count()
            <= 2 * len(changes)
        )


def test_incremental_refresh_matches_rebuild_from_merged_clients(
    spark, rough_dir, rough_output, tmp_path
):
    refreshed_df = maintenance.refresh_model_data(spark, rough_dir, str(tmp_path))
    assert_tables_equal(
        maintenance.refresh_model_data(spark, rough_dir, str(tmp_path)), refreshed_df
    )

    changed_owners = {
        row.owner_ssn for row in Sources(spark, rough_dir)["policy_changes"].collect()
    }
    assert all(
        row.touched == (row.owner_ssn in changed_owners)
        for row in refreshed_df.collect()
    )
    baseline_df = Workspace(spark, rough_output).dataset("model_data").read()
    assert not refreshed_df.join(
        baseline_df, ["owner_ssn", "target"], "left_anti"
    ).isEmpty()

    runs.full_run(spark, rough_dir, str(tmp_path), only=list(DATASET_SCHEMAS)[1:])
    assert_tables_equal(
        refreshed_df.drop("touched"),
        Workspace(spark, str(tmp_path)).dataset("model_data").read(),
    )


def test_status_history_handles_skewed_policy_key(spark, tmp_path, as_if_large):
    changes = [
        {
            "change_id": i,
            "op": "D" if i % 17 == 0 else "U",
            "changed_at": datetime(2024, 1, 1, i // 120, i // 2 % 60),
            "agreement_id": 1,
            "owner_ssn": "busy",
            "policy_status": [None, "IF", "LP"][i // 50 % 3],
        }
        for i in range(1000)
    ]
    source_dir = write_sources(tmp_path, policy_changes=changes * 2)
    assert_matches_reference(
        maintenance.policy_status_history(spark, source_dir),
        "policy_status_history",
        source_dir,
    )


def test_example_settings_match_defaults():
    assert (
        RunSettings.from_toml(str(Path(__file__).parents[1] / "conf" / "settings.toml"))
        == DEFAULT_RUN
    )


def test_cohort_settings_validate_target_and_handle_leap_day():
    with pytest.raises(ValueError, match="target"):
        CohortSettings(target="di")
    assert replace(
        DEFAULT_COHORT, snapshot=date(2024, 2, 29)
    ).previous_snapshot == date(2023, 2, 28)


def test_cli_run_and_job_commands(spark, tiny_dir, tmp_path, capsys):
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text('table_format = "parquet"\n[cohort]\ntarget = "term"\n')
    common_args = [
        "--source",
        tiny_dir,
        "--output",
        str(tmp_path),
        "--settings",
        str(settings_path),
    ]
    main(["run", *common_args, "--only", "vadata"])
    main(["job", "plans.cohort.holding_flags", *common_args])
    assert "vadata" in capsys.readouterr().out
    assert "primary/vadata/v000001.parquet" in list_completed_versions(tmp_path)
    flags_df = spark.read.parquet(f"{tmp_path}/results/holding_flags/v000001.parquet")
    assert flags_df.selectExpr("max(term_pur)", "max(dis_inc_pur)").first() == (0, 1)
