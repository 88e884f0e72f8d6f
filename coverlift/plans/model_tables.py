"""Jobs that build the labelled model table and its variants."""

from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coverlift.functions.dates import day
from coverlift.operators.frames import union_by_name
from coverlift.operators.owners import model_table, build_model_tables_by_target
from coverlift.operators.skew import split_by_skew
from coverlift.plans.inputs import (
    build_feature_ledger,
    build_model_table_from_raw,
    save_model_table,
)
from coverlift.session import SHUFFLE_PARTITIONS, run_in_parallel
from coverlift.settings import DEFAULT_COHORT, CohortSettings
from coverlift.sources.raw import Sources
from coverlift.sources.schemas import MODEL_DATA
from coverlift.sources.tables import Workspace

YEARLY_SNAPSHOTS = tuple(date(year, 1, 1) for year in range(2018, 2023))
# The single-pass build also samples the ledger and copies the results, so below this threshold it reads more data.
MIN_SNAPSHOTS_FOR_SINGLE_PASS = 4


def model_data(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cohort: CohortSettings = DEFAULT_COHORT,
) -> DataFrame:
    """Build and save ``model_data``, with one feature row per owner eligible for the target product.

    Features are computed as of the snapshot date, and ``target`` indicates whether the owner bought the
    product in the following year. Very recent buyers and long-term care policyholders are excluded.
    """
    model_df = build_model_table_from_raw(Sources(spark, source_dir), cohort)
    return save_model_table(Workspace(spark, output_dir), model_df, cohort)


def model_data_corrected(
    spark: SparkSession, source_dir: str, cohort: CohortSettings = DEFAULT_COHORT
) -> DataFrame:
    """Build the model table with three corrections to the default rules.

    Owners without a financial planning record are kept, the risk class comes from the latest policy
    rather than the alphabetical minimum, and age and income never come from post-snapshot purchases.
    """
    corrected_cohort = replace(
        cohort,
        require_planning_record=False,
        risk_pick="latest",
        profile_as_of_snapshot=True,
    )
    return build_model_table_from_raw(Sources(spark, source_dir), corrected_cohort)


def model_data_all_targets(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cohort: CohortSettings = DEFAULT_COHORT,
) -> DataFrame:
    """Save the model tables for all six target lines as one table partitioned by ``target_line``."""
    sources = Sources(spark, source_dir)
    model_df = build_model_tables_by_target(
        build_feature_ledger(sources), sources["fp_client"], cohort
    )
    workspace = Workspace(spark, output_dir)
    return workspace.save(
        "features/model_data_by_target", model_df, partition_by=["target_line"]
    )


def _build_snapshots_single_pass(
    ledger_df: DataFrame,
    planning_df: DataFrame,
    cohort: CohortSettings,
    snapshots: Sequence[date],
) -> dict[date, DataFrame]:
    """Build the model table for each snapshot date with a single shuffle of the ledger.

    Rows are partitioned by owner before being replicated per date, so the copies are never shuffled. The
    partition count scales with the number of dates, so a task sorts as many rows as it would for one date.
    """
    spark = ledger_df.sparkSession
    num_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS)) * len(snapshots)
    split_dfs = split_by_skew(ledger_df, ["owner_ssn"], "agreement_id", num_partitions)
    model_df = union_by_name(
        model_table(split_df, planning_df, cohort, snapshots) for split_df in split_dfs
    )
    saved_df = Workspace(spark).save(
        "all_dates", model_df, partition_by=["snapshot_date"]
    )
    return {
        snapshot: saved_df.where(saved_df["snapshot_date"] == day(snapshot)).drop(
            "snapshot_date"
        )
        for snapshot in snapshots
    }


def load_or_build_snapshot_tables(
    sources: Sources,
    workspace: Workspace,
    snapshots: Sequence[date],
    cohort: CohortSettings = DEFAULT_COHORT,
    rebuild: Collection[date] = (),
) -> dict[date, DataFrame]:
    """Load the model table for each snapshot date, building any that are missing or listed in ``rebuild``.

    Cleaning and joins do not depend on the date, so they run once; with enough dates the aggregation
    is shared too. Each date is saved independently, and each cohort rule set has its own table.
    """
    base_path = f"features/model_data_by_snapshot/{cohort.rules_name}"
    tables = {
        snapshot: workspace.table(f"{base_path}/snapshot_date={snapshot}", MODEL_DATA)
        for snapshot in snapshots
    }
    pending = [
        snapshot
        for snapshot, table in tables.items()
        if snapshot in rebuild or not table.exists()
    ]
    if pending:
        ledger_df = build_feature_ledger(sources)
        if len(pending) > 1:
            ledger_df = Workspace(sources.spark).save("ledger", ledger_df)
        planning_df = sources["fp_client"]

        if len(pending) >= MIN_SNAPSHOTS_FOR_SINGLE_PASS:
            model_dfs = _build_snapshots_single_pass(
                ledger_df, planning_df, cohort, pending
            )
        else:
            model_dfs = {
                snapshot: model_table(
                    ledger_df, planning_df, replace(cohort, snapshot=snapshot)
                )
                for snapshot in pending
            }
        run_in_parallel(
            sources.spark,
            lambda snapshot: tables[snapshot].save(model_dfs[snapshot]),
            pending,
        )
    return {snapshot: table.read() for snapshot, table in tables.items()}


def build_scratch_snapshot_tables(
    spark: SparkSession,
    source_dir: str,
    snapshots: Sequence[date],
    cohort: CohortSettings,
) -> list[DataFrame]:
    """Build a new model table for each snapshot date in scratch storage."""
    model_dfs = load_or_build_snapshot_tables(
        Sources(spark, source_dir), Workspace(spark), snapshots, cohort
    )
    return [model_dfs[snapshot] for snapshot in snapshots]


def model_data_backfill(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    snapshots: Sequence[date] = YEARLY_SNAPSHOTS,
    cohort: CohortSettings = DEFAULT_COHORT,
    rebuild: Collection[date] = (),
) -> DataFrame:
    """Backfill the model table for several dates as training history, partitioned by ``snapshot_date``.

    Existing partitions are skipped, so an interrupted job resumes where it stopped. Partitions listed
    in ``rebuild`` are overwritten without affecting the others.
    """
    sources = Sources(spark, source_dir)
    workspace = Workspace(spark, output_dir)
    model_dfs = load_or_build_snapshot_tables(
        sources, workspace, snapshots, cohort, rebuild
    )
    return union_by_name(
        df.select(day(snapshot).alias("snapshot_date"), "*")
        for snapshot, df in model_dfs.items()
    )
