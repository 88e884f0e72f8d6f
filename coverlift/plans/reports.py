"""Jobs that report the ages of buyers and non-buyers. Each run writes a new report version."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlift.functions.dates import day
from coverlift.lines import ALL_LINES
from coverlift.operators.frames import union_by_name
from coverlift.operators.statistics import box_plot_stats
from coverlift.plans.inputs import load_cohort_settings, load_or_build_model_table
from coverlift.plans.model_tables import YEARLY_SNAPSHOTS, build_scratch_snapshot_tables
from coverlift.session import run_in_parallel
from coverlift.settings import DEFAULT_COHORT, CohortSettings
from coverlift.sources.schemas import parse_schema
from coverlift.sources.tables import Table, Workspace

REPORTS = {
    "age_box_report": parse_schema("""
        target int, label string, owners bigint, q1 double, median double, q3 double,
        lower_whisker double, upper_whisker double, outliers bigint
    """),
    "age_by_target": parse_schema("age int, target int"),
}


def get_report_table(workspace: Workspace, name: str) -> Table:
    """Return the report's versioned table; reads default to the latest version."""
    return workspace.table(f"reporting/{name}", REPORTS[name])


def age_box_stats(model_df: DataFrame, target_line: str) -> DataFrame:
    """Compute box plot statistics of age for each target value, with a display label."""
    product = next(
        line.name.upper() for line in ALL_LINES if line.major_product == target_line
    )
    label = F.when(F.col("target") == 1, f"Owns {product}").otherwise(
        f"Doesn't Own {product}"
    )
    return box_plot_stats(model_df, ["age"], "target").withColumn("label", label)


def publish_report(workspace: Workspace, name: str) -> DataFrame:
    """Build the named report from the saved model table, save it as a new JSON version and read it back."""
    df = workspace.dataset("model_data").read()
    if name == "age_box_report":
        df = age_box_stats(df, load_cohort_settings(workspace).target)
    return get_report_table(workspace, name).save(
        df.select(*REPORTS[name].names), "json"
    )


def age_box_report(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cohort: CohortSettings | None = None,
) -> DataFrame:
    """Save age quartiles, whiskers and outlier counts for buyers and non-buyers of the target product.

    The labels use the saved model table's target. Passing a different ``cohort`` raises an error.
    """
    workspace = Workspace(spark, output_dir)
    load_or_build_model_table(spark, source_dir, workspace.folder, cohort)
    return publish_report(workspace, "age_box_report")


def age_by_target(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cohort: CohortSettings | None = None,
) -> DataFrame:
    """Save each modelled owner's age and target for plotting, omitting the owner key.

    Passing a ``cohort`` that differs from the saved model table's raises an error.
    """
    workspace = Workspace(spark, output_dir)
    load_or_build_model_table(spark, source_dir, workspace.folder, cohort)
    return publish_report(workspace, "age_by_target")


def report_version_history(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    snapshots: Sequence[date] = YEARLY_SNAPSHOTS[-3:],
    cohort: CohortSettings = DEFAULT_COHORT,
) -> DataFrame:
    """Save one version of the age report per snapshot date, then read back and union those versions."""
    snapshot_dfs = build_scratch_snapshot_tables(spark, source_dir, snapshots, cohort)
    stats_dfs = run_in_parallel(
        spark, lambda df: age_box_stats(df, cohort.target), snapshot_dfs
    )

    report = get_report_table(Workspace(spark, output_dir), "age_box_report")
    snapshot_by_version = {}
    for snapshot, stats_df in zip(snapshots, stats_dfs, strict=True):
        report.save(stats_df, "json")
        snapshot_by_version[report.versions.latest()] = snapshot

    versions = report.versions.finished()
    return union_by_name(
        report.read(version).select(
            F.lit(versions.index(version) + 1).alias("version_no"),
            day(snapshot).alias("snapshot_date"),
            "target",
            "owners",
            "median",
            F.lit(version == report.versions.latest()).alias("is_latest"),
        )
        for version, snapshot in snapshot_by_version.items()
    )
