"""End-to-end pipeline runs: processing, then modelling, then reporting."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlift.lines import ALL_LINES
from coverlift.operators.frames import union_by_name, create_summary_df
from coverlift.operators.owners import model_table
from coverlift.plans.cleaning import publish_clients, publish_line
from coverlift.plans.inputs import (
    find_skewed_agreements,
    save_model_table,
    load_cohort_settings,
    load_ledger,
)
from coverlift.plans.modelling import evaluate_models
from coverlift.plans.reports import REPORTS, publish_report
from coverlift.session import run_in_parallel
from coverlift.settings import DEFAULT_RUN, RunSettings
from coverlift.sources.raw import Sources
from coverlift.sources.schemas import DATASET_SCHEMAS, SOURCE_SCHEMAS, parse_schema
from coverlift.sources.tables import Workspace, dataset_layer

LINE_BY_DATASET = {line.dataset: line for line in ALL_LINES}

# Written when processing starts: the run parameters and each dataset's version before the run.
RUN_RECORD = "parameters string, dataset string, earlier_version string"
RESULT_COLUMNS = "stage string, name string, row_count bigint, auc double"


class ProcessingPipeline:
    """Builds the seven cleaned tables and the model table for a workspace."""

    def __init__(
        self, sources: Sources, workspace: Workspace, run: RunSettings
    ) -> None:
        self.sources = sources
        self.workspace = workspace
        self.run = run
        self.record = workspace.table("runs", parse_schema(RUN_RECORD))
        self.parameters = repr(
            (sources.folder, run.cohort, run.strict, run.table_format)
        )

    def start(self, datasets: Collection[str] = tuple(DATASET_SCHEMAS)) -> None:
        """Start a new run and build the named datasets, even if they already exist."""
        if set(datasets) == set(DATASET_SCHEMAS):
            self.sources.check(SOURCE_SCHEMAS)
        rows = [
            (self.parameters, name, self._version(name)) for name in DATASET_SCHEMAS
        ]
        self.record.save(
            create_summary_df(self.sources.spark, rows, RUN_RECORD).coalesce(1), "json"
        )
        self._build(datasets)

    def resume(self) -> list[str]:
        """Build the datasets that the last run did not complete, and return their names.

        A table is complete only if that same run saved it. If there is no last run with the same
        parameters, a new run is started.
        """
        entries = self.record.read().collect() if self.record.exists() else []
        if {entry.parameters for entry in entries} != {self.parameters}:
            self.start()
            return list(DATASET_SCHEMAS)
        pending = {
            e.dataset
            for e in entries
            if self._version(e.dataset) in (None, e.earlier_version)
        }
        if pending:
            pending.add("model_data")
        self._build(pending)
        return [name for name in DATASET_SCHEMAS if name in pending]

    def _version(self, dataset: str) -> str | None:
        return self.workspace.dataset(dataset).versions.latest()

    def _build(self, datasets: Collection[str]) -> None:
        datasets_to_clean = [
            name
            for name in DATASET_SCHEMAS
            if name in datasets and name != "model_data"
        ]
        run_in_parallel(self.sources.spark, self._clean, datasets_to_clean)
        if "model_data" in datasets:
            skewed_agreements = (
                find_skewed_agreements(self.sources) if "client" in datasets else None
            )
            ledger_df = load_ledger(self.workspace, skewed_agreements)
            model_df = model_table(
                ledger_df, self.sources["fp_client"], self.run.cohort
            )
            save_model_table(
                self.workspace, model_df, self.run.cohort, self.run.table_format
            )

    def _clean(self, dataset: str) -> None:
        strict = self.run.strict
        table_format = self.run.table_format
        if dataset == "client":
            publish_clients(self.sources, self.workspace, table_format)
        else:
            publish_line(
                self.sources,
                self.workspace,
                LINE_BY_DATASET[dataset],
                strict,
                table_format,
            )


def data_processing_run(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run: RunSettings = DEFAULT_RUN,
) -> DataFrame:
    """Clean and validate the ten sources, save seven tables, and build the model table from them.

    Returns the row count and distinct key count of each dataset, computed from the saved data.
    """
    workspace = Workspace(spark, output_dir)
    ProcessingPipeline(Sources(spark, source_dir), workspace, run).start()
    return union_by_name(
        workspace.dataset(name)
        .read()
        .selectExpr(
            f"'{name}' AS dataset",
            f"'{dataset_layer(name)}' AS layer",
            "count(*) AS row_count",
            f"count(DISTINCT {schema.names[0]}) AS key_count",
        )
        for name, schema in DATASET_SCHEMAS.items()
    )


def resume_processing_run(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    run: RunSettings = DEFAULT_RUN,
) -> DataFrame:
    """Resume an interrupted `data_processing_run` and report which datasets were reused or built.

    Completed tables are left untouched. Partially written tables are never read and are rebuilt.
    """
    workspace = Workspace(spark, output_dir)
    built_datasets = ProcessingPipeline(
        Sources(spark, source_dir), workspace, run
    ).resume()
    return union_by_name(
        workspace.dataset(name)
        .read()
        .selectExpr(
            f"'{name}' AS dataset",
            f"'{'built' if name in built_datasets else 'reused'}' AS action",
            "count(*) AS row_count",
        )
        for name in DATASET_SCHEMAS
    )


def steps_by_stage(
    run: RunSettings, only: Collection[str] = ()
) -> dict[str, list[str]]:
    """Map each stage to its steps, filtered to the stages and steps named in ``only``, if any."""
    stages = {
        "processing": list(DATASET_SCHEMAS),
        "modelling": [model.name for model in run.models],
        "reporting": list(REPORTS),
    }
    valid_names = [name for stage, steps in stages.items() for name in (stage, *steps)]
    if unknown_names := sorted(set(only) - set(valid_names)):
        raise ValueError(
            f"no stage or step is named {unknown_names}; choose from {valid_names}"
        )
    return {
        stage: [step for step in steps if not only or stage in only or step in only]
        for stage, steps in stages.items()
    }


def full_run(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run: RunSettings = DEFAULT_RUN,
    only: Collection[str] = (),
) -> DataFrame:
    """Build tables from the raw sources, evaluate the models and publish new versions of the age reports.

    ``only`` restricts the run to stages (``processing``, ``modelling``, ``reporting``) or to individual
    steps, named after their dataset, model or report. Their inputs are read from ``output_dir``;
    an error is raised if the model table there was built for a cohort other than ``run.cohort``.
    Returns one row per step with the number of rows saved or modelled and, for a model, its test AUC.
    """
    steps = steps_by_stage(run, only)
    workspace = Workspace(spark, output_dir)
    results = [create_summary_df(spark, [], RESULT_COLUMNS)]

    def record_row_count(stage: str, name: str, saved_df: DataFrame) -> None:
        results.append(
            saved_df.selectExpr(
                f"'{stage}' AS stage", f"'{name}' AS name", "count(*) AS row_count"
            )
        )

    if steps["processing"]:
        ProcessingPipeline(Sources(spark, source_dir), workspace, run).start(
            steps["processing"]
        )
    for name in steps["processing"]:
        record_row_count("processing", name, workspace.dataset(name).read())

    if steps["modelling"] or steps["reporting"]:
        load_cohort_settings(workspace, run.cohort)
    if steps["modelling"]:
        model_df = workspace.dataset("model_data").read()
        models = [model for model in run.models if model.name in steps["modelling"]]
        results.append(
            evaluate_models(model_df, models).select(
                F.lit("modelling").alias("stage"),
                F.col("model_name").alias("name"),
                F.lit(model_df.count()).alias("row_count"),
                "auc",
            )
        )

    for name in steps["reporting"]:
        record_row_count("reporting", name, publish_report(workspace, name))
    return union_by_name(results)
