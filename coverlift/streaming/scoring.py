"""Streaming inference on owner feature rows."""

from pyspark.sql import DataFrame, SparkSession

from coverlift.learning.boosting import PropensityModel
from coverlift.learning.splits import with_split
from coverlift.plans.inputs import load_or_build_model_table
from coverlift.plans.modelling import fit_on_train
from coverlift.settings import VERSION_2, ModelSettings, digest
from coverlift.sources.schemas import MODEL_DATA
from coverlift.sources.tables import Workspace
from coverlift.streaming.feeds import (
    append_streams,
    read_folder_stream,
    ingest_new_rows,
)


def score_stream(
    model: PropensityModel,
    input_dir: str,
    workspace: Workspace,
    query_name: str = "owner_scores",
) -> DataFrame:
    """Append a score for each new model-table row in ``input_dir``, and return all scores."""
    features_df = read_folder_stream(workspace.spark, input_dir, MODEL_DATA)
    scored_df = model.score(with_split(features_df, model.settings.split))
    return append_streams(
        workspace,
        {query_name: scored_df.select("owner_ssn", "target", "split", "score")},
    )[0]


def stream_score_owners(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = VERSION_2,
) -> DataFrame:
    """Train and save a model, then reload it and score the model table as a stream.

    The model, checkpoint and scores are keyed by model table version and ``settings``. A restart with
    both unchanged reuses the model and scores only unprocessed files. Changing either starts a new
    run, so the scores in one table are always comparable and complete.
    """
    workspace = Workspace(spark, output_dir)
    features_df = load_or_build_model_table(spark, source_dir, workspace.folder)
    versions = workspace.dataset("model_data").versions
    query_name = f"owner_scores/{versions.latest().split('.')[0]}-{digest(settings)}"

    inbox_dir = workspace.path(f"inbox/{query_name}")
    model_path = workspace.path(f"models/{query_name}")
    ingest_new_rows(features_df, versions.folder(), inbox_dir)
    if not PropensityModel.is_saved(spark, model_path):
        fit_on_train(features_df, settings)[0].save(spark, model_path)
    return score_stream(
        PropensityModel.load(spark, model_path), inbox_dir, workspace, query_name
    )
