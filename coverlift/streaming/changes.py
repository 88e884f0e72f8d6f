"""Streaming jobs over the CDC feed, whose events can be out of order, duplicated or weeks late.

Each job processes all available data and returns its table. Rerunning with the same ``output_dir``
resumes from the checkpoint, including after a crash. No watermark is used, because there is no upper
bound on how late a change can arrive.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlift.lines import major_product_line
from coverlift.operators.changes import (
    IN_FORCE,
    IS_DELETE,
    LAPSED,
    REINSTATEMENTS,
    latest_change_order,
    find_reinstatements,
)
from coverlift.operators.clients import CLIENT_KEY
from coverlift.operators.skew import filter_by_keys
from coverlift.sources.raw import Sources
from coverlift.sources.tables import Workspace
from coverlift.streaming.feeds import run_available_now, read_source_stream
from coverlift.streaming.upserts import UpsertTable

LATE_AFTER_HOURS = 24


def stream_policy_upsert(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest change for each agreement and owner.

    Deleted keys remain as ``is_deleted`` tombstones, so a late-arriving older change cannot restore them.
    """
    workspace = Workspace(spark, output_dir)
    changes_df = read_source_stream(
        Sources(spark, source_dir), "policy_changes", workspace
    ).selectExpr(
        *CLIENT_KEY,
        "change_id",
        "changed_at",
        "policy_status",
        "owner_zip",
        f"{IS_DELETE} AS is_deleted",
    )
    path = workspace.path("live/policy_status")
    status_table = UpsertTable(
        spark, path, changes_df.schema, CLIENT_KEY, latest_change_order()
    )
    run_available_now(
        workspace,
        {"policy_status": changes_df.writeStream.foreachBatch(status_table.upsert)},
    )
    return status_table.read()


def stream_daily_changes(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count changes, new policies, lapses and late arrivals per day and product line.

    Each change is counted once, by event date. A late change updates the stored row for that date.
    """
    workspace = Workspace(spark, output_dir)
    changes_df = read_source_stream(
        Sources(spark, source_dir), "policy_changes", workspace
    )
    flagged_df = changes_df.select(
        "change_id",
        F.to_date("changed_at").alias("change_day"),
        major_product_line().alias("line"),
        F.expr("op = 'I' AS inserts"),
        F.expr("op = 'U' AND policy_status = 'LP' AS lapses"),
        F.expr(
            f"received_at > changed_at + INTERVAL {LATE_AFTER_HOURS} HOURS AS late_changes"
        ),
    )
    flag_counts = [
        F.count_if(flag).alias(flag) for flag in ("inserts", "lapses", "late_changes")
    ]
    counts_df = (
        flagged_df.dropDuplicates(["change_id"])
        .groupBy("change_day", "line")
        .agg(F.count("*").alias("changes"), *flag_counts)
    )
    path = workspace.path("live/daily_changes")
    daily_table = UpsertTable(spark, path, counts_df.schema, ["change_day", "line"])
    writer = counts_df.writeStream.outputMode("update").foreachBatch(daily_table.upsert)
    run_available_now(workspace, {"daily_changes": writer})
    return daily_table.read()


def stream_reinstatements(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    within_days: int = 30,
) -> DataFrame:
    """Append every lapse that is followed by a reinstatement within ``within_days``.

    This allows offers triggered by the lapse to be withdrawn. Either change may arrive first. The change
    history is stored sorted by agreement, and each micro-batch is matched against only the affected agreements.
    A stream-stream join would permanently assign all changes for a hot key to a single task.
    """
    workspace = Workspace(spark, output_dir)
    changes_df = (
        read_source_stream(Sources(spark, source_dir), "policy_changes", workspace)
        .where(f"NOT {IS_DELETE} AND policy_status IN ('{LAPSED}', '{IN_FORCE}')")
        .select(*CLIENT_KEY, "change_id", "changed_at", "policy_status")
        .dropDuplicates(["change_id"])
    )

    def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
        return df.selectExpr("*", f"{batch_id}L AS arrived_in")

    query_name = f"reinstatements_within_{within_days}_days"
    base_dir = workspace.path(f"live/{query_name}")
    schema = with_batch_id(changes_df, 0).schema
    history_table = UpsertTable(
        spark,
        f"{base_dir}/changes",
        schema,
        ["change_id"],
        sorted_by=["agreement_id", "change_id"],
    )
    pairs_table = UpsertTable(
        spark,
        f"{base_dir}/pairs",
        REINSTATEMENTS,
        ["lapse_change_id", "return_change_id"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_keys_df = (
            history_table.upsert(with_batch_id(batch_df, batch_id), batch_id)
            .select("agreement_id")
            .distinct()
        )
        affected_history_df = filter_by_keys(
            history_table.log(), affected_keys_df, "change_id"
        )
        pairs_table.upsert(
            find_reinstatements(
                affected_history_df, within_days, f"arrived_in = {batch_id}"
            ),
            batch_id,
        )

    run_available_now(
        workspace, {query_name: changes_df.writeStream.foreachBatch(process_batch)}
    )
    return pairs_table.read()
