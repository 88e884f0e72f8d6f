"""Streaming jobs that incrementally update the cleaned tables and the cohort from raw rows.

Each job processes all available data and returns its table. Rerunning with the same ``output_dir``
resumes from the checkpoint, including after a crash. Results do not depend on arrival order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlift.functions.premiums import resolved_premium
from coverlift.lines import LIFE_LINES, ProductLine
from coverlift.operators import owners
from coverlift.operators.clients import (
    CLIENT_KEY,
    clean_values,
    required_dedup_columns,
    preference,
    with_zip_income,
)
from coverlift.operators.frames import union_by_name
from coverlift.operators.ledger import PURCHASE_COLUMNS, ledger, only_agreements
from coverlift.operators.riders import filter_valid_riders
from coverlift.operators.skew import filter_by_keys
from coverlift.plans.inputs import load_or_build_agreements
from coverlift.settings import DEFAULT_COHORT, CohortSettings
from coverlift.sources.raw import Sources
from coverlift.sources.schemas import CLIENT, parse_schema
from coverlift.sources.scratch import truncate_lineage
from coverlift.sources.tables import Workspace
from coverlift.streaming.feeds import (
    append_streams,
    run_available_now,
    deduplicate_stream,
    read_source_stream,
)
from coverlift.streaming.upserts import UpsertTable

ELIGIBLE_OWNERS = parse_schema("owner_ssn string, policies_in_force bigint, target int")


def stream_clean_clients(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming demographics into the client table.

    The row kept for each agreement and owner is chosen by the deduplication order, regardless of
    arrival time, so the table always matches a batch run over all data received so far.
    """
    sources = Sources(spark, source_dir)
    workspace = Workspace(spark, output_dir)
    client_table = UpsertTable(
        spark, workspace.path("live/client"), CLIENT, CLIENT_KEY, preference()
    )
    zip_income_df = sources["zipincome"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        client_table.upsert(with_zip_income(batch_df, zip_income_df), batch_id)

    demographics_df = clean_values(
        read_source_stream(sources, "demographics", workspace)
    )
    run_available_now(
        workspace, {"client": demographics_df.writeStream.foreachBatch(process_batch)}
    )
    return client_table.read()


def stream_clean_riders(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalize and deduplicate incoming riders, appending each holding and rider code pair once."""
    sources = Sources(spark, source_dir)
    workspace = Workspace(spark, output_dir)
    riders_df = filter_valid_riders(read_source_stream(sources, "riders", workspace))
    return append_streams(workspace, {"riders": deduplicate_stream(riders_df)})[0]


def _with_validation_outcome(raw_df: DataFrame, line: ProductLine) -> DataFrame:
    outcome = (
        F.when(line.label().isNull(), "unmapped_product")
        .when(line.risk.is_bad(), "unknown_risk")
        .otherwise("accepted")
    )
    return raw_df.select(
        F.lit(line.name).alias("line"),
        outcome.alias("outcome"),
        resolved_premium(line.floors_premium).alias("resolved_premium"),
        "*",
    )


def stream_life_validation(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate incoming life policies and quarantine those with an unknown product or risk code.

    The accepted and quarantine tables both keep the raw row, so quarantined rows can be fixed and replayed.
    Returns the row count and total premium per product line and outcome, computed from both tables.
    """
    sources = Sources(spark, source_dir)
    workspace = Workspace(spark, output_dir)
    validated_df = union_by_name(
        _with_validation_outcome(
            read_source_stream(sources, line.name, workspace), line
        )
        for line in LIFE_LINES
    )
    output_streams = {
        "accepted_life_policies": validated_df.where("outcome = 'accepted'"),
        "quarantined_life_policies": validated_df.where("outcome != 'accepted'"),
    }
    return (
        union_by_name(append_streams(workspace, output_streams))
        .groupBy("line", "outcome")
        .agg(
            F.count("*").alias("row_count"),
            F.expr("coalesce(sum(resolved_premium), 0D) AS premium_total"),
        )
    )


def stream_eligible_cohort(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cohort: CohortSettings = DEFAULT_COHORT,
) -> DataFrame:
    """Incrementally update the eligible owners and their labels as demographics arrive.

    A late row can supersede one that was already counted, so running aggregates would be wrong. The
    job stores the top-ranked row per purchase, with only the columns that can affect product line and
    dates, and recomputes eligibility for the owners in each micro-batch. Purchases and agreements are
    stored sorted by key, so a small batch can skip unrelated data. The product tables are reread only
    when their files have changed.
    """
    sources = Sources(spark, source_dir)
    workspace = Workspace(spark, output_dir)
    query_name = f"eligible_owners/{cohort.rules_name}/{cohort.snapshot}"
    dedup_columns = required_dedup_columns(PURCHASE_COLUMNS)
    demographics_df = (
        clean_values(read_source_stream(sources, "demographics", workspace))
        .where("owner_ssn IS NOT NULL AND agreement_id IS NOT NULL")
        .select(*CLIENT_KEY, *dedup_columns)
    )
    agreements = load_or_build_agreements(sources, workspace)

    base_dir = workspace.path(f"live/{query_name}")
    sort_columns = ("owner_ssn", "agreement_id")
    client_table = UpsertTable(
        spark,
        f"{base_dir}/clients",
        demographics_df.schema,
        CLIENT_KEY,
        preference(dedup_columns),
        sorted_by=sort_columns,
    )
    eligible_table = UpsertTable(
        spark, f"{base_dir}/list", ELIGIBLE_OWNERS, ["owner_ssn"]
    )
    is_eligible = owners.combine_rules(owners.eligibility_rules(cohort.target))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_keys_df = truncate_lineage(
            client_table.upsert(batch_df, batch_id).select("owner_ssn").distinct()
        )
        affected_log_df = filter_by_keys(
            client_table.log(), affected_keys_df, "agreement_id"
        )
        clients_df = truncate_lineage(
            client_table.resolve(affected_log_df).select(*CLIENT_KEY, *PURCHASE_COLUMNS)
        )
        # There is one row per agreement, so there are no hot keys.
        matched_agreements = only_agreements(
            agreements, clients_df.select("agreement_id").distinct(), crowded={}
        )
        purchases_df = ledger(clients_df, matched_agreements)
        owners_df = owners.aggregate_by_owner(purchases_df, cohort).withColumnRenamed(
            cohort.target, "target"
        )
        eligible_table.upsert(owners_df, batch_id, delete_where=f"NOT ({is_eligible})")

    run_available_now(
        workspace, {query_name: demographics_df.writeStream.foreachBatch(process_batch)}
    )
    return eligible_table.read()
