"""Jobs that incrementally update saved tables from the change data capture (CDC) feed."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coverlift.lines import MODELLED_LINES
from coverlift.operators.changes import (
    MonthlyBatch,
    last_changes,
    merge_changes,
    status_periods,
)
from coverlift.operators.clients import CLIENT_KEY
from coverlift.operators.frames import null_safe_filter_join, union_by_name
from coverlift.operators.identities import resolve_master_keys
from coverlift.operators.ledger import LEDGER_COLUMNS, ledger, only_agreements
from coverlift.operators.owners import model_table
from coverlift.plans.cleaning import publish_clients
from coverlift.plans.inputs import (
    recognised_agreements,
    save_model_table,
    load_cohort_settings,
)
from coverlift.settings import DEFAULT_COHORT, CohortSettings
from coverlift.sources.raw import Sources
from coverlift.sources.schemas import CLIENT, POLICY_CHANGES, RAW_SCHEMAS, parse_schema
from coverlift.sources.scratch import truncate_lineage, stored
from coverlift.sources.tables import Table, Workspace

MERGED_CLIENT = StructType([*CLIENT, *parse_schema("last_change_id bigint")])
RECORDED_CHANGES = StructType([*POLICY_CHANGES, *parse_schema("feed_no int")])


class ChangeLog:
    """Compacted log of the latest change per key, including deletes, tagged with its feed number.

    Prevents a late-arriving change from overwriting a newer one. Each downstream table stores the last
    applied ``feed_no`` as a checkpoint, so it can catch up after an interrupted job. The fingerprints
    of ingested batches are committed atomically with their changes.
    """

    def __init__(self, workspace: Workspace) -> None:
        self._table = workspace.table("primary/last_changes", RECORDED_CHANGES)
        metadata = self._table.notes() if self._table.exists() else {}
        self.feed_no = metadata.get("feed_no", 0)
        self._deliveries = metadata.get("deliveries", {})

    def add(self, feed_df: DataFrame) -> None:
        """Upsert a feed into the log, writing only changes that are newer than those already logged."""
        self.feed_no += 1
        feed_df = feed_df.withColumn("feed_no", F.lit(self.feed_no))
        metadata = {"feed_no": self.feed_no, "deliveries": self._deliveries}
        if not self._table.exists():
            self._table.save(last_changes(feed_df), notes=metadata)
            return
        existing_df = null_safe_filter_join(
            self._table.read(), feed_df.select(*CLIENT_KEY).distinct(), "left_semi"
        )
        upserts_df = truncate_lineage(
            last_changes(union_by_name([feed_df, existing_df])).where(
                F.col("feed_no") == self.feed_no
            )
        )
        self._table.replace(upserts_df.select(*CLIENT_KEY), upserts_df, metadata)

    def add_if_new(self, batch: MonthlyBatch) -> bool:
        """Ingest a batch unless its month's fingerprint is unchanged, and return whether it was ingested."""
        if self._deliveries.get(batch.month) == batch.fingerprint:
            return False
        self._deliveries[batch.month] = batch.fingerprint
        self.add(batch.rows)
        return True

    def is_ahead_of(self, table: Table) -> bool:
        return self.feed_no > get_last_feed_no(table)

    def missing_from(self, table: Table) -> DataFrame:
        """Return the logged changes that have not yet been applied to ``table``."""
        return self._table.read().where(F.col("feed_no") > get_last_feed_no(table))


def get_last_feed_no(table: Table) -> int:
    """Return the number of the last feed applied to a saved table, or 0 if there is none."""
    return table.notes().get("feed_no", 0)


def load_or_build_clients(sources: Sources, workspace: Workspace) -> DataFrame:
    """Load the workspace's client table, building it first if it does not exist."""
    table = workspace.dataset("client")
    return table.read() if table.exists() else publish_clients(sources, workspace)


def sync_clients(
    change_log: ChangeLog, sources: Sources, workspace: Workspace
) -> DataFrame:
    """Apply any pending changes to the client table, preserving its file format, and return it."""
    table = workspace.dataset("client")
    clients_df = load_or_build_clients(sources, workspace)
    if not change_log.is_ahead_of(table):
        return clients_df
    keys_df, upserts_df = merge_changes(
        change_log.missing_from(table), sources["zipincome"]
    )
    return table.replace(
        keys_df,
        upserts_df.select(*MERGED_CLIENT.names),
        {"feed_no": change_log.feed_no},
    )


def merge_feed(feed_df: DataFrame, sources: Sources, workspace: Workspace) -> DataFrame:
    """Add the feed to the change log and sync the client table."""
    change_log = ChangeLog(workspace)
    change_log.add(feed_df)
    return sync_clients(change_log, sources, workspace)


def merge_policy_changes(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed's inserts, updates and deletes into the saved client table.

    Only the latest change per agreement and owner is applied, even across successive feeds, and
    ``last_change_id`` identifies it. The merge is atomic and idempotent. For a Parquet table, a small
    feed writes only the changed rows. If ``output_dir`` has no client table yet, it is built first.
    """
    sources = Sources(spark, source_dir)
    return merge_feed(sources["policy_changes"], sources, Workspace(spark, output_dir))


def refresh_model_data(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cohort: CohortSettings | None = None,
) -> DataFrame:
    """Incrementally refresh the saved model table, recomputing only the owners in the feed.

    Their rows are upserted or deleted, and flagged as ``touched`` in the result. Other owners are unchanged
    unless they have unapplied changes from an earlier feed. The feed is also merged into the client
    table. Tables missing from ``output_dir`` are built first. An existing model table is refreshed with
    its saved settings, and passing a different ``cohort`` raises `CohortMismatchError`.
    """
    sources = Sources(spark, source_dir)
    workspace = Workspace(spark, output_dir)
    sources.check(RAW_SCHEMAS)
    table = workspace.dataset("model_data")
    planning_df = sources["fp_client"]
    agreements_df = None
    if table.exists():
        cohort = load_cohort_settings(workspace, cohort)
    else:
        cohort = cohort or DEFAULT_COHORT
        agreements_df = stored(recognised_agreements(sources, MODELLED_LINES))
        ledger_df = ledger(load_or_build_clients(sources, workspace), agreements_df)
        save_model_table(workspace, model_table(ledger_df, planning_df, cohort), cohort)

    merge_feed(sources["policy_changes"], sources, workspace)
    change_log = ChangeLog(workspace)
    feed_owners_df = sources["policy_changes"].selectExpr(
        "owner_ssn", "true AS touched"
    )
    stale_owners_df = union_by_name(
        [
            feed_owners_df,
            change_log.missing_from(table).selectExpr("owner_ssn", "false AS touched"),
        ]
    )
    stale_owners_df = stored(
        stale_owners_df.groupBy("owner_ssn").agg(F.max("touched").alias("touched"))
    )
    clients_df = workspace.dataset("client").rows_of(
        stale_owners_df.select("owner_ssn"), "agreement_id"
    )
    purchases_df = stored(clients_df.select(*LEDGER_COLUMNS))
    agreement_ids_df = stored(purchases_df.select("agreement_id").distinct())
    if agreements_df is None:
        agreements_df = recognised_agreements(sources, MODELLED_LINES, agreement_ids_df)
    else:
        # There is one row per agreement, so the join key cannot be skewed.
        agreements_df = only_agreements(agreements_df, agreement_ids_df, crowded={})
    recomputed_df = model_table(
        ledger(purchases_df, agreements_df), planning_df, cohort
    )
    metadata = {"cohort": asdict(cohort), "feed_no": change_log.feed_no}
    refreshed_df = table.replace(
        stale_owners_df.select("owner_ssn"), recomputed_df, metadata
    )
    return refreshed_df.join(stale_owners_df, "owner_ssn", "left").fillna(
        False, "touched"
    )


def policy_status_history(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each policy's status history as an SCD Type 2 table for point-in-time lookups.

    A period runs from ``valid_from`` up to ``valid_to``, which is null for the current period. A delete
    closes a period without opening a new one.
    """
    periods_df = status_periods(Sources(spark, source_dir)["policy_changes"])
    return Workspace(spark, output_dir).save(
        "primary/policy_status_history", periods_df
    )


def repair_owner_keys(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a mapping from each raw (person number, owner key) pair to a master key.

    A missing key drops a customer's purchase, and a wrong key splits one customer into two. Keys and
    person numbers that are linked directly or transitively resolve to one customer; being the insured
    party creates no link. ``action`` records whether the key was ``kept``, ``replaced``, ``filled``, or
    left ``unresolved`` because no master key exists.
    """
    sources = Sources(spark, source_dir)
    action_sql = """CASE WHEN master_ssn IS NULL THEN 'unresolved' WHEN owner_ssn IS NULL THEN 'filled'
                     WHEN owner_ssn = master_ssn THEN 'kept' ELSE 'replaced' END AS action"""
    key_mapping_df = resolve_master_keys(
        sources["demographics"], sources["fp_client"]
    ).selectExpr("*", action_sql)
    return Workspace(spark, output_dir).save("primary/owner_keys", key_mapping_df)
