"""Incremental tracking of campaign outcomes from monthly batches of the change feed."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlift.operators.changes import list_monthly_batches
from coverlift.operators.clients import CLIENT_KEY
from coverlift.operators.ledger import PURCHASE_COLUMNS, ledger, only_agreements
from coverlift.operators.owners import with_snapshot_flags
from coverlift.plans.campaigns import CAMPAIGN_DATE, campaign_leads
from coverlift.plans.inputs import load_or_build_agreements
from coverlift.plans.maintenance import ChangeLog, sync_clients
from coverlift.settings import (
    DEFAULT_COHORT,
    VERSION_2,
    CohortSettings,
    ModelSettings,
    digest,
)
from coverlift.sources.raw import Sources
from coverlift.sources.schemas import parse_schema
from coverlift.sources.scratch import stored
from coverlift.sources.tables import Workspace

REVIEW_DATE = date(2024, 3, 31)
OUTCOMES = parse_schema(
    "owner_ssn string, selected boolean, outcome string, bought_on date"
)


def outcomes(
    members_df: DataFrame,
    ledger_df: DataFrame,
    campaign_date: date,
    cohort: CohortSettings,
) -> DataFrame:
    """Classify each campaign member's outcome from their ledger rows, as of the cohort's snapshot date."""
    is_target = f"line = '{cohort.target}'"
    is_conversion = f"purchased AND {is_target} AND issue_date > DATE '{campaign_date}'"
    owner_status_df = (
        with_snapshot_flags(ledger_df, cohort)
        .groupBy("owner_ssn")
        .agg(
            F.expr(f"min(if({is_conversion}, issue_date, NULL)) AS bought_on"),
            F.expr(f"bool_or(in_force AND {is_target}) AS holds_target"),
            F.expr("bool_or(in_force) AS is_customer"),
        )
    )
    outcome_sql = """CASE WHEN bought_on IS NOT NULL THEN 'bought' WHEN holds_target THEN 'already_holds'
                      WHEN is_customer THEN 'open' ELSE 'left' END AS outcome"""
    joined_df = members_df.select("owner_ssn", "selected").join(
        owner_status_df, "owner_ssn", "left"
    )
    return joined_df.selectExpr("owner_ssn", "selected", outcome_sql, "bought_on")


def campaign_results(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    campaign_date: date = CAMPAIGN_DATE,
    review_date: date = REVIEW_DATE,
    settings: ModelSettings = VERSION_2,
    cohort: CohortSettings = DEFAULT_COHORT,
) -> DataFrame:
    """Classify each owner in `campaign_leads` as ``bought``, ``already_holds``, ``open`` or ``left``.

    Owners and their selection flags are saved once, before any changes are applied. The feed is then merged
    in batches by arrival month, and outcomes are recomputed for the changed owners after each batch.
    Comparing selected and unselected owners measures the model's lift. Selected owners that are still
    open are saved as the remaining leads.

    Reruns with the same ``output_dir`` and settings are incremental. Months unchanged since they were
    merged are skipped, so an unchanged feed causes no writes. A month that has gained rows is
    reprocessed, and any work left by an interrupted run is resumed.
    """
    sources = Sources(spark, source_dir)
    workspace = Workspace(spark, output_dir)
    campaign_dir = (
        f"campaigns/follow_up/{campaign_date}-{digest((review_date, settings, cohort))}"
    )
    outcomes_table, leads_table = (
        workspace.table(f"{campaign_dir}/{name}", OUTCOMES)
        for name in ("outcomes", "remaining_leads")
    )
    change_log = ChangeLog(workspace)
    review_cohort = replace(cohort, snapshot=review_date)

    def refresh_changed_outcomes() -> None:
        changed_owners_df = (
            change_log.missing_from(outcomes_table).select("owner_ssn").distinct()
        )
        members_df = stored(
            outcomes_table.read().join(changed_owners_df, "owner_ssn", "left_semi")
        )
        keys_df = members_df.select("owner_ssn")
        sync_clients(change_log, sources, workspace)
        clients_df = workspace.dataset("client").rows_of(keys_df, "agreement_id")
        purchases_df = stored(clients_df.select(*CLIENT_KEY, *PURCHASE_COLUMNS))
        agreements_df = only_agreements(
            load_or_build_agreements(sources, workspace),
            purchases_df.select("agreement_id").distinct(),
        )
        recomputed_df = stored(
            outcomes(
                members_df,
                ledger(purchases_df, agreements_df),
                campaign_date,
                review_cohort,
            )
        )
        outcomes_table.replace(keys_df, recomputed_df, {"feed_no": change_log.feed_no})

    if not outcomes_table.exists():
        leads_df = campaign_leads(
            spark,
            source_dir,
            workspace.folder,
            campaign_date,
            settings=settings,
            cohort=cohort,
        )
        ledger_df = ledger(
            sync_clients(change_log, sources, workspace),
            load_or_build_agreements(sources, workspace),
        )
        outcomes_table.save(
            outcomes(leads_df, ledger_df, campaign_date, review_cohort),
            notes={"feed_no": change_log.feed_no},
        )
    if change_log.is_ahead_of(outcomes_table):
        refresh_changed_outcomes()
    for batch in list_monthly_batches(sources["policy_changes"]):
        if change_log.add_if_new(batch):
            refresh_changed_outcomes()
    if not leads_table.exists() or change_log.is_ahead_of(leads_table):
        leads_table.save(
            outcomes_table.read().where("selected AND outcome = 'open'"),
            notes={"feed_no": change_log.feed_no},
        )
    return outcomes_table.read()
