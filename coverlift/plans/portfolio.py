"""Portfolio analytics jobs covering holdings, purchase sequences and policy owners."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coverlift.lines import LIFE_LINES
from coverlift.operators import owners, portfolio
from coverlift.operators.clients import preferred_rows
from coverlift.operators.components import connected_components
from coverlift.operators.frames import union_by_name
from coverlift.operators.policies import clean_policy_rows
from coverlift.operators.riders import attach_rates, frequent_bundles
from coverlift.plans.cohort import purchase_history
from coverlift.plans.inputs import policy_keys, build_raw_ledger
from coverlift.settings import DEFAULT_COHORT, CohortSettings
from coverlift.sources.raw import Sources

# The last date covered by the demographics extract.
EXTRACT_END = date(2023, 12, 31)


def cross_sell_matrix(
    spark: SparkSession, source_dir: str, cohort: CohortSettings = DEFAULT_COHORT
) -> DataFrame:
    """Compute the one-year cross-sell rate from each product line held to each line not yet held."""
    ledger_df = build_raw_ledger(Sources(spark, source_dir))
    return portfolio.cross_sell_rates(owners.aggregate_by_owner(ledger_df, cohort))


def next_purchase_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute next-purchase transitions between product lines, with the median days between purchases."""
    return portfolio.purchase_transitions(purchase_history(spark, source_dir))


def inforce_by_month(
    spark: SparkSession,
    source_dir: str,
    first_month: date = DEFAULT_COHORT.history_floor,
    last_month: date = EXTRACT_END,
) -> DataFrame:
    """Count in-force policies and their owners per product line on the first day of each month."""
    return portfolio.monthly_in_force(
        purchase_history(spark, source_dir), first_month, last_month
    )


def policy_persistency(
    spark: SparkSession, source_dir: str, observed_until: date = EXTRACT_END
) -> DataFrame:
    """Compute the share of each product line's policies still in force after each policy year.

    Active policies are right-censored: they count only for the period in which they were observed.
    """
    return portfolio.persistency_curves(
        purchase_history(spark, source_dir), observed_until
    )


def inforce_book_totals(
    spark: SparkSession, source_dir: str, cohort: CohortSettings = DEFAULT_COHORT
) -> DataFrame:
    """Aggregate in-force life policies, face amount and premium by line, risk class and size, with all subtotals."""
    sources = Sources(spark, source_dir)
    policies_df = union_by_name(
        clean_policy_rows(sources[line.name], line).selectExpr(
            "agreement_id",
            f"'{line.name}' AS line",
            f"{line.risk_column} AS risk",
            f"{line.size_column} AS face_amount",
            f"{line.premium_column} AS premium",
        )
        for line in LIFE_LINES
    )
    # Every cleaned life policy is a recognised agreement, so the client rows alone determine in-force status.
    clients_df = preferred_rows(sources["demographics"], ["issue_date", "term_date"])
    in_force_df = owners.with_snapshot_flags(clients_df, cohort).where(
        "in_force AND owner_ssn IS NOT NULL"
    )
    return portfolio.portfolio_totals(
        policies_df, in_force_df.select("agreement_id").distinct()
    )


def rider_attach_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the share of each product line's holdings with each rider code, including unmodelled codes."""
    sources = Sources(spark, source_dir)
    return attach_rates(policy_keys(sources), sources["riders"])


def rider_bundles(
    spark: SparkSession, source_dir: str, support_denominator: int = 1000
) -> DataFrame:
    """Find frequent rider itemsets with at least two holdings and a minimum support of ``1 / support_denominator``."""
    return frequent_bundles(Sources(spark, source_dir)["riders"], support_denominator)


def linked_person_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group people into the connected components of the owner-insured graph.

    This lets a household or firm receive a single offer. The group ID is its lowest person ID.
    """
    edges_df = Sources(spark, source_dir)["demographics"].selectExpr(
        "owner_id AS a", "insured_id AS b"
    )
    return connected_components(edges_df).toDF("person_id", "group_id", "group_size")
