"""Jobs that select the cohort of owners eligible for an offer and compute their features.

Each job exposes one stage of the model table pipeline and reads only the sources that stage needs.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlift.functions.dates import day, latest_anniversary, prior_year_anniversary
from coverlift.functions.parsing import parse_raw_columns
from coverlift.lines import (
    ANNUITY_LINES,
    LIFE_LINES,
    MAJOR_PRODUCTS,
    NON_TRADITIONAL_LIFE,
    TERM_LIFE,
    WHOLE_LIFE,
)
from coverlift.operators import owners
from coverlift.operators.clients import CLIENT_KEY
from coverlift.operators.skew import salted_lookup_join
from coverlift.plans.inputs import build_raw_ledger
from coverlift.settings import DEFAULT_COHORT, CohortSettings
from coverlift.sources.raw import Sources
from coverlift.sources.scratch import truncate_lineage


def purchase_history(
    spark: SparkSession, source_dir: str, cohort: CohortSettings = DEFAULT_COHORT
) -> DataFrame:
    """Return each owner's purchases of recognised products since the history start date.

    Flags indicate whether a policy was purchased by the snapshot date, was in force on that date,
    or was purchased in the following outcome period.
    """
    return owners.history(build_raw_ledger(Sources(spark, source_dir)), cohort)


def eligible_cohort(
    spark: SparkSession, source_dir: str, cohort: CohortSettings = DEFAULT_COHORT
) -> DataFrame:
    """Return owners with a policy in force, a recent purchase, and no target policy in force."""
    eligible_df = owners.eligible_owners(
        build_raw_ledger(Sources(spark, source_dir)), cohort
    )
    return eligible_df.select("owner_ssn", "policies_in_force", "last_issue_date")


def outcome_labels(
    spark: SparkSession, source_dir: str, cohort: CohortSettings = DEFAULT_COHORT
) -> DataFrame:
    """Return a binary label per eligible owner and product line for a purchase in the outcome period."""
    eligible_df = owners.eligible_owners(
        build_raw_ledger(Sources(spark, source_dir)), cohort
    )
    return eligible_df.select("owner_ssn", *MAJOR_PRODUCTS)


def holding_flags(
    spark: SparkSession, source_dir: str, cohort: CohortSettings = DEFAULT_COHORT
) -> DataFrame:
    """Return a binary flag per eligible owner and product line for a policy in force on the snapshot date."""
    eligible_df = owners.eligible_owners(
        build_raw_ledger(Sources(spark, source_dir)), cohort
    )
    return eligible_df.select("owner_ssn", *(f"{line}_pur" for line in MAJOR_PRODUCTS))


def tenure_recency(
    spark: SparkSession, source_dir: str, cohort: CohortSettings = DEFAULT_COHORT
) -> DataFrame:
    """Return years since each eligible owner's first and latest purchase, including terminated policies."""
    eligible_df = owners.eligible_owners(
        build_raw_ledger(Sources(spark, source_dir)), cohort
    )
    return eligible_df.select("owner_ssn", "client_years", "recent_purchase")


def owner_demographics(
    spark: SparkSession, source_dir: str, cohort: CohortSettings = DEFAULT_COHORT
) -> DataFrame:
    """Return each eligible owner's gender, postal-code income and age, all taken from the same row."""
    ledger_df = build_raw_ledger(Sources(spark, source_dir), profiles=True)
    eligible_df = owners.eligible_owners(
        ledger_df, cohort, *owners.profile_aggregates(cohort)
    )
    return eligible_df.select("owner_ssn", "owner_gender", "zip_income", "age")


def planning_flag(
    spark: SparkSession, source_dir: str, cohort: CohortSettings = DEFAULT_COHORT
) -> DataFrame:
    """Return eligible owners with a financial planning record, flagging plans that precede the snapshot."""
    sources = Sources(spark, source_dir)
    eligible_df = owners.eligible_owners(build_raw_ledger(sources), cohort)
    flagged_df = owners.with_planning_flags(eligible_df, sources["fp_client"], cohort)
    return flagged_df.where(owners.HAS_PLANNING_RECORD).select(
        "owner_ssn", "first_plan", "fp_client"
    )


def life_rollup(
    spark: SparkSession, source_dir: str, cohort: CohortSettings = DEFAULT_COHORT
) -> DataFrame:
    """Aggregate in-force life policies by eligible owner: amounts, riders, risk class and product per line."""
    ledger_df = build_raw_ledger(Sources(spark, source_dir), LIFE_LINES)
    return owners.rollup_holdings(
        ledger_df, (TERM_LIFE, WHOLE_LIFE, NON_TRADITIONAL_LIFE), cohort
    )


def annuity_rollup(
    spark: SparkSession, source_dir: str, cohort: CohortSettings = DEFAULT_COHORT
) -> DataFrame:
    """Aggregate in-force annuities by eligible owner: initial payments and one product per line."""
    ledger_df = build_raw_ledger(Sources(spark, source_dir), ANNUITY_LINES)
    return owners.rollup_holdings(ledger_df, ANNUITY_LINES, cohort).select(
        "owner_ssn",
        "fa_init_pay",
        "fa_prod",
        "va_init_pay",
        "va_single_prem",
        "va_prod",
    )


def cohort_funnel(
    spark: SparkSession, source_dir: str, cohort: CohortSettings = DEFAULT_COHORT
) -> DataFrame:
    """Count the owners and buyers remaining after each of the model table's selection rules."""
    sources = Sources(spark, source_dir)
    return owners.selection_funnel(
        build_raw_ledger(sources, [WHOLE_LIFE]), sources["fp_client"], cohort
    )


def late_recording_effect(
    spark: SparkSession, source_dir: str, cohort: CohortSettings = DEFAULT_COHORT
) -> DataFrame:
    """Count owners and buyers by eligibility in hindsight and as recorded on the snapshot date.

    Some purchases are recorded months or years after issue. Training sees these late-arriving records
    but a live campaign does not; rows where the two flags differ measure this training-serving skew.
    A purchase counts as recorded from its earliest ``begin_dt``, or always if it has none.
    """
    sources = Sources(spark, source_dir)
    recorded_df = (
        parse_raw_columns(sources["demographics"])
        .groupBy(*CLIENT_KEY)
        .agg(F.min("begin_dt").alias("since"))
    )
    purchases_df = owners.history(build_raw_ledger(sources), cohort).join(
        recorded_df, list(CLIENT_KEY)
    )
    is_recorded = f"(since > DATE '{cohort.snapshot}') IS NOT TRUE"
    scenarios_df = purchases_df.selectExpr(
        "*", "explode(array(true, false)) AS hindsight"
    )
    is_eligible = owners.combine_rules(owners.eligibility_rules(cohort.target))
    return (
        owners.with_snapshot_flags(
            scenarios_df.where(f"hindsight OR {is_recorded}"), cohort
        )
        .groupBy("owner_ssn", "hindsight")
        .agg(*owners.activity_aggregates())
        .groupBy("owner_ssn")
        .agg(
            F.expr(f"bool_or(hindsight AND {is_eligible}) AS eligible_in_hindsight"),
            F.expr(f"bool_or(NOT hindsight AND {is_eligible}) AS eligible_on_record"),
            F.max(cohort.target).alias("target"),
        )
        .groupBy("eligible_in_hindsight", "eligible_on_record")
        .agg(F.count("*").alias("owners"), F.sum("target").alias("buyers"))
    )


def anniversary_snapshot(
    spark: SparkSession, source_dir: str, target_date: date = DEFAULT_COHORT.snapshot
) -> DataFrame:
    """Return each policy's observation dates: its prior-year anniversary and its latest anniversary."""
    policies_df = parse_raw_columns(
        Sources(spark, source_dir)["demographics"].select("agreement_id", "issue_date")
    )
    issue_date_col = F.col("issue_date")
    target_date_col = day(target_date)
    date_columns = {
        "snapshot_date": prior_year_anniversary(issue_date_col, target_date_col),
        "latest_anniversary": latest_anniversary(issue_date_col, target_date_col),
    }
    return policies_df.dropna().distinct().withColumns(date_columns)


def anniversary_cohort(
    spark: SparkSession, source_dir: str, cohort: CohortSettings = DEFAULT_COHORT
) -> DataFrame:
    """Return eligible owners and their labels as of the anniversary of each owner's first policy.

    This spreads observation dates across the year before the snapshot, which evens out seasonality.
    """
    purchases_df = owners.history(build_raw_ledger(Sources(spark, source_dir)), cohort)
    purchases_df = truncate_lineage(
        purchases_df.select("owner_ssn", "line", "issue_date", "term_date")
    )
    anniversary_col = prior_year_anniversary(F.min("issue_date"), day(cohort.snapshot))
    anniversaries_df = purchases_df.groupBy("owner_ssn").agg(
        anniversary_col.alias("snapshot_date")
    )
    joined_df = salted_lookup_join(
        purchases_df, anniversaries_df, ["owner_ssn"], "inner", "issue_date"
    )
    return (
        owners.with_snapshot_flags(joined_df, cohort, F.col("snapshot_date"))
        .groupBy("owner_ssn", "snapshot_date")
        .agg(*owners.activity_aggregates())
        .where(owners.combine_rules(owners.eligibility_rules(cohort.target)))
        .selectExpr(
            "owner_ssn",
            "snapshot_date",
            "policies_in_force",
            f"{cohort.target} AS target",
        )
    )
