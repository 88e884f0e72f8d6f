"""Retention jobs: lapse risk scoring and policy replacement detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlift.functions.dates import add_years, day
from coverlift.functions.text import position_in
from coverlift.learning.hazards import fit_hazard
from coverlift.lines import MAJOR_PRODUCTS
from coverlift.operators.clients import preferred_rows
from coverlift.operators.ledger import PURCHASE_COLUMNS, ledger
from coverlift.operators.owners import history, with_snapshot_flags
from coverlift.operators.skew import salted_lookup_join
from coverlift.plans.inputs import (
    find_skewed_agreements,
    build_raw_ledger,
    recognised_agreements,
)
from coverlift.settings import DEFAULT_COHORT, CohortSettings
from coverlift.sources.raw import Sources
from coverlift.sources.scratch import truncate_lineage

QUIET_DAYS = 91
# The policy year is capped at this value, and the owner's age is clamped to this range of decades.
LAST_POLICY_YEAR = 10
FIRST_DECADE, LAST_DECADE = 2, 8
LAPSE_LEVELS = {
    "line_no": len(MAJOR_PRODUCTS) + 1,
    "policy_year": LAST_POLICY_YEAR + 1,
    "decade": LAST_DECADE + 1,
}


def policies_at_risk(
    ledger_df: DataFrame, cohort: CohortSettings, years_earlier: int = 0
) -> DataFrame:
    """Return the ledger rows in force on the snapshot date, with risk factors and a one-year ``ended`` label.

    Level 0 denotes an unlisted product line in ``line_no`` and an unknown owner age in ``decade``.
    """
    in_force_df = with_snapshot_flags(
        ledger_df, cohort, add_years(day(cohort.snapshot), -years_earlier)
    ).where("in_force")
    decade_sql = f"least(greatest(int(months_between(snapshot_date, owner_dob) / 120), {FIRST_DECADE}), {LAST_DECADE})"
    return in_force_df.withColumns(
        {
            "ended": F.expr("int(term_date <= add_months(snapshot_date, 12))"),
            "line_no": F.coalesce(position_in(MAJOR_PRODUCTS, F.col("line")), F.lit(0)),
            "policy_year": F.expr(
                f"least(int(months_between(snapshot_date, issue_date) / 12), {LAST_POLICY_YEAR})"
            ),
            "decade": F.expr(f"if(owner_dob <= snapshot_date, {decade_sql}, 0)"),
        }
    )


def lapse_risk(
    spark: SparkSession, source_dir: str, cohort: CohortSettings = DEFAULT_COHORT
) -> DataFrame:
    """Predict the probability that each policy in force on the snapshot date terminates within a year.

    Agents can then prioritise the highest-risk policies. The model is trained on the portfolio one year earlier,
    using product line, policy year and owner age; it uses no status and no data after the snapshot date.
    ``ended`` is the observed outcome, regardless of cause, and is included for evaluating the scores.
    """
    sources = Sources(spark, source_dir)
    clients_df = preferred_rows(
        sources["demographics"], (*PURCHASE_COLUMNS, "owner_dob")
    )
    ledger_df = truncate_lineage(
        ledger(
            clients_df, recognised_agreements(sources), find_skewed_agreements(sources)
        )
    )
    model = fit_hazard(
        policies_at_risk(ledger_df, cohort, years_earlier=1), "ended", LAPSE_LEVELS
    )
    scored_df = policies_at_risk(ledger_df, cohort).withColumn(
        "score", model.probability()
    )
    return scored_df.select("owner_ssn", "agreement_id", "line", "ended", "score")


def find_nearest_terminations(
    issue_dates_df: DataFrame, policies_df: DataFrame, max_gap_days: int
) -> DataFrame:
    """For each distinct ``owner_ssn`` and ``issue_date``, find the owner's older policy that terminates nearest.

    Policies with the same termination date and first qualifying date are deduplicated using the tie-break order.
    The range join then uses owner and date bucket (``stretch``) as its join key, so the rows per key are
    bounded by the bucket width, regardless of how many policies the owner has.
    """
    bucket_days = 2 * max_gap_days + 1
    qualifies_from = F.expr(
        f"greatest(issue_date + 1, term_date - {max_gap_days}) AS qualifies_from"
    )
    terminations_df = (
        policies_df.where("term_date >= issue_date")
        .groupBy("owner_ssn", "term_date", qualifies_from)
        .agg(
            F.expr(
                "min(struct(agreement_id AS replaced_id, line AS replaced_line)) AS policy"
            )
        )
    )
    bucket_bounds = (
        f"floor(unix_date(term_date + {offset}) / {bucket_days})"
        for offset in (-max_gap_days, max_gap_days)
    )
    candidates_df = issue_dates_df.selectExpr(
        "*", f"floor(unix_date(issue_date) / {bucket_days}) AS stretch"
    ).join(
        terminations_df.selectExpr(
            "*", f"explode(sequence({', '.join(bucket_bounds)})) AS stretch"
        ),
        ["owner_ssn", "stretch"],
    )
    return (
        candidates_df.where(
            f"issue_date BETWEEN qualifies_from AND term_date + {max_gap_days}"
        )
        .withColumn("gap_days", F.datediff("term_date", "issue_date"))
        .groupBy("owner_ssn", "stretch", "issue_date")
        .agg(F.expr("min(struct(abs(gap_days), gap_days, policy)) AS nearest"))
        .select("owner_ssn", "issue_date", "nearest.policy.*", "nearest.gap_days")
    )


def policy_replacements(
    spark: SparkSession,
    source_dir: str,
    max_gap_days: int = QUIET_DAYS,
    cohort: CohortSettings = DEFAULT_COHORT,
) -> DataFrame:
    """Match each purchase to the owner's older policy that it likely replaces; nulls indicate new business.

    The labels count a replacement as a cross-sale even though the portfolio has not grown. The match is the policy
    of any line or age that terminates nearest to the purchase, within ``max_gap_days``. Ties are broken by earliest
    termination date, then lowest agreement ID. ``gap_days`` is negative if the old policy terminated first.
    """
    policies_df = truncate_lineage(build_raw_ledger(Sources(spark, source_dir)))
    purchases_df = history(policies_df, cohort).select(
        "owner_ssn", "agreement_id", "line", "issue_date"
    )
    join_keys = ["owner_ssn", "issue_date"]
    replaced_df = find_nearest_terminations(
        purchases_df.select(join_keys).distinct(), policies_df, max_gap_days
    )
    joined_df = salted_lookup_join(
        purchases_df, replaced_df, join_keys, "left", "agreement_id"
    )
    return joined_df.select(
        *purchases_df.columns, "replaced_id", "replaced_line", "gap_days"
    )
