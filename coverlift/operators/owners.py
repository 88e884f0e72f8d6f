"""Aggregate the ledger to one row per owner: eligibility, labels, profile and holdings.

Every owner feature is a conditional aggregate over that owner's ledger rows. Any set of features
therefore costs a single shuffle, and partial aggregation reduces even the largest owner to one
row per partition before that shuffle.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlift.functions.dates import day, years_between
from coverlift.functions.parsing import parse_raw_columns
from coverlift.functions.risk import LIFE_RISK_CLASSES
from coverlift.functions.text import to_flag, value_at
from coverlift.lines import MAJOR_PRODUCTS, MODELLED_LINES, WHOLE_LIFE, ProductLine
from coverlift.settings import CohortSettings
from coverlift.sources.schemas import MODEL_DATA

HAS_PLANNING_RECORD = "planning_rows IS NOT NULL"


def with_snapshot_flags(
    ledger: DataFrame, cohort: CohortSettings, snapshot: Column | None = None
) -> DataFrame:
    """Flag each ledger row relative to the cohort's snapshot date, or to a per-row ``snapshot``.

    The flags are never null. Rows that are not ``in_history`` have no other flag set.
    """
    in_history = f"issue_date >= DATE '{cohort.history_floor}'"
    purchased = f"{in_history} AND issue_date <= snapshot_date"
    lookback_start = f"add_months(snapshot_date, {-12 * cohort.lookback_years})"
    outcome_end = f"add_months(snapshot_date, {12 * cohort.outcome_years})"
    flags = {
        "in_history": in_history,
        "purchased": purchased,
        "in_force": f"{purchased} AND term_date > snapshot_date",
        "recent": f"{purchased} AND issue_date >= {lookback_start}",
        "in_outcome": f"{in_history} AND issue_date > snapshot_date AND issue_date <= {outcome_end}",
    }
    snapshot_df = ledger.withColumn(
        "snapshot_date", day(cohort.snapshot) if snapshot is None else snapshot
    )
    return snapshot_df.withColumns(
        {name: F.expr(f"({condition}) IS TRUE") for name, condition in flags.items()}
    )


def history(ledger: DataFrame, cohort: CohortSettings) -> DataFrame:
    """Return the purchases since the history floor, with their snapshot flags."""
    columns = ("line", "issue_date", "term_date", "purchased", "in_force", "in_outcome")
    purchases = with_snapshot_flags(ledger, cohort).where("in_history")
    return purchases.selectExpr("owner_ssn", "agreement_id", *columns)


def activity_aggregates() -> list[Column]:
    """Return aggregates for an owner's purchase dates, lines held (``_pur``) and lines bought next."""
    agg_exprs = [
        "bool_or(in_history) AS has_history",
        "bool_or(recent) AS bought_recently",
        "count_if(in_force) AS policies_in_force",
        "min(if(purchased, issue_date, NULL)) AS first_issue_date",
        "max(if(purchased, issue_date, NULL)) AS last_issue_date",
        *(
            f"max(if(in_force AND line = '{line}', 1, 0)) AS {line}_pur"
            for line in MAJOR_PRODUCTS
        ),
        *(
            f"max(if(in_outcome AND line = '{line}', 1, 0)) AS {line}"
            for line in MAJOR_PRODUCTS
        ),
    ]
    return list(map(F.expr, agg_exprs))


def _observation_date(cohort: CohortSettings, snapshots: Sequence[date]) -> Column:
    """Return the as-of date: the row's ``snapshot_date`` if ``snapshots`` are given, else the cohort's."""
    return F.col("snapshot_date") if snapshots else day(cohort.snapshot)


def profile_aggregates(
    cohort: CohortSettings, snapshots: Sequence[date] = ()
) -> list[Column]:
    """Return aggregates for gender, income and age, from the first row by gender, income and birth date (nulls last)."""
    fields = ("owner_gender", "zip_income", "owner_dob")
    candidate = f"struct({', '.join(f'{name} IS NULL, {name}' for name in fields)})"
    if cohort.profile_as_of_snapshot:
        candidate = f"if(issue_date <= snapshot_date, {candidate}, NULL)"
    profile = F.expr(f"min({candidate})")
    return [
        profile["owner_gender"].alias("owner_gender"),
        profile["zip_income"].alias("zip_income"),
        years_between(profile["owner_dob"], _observation_date(cohort, snapshots), 0)
        .cast("int")
        .alias("age"),
    ]


def _risk_class_aggregate(line: ProductLine, cohort: CohortSettings) -> Column:
    risk_col = line.risk_column
    if cohort.risk_pick == "lowest":
        return F.expr(f"min(if(in_force, {risk_col}, NULL))")
    recency_key = f"struct(-unix_date(issue_date), {risk_col})"
    return F.expr(
        f"min(if(in_force AND {risk_col} IS NOT NULL, {recency_key}, NULL)).{risk_col}"
    )


def holdings(line: ProductLine, cohort: CohortSettings) -> dict[str, Column]:
    """Return named aggregates over an owner's in-force policies of one line; null if there are none."""
    aggregates = {
        **{
            name: F.expr(f"max(if(in_force, {name}, NULL))")
            for name in (*line.riders, *line.flags)
        },
        **{name: F.expr(f"sum(if(in_force, {name}, NULL))") for name in line.amounts},
    }
    if line.risk:
        aggregates[line.risk_column] = value_at(
            LIFE_RISK_CLASSES, _risk_class_aggregate(line, cohort)
        )
    first_label = F.expr(f"min(if(in_force, {line.label_column}, NULL))")
    return aggregates | {line.label_column: value_at(line.labels, first_label)}


def aggregate_by_owner(
    ledger: DataFrame,
    cohort: CohortSettings,
    *aggregates: Column,
    snapshots: Sequence[date] = (),
) -> DataFrame:
    """Return one row per owner with `activity_aggregates`, tenure and any additional ``aggregates``.

    Distinct ``snapshots`` override the cohort's date, giving one row per owner and ``snapshot_date``.
    """
    if snapshots:
        exploded_dates = F.explode(F.array(*map(day, snapshots)))
        grouped = with_snapshot_flags(ledger, cohort, exploded_dates).groupBy(
            "owner_ssn", "snapshot_date"
        )
    else:
        grouped = with_snapshot_flags(ledger, cohort).groupBy("owner_ssn")
    snapshot = _observation_date(cohort, snapshots)
    return grouped.agg(*activity_aggregates(), *aggregates).withColumns(
        {
            "client_years": years_between(F.col("first_issue_date"), snapshot, 1),
            "recent_purchase": years_between(F.col("last_issue_date"), snapshot, 1),
        }
    )


def with_planning_flags(
    owners: DataFrame,
    fp_client: DataFrame,
    cohort: CohortSettings,
    snapshots: Sequence[date] = (),
) -> DataFrame:
    """Add each owner's financial planning record count and whether their first plan predates the snapshot."""
    plans = (
        parse_raw_columns(fp_client)
        .groupBy(F.col("hashed_gov_id").alias("owner_ssn"))
        .agg(
            F.expr("min(first_plan) AS first_plan"), F.expr("count(*) AS planning_rows")
        )
    )
    has_prior_plan = to_flag(F.col("first_plan") < _observation_date(cohort, snapshots))
    return owners.join(plans, "owner_ssn", "left").withColumn(
        "fp_client", has_prior_plan
    )


def eligibility_rules(target: str) -> dict[str, str]:
    """Return the named SQL predicates an aggregated owner must meet to be offered the target line."""
    return {
        "in_force": "policies_in_force > 0",
        "recent": "bought_recently",
        "lacks_target": f"{target}_pur = 0",
    }


def modelling_rules(cohort: CohortSettings) -> dict[str, str]:
    """Return the named SQL predicates an eligible owner must also meet to be modelled."""
    return {
        "quiet_period": f"recent_purchase > {cohort.quiet_years}D",
        "planning_record": (
            HAS_PLANNING_RECORD if cohort.require_planning_record else "true"
        ),
        "no_long_term_care": "coalesce(perm_rider_ltcr, 0) = 0",
    }


def combine_rules(rules: dict[str, str]) -> str:
    return " AND ".join(rules.values())


def eligible_owners(
    ledger: DataFrame, cohort: CohortSettings, *aggregates: Column
) -> DataFrame:
    """Run `aggregate_by_owner` and keep the owners eligible for the target line."""
    return aggregate_by_owner(ledger, cohort, *aggregates).where(
        combine_rules(eligibility_rules(cohort.target))
    )


def _holding_aggregates(
    lines: Sequence[ProductLine], cohort: CohortSettings
) -> dict[str, Column]:
    named_aggregates = (
        item for line in lines for item in holdings(line, cohort).items()
    )
    return {name: aggregate.alias(name) for name, aggregate in named_aggregates}


def rollup_holdings(
    ledger: DataFrame, lines: Sequence[ProductLine], cohort: CohortSettings
) -> DataFrame:
    """Return the `holdings` of each eligible owner with an in-force policy in any of the lines."""
    aggregates = _holding_aggregates(lines, cohort)
    holds_any = " OR ".join(f"{line.size_column} IS NOT NULL" for line in lines)
    owners = eligible_owners(ledger, cohort, *aggregates.values())
    return owners.where(holds_any).selectExpr("owner_ssn", *aggregates)


def build_owner_features(
    ledger: DataFrame,
    fp_client: DataFrame,
    cohort: CohortSettings,
    snapshots: Sequence[date] = (),
) -> DataFrame:
    """Build all features and the labels of all lines for every owner, before any filtering."""
    aggregates = [
        *profile_aggregates(cohort, snapshots),
        *_holding_aggregates(MODELLED_LINES, cohort).values(),
    ]
    return with_planning_flags(
        aggregate_by_owner(ledger, cohort, *aggregates, snapshots=snapshots),
        fp_client,
        cohort,
        snapshots,
    )


def model_table(
    ledger: DataFrame,
    fp_client: DataFrame,
    cohort: CohortSettings,
    snapshots: Sequence[date] = (),
) -> DataFrame:
    """Build one labelled feature row per modelled owner, and per ``snapshot_date`` given distinct ``snapshots``."""
    columns = ["snapshot_date", *MODEL_DATA.names] if snapshots else MODEL_DATA.names
    return (
        build_owner_features(ledger, fp_client, cohort, snapshots)
        .where(
            combine_rules(eligibility_rules(cohort.target) | modelling_rules(cohort))
        )
        .withColumnRenamed(cohort.target, "target")
        .selectExpr(*columns)
    )


def build_model_tables_by_target(
    ledger: DataFrame, fp_client: DataFrame, cohort: CohortSettings
) -> DataFrame:
    """Build the model tables of all six target lines, computing each owner's features only once."""
    stack_args = ", ".join(
        f"'{line}', {line}, {combine_rules(eligibility_rules(line))}"
        for line in MAJOR_PRODUCTS
    )
    return (
        build_owner_features(ledger, fp_client, cohort)
        .where(combine_rules(modelling_rules(cohort)))
        .selectExpr(
            "*",
            f"stack({len(MAJOR_PRODUCTS)}, {stack_args}) AS (target_line, target, is_open)",
        )
        .where("is_open")
        .selectExpr("target_line", *MODEL_DATA.names)
    )


def selection_funnel(
    ledger: DataFrame, fp_client: DataFrame, cohort: CohortSettings
) -> DataFrame:
    """Count the owners and buyers remaining after each selection rule, in a single pass."""
    rules = (
        {"history": "has_history"}
        | eligibility_rules(cohort.target)
        | modelling_rules(cohort)
    )
    counts, stages, predicate = [], [], "true"
    for stage_no, (name, rule) in enumerate(rules.items(), 1):
        predicate = f"{predicate} AND {rule}"
        counts.append(F.expr(f"count_if({predicate}) AS owners_{stage_no}"))
        counts.append(
            F.expr(
                f"count_if({predicate} AND {cohort.target} = 1) AS buyers_{stage_no}"
            )
        )
        removed = f"owners_{max(stage_no - 1, 1)} - owners_{stage_no}"
        stages.append(
            f"{stage_no}, '{name}', owners_{stage_no}, buyers_{stage_no}, {removed}"
        )
    stack_expr = f"stack({len(stages)}, {', '.join(stages)}) AS (stage_no, stage, owners, buyers, removed)"
    owners = aggregate_by_owner(
        ledger, cohort, *_holding_aggregates([WHOLE_LIFE], cohort).values()
    )
    return (
        with_planning_flags(owners, fp_client, cohort)
        .agg(*counts)
        .selectExpr(stack_expr)
    )
