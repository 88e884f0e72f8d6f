"""Build the ledger: one row per owner and recognised agreement, with the agreement's totals.

The ledger is independent of the snapshot date and target, so it can be reused across them.
Policies are aggregated to one row per agreement before the join with clients, which prevents
fan-out between repeated policy rows and joint owners.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlift.functions.risk import LIFE_RISK_CLASSES
from coverlift.functions.text import position_in, slugify
from coverlift.lines import ProductLine
from coverlift.operators.clients import CLIENT_KEY
from coverlift.operators.skew import SkewedKeys, salted_lookup_join, filter_by_keys

# Cleaned client columns that describe a purchase (product and dates) and its owner.
PURCHASE_COLUMNS = ("major_product", "issue_date", "term_date")
PROFILE_COLUMNS = ("owner_gender", "owner_dob", "owner_zip")
LEDGER_COLUMNS = (*CLIENT_KEY, *PURCHASE_COLUMNS, *PROFILE_COLUMNS, "zip_income")


def _line_aggregates(line: ProductLine) -> list[Column]:
    in_line = f"{line.label_column} IS NOT NULL"
    aggregates = [
        *(
            F.expr(f"sum(if({in_line}, coalesce({name}, 0D), NULL)) AS {name}")
            for name in line.amounts
        ),
        *(F.expr(f"max({name}) AS {name}") for name in (*line.riders, *line.flags)),
        F.min(position_in(line.labels, F.col(line.label_column))).alias(
            line.label_column
        ),
    ]
    if line.risk:
        risk_rank = position_in(LIFE_RISK_CLASSES, F.col(line.risk_column))
        aggregates.append(F.min(risk_rank).alias(line.risk_column))
    return aggregates


def aggregate_by_agreement(
    policies: DataFrame, lines: Sequence[ProductLine]
) -> DataFrame:
    """Aggregate the unioned ``policies`` to one row per agreement, with totals for the given lines.

    Amounts are summed; flags and riders take the maximum. Label and risk class become their lowest
    position in the line's list. A line's columns are all null if the agreement has no rows in that line.
    """
    valid_df = policies.where("agreement_id IS NOT NULL")
    if not lines:
        return valid_df.select("agreement_id").distinct()
    aggregates = [aggregate for line in lines for aggregate in _line_aggregates(line)]
    return valid_df.groupBy("agreement_id").agg(*aggregates)


def only_agreements(
    df: DataFrame, agreement_ids: DataFrame, crowded: SkewedKeys | None = None
) -> DataFrame:
    """Filter ``df`` to the given distinct agreement IDs, avoiding a shuffle when there are few."""
    return filter_by_keys(df, agreement_ids, "agreement_id", crowded)


def ledger(
    clients: DataFrame, agreements: DataFrame, crowded: SkewedKeys | None = None
) -> DataFrame:
    """Inner-join client rows that have an owner to ``agreements``, adding their product line."""
    valid_clients = (
        clients.where("owner_ssn IS NOT NULL AND agreement_id IS NOT NULL")
        .selectExpr(*(name for name in LEDGER_COLUMNS if name in clients.columns))
        .withColumn("line", slugify("major_product"))
        .drop("major_product", "owner_zip")
    )
    return salted_lookup_join(
        valid_clients, agreements, ["agreement_id"], "inner", "owner_ssn", crowded
    )
