"""Apply the demographics change data capture (CDC) feed."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlift.operators.clients import CLIENT_KEY, clean_values, with_zip_income
from coverlift.operators.frames import first_per_key
from coverlift.operators.ordering import sort_within_groups
from coverlift.operators.skew import salted_inner_join
from coverlift.sources.schemas import CLIENT, parse_schema

IS_DELETE = "op = 'D'"
LAPSED, IN_FORCE = "LP", "IF"
PERIODS_PER_WINDOW = 3
REINSTATEMENTS = parse_schema(
    "lapse_change_id bigint, return_change_id bigint, agreement_id bigint, owner_ssn string,"
    " lapsed_at timestamp_ntz, returned_at timestamp_ntz"
)


class MonthlyBatch(NamedTuple):
    """The changes received in one month, with a fingerprint to detect when the batch has changed."""

    month: str
    fingerprint: str
    rows: DataFrame


def list_monthly_batches(feed: DataFrame) -> list[MonthlyBatch]:
    """Split the feed into batches by calendar month received, oldest first, with one scan of two columns."""
    fingerprints_df = feed.groupBy(F.expr("string(trunc(received_at, 'month'))")).agg(
        F.expr(
            "concat_ws('/', count(*), sum(CAST(xxhash64(change_id) AS decimal(28))))"
        )
    )

    def filter_by_month(month: str | None) -> DataFrame:
        start = f"TIMESTAMP_NTZ '{month}'"
        in_month = (
            f"received_at >= {start} AND received_at < {start} + INTERVAL 1 MONTH"
        )
        return feed.where(in_month if month else "received_at IS NULL")

    batches = (
        MonthlyBatch(month or "undated", fingerprint, filter_by_month(month))
        for month, fingerprint in fingerprints_df.collect()
    )
    return sorted(batches, key=lambda batch: batch.month)


def latest_change_order() -> list[Column]:
    """Return the sort order that puts the latest change first, by event time rather than arrival time."""
    return [F.desc("changed_at"), F.desc("change_id")]


def last_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per agreement and owner, with the earliest ``feed_no`` that delivered it."""
    return first_per_key(
        changes, CLIENT_KEY, [*latest_change_order(), F.asc("feed_no")]
    )


def merge_changes(
    changes: DataFrame, zipincome: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the client keys to delete and the rows to upsert, with their change IDs. Expects one change per key."""
    cleaned_df = clean_values(changes)
    upserts_df = with_zip_income(cleaned_df.where(f"NOT {IS_DELETE}"), zipincome)
    return cleaned_df.select(*CLIENT_KEY), upserts_df.selectExpr(
        *CLIENT.names, "change_id AS last_change_id"
    )


def status_periods(changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 status history: one row per agreement, owner and continuous period in a status."""
    states_df = first_per_key(
        changes, [*CLIENT_KEY, "changed_at"], [F.desc("change_id")]
    ).selectExpr(
        *CLIENT_KEY,
        "changed_at",
        f"{IS_DELETE} AS deleted",
        f"if({IS_DELETE}, NULL, policy_status) AS policy_status",
    )
    return (
        sort_within_groups(states_df, CLIENT_KEY, ["changed_at"])
        .with_previous("before", "deleted", "policy_status")
        .where("NOT before <=> struct(deleted, policy_status)")
        .with_next("after", "changed_at")
        .rows()
        .where("NOT deleted")
        .selectExpr(
            *CLIENT_KEY,
            "policy_status",
            "changed_at AS valid_from",
            "after.changed_at AS valid_to",
        )
    )


def find_reinstatements(
    changes: DataFrame, within_days: int, is_new: str = "true"
) -> DataFrame:
    """Pair each lapse with every reinstatement of the same policy within ``within_days``.

    ``changes`` must be deduplicated. A pair is returned only if at least one of its changes satisfies the SQL
    predicate ``is_new``. The join key includes a time bucket, so a lapse is compared only with nearby
    reinstatements, and salting spreads a policy with many changes in one bucket across tasks.
    """

    def select_by_status(status: str, id_alias: str, time_alias: str) -> DataFrame:
        columns = (
            f"change_id AS {id_alias}",
            f"changed_at AS {time_alias}",
            f"{is_new} AS is_new",
        )
        return changes.where(f"policy_status = '{status}'").selectExpr(
            *CLIENT_KEY, *columns
        )

    def time_bucket(timestamp: str) -> str:
        return f"floor(unix_date(date({timestamp})) * {PERIODS_PER_WINDOW} / {within_days})"

    deadline = f"lapsed_at + INTERVAL {24 * within_days} HOURS"
    lapses_df = (
        select_by_status(LAPSED, "lapse_change_id", "lapsed_at")
        .selectExpr(
            "*",
            f"explode(sequence({time_bucket('lapsed_at')}, {time_bucket(deadline)})) AS period",
        )
        .selectExpr(
            "* EXCEPT (is_new)",
            "explode(if(is_new, array(true, false), array(true))) AS return_is_new",
        )
    )
    in_force_df = select_by_status(
        IN_FORCE, "return_change_id", "returned_at"
    ).selectExpr(
        "* EXCEPT (is_new)",
        f"{time_bucket('returned_at')} AS period",
        "is_new AS return_is_new",
    )
    pairs_df = salted_inner_join(
        lapses_df,
        in_force_df,
        [*CLIENT_KEY, "period", "return_is_new"],
        ("lapse_change_id", "return_change_id"),
    )
    return pairs_df.where(
        f"returned_at > lapsed_at AND returned_at <= {deadline}"
    ).select(*REINSTATEMENTS.names)
