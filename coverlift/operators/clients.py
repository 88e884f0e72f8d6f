"""Clean and deduplicate raw demographics into the client table: one row per agreement and owner."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlift.functions.dates import day, years_between
from coverlift.functions.parsing import parse_raw_columns
from coverlift.functions.text import to_flag, empty_to_null, pad_zip
from coverlift.operators.frames import first_per_key
from coverlift.operators.skew import broadcast_join_if_small
from coverlift.sources.schemas import CLIENT

CLIENT_KEY = ("agreement_id", "owner_ssn")

# Sentinel end date for in-force policies, whose recorded end date is missing or stale.
OPEN_END_DATE = date(2222, 1, 1)

TEXT_COLUMNS = (
    "major_product",
    "policy_status",
    "status_rsn",
    "owner_gender",
    "owner_ssn",
    "owner_zip",
)
# Sort columns, in priority order, that determine which row of a key survives deduplication.
DEDUP_ORDER = (
    "self_insured",
    "major_product",
    "policy_status",
    "status_rsn",
    "term_date",
    "issue_date",
    "owner_id",
    "owner_dob",
    "owner_gender",
    "owner_zip",
    "age_diff",
)


def clean_values(demographics: DataFrame) -> DataFrame:
    """Apply row-level cleaning; columns outside the demographics schema pass through unchanged."""
    age_diff = years_between(
        F.col("owner_dob"), F.col("insured_dob"), 1, days_per_year=365.25
    )
    is_in_force = F.col("policy_status") == "IF"
    cleaned_columns = {
        **{name: empty_to_null(name) for name in TEXT_COLUMNS},
        "term_date": F.when(is_in_force, day(OPEN_END_DATE)).otherwise(
            F.col("term_date")
        ),
        "self_insured": to_flag(F.col("owner_id") == F.col("insured_id")),
        "age_diff": F.coalesce(age_diff, F.lit(0.0)),
    }
    return (
        parse_raw_columns(demographics)
        .withColumns(cleaned_columns)
        .drop("begin_dt", "insured_id", "insured_dob")
    )


def preference(columns: Sequence[str] = DEDUP_ORDER) -> list[Column]:
    """Return a deterministic sort order for deduplication: self-insured rows first, then ascending values."""
    return [
        F.desc(name) if name == "self_insured" else F.asc_nulls_last(name)
        for name in columns
    ]


def required_dedup_columns(columns: Collection[str]) -> tuple[str, ...]:
    """Return the shortest `DEDUP_ORDER` prefix covering ``columns``; later tie-breakers cannot affect them."""
    return DEDUP_ORDER[: max(map(DEDUP_ORDER.index, columns)) + 1]


def preferred_rows(
    demographics: DataFrame,
    columns: Collection[str] = DEDUP_ORDER,
    by_agreement: bool = False,
) -> DataFrame:
    """Clean and deduplicate to one row per agreement and owner, returning the key and ``columns``.

    ``by_agreement`` partitions by agreement only, so a later join on that key avoids shuffling and
    sorting this table, which is the largest. Use it only when the input is not skewed by agreement.
    """
    sort_columns = required_dedup_columns(columns)
    df = clean_values(demographics).selectExpr(*CLIENT_KEY, *sort_columns)
    if by_agreement:
        df = df.repartition("agreement_id")
    return first_per_key(df, CLIENT_KEY, preference(sort_columns)).selectExpr(
        *CLIENT_KEY, *columns
    )


def clean_zip_income(zipincome: DataFrame) -> DataFrame:
    """Return median income by postal code, with codes padded to match client addresses."""
    return zipincome.select(
        pad_zip(F.col("zip")).alias("owner_zip"),
        F.col("median_income").alias("zip_income"),
    )


def with_zip_income(df: DataFrame, zipincome: DataFrame) -> DataFrame:
    """Add the median income of the owner's postal code."""
    return broadcast_join_if_small(
        df, clean_zip_income(zipincome), ["owner_zip"], "left", "agreement_id"
    )


def build_client_table(demographics: DataFrame, zipincome: DataFrame) -> DataFrame:
    """Build the cleaned, deduplicated client table."""
    return with_zip_income(preferred_rows(demographics), zipincome).selectExpr(
        *CLIENT.names
    )
