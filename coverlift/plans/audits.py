"""Jobs that audit the raw extracts for data quality issues that parsing and joins would mask."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlift.functions.parsing import COLUMN_TYPES, parse_column, parse_raw_columns
from coverlift.functions.text import empty_to_null
from coverlift.lines import ALL_LINES, major_product_line
from coverlift.operators.clients import clean_zip_income
from coverlift.operators.frames import union_by_name
from coverlift.plans.inputs import policy_keys
from coverlift.sources.raw import Sources
from coverlift.sources.schemas import SOURCE_SCHEMAS


def _count_parse_results(raw_df: DataFrame, source_name: str) -> DataFrame:
    count_aggs = [F.expr("count(*) AS all_rows")]
    stack_rows = []
    for name in (name for name in raw_df.columns if name in COLUMN_TYPES):
        count_aggs += [
            F.expr(f"count({name}) AS {name}_given"),
            F.count(parse_column(name)).alias(name),
        ]
        stack_rows.append(
            f"'{name}', '{COLUMN_TYPES[name]}', all_rows - {name}_given, {name}_given - {name}, {name}"
        )
    return raw_df.agg(*count_aggs).selectExpr(
        f"'{source_name}' AS source",
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (column_name, kind, null_rows, bad_rows, good_rows)",
    )


def parse_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the null, unparseable and valid values in every date, amount and key column.

    Cleaning silently converts unparseable values to null; this audit quantifies that data loss.
    """
    sources = Sources(spark, source_dir)
    audited_sources = [
        name
        for name, schema in SOURCE_SCHEMAS.items()
        if COLUMN_TYPES.keys() & schema.names
    ]
    sources.check(audited_sources)
    return union_by_name(
        _count_parse_results(sources[name], name) for name in audited_sources
    )


def _compare_keys(link_name: str, left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Compare two single-column DataFrames as sets, grouping instead of joining to deduplicate early."""
    all_keys_df = union_by_name(
        keys_df.toDF("key").withColumn("is_left", F.lit(keys_df is left_df))
        for keys_df in (left_df, right_df)
    )
    return (
        all_keys_df.where("key IS NOT NULL")
        .groupBy("key")
        .agg(
            F.expr("bool_or(is_left) AS on_left"),
            F.expr("bool_or(NOT is_left) AS on_right"),
        )
        .selectExpr(
            f"'{link_name}' AS link",
            "count_if(on_left AND on_right) AS matched",
            "count_if(NOT on_right) AS left_only",
            "count_if(NOT on_left) AS right_only",
        )
    )


def link_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the matched, left-only and right-only distinct keys for each join between sources.

    The audited joins are clients to policies (``agreement``), policies to riders (``holding``), owners
    to financial planning (``planning``) and addresses to incomes (``zip``).
    """
    sources = Sources(spark, source_dir)
    sources.check(SOURCE_SCHEMAS)
    clients_df = sources["demographics"]
    policies_df = policy_keys(sources)
    join_keys_by_link = {
        "agreement": (
            clients_df.select("agreement_id"),
            policies_df.select("agreement_id"),
        ),
        "holding": (
            policies_df.select("hldg_key"),
            sources["riders"].select(parse_column("hldg_key")),
        ),
        "planning": (
            clients_df.select(empty_to_null("owner_ssn")),
            sources["fp_client"].select(empty_to_null("hashed_gov_id")),
        ),
        "zip": (
            clients_df.select(empty_to_null("owner_zip")),
            clean_zip_income(sources["zipincome"]).select("owner_zip"),
        ),
    }
    return union_by_name(
        _compare_keys(link_name, *key_dfs)
        for link_name, key_dfs in join_keys_by_link.items()
    )


def duplicate_agreements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find agreements with multiple rows in the product tables, which inflate their owners' totals."""
    sources = Sources(spark, source_dir)
    line_names = sorted(line.name for line in ALL_LINES)
    line_tables_sql = ", ".join(
        f"if(bool_or(line = '{name}'), '{name}', NULL)" for name in line_names
    )
    duplicates_df = (
        policy_keys(sources)
        .where("agreement_id IS NOT NULL")
        .groupBy("agreement_id")
        .agg(
            F.count("*").alias("row_count"),
            F.expr(f"concat_ws(',', {line_tables_sql}) AS line_tables"),
            F.count_distinct("hldg_key").alias("holdings"),
        )
        .where("row_count > 1")
    )
    owner_counts_df = (
        sources["demographics"]
        .where("owner_ssn != ''")
        .groupBy("agreement_id")
        .agg(F.count_distinct("owner_ssn").alias("owners"))
    )
    return duplicates_df.join(owner_counts_df, "agreement_id", "left").fillna(
        {"owners": 0}
    )


def line_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count agreements booked under one line in demographics but found only in other lines' tables.

    Eligibility and labels use ``booked_line``, while features use the ``found_in`` table. A misclassified
    disability policy therefore makes its holder a prospect for a product they already own.
    """
    sources = Sources(spark, source_dir)
    line_flags_df = (
        policy_keys(sources)
        .groupBy("agreement_id")
        .agg(
            *(
                F.expr(f"bool_or(line = '{line.name}') AS {line.name}")
                for line in ALL_LINES
            )
        )
    )
    # Unlisted products map to a single value, so each agreement has at most seven distinct rows to join.
    booked_lines_df = sources["demographics"].select(
        "agreement_id", major_product_line().alias("booked_line")
    )
    match_condition = " OR ".join(
        f"booked_line = '{line.major_product}' AND {line.name}" for line in ALL_LINES
    )
    stack_args = ", ".join(f"'{line.name}', {line.name}" for line in ALL_LINES)
    return (
        booked_lines_df.distinct()
        .join(line_flags_df, "agreement_id")
        .where(f"NOT ({match_condition})")
        .selectExpr(
            "booked_line",
            f"stack({len(ALL_LINES)}, {stack_args}) AS (found_in, is_found)",
        )
        .where("is_found")
        .groupBy("booked_line", "found_in")
        .agg(F.count("*").alias("agreements"))
    )


def owner_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find owners with conflicting birth dates, genders or postal codes.

    For these owners, the profile in the model table depends on which source row is selected.
    """
    demographics_df = parse_raw_columns(
        Sources(spark, source_dir)["demographics"]
    ).where("owner_ssn != ''")
    # Use one row per owner and distinct attribute value to spread an owner's many postal codes across tasks.
    attribute_values_df = demographics_df.selectExpr(
        "owner_ssn",
        """stack(3,
            owner_dob, NULL, NULL,
            NULL, nullif(owner_gender, ''), NULL,
            NULL, NULL, nullif(owner_zip, '')
        ) AS (born, gender, zip)""",
    ).distinct()
    return (
        attribute_values_df.groupBy("owner_ssn")
        .agg(
            F.count("born").alias("birth_dates"),
            F.count("gender").alias("genders"),
            F.count("zip").alias("zips"),
            F.datediff(F.max("born"), F.min("born")).alias("birth_spread_days"),
        )
        .where("greatest(birth_dates, genders, zips) > 1")
    )
