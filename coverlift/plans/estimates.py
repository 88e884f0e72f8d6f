"""Approximate aggregation jobs that trade a small, bounded error for a single pass and minimal shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlift.functions.parsing import parse_column
from coverlift.functions.text import slugify
from coverlift.lines import ALL_LINES, MAJOR_PRODUCTS
from coverlift.operators.frames import (
    union_by_name,
    create_summary_df,
    with_non_null_column,
)
from coverlift.sources.raw import Sources
from coverlift.sources.schemas import SOURCE_SCHEMAS
from coverlift.sources.tables import Workspace

# 2^14 registers per HyperLogLog sketch give a standard error of about 0.8%.
HLL_PRECISION_BITS = 14
# Number of intermediate tasks that merge per-partition sketches before the final merge.
MERGE_TASKS = 64

PERCENTILES = (1, 25, 50, 75, 99)
# The rank error of an estimate is at most the group size divided by this value.
QUANTILE_ACCURACY = 2000


def _profile_source(raw_df: DataFrame, source: str) -> DataFrame:
    # Hash values first, because HLL sketches do not support doubles and ignore empty strings.
    column_stats_sql = ", ".join(f"""struct(
            '{name}' AS column_name,
            count_if({name} IS NULL) AS null_rows,
            hll_sketch_agg(if({name} IS NULL, NULL, xxhash64({name})), {HLL_PRECISION_BITS}) AS sketch
        )""" for name in raw_df.columns)
    return (
        raw_df.withColumn("_part", F.spark_partition_id() % MERGE_TASKS)
        .groupBy("_part")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(f"array({column_stats_sql}) AS columns"),
        )
        .selectExpr(f"'{source}' AS source", "row_count", "inline(columns)")
    )


def approx_source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the row count, null count and approximate distinct count of each column in the ten sources."""
    sources = Sources(spark, source_dir)
    sources.check(SOURCE_SCHEMAS)
    # Seed every column with zero counts so that the columns of empty sources are still reported.
    seed_df = create_summary_df(
        spark,
        (
            (source, name, 0, 0)
            for source, schema in SOURCE_SCHEMAS.items()
            for name in schema.names
        ),
        "source string, column_name string, row_count bigint, null_rows bigint",
    )
    partials_df = union_by_name(
        [
            seed_df,
            *(_profile_source(sources[source], source) for source in SOURCE_SCHEMAS),
        ]
    )
    return partials_df.groupBy("source", "column_name").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("null_rows").alias("null_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
    )


def merge_reach_sketches(sketches_df: DataFrame) -> DataFrame:
    """Merge saved sketches into row and distinct-owner counts by line and year, with all totals."""
    return (
        sketches_df.cube("line", "issue_year")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("owners")).alias("owners_estimate"),
        )
        .fillna("all", ["line", "issue_year"])
    )


def approx_owner_reach(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct purchasing owners per product line and issue year, with totals.

    Saves an HLL sketch of the owners for each line and year. Sketches merge without double counting,
    so any other rollup can be derived from them without rescanning the policies.
    """
    purchases_df = (
        Sources(spark, source_dir)["demographics"]
        .withColumn("line", slugify("major_product"))
        .where((F.col("owner_ssn") != "") & F.col("line").isin(*MAJOR_PRODUCTS))
    )
    sketches_df = (
        with_non_null_column(
            purchases_df,
            "issue_year",
            F.year(parse_column("issue_date")).cast("string"),
        )
        .groupBy("line", "issue_year")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64("owner_ssn"), HLL_PRECISION_BITS).alias(
                "owners"
            ),
        )
    )
    return merge_reach_sketches(
        Workspace(spark, output_dir).save("reporting/owner_sketches", sketches_df)
    )


def approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate percentiles of policy size per product line and issue year.

    Policy size is the face amount for life insurance, the monthly benefit for disability, or the
    initial payment for an annuity.
    """
    sources = Sources(spark, source_dir)
    amounts_df = union_by_name(
        sources[line.name].select(
            F.lit(line.name).alias("line"),
            "issue_date",
            parse_column(line.size_column).alias("amount"),
        )
        for line in ALL_LINES
    )
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    stack_args = ", ".join(
        f"{percentile}, estimates[{i}]" for i, percentile in enumerate(PERCENTILES)
    )
    return (
        with_non_null_column(
            amounts_df, "issue_year", F.year(parse_column("issue_date"))
        )
        .groupBy("line", "issue_year")
        .agg(
            F.count("amount").alias("row_count"),
            F.percentile_approx("amount", probabilities, QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .where("row_count > 0")
        .selectExpr("*", f"stack({len(PERCENTILES)}, {stack_args}) AS (pct, estimate)")
        .select("line", "issue_year", "pct", "row_count", "estimate")
    )
