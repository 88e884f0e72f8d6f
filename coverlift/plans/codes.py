"""Jobs that report how the cleaning rules map the codes and amounts in the source data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlift.functions.premiums import premium_source, resolved_premium
from coverlift.functions.products import is_single_premium
from coverlift.functions.text import position_in
from coverlift.lines import (
    ALL_LINES,
    DISABILITY,
    FIXED_ANNUITY,
    LIFE_LINES,
    TERM_LIFE,
    WHOLE_LIFE,
    ProductLine,
)
from coverlift.operators import guards
from coverlift.operators.frames import union_by_name
from coverlift.operators.policies import filter_recognised_products, clean_policy_rows
from coverlift.sources.raw import Sources
from coverlift.sources.scratch import truncate_lineage


def resolve_premiums(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve the premium of each life policy row, and report which of the four sources supplied it.

    The order of precedence is the stated premium (unless it is 0), the premium history, then the
    administration system that was in use when the policy was issued.
    """
    sources = Sources(spark, source_dir)
    return union_by_name(
        sources[line.name].select(
            F.lit(line.name).alias("line"),
            "agreement_id",
            resolved_premium(line.floors_premium).alias("resolved_premium"),
            premium_source().alias("source"),
        )
        for line in LIFE_LINES
    )


def term_code_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """List each distinct term product code with its parsed term length and row count."""
    code_counts_df = Sources(spark, source_dir)["term"].groupBy("prod_typ_cde").count()
    return code_counts_df.select(
        "prod_typ_cde",
        TERM_LIFE.label().alias("label"),
        F.col("count").alias("row_count"),
    )


def product_label_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """List each line's distinct product texts with their label and whether it has a feature column.

    A policy whose label has no column contributes to its owner's amounts but not to the product
    features. This report surfaces newly launched products that the model does not yet cover.
    """
    sources = Sources(spark, source_dir)
    sources.check(line.name for line in ALL_LINES)
    return union_by_name(
        sources[line.name]
        .groupBy(line.product_column)
        .count()
        .select(
            F.lit(line.name).alias("line"),
            F.col(line.product_column).alias("product_text"),
            line.label().alias("label"),
            position_in(line.labels, line.label()).isNotNull().alias("has_column"),
            F.col("count").alias("row_count"),
        )
        for line in ALL_LINES
    )


def payment_mode_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """List each distinct variable annuity payment mode and whether it is classified as single premium.

    The field is free text with no data quality check, so a new spelling would silently count as billed.
    """
    mode_counts_df = Sources(spark, source_dir)["va"].groupBy("payment_mode").count()
    single_premium_col = is_single_premium(F.col("payment_mode")).alias(
        "single_premium"
    )
    return mode_counts_df.select(
        "payment_mode", single_premium_col, F.col("count").alias("row_count")
    )


def _check_and_get_risk_codes(
    sources: Sources, line: ProductLine, strict: bool
) -> DataFrame:
    code_counts_df = guards.count_risk_codes(
        filter_recognised_products(sources[line.name], line), line
    )
    if strict:
        guards.report_check_results(
            [guards.check_risk_codes(code_counts_df, line)], strict
        )
    return code_counts_df


def risk_class_map(
    spark: SparkSession, source_dir: str, strict: bool = False
) -> DataFrame:
    """Map each underwriting code on recognised life products to its risk class, or flag it as unknown.

    In strict mode an unknown code raises a `DataQualityError` that names the line.
    """
    sources = Sources(spark, source_dir)
    return union_by_name(
        _check_and_get_risk_codes(sources, line, strict).selectExpr(
            f"'{line.name}' AS line",
            "code AS risk",
            "risk_class",
            "is_bad AS is_unknown",
            "row_count",
        )
        for line in LIFE_LINES
    )


def occupation_class_check(
    spark: SparkSession, source_dir: str, strict: bool = False
) -> DataFrame:
    """Map each occupation class on recognised disability products to its risk class, or flag it as malformed.

    In strict mode a malformed class raises `DataQualityError`.
    """
    code_counts_df = _check_and_get_risk_codes(
        Sources(spark, source_dir), DISABILITY, strict
    )
    return code_counts_df.toDF(
        "occupation_class", "di_risk", "is_malformed", "row_count"
    )


def ltc_variant_check(
    spark: SparkSession, source_dir: str, strict: bool = False
) -> DataFrame:
    """List the long-term-care rider codes on whole-life policies, and check that there is only one.

    The model table excludes holders of one such code and would miss a new variant. In strict mode a
    second code raises `DataQualityError`.
    """
    sources = Sources(spark, source_dir)
    code_counts_df = truncate_lineage(
        guards.count_long_term_care_codes(
            clean_policy_rows(sources["perm"], WHOLE_LIFE), sources["riders"]
        )
    )
    check_result = guards.check_long_term_care(code_counts_df)
    guards.report_check_results([check_result], strict)
    return code_counts_df.withColumn("passed", F.lit(check_result.passed))


def unmapped_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the product names and codes that cleaning drops, with the affected row and agreement counts."""
    sources = Sources(spark, source_dir)
    unmapped_df = union_by_name(
        sources[line.name]
        .where(line.label().isNull())
        .selectExpr(
            f"'{line.name}' AS line",
            f"{line.product_column} AS product_text",
            "agreement_id",
        )
        for line in (*LIFE_LINES, DISABILITY, FIXED_ANNUITY)
    )
    return unmapped_df.groupBy("line", "product_text").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("agreement_id").alias("agreements"),
    )
