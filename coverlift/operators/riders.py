"""Features and metrics for riders, the add-ons attached to a holding."""

from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlift.functions.parsing import parse_column, parse_raw_columns
from coverlift.functions.text import sql_literal
from coverlift.lines import ProductLine
from coverlift.operators.frames import union_by_name, with_non_null_column
from coverlift.operators.skew import (
    SkewedKeys,
    find_skewed_keys,
    salted_lookup_join,
    broadcast_join_if_small,
)
from coverlift.sources.scratch import truncate_lineage


def filter_valid_riders(riders: DataFrame) -> DataFrame:
    """Keep the raw rider rows with a parseable holding key and a non-null code."""
    return with_non_null_column(
        riders.where("prod_cd IS NOT NULL"), "hldg_key", parse_column("hldg_key")
    )


def distinct_riders(riders: DataFrame) -> DataFrame:
    """Return each holding's distinct codes, compared case-sensitively."""
    return filter_valid_riders(riders).distinct()


def rider_codes(riders: DataFrame) -> DataFrame:
    """Return each holding's distinct lowercased codes."""
    return (
        filter_valid_riders(riders)
        .selectExpr("hldg_key", "lower(prod_cd) AS code")
        .distinct()
    )


def find_skewed_holdings(raw_tables: Iterable[DataFrame]) -> SkewedKeys:
    """Find the skewed holding keys, reading only the key column."""
    keys_df = union_by_name(raw.selectExpr("hldg_key") for raw in raw_tables)
    return find_skewed_keys(parse_raw_columns(keys_df), ["hldg_key"])


def _count_spellings_expr(code: str, ignore_case: bool) -> str:
    """Build a SQL aggregate that counts the distinct case variants of the code.

    Each variant is one bit of a mask, which avoids a separate shuffle to deduplicate rows.
    Codes with more variants than the mask has bits fall back to ``collect_set``.
    """
    if not ignore_case:
        return f"max(int(prod_cd = {sql_literal(code)}))"
    if 2 ** sum(map(str.isalpha, code)) > 64:
        return (
            f"size(collect_set(if(code = {sql_literal(code.lower())}, prod_cd, NULL)))"
        )
    case_variants = sorted(
        map("".join, product(*({letter.upper(), letter.lower()} for letter in code)))
    )
    bit_index = f"int(array_position(array({', '.join(map(sql_literal, case_variants))}), prod_cd)) - 1"
    return f"bit_count(bit_or(if(code = {sql_literal(code.lower())}, shiftleft(1L, {bit_index}), 0)))"


def rider_counts(riders: DataFrame, lines: Sequence[ProductLine]) -> DataFrame:
    """Return one row per holding with the rider columns of the given lines.

    A line's columns are null rather than 0 when the holding has no rider records relevant to that line.
    """
    count_exprs, predicates = [], []
    for line in lines:
        code_list = ", ".join(map(sql_literal, line.riders.values()))
        is_relevant = "true" if line.loose_riders else f"prod_cd IN ({code_list})"
        predicates.append(is_relevant)
        count_exprs += [
            f"if(bool_or({is_relevant}), {_count_spellings_expr(code, line.loose_riders)}, NULL) AS {name}"
            for name, code in line.riders.items()
        ]
    valid_riders = filter_valid_riders(
        riders.where(" OR ".join(predicates))
    ).withColumn("code", F.lower("prod_cd"))
    return valid_riders.groupBy("hldg_key").agg(*map(F.expr, count_exprs))


def _rider_join_condition(line: ProductLine) -> str:
    conditions = [f"{line.label_column} IS NOT NULL"]
    if line.third_party:
        conditions.append(f"{line.label_column} != {sql_literal(line.third_party)}")
    if line.riders_per_agreement:
        conditions.append("agreement_id IS NOT NULL")
    return " AND ".join(conditions)


def with_riders(
    policies: DataFrame,
    riders: DataFrame,
    lines: Sequence[ProductLine],
    skewed_keys: SkewedKeys,
) -> DataFrame:
    """Add each line's rider columns to that line's rows in the unioned ``policies``.

    The raw riders are read, shuffled and joined once, regardless of the number of lines.
    """
    counts = rider_counts(riders, lines)
    joined = salted_lookup_join(
        policies, counts, ["hldg_key"], "left", "agreement_id", skewed_keys
    )
    return joined.withColumns(
        {
            name: F.expr(f"if({_rider_join_condition(line)}, {name}, NULL)")
            for line in lines
            for name in line.riders
        }
    )


def attach_rates(policies: DataFrame, riders: DataFrame) -> DataFrame:
    """Return the count and share of holdings with each rider code, per policy ``line``."""
    holdings = (
        policies.where("hldg_key IS NOT NULL").select("hldg_key", "line").distinct()
    )
    holdings = truncate_lineage(holdings)
    skewed_keys = find_skewed_holdings([riders])
    attached = salted_lookup_join(
        rider_codes(riders), holdings, ["hldg_key"], "inner", "code", skewed_keys
    )
    counts = attached.groupBy("line", "code").agg(F.count("*").alias("holdings"))
    rates = broadcast_join_if_small(
        counts, holdings.groupBy("line").count(), ["line"], "inner", "code"
    )
    return rates.selectExpr(
        "line", "code", "holdings", "holdings / count AS attach_rate"
    )


def frequent_bundles(riders: DataFrame, one_in: int) -> DataFrame:
    """Mine itemsets of two or more codes found in at least two holdings, with support of at least 1 / ``one_in``.

    Infrequent codes cannot be in a frequent itemset and are pruned before baskets are collected, so
    a holding with many rare codes does not produce an oversized basket.
    """
    codes = truncate_lineage(rider_codes(riders.where("prod_cd != ''")))
    total_baskets = codes.select("hldg_key").distinct().count()
    min_count = max(2, -(-total_baskets // one_in))

    frequent_codes = (
        codes.groupBy("code").count().where(f"count >= {min_count}").select("code")
    )
    baskets = truncate_lineage(
        broadcast_join_if_small(
            codes, frequent_codes, ["code"], "left_semi", "hldg_key"
        )
        .groupBy("hldg_key")
        .agg(F.collect_list("code").alias("items"))
        .where("size(items) >= 2")
        .select("items")
    )
    # FPGrowth rounds minSupport * basket count up, so subtracting 0.5 gives exactly min_count.
    min_support = min(1.0, (min_count - 0.5) / max(baskets.count(), 1))
    itemsets = FPGrowth(minSupport=min_support).fit(baskets).freqItemsets
    return itemsets.where(f"size(items) >= 2 AND freq >= {min_count}").selectExpr(
        "array_join(array_sort(items), '|') AS bundle",
        "size(items) AS rider_count",
        "freq AS holdings",
        f"try_divide(freq, {total_baskets}) AS support",
    )
