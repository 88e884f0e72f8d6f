"""Build policy features from a product line's raw table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlift.functions.parsing import COLUMN_TYPES, parse_column
from coverlift.functions.premiums import resolved_premium
from coverlift.functions.text import sql_literal
from coverlift.lines import ProductLine
from coverlift.operators.frames import first_per_key, with_non_null_column
from coverlift.operators.riders import with_riders
from coverlift.operators.skew import (
    SkewedKeys,
    find_skewed_keys_per_join,
    salted_lookup_join,
)
from coverlift.sources.schemas import DATASET_SCHEMAS
from coverlift.sources.scratch import stored


def filter_recognised_products(raw: DataFrame, line: ProductLine) -> DataFrame:
    """Label the raw rows and keep those with a recognised product, deduplicating first if the line requires it."""
    if line.one_row_by:
        sort_columns = (
            parse_column(name) if name in COLUMN_TYPES else F.col(name)
            for name in line.one_row_by
        )
        raw = first_per_key(
            raw, ["agreement_id"], [column.asc_nulls_last() for column in sort_columns]
        )
    return with_non_null_column(raw, line.label_column, line.label())


def clean_policy_rows(
    raw: DataFrame, line: ProductLine, *passthrough: str
) -> DataFrame:
    """Return each recognised row's keys, label, amounts, flags, risk class and raw ``passthrough`` columns."""
    columns = {
        name: parse_column(name) for name in line.amounts if name in COLUMN_TYPES
    }
    if line.resolves_premium:
        columns[line.premium_column] = resolved_premium(line.floors_premium)
    columns |= {
        name: rule(F.col(source)) for name, (source, rule) in line.flags.items()
    }
    if line.third_party:
        is_first_party = F.col(line.label_column) != line.third_party
        columns = {
            name: F.when(is_first_party, column) for name, column in columns.items()
        }
    if line.risk:
        columns[line.risk_column] = line.risk.risk_class()
    df = filter_recognised_products(raw, line).withColumns(
        {"hldg_key": parse_column("hldg_key"), **columns}
    )
    return df.selectExpr(
        "agreement_id", "hldg_key", line.label_column, *columns, *passthrough
    )


def _counts_product_rows(line: ProductLine) -> bool:
    return line.counts_products and not line.one_row_by


def labelled_rows(raw: DataFrame, line: ProductLine) -> DataFrame:
    """Return `clean_policy_rows` plus the raw risk code, the shared input of a line's guards and features.

    With several consumers, the result is materialised in scratch storage, so the raw table is
    scanned, parsed and labelled once and each consumer reads only the columns it needs.
    """
    df = (
        clean_policy_rows(raw, line, line.risk.column)
        if line.risk
        else clean_policy_rows(raw, line)
    )
    return stored(df) if line.risk or line.riders or _counts_product_rows(line) else df


def _with_product_columns(
    df: DataFrame, line: ProductLine, skewed_keys: SkewedKeys
) -> DataFrame:
    """Pivot the product label into one column per product.

    When the columns count an agreement's rows, only the few multi-row agreements are joined
    back; for the rest, the count equals the row's own indicator.
    """
    product_exprs = {
        name: f"int({line.label_column} = {sql_literal(label)})"
        for name, label in line.product_columns.items()
    }
    if _counts_product_rows(line):
        totals = [
            F.expr(f"int(sum({expr})) AS {name}")
            for name, expr in product_exprs.items()
        ]
        multi_row_totals = (
            df.groupBy("agreement_id")
            .agg(F.expr("count(*) AS _rows"), *totals)
            .where("_rows > 1")
        )
        df = salted_lookup_join(
            df,
            multi_row_totals,
            ["agreement_id"],
            "left",
            line.size_column,
            skewed_keys,
        )
        product_exprs = {
            name: f"coalesce({name}, {expr})" for name, expr in product_exprs.items()
        }
    if line.counts_products:
        product_exprs = {
            name: f"if(agreement_id IS NULL, NULL, {expr})"
            for name, expr in product_exprs.items()
        }
    return df.withColumns({name: F.expr(expr) for name, expr in product_exprs.items()})


def build_feature_table(
    labelled: DataFrame, line: ProductLine, riders: DataFrame | None = None
) -> DataFrame:
    """Build the line's cleaned table from its `labelled_rows`. Lines with rider columns need the raw ``riders``."""
    skewed_holdings, skewed_agreements = {}, {}
    if line.riders or _counts_product_rows(line):
        keys_df = labelled.select("hldg_key", "agreement_id")
        skewed_holdings, skewed_agreements = find_skewed_keys_per_join(
            keys_df, [["hldg_key"], ["agreement_id"]]
        )
    df = _with_product_columns(labelled, line, skewed_agreements)
    if line.riders:
        df = with_riders(df, riders, [line], skewed_holdings)
    return df.selectExpr(*DATASET_SCHEMAS[line.dataset].names)


def unpivot_product_label(features: DataFrame, line: ProductLine) -> DataFrame:
    """Replace a cleaned table's product columns with the first listed label that is present.

    Rows whose label has no product column get an empty string, so the label is never null.
    """
    cases = (
        f"WHEN {name} >= 1 THEN {sql_literal(label)}"
        for name, label in line.product_columns.items()
    )
    first_label = F.expr(f"CASE {' '.join(cases)} ELSE '' END")
    return features.withColumn(line.label_column, first_label).drop(
        *line.product_columns
    )
