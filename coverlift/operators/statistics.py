"""Exact order statistics of table columns: box plots, drift and rank correlation.

All statistics are computed from counts of distinct values. Values are rounded to two decimals so
that floating-point error in summed amounts does not affect whether two owners are tied.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverlift.functions.text import position_in
from coverlift.operators.frames import union_by_name, create_summary_df
from coverlift.operators.ordering import distribution
from coverlift.operators.skew import salted_lookup_join, broadcast_join_if_small
from coverlift.sources.scratch import truncate_lineage

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_IQR_FACTOR = 1.5
DRIFT_BINS = 10
MIN_BIN_SHARE = 0.0001


def unpivot_features(
    df: DataFrame, features: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot features to long format, returning ``id_cols``, ``feature`` and the rounded ``value``."""
    stack_args = ", ".join(f"'{name}', round(double({name}), 2)" for name in features)
    return df.selectExpr(
        *id_cols, f"stack({len(features)}, {stack_args}) AS (feature, value)"
    )


def _quantile(probability: float) -> Column:
    """Return the linearly interpolated value at rank n * probability + 0.5 of a `distribution` of cents."""

    def rank_sql(count_sql: str) -> str:
        return f"least(greatest({count_sql} * {probability}D + 0.5D, 1), {count_sql})"

    lower = f"min(if(owners_through >= floor({rank_sql('owners_total')}), cents, NULL))"
    upper = f"min(if(owners_through >= ceil({rank_sql('owners_total')}), cents, NULL))"
    return F.expr(f"{lower} + ({upper} - {lower}) * ({rank_sql('sum(owners)')} % 1)")


def box_plot_stats(df: DataFrame, features: Sequence[str], group_col: str) -> DataFrame:
    """Compute each feature's count, quartiles, whiskers and outliers per non-null value of ``group_col``.

    The whiskers are the most extreme values within 1.5 * IQR of the quartiles. The arithmetic uses
    whole cents, where quartiles and fences are exactly representable in floating point, so a value
    that lies on a fence is never counted as an outlier.
    """
    group_keys = ["feature", group_col]
    values_df = unpivot_features(df, features, [group_col]).where("value IS NOT NULL")
    cents_df = values_df.withColumn("cents", F.expr("rint(value * 100)"))
    counts_df = distribution(cents_df, group_keys, "cents", {"owners": F.count("*")})
    quartile_cols = [
        _quantile(probability).alias(name) for name, probability in QUARTILES.items()
    ]
    quartiles_df = truncate_lineage(counts_df.groupBy(*group_keys).agg(*quartile_cols))

    fence_offset = f"{WHISKER_IQR_FACTOR}D * (q3 - q1)"
    within_fences = f"cents BETWEEN q1 - {fence_offset} AND q3 + {fence_offset}"
    agg_exprs = [
        "sum(owners) AS owners",
        *(f"max({name}) / 100 AS {name}" for name in QUARTILES),
        f"min(if({within_fences}, cents, NULL)) / 100 AS lower_whisker",
        f"max(if({within_fences}, cents, NULL)) / 100 AS upper_whisker",
        f"sum(if({within_fences}, 0, owners)) AS outliers",
    ]
    return (
        broadcast_join_if_small(counts_df, quartiles_df, group_keys, "inner", "cents")
        .groupBy(*group_keys)
        .agg(*map(F.expr, agg_exprs))
    )


def population_stability_index(
    base_df: DataFrame, current_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute each feature's population stability index over the deciles of ``base_df`` and a null bin."""
    base_values_df = unpivot_features(base_df, features)
    counts_df = distribution(
        base_values_df.where("value IS NOT NULL"),
        ["feature"],
        "value",
        {"n": F.count("*")},
    )
    deciles_sql = ", ".join(
        f"min(if(n_through * {DRIFT_BINS} >= n_total * {k}, value, NULL))"
        for k in range(1, DRIFT_BINS)
    )
    bin_edges_df = counts_df.groupBy("feature").agg(
        F.expr(f"array_distinct(array({deciles_sql})) AS cuts")
    )

    values_df = union_by_name(
        [
            base_values_df.withColumn("is_base", F.lit(True)),
            unpivot_features(current_df, features).withColumn("is_base", F.lit(False)),
        ]
    )
    bin_index_sql = "if(value IS NULL, NULL, coalesce(array_size(filter(cuts, cut -> cut < value)), 0))"
    # Safe to broadcast: the bin edges have one row per feature, and a feature has at most eleven bins.
    bin_counts_df = (
        values_df.join(F.broadcast(bin_edges_df), "feature", "left")
        .groupBy("feature", F.expr(bin_index_sql).alias("bin"))
        .agg(
            F.expr("count_if(is_base) AS in_base"),
            F.expr("count_if(NOT is_base) AS in_current"),
        )
    )

    def bin_share(count_col: str) -> Column:
        total = F.sum(count_col).over(Window.partitionBy("feature"))
        return F.when(
            total > 0, F.greatest(F.col(count_col) / total, F.lit(MIN_BIN_SHARE))
        )

    psi_df = (
        bin_counts_df.select(
            "feature",
            bin_share("in_base").alias("b"),
            bin_share("in_current").alias("c"),
        )
        .groupBy("feature")
        .agg(F.expr("int(count(*)) AS bins"), F.expr("sum((c - b) * ln(c / b)) AS psi"))
    )
    feature_names_df = create_summary_df(
        base_df.sparkSession, zip(features), "feature string"
    )
    return feature_names_df.join(psi_df, "feature", "left").fillna({"bins": 0})


def rank_correlations(
    df: DataFrame, features: Sequence[str], key_col: str
) -> DataFrame:
    """Compute the Spearman correlation of each feature pair over the rows where both are non-null.

    A value's rank depends on the paired feature, whose nulls determine which rows are included. Each
    distinct value is therefore counted once per paired feature, and a single sort yields all its ranks.
    The ranks are joined back to the rows and collected by the unique ``key_col``, with at most one entry
    per feature. Feature pairs are only expanded in the final aggregation and are never shuffled.
    """
    features = sorted(features)
    non_null_flags_sql = (
        f"array({', '.join(f'{name} IS NOT NULL' for name in features)}) AS present"
    )
    values_df = unpivot_features(df, features, [key_col, non_null_flags_sql]).where(
        "value IS NOT NULL"
    )

    feature_indices = range(len(features))
    count_aggs = {f"n{i}": F.expr(f"count_if(present[{i}])") for i in feature_indices}
    # Centre the average rank of tied rows on the overall mean rank, and double it to get an integer.
    centred_ranks_sql = ", ".join(
        f"double(2 * n{i}_through - n{i} - n{i}_total)" for i in feature_indices
    )
    ranks_df = distribution(values_df, ["feature"], "value", count_aggs).selectExpr(
        "feature", "value", f"array({centred_ranks_sql}) AS ranks"
    )
    rank_entry = F.struct(
        (position_in(features, F.col("feature")) - 1).alias("place"), "ranks"
    )
    pearson_sql = "try_divide(sum(x * y), sqrt(sum(x * x) * sum(y * y)))"
    correlations_df = (
        salted_lookup_join(
            values_df.drop("present"), ranks_df, ["feature", "value"], "inner", key_col
        )
        .groupBy(key_col)
        .agg(F.sort_array(F.collect_list(rank_entry)).alias("entries"))
        .selectExpr("entries", "posexplode(entries) AS (before, one)")
        .selectExpr(
            "one", f"explode(slice(entries, before + 2, {len(features)})) AS other"
        )
        .selectExpr(
            "one.place AS a",
            "other.place AS b",
            "one.ranks[b] AS x",
            "other.ranks[a] AS y",
        )
        .groupBy("a", "b")
        .agg(F.expr("count(*) AS owners"), F.expr(f"{pearson_sql} AS r"))
    )
    feature_pairs_df = create_summary_df(
        df.sparkSession,
        ((a, b, features[a], features[b]) for a, b in combinations(feature_indices, 2)),
        "a int, b int, feature_a string, feature_b string",
    )
    return feature_pairs_df.join(correlations_df, ["a", "b"], "left").selectExpr(
        "feature_a",
        "feature_b",
        "coalesce(owners, 0) AS owners",
        "if(abs(r) > 1, sign(r), r) AS correlation",
    )
