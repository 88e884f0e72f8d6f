"""Exact ranking metrics for a score against the 0/1 ``target``, computed without binning or sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlift.operators.frames import with_non_null_column
from coverlift.operators.ordering import distribution, with_global_rank
from coverlift.sources.scratch import truncate_lineage


def _class_counts(df: DataFrame, group_cols: Sequence[str], score: str) -> DataFrame:
    count_exprs = {
        "buyers": F.expr("count_if(target = 1)"),
        "others": F.expr("count_if(target = 0)"),
    }
    return distribution(
        df.where(f"{score} IS NOT NULL"), group_cols, score, count_exprs
    )


def compute_auc_by_group(
    df: DataFrame, group_cols: Sequence[str], score: str = "score"
) -> DataFrame:
    """Return ``buyers``, ``non_buyers`` and ``auc`` per group. The AUC is null if either class is missing.

    The ROC AUC is the fraction of (buyer, non-buyer) pairs in which the buyer scores higher, with
    ties counting as half. Pair counts use the decimal type to avoid overflow and rounding errors.
    """
    twice_concordant_sql = "sum(cast(buyers AS decimal(18)) * cast(2 * others_through - others AS decimal(18)))"
    return (
        _class_counts(df, group_cols, score)
        .groupBy(*group_cols)
        .agg(
            F.expr("coalesce(sum(buyers), 0) AS buyers"),
            F.expr("coalesce(sum(others), 0) AS non_buyers"),
            F.expr(
                f"try_divide(double({twice_concordant_sql}), 2D * sum(buyers) * sum(others)) AS auc"
            ),
        )
    )


def auc(df: DataFrame, score: str = "score") -> float | None:
    """Return the ROC AUC over all rows, or None if either class is missing."""
    # Make the score non-null so that the null filter does not evaluate the model a second time.
    return (
        compute_auc_by_group(with_non_null_column(df, score, F.col(score)), [], score)
        .first()
        .auc
    )


def compute_roc_curve(df: DataFrame, score: str = "score") -> DataFrame:
    """Return the confusion matrix, TPR and FPR using each distinct score as the classification threshold."""
    return _class_counts(df, [], score).selectExpr(
        f"double({score}) AS threshold",
        "buyers_total - buyers_through + buyers AS tp",
        "others_total - others_through + others AS fp",
        "buyers_total - tp AS fn",
        "others_total - fp AS tn",
        "try_divide(tp, buyers_total) AS tpr",
        "try_divide(fp, others_total) AS fpr",
    )


def rank_by_score(scored_df: DataFrame) -> DataFrame:
    """Add the rank by descending score (``place``) and the row count (``all_owners``), breaking ties by owner key."""
    # Checkpoint so that computing the slice boundaries does not evaluate the model a second time.
    keyed_df = truncate_lineage(scored_df).withColumn("_descending", -F.col("score"))
    return with_global_rank(
        keyed_df, ["_descending", "owner_ssn"], "place", "all_owners"
    ).drop("_descending")


def compute_lift_table(scored_df: DataFrame) -> DataFrame:
    """Return buyer counts, lift and cumulative gains per score decile, with decile 1 scoring highest."""
    agg_exprs = [
        "count(*) AS owners",
        "sum(target) AS buyers",
        # Clamp to the decile's score range so that rounding errors cannot make the mean rise across tied scores.
        "least(greatest(avg(score), min(score)), max(score)) AS mean_score",
        "avg(target) AS buyer_rate",
    ]
    decile = F.expr("int(10 * (place - 1) DIV all_owners) + 1").alias("decile")
    by_decile = rank_by_score(scored_df.select("owner_ssn", "target", "score")).groupBy(
        decile
    )
    return by_decile.agg(*map(F.expr, agg_exprs)).selectExpr(
        "*",
        "try_divide(buyer_rate, sum(buyers) OVER () / sum(owners) OVER ()) AS lift",
        "try_divide(sum(buyers) OVER (ORDER BY decile), sum(buyers) OVER ()) AS captured",
    )
