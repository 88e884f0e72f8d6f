"""Single-pass Poisson bootstrap of the ROC AUC for multiple score columns.

Each row gets a Poisson weight per resample, derived from a hash of its owner key, so resamples are
never materialised. Rows are sorted by score twice, breaking ties with positives last and then first;
averaging the two concordant pair counts gives ties half credit. The sorted rows can be sliced at any
point, and each slice emits only three partial sums per resample.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlift.operators.ordering import SLICE_COLUMN, sort_within_groups
from coverlift.session import in_tasks

MAX_WEIGHTS_PER_BATCH = 1 << 20
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])


def resample_weights(row_hashes: np.ndarray, num_resamples: int) -> np.ndarray:
    """Return each row's Poisson weight per resample from its 64-bit hash. Column 0 is the original sample."""
    salts = pd.util.hash_array(np.arange(num_resamples + 1, dtype=np.uint64))
    hashes = pd.util.hash_array((row_hashes.view(np.uint64)[:, None] + salts).ravel())
    weights = (
        np.searchsorted(_POISSON_CDF, hashes / 2.0**64)
        .reshape(len(row_hashes), -1)
        .astype(float)
    )
    weights[:, 0] = 1
    return weights


def _compute_slice_sums(
    batches: Iterator[pd.DataFrame], num_resamples: int
) -> Iterator[pd.DataFrame]:
    sums = {}
    for batch in batches:
        for key, slice_pdf in batch.groupby(
            ["measure", "buyers_last", SLICE_COLUMN], sort=False
        ):
            pos, neg, wins = sums.setdefault(key, np.zeros((3, num_resamples + 1)))
            chunk_size = max(MAX_WEIGHTS_PER_BATCH // (num_resamples + 1), 1)
            for chunk in (
                slice_pdf[start : start + chunk_size]
                for start in range(0, len(slice_pdf), chunk_size)
            ):
                weights = resample_weights(chunk["draw"].to_numpy(), num_resamples)
                pos_weights = weights * chunk["target"].to_numpy()[:, None]
                cumulative_neg = neg + np.cumsum(weights - pos_weights, axis=0)
                wins += (pos_weights * cumulative_neg).sum(axis=0)
                pos += pos_weights.sum(axis=0)
                neg[:] = cumulative_neg[-1]
    for (measure, buyers_last, slice_id), (pos, neg, wins) in sums.items():
        key = {"measure": measure, "buyers_last": buyers_last, "slice": slice_id}
        yield pd.DataFrame(
            key
            | {
                "resample": range(num_resamples + 1),
                "buyers": pos,
                "others": neg,
                "wins": wins,
            }
        )


def compute_bootstrap_aucs(
    df: DataFrame, score_cols: Sequence[str], num_resamples: int, seed: int
) -> DataFrame:
    """Return one row per ``resample`` containing both classes, with an AUC column for each of ``score_cols``.

    Resample 0 is the original sample. All scores are evaluated on the same resamples.
    """
    stack_args = ", ".join(f"'{name}', {name}" for name in score_cols)
    stacked_df = df.selectExpr(
        "target",
        f"xxhash64({seed}, owner_ssn) AS draw",
        f"stack({len(score_cols)}, {stack_args}) AS (measure, score)",
    )
    exploded_df = stacked_df.selectExpr(
        "*", "explode(array(true, false)) AS buyers_last"
    )
    exploded_df = exploded_df.withColumn(
        "tie", F.expr("if(buyers_last, target, -target)")
    )
    keys = ["measure", "buyers_last"]
    order_by = ["score", "tie", "draw"]
    sliced_df = sort_within_groups(exploded_df, keys, order_by).sliced.select(
        *keys, *order_by, "target", SLICE_COLUMN
    )
    sums_df = sliced_df.sortWithinPartitions(*keys, *order_by).mapInPandas(
        in_tasks(lambda batches: _compute_slice_sums(batches, num_resamples)),
        "measure string, buyers_last boolean, slice int, resample int, buyers double, others double, wins double",
    )
    below_sql = "sum(others) OVER (PARTITION BY measure, buyers_last, resample ORDER BY slice) - others AS below"
    auc = F.expr(
        "try_divide(2 * sum(wins + buyers * below), sum(buyers) * sum(others))"
    )
    return (
        sums_df.selectExpr("*", below_sql)
        .groupBy("resample")
        .pivot("measure", list(score_cols))
        .agg(auc)
        .dropna()
    )
