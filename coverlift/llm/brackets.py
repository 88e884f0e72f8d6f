"""Exact selection of the k-th highest row of a large DataFrame without a full sort.

A quantile sketch of the scores estimates a narrow range (the bracket) that should contain the k-th row. Exact
counts of the rows above and inside the bracket verify the estimate, and the bracket is widened if it misses.
Only the rows inside the bracket are sorted.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from coverlift.operators.ordering import with_global_rank

# Rank error of the sketch as a fraction of the rows. The initial bracket extends twice this far on each side.
SKETCH_ERROR = 1e-4
WIDENING_FACTOR = 4


class ScoreBracket(NamedTuple):
    """An inclusive score range and the number of rows that score above it."""

    low: int
    high: int
    above: int


def find_score_bracket(
    df: DataFrame, count: int, total_rows: int, reach: float = 2 * SKETCH_ERROR
) -> ScoreBracket:
    """Return a bracket containing the ``count``-th highest integer ``score`` among the ``total_rows`` rows."""
    margins = [reach]
    while margins[-1] < 1:
        margins.append(WIDENING_FACTOR * margins[-1])
    target_quantile = 1 - (count - 0.5) / total_rows
    probabilities = [
        min(max(target_quantile + sign * margin, 0.0), 1.0)
        for margin in margins
        for sign in (-1, 1)
    ]
    # The last pair of bounds is the minimum and maximum score, which the sketch tracks exactly.
    bounds = list(map(int, df.approxQuantile("score", probabilities, SKETCH_ERROR)))
    for low, high in dict.fromkeys(zip(bounds[0::2], bounds[1::2], strict=True)):
        n_above, n_at_least_low = df.agg(
            F.count_if(F.col("score") > high), F.count_if(F.col("score") >= low)
        ).first()
        if n_above < count <= n_at_least_low:
            return ScoreBracket(low, high, n_above)
    raise ValueError(f"there is no row number {count}")


def find_cutoff_row(
    df: DataFrame, count: int, total_rows: int, tiebreak_cols: Sequence[str]
) -> Row:
    """Return the ``count``-th row ordered by ``score`` descending, then ``tiebreak_cols`` ascending.

    Scans ``df`` three times. The bracket still uses a distributed sort, since any number of rows may share a score.
    """
    low, high, n_above = find_score_bracket(df, count, total_rows)
    bracket_df = df.where(F.col("score").between(low, high)).withColumn(
        "_descending", -F.col("score")
    )
    ranked_df = with_global_rank(
        bracket_df, ["_descending", *tiebreak_cols], "_place", "_inside"
    )
    return (
        ranked_df.where(F.col("_place") == count - n_above)
        .select(df.columns)
        .collect()[0]
    )
