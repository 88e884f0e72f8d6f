"""Minimum covariance determinant (MCD) estimates of centre and scatter, fitted on all points in each scope.

Each concentration step (Rousseeuw and Van Driessen, 1999) refits on the fraction of points closest to the
current estimate, until the determinant stops decreasing. Fitting uses two initialisations, the classical
estimate and a spherical one centred on the medians, and keeps the result with the lower determinant.

Each step is a single aggregation that computes the moments of the points in narrow distance bins (shells).
Shells are included from nearest to farthest, the last one fractionally, so no task has to sort a scope's
points or hold them in memory.

Estimates from small samples are unreliable, so `shrink_estimates` shrinks each scope's estimate towards
those of its parent scopes. The weight of the scope's own estimate grows smoothly with its size.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, reduce
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlift.operators.skew import salted_lookup_join
from coverlift.session import in_tasks
from coverlift.sources.scratch import truncate_lineage

# Shells per unit of log(1 + squared distance). Distances within about 0.5% are treated as tied.
NUM_SHELLS = 100
MAX_BROADCAST_ESTIMATES = 50_000


@dataclass(frozen=True)
class McdSettings:
    """
    Attributes:
        support: Fraction of a scope's points used to fit its estimate.
        min_spread: Ridge regularisation, as a scalar or one value per dimension. Its square is added to each
            variance. Without it, the scatter is singular if the support is constant in any dimension.
        tolerance: Iteration continues while the log determinant decreases by at least this much. It always
            terminates because ``min_spread`` puts a lower bound on the determinant.
        centre_points, scatter_points: Sample size at which a scope's own centre or scatter has the same
            weight as its parent's. The scatter needs more points because it has far more parameters.
    """

    support: float = 0.6
    min_spread: float | Sequence[float] = 0.1
    tolerance: float = 0.02
    centre_points: int = 8
    scatter_points: int = 50


def chi_square_cdf(value: float, degrees: int) -> float:
    half_value, shape = value / 2, degrees / 2
    powers = (shape + k for k in range(int(value) + 60))
    return sum(
        math.exp(power * math.log(half_value) - half_value - math.lgamma(power + 1))
        for power in powers
    )


@cache
def chi_square_quantile(share: float, degrees: int) -> float:
    low, high = 0.0, 100.0 + 10 * degrees
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (mid, high) if chi_square_cdf(mid, degrees) < share else (low, mid)
    return high


def _upper_triangle_indices(dimensions: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(dimensions), 2))


def with_squared_distance(
    points: DataFrame, estimates: DataFrame, dimensions: int, how: str
) -> DataFrame:
    """Join points (``scope``, ``x0``, ``x1``...) to their estimates and add the Mahalanobis ``squared_distance``."""
    if estimates.count() <= MAX_BROADCAST_ESTIMATES:
        joined = points.join(F.broadcast(estimates), "scope", how)
    else:
        joined = salted_lookup_join(points, estimates, ["scope"], how, "x0")
    centred = joined.selectExpr(
        "*", *(f"x{i} - centre{i} AS d{i}" for i in range(dimensions))
    )
    quadratic_form = " + ".join(
        f"weight{i}_{j} * d{i} * d{j}" for i, j in _upper_triangle_indices(dimensions)
    )
    return centred.selectExpr("*", f"abs({quadratic_form}) AS squared_distance")


def _to_estimate_columns(centre: np.ndarray, scatter: np.ndarray) -> dict[str, float]:
    precision = np.linalg.inv(scatter)
    weights = {
        f"weight{i}_{j}": precision[i, j] * (1 + (i != j))
        for i, j in _upper_triangle_indices(len(centre))
    }
    return {**{f"centre{i}": value for i, value in enumerate(centre)}, **weights}


def _apply_matrix_function(func: np.ufunc, symmetric_matrix: np.ndarray) -> np.ndarray:
    eigenvalues, eigenvectors = np.linalg.eigh(symmetric_matrix)
    return eigenvectors * func(eigenvalues) @ eigenvectors.T


def _centre_and_log_scatter(
    estimate: dict, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    weights = np.zeros((dimensions, dimensions))
    weights[np.triu_indices(dimensions)] = [
        estimate[f"weight{i}_{j}"] for i, j in _upper_triangle_indices(dimensions)
    ]
    centre = np.array([estimate[f"centre{i}"] for i in range(dimensions)])
    return centre, -_apply_matrix_function(np.log, (weights + weights.T) / 2)


def _run_concentration_step(
    shells: pa.Table, dimensions: int, settings: McdSettings
) -> pa.Table:
    """Compute the next estimate for one scope and initialisation from the moments of its shells."""
    shells = shells.sort_by("shell")
    previous = shells.slice(0, 1).to_pylist()[0]
    counts = shells["points"].to_numpy()
    moments = np.stack(shells["moments"].to_numpy())

    is_classical = (
        previous["start"] == "classical" and previous["log_determinant"] is None
    )
    support = 1.0 if is_classical else settings.support
    support_size = math.ceil(support * counts.sum())
    shell_weights = np.clip((support_size - np.cumsum(counts) + counts) / counts, 0, 1)
    mean_shift, second_moments = np.split(
        shell_weights @ moments / support_size, [dimensions]
    )
    upper_indices = np.triu_indices(dimensions)
    scatter = np.zeros((dimensions, dimensions))
    scatter[upper_indices] = scatter.T[upper_indices] = second_moments
    # Correct for the trimmed tails, assuming a normal distribution.
    consistency_factor = support / chi_square_cdf(
        chi_square_quantile(support, dimensions), dimensions + 2
    )
    ridge = np.eye(dimensions) * np.square(settings.min_spread)
    scatter = consistency_factor * (scatter - np.outer(mean_shift, mean_shift)) + ridge

    log_determinant = np.linalg.slogdet(scatter).logabsdet
    improvement = (
        math.inf
        if previous["log_determinant"] is None
        else previous["log_determinant"] - log_determinant
    )
    estimate = {
        "scope": previous["scope"],
        "start": previous["start"],
        # The classical estimate is only an initialisation, so its determinant is not a baseline for convergence.
        "log_determinant": math.inf if is_classical else log_determinant,
        "settled": not improvement >= settings.tolerance,
        **_to_estimate_columns(previous["centre"] + mean_shift, scatter),
        "size": counts.sum(),
    }
    return pa.Table.from_pylist([estimate])


def fit_mcd(
    points: DataFrame, dimensions: int, settings: McdSettings = McdSettings()
) -> DataFrame:
    """Fit one MCD estimate per ``scope`` (a string column) to points with finite coordinates ``x0``, ``x1``...

    Returns ``scope``, ``log_determinant``, ``centre<i>``, the coefficients ``weight<i>_<j>`` of the squared
    Mahalanobis distance, and the scope's ``size``. Coordinates should have roughly unit scale. ``points`` is
    scanned once per iteration, so it should be cheap to read.
    """
    axes = range(dimensions)
    pairs = _upper_triangle_indices(dimensions)
    # Round to limit the number of distinct values that the exact median has to count.
    medians = points.groupBy("scope").agg(
        *(F.expr(f"median(rint(x{i} * 100)) / 100 AS centre{i}") for i in axes)
    )
    unconverged = truncate_lineage(
        medians.selectExpr(
            "scope",
            "explode(array('classical', 'medians')) AS start",
            "double(NULL) AS log_determinant",
            "false AS settled",
            *(f"centre{i}" for i in axes),
            *(f"double({i == j}) AS weight{i}_{j}" for i, j in pairs),
            "0L AS size",
        )
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in unconverged.dtypes)
    moment_exprs = [
        *(f"sum(d{i})" for i in axes),
        *(f"sum(d{i} * d{j})" for i, j in pairs),
    ]
    run_step = in_tasks(
        lambda group: _run_concentration_step(group, dimensions, settings)
    )
    converged = []
    while not unconverged.isEmpty():
        shells = (
            with_squared_distance(points, unconverged, dimensions, "inner")
            .groupBy(
                "scope",
                "start",
                F.expr(f"floor({NUM_SHELLS} * log1p(squared_distance)) AS shell"),
            )
            .agg(
                F.expr("count(*) AS points"),
                F.expr(f"array({', '.join(moment_exprs)}) AS moments"),
                F.expr(
                    f"array({', '.join(f'max(centre{i})' for i in axes)}) AS centre"
                ),
                F.expr("max(log_determinant) AS log_determinant"),
            )
        )
        estimates = truncate_lineage(
            shells.groupBy("scope", "start").applyInArrow(run_step, schema)
        )
        converged.append(estimates.where("settled"))
        unconverged = estimates.where("NOT settled")

    final_estimates = reduce(DataFrame.union, converged, unconverged).drop("settled")
    best = final_estimates.groupBy("scope").agg(
        F.expr("min_by(struct(*), (log_determinant, start)) AS best")
    )
    return truncate_lineage(best.select("best.*").drop("start"))


def _shrink_chain(chain: pa.Table, dimensions: int, settings: McdSettings) -> pa.Table:
    root, *descendants = chain.sort_by([("width", "descending")]).to_pylist()
    centre, log_scatter = _centre_and_log_scatter(root, dimensions)
    for estimate in descendants:
        scope_centre, scope_log_scatter = _centre_and_log_scatter(estimate, dimensions)
        centre += (scope_centre - centre) / (
            1 + (settings.centre_points / estimate["size"]) ** 2
        )
        log_scatter += (scope_log_scatter - log_scatter) / (
            1 + (settings.scatter_points / estimate["size"]) ** 2
        )
    return pa.Table.from_pylist(
        [
            {
                "scope": root["member"],
                **_to_estimate_columns(
                    centre, _apply_matrix_function(np.exp, log_scatter)
                ),
            }
        ]
    )


def shrink_estimates(
    estimates: DataFrame, chains: DataFrame, dimensions: int, settings: McdSettings
) -> DataFrame:
    """Return one shrinkage estimate per ``member`` of ``chains``, which lists each member's scopes by ``width``.

    Starting from the widest scope, each narrower scope of n points is blended in with weight n^2 / (n^2 + k^2),
    where k is ``centre_points`` or ``scatter_points``. Scatter matrices are averaged in log space, because a wide
    scope with heterogeneous sources has a very large scatter that would dominate an arithmetic mean. ``member``
    becomes the ``scope`` column of the result.
    """
    estimate_schema = ", ".join(
        f"{name} double"
        for name in _to_estimate_columns(np.zeros(dimensions), np.eye(dimensions))
    )
    shrink = in_tasks(lambda chain: _shrink_chain(chain, dimensions, settings))
    joined = salted_lookup_join(chains, estimates, ["scope"], "inner", "member")
    return truncate_lineage(
        joined.groupBy("member").applyInArrow(
            shrink, f"scope string, {estimate_schema}"
        )
    )
