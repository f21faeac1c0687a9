"""Grouped ordinary least squares (OLS) regression."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit, map_from_arrays

INTERCEPT = "intercept"

# A feature is collinear if earlier ones leave less than this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-11


def fit_least_squares(
    df: DataFrame, target: str, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Regress ``target`` on ``features`` and an intercept per group, ignoring rows with nulls.

    Returns ``by``, ``term``, ``coefficient``, ``n`` and ``r_squared``, one row per group and term.
    If the solution is not unique, the coefficients and ``r_squared`` are null. ``r_squared`` is
    also null if the target is constant. The input is scanned once to compute the covariance matrix.
    """
    n_features = len(features)
    feature_cols = [
        col(name).cast("double").alias(f"x{i}") for i, name in enumerate(features)
    ]
    observations = df.dropna(subset=[*features, target]).select(
        *by, *feature_cols, col(target).cast("double").alias(f"x{n_features}")
    )
    system = _compute_covariances(observations, by, n_features + 1)
    for pivot in range(n_features):
        system = _eliminate(system, pivot, n_features)

    slopes = [f"m{i}_{n_features}" for i in range(n_features)]
    intercept = " - ".join(
        [f"mean{n_features}", *[f"{slopes[i]} * mean{i}" for i in range(n_features)]]
    )
    terms = map_from_arrays(
        lit([INTERCEPT, *features]), array(expr(intercept), *slopes)
    )
    return system.select(
        *by,
        explode(terms).alias("term", "coefficient"),
        "n",
        expr(
            f"1 - try_divide(m{n_features}_{n_features}, variance{n_features}) AS r_squared"
        ),
    )


def _compute_covariances(
    observations: DataFrame, by: Sequence[str], n_variables: int
) -> DataFrame:
    """Compute ``n``, ``mean<i>``, ``variance<i>`` and the upper triangle ``m<i>_<j>`` per group."""
    agg_exprs = ["count(*) AS n"]
    for i in range(n_variables):
        agg_exprs.append(f"avg(x{i}) AS mean{i}")
        # Rounding errors from merging partial aggregates can give a constant column some variance.
        agg_exprs.append(
            f"if(min(x{i}) < max(x{i}), covar_pop(x{i}, x{i}), null) AS variance{i}"
        )
    for i, j in combinations_with_replacement(range(n_variables), 2):
        agg_exprs.append(f"covar_pop(x{i}, x{j}) AS m{i}_{j}")
    return observations.groupBy(*by).agg(*map(expr, agg_exprs))


def _eliminate(system: DataFrame, pivot: int, n_features: int) -> DataFrame:
    """Apply one Gauss-Jordan elimination step; a collinear pivot sets all later columns to null.

    Once all features are eliminated, the last column holds the slopes, and its diagonal entry
    holds the residual variance.
    """
    diagonal = f"m{pivot}_{pivot}"
    is_independent = (
        f"n > {n_features} AND {diagonal} > {_COLLINEARITY_TOLERANCE} * variance{pivot}"
    )
    divisor = f"if({is_independent}, {diagonal}, null)"
    updates = {}
    for j in range(pivot + 1, n_features + 1):
        scaled = f"m{pivot}_{j} / {divisor}"
        for i in range(j + 1):
            factor = f"m{min(i, pivot)}_{max(i, pivot)}"
            entry = scaled if i == pivot else f"m{i}_{j} - {factor} * ({scaled})"
            updates[f"m{i}_{j}"] = expr(entry)
    return system.withColumns(updates)
