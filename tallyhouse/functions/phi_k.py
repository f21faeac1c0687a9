"""The phi-K correlation coefficient (Baak, Koopman, Snoek and Klous, arXiv:1811.11440)."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, least, try_divide, when

# The binned normal distribution covers this many standard deviations on either side of the mean.
_EXTENT = 5.0
_QUADRATURE_NODES = 64
_BISECTION_STEPS = 40


def phi_k(chi2: Column, n: Column, levels_a: Column, levels_b: Column) -> Column:
    """Compute phi-K: the correlation of a binned bivariate normal with equivalent chi-squared.

    Returns 0 if ``chi2`` is within statistical noise, 1 at its maximum and null if it is null.
    Intended for one row per contingency table, since each row runs root finding in a Python UDF.
    """
    noise_floor = (levels_a - 1) * (levels_b - 1)
    max_chi2 = n * (least(levels_a, levels_b) - 1)
    normalised_chi2 = (
        when(chi2 <= noise_floor, 0.0)
        .when(chi2 >= max_chi2, 1.0)
        .otherwise(try_divide(chi2 - noise_floor, max_chi2 - noise_floor))
    )

    # Nested functions are pickled by value, so executors do not need this package installed.
    def solve_rho(target: float | None, n_rows: int, n_cols: int) -> float | None:
        if target in (None, 0.0, 1.0):
            return target
        x = np.linspace(-_EXTENT, _EXTENT, n_rows + 1)[:, None]
        y = np.linspace(-_EXTENT, _EXTENT, n_cols + 1)[None, :]
        normal_cdf = np.vectorize(lambda z: math.erfc(-z / math.sqrt(2)) / 2)
        cdf_x, cdf_y = normal_cdf(x), normal_cdf(y)
        expected_probs = np.diff(cdf_x, axis=0) * np.diff(cdf_y, axis=1)
        nodes, weights = np.polynomial.legendre.leggauss(_QUADRATURE_NODES)

        def compute_chi2(cdf_diff: np.ndarray) -> float:
            return (
                np.diff(np.diff(cdf_diff, axis=0), axis=1) ** 2 / expected_probs
            ).sum()

        def compute_cdf_diff(rho: float) -> np.ndarray:
            """Return the joint CDF minus the product of its marginals (Plackett's identity)."""
            half_angle = math.asin(rho) / 2
            terms = (
                weight * np.exp((2 * r * x * y - x * x - y * y) / (2 * (1 - r * r)))
                for r, weight in zip(
                    np.sin((nodes + 1) * half_angle), weights, strict=True
                )
            )
            return sum(terms) * half_angle / (2 * math.pi)

        target_chi2 = target * compute_chi2(np.minimum(cdf_x, cdf_y) - cdf_x * cdf_y)
        low, high = 0.0, 1.0
        for _ in range(_BISECTION_STEPS):
            mid = (low + high) / 2
            low, high = (
                (mid, high)
                if compute_chi2(compute_cdf_diff(mid)) < target_chi2
                else (low, mid)
            )
        return (low + high) / 2

    @arrow_udf("double")
    def correlation(targets: pa.Array, n_rows: pa.Array, n_cols: pa.Array) -> pa.Array:
        coefficients = map(
            solve_rho, targets.to_pylist(), n_rows.to_pylist(), n_cols.to_pylist()
        )
        return pa.array(coefficients, pa.float64())

    return correlation(normalised_chi2, levels_a, levels_b)
