"""Brute-force reference implementations of statistics that cannot be expressed in SQL."""

import math

import numpy as np

_normal_cdf = np.vectorize(lambda z: math.erfc(-z / math.sqrt(2)) / 2)


def _bivariate_normal_cell_probs(
    rho: float, num_rows: int, num_cols: int
) -> np.ndarray:
    """Compute bivariate normal cell probabilities using the midpoint rule over one variable."""
    x_edges = np.linspace(-5, 5, num_rows + 1)
    y_edges = np.linspace(-5, 5, num_cols + 1)
    if rho == 1:
        overlap_start = np.maximum.outer(x_edges[:-1], y_edges[:-1])
        overlap_end = np.minimum.outer(x_edges[1:], y_edges[1:])
        return np.maximum(_normal_cdf(overlap_end) - _normal_cdf(overlap_start), 0)
    x_grid = np.linspace(-5, 5, num_rows * 400 + 1)
    midpoints = (x_grid[:-1] + x_grid[1:])[:, None] / 2
    conditional_probs = np.diff(
        _normal_cdf((y_edges - rho * midpoints) / math.sqrt(1 - rho**2)), axis=1
    )
    return (
        (np.diff(_normal_cdf(x_grid))[:, None] * conditional_probs)
        .reshape(num_rows, -1, num_cols)
        .sum(axis=1)
    )


def chi2_from_phi_k(rho: float, n: int, num_rows: int, num_cols: int) -> float:
    """Return the chi-square statistic of a contingency table whose phi-K is ``rho``."""
    independent_probs = _bivariate_normal_cell_probs(0, num_rows, num_cols)
    chi2_at_rho, chi2_at_one = (
        (
            (_bivariate_normal_cell_probs(r, num_rows, num_cols) - independent_probs)
            ** 2
            / independent_probs
        ).sum()
        for r in (rho, 1)
    )
    noise_pedestal = (num_rows - 1) * (num_cols - 1)
    max_chi2 = n * (min(num_rows, num_cols) - 1)
    return float(
        noise_pedestal + (max_chi2 - noise_pedestal) * chi2_at_rho / chi2_at_one
    )


def fit_line(features: np.ndarray, target: np.ndarray) -> tuple[list[float], float]:
    """Fit ordinary least squares and return the coefficients (intercept first) and R-squared."""
    design = np.column_stack([np.ones(len(target)), features])
    scale = np.abs(design).max(axis=0)
    coefficients = np.linalg.lstsq(design / scale, target, rcond=None)[0] / scale
    return coefficients.tolist(), float(
        1 - np.var(target - design @ coefficients) / np.var(target)
    )


def encode_features(numeric_features: list[tuple], categories: list[str]) -> np.ndarray:
    """Standardise the numeric features and append the one-hot encoded categories."""
    values = np.array(numeric_features, dtype=float)
    scale = np.where(np.ptp(values, axis=0) > 0, values.std(axis=0), np.inf)
    one_hot = np.array(categories)[:, None] == np.unique(categories)
    return np.hstack([(values - values.mean(axis=0)) / scale, one_hot])


def _squared_distances_to_centroids(
    points: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return (
        (points**2).sum(axis=1)[:, None]
        - 2 * (points @ centroids.T)
        + (centroids**2).sum(axis=1)
    )


def assert_good_clustering(points: np.ndarray, clusters: list[int], k: int) -> None:
    """Assert that the clustering uses all ``k`` clusters and has converged.

    Identical points must share a cluster, and the cost may exceed the best of ten k-means runs
    by at most 5%.
    """
    labels = np.array(clusters)
    assert set(clusters) == set(range(k))
    point_keys = [point.tobytes() for point in points]
    assert len(set(zip(point_keys, clusters, strict=True))) == len(set(point_keys))
    distances = _squared_distances_to_centroids(points, labels)
    assigned_distances = distances[np.arange(len(points)), labels]
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.98

    rng, costs = np.random.default_rng(7), []
    for _ in range(10):
        trial_distances = (
            (points[:, None] - points[rng.integers(len(points), size=1)]) ** 2
        ).sum(axis=2)
        while trial_distances.shape[1] < k:
            centroid = rng.choice(
                points,
                p=trial_distances.min(axis=1) / trial_distances.min(axis=1).sum(),
            )
            trial_distances = np.column_stack(
                [trial_distances, ((points - centroid) ** 2).sum(axis=1)]
            )
        trial_labels = None
        while not np.array_equal(
            trial_labels, trial_labels := trial_distances.argmin(axis=1)
        ):
            trial_distances = _squared_distances_to_centroids(points, trial_labels)
        costs.append(trial_distances.min(axis=1).sum())
    assert assigned_distances.sum() <= 1.05 * min(costs) + 1e-9


def assert_rank_is_close(estimate: float, values: list[float], quantile: float) -> None:
    """Assert that the estimate is in ``values``, with a rank error of at most 0.1% plus one."""
    min_rank = sum(v < estimate for v in values) + 1
    max_rank = sum(v <= estimate for v in values)
    tolerance = 0.001 * len(values) + 1
    assert min_rank <= max_rank
    assert min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
