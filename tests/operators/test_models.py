import numpy as np
import pytest

from tallyhouse.operators import clustering
from tallyhouse.operators.association import chi_square
from tallyhouse.operators.clustering import assign_clusters
from tallyhouse.operators.regression import fit_least_squares
from tests import brute_force
from tests.comparison import assert_rows

TERMS = ("intercept", "a", "b")


def test_chi_square_counts_empty_cells_and_skips_nulls(spark):
    weight = 10**12
    rows = [(a, a, b, "x", None, weight) for a in (0, 1) for b in (0, 1)] + [
        (None, 0, 0, "y", 1, 5)
    ]
    df = spark.createDataFrame(
        rows, "a int, same int, free int, flat string, rare int, w long"
    )
    assert_rows(
        chi_square(
            df, [("a", column) for column in ("same", "free", "flat", "rare")], "w"
        ),
        [
            ("a", "same", 4 * weight, 2, 2, 4.0 * weight, 1.0),
            ("a", "free", 4 * weight, 2, 2, 0.0, 0.0),
            ("a", "flat", 4 * weight, 2, 1, None, None),
            ("a", "rare", 0, 0, 0, None, None),
        ],
    )


def fit(spark, groups):
    rows = [
        (name, *map(float, point))
        for name, points in groups.items()
        for point in points
    ]
    df = spark.createDataFrame(rows, "name string, a double, b double, y double")
    return fit_least_squares(df, "y", ["a", "b"], ["name"])


def test_least_squares_handles_very_different_feature_scales(spark):
    rng = np.random.default_rng(5)
    features = rng.normal([1e6, 0], [1e4, 1e-3], size=(400, 2))
    target = features @ [2e-4, 300] + rng.normal(size=400)
    coefficients, r_squared = brute_force.fit_line(features, target)
    assert_rows(
        fit(spark, {"g": np.column_stack([features, target])}),
        [
            ("g", term, c, 400, r_squared)
            for term, c in zip(TERMS, coefficients, strict=True)
        ],
    )


def test_rank_deficient_fit_returns_nulls(spark):
    groups = {
        "collinear": [(i / 10, 0.3 * i + 1, i * i) for i in range(30)],
        "constant feature": [(0.1, i, i * i) for i in range(30)],
        "too few rows": [(1, 5, 2), (2, 3, 9)],
    }
    expected = [
        (name, t, None, len(rows), None) for name, rows in groups.items() for t in TERMS
    ]
    assert_rows(fit(spark, groups), expected)


def test_constant_target_has_coefficients_and_null_r_squared(spark):
    expected = [
        ("g", term, c, 30, None) for term, c in zip(TERMS, (0.7, 0.0, 0.0), strict=True)
    ]
    assert_rows(fit(spark, {"g": [(i, i * i, 0.7) for i in range(30)]}), expected)


def cluster(spark, rows):
    df = spark.createDataFrame(rows, "x double, y double, level string")
    return assign_clusters(df, ["x", "y"], "level", k=5).collect()


def assert_clustering_quality(rows):
    points = brute_force.encode_features(
        [(row.x, row.y) for row in rows], [row.level for row in rows]
    )
    brute_force.assert_good_clustering(points, [row.cluster for row in rows], k=5)


def test_clustering_handles_outliers_and_heavily_duplicated_point(spark):
    rng = np.random.default_rng(2)
    rows = [(rng.normal(), rng.lognormal(0, 2), "abc"[i % 3]) for i in range(1500)]
    result = cluster(spark, rows + [(1.0, 1.0, "a")] * 750)
    assert len(result) == 2250
    assert_clustering_quality(result)


def test_seeding_covers_all_points_when_grid_cell_limit_is_exceeded(spark, monkeypatch):
    calls, original_restart = [], clustering._restart

    def record_restart(vectors, weights, *args):
        calls.append((len(weights), weights.sum()))
        return original_restart(vectors, weights, *args)

    monkeypatch.setattr(clustering, "_restart", record_restart)
    monkeypatch.setattr(clustering, "_GRID_CELLS", 1000)
    rng = np.random.default_rng(4)
    rows = [(rng.normal(), rng.normal(), str(i % 100)) for i in range(8000)]
    assert len({(x // 0.5, y // 0.5, level) for x, y, level in rows}) > 4000
    assert_clustering_quality(cluster(spark, rows))
    assert all(
        n_cells <= 1000 and total_weight == len(rows) for n_cells, total_weight in calls
    )


def test_clustering_raises_if_not_converged(spark, monkeypatch):
    monkeypatch.setattr(clustering, "_MAX_ITERATIONS", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        cluster(spark, [(float(i), 0.0, "a") for i in range(20)])


def test_clustering_handles_category_cardinality_above_grid_limit(spark):
    rng = np.random.default_rng(3)
    rows = [(rng.normal(), rng.normal(), str(i % 3 and i)) for i in range(300)]
    assert_clustering_quality(cluster(spark, rows))


def test_k_distinct_points_form_k_clusters_even_if_nearly_identical(spark):
    nearby_points = [(i * 1e-3, 2.0, "a") for i in range(4)]
    assert_clustering_quality(cluster(spark, nearby_points * 3 + [(1000.0, 2.0, "a")]))


@pytest.mark.parametrize("points", [0, 1, 3])
def test_fewer_than_k_distinct_points_get_separate_clusters(spark, points):
    result = cluster(spark, [(i / 7, 0.1, "a") for i in range(points)] * 7)
    assert len(result) == 7 * points
    assert len({row.cluster for row in result}) == len(set(result)) == points
