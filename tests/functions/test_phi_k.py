import pytest
from pyspark.sql.functions import col

from tallyhouse.functions.phi_k import phi_k
from tests.brute_force import chi2_from_phi_k


def compute_phi_k(spark, table_stats):
    df = spark.createDataFrame(table_stats, "chi2 double, n long, a long, b long")
    return [row[0] for row in df.select(phi_k(*map(col, df.columns))).collect()]


def test_recovers_correlation_from_chi_square(spark):
    shapes = [(2, 2), (10, 5), (3, 12)]
    cases = [(rho, shape) for rho in (0.01, 0.2, 0.7, 0.999) for shape in shapes]
    table_stats = [
        (chi2_from_phi_k(rho, 5000, *shape), 5000, *shape) for rho, shape in cases
    ]
    assert compute_phi_k(spark, table_stats) == pytest.approx(
        [rho for rho, _ in cases], rel=1e-3
    )


def test_returns_zero_at_noise_pedestal_and_one_at_max_chi_square(spark):
    table_stats = [
        (4.0, 100, 3, 3),
        (200.0, 100, 3, 3),
        (None, 100, 1, 3),
        (None, 0, 0, 0),
    ]
    assert compute_phi_k(spark, table_stats) == [0.0, 1.0, None, None]


def test_returns_zero_when_noise_pedestal_exceeds_max_chi_square(spark):
    assert compute_phi_k(spark, [(20.0, 5, 5, 9)]) == [0.0]
