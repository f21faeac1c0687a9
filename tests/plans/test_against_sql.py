"""Compare each report and job with its DuckDB reference query on typical and edge-case data."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tallyhouse.cli import discover_entry_points
from tests.comparison import assert_matches_sql
from tests.plan_shapes import assert_scalable, inspecting_writes

ENTRY_POINTS = discover_entry_points("queries") | discover_entry_points("jobs")

# Approximations and models with no SQL equivalent, and jobs that need different inputs.
TESTED_ELSEWHERE = {
    "approx_active_users",
    "approx_flat_trim_limits",
    "approx_purchase_profile",
    "listing_exposure_model",
    "venue_clusters",
    "venue_rating_phik",
    "load_catalogue",
    "load_export",
}


def compare(spark, data_dir, name):
    entry_point = ENTRY_POINTS[name]
    sql_module = import_module("..duckdb_sql", entry_point.__module__)
    result = entry_point(spark, data_dir)
    assert_matches_sql(result, getattr(sql_module, name.upper()), data_dir)
    assert_scalable(result)


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    selected = [item for item in request.session.items if item.module is request.module]
    names = sorted({item.callspec.params["name"] for item in selected})
    with inspecting_writes(assert_scalable), ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(compare, spark, data_dir, name) for name in names}


@pytest.mark.parametrize("name", sorted(ENTRY_POINTS.keys() - TESTED_ELSEWHERE))
def test_result_matches_reference_sql(comparisons, name):
    comparisons[name].result()
