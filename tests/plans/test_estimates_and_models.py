"""Check approximate and model outputs that SQL cannot express against brute-force references."""

import numpy as np
import pytest

from tallyhouse.plans.catering import duckdb_sql as catering_sql
from tallyhouse.plans.catering.jobs import venue_clusters
from tallyhouse.plans.catering.models import PRICE_CLASSES
from tallyhouse.plans.catering.queries import venue_rating_phik
from tallyhouse.plans.delivery.queries import approx_active_users
from tallyhouse.plans.listings import duckdb_sql as listings_sql
from tallyhouse.plans.listings.queries import (
    approx_flat_trim_limits,
    listing_exposure_model,
)
from tallyhouse.plans.monetisation.queries import approx_purchase_profile
from tests import brute_force
from tests.comparison import query_duckdb, assert_matches_sql, assert_rows


def test_approx_active_users_within_five_percent(spark, data_dir):
    exact = query_duckdb(
        data_dir,
        """
        SELECT city_id, grain, period_start, count(DISTINCT user_id)
        FROM (SELECT *, unnest(['day', 'month', 'all']) AS grain,
                     unnest([log_date, date_trunc('month', log_date)::DATE, NULL]) AS period_start
              FROM delivery_events WHERE user_id IS NOT NULL AND log_date IS NOT NULL)
        GROUP BY ALL
        """,
    )
    estimates = {
        row[:3]: row[3] for row in approx_active_users(spark, data_dir).collect()
    }
    assert estimates == pytest.approx(
        {row[:3]: row[3] for row in exact}, rel=0.05, abs=2
    )


def test_approx_purchase_profile_within_error_bounds(spark, data_dir):
    exact = query_duckdb(
        data_dir,
        """
        SELECT item_code, count(DISTINCT id), list(amount)
        FROM purchases WHERE isfinite(amount) AND amount <> 0 GROUP BY item_code
        """,
    )
    profiles = {
        row.item_code: row for row in approx_purchase_profile(spark, data_dir).collect()
    }
    assert len(profiles) == len(exact)
    for item_code, buyer_count, amounts in exact:
        profile = profiles[item_code]
        assert profile.n == len(amounts)
        assert profile.buyers_estimate == pytest.approx(buyer_count, rel=0.05, abs=2)
        for name, quantile in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            brute_force.assert_rank_is_close(profile[name], amounts, quantile)


def test_approx_trim_limits_within_rank_error_bound(spark, data_dir):
    limits = approx_flat_trim_limits(spark, data_dir).collect()
    assert len({(row.column_name, row.pct) for row in limits}) == 5
    for column, pct, n, estimate in limits:
        rows = query_duckdb(
            data_dir, f"SELECT {column} FROM flats WHERE isfinite({column}::DOUBLE)"
        )
        assert n == len(rows)
        if rows:
            brute_force.assert_rank_is_close(
                estimate, [row[0] for row in rows], pct / 100
            )
        else:
            assert estimate is None


def test_exposure_model_matches_reference_regression(spark, data_dir):
    regions = query_duckdb(
        data_dir,
        f"""
        SELECT region, list([total_area, costs, rooms, floors_total, ln(days_exposition)])
        FROM ({listings_sql.LISTINGS_CLEAN})
        WHERE days_exposition >= 1 AND costs + rooms + floors_total IS NOT NULL GROUP BY region
        """,
    )
    terms = ("intercept", "total_area", "costs", "rooms", "floors_total")
    expected = []
    for region, rows in regions:
        coefs, r_squared = brute_force.fit_line(
            np.array(rows)[:, :-1], np.array(rows)[:, -1]
        )
        for term, coef in zip(terms, coefs, strict=True):
            expected.append((region, term, coef, len(rows), r_squared))
    assert_rows(listing_exposure_model(spark, data_dir), expected)


def test_phi_k_is_consistent_with_pairwise_chi_square(spark, data_dir):
    pairs = query_duckdb(
        data_dir,
        f"""
        SELECT if(attribute_a = 'rating', attribute_b, attribute_a), chi2, n, levels_a, levels_b
        FROM ({catering_sql.VENUE_ASSOCIATION_MATRIX}) WHERE 'rating' IN (attribute_a, attribute_b)
        """,
    )
    phi_k = dict(venue_rating_phik(spark, data_dir).collect())
    assert len(phi_k) == len(pairs) == 6
    for attribute, chi2, n, levels_a, levels_b in pairs:
        if chi2 is None:
            assert phi_k[attribute] is None
        elif chi2 <= (levels_a - 1) * (levels_b - 1):
            assert phi_k[attribute] == 0
        else:
            low, high = (phi_k[attribute] * factor for factor in (0.999, 1.001))
            assert brute_force.chi2_from_phi_k(low, n, levels_a, levels_b) < chi2
            assert brute_force.chi2_from_phi_k(high, n, levels_a, levels_b) > chi2


def test_venue_clustering_coverage_and_quality(spark, data_dir, tmp_path):
    clustered_df = venue_clusters(spark, data_dir, str(tmp_path))
    complete_venues_sql = f"""
        SELECT id, district, price, rating, seats FROM ({catering_sql.VENUES_MERGED})
        WHERE rating + seats IS NOT NULL AND district IS NOT NULL AND price IN {PRICE_CLASSES}
    """
    assert_matches_sql(clustered_df.drop("cluster"), complete_venues_sql, data_dir)

    venues = clustered_df.collect()
    profiles = spark.read.parquet(
        str(tmp_path / "venue_cluster_profiles.parquet")
    ).collect()
    assert sum(profile.venues for profile in profiles) == len(venues)
    if venues:
        numeric_features = [
            (row.rating, row.seats, PRICE_CLASSES.index(row.price)) for row in venues
        ]
        points = brute_force.encode_features(
            numeric_features, [row.district for row in venues]
        )
        brute_force.assert_good_clustering(points, [row.cluster for row in venues], k=5)
