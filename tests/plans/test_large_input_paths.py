"""Force the large-input code paths on corrupted tables and compare the results with SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.operators import quantiles, salting
from tallyhouse.plans import codes
from tests.awkward_tables import write_corrupted
from tests.plan_shapes import settings
from tests.plans.test_against_sql import compare

# Together, these cover every operator that chooses its plan based on input size.
SIZE_DEPENDENT_JOBS = (
    "funding_market_study",
    "catering_market_study",
    "listings_market_study",
    "monetisation_study",
    "listings_dashboard_build",
    "talks_dashboard_build",
    "purchase_exact_percentiles",
    "talks_country_drilldown",
    "talks_speaker_appeal",
    "games_clean",
    "venue_implicit_duplicates",
    "venue_chain_share",
    "venue_bill_by_district",
    "delivery_dashboard_build",
    "delivery_ltv_by_channel",
    "category_spelling_variants",
    "source_typo_candidates",
    "item_pair_affinity",
    "listing_market_stock",
)


@pytest.fixture(scope="module")
def comparisons(spark, sample_dir, tmp_path_factory):
    data_dir = write_corrupted(sample_dir, tmp_path_factory.mktemp("large"), seed=2)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(quantiles, "SORTABLE_BYTES", 0)
        patch.setattr(salting, "HOT_ROWS", 2)
        patch.setattr(codes, "MOST_LISTED_CODES", 0)
        no_auto_broadcast = settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        )
        with no_auto_broadcast, ThreadPoolExecutor(6) as pool:
            return {
                name: pool.submit(compare, spark, data_dir, name)
                for name in SIZE_DEPENDENT_JOBS
            }


@pytest.mark.parametrize("name", SIZE_DEPENDENT_JOBS)
def test_result_matches_sql(comparisons, name):
    comparisons[name].result()
