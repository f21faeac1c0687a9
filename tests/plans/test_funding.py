from datetime import datetime

from pyspark.sql.functions import lit

from tallyhouse.plans.funding import prepare, reports, returns
from tallyhouse.sources.schemas import FUNDING_TYPES
from tests.comparison import assert_rows


def make_company(**overrides):
    return {
        "funding_total_usd": " 1,000 ",
        "first_funding_at": "2012-01-01",
        **overrides,
    }


def test_deduplicates_on_normalised_values(table):
    raw_df = table(
        "investments",
        make_company(name="n/d", last_funding_at="2012-01-04", founded_at="0020-06-14"),
        make_company(name="", last_funding_at="2012-01-04", funding_total_usd="1000"),
        make_company(name="N/D"),
        make_company(funding_total_usd=" - "),
        {},
    )
    deduped_df = prepare.deduplicate_records(raw_df)
    assert_rows(reports.count_rows_after_cleaning(deduped_df), [(5, 4, 2)])
    assert_rows(
        prepare.get_funded_companies(deduped_df).select(
            "name", "funding_total_usd", "mid_funding_at"
        ),
        [("n/d", 1000.0, datetime(2012, 1, 2, 12)), ("N/D", 1000.0, None)],
    )


def test_duration_groups_use_365_day_year(table):
    cases = [(1, None), (2, "2012-12-31"), (2, "2011-01-01"), (3, "2013-01-01")]
    cases += [(2, None), (0, None)]
    raw_df = table(
        "investments",
        *[make_company(funding_rounds=n, last_funding_at=d) for n, d in cases],
    )
    assert_rows(
        reports.summarise_duration_groups(prepare.clean_companies(raw_df)),
        [
            (reports.SINGLE_ROUND, 1, 1000.0, 0.25, 0.25),
            (reports.UP_TO_A_YEAR, 2, 2000.0, 0.5, 0.5),
            (reports.OVER_A_YEAR, 1, 1000.0, 0.25, 0.25),
        ],
    )


def test_active_year_threshold_counts_companies_or_rounds_excluding_outliers(spark):
    rows = (
        [(2010, 1, False)] * 2
        + [(2011, 5, False), (2011, 1, True)]
        + [(None, 9, False)] * 2
    )
    dated_df = spark.createDataFrame(
        rows, "mid_year int, funding_rounds int, is_outlier boolean"
    )
    dated_df = dated_df.withColumn("funding_total_usd", lit(10.0))
    for thresholds, expected in (
        (prepare.Thresholds(active_year=2), [(2010, 10.0)] * 2),
        (prepare.Thresholds(active_year=5, year_measure="rounds"), [(2011, 2.0)]),
    ):
        final_df = prepare.build_final_dataset(
            dated_df, prepare.count_by_year(dated_df, thresholds)
        )
        assert_rows(final_df.select("mid_year", "avg_round_usd"), expected)


def test_out_of_range_returns_are_null_in_share_and_clipped_in_index(table):
    amounts = {2001: (1e6, 1.0), 2002: (1e6, 10.0), 2003: (1e6, 5e6)}
    amounts |= {2004: (0.0, 1.0), 2005: (1e6, -1.0)}
    companies = [
        make_company(mid_funding_at=f"{y}-06-01", angel=usd)
        for y, (usd, _) in amounts.items()
    ]
    dated_df = prepare.prepare_dated_companies(
        table("investments", *companies), *FUNDING_TYPES
    )
    return_rows = [{"year": y, "angel": musd} for y, (_, musd) in amounts.items()] + [
        {"year": 1999}
    ]
    ratios_df = returns.compute_return_ratios(
        dated_df, table("fund_returns", *return_rows)
    )
    assert_rows(
        ratios_df.filter("funding_type = 'angel'").drop(
            "funding_type", "funded_usd", "returned_musd"
        ),
        [
            (2001, 1.0, 0.0, 1e-7),
            (2002, 10.0, 1.0, 1e-6),
            (2003, None, None, 0.5),
            (2004, None, None, 1.0),
            (2005, None, None, 0.0),
        ],
    )
