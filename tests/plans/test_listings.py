from datetime import date

from pyspark.sql.functions import lit

from tallyhouse.plans.listings import prepare, reports
from tests.comparison import assert_maps, assert_rows


def test_activity_segment_boundaries(spark):
    month, quarter, half_year, over_half_year = (
        band.label for band in prepare.EXPOSURE_BANDS
    )
    cases = {1.0: month, 30.0: month, 31.0: quarter, 90.0: quarter, 91.0: half_year}
    cases |= {180.0: half_year, 180.5: over_half_year, None: "non category"}
    cases |= dict.fromkeys([-1.0, 0.0, 30.5, 90.5])
    assert_maps(spark, prepare.activity_segment, "double", cases)


def test_segment_shares_use_regional_or_overall_total(spark):
    listings_df = spark.createDataFrame(
        [
            (*key, 1.0, 1.0, 1.0, 1, None, 5)
            for key in (("a", "x"), ("b", None), ("b", "x"))
        ],
        "region string, activity_segment string, last_price double, costs double,"
        " total_area double, rooms int, balcony int, floors_total int",
    )
    for within_region, expected_shares in (
        (True, [50.0, 50.0, 100.0]),
        (False, [33.33] * 3),
    ):
        rows = reports.summarise_activity_segments(listings_df, within_region).collect()
        assert [row.region for row in rows] == ["b", "b", "a"]
        assert [row.share_count_flats for row in rows] == expected_shares
        assert {row[-3:] for row in rows} == {(1.0, None, 5.0)}


def test_seasonality_ranks_months_without_removals_first_and_omits_those_without_postings(
    spark,
):
    adverts_df = spark.createDataFrame(
        [
            (date(2018, 12, 30), date(2019, 1, 2), 100.0, 40.0),
            (date(2018, 12, 1), date(2019, 3, 2), None, 0.0),
            (date(2016, 1, 5), None, 80.0, 30.0),
        ],
        "first_day_exposition date, removed_on date, costs double, total_area double",
    )
    assert reports.compute_seasonality(adverts_df).collect() == [
        (1, "Январь", 2, 1, 80.0, 30.0, 2, 1, 100.0, 40.0),
        (12, "Декабрь", 1, 2, 100.0, 20.0, 1, None, None, None),
    ]


def test_time_to_sale_right_censors_active_adverts(table):
    days = [0.0, 6.0, 20.0, 27.0, None, -1.0, 1e12]
    adverts_df = table(
        "adverts", *[(n, date(2018, 1, 1), d, None) for n, d in enumerate(days)]
    )
    flats_df = table("flats", *[{"id": flat_id} for flat_id in range(len(days))])
    listings_df = prepare.join_adverts_to_flats(adverts_df, flats_df).withColumn(
        "region", lit("north")
    )
    assert_rows(
        reports.compute_time_to_sale(listings_df, lit(date(2018, 1, 8))).drop("region"),
        [
            (1, 5, 2, 0, 40.0),
            (2, 3, 0, 1, 40.0),
            (3, 2, 1, 0, 70.0),
            (4, 1, 1, 0, 100.0),
        ],
    )
