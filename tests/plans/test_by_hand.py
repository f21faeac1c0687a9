"""Test reports on small inputs against hand-calculated results, independently of any SQL."""

import math
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.functions.dates import Years
from tallyhouse.operators.segments import SizeLimits
from tallyhouse.plans.funding.prepare import Thresholds
from tallyhouse.plans.talks.cube import lookup_cube_row
from tallyhouse.plans.talks.prepare import Selection
from tallyhouse.sources.schemas import SCHEMAS
from tests.comparison import assert_rows
from tests.plans.test_against_sql import ENTRY_POINTS

MAY_1 = date(2021, 5, 1)
MAY_2 = date(2021, 5, 2)
JUNE_30 = date(2021, 6, 30)
CITY = "Санкт-Петербург"
CENTRE = "Центральный административный округ"
# Classify three companies as a mass market, flag no outliers, and treat every year as active.
LENIENT_THRESHOLDS = Thresholds(SizeLimits(2, 2), fence_reach=1e6, active_year=1)


@pytest.fixture
def given(tmp_path):
    """Return a helper that writes an input table to Parquet, leaving unspecified columns null."""

    def write_input_table(name, columns, *rows):
        records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
        table = pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[name]))
        pq.write_table(table, tmp_path / f"{name}.parquet")

    return write_input_table


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, **options: ENTRY_POINTS[name](spark, str(tmp_path), **options)


def test_purchases(given, report):
    codes = [(1, "item", "Sword"), (2, "item", "Cloak"), (9, "race", "Elf")]
    given("lookups", "code kind name", *codes)
    given("players", "id race_id payer", (1, 9, 1), (2, 9, 0), (3, 9, 0))
    amounts = [(1, 0.0), (2, -2.0), (3, 4.0), (None, 10.0), (None, math.inf)]
    given("purchases", "transaction_id amount", *amounts)
    assert_rows(
        report("purchase_amount_stats"), [(3, 12.0, -2.0, 10.0, 3.0, 2.0, 5.2915)]
    )
    assert_rows(report("zero_purchase_share"), [(1, 3, 33.3333)])

    sales = [(1, 1, 5.0)] * 3 + [(1, 2, 5.0), (2, 2, 5.0), (3, 1, 0.0), (4, 777, 5.0)]
    given(
        "purchases",
        "transaction_id id item_code amount",
        *[(0, *sale) for sale in sales],
    )
    assert_rows(
        report("item_pair_affinity"),
        [
            (1, 2, "Sword", "Cloak", 1, 2, 1, 1.0, 1.5),
            (2, 1, "Cloak", "Sword", 2, 1, 1, 0.5, 1.5),
        ],
    )
    assert report("item_popularity").first().game_items == "Sword"
    assert (
        report("item_popularity", order_by="share_users").first().game_items == "Cloak"
    )
    buyer_counts = [
        report("race_purchase_activity", paid_only=paid_only).first()[2]
        for paid_only in (False, True)
    ]
    assert buyer_counts == [3, 2]


def test_talks(given, report):
    conferences = [(1, "Spring", "North"), (2, "Autumn", "North"), (3, "Idle", None)]
    given(
        "lookups",
        "kind code name country",
        *[("conference", *row) for row in conferences],
    )
    given(
        "talks",
        "talk_id event_id speaker_id speaker_name speaker_occupation main_tag duration views_count"
        " laughter_count applause_count",
        (1, 1, 5, "Bo", "Poet", "art", 100, 10, 2, 1),
        (2, 1, 6, "Cy", "poet", "art", 200, 30, 7, 4),
        (3, 2, 5, "Al", "Poet", None, 600, 20, 7, 3),
        (4, 99, 7, None, None, "Art", None, None, None, None),
    )
    assert_rows(report("talks_volume_kpis"), [(3, 1, 4, 3, 2)])
    assert_rows(report("talks_conference_format"), [(2, 1.5, 1.5, 300.0, 450.0)])
    assert_rows(
        report("talks_top_funniest"),
        [(1, 2, None, "Cy", 7), (2, 3, None, "Al", 7), (3, 1, None, "Bo", 2)],
    )
    assert_rows(
        report("talks_tag_reaction"),
        [
            ("art", 2, 40, 20.0, 4.5, 2.5),
            (None, 1, 20, 20.0, 7.0, 3.0),
            ("Art", 1, *[None] * 4),
        ],
    )
    assert_rows(
        report("talks_occupation_applause"),
        [(1, "Poet", 2, 1, 4), (2, "poet", 1, 1, 4)],
    )
    assert_rows(
        report("talks_speaker_appeal"),
        [
            (5, "Al", 2, 30, 9, 4, 1),
            (6, "Cy", 1, 30, 7, 4, 1),
            (7, None, 1, 0, 0, 0, 2),
        ],
    )
    selection = Selection(countries=["North"], tags=["art"])
    assert_rows(report("talks_volume_kpis", selection=selection), [(2, 1, 2, 2, 1)])

    cube = report("talks_selector_cube")
    assert cube.count() == 12
    assert lookup_cube_row(cube).first()[4:] == (3, 4, 3, 2, 300.0, 30, 16, 8)
    assert lookup_cube_row(cube, country="North").first()[4:] == (
        2,
        3,
        2,
        1,
        300.0,
        30,
        16,
        8,
    )
    assert lookup_cube_row(cube, event_name="Idle").first()[4:] == (
        1,
        0,
        0,
        0,
        *[None] * 4,
    )
    assert lookup_cube_row(cube, country="North", main_tag="Art").isEmpty()


def test_listings(given, report):
    given(
        "lookups",
        "code kind name",
        (1, "settlement", CITY),
        (2, "settlement_type", "город"),
    )
    areas = enumerate([10.0, 20.0, 40.0, 900.0])
    given("flats", "id total_area city_id type_id", *[(*flat, 1, 2) for flat in areas])
    given(
        "adverts",
        "id first_day_exposition days_exposition last_price",
        (0, date(2014, 12, 31), 31.5, 100.0),
        (1, date(2015, 1, 21), None, 600.0),
        (2, date(2015, 2, 1), -5.0, 200.0),
        (3, date(2015, 1, 1), 1.0, 1.0),
    )
    assert_rows(
        report("listings_dashboard_build").where("tile = 'region'"),
        [("region", CITY, CITY, 3, 2, 200 / 3, 31.5, 300.0, 15.0, 70 / 3)],
    )
    stock = report("listing_market_stock", years=Years(2015, 2015)).drop("region")
    assert_rows(
        stock.where("month(month_start) IN (1, 2, 12)"),
        [
            (date(2015, 1, 1), 1, 1, 0, 2, None, 20.0, 20.5),
            (date(2015, 2, 1), 2, 1, 2, 1, 0.5, 30.0, 38.0),
            (date(2015, 12, 1), 1, 0, 0, 1, None, 30.0, 344.0),
        ],
    )


def test_games(given, report):
    given(
        "video_games",
        "name platform genre year_of_release na_sales eu_sales critic_score user_score",
        ("a", "PC", "Role-Playing", "2000.0", 1.0, "2", 100.0, "2.9"),
        (None, "PC", "Role-Playing", "2000.0", 1.0, "0", 50.0, "tbd"),
        ("c", "DS", "Puzzle", "2000.0", 6.0, "6", 80.0, "3"),
        ("d", "DS", "Puzzle", "1999.0", 9.0, "9", 10.0, "9"),
    )
    low = "Низкая оценка"
    middle = "Средняя оценка"
    high = "Высокая оценка"
    user_counts = [
        ("user", low, 1),
        ("user", middle, 1),
        ("user", "Оценка отсутствует", 0),
    ]
    critic_counts = [("critic", middle, 0), ("critic", high, 2)]
    assert_rows(report("games_score_category_counts"), user_counts + critic_counts)
    counts_excluding_max = report(
        "games_score_category_counts", include_top=False
    ).collect()
    assert ("critic", high, 1) in counts_excluding_max
    assert_rows(
        report("games_platform_trend", years=Years(2000, 2001)),
        [("PC", 2000, 1, 4.0, 0.25), ("DS", 2000, 1, 12.0, 0.75)]
        + [(platform, 2001, 0, 0.0, None) for platform in ("PC", "DS")],
    )
    assert_rows(
        report("games_genre_region_sales").where("genre = 'puzzle'").drop("genre"),
        [("na", 6.0, 0.75), ("eu", 6.0, 0.75), ("jp", 0.0, None), ("other", 0.0, None)],
    )
    assert_rows(report("games_rpg_evolution"), [(2000, 1, 0.5, 4.0, 0.25, 75.0, 2.9)])


def test_venues(given, report):
    given(
        "venues",
        "id name category district rating chain",
        ("1", "Bean", "cafe", CENTRE, 4.0, 1),
        ("2", "BEAN", "cafe", "West", 1.0, 1),
        ("3", "Hop", "bar", "West", None, 0),
        (None, "Hop", "", None, 5.0, None),
    )
    format_cup_price = "Цена чашки капучино: {} ₽".format
    prices = [
        ("1", "низкие", format_cup_price("100–200")),
        ("1", "низкие", format_cup_price(250)),
        ("9", "высокие", format_cup_price(1)),
    ]
    given("venue_prices", "id price avg_bill", *prices)
    assert_rows(
        report("venue_distribution"),
        [
            ("category", "cafe", 3, 0.75),
            ("category", "bar", 1, 0.25),
            ("district", CENTRE, 2, 0.5),
            ("district", "West", 2, 0.5),
            ("central_category", "cafe", 2, 1.0),
        ],
    )
    assert_rows(
        report("venue_chain_share").drop("scope"),
        [("cafe", 3, 3, 0, 1.0), ("bar", 1, 0, 1, 0.0), (None, 4, 3, 1, 0.75)],
    )
    assert_rows(
        report("venue_rating_means"),
        [
            ("category", "cafe", 3, 3.0),
            ("category", "bar", 0, None),
            ("price", "низкие", 2, 4.0),
        ],
    )
    assert_rows(report("venue_top_chains"), [(1, "bean", "cafe", 3, 3.0)])
    expected_coffee_prices = [(CENTRE, 2, 200.0, 200.0), ("West", 0, None, None)]
    assert_rows(report("venue_coffee_by_district"), expected_coffee_prices)
    assert_rows(
        report("venue_gaps_by_category")
        .where("column_name = 'price'")
        .drop("column_name"),
        [("cafe", 3, 1, 1 / 3), ("bar", 1, 1, 1.0), (None, 1, 1, 1.0)],
    )


def test_funding(given, report):
    companies = [
        ("Apps ", 2012, "10", 1, 10.0, 0.0),
        ("Apps", 2013, "20", 2, 0.0, 20.0),
        ("Apps", 2014, "60", None, 10.0, None),
        *[
            ("Bio", year, usd, 1, 0.0, 1.0)
            for year, usd in [(2011, "5"), (2013, "4"), (2014, "6")]
        ],
        *[
            (None, year, usd, 1, 0.0, 0.0)
            for year, usd in [(2013, "1"), (2014, "2"), (2014, "7")]
        ],
        ("Tea", 2014, "3", 1, 0.0, 0.0),
    ]
    given(
        "investments",
        "market mid_funding_at last_funding_at funding_total_usd funding_rounds venture angel",
        *[
            (market, f"{year}-03-01", "2014-05-01", *rest)
            for market, year, *rest in companies
        ],
    )
    given("fund_returns", "year venture", (2012, 1e-5), (2014, 3e-5), (None, math.nan))

    assert_rows(
        report("funding_market_classes", thresholds=LENIENT_THRESHOLDS),
        [
            ("Tea", 1, "Нишевые", 1),
            *[(name, 3, "Массовые", 3) for name in ("Apps", "Bio", "n/d")],
        ],
    )
    assert_rows(
        report("funding_month_completeness", years=Years(2013, 2014)),
        [(2013, *[0] * 12, 12, False), (2014, *[0] * 4, 10, *[0] * 7, 11, True)],
    )
    returns_by_type = report("funding_returns_by_type")
    assert_rows(returns_by_type.where("total_return_musd != 0"), [("venture", 4e-5)])
    assert_rows(
        report("funding_type_totals", thresholds=LENIENT_THRESHOLDS).where(
            "amount_rank < 3"
        ),
        [("angel", 23.0, 4, 5.75, 1, 1), ("venture", 20.0, 2, 10.0, 2, 2)],
    )
    assert_rows(
        report("funding_yearly_activity", thresholds=LENIENT_THRESHOLDS).where(
            "mid_year > 2012"
        ),
        [(2013, 3, 4, 4.0, 25.0), (2014, 4, 4, 4.5, 78.0)],
    )
    series = {"Apps": [0.0, 10.0, 20.0, 60.0], "Bio": [5.0, 0.0, 4.0, 6.0]}
    assert_rows(
        report(
            "funding_growing_market_series",
            thresholds=LENIENT_THRESHOLDS,
            placeholder_market=False,
        ),
        [
            (name, *point)
            for name, sums in series.items()
            for point in enumerate(sums, 2011)
        ],
    )
    assert_rows(
        report(
            "funding_market_year_pivot",
            thresholds=LENIENT_THRESHOLDS,
            years=Years(2014, 2015),
        ),
        [("Apps", 60, 0, 30, 90), ("Bio", 6, 0, 9, 15), ("n/d", 9, 0, 1, 10)],
    )
    assert_rows(
        report("funding_investment_shortlist", thresholds=LENIENT_THRESHOLDS),
        [
            (1, "Apps", 60.0, 2.0, 3, "angel", 20.0, None, None),
            (2, "Bio", 6.0, 0.5, 2, "angel", 3.0, None, None),
        ],
    )
    last_funding_thresholds = Thresholds(fence_reach=1e6, dated_by="last_funding_at")
    assert_rows(
        report("funding_active_years", thresholds=last_funding_thresholds),
        [(2014, 0, 10, 10, False)],
    )


def test_delivery(given, report):
    def make_event(user_id, day, name, revenue=None, channel=None):
        return (
            user_id,
            day,
            datetime(day.year, day.month, day.day),
            name,
            revenue,
            channel,
            7,
        )

    given("lookups", "code kind name", (7, "delivery_city", "Town"))
    given(
        "delivery_events",
        "user_id log_date event_time event revenue channel city_id",
        make_event(1, MAY_1 - timedelta(1), "main_page", channel="ads"),
        *[make_event(1, MAY_1, "order", 10.0, "mail")] * 2,
        make_event(1, MAY_2, "order", 30.0),
        make_event(2, MAY_1, "ORDER", 99.0, "ads"),
        make_event(2, JUNE_30, "order", 2.0),
        make_event(3, MAY_1, "order"),
        make_event(None, MAY_1, "order", 99.0),
    )
    assert_rows(
        report("delivery_conversion").drop("city_id"),
        [
            ("Town", MAY_1, 3, 2, 200 / 3),
            ("Town", MAY_2, 1, 1, 100),
            ("Town", JUNE_30, 1, 1, 100),
        ],
    )
    assert_rows(
        report("delivery_average_check"),
        [
            (7, "Town", MAY_1, 2, 1, 40, 40, 20),
            (7, "Town", date(2021, 6, 1), 1, 1, 2, 2, 2),
        ],
    )
    expected_ltv = [(1, 2, 40.0, MAY_1, MAY_2), (2, 1, 2.0, JUNE_30, JUNE_30)]
    assert_rows(report("delivery_customer_ltv"), expected_ltv)
    assert_rows(report("delivery_ltv_by_channel"), [("ads", 2, 42.0, 21.0, 21.0)])
    expected_cohorts = [(MAY_1, 0, 2, 2, 100.0), (MAY_1, 60, 2, 1, 50.0)]
    assert_rows(report("delivery_retention_cohorts"), expected_cohorts)
    assert_rows(
        report("delivery_metric_anomalies").where("is_anomaly"),
        [
            (7, day, users, 0.0, 0.0, True)
            for day, users in [(MAY_1, 2), (MAY_2, 1), (JUNE_30, 1)]
        ],
    )


def test_audits(given, report):
    for name in SCHEMAS:
        given(name, "")
    given("flats", "id", (1,), (2,))
    given("adverts", "id", (1,))
    names = [("item", "Cloak"), ("item", "Cloak"), ("item", "CLOAK"), ("race", "cloak")]
    given(
        "lookups", "code kind name", *[(code, *name) for code, name in enumerate(names)]
    )
    long_title = "ab😀" * 20_000
    titles = [
        "Hello",
        " hello\t",
        "helllo",
        "hallo",
        "hell",
        "olleh",
        long_title,
        long_title,
        long_title + "a",
    ]
    given("video_games", "name", *zip(titles))
    given("venues", "name", ("hellx",))
    assert_rows(
        report("source_foreign_key_audit").where("unmatched_rows > 0"),
        [("flats.id", 2, 0, 1, 1, 50.0)],
    )
    variant = ("lookups", "name of item", "CLOAK", 1, "Cloak", 2)
    assert_rows(report("category_spelling_variants"), [variant])
    assert_rows(
        report("source_typo_candidates").drop("table_name", "column_name"),
        [
            ("helllo", 1, "hello", 2, 1),
            ("hallo", 1, "hello", 2, 1),
            (long_title + "a", 1, long_title, 2, 1),
        ],
    )
