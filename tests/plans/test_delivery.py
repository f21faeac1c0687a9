from datetime import date, datetime

import pytest

from tallyhouse.functions.dates import Period
from tallyhouse.plans.delivery import daily_store, jobs, reports, value
from tallyhouse.sources.tables import table_path
from tests.comparison import assert_rows

DAY_1, DAY_2, DAY_3 = (date(2021, 5, day) for day in (1, 2, 3))
TWO_DAYS = Period(DAY_1, DAY_2)
LATE_ARRIVAL = {"received_at": datetime(2021, 8, 1)}


def make_visit(user_id, log_date, **columns):
    return {"user_id": user_id, "log_date": log_date, **columns}


def order(user_id, log_date, revenue, **columns):
    return make_visit(user_id, log_date, event="order", revenue=revenue, **columns)


def test_dashboard_counts_distinct_buyers_and_reads_one_day_past_period(table):
    events = table(
        "delivery_events",
        order(1, DAY_1, 10.0),
        order(1, DAY_1, 10.0, **LATE_ARRIVAL),
        order(2, DAY_1, None),
        order(1, DAY_2, 30.0),
        order(3, DAY_2, 20.0),
        make_visit(2, DAY_3),
        make_visit(3, DAY_3),
        order(None, DAY_2, 99.0),
    )
    assert_rows(
        reports.build_daily_dashboard(events, TWO_DAYS),
        [
            (DAY_1, 2, 2, 100.0, 10.0, 10.0, 10.0, 50.0),
            (DAY_2, 2, 2, 100.0, 50.0, 25.0, 30.0, 50.0),
        ],
    )


def test_funnel_excludes_visitor_after_skipped_stage(table):
    paths = {
        1: ["menu_page", "main_page", "order"],
        2: ["main_page"],
        3: ["order", None],
    }
    rows = [
        make_visit(None, DAY_1, visitor_id=n, event=e)
        for n, path in paths.items()
        for e in path
    ]
    assert_rows(
        reports.build_funnel(table("delivery_events", *rows), TWO_DAYS).drop(
            "city_id", "event"
        ),
        [(1, 2, None, 100.0), (2, 1, 50.0, 50.0), (3, 0, 0.0, 0.0), (4, 0, None, 0.0)],
    )


def test_order_delay_uses_earliest_arrival_among_duplicates(table):
    events = table(
        "delivery_events",
        order(1, DAY_1, 5.0, received_at=datetime(2021, 5, 1, 23, 59)),
        order(1, DAY_1, 5.0, **LATE_ARRIVAL),
        order(2, DAY_1, 5.0, received_at=datetime(2021, 5, 3)),
        order(3, DAY_1, 5.0),
        order(4, None, 5.0, **LATE_ARRIVAL),
    )
    expected = [(0, 1, 1, 50.0), (2, 1, 0, 100.0), (None, 1, 0, None)]
    assert_rows(reports.compute_order_delays(events), expected)


def test_payback_attributes_revenue_to_first_touch_channel(table):
    events = table(
        "delivery_events",
        order(1, DAY_1, 40.0, channel="ads", event_time=datetime(2021, 5, 1)),
        order(1, DAY_2, 80.0, channel="email", event_time=datetime(2021, 5, 2)),
    )
    spend = table("advertising_spend", ("ads", DAY_1, 100.0), ("ads", DAY_3, 500.0))
    assert_rows(
        value.compute_acquisition_payback(events, spend, TWO_DAYS),
        [
            ("ads", DAY_1, 100.0, 1, 40.0, 100.0, 40.0, 0.4, False),
            ("ads", DAY_2, 0.0, 0, 80.0, 100.0, 120.0, 1.2, True),
        ],
    )


def test_payback_excludes_existing_customers_and_is_null_without_spend(table):
    ad_attribution = {"channel": "ads", "event_time": datetime(2020, 1, 1)}
    events = table(
        "delivery_events",
        order(1, date(2020, 1, 1), 5.0, **ad_attribution),
        order(1, DAY_2, 900.0, **ad_attribution),
        order(2, DAY_1, 30.0, **ad_attribution),
    )
    spend = table("advertising_spend", ("ads", DAY_2, 60.0))
    assert_rows(
        value.compute_acquisition_payback(events, spend, TWO_DAYS),
        [
            ("ads", DAY_1, 0.0, 1, 30.0, 0.0, 30.0, None, None),
            ("ads", DAY_2, 60.0, 0, 0.0, 60.0, 30.0, 0.5, False),
        ],
    )


def test_upsert_rejects_modified_event_log_for_existing_output(spark, table, tmp_path):
    def upsert(*events):
        path = table_path(tmp_path, "delivery_events")
        table("delivery_events", *events).write.parquet(path, mode="overwrite")
        return jobs.delivery_daily_upsert(
            spark, str(tmp_path), str(tmp_path / "out"), cutoffs=[]
        )

    orders = [order(1, DAY_1, 5.0), order(1, DAY_2, 7.0)]
    assert upsert(*orders).count() == upsert(*orders).count() == 2
    with pytest.raises(ValueError, match="holds other events"):
        upsert(orders[1])


def test_load_rewrites_only_affected_partitions_and_is_idempotent(
    spark, table, tmp_path, monkeypatch
):
    store = daily_store.DailyMetricsStore(spark, str(tmp_path))
    store.apply_load(
        table("delivery_events", order(1, DAY_1, 5.0), order(1, DAY_2, 7.0)), "1"
    )
    first_day_partition = (
        tmp_path / "delivery_daily_metrics.parquet" / f"log_date={DAY_1}"
    )
    first_day_files = set(first_day_partition.iterdir())

    late_events = table(
        "delivery_events",
        order(1, DAY_2, 7.0, **LATE_ARRIVAL),
        make_visit(2, DAY_2),
        make_visit(2, DAY_3),
    )
    with monkeypatch.context() as patch:
        patch.setattr(daily_store, "replace_partitions", lambda *args: None)
        store.apply_load(late_events, "second")
    for load_name in ("second", "second", "same-again"):
        assert store.apply_load(late_events, load_name) == [str(DAY_2), str(DAY_3)]
        assert_rows(
            store.metrics().drop("city_id"),
            [(DAY_1, 1, 1, 1, 5.0), (DAY_2, 2, 1, 1, 7.0), (DAY_3, 1, 0, 0, 0.0)],
        )
    assert set(first_day_partition.iterdir()) == first_day_files


def test_rejects_path_traversal_in_load_name(spark, table, tmp_path):
    with pytest.raises(ValueError):
        daily_store.DailyMetricsStore(spark, str(tmp_path)).apply_load(
            table("delivery_events"), "x/../.."
        )
