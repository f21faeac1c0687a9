import pytest

from tallyhouse.plans.monetisation import reports
from tests.comparison import assert_rows


@pytest.fixture
def lookups(table):
    rows = [
        (1, "race", "Elf"),
        (2, "race", "Orc"),
        (7, "item", "Bow"),
        (8, "item", "Bow"),
    ]
    return table("lookups", *[(*row, None) for row in rows], (9, "item", "Axe", None))


def test_null_payer_flag_counts_only_towards_player_total(table):
    players_df = table("players", (1, 1, 1), (2, 1, 0), (3, 1, 0), (4, 1, None))
    assert_rows(reports.payer_share(players_df), [(4, 1, 33.3333)])


def test_races_are_sorted_by_payer_share_desc_nulls_first(table, lookups):
    players_df = table("players", (1, 1, 0), (2, None, 1), (3, 7, None))
    actual = reports.payer_share_by_race(players_df, lookups).collect()
    assert actual == [
        (7, None, None, 1, None),
        (None, None, 1, 0, 100.0),
        (1, "Elf", 0, 1, 0.0),
    ]


def test_item_popularity_groups_by_name_and_sorts_by_sales_or_user_share(
    table, lookups
):
    bow_rows = [(1, 1, 7, 5.0), (2, 1, 8, 5.0), (3, 1, 8, -5.0)]
    purchases_df = table(
        "purchases", *bow_rows, (4, 1, 9, 1.0), (None, 2, 9, 1.0), (6, 3, 9, 0.0)
    )
    by_sales = reports.item_popularity(purchases_df, lookups).collect()
    assert by_sales == [("Bow", 3, 75.0, 50.0), ("Axe", 1, 25.0, 100.0)]
    assert (
        reports.item_popularity(purchases_df, lookups, "share_users").collect()
        == by_sales[::-1]
    )


def test_buyer_count_includes_zero_amount_purchases_unless_paid_only(table, lookups):
    players_df = table("players", (1, 1, 1), (2, 1, 1), (3, 2, 1), (4, None, 1))
    purchases_df = table(
        "purchases", (1, 1, 7, 4.0), (2, 1, 7, 2.0), (3, 2, 7, 0.0), (4, 4, 7, 9.0)
    )
    other_races = [("Orc", 1, 0, 0.0, *[None] * 4), (None, 1, 1, 1.0, *[None] * 4)]
    assert_rows(
        reports.compute_race_activity(players_df, purchases_df, lookups),
        [("Elf", 2, 2, 1.0, 2.0, 2.0, 3.0, 6.0), *other_races],
    )
    assert_rows(
        reports.compute_race_activity(
            players_df, purchases_df, lookups, paid_only=True
        ),
        [("Elf", 2, 1, 0.5, 1.0, 2.0, 3.0, 6.0), *other_races],
    )


def test_payer_share_significance_depends_on_sample_size(table, lookups):
    def compute_significance(scale):
        pairs = ([(1, 1)] * 3 + [(1, 0)] * 7 + [(2, 1)] * 2 + [(2, 0)] * 8) * scale
        rows = [
            (player_id, *pair)
            for player_id, pair in enumerate([*pairs, (1, None), (2, 5)])
        ]
        result_df = reports.compute_payer_share_significance(
            table("players", *rows), lookups
        )
        return {row.race: row for row in result_df.collect()}

    small = compute_significance(1)
    large = compute_significance(100)
    assert small["Elf"][2:7] == pytest.approx((10, 3, 30, 10.779, 60.322), abs=1e-3)
    assert [race.differs for race in (*small.values(), *large.values())] == [
        False
    ] * 2 + [True] * 2
    assert large["Elf"].z_score == pytest.approx(-large["Orc"].z_score)


def test_single_race_has_null_z_score_and_is_not_significant(table, lookups):
    result_df = reports.compute_payer_share_significance(
        table("players", (1, 1, 1), (2, 1, 0)), lookups
    )
    assert_rows(result_df.select("z_score", "differs"), [(None, False)])


def test_abc_class_includes_item_that_reaches_cumulative_threshold(table, lookups):
    sales = [(7, 50.0), (7, 30.0), (7, -9.0), (8, 9.0), (9, 9.0), (None, 2.0), (3, 0.0)]
    purchases_df = table("purchases", *[(None, None, *sale) for sale in sales])
    assert_rows(
        reports.classify_items_by_revenue(purchases_df, lookups).drop(
            "game_items", "revenue_percent"
        ),
        [
            (7, 2, 80.0, 80.0, "A"),
            (8, 1, 9.0, 89.0, "B"),
            (9, 1, 9.0, 98.0, "B"),
            (None, 1, 2.0, 100.0, "C"),
        ],
    )
