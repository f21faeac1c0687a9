from pyspark.sql.functions import array_repeat, explode, lit

from tallyhouse.plans.catering import audits, prepare, reports
from tests.comparison import assert_rows

# The venues and prices in this module are synthetic test data.


def test_parse_prices_requires_exact_label_match(table):
    expected = {
        "Средний счёт: 450–600 ₽": (525.0, None),
        "Цена чашки капучино:от 120 ₽": (None, 120.0),
        "Цена одной чашки капучино: 100–200": (None, 150.0),
        "Средний счет: 500 ₽": (None, None),
        " Средний счёт: 500 ₽": (None, None),
        "Цена бокала пива: 300 ₽": (None, None),
    }
    parsed = prepare.parse_prices(
        table("venue_prices", *[{"avg_bill": text} for text in expected])
    )
    assert_rows(
        parsed.drop("id", "price"),
        [(text, *prices) for text, prices in expected.items()],
    )


def test_merge_venues_joins_many_to_many_on_non_empty_ids(table):
    venues = table("venues", {"id": "a"}, {"id": "a"}, {"id": "b"}, {"id": ""}, {})
    prices = table(
        "venue_prices", *[(key, "low", None) for key in ("a", "a", "c", "", None)]
    )
    assert_rows(
        prepare.merge_venues(venues, prices).select("id", "price"),
        [("a", "low")] * 4 + [("b", None), (None, None), (None, None)],
    )
    assert_rows(
        reports.count_by_24_7_status(prepare.count_venues(venues, prices)), [(False, 7)]
    )


def test_count_venues_avoids_join_explosion_for_hot_key_on_both_sides(table):
    def replicate_rows(df):
        return df.withColumn("copy", explode(array_repeat(lit(0), 200_000))).drop(
            "copy"
        )

    venues = replicate_rows(table("venues", {"id": "a", "district": "d"}))
    prices = replicate_rows(
        table("venue_prices", {"id": "a", "avg_bill": "Средний счёт: 300"})
    )
    venue_counts = prepare.count_venues(venues, prices, "middle_avg_bill")
    assert_rows(
        reports.bill_by_district(venue_counts), [("d", 200_000**2, 300.0, 300.0)]
    )


def test_duplicates_ignore_case_but_not_whitespace_and_are_sorted_by_address(table):
    rows = [("Кафе", "B"), ("КАФЕ", "b"), ("кафе ", "b"), ("x", None), ("X", "")]
    rows += [("y", "a")] * 2
    venues = table(
        "venues", *[{"name": name, "address": address} for name, address in rows]
    )
    duplicates = audits.find_implicit_duplicates(
        prepare.merge_venues(venues, table("venue_prices"))
    )
    actual = [(row.name, row.address) for row in duplicates.collect()]
    assert actual == [("y", "a")] * 2 + [("кафе", "b")] * 2 + [("x", None)] * 2


def test_reports_only_names_with_inconsistent_chain_flags(table):
    listings = {
        "Chain": [("1 Oak", 1), ("2 Elm", 1)],
        "Single": [("1 Oak", 0), ("1 OAK", 0), ("n/d", 0), ("2 Elm", None)],
        "Lonely": [("1 Oak", 1)],
        "Mixed": [("1 Oak", 1)],
        "MIXED": [("2 Elm", 0)],
        "Twins": [("1 Oak", 0), ("2 Elm", 0)],
        "-": [("1 Oak", 1)],
    }
    rows = [
        {"name": n, "address": a, "chain": c}
        for n, entries in listings.items()
        for a, c in entries
    ]
    assert_rows(
        audits.find_inconsistent_chain_flags(
            prepare.normalise_venues(table("venues", *rows))
        ),
        [
            ("lonely", 1, 1, 0, "chain at one address"),
            ("mixed", 2, 1, 1, "flags disagree"),
            ("twins", 2, 0, 2, "independent at several addresses"),
        ],
    )
