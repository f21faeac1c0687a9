"""Normalise the venue directory and join it to its price records.

Neither input has a reliable primary key. Each pair of a venue row and a price record with the same
id counts as one venue. Missing values and duplicates are reported, never imputed or dropped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lower, when

from tallyhouse.functions.parsing import parse_price
from tallyhouse.functions.predicates import all_not_null
from tallyhouse.functions.text import contains_phrase
from tallyhouse.operators.cleaning import blanks_to_null
from tallyhouse.operators.salting import salted_join, find_hot_keys
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.sizes import fits_broadcast

# Prefixes that identify the price text as an average bill or a cappuccino price.
PRICE_LABELS = {
    "middle_avg_bill": ("Средний счёт",),
    "middle_coffee_cup": ("Цена чашки капучино", "Цена одной чашки капучино"),
}
# Opening hours text meaning "daily, around the clock".
OPEN_24_7_HOURS = "ежедневно, круглосуточно"

COPIES = "copies"


def parse_prices(prices: DataFrame) -> DataFrame:
    """Parse the free-text average bill and coffee price into numeric columns."""

    def parse_prefixed_price(prefixes: tuple[str, ...]) -> Column:
        text = col("avg_bill")
        return parse_price(
            coalesce(*[when(text.startswith(prefix), text) for prefix in prefixes])
        )

    parsed_columns = {
        name: parse_prefixed_price(prefixes) for name, prefixes in PRICE_LABELS.items()
    }
    return blanks_to_null(prices).withColumns(parsed_columns)


def normalise_venues(venues: DataFrame) -> DataFrame:
    """Convert blanks to null, lowercase names and addresses, and add the ``is_24_7`` flag."""
    return blanks_to_null(venues).withColumns(
        {
            "name": lower("name"),
            "address": lower("address"),
            "is_24_7": contains_phrase("hours", OPEN_24_7_HOURS),
        }
    )


def _join_price_records(venues: DataFrame, prices: DataFrame) -> DataFrame:
    """Left join on ``id``, salting hot keys on either side unless ``prices`` can be broadcast."""
    shuffled_sides = () if fits_broadcast(prices) else (venues, prices)
    hot_ids = [find_hot_keys(side, "id") for side in shuffled_sides]
    return salted_join(venues, prices, ["id"], "left", *hot_ids)


def merge_venues(venues: DataFrame, prices: DataFrame) -> DataFrame:
    """Left join normalised venues to their parsed prices; each output row counts as one venue."""
    merged = _join_price_records(
        normalise_venues(venues), parse_prices(prices).filter(all_not_null("id"))
    )
    return merged.select(
        *[name for name in merged.columns if name != "is_24_7"], "is_24_7"
    )


def count_venues(
    venues: DataFrame, prices: DataFrame, *price_columns: str
) -> DataFrame:
    """Return a weighted equivalent of :func:`merge_venues` for reports that only aggregate.

    Prices are pre-aggregated by id and ``price_columns`` before the join, and ``copies`` is the
    number of venues each row represents. This avoids row explosion when an id is duplicated in
    both inputs. Without ``price_columns``, only ids with multiple price records affect the result,
    so the other records are filtered out before the join.
    """
    price_counts = (
        parse_prices(prices)
        .filter(all_not_null("id"))
        .groupBy("id", *price_columns)
        .agg(count("*").alias(COPIES))
    )
    if not price_columns:
        price_counts = price_counts.filter(col(COPIES) > 1)
    if not fits_broadcast(price_counts):
        price_counts = materialize(price_counts, "price-records")
    return _join_price_records(normalise_venues(venues), price_counts).fillna(
        {COPIES: 1}
    )
