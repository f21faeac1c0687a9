"""Declared schemas for all input tables.

Columns with dirty source data are declared as strings and parsed later, so an invalid value such
as ``'unknown'`` nulls one field instead of causing the whole row to be rejected.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_DATE, _TIMESTAMP = DateType(), TimestampNTZType()

# Each funding type is a column in both the company export and the returns file.
FUNDING_TYPES = (
    "seed_funding",
    "venture",
    "equity_crowdfunding",
    "undisclosed",
    "convertible_note",
    "debt_financing",
    "angel",
    "grant_funding",
    "private_equity",
    "post_ipo_equity",
    "post_ipo_debt",
    "secondary_market",
    "product_crowdfunding",
)
LETTERED_ROUNDS = tuple(f"round_{letter}" for letter in "abcdefgh")

# Maps alternative source column names to their declared names.
COLUMN_ALIASES = {"seed": "seed_funding", "grant": "grant_funding"}


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "lookups": _build_schema(code=_LONG, kind=_TEXT, name=_TEXT, country=_TEXT),
    "players": _build_schema(id=_LONG, race_id=_LONG, payer=_INT),
    "purchases": _build_schema(
        transaction_id=_LONG, id=_LONG, item_code=_LONG, amount=_DOUBLE
    ),
    "talks": _build_schema(
        talk_id=_LONG,
        url=_TEXT,
        title=_TEXT,
        description=_TEXT,
        film_date=_DATE,
        duration=_INT,
        views_count=_LONG,
        main_tag=_TEXT,
        speaker_id=_LONG,
        laughter_count=_INT,
        applause_count=_INT,
        language_sp=_TEXT,
        event_id=_LONG,
        speaker_name=_TEXT,
        speaker_occupation=_TEXT,
        speaker_description=_TEXT,
    ),
    "adverts": _build_schema(
        id=_LONG,
        first_day_exposition=_DATE,
        days_exposition=_DOUBLE,
        last_price=_DOUBLE,
    ),
    "flats": _build_schema(
        id=_LONG,
        city_id=_LONG,
        type_id=_LONG,
        total_area=_DOUBLE,
        rooms=_INT,
        ceiling_height=_DOUBLE,
        floors_total=_INT,
        living_area=_DOUBLE,
        floor=_INT,
        is_apartment=_INT,
        open_plan=_INT,
        kitchen_area=_DOUBLE,
        balcony=_INT,
        airports_nearest=_DOUBLE,
        parks_around3000=_INT,
        ponds_around3000=_INT,
    ),
    "video_games": _build_schema(
        name=_TEXT,
        platform=_TEXT,
        year_of_release=_TEXT,
        genre=_TEXT,
        na_sales=_DOUBLE,
        eu_sales=_TEXT,
        jp_sales=_TEXT,
        other_sales=_DOUBLE,
        critic_score=_DOUBLE,
        user_score=_TEXT,
        rating=_TEXT,
    ),
    "venues": _build_schema(
        id=_TEXT,
        name=_TEXT,
        category=_TEXT,
        address=_TEXT,
        district=_TEXT,
        hours=_TEXT,
        rating=_DOUBLE,
        chain=_INT,
        seats=_DOUBLE,
    ),
    "venue_prices": _build_schema(id=_TEXT, price=_TEXT, avg_bill=_TEXT),
    "investments": _build_schema(
        name=_TEXT,
        homepage_url=_TEXT,
        category_list=_TEXT,
        market=_TEXT,
        funding_total_usd=_TEXT,
        status=_TEXT,
        country_code=_TEXT,
        state_code=_TEXT,
        region=_TEXT,
        city=_TEXT,
        funding_rounds=_INT,
        participants=_INT,
        founded_at=_TEXT,
        founded_month=_TEXT,
        founded_quarter=_TEXT,
        founded_year=_INT,
        first_funding_at=_TEXT,
        mid_funding_at=_TEXT,
        last_funding_at=_TEXT,
        **dict.fromkeys(FUNDING_TYPES + LETTERED_ROUNDS, _DOUBLE),
    ),
    "fund_returns": _build_schema(year=_INT, **dict.fromkeys(FUNDING_TYPES, _DOUBLE)),
    "delivery_events": _build_schema(
        visitor_id=_LONG,
        user_id=_LONG,
        event=_TEXT,
        city_id=_LONG,
        log_date=_DATE,
        event_time=_TIMESTAMP,
        channel=_TEXT,
        order_id=_LONG,
        revenue=_DOUBLE,
        received_at=_TIMESTAMP,
    ),
    "advertising_spend": _build_schema(channel=_TEXT, spend_date=_DATE, spend=_DOUBLE),
}
