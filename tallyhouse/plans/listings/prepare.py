"""Transform raw adverts and flats into the listings used by the property reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, try_divide, when

from tallyhouse.functions.bands import Band, band_label
from tallyhouse.functions.dates import Years, add_days
from tallyhouse.functions.numbers import finite
from tallyhouse.operators.group_figures import join_lookup
from tallyhouse.operators.outliers import TrimRule, percentile_trim
from tallyhouse.plans.codes import select_code_lookup, filter_by_code_name

# The years that the advert archive covers in full.
STUDY_YEARS = Years(2015, 2018)

TRIM_RULES = (
    TrimRule("total_area", upper_pct=99, keep_null=False),
    TrimRule("rooms", upper_pct=99, discrete=True),
    TrimRule("balcony", upper_pct=99, discrete=True),
    TrimRule("ceiling_height", upper_pct=99, lower_pct=1),
)

# Labels for the town settlement type and the two regions: the city and its surrounding province.
TOWN = "город"
CITY = "Санкт-Петербург"
PROVINCE = "Ленинградская область"

# Days-on-market bands: up to one month, three months, six months, and longer.
EXPOSURE_BANDS = (
    Band("1. Около одного месяца", 1, 30),
    Band("2. От одного до трёх месяцев", 31, 90),
    Band("3. От трёх месяцев до полугода", 91, 180),
    Band("4. Более полугода", 180, include_low=False),
)
STILL_LISTED = "non category"

LISTING_COLUMNS = (
    "id",
    "region",
    "activity_segment",
    "days_exposition",
    "last_price",
    "total_area",
    "costs",
    "rooms",
    "balcony",
    "floors_total",
)


def trim_flats(flats: DataFrame) -> DataFrame:
    """Remove outliers by area, room count, balcony count and ceiling height.

    Pass the unfiltered flats table, since the thresholds are percentiles of the input.
    """
    trimmed_flats = percentile_trim(flats, TRIM_RULES)
    return trimmed_flats.withColumn("ceiling_height", finite("ceiling_height"))


def activity_segment(days: Column) -> Column:
    """Bucket days on market; return null for values outside every band, such as 0 or 30.5."""
    return when(days.isNull(), STILL_LISTED).otherwise(band_label(days, EXPOSURE_BANDS))


def join_adverts_to_flats(adverts: DataFrame, flats: DataFrame) -> DataFrame:
    """Join adverts to flats and add ``costs`` (price per square metre) and ``removed_on``."""
    return (
        adverts.withColumns(
            {name: finite(name) for name in ("days_exposition", "last_price")}
        )
        .join(flats, "id")
        .withColumn("costs", try_divide("last_price", "total_area"))
        .withColumn("removed_on", add_days("first_day_exposition", "days_exposition"))
    )


def filter_town_flats(flats: DataFrame, lookups: DataFrame) -> DataFrame:
    """Remove outliers, then filter to flats in towns."""
    return filter_by_code_name(
        trim_flats(flats), "type_id", lookups, "settlement_type", TOWN
    )


def town_adverts(
    adverts: DataFrame, flats: DataFrame, lookups: DataFrame, years: Years = STUDY_YEARS
) -> DataFrame:
    """Join adverts published in ``years`` to the output of :func:`filter_town_flats`."""
    adverts_in_period = adverts.filter(years.as_period().holds("first_day_exposition"))
    return join_adverts_to_flats(adverts_in_period, filter_town_flats(flats, lookups))


def with_region_and_segment(adverts: DataFrame, lookups: DataFrame) -> DataFrame:
    """Add ``settlement``, ``region`` and ``activity_segment``, dropping unknown settlements."""
    settlements = select_code_lookup(lookups, "settlement", "city_id", "settlement")
    return join_lookup(adverts, settlements, "city_id", "inner").withColumns(
        {
            "region": when(col("settlement") == CITY, CITY).otherwise(PROVINCE),
            "activity_segment": activity_segment(col("days_exposition")),
        }
    )


def clean_listings(adverts: DataFrame, lookups: DataFrame) -> DataFrame:
    """Convert the output of :func:`town_adverts` to the schema used by the segment reports."""
    return with_region_and_segment(adverts, lookups).select(*LISTING_COLUMNS)
