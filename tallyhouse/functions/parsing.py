"""Strict string parsers for numbers, years, dates and prices; invalid input becomes null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    trim,
    try_element_at,
    when,
)

from tallyhouse.functions.numbers import as_column, finite

# Anchor with \z because $ also matches before a trailing newline.
_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
_YEAR_PATTERN = r"^ *(\+?0*[0-9]{1,4}|-0+)(\.0+)? *\z"
_ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Dates outside these full years are treated as typos and can overflow nanosecond timestamps.
MIN_DATE = "1678-01-01"
MAX_DATE = "2261-12-31"


def _parse_decimal(text: Column) -> Column:
    return when(text.rlike(_DECIMAL_PATTERN), finite(text.try_cast("double")))


def parse_number(text: Column | str) -> Column:
    """Parse a plain decimal after trimming spaces; ``'tbd'`` and ``'1e3'`` return null."""
    return _parse_decimal(trim(text))


def parse_grouped_number(text: Column | str) -> Column:
    """Parse a number with comma separators in any position, such as ``' 9,00,00,000 '``."""
    return _parse_decimal(replace(trim(text), lit(",")))


def parse_year(text: Column | str) -> Column:
    """Parse an integer year from 0 to 9999, accepting float formatting such as ``'2006.0'``."""
    text = as_column(text)
    return when(text.rlike(_YEAR_PATTERN), text.try_cast("double").try_cast("int"))


def parse_day(text: Column | str) -> Column:
    """Parse a strict ``YYYY-MM-DD`` date in the supported range to a midnight ``timestamp_ntz``."""
    text = as_column(text)
    is_valid = text.between(MIN_DATE, MAX_DATE) & text.rlike(_ISO_DATE_PATTERN)
    return when(is_valid, text.try_cast("date")).cast("timestamp_ntz")


def parse_price(text: Column | str) -> Column:
    """Extract a single price, or the midpoint of a range such as ``'1 000-1 500 RUB'``.

    Whitespace inside numbers is ignored. Text with no numbers, or more than two, returns null.
    """
    stripped = regexp_replace(text, r"\p{IsWhite_Space}+", "")
    numbers = regexp_extract_all(stripped, lit("[0-9]+"), 0)
    # Avoid branching so that Spark evaluates the regexes once and reuses the result.
    first, last = (
        try_element_at(numbers, lit(index)).cast("double") for index in (1, -1)
    )
    return finite((first + last) * when(size(numbers) <= 2, 0.5))
