"""Text cleaning and matching."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    regexp_replace,
    replace,
    trim,
)

# The characters that have the Unicode White_Space property, in code-point order.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Common placeholders for missing values.
PLACEHOLDERS = ("", "-", "unknown", "tbd", "n/a", "n/d")


def strip_white_space(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    return btrim(text, lit(WHITESPACE))


def normalise_text(text: Column | str) -> Column:
    """Normalise text for comparison: collapse whitespace, trim and lowercase."""
    return lower(trim(regexp_replace(text, f"[{WHITESPACE}]+", " ")))


def replace_text(text: Column | str, old: str, new: str) -> Column:
    """Replace every occurrence of the literal substring ``old`` with ``new``."""
    return replace(text, lit(old), lit(new))


def contains_phrase(text: Column | str, phrase: str) -> Column:
    """Check whether the text contains the phrase, ignoring case; false for null."""
    return coalesce(lower(text).contains(phrase.lower()), lit(False))


def is_placeholder(text: Column | str) -> Column:
    """Check whether the text is a missing-value placeholder such as ``' TBD '``; false for null."""
    return coalesce(lower(trim(text)).isin(*PLACEHOLDERS), lit(False))
