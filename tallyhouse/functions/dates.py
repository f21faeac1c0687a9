"""Date ranges and date arithmetic, independent of the session time zone."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_from_unix_date,
    extract,
    lit,
    rint,
    sequence,
    transform,
    unix_date,
)

from tallyhouse.functions.numbers import as_column, null_outside

_EPOCH = date(1970, 1, 1)


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the period ends on {self.last}, before it starts on {self.first}"
            )

    def holds(self, day: Column | str) -> Column:
        """Check whether a date or timestamp is within the period, ignoring the time of day."""
        return as_column(day).cast("date").between(self.first, self.last)

    def days(self) -> Column:
        """Return an array of all dates in the period."""
        offsets = sequence(lit(0), lit((self.last - self.first).days))
        return transform(offsets, lambda offset: date_add(lit(self.first), offset))

    def extended(self, days: int) -> "Period":
        """Return a copy with the end date extended by ``days``."""
        return Period(self.first, self.last + timedelta(days=days))


@dataclass(frozen=True)
class Years:
    """An inclusive range of calendar years."""

    first: int
    last: int

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the years end with {self.last}, before they start in {self.first}"
            )

    def holds(self, year: Column | str) -> Column:
        """Check whether a year is within the range."""
        return as_column(year).between(self.first, self.last)

    def numbers(self) -> Column:
        """Return an array of all years in the range."""
        return sequence(lit(self.first), lit(self.last))

    def as_period(self) -> Period:
        """Convert to a date range, which allows predicate pushdown to the Parquet scan."""
        return Period(date(self.first, 1, 1), date(self.last, 12, 31))


def midpoint(start: Column | str, end: Column | str) -> Column:
    """Return the midpoint between two timestamps."""
    start, end = as_column(start), as_column(end)
    return start + (end - start) / 2


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of full days elapsed between two timestamps."""
    return extract(lit("DAY"), as_column(end) - as_column(start))


def add_days(start: Column | str, days: Column | str) -> Column:
    """Add ``days``, rounded half to even, to a date; return null outside the years 1 to 9999."""
    epoch_days = unix_date(start) + rint(days)
    valid_epoch_days = null_outside(
        epoch_days, (date.min - _EPOCH).days, (date.max - _EPOCH).days
    )
    return date_from_unix_date(valid_epoch_days.cast("int"))
