"""Bucket numeric values into labelled ranges."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from tallyhouse.functions.numbers import as_column


@dataclass(frozen=True)
class Band:
    """A labelled range from ``low`` to ``high``; both bounds are inclusive by default."""

    label: str
    low: float = -math.inf
    high: float = math.inf
    include_low: bool = True
    include_high: bool = True

    def holds(self, value: Column) -> Column:
        """Check whether the value is within the band."""
        above_low = value >= self.low if self.include_low else value > self.low
        below_high = value <= self.high if self.include_high else value < self.high
        return above_low & below_high


def band_label(
    value: Column | str, bands: Sequence[Band], default: str | None = None
) -> Column:
    """Return the label of the first matching band, or ``default`` for null or unmatched values."""
    labels = [when(band.holds(as_column(value)), band.label) for band in bands]
    return coalesce(*labels, lit(default))
