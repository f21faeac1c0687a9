"""Fixed-size sketches for when exact distinct counts and percentiles are too expensive."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    percentile_approx,
)

# 2^14 registers give a standard error of 0.8%, so an estimate stays well within 5%.
_LOG2_REGISTERS = 14
# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 4000


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch, mergeable with ``hll_union_agg``."""
    return hll_sketch_agg(value, _LOG2_REGISTERS)


def distinct_estimate(sketch: Column | str) -> Column:
    """Estimate the distinct count from a sketch.

    The estimate of an unmerged sketch depends on insertion order. Merging the sketch with itself
    makes the result depend only on the set of values.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))


def approximate_percentiles(value: Column | str, percentiles: Sequence[int]) -> Column:
    """Return an array of observed values approximating the given percentiles (0 to 100)."""
    return percentile_approx(
        value, [pct / 100 for pct in percentiles], _PERCENTILE_ACCURACY
    )
