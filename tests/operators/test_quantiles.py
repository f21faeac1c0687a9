import math
import random
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.operators import quantiles
from tallyhouse.operators.quantiles import medians, percentiles
from tests.comparison import assert_rows

PERCENTILES = (0, 1, 25, 50, 99, 100)


@pytest.fixture(autouse=True, params=["no", "coarse", "fine"])
def cells(request, monkeypatch):
    """Force small inputs through every code path, including those meant for large inputs."""
    sortable_stubs = {
        "no": lambda values: True,
        "coarse": lambda values: "coarse" in values.columns,
        "fine": lambda values: False,
    }
    monkeypatch.setattr(quantiles, "_is_sortable", sortable_stubs[request.param])


def reference_percentiles(values, pct):
    sorted_values = sorted(values)
    position = Fraction(pct * (len(values) - 1), 100)
    lower = sorted_values[math.floor(position)]
    upper = sorted_values[math.ceil(position)]
    rank = max(math.ceil(Fraction(pct * len(values), 100)), 1)
    return lower + (upper - lower) * float(position % 1), sorted_values[rank - 1]


def assert_matches_reference(spark, groups, rescan=True):
    rows = [(name, value) for name, values in groups.items() for value in values]
    df = spark.createDataFrame(rows, "name string, x double")
    actual = percentiles(df, "x", PERCENTILES, ["name"], rescan=rescan).collect()
    assert {row.name: row.n for row in actual} == {
        name: len(v) for name, v in groups.items()
    }
    for row in actual:
        for pct in PERCENTILES:
            assert (row[f"p{pct}"], row[f"p{pct}_discrete"]) == reference_percentiles(
                groups[row.name], pct
            )


@pytest.mark.parametrize("rescan", [False, True])
def test_percentiles_are_exact_for_edge_case_distributions(spark, rescan):
    rng = random.Random(3)
    assert_matches_reference(
        spark,
        {
            "long tail": [rng.lognormvariate(0, 6) for _ in range(3000)],
            "both signs": [rng.gauss(0, 1) for _ in range(701)] + [0.0, -0.0] * 50,
            "neighbouring doubles": [1e9 + i * math.ulp(1e9) for i in range(2000)],
            "one hot value": [7.0] * 2000 + [rng.uniform(0, 14) for _ in range(100)],
            "extremes": [5e-324, -5e-324, 1e-300, 1e300, -1e300, 0.0],
            "single": [2.7],
            None: [1.0, 2.0],
        },
        rescan,
    )


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.lists(st.floats(-1e150, 1e150), min_size=1), min_size=15, max_size=30)
)
def test_percentiles_are_exact_for_arbitrary_values(spark, groups):
    assert_matches_reference(spark, {str(i): values for i, values in enumerate(groups)})


def test_group_without_finite_values_is_preserved(spark):
    rows = [("a", None), ("a", math.nan), ("b", math.inf), ("b", -4.0), ("b", 6.0)]
    result = percentiles(
        spark.createDataFrame(rows, "value string, x double"), "x", [50], ["value"]
    )
    assert_rows(result, [("a", 0, None, None, None), ("b", 2, 2.0, 1.0, -4.0)])


def test_empty_input_returns_no_groups(spark):
    for empty_df in (
        spark.range(0),
        spark.range(9).filter("id > 9"),
        spark.range(9).limit(0),
    ):
        assert_rows(percentiles(empty_df, "id", [50]), [])


def test_weights_count_as_repeated_rows(spark):
    rows = [(1, 10, 3 * 10**12), (2, None, 10**12), (9, 20, 4 * 10**12)]
    df = spark.createDataFrame(rows, "a int, b int, copies long")
    assert_rows(medians(df, ["a", "b"], weight="copies"), [(5.5, 20.0)])


@pytest.mark.parametrize("percents", [[], [0.5], [101]])
def test_rejects_empty_fractional_or_out_of_range_percents(spark, percents):
    with pytest.raises(ValueError):
        percentiles(spark.range(1), "id", percents)
