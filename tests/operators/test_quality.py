import math

import pytest

from tallyhouse.operators import (
    bloom,
    cleaning,
    duplicates,
    foreign_keys,
    profiling,
    spellings,
)
from tests.comparison import assert_rows
from tests.plan_shapes import final_plan, measure_shuffle_bytes


def test_blanks_to_null_preserves_spaces_and_zeros(spark):
    rows = [("", math.nan, 0), (" ", -math.inf, None), ("x", 0.0, 1)]
    df = spark.createDataFrame(rows, "`odd.{name}``` string, x double, n int")
    cleaned_df = cleaning.blanks_to_null(df)
    assert cleaned_df.dtypes == df.dtypes
    assert_rows(cleaned_df, [(None, None, 0), (" ", None, None), ("x", 0.0, 1)])


def test_imputes_nulls_only_from_same_non_null_group(spark):
    rows = [("a", 1.0), ("a", 2.0), ("a", None), ("A", None), (None, 9.0), (None, None)]
    df = spark.createDataFrame(rows, "g string, x double")
    unchanged = [(*row, False) for row in rows if row != ("a", None)]
    imputed_df = cleaning.impute_group_means(df, {"x": "filled"}, ["g"])
    assert_rows(imputed_df, [*unchanged, ("a", 1.5, True)])


def test_three_identical_rows_count_as_two_duplicates(spark):
    rows = (
        [("a", None)] * 3
        + [("a", math.nan)] * 2
        + [("A", None), ("", None), (None, None)]
    )
    audit = duplicates.audit_duplicates(
        spark.createDataFrame(rows, "g string, x double")
    )
    assert_rows(audit, [(8, 5, 3, 3, 37.5)])


@pytest.mark.parametrize("most_words", [bloom.MOST_WORDS, 1])
def test_duplicate_audit_is_exact_despite_false_positive_candidates(
    spark, monkeypatch, most_words
):
    monkeypatch.setattr(bloom, "MOST_WORDS", most_words)
    # Spark's hash skips nulls, so the first two rows collide.
    unique_rows = [
        ("a", None, 1.0),
        (None, "a", 1.0),
        *[("", str(i), None) for i in range(991)],
    ]
    duplicate_rows = [
        ("b", "c", 0.0),
        ("b", "c", -0.0),
        ("b", "c", math.nan),
        ("b", "c", -math.nan),
    ]
    df = spark.createDataFrame(
        unique_rows + duplicate_rows + [(None,) * 3] * 3,
        "g string, `h.i` string, x double",
    )
    assert_rows(
        duplicates.audit_duplicates(df.repartition(5)), [(1000, 996, 4, 3, 0.4)]
    )


def test_max_group_size_is_one_for_unique_rows_and_zero_for_empty_input(spark):
    assert_rows(duplicates.audit_duplicates(spark.range(1)), [(1, 1, 0, 1, 0.0)])
    assert_rows(duplicates.audit_duplicates(spark.range(0)), [(0, 0, 0, 0, None)])


@pytest.mark.parametrize("value", ["map(1, id % 99)", "collate(text, 'UTF8_LCASE')"])
def test_duplicate_audit_handles_maps_and_collated_strings(spark, value):
    df = spark.range(100).selectExpr(
        "id", "concat(if(id = 0, 'A', 'a'), id % 99) AS text"
    )
    for columns in ([f"{value} AS odd"], [f"{value} AS odd", "id % 99 AS plain"]):
        assert_rows(
            duplicates.audit_duplicates(df.selectExpr(*columns)), [(100, 99, 1, 2, 1.0)]
        )


def test_duplicate_audit_limits_shuffle_size_when_duplicates_are_rare(spark):
    df = spark.range(20_000).selectExpr("sha2(string(id % 19900), 512) AS text")
    assert (
        0
        < measure_shuffle_bytes(lambda: duplicates.audit_duplicates(df))
        < 20_000 * 128 / 4
    )


def test_duplicate_audit_avoids_broadcast_when_most_rows_are_duplicated(spark):
    audit = duplicates.audit_duplicates(spark.range(1000).selectExpr("id % 500 AS id"))
    assert "Broadcast" not in final_plan(audit)
    assert_rows(audit, [(1000, 500, 500, 2, 50.0)])


def test_hash_collisions_are_not_reported_as_duplicates(spark):
    # Spark's hash skips nulls, so the first two rows collide.
    colliding_rows = [("a", None, 1.0), (None, "a", 1.0)]
    duplicate_rows = [("b", "c", 0.0), ("b", "c", -0.0)]
    for rows, expected in (
        (colliding_rows, []),
        (colliding_rows + duplicate_rows, [("b", "c", 0.0, 2)]),
        ([], []),
    ):
        df = spark.createDataFrame(rows, "g string, h string, x double")
        assert_rows(duplicates.find_duplicate_rows(df), expected)


def test_find_duplicates_by_key_returns_all_group_members(spark):
    rows = [(1, "a"), (2, "a"), (3, "b"), (4, None), (5, None)]
    df = spark.createDataFrame(rows, "id int, g string")
    assert_rows(
        duplicates.find_duplicates_by_key(df, ["g"]),
        [(1, "a", 2), (2, "a", 2), (4, None, 2), (5, None, 2)],
    )


def test_profile_lists_all_columns_and_missing_value_report_only_those_with_nulls(
    spark,
):
    df = spark.createDataFrame(
        [(1, None), (2, "x"), (3, None), (4, None)], "id int, g string"
    )
    assert_rows(
        profiling.profile_columns(df),
        [("id", "int", 4, 4, 0, 0.0), ("g", "string", 4, 1, 3, 0.75)],
    )
    assert_rows(profiling.count_missing_values(df), [("g", 3, 0.75)])


def test_preview_includes_null_fields(spark):
    df = spark.createDataFrame([(1, None)] * 9, "id int, g string")
    assert_rows(profiling.preview(df), [('{"id":1,"g":null}',)] * 5)


def test_writing_preview_does_not_scan_later_partitions(spark, tmp_path):
    df = spark.range(0, 400, numPartitions=40)
    guarded_df = df.selectExpr("if(id < 10, id, raise_error('read too far')) AS id")
    profiling.preview(guarded_df).write.parquet(str(tmp_path / "preview"))
    assert spark.read.parquet(str(tmp_path / "preview")).count() == 5


def test_row_loss_reports_per_step_count_and_cumulative_percentage(spark):
    row_counts_df = spark.createDataFrame(
        [(200, 150, 140)], "start long, duplicates long, gaps long"
    )
    assert_rows(
        profiling.summarise_row_loss(row_counts_df),
        [(1, "duplicates", 200, 150, 50, 25.0), (2, "gaps", 150, 140, 10, 30.0)],
    )


def test_nullity_correlation_is_perfect_for_identical_or_inverse_null_patterns(spark):
    rows = [(None, None, 1, 1, None), (1, 1, None, 1, None), (1, 1, None, 1, None)]
    df = spark.createDataFrame(rows, "b int, a int, c int, never int, always int")
    assert_rows(
        profiling.nullity_correlation(df),
        [("a", "b", 1, 1.0), ("a", "c", 0, -1.0), ("b", "c", 0, -1.0)],
    )


def test_foreign_key_audit_avoids_join_fanout_and_never_matches_nulls(spark):
    child_df = spark.createDataFrame(
        [(key,) for key in (1, 1, 2, 2, 3, None, None, None)], "id int"
    )
    parent_df = spark.createDataFrame([(1,), (1,), (9,), (None,)], "code int")
    assert_rows(
        foreign_keys.audit_foreign_key(child_df, parent_df), [(8, 3, 3, 2, 37.5)]
    )


def test_spellings_normalise_to_most_frequent_with_lexicographic_tiebreak(spark):
    variant = "Fast\N{NO-BREAK SPACE} Food\t"
    tags = ["fast food", "fast food", variant, "fastfood", "b", "B", None]
    df = spark.createDataFrame(zip(tags), "tag string")
    assert_rows(
        spellings.find_spelling_variants(profiling.profile_values(df, ["tag"])),
        [("tag", variant, 1, "fast food", 2), ("tag", "b", 1, "B", 1)],
    )
    normalised_tags = ["fast food"] * 3 + ["fastfood", "B", "B", None]
    assert_rows(spellings.normalise_spellings(df, "tag"), zip(normalised_tags))
