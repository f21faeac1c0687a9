import pytest

from tallyhouse.operators import bloom


@pytest.mark.parametrize(
    ("most_words", "most_rows"), [(bloom.MOST_WORDS, 2000), (1, 100_001)]
)
def test_no_false_negatives_and_few_false_positives_unless_saturated(
    spark, monkeypatch, most_words, most_rows
):
    monkeypatch.setattr(bloom, "MOST_WORDS", most_words)
    df = spark.range(-1, 100_000).selectExpr("nullif(id, -1) AS id")
    keys_df = df.filter("id % 100 = 0 OR id IS NULL")
    filtered_df = bloom.bloom_filter_rows(df, keys_df, "id")
    assert keys_df.subtract(filtered_df).isEmpty() and filtered_df.count() <= most_rows


def test_empty_key_set_matches_no_rows(spark):
    assert bloom.bloom_filter_rows(spark.range(100), spark.range(0), "id").isEmpty()
