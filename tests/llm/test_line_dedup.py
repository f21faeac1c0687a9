import re

import pytest
from pyspark.sql.functions import col

from tallyhouse.llm.line_dedup import LineSimilarityConfig, drop_repeated_lines
from tests.comparison import assert_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    NO_BROADCAST_SETTINGS,
    edit,
    make_df,
    jaccard,
    make_words,
    make_docs_df,
    make_text,
    brute_force_components,
    with_conflicting_columns,
)
from tests.plan_shapes import explained, final_plan, inspecting_writes, settings


def shingle_set(line):
    return {line[i : i + 8] for i in range(max(len(line) - 7, bool(line)))}


def expected_rows(texts):
    lines = {
        (doc_id, line_no): line
        for doc_id, text in enumerate(texts)
        for line_no, line in enumerate(text.split("\n"))
    }
    roots = brute_force_components(
        {key: shingle_set(line.strip()) for key, line in lines.items()}, 80
    )
    for doc_id in range(len(texts)):
        line_keys = [key for key in lines if key[0] == doc_id]
        kept_lines = [lines[key] for key in line_keys if roots[key] == key]
        yield doc_id, "\n".join(kept_lines), len(line_keys), len(line_keys) - len(
            kept_lines
        )


def make_near_duplicate_texts():
    """Build texts with edits of two base lines (one never appears unedited) and a sliding window."""
    original = make_text(50, "one")
    omitted_base = make_text(30, "two")
    words = make_words(400, "chain")
    return [
        "\n".join(
            [
                edit(original, i % 7, i),
                make_text(1 + i % 12, i),
                edit(omitted_base, 1 + i % 2, i),
                " ".join(words[2 * i : 2 * i + 40]),
            ]
        )
        for i in range(70)
    ]


@pytest.mark.parametrize(
    ("tile_lines", "changes"), [(512, {}), (5, NO_BROADCAST_SETTINGS)]
)
def test_line_dedup_matches_brute_force(spark, tile_lines, changes):
    texts = make_near_duplicate_texts()
    high_recall_config = LineSimilarityConfig(bands=24, rows=3)
    with settings(spark, changes):
        docs = make_docs_df(spark, texts)
        result = drop_repeated_lines(
            docs, similarity=high_recall_config, tile_lines=tile_lines
        )
        assert_rows(result, expected_rows(texts))


def test_default_bands_have_high_recall_at_threshold_and_no_false_positives(spark):
    lines = [make_text(12 + i % 100, i) for i in range(3000)]
    pairs = [(line, edit(line, 1 + line.count(" ") // 22, line)) for line in lines]
    result = drop_repeated_lines(
        make_docs_df(spark, ["\n".join(pair) for pair in pairs])
    )
    outcomes = [
        (jaccard(*map(shingle_set, pairs[row.doc_id])), row.n_removed)
        for row in result.collect()
    ]
    near_threshold = [
        removed for similarity, removed in outcomes if 0.8 <= similarity < 0.83
    ]
    assert len(near_threshold) > 500 and sum(near_threshold) >= 0.99 * len(
        near_threshold
    )
    assert not any(removed for similarity, removed in outcomes if similarity < 0.8)


def test_handles_blank_short_padded_and_very_long_lines(spark):
    long_line = make_text(40_000, "long")
    texts = [
        "ok\n\n  \nok\nOK",
        None,
        "",
        " ok\r\n😀\n\n😀",
        "ok",
        long_line,
        f"{long_line} more\nend",
    ]
    assert_rows(
        drop_repeated_lines(make_docs_df(spark, texts)),
        [
            (0, "ok\n\n  \nOK", 5, 1),
            (1, None, 0, 0),
            (2, "", 1, 0),
            (3, "😀\n", 4, 2),
            (4, "", 1, 1),
            (5, long_line, 1, 0),
            (6, "end", 2, 1),
        ],
    )


def test_handles_null_and_duplicate_ids_conflicting_columns_and_min_chars(spark):
    rows = [(None, "first\nlast"), (2, "first\n}"), (2, "first\n}"), (2, "}\nown\nown")]
    docs = with_conflicting_columns(
        make_df(spark, rows, DOCS_SCHEMA), "numbers", "n_lines"
    )
    result = drop_repeated_lines(docs, min_chars=2)
    assert result.columns == "doc_id text numbers row doc a.b n_lines n_removed".split()
    assert_rows(
        result.filter(col("`a.b`") == col("numbers")).select(
            "doc_id", "text", "n_lines"
        ),
        [(None, "last", 2), (2, "first\n}", 2), (2, "first\n}", 2), (2, "}\nown", 3)],
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(make_docs_df(spark, [])).collect() == []


def inspect_intermediate_table(docs, column, inspect_fn):
    """Return ``inspect_fn`` applied to the only materialized DataFrame containing ``column``."""
    results = []
    with inspecting_writes(
        lambda df: column in df.columns and results.append(inspect_fn(df))
    ):
        drop_repeated_lines(docs)
    (result,) = results
    return result


def test_signature_stage_uses_more_partitions_and_preserves_session_conf(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100m",
    }
    with settings(spark, overrides):
        conf_before = spark.conf.getAll
        plan = inspect_intermediate_table(
            make_docs_df(spark, ["one\ntwo", "two"]), "repeats", explained
        )
        assert spark.conf.getAll == conf_before
    assert re.findall(r"Exchange hashpartitioning\((\w+)#\w+, (\d+)\)", plan) == [
        ("line_id", "12")
    ]
    assert "Coalesce 3" in plan


def test_differences_are_not_stored_for_isolated_pairs(spark):
    pair_line = make_text(50, "pair")
    group_line = make_text(50, "family")
    texts = [
        pair_line,
        f"{pair_line} a",
        group_line,
        f"{group_line} a",
        f"{group_line} b",
    ]

    def collect_difference_flags(df):
        return df.select(
            col("place.doc.id") > 1, col("difference").isNotNull()
        ).collect()

    result = inspect_intermediate_table(
        make_docs_df(spark, texts), "difference", collect_difference_flags
    )
    assert sorted(map(tuple, result)) == [(False, False), (True, True), (True, True)]


def test_more_than_64_bands_matches_brute_force(spark):
    texts = make_near_duplicate_texts()[:25]
    result = drop_repeated_lines(
        make_docs_df(spark, texts), similarity=LineSimilarityConfig(bands=70, rows=3)
    )
    assert_rows(result, expected_rows(texts))


def test_shingle_aggregation_uses_two_keys_and_flags_duplicates(spark):
    docs = make_docs_df(spark, ["one\ntwo", "two"])
    plan, duplicate_flags = inspect_intermediate_table(
        docs,
        "repeats",
        lambda df: (explained(df), [row.repeats for row in df.collect()]),
    )
    (keys,) = re.findall(r"keys=\[([^]]*)\], functions=\[partial_min", plan)
    assert len(keys.split(", ")) == 2
    assert sorted(duplicate_flags) == [False, True]


def test_small_partitions_use_shuffled_hash_join(spark):
    line = make_text(50, "line")
    with settings(spark, NO_BROADCAST_SETTINGS):
        plan = inspect_intermediate_table(
            make_docs_df(spark, [line, f"{line} a"]), "difference", final_plan
        )
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_union_find_uses_numeric_ids_and_first_occurrence_is_kept(spark):
    base_lines = [make_text(50, seed) for seed in range(8)]
    texts = {
        doc_id: "\n".join(f"{line} {doc_id}" for line in base_lines)
        for doc_id in (None, 9, 3, 5)
    }
    root_dtypes = []
    with inspecting_writes(
        lambda df: "target" in df.columns and root_dtypes.extend(df.dtypes)
    ):
        result = drop_repeated_lines(make_df(spark, list(texts.items()), DOCS_SCHEMA))
    assert set(root_dtypes) == {("node", "bigint"), ("target", "bigint")}
    assert_rows(
        result, [(None, "", 8, 8), (9, "", 8, 8), (3, texts[3], 8, 0), (5, "", 8, 8)]
    )
